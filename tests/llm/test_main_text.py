"""Main text: the cut against every labelling, neighbours that decide, and pages of odd kinds."""

import itertools
import random

from txnflow.llm import main_text


def test_cut_costs_no_more_than_any_labelling():
    rng = random.Random(8)
    for _ in range(150):
        n = rng.randint(1, 8)
        evidence = [rng.randint(-6, 6) / 2 for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.choice([0.5, 1.0, 2.0])) for _ in range(rng.randint(0, 12))] if n > 1 else []

        def cost(labels):
            against = sum(abs(e) for e, kept in zip(evidence, labels) if e and kept != (e > 0))
            return against + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(main_text.minimum_cut(evidence, edges)) == min(map(cost, itertools.product((False, True), repeat=n)))


def test_neighbours_decide_about_a_block_of_doubtful_kind():
    link = '<p><a href="/x">A report with a longer title</a></p>'
    around = "<p>" + "A sentence of the story. " * 16 + "</p>"
    assert "report" not in main_text.main_text(f"<div>{link}</div>")
    assert "report" in main_text.main_text(f"<div>{around}{link}{around}</div>")


def test_pages_with_an_article_teach_what_stands_around_others(spark, no_documents):
    # Made-up pages: "qq" labels what surrounds the story on all of them, and no general rule knows it.
    noise, story = "<div class='qq'>Words that are not part of it at all, on every page.</div>", "<p>The story.</p>"
    marked = [(i, f"{noise}<article>{story}</article>{noise}") for i in range(20)]
    odd = [(30, f"{noise}{noise}<section>{story * 3}</section>{noise}"), (31, None), (32, ""), (33, "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame([(*row, "old") for row in marked + odd], "page_id int, html string, text string")
    costs = main_text.fit_costs(pages)
    assert costs["qq"] < 0 and "article" not in costs
    texts = {r["page_id"]: r["text"] for r in main_text.extract_text(pages, costs=costs).collect()}
    assert texts[0] == "The story." and texts[30] == "\n".join(["The story."] * 3)
    assert "not part" in main_text.main_text(odd[0][1])
    assert texts[31] == texts[32] == "" and texts[33] == ("long " * 100_000).strip()
    none = pages.where("false")
    assert main_text.fit_costs(none) == {} and main_text.extract_text(none, costs={}).count() == 0


def test_given_pages_keep_exactly_their_article(spark, medium_tables):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{medium_tables}/pages.parquet").collect()}
    for row in main_text.extracted_pages(spark, medium_tables).collect():
        inside = [b.text for b in main_text.blocks_of(pages[row["page_id"]]) if b.inside]
        assert row["text"] == "\n".join(inside) and row["n_chars"] == len(row["text"])
