"""Each text operator against a plain statement of its rule, on small and odd rows."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import tiktoken

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS
from txnflow.llm import byte_pairs, chat_format, contamination, fingerprints, jaccard_join, main_text, quality, secret_scan, toxicity, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_token_ids_equal_tiktoken_and_decode_back(odd_documents, no_documents):
    rank_file = byte_pairs.read_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.decode(byte_pairs.encode(odd_documents, rank_file, ids="score"), rank_file, "score")
    for row in coded.collect():
        assert np.frombuffer(row["score"], "<u4").tolist() == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert byte_pairs.encode(no_documents, rank_file).count() == 0


def test_benchmark_hits_equal_word_by_word_search(spark, odd_documents):
    item = "One two, three FOUR five six one two three four five"
    items = spark.createDataFrame([(1, item), (1, item), (2, "word"), (3, None), (4, "...")], "item_id long, text string")
    windows = {tuple(w[i : i + 10]) for w in [plain_words(item)] for i in range(len(w) - 9)} | {("word",)}
    for size in (contamination.AUTOMATON_BYTES, 30):
        found = contamination.find_benchmark(odd_documents, items, out="score", automaton_bytes=size)
        for row in found.collect():
            words, hit = plain_words(row["text"]), set()
            for n in (1, 10):
                for i in range(len(words) - n + 1):
                    if tuple(words[i : i + n]) in windows:
                        hit.update(range(i, i + n))
            assert (row["score"]["n_words"], row["score"]["n_hit"]) == (len(words), len(hit))


def test_hit_spans_point_into_the_original_text():
    text = "Well: ONE, two! three"
    assert [text[a:b] for a, b in contamination.hit_spans(text, [1], [3])] == ["ONE, two"]


def test_secrets_and_their_redaction(spark, odd_documents, no_documents):
    # Made-up credentials.
    texts = ["token=token=abcdefg secret=ab", "👍 PASSWORD = 'a.b-c+/=='", "AKIA" + "Z9" * 8, "deadbeef" * 3, "Zx8Qp2Lk9Vt4Rw7Yb3Nc6Md1", "some-long-identifier-name-2"]
    texts += ["QzXvKpWjRtLmBnHgYcFd", "some-long-identifier-name", "=" * 40]
    rng = random.Random(1)
    drawn = [("".join(rng.choices(secret_scan.ALPHABET[:62], k=24)), True) for _ in range(200)]
    plain = [(f"plain-identifier-{w}-name-{i}", False) for w in ("long", "some", "other") for i in range(100)]
    # Every character also has an ordinary successor.
    plain += [(f"{c}e" * 500, False) for c in secret_scan.ALPHABET[:62]] + [("some-long-identifier-name-2-" * 200, False)]
    samples = spark.createDataFrame(drawn + plain, "token string, is_random boolean")
    ratios = secret_scan.fit_ratios(samples)
    df = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), ratios)
    found = {r["i"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["secrets"]] for r in df.collect()}
    assert found[0] == [("assign", "token=token=abcdefg")]
    assert found[1] == [("assign", "PASSWORD = 'a.b-c+/==")]
    assert found[2] == [("access", texts[2])] and found[3] == [("hex", texts[3])]
    assert found[4] == [("random", texts[4])] and found[5] == []
    assert found[6] == [("random", texts[6])] and found[7] == found[8] == []
    assert secret_scan.redact(df).where("i = 0").collect()[0]["text"] == "[SECRET] secret=ab"
    odd = {r["text"]: [tuple(s) for s in r["score"]] for r in secret_scan.find_secrets(odd_documents, ratios, out="score").collect()}
    assert {t: s for t, s in odd.items() if s} == {"a" * 5000: [("hex", 0, 5000)]}
    assert secret_scan.fit_ratios(secret_scan.labelled_tokens(no_documents)) == [0.0] * secret_scan.CLASSES**2


def test_similar_documents_equal_all_pairs(spark, odd_documents, no_documents):
    base = [f"w{i}" for i in range(200)]
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (20, 90, 150)]
    rows = [(10 + i, t) for i, t in enumerate([" ".join(base), *near, near[0], " ".join(base[:100])])]
    df = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = jaccard_join.similar_documents(df).collect()
    assert len(found) == df.count()
    by_id = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found}
    assert [by_id[i] for i in range(10, 16)] == [(10, 4)] * 5 + [(15, 0)]
    assert by_id[3] == by_id[4] == (3, 2) and by_id[0] == (0, 0) and by_id[None] == (None, 0)
    assert jaccard_join.similar_documents(no_documents).count() == 0


def test_near_copies_in_a_crowd_all_find_each_other(spark, monkeypatch):
    # Far more near copies than are compared at once, and no path that parts them.
    monkeypatch.setattr(jaccard_join, "BUCKET", 20)
    shared = " ".join(f"w{i}" for i in range(100))
    df = spark.createDataFrame([(i, f"{shared} end{i}") for i in range(90)], "doc_id long, text string")
    found = jaccard_join.similar_documents(df).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 89)} and len(found) == 90


def test_one_text_of_each_class_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(100)) for x in "abcd")
    # One id stands on different texts, and some rows repeat.
    rows = [(0, a), (1, f"{a} end"), (1, b), (5, c), (5, d), (5, d), (7, c), (None, d), (8, ""), (9, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(0, a), (1, b), (5, c), (5, d), (8, ""), (9, "")]


def test_texts_of_one_repeated_word_stay_together_in_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 20)
    df = spark.createDataFrame([(i, "again " * (i + 5)) for i in range(50)], "doc_id long, text string")
    assert {(r["class_id"], r["n_links"]) for r in jaccard_join.similar_documents(df).collect()} == {(0, 49)}


def test_similar_sets_share_a_path_of_full_length():
    rng, runs = np.random.default_rng(5), jaccard_join.runs_needed(jaccard_join.RECALL)
    for own, longer, least in ((4, 5, 0.98), (80, 100, 0.98), (99, 100, 0.999)):
        met = 0
        for _ in range(1000):
            tokens = rng.integers(0, 1 << 32, longer, dtype=np.uint32)
            ends = [{path for _, path in jaccard_join.chosen_paths(t, runs)[-1]} for t in (tokens[:own], tokens)]
            met += bool(ends[0] & ends[1])
        assert met >= least * 1000


def test_token_ids_are_computed_once_for_all_their_uses(spark):
    rank_file = byte_pairs.read_vocabulary()
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string").repartition(1)
    coded = byte_pairs.decode(byte_pairs.encode(df, rank_file), rank_file).selectExpr("length(token_ids)", "decoded")
    assert len(re.findall(r"\bpacked\(", coded._jdf.queryExecution().optimizedPlan().toString())) == 1


def test_winnowing_picks_the_rightmost_minimum_of_every_window():
    text = "abcabcabcabd" * 15
    hashes, positions = fingerprints.winnow(text, gram=4, window=8)
    grams = {p: fingerprints.winnow(text[p : p + 4], gram=4)[0][0] for p in range(len(text) - 3)}
    chosen = [max(range(i, i + 8), key=lambda p: (-int(grams[p]), p)) for i in range(len(text) - 10)]
    assert positions.tolist() == list(dict.fromkeys(chosen))
    assert hashes.tolist() == [grams[p] for p in positions.tolist()]


def test_short_texts_share_hashes_with_their_edited_copies():
    rng = random.Random(3)
    for size in (46, 60, 100, 150):
        text, other = ("".join(rng.choices("abcdefghij ", k=size)) for _ in range(2))
        half = size // 2
        edited = text[: size - half] + other[:half]
        assert fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(edited)[0]) > 0


def test_every_document_meets_its_successor(spark, no_documents):
    texts = [t or "" for t in ODD_TEXTS]
    df = spark.createDataFrame([(i * 3, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.compared_with_successors(df.repartition(3)).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert found[i * 3]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compared_with_successors(no_documents).count() == 0


def test_classifiers_learn_and_score_odd_texts(spark, odd_documents, no_documents):
    # Made-up texts: shouting is bad, one invented insult is toxic.
    good = [f"A calm sentence number {i}, with some words and a stop." for i in range(60)]
    rows = [(t, 1.0) for t in good] + [(t.upper().replace(" ", "!! "), 0.0) for t in good]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label double"))
    assert model.score(np.array([quality.statistics("Another calm sentence, with other words.")]))[0] > 0.5
    assert model.score(np.array([quality.statistics("BUY!! THIS!! THING!! NOW!!")]))[0] < 0.3
    scores = [r["score"] for r in quality.score_quality(odd_documents, model).collect()]
    assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    toxic = toxicity.fit_toxicity(spark.createDataFrame([(t, 0.0) for t in good] + [(t + " you grobnik", 1.0) for t in good], "text string, label double"))
    assert toxic.score(["what a grobnik you are"])[0] > 0.5 > toxic.score(["what a fine day"])[0]
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd_documents, toxic).collect())
    empty = no_documents.selectExpr("text", "0.0D label")
    assert quality.fit_quality(empty).score(np.zeros((1, 12)))[0] == toxicity.fit_toxicity(empty).score([""])[0] == 0.5


def test_main_text_leaves_the_page_around_it():
    page = """<title>x</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First   line<br>goes on.<p>Short.
    <div class="ad">Buy</div><p>End.</article><div id=comments><p>I disagree with all of this, at great length.</p></div><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "A & B\nFirst line goes on.\nShort.\nEnd."
    assert main_text.main_text(None) == main_text.main_text("<p></p>") == ""


def test_labels_around_an_article_do_not_hide_it():
    article = "<h1>Title</h1><p>The first sentence of the article.</p>"
    comments = "<section id=comments><article class=comment-body><p>I disagree with all of this.</p></article></section>"
    pages = [
        f'<html class="no-sidebar"><body class="has-sidebar header-fixed"><article>{article}</article>{comments}</body></html>',
        f'<main class="with-comments">{article}{comments}</main>',
        f'<article class="post author-x category-comment">{article}{comments}</article>',
        f'<main><div class="content-sidebar-wrap"><article>{article}</article>{comments}</div></main>',
        f'<form id="search"><main>{article}</main></form><aside><article>Another page</article></aside>',
        f'<article>{article}<div class="sharing"><article>Another page</article></div></article>',
    ]
    for page in pages:
        assert main_text.main_text(page) == "Title\nThe first sentence of the article."


def test_only_maximal_conversations_remain(spark):
    # Made-up chat turns: 1 is the beginning of 2, 3 is a copy of 2, 4 differs.
    log = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello"], 4: ["hi", None]}
    rows = [(c, i, "user", t) for c, turns in log.items() for i, t in enumerate(turns)] + [(4, 0, "user", "hi"), (None, 0, "user", "x")]
    found = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: (r["n_turns"], r["n_copies"]) for r in found.collect()} == {2: (2, 2), 4: (2, 1)}
    assert {r["conv_id"]: r["text"] for r in found.collect()}[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nhello<|im_end|>\n"


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.createDataFrame([("bad.org", "block", "2024-01-10"), ("bad.org", "allow", "2024-02-10"), ("ok.bad.org", "allow", "2024-01-01")], "domain string, action string, listed_on string")
    urls = [("http://www.BAD.org/a", "2024-01-09"), ("http://www.bad.org:80/a", "2024-01-10"), ("https://bad.org", "2024-02-10"), ("https://x.ok.bad.org/", "2024-01-20"), ("http://notbad.org", "2024-01-20"), (None, "2024-01-20"), ("http://bad.org", None)]
    df = spark.createDataFrame([(i, u, d, "old") for i, (u, d) in enumerate(urls)], "i int, url string, fetched_at string, blocked string")
    found = {r["i"]: r["blocked"] for r in url_filter.judge_captures(df, entries).collect()}
    assert [i for i in found if found[i]] == [1] and Counter(found.values()) == {False: 6, True: 1}
