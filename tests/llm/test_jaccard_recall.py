"""Links between documents against a comparison of all pairs."""

import re
from collections import Counter, defaultdict

from txnflow.llm import jaccard_join

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_links(texts, size=5, similarity=0.8):
    """Pairs of documents that share enough of their word runs, by the runs they have in common."""
    sets, holders = {}, defaultdict(list)
    for doc_id, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        for run in sets[doc_id]:
            holders[run].append(doc_id)
    common = Counter((a, b) for ids in holders.values() for i, a in enumerate(ids) for b in ids[i + 1 :])
    return {pair for pair, n in common.items() if n >= similarity * (len(sets[pair[0]]) + len(sets[pair[1]]) - n) - 1e-9}


def test_links_of_a_whole_table_are_found(spark, medium_tables):
    documents = spark.read.parquet(f"{medium_tables}/documents.parquet").select("doc_id", "text")
    links = plain_links([tuple(r) for r in documents.collect()])
    ends = Counter(d for pair in links for d in pair)
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(documents).collect()}
    assert len(found) == documents.count() and links
    assert all(r["n_links"] <= ends[d] for d, r in found.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * sum(ends.values())
    assert sum(found[a]["class_id"] == found[b]["class_id"] for a, b in links) >= 0.95 * len(links)
