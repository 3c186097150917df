"""Known credentials against a plain search, and random keys and identifiers against the fitted models."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from txnflow.llm import secret_scan

PLAIN = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def plain_spans(text):
    spans = [(m.start(), k, kind, m.end()) for k, (kind, (p, group, least)) in enumerate(PLAIN.items()) for m in p.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _documents(medium_tables, spark):
    return spark.read.parquet(f"{medium_tables}/documents.parquet").select("doc_id", "text")


def test_known_credentials_equal_a_plain_search(spark, medium_tables, odd_documents, scratch):
    # Made-up credentials for the test.
    made = ["👍 Api_Key = 'abc-DEF/123' token:short1 SECRET=x", "AKIA" + "B2" * 9 + " AKIA123 " + "0af" * 9, "passwd=" + "ab12" * 7, "token = token = abcdefgh"]
    rows = spark.createDataFrame([(100_000 + i, t) for i, t in enumerate(made)], "doc_id long, text string")
    documents = _documents(medium_tables, spark).unionByName(rows).unionByName(odd_documents.select("doc_id", "text"))
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = secret_scan.scanned_documents(spark, scratch)
    texts = {}
    for r in documents.collect():
        texts.setdefault(r["doc_id"], []).append(r["text"])
    for row in found.collect():
        candidates = []
        for text in texts[row["doc_id"]]:
            spans = plain_spans(text)
            digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
            candidates.append((*(sum(k == kind for k, _, _ in spans) for kind in PLAIN), digest))
        assert (row["n_assign"], row["n_access"], row["n_hex"], row["base_sha256"]) in candidates


def test_samples_are_long_enough(spark, medium_tables):
    samples = secret_scan.labelled_tokens(_documents(medium_tables, spark))
    shortest = {r["is_random"]: r["least"] for r in samples.groupBy("is_random").agg(F.min(F.length("token")).alias("least")).collect()}
    assert shortest[True] >= 6 and shortest[False] >= 8


def test_random_keys_are_found_and_identifiers_left_alone(spark, medium_tables):
    rng = random.Random(9)
    alphabets = {
        "mixed": string.ascii_letters + string.digits, "capitals": string.ascii_uppercase + string.digits,
        "base64": string.ascii_letters + string.digits + "+/",
    }
    # Made-up keys and identifiers for the test.
    rows = [(kind, "".join(rng.choices(letters, k=24))) for kind, letters in alphabets.items() for _ in range(300)]
    words = "customer transaction amount total value index number active account table option default average format string order status message".split()
    for _ in range(300):
        some = rng.sample(words, 4)
        rows.append(("identifier", rng.choice(["_".join(some), "-".join(some), "_".join(some).upper(), "".join(map(str.title, some)), "/".join(some)])))
    ratios = secret_scan.fit_ratios(secret_scan.labelled_tokens(_documents(medium_tables, spark)))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "kind string, text string"), ratios)
    share = {r["kind"]: r["share"] for r in found.groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert all(share[kind] >= 0.9 for kind in alphabets) and share["identifier"] <= 0.01
