"""Finding credentials in text, with DataFrame functions only.

Three patterns find credentials of known form. Beyond those, long tokens are
judged by two character Markov models, one of random strings and one of
ordinary identifiers: the mean log-likelihood ratio of a token's neighbouring
characters tells whether it looks drawn at random. Both models are counted
from labelled samples.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pattern, the group whose length counts, and its least length, by kind; kinds at one position keep this order.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Only a run of 24 can hold a long enough hexadecimal match, which spares most texts the full search.
_HINTS = {"hex": r"[0-9a-f]{24}"}
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{20,}"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]{7,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = len(ALPHABET) + 1
UNSEEN = 0.02
RATIO = 1.3
SAMPLE_TEXTS = 20_000
REPLACEMENT = "[SECRET]"
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (code points, end exclusive) of all matches whose ``group`` has ``least`` characters or more.

    The text between the matches and the matches themselves add up to their positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(parts, nothing, step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(_HINTS.get(kind, pattern))), found).otherwise(F.array().cast(_SPANS))


def _long_values(text: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda value: F.length(value) >= least)


def _random_strings(text: Column) -> Column:
    """Strings as drawn at random, in the alphabets that keys are written in: the text's digest decides the characters."""
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2(text, 256))), "=", "")
    return F.array(digest, F.translate(digest, "+/", "xY"), F.upper(digest), F.lower(digest), F.sha1(text))


def _identifier(word: Column, other: Column) -> Column:
    """An identifier as made of two words, in one of the usual ways of writing."""
    ways = (
        word, F.upper(word), F.concat(word, F.lit("_"), other), F.concat(word, F.lit("-"), other), F.concat(word, F.lit("/"), other),
        F.concat(word, F.initcap(other)), F.concat(F.initcap(word), F.initcap(other)), F.upper(F.concat(word, F.lit("_"), other)),
    )
    return F.get(F.array(*ways), F.pmod(F.hash(word), F.lit(len(ways))))


def labelled_tokens(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Sample tokens, ``is_random`` true for random strings and values of known credentials, false for identifiers.

    Identifiers are made of the words of the documents. The samples come from
    an even share of all documents, about ``sample_texts`` at most.
    """
    share = sample_texts / max(sample_texts, documents.count())
    texts = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    plain = F.col("text")
    found = [_random_strings(F.col("text"))]
    for pattern, group, least in KINDS.values():
        found.append(_long_values(F.col("text"), pattern, group, least))
        plain = F.regexp_replace(plain, pattern, " ") if group else plain
    words = F.filter(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), lambda w: ~F.regexp_like(w, F.lit(f"{KINDS['access'][0]}|{_HINTS['hex']}")))
    samples = texts.select(F.concat(*found).alias("found"), words.alias("words"))
    neighbours = F.explode(F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("other"))).alias("w")
    ordinary = samples.select(neighbours).select(_identifier(F.col("w.word"), F.coalesce("w.other", "w.word")).alias("token"), F.lit(False).alias("is_random"))
    return samples.select(F.explode("found").alias("token"), F.lit(True).alias("is_random")).unionByName(ordinary)


def _class_at(token: Column, position: Column) -> Column:
    return F.instr(F.lit(ALPHABET), F.substring(token, position, F.lit(1)))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each character given the one before it.

    In both models the share ``UNSEEN`` of what follows a character is spread
    evenly over all characters, so unseen pairs weigh the same however many
    samples there are. Without samples all ratios are 0.
    """
    at = samples.select("token", "is_random", F.explode(F.sequence(F.lit(2), F.greatest(F.length("token"), F.lit(2)))).alias("i")).where("length(token) > 1")
    pairs = at.groupBy(_class_at(F.col("token"), F.col("i") - 1).alias("a"), _class_at(F.col("token"), F.col("i")).alias("b"), "is_random")
    counts = {True: [1 / CLASSES] * CLASSES**2, False: [1 / CLASSES] * CLASSES**2}
    for a, b, is_random, n in pairs.count().collect():  # one row per pair of characters at most
        counts[is_random][a * CLASSES + b] += n
    after = {k: [sum(v[a * CLASSES : (a + 1) * CLASSES]) for a in range(CLASSES)] for k, v in counts.items()}

    def likelihood(kind: bool, i: int) -> float:
        return (1 - UNSEEN) * counts[kind][i] / after[kind][i // CLASSES] + UNSEEN / CLASSES

    return [log(likelihood(True, i)) - log(likelihood(False, i)) for i in range(CLASSES**2)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over a token's pairs of neighbouring characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    steps = F.sequence(F.lit(2), F.length(token))
    total = F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.get(table, _class_at(token, i - 1) * CLASSES + _class_at(token, i)))
    return total / (F.length(token) - 1)


def find_secrets(df: DataFrame, ratios: list[float], text: str = "text", out: str = "secrets") -> DataFrame:
    """Add array column ``out`` of (kind, start, end), in text order; positions are code points, ends exclusive.

    Matches of the patterns always stay; ``random`` spans are tokens of
    twenty characters or more that overlap none of them and whose randomness
    exceeds ``RATIO``. Null and empty texts have none. All other columns
    stay; one already named ``out`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(_matches(body, kind, *rule) for kind, rule in KINDS.items()))
    df = df.withColumn(out, F.struct(known.alias("known"), _matches(body, "random", TOKEN, 0, 20).alias("tokens")))

    def unknown(token: Column) -> Column:
        apart = ~F.exists(F.col(out)["known"], lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"]))
        return apart & (randomness(F.substring(body, token["start"] + 1, token["end"] - token["start"]), ratios) > RATIO)

    order = F.array(*(F.lit(k) for k in (*KINDS, "random")))
    spans = F.concat(F.col(out)["known"], F.filter(F.col(out)["tokens"], unknown))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("k"), s["end"].alias("end"), s["kind"].alias("kind")))
    return df.withColumn(out, F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def redact(df: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Replace every secret in ``text``, overlapping ones together, by ``REPLACEMENT``."""
    body = F.col(text)
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.concat(F.substring(body, state["at"] + 1, span["start"] - state["at"]), F.lit(REPLACEMENT))
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], gap)).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    clean = F.aggregate(F.col(secrets), nothing, step, lambda s: F.concat(s["done"], F.substring(body, s["at"] + 1, F.length(body))))
    return df.withColumn(text, F.when(F.size(secrets) > 0, clean).otherwise(body))


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds and all spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, fit_ratios(labelled_tokens(documents)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
