"""Toxicity: a factorization machine over hashed terms.

A linear model adds up the weight of every term, so one insult quoted in a
long text and the same insult aimed at someone look alike. The factorization
machine also gives each term a short vector, and the product of two terms'
vectors scores their meeting in one document.

Terms are whole words and their beginnings, hashed into buckets. The buckets
that tell toxic documents apart best become the machine's inputs, and so do
those that tell them apart only among documents which hold one of the first:
a word may be harmless but for the company it keeps.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.labels import in_fold, labelled_texts

BUCKETS = 1 << 22
# Inputs that tell documents apart on their own, the leading ones whose company is looked at, and inputs from there.
INPUTS, LEADING, COMPANY = 400, 40, 100
FACTORS = 4
PREFIXES = (4, 5)
STEPS = 400
RATE = 0.05
# Weight decays to choose from, by the loss on training rows that a machine has not seen.
DECAYS = (1e-5, 1e-4, 1e-3)
FOLDS, FOLD_ROWS = 3, 6000
THRESHOLD = 0.3
CACHED_WORDS = 1_000_000
_words = re.compile(r"\w+").findall


def buckets_of(word: str) -> set[int]:
    """Hash buckets of a word and of its beginnings."""
    terms = {word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)}
    return {zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms}


@dataclass
class ToxicityModel:
    """Input number of each chosen bucket, and the machine's bias, weights and factors."""

    inputs: dict[int, int]
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, FACTORS)))

    def __post_init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def counted(self, texts: list[str]) -> np.ndarray:
        """One row per text: how often each input occurs, on a logarithmic scale."""
        rows = np.zeros((len(texts), len(self.inputs)))
        for row, text in zip(rows, texts, strict=True):
            words = Counter(_words(text.lower()))
            if len(self.known) + len(words) > CACHED_WORDS:
                self.known.clear()
            for word, n in words.items():
                inputs = self.known.get(word)
                if inputs is None:
                    inputs = self.known[word] = tuple(self.inputs[b] for b in buckets_of(word) if b in self.inputs)
                for i in inputs:
                    row[i] += n
        return np.log1p(rows)

    def score(self, texts: list[str]) -> np.ndarray:
        return _probability(self.counted(texts), self.bias, self.weights, self.factors)[0]


def _probability(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of each row, and the rows' summed factors that the gradient needs again."""
    sums = x @ factors
    pairs = 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (factors**2).sum(axis=1))
    return 1 / (1 + np.exp(-np.clip(bias + x @ weights + pairs, -30, 30))), sums


def telling_buckets(labelled: DataFrame, most: int, among: frozenset[int] | None = None) -> tuple[float | None, list[int]]:
    """Share of toxic texts, and the buckets whose texts differ from it most surprisingly, best first.

    With ``among``, only texts that hold one of those buckets count. Without
    texts the share is None.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found = set().union(*map(buckets_of, set(_words(text.lower()))))
                if among is None or not among.isdisjoint(found):
                    # Bucket -1 stands for all texts.
                    seen.update({*found, -1})
                    if label:
                        toxic.update({*found, -1})
        yield pd.DataFrame({"bucket": list(seen), "n": list(seen.values()), "toxic": [toxic[b] for b in seen]})

    counts = labelled.mapInPandas(counted, "bucket int, n long, toxic long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    counts = counts.persist()
    try:
        totals = counts.where("bucket = -1").collect()
        if not totals:
            return None, []
        rate = (totals[0]["toxic"] + 0.5) / (totals[0]["n"] + 1)
        surprise = F.abs(F.col("toxic") - rate * F.col("n")) / F.sqrt((F.col("n") + 1) * F.lit(rate * (1 - rate)))
        return rate, [r["bucket"] for r in counts.where("n > 1 and bucket >= 0").orderBy(surprise.desc(), "bucket").limit(most).collect()]
    finally:
        counts.unpersist()


def fit_toxicity(labelled: DataFrame, seed: int = 7) -> ToxicityModel:
    """Fit on columns ``text`` and ``label``, a bounded sample; without rows every score is 0.5."""
    rate, telling = telling_buckets(labelled, INPUTS)
    if rate is None:
        return ToxicityModel({})
    company = telling_buckets(labelled, INPUTS + COMPANY, frozenset(telling[:LEADING]))[1]
    chosen = telling + [b for b in company if b not in set(telling)][:COMPANY]
    model = ToxicityModel({bucket: i for i, bucket in enumerate(chosen)})

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = model.counted(batch["text"].tolist()).astype(np.float32)
            yield pd.DataFrame({"x": [row.tobytes() for row in x], "label": batch["label"]})

    rows = labelled.mapInPandas(numbered, "x binary, label double").toPandas()
    x, y = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1), rows["label"].to_numpy(np.float32)
    # Rows in an order of their own content, so that the folds do not depend on how Spark dealt them.
    order = np.argsort([zlib.crc32(row) for row in rows["x"]], kind="stable")
    x, y = x[order], y[order]
    _train(model, x, y, rate, best_decay(model, x[:FOLD_ROWS], y[:FOLD_ROWS], rate, seed), np.random.default_rng(seed))
    return model


def best_decay(model: ToxicityModel, x: np.ndarray, y: np.ndarray, rate: float, seed: int) -> float:
    """The weight decay whose machines lose least on the folds they were not trained on."""
    fold, losses = np.arange(len(y)) % FOLDS, []
    for decay in DECAYS:
        loss = 0.0
        for held in range(min(FOLDS, len(y) - 1)):
            _train(model, x[fold != held], y[fold != held], rate, decay, np.random.default_rng(seed))
            p = np.clip(_probability(x[fold == held], model.bias, model.weights, model.factors)[0], 1e-6, 1 - 1e-6)
            loss -= np.log(np.where(y[fold == held] > 0, p, 1 - p)).sum()
        losses.append(loss)
    return DECAYS[int(np.argmin(losses))]


def _train(model: ToxicityModel, x: np.ndarray, y: np.ndarray, rate: float, decay: float, rng: np.random.Generator) -> None:
    """Logistic loss with weight decay, minimised by Adam over all rows at each step."""
    n, width = x.shape
    values = np.concatenate(([np.log(rate / (1 - rate))], np.zeros(width), rng.normal(0, 0.05, width * FACTORS))).astype(np.float32)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    squares = x**2
    for step in range(1, STEPS + 1):
        weights, factors = values[1 : width + 1], values[width + 1 :].reshape(width, FACTORS)
        p, sums = _probability(x, values[0], weights, factors)
        error = ((p - y) / n).astype(np.float32)
        by_factor = x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors
        gradient = np.concatenate(([error.sum()], x.T @ error + decay * weights, (by_factor + decay * factors).ravel()))
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        values = values - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    model.bias, model.weights, model.factors = float(values[0]), values[1 : width + 1], values[width + 1 :].reshape(width, FACTORS)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``: the probability that ``text`` is toxic.

    A null text counts as empty and gets a score too. All other columns stay;
    one already named ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(model.score([t or "" for t in texts[i : i + 1000]]) for i in range(0, len(texts), 1000))]))

    return df.withColumn(out, scored(F.col(text)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold(2, 4))
    model = fit_toxicity(labelled_texts(documents, labels, "toxic"))
    return score_toxicity(documents, model).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
