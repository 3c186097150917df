"""Text quality: kernel ridge regression on document statistics, calibrated to a probability.

A document is described by a dozen shares (capitals, symbols, repeated words
and lines, ...). Random Fourier features turn inner products of those into an
approximate Gaussian kernel, so a linear ridge fit can follow curved borders.
Its normal equations are sums over rows: every partition adds up its own and
only the sums meet. Isotonic regression maps the fitted value to the share of
good documents seen at that value.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.labels import in_fold, labelled_texts

FEATURES = 200
KERNEL_WIDTH = 0.5
RIDGE = 0.1
CALIBRATION_BINS = 200
FIT_PARTITIONS = 8
THRESHOLD = 0.3
_WORDLIKE = np.array([chr(b).isalnum() or b >= 128 or b in b" \n\t\r.,;:'\"-()" for b in range(256)])


def statistics(text: str) -> list[float]:
    """Shares between 0 and 1, small ones widened by a square root; all 0 for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * 12
    n, lines = len(words), text.split("\n")
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    upper, lower = codes[65:91].sum(), codes[97:123].sum()
    counts = Counter(words)
    shares = [
        upper / max(1, upper + lower),
        codes[~_WORDLIKE].sum() / codes.sum(),
        codes[~_WORDLIKE].sum() / (n + codes[~_WORDLIKE].sum()),
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        max(counts.values()) / (n + 10),
        codes[48:58].sum() / codes.sum(),
        codes[[44, 46]].sum() / (n + codes[[44, 46]].sum()),
        sum(len(w) <= 3 for w in counts) / len(counts),
    ]
    return [*np.sqrt(shares).tolist(), len(counts) / n, min(1.0, len(text) / n / 20), min(1.0, float(np.log1p(n)) / 12)]


@dataclass
class QualityModel:
    """Frequencies and phases of the random features, ridge weights, and the calibration steps."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def kernel_features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(stats @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack((waves, np.ones((len(stats), 1))))

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.kernel_features(stats) @ self.weights, self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            before = pools[-1]
            total = before[1] + weight
            pools[-1] = [(before[0] * before[1] + value * weight) / total, total, before[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on columns ``text`` and ``label``; without rows every score is 0.5."""
    rng = np.random.default_rng(seed)
    size = FEATURES + 1
    model = QualityModel(
        rng.normal(0, 1 / KERNEL_WIDTH, (12, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(size), np.zeros(1), np.full(1, 0.5)
    )

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stats": [statistics(t) for t in batch["text"]], "label": batch["label"]})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack((model.kernel_features(np.stack(batch["stats"])), batch[["label"]].to_numpy()))
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    stats = labelled.mapInPandas(described, "stats array<double>, label double").repartition(FIT_PARTITIONS).persist()
    try:
        sums = stats.mapInPandas(summed, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
        gram = np.zeros((size + 1, size + 1))
        gram[sums["i"], sums["j"]] = sums["value"]
        if not gram[size - 1, size - 1]:
            return model
        penalty = RIDGE * np.eye(size)
        penalty[-1, -1] = 1e-6
        model.weights = np.linalg.solve(gram[:size, :size] + penalty, gram[:size, size])

        def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                value = model.kernel_features(np.stack(batch["stats"])) @ model.weights
                yield pd.DataFrame({"bin": np.clip(np.floor(value * CALIBRATION_BINS), -CALIBRATION_BINS, 2 * CALIBRATION_BINS), "value": value, "label": batch["label"]})

        bins = stats.mapInPandas(binned, "bin int, value double, label double").groupBy("bin")
        found = bins.agg(F.avg("value").alias("value"), F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("bin").toPandas()
    finally:
        stats.unpersist()
    model.steps = found["value"].to_numpy()
    model.levels = isotonic(found["label"].to_numpy(), found["n"].to_numpy())
    return model


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``: the probability that ``text`` is of good quality.

    A null text counts as empty and gets a score too. All other columns stay;
    one already named ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t or "") for t in texts]).reshape(-1, 12)))

    return df.withColumn(out, scored(F.col(text)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold(0, 5))
    model = fit_quality(labelled_texts(documents, labels, "quality"))
    return score_quality(documents, model).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
