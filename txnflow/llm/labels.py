"""Training rows for the text classifiers: labelled documents, up to a stated number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most labelled rows a classifier is fitted on; beyond this, an even share of them is taken.
FIT_ROWS = 20_000


def in_fold(fold: int, folds: int):
    """Whether a document belongs to ``fold`` of ``folds``, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Columns ``text`` and ``label`` (0.0 or 1.0) of about ``fit_rows`` labelled documents at most.

    Rows without an id or a label are left out, and a null text counts as
    empty. The chosen labels are few by construction, so they are broadcast
    and the texts stay where they are.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    share = fit_rows / max(fit_rows, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
