"""Preparing a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the stage before it kept. All but the
last return the columns of ``documents`` (doc_id, text, lang, source,
n_chars), so stages can be left out or run on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import byte_pairs, contamination, jaccard_join, quality, secret_scan
from txnflow.llm.labels import labelled_texts
from txnflow.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = quality.fit_quality(labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality"))
    return quality.score_quality(docs, model, out="_score").where(F.col("_score") >= quality.THRESHOLD).drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every class of copies and near copies, keep the document with the smallest id.

    Rows are told apart by their whole content, as one id may stand on different texts.
    """
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    classes = jaccard_join.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id").groupBy("_row", "class_id").count().checkpoint()
    ids = classes.join(keyed.select("_row", "doc_id").distinct(), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = ids.groupBy("class_id").agg(first.alias("first")).select("first._row")
    others = classes.join(kept, "_row", "left_anti").select("_row", F.lit(False).alias("_once"))
    repeated = classes.where("count > 1").join(kept, "_row", "left_semi").select("_row", F.lit(True).alias("_once"))
    # Written first, these few keys have a known size, and the texts stay where they are if that is small.
    marked = new_work_dir(spark, "repeated-documents")
    others.unionByName(repeated).write.parquet(marked)
    gone = spark.read.schema("_row long, _once boolean").parquet(marked)
    single = keyed.join(gone, "_row", "left_anti")
    return single.unionByName(keyed.join(gone.where("_once"), "_row", "left_semi").dropDuplicates(["_row"])).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    found = contamination.find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), out="_found")
    return found.where("_found.n_hit = 0").drop("_found")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a placeholder; every document stays."""
    ratios = secret_scan.fit_ratios(secret_scan.labelled_tokens(docs))
    clean = secret_scan.redact(secret_scan.find_secrets(docs, ratios, out="_secrets"), secrets="_secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    coded = byte_pairs.encode(docs, byte_pairs.read_vocabulary()).drop("text")
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        work = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(work)
        docs = spark.read.parquet(work)
    return docs
