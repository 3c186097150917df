"""Parquet tables: scans, whole-table replacement and snapshot exports.

A table is replaced by writing the new one beside it and renaming it into
place once complete. A failed run therefore leaves the previous table
readable, and a job never overwrites the folder it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sources import fs


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<name>.parquet`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``."""
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Make ``path`` hold exactly the rows of ``df``, for any reader of ``fmt``.

    The new table is written beside the old one and renamed into place once
    complete. The old one stays as ``<path>.replaced-<id>`` until whoever
    looks after the storage removes it. Should the job die between the two
    renames, both tables are complete beside the missing path.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex[:12]
    staged, replaced = f"{path}.staged-{run}", f"{path}.replaced-{run}"
    df.write.format(fmt).options(**options).save(staged)
    if fs.exists(spark, path):
        fs.rename(spark, path, replaced)
    fs.rename(spark, staged, path)


# CSV options under which texts, empty ones and nulls included, are read back as they were.
CSV_SNAPSHOT = {
    "header": True, "nullValue": r"\N", "emptyValue": "", "escape": '"', "quoteAll": True, "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def snapshot_export(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the snapshot folder ``target`` by all rows of ``df`` in ``fmt``; returns the snapshot read back."""
    options = CSV_SNAPSHOT if fmt == "csv" else {}
    replace_table(df, target, fmt, **options)
    return df.sparkSession.read.schema(df.schema).format(fmt).options(**options).load(target)


def month_partitioned_export(df: DataFrame, target: str, date_col: str = "date") -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``month`` (yyyy-MM of ``date_col``); returns what was written.

    Rows are rebalanced on the month before writing: each task writes few
    files, and adaptive execution splits a month holding a large share of
    the rows over several writers instead of one.
    """
    with_month = df.withColumn("month", F.date_format(F.col(date_col), "yyyy-MM"))
    with_month.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(target)
    return with_month


# Plain SQL (DuckDB dialect) for tests: what the exports hold.
LANDING_SNAPSHOT_EXPORT_SQL = """
SELECT customer_id, name, surname, gender, birthdate, transaction_amount, date, merchant_name, category
FROM txn_landing
"""

SERVING_SNAPSHOT_EXPORT_SQL = """
SELECT *, strftime(date, '%Y-%m') AS month FROM serving_txn
"""
