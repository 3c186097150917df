"""Upkeep of the stored tables: checked loads of daily drops, backfills, and removal of customers who left."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions.parsing import full_name, is_blank_name, parse_iso_date, parse_long
from txnflow.operators.cleaning import CLEAN_TXN_CTE, classify_raw, clean_transactions, run_date_column
from txnflow.operators.messages import decode_messages
from txnflow.operators.quality import drop_date
from txnflow.schemas import RAW_FIELDS, SERVING_COLUMNS, TXN_KEY
from txnflow.sources.csv_lines import typed_landing_rows
from txnflow.sources.parquet import replace_table, table_path

# Checked loads -------------------------------------------------------------------

def drop_checks(rows: DataFrame, min_volume: float = 0.5, max_reject_share: float = 0.1, usual_drops: int = 7) -> DataFrame:
    """Per drop date: its volume, its clean rows, and whether it is 'loaded' or held as 'short' or 'dirty'.

    A drop is short with less than ``min_volume`` of the mean volume of the
    drops before it. Later drops play no part, so a status never changes.
    Input: raw rows with ``drop_date``.
    """
    drops = classify_raw(rows).groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reject_reason").isNull()).alias("clean_rows"))
    # One row per drop date: the calendar bounds what this window puts in order.
    before = Window.orderBy("drop_date").rowsBetween(-usual_drops, -1)
    share = (F.col("rows") - F.col("clean_rows")) / F.col("rows")
    checked = drops.withColumn("reject_share", share).withColumn("usual_rows", F.avg("rows").over(before))
    status = (
        F.when(F.col("rows") < min_volume * F.col("usual_rows"), "short")
        .when(F.col("reject_share") > max_reject_share, "dirty")
        .otherwise("loaded")
    )
    return checked.withColumn("status", status)


def gated_drop_load(spark: SparkSession, raw: DataFrame, root: str, run_date=None, **limits: float) -> DataFrame:
    """Load the clean rows of all drops that pass their checks; returns the checks.

    Below ``root`` are then ``clean`` (partitioned by drop date), ``held``
    (the raw rows of held drops, for review) and ``checks``. Rows delivered
    twice under one file and line count once.
    """
    dated = raw.select(*RAW_FIELDS, "source_file", "line_no").distinct().withColumn("drop_date", drop_date(F.col("source_file")))
    # Finding rows delivered twice shuffles all of them: done once, and kept on disk for the checks and both tables.
    dated = dated.where("drop_date is not null").persist(StorageLevel.DISK_ONLY)
    try:
        replace_table(drop_checks(dated, **limits), f"{root}/checks")
        checks = spark.read.parquet(f"{root}/checks")
        judged = dated.join(checks.select("drop_date", "status"), "drop_date")
        loaded = clean_transactions(judged.where("status = 'loaded'"), run_date, keep=("drop_date",))
        # Adaptive execution splits a very large slice over several writers and merges small ones.
        loaded.hint("rebalance", "drop_date").write.mode("overwrite").partitionBy("drop_date").parquet(f"{root}/clean")
        replace_table(judged.where("status != 'loaded'"), f"{root}/held")
    finally:
        dated.unpersist()
    return checks


# Backfill ------------------------------------------------------------------------

def missing_purchases(landing: DataFrame, serving: DataFrame, run_date=None) -> DataFrame:
    """Landing rows whose key the serving table lacks, as serving rows, with the first cleaning rule they fail."""
    amount = F.col("transaction_amount")
    birthdate = parse_iso_date(F.col("birthdate"))
    reason = (
        F.when(is_blank_name(F.col("name")) | is_blank_name(F.col("surname")), "blank_name")
        .when(F.col("gender").isNull(), "missing_gender")
        .when(amount.isNull() | F.isnan(amount), "bad_amount")
        .when(birthdate.isNull(), "bad_birthdate")
        .when(F.col("merchant_name").isNull(), "missing_merchant")
        .when(F.col("category").isNull(), "missing_category")
    )
    missing = landing.join(serving.select(*TXN_KEY), list(TXN_KEY), "left_anti")
    return missing.select(
        "customer_id", full_name(F.col("name"), F.col("surname")).alias("fullname"), "gender", "transaction_amount",
        birthdate.alias("birthdate"), "date", "merchant_name", "category", run_date_column(run_date).alias("processing_date"), reason.alias("reason"),
    )


def serving_backfill(spark: SparkSession, landing: DataFrame, serving: DataFrame, target: str, refused: str, run_date=None) -> DataFrame:
    """Write the serving table with the landed purchases that it lacked to ``target``; returns it.

    Rows that fail a cleaning rule go to ``refused`` with the reason. Served
    rows stay as they are, so a second run adds nothing.
    """
    missing = missing_purchases(landing, serving, run_date)
    found = missing.where("reason is null").select(*SERVING_COLUMNS)
    replace_table(serving.select(*SERVING_COLUMNS).unionByName(found), target)
    replace_table(missing.where("reason is not null"), refused)
    return spark.read.parquet(target)


# Customers who left --------------------------------------------------------------

def _owners(name: str, table: DataFrame) -> tuple[DataFrame, list[str]]:
    """Customer and purchase date of each row of a table, and the columns that lead back to the row."""
    if name == "txn_raw":
        rows = table.select("customer_id", parse_long(F.col("customer_id")).alias("_customer"), parse_iso_date(F.col("date")).alias("_day"))
        return rows, ["customer_id"]
    if name == "txn_csv_lines":
        return typed_landing_rows(table).select("source_file", "line_no", F.col("customer_id").alias("_customer"), F.col("date").alias("_day")), ["source_file", "line_no"]
    if name == "txn_messages":
        decoded = decode_messages(table, keep=("topic", "partition", "offset"))
        return decoded.select("topic", "partition", "offset", F.col("customer_id").alias("_customer"), F.col("date").alias("_day")), ["topic", "partition", "offset"]
    return table.select("customer_id", F.col("customer_id").alias("_customer"), F.col("date").alias("_day")), ["customer_id"]


# The tables that hold personal data, and what their rows are called in the report.
PERSONAL_TABLES = {
    "txn_raw": "raw_rows", "txn_csv_lines": "csv_rows", "txn_landing": "landing_rows", "txn_messages": "message_rows", "serving_txn": "serving_rows",
}


def inactive_customers(tables: dict[str, DataFrame], cutoff: str = "2024-01-01") -> DataFrame:
    """Customers whose last purchase in any table was before ``cutoff``, with that date and their rows per table."""
    found = None
    for name, table in tables.items():
        rows, _ = _owners(name, table)
        counted = rows.where("_customer is not null").groupBy(F.col("_customer").alias("customer_id")).agg(
            F.max("_day").alias("last_date"), *[(F.count(F.lit(1)) if name == other else F.lit(0).cast("bigint")).alias(c) for other, c in PERSONAL_TABLES.items()])
        found = counted if found is None else found.unionByName(counted)
    sums = [F.sum(c).alias(c) for c in PERSONAL_TABLES.values()]
    return found.groupBy("customer_id").agg(F.max("last_date").alias("last_date"), *sums).where(F.col("last_date") < F.lit(cutoff).cast("date"))


def purge_inactive_customers(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Write all tables anew under ``target_dir`` without customers inactive since ``cutoff``; returns who was removed.

    Rows without a readable customer id belong to nobody and stay.
    """
    report = f"{target_dir.rstrip('/')}/purged"
    replace_table(inactive_customers(tables, cutoff), report)
    gone = spark.read.parquet(report)
    for name, table in tables.items():
        rows, place = _owners(name, table)
        removed = rows.join(gone.select(F.col("customer_id").alias("_customer")), "_customer").select(*place).distinct()
        replace_table(table.join(removed, place, "left_anti").select(*table.columns), table_path(target_dir, name))
    return gone


# Plain SQL (DuckDB dialect) for tests.
GATED_DROP_LOAD_SQL = CLEAN_TXN_CTE.replace("FROM txn_raw)", "FROM (SELECT DISTINCT * FROM txn_raw))") + r"""
, dated AS (
  SELECT TRY_CAST(nullif(regexp_extract(source_file, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS drop_date, clean_row
  FROM (SELECT source_file, 0 AS clean_row FROM parsed UNION ALL SELECT source_file, 1 FROM clean)),
drops AS (
  SELECT drop_date, count(*) FILTER (WHERE clean_row = 0) AS rows, count(*) FILTER (WHERE clean_row = 1) AS clean_rows
  FROM dated WHERE drop_date IS NOT NULL GROUP BY drop_date),
checked AS (
  SELECT *, (rows - clean_rows) / rows AS reject_share,
         avg(rows) OVER (ORDER BY drop_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows FROM drops)
SELECT *, CASE WHEN rows < 0.5 * usual_rows THEN 'short' WHEN reject_share > CAST(0.1 AS DOUBLE) THEN 'dirty' ELSE 'loaded' END AS status FROM checked
"""

SERVING_BACKFILL_SQL = """
SELECT * FROM serving_txn
UNION ALL
SELECT customer_id, name || ' ' || surname, gender, transaction_amount, TRY_CAST(birthdate AS DATE), date, merchant_name, category, DATE '2025-06-19'
FROM txn_landing l
WHERE NOT EXISTS (SELECT 1 FROM serving_txn s WHERE s.customer_id = l.customer_id AND s.date = l.date)
  AND trim(name, ' ') <> '' AND trim(surname, ' ') <> '' AND gender IS NOT NULL AND NOT isnan(transaction_amount)
  AND regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(birthdate AS DATE) IS NOT NULL
  AND merchant_name IS NOT NULL AND category IS NOT NULL
"""
