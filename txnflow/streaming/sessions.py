"""Shopping sessions and refunds matched to purchases, kept current from the topic.

Both keep their results in keyed tables: a micro-batch looks up what is known
of the customers it concerns, works out their sessions or matches anew, and
writes what has changed. Nothing is dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import PARTS, added_parts, money_parts, parts_total
from txnflow.operators.messages import DECODED_MESSAGES_CTE, decode_messages
from txnflow.sources.keyed_table import KeyedTable
from txnflow.streaming.stateful import BATCH_ORDER, DEFAULT_TRIGGER

# Folders of the tables' snapshots: micro-batches look up customers.
BUCKETS = 32
SESSION = ("customer_id", "session_start", "session_end", "purchases", *PARTS)
MATCH = (
    "copy_id", "partition", "offset", "customer_id", "date", "merchant_name", "refunded",
    "purchase_partition", "purchase_offset", "purchase_date", "purchase_amount",
)
ENTRY = ("copy_id", "customer_id", "merchant_name", "date", "amount", "partition", "offset")


def _started(stream: DataFrame, load: Callable[[DataFrame, int], None], checkpoint: str, trigger: str, mode: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(load)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that are worked out once for all uses inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _in_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))


# Shopping sessions ---------------------------------------------------------------

def merge_sessions(known: DataFrame, fresh: DataFrame, gap_days: int = 7) -> DataFrame:
    """Sessions that ``fresh`` ones start, extend or join; those that went into another start have no purchases left.

    A session continues while the next purchase is at most ``gap_days`` days
    later. Per customer there are never more rows here than calendar days.
    """
    rows = known.select(*SESSION, F.lit(False).alias("_fresh")).unionByName(fresh.select(*SESSION, F.lit(True).alias("_fresh")))
    in_order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    latest = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_opens", F.coalesce(F.datediff("session_start", latest) > gap_days, F.lit(True)).cast("int"))
    rows = rows.withColumn("_number", F.sum("_opens").over(in_order))
    merged = rows.groupBy("customer_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("purchases").alias("purchases"),
        *added_parts(), F.max("_fresh").alias("_changed"), F.collect_list(F.when(~F.col("_fresh"), F.col("session_start"))).alias("_starts"),
    ).where("_changed")
    gone = merged.withColumn("_old", F.explode("_starts")).where("_old != session_start")
    gone = gone.withColumn("session_start", F.col("_old")).withColumn("purchases", F.lit(0).cast("bigint"))
    return merged.select(*SESSION).unionByName(gone.select(*SESSION))


def start_sessions(
    spark: SparkSession, records: DataFrame, root: str, checkpoint: str, gap_days: int = 7, trigger: str = DEFAULT_TRIGGER, buckets: int = BUCKETS
) -> tuple[StreamingQuery, KeyedTable]:
    """Group each customer's purchases into sessions; copies of a record count once. See :func:`current_sessions`."""
    table = KeyedTable(spark, f"{root}/sessions", ("customer_id", "session_start"), SESSION, BATCH_ORDER, buckets, ("customer_id",))

    def per_day(rows: DataFrame) -> DataFrame:
        days = rows.groupBy("customer_id", F.col("date").alias("session_start")).agg(
            F.count(F.lit(1)).alias("purchases"), *money_parts(F.col("transaction_amount")))
        return days.withColumn("session_end", F.col("session_start")).select(*SESSION)

    purchases = decode_messages(records, keep=("key", "value")).where("status = 'ok'").dropDuplicates(["key", "value"])
    table.create(spark.createDataFrame([], per_day(purchases).schema))

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = per_day(batch).persist()
        try:
            known = table.lookup(fresh, before=batch_id).where("purchases > 0")
            table.write_changes(_in_batch(merge_sessions(known, fresh, gap_days), batch_id), batch_id)
        finally:
            fresh.unpersist()

    return _started(purchases, load, checkpoint, trigger, "append"), table


def current_sessions(table: DataFrame) -> DataFrame:
    """One row per session: customer_id, session_start, session_end, purchases and turnover."""
    return table.where("purchases > 0").select("customer_id", "session_start", "session_end", "purchases", parts_total().alias("turnover"))


# Refunds -------------------------------------------------------------------------

def match_refunds(entries: DataFrame, window_days: int = 365) -> DataFrame:
    """Each refund with the purchase it most likely pays back, if there is one.

    That is a purchase by the customer at the same merchant, of at least the
    refunded amount and at most ``window_days`` before: the latest, then the
    cheapest, then the first in the topic.
    """
    refunds = entries.where("amount < 0").withColumn("refunded", -F.col("amount"))
    bought = entries.where("amount > 0").select(
        F.col("customer_id").alias("_customer"), F.col("merchant_name").alias("_merchant"), F.col("date").alias("purchase_date"),
        F.col("amount").alias("purchase_amount"), F.col("partition").alias("purchase_partition"), F.col("offset").alias("purchase_offset"),
    )
    fits = (
        (F.col("customer_id") == F.col("_customer")) & (F.col("merchant_name") == F.col("_merchant"))
        & (F.col("purchase_date") <= F.col("date")) & (F.col("purchase_date") >= F.date_sub("date", window_days))
        & (F.col("purchase_amount") >= F.col("refunded"))
    )
    rank = F.struct(F.datediff("date", "purchase_date").alias("days"), "purchase_amount", "purchase_partition", "purchase_offset", "purchase_date")
    own = ("copy_id", "partition", "offset", "customer_id", "date", "merchant_name", "refunded")
    best = refunds.join(bought, fits, "left").groupBy(*own).agg(F.min(F.when(F.col("_customer").isNotNull(), rank)).alias("_best"))
    return best.select(*own, *[F.col(f"_best.{c}").alias(c) for c in MATCH[len(own):]])


def start_refund_matching(
    spark: SparkSession, records: DataFrame, root: str, checkpoint: str, window_days: int = 365, trigger: str = DEFAULT_TRIGGER, buckets: int = BUCKETS
) -> tuple[StreamingQuery, KeyedTable]:
    """Match refunds to purchases as either arrives. See :func:`current_matches`.

    Copies of a record count as the one published first, which a later
    micro-batch may still bring; its entry then replaces the earlier one.
    """
    account = ("customer_id", "merchant_name")
    known = KeyedTable(spark, f"{root}/entries", ("copy_id",), ENTRY, BATCH_ORDER, buckets, account)
    matches = KeyedTable(spark, f"{root}/matches", ("copy_id",), MATCH, BATCH_ORDER)
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    copies = records.groupBy("key", "value").agg(first)

    def entries(rows: DataFrame) -> DataFrame:
        decoded = decode_messages(rows, keep=("key", "value", "_first")).where("status = 'ok'")
        # The length of the key keeps it apart from the value.
        copy_id = F.sha2(F.concat(F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string").cast("binary"), F.coalesce("key", F.lit(b"")), "value"), 256)
        found = decoded.select(
            copy_id.alias("copy_id"), *account, "date", F.col("transaction_amount").alias("amount"), "_first.partition", "_first.offset")
        return found.where(F.abs("amount") < float("inf"))

    empty = spark.createDataFrame([], entries(copies).schema)
    known.create(empty)
    matches.create(match_refunds(empty, window_days))

    def load(batch: DataFrame, batch_id: int) -> None:
        with _kept(_in_batch(entries(batch), batch_id)) as fresh:
            # Of the accounts in the batch, only those with a refund, new or known, have anything to match.
            refunds = known.lookup(fresh, before=batch_id).unionByName(fresh.select(*ENTRY)).where("amount < 0")
            with _kept(refunds.select(*account).distinct()) as refunded, _kept(known.lookup(refunded, before=batch_id, fresh=fresh)) as concerned:
                matches.write_changes(_in_batch(match_refunds(concerned, window_days), batch_id), batch_id)
            # The batch has one row per key and value. Written last, so that no task buffers a file beside the stream's state.
            known.write_changes(fresh, batch_id, one_per_key=True)

    return _started(copies, load, checkpoint, trigger, "update"), matches


def current_matches(table: DataFrame) -> DataFrame:
    """One row per refund, with the matched purchase or NULLs."""
    return table.select(*MATCH[1:])


# Plain SQL (DuckDB dialect) for tests.
STREAM_SHOPPING_SESSIONS_SQL = DECODED_MESSAGES_CTE + """
, bought AS (SELECT DISTINCT key, value, customer_id, date, transaction_amount FROM decoded WHERE status = 'ok'),
flagged AS (SELECT *, coalesce(date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) > 7, true) AS opens FROM bought),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY date) AS number FROM flagged)
SELECT customer_id, min(date) AS session_start, max(date) AS session_end, count(*) AS purchases, sum(transaction_amount) AS turnover
FROM numbered GROUP BY customer_id, number
"""

STREAM_REFUND_MATCHING_SQL = DECODED_MESSAGES_CTE + """
, p AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1),
a AS (SELECT * FROM p WHERE status = 'ok' AND isfinite(transaction_amount))
SELECT r."partition", r."offset", r.customer_id, r.date, r.merchant_name, -r.transaction_amount AS refunded,
       b."partition" AS purchase_partition, b."offset" AS purchase_offset, b.date AS purchase_date, b.transaction_amount AS purchase_amount
FROM a r LEFT JOIN a b ON b.customer_id = r.customer_id AND b.merchant_name = r.merchant_name AND b.date BETWEEN r.date - 365 AND r.date
  AND b.transaction_amount > 0 AND b.transaction_amount >= -r.transaction_amount
WHERE r.transaction_amount < 0
QUALIFY row_number() OVER (PARTITION BY r."partition", r."offset" ORDER BY b.date DESC, b.transaction_amount, b."partition", b."offset") = 1
"""
