"""Stateful streaming reports over the topic.

Each report is a streaming aggregation in ``update`` output mode: every
micro-batch emits the new totals of the groups it touched, and a
``foreachBatch`` sink upserts them into a :class:`KeyedTable` under the batch
id, so replays are harmless and a restart on the same checkpoint resumes
from Spark's state store. None uses a watermark: late records are counted
like any other. For state beyond memory, run these queries with the RocksDB
state store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.json_codec import is_json_object, utf8_text
from txnflow.functions.money import money_sum
from txnflow.operators.messages import DECODED_FIELDS, decode_messages
from txnflow.sources.keyed_table import KeyedTable

BATCH_ORDER = ("_batch",)
DEFAULT_TRIGGER = "1 second"


def start_upserting(
    spark: SparkSession,
    aggregated: DataFrame,
    keys: Sequence[str],
    table_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> tuple[StreamingQuery, KeyedTable]:
    """Run a streaming aggregation, upserting changed groups into a keyed table."""
    columns = aggregated.columns
    table = KeyedTable(spark, table_path, keys, columns, BATCH_ORDER)
    table.create(spark.createDataFrame([], aggregated.schema))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_changes(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id)

    query = (
        aggregated.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
    )
    return query, table


def _ok_records(records: DataFrame, keep=("key", "value")) -> DataFrame:
    decoded = decode_messages(records, keep=keep)
    return decoded.where(F.col("status") == "ok")


def dedup_replays(records: DataFrame) -> DataFrame:
    """Per group of byte-equal (key, value) records: the first copy and the number of copies."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    return records.groupBy("key", "value").agg(first, F.count(F.lit(1)).alias("copies")).select(
        "key", "value",
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("timestamp"),
        "copies",
    )


def dedup_replays_text(table: DataFrame) -> DataFrame:
    """Deduplicated records with key and value rendered as UTF-8 text."""
    return table.select(
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
        "partition", "offset", "timestamp", "copies",
    )


def turnover_by_day(records: DataFrame) -> DataFrame:
    """Per purchase date: purchases and turnover of loadable records, replays counted once."""
    ok = _ok_records(records).where(F.col("transaction_amount").isNotNull()).dropDuplicates(["key", "value"])
    return ok.groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"), money_sum(F.col("transaction_amount")).alias("turnover")
    )


def hourly_message_counts(records: DataFrame) -> DataFrame:
    """Per UTC hour of publish time: records, corrupt records and payload bytes."""
    corrupt = ~is_json_object(F.col("value").cast("string"))
    return records.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(corrupt).alias("corrupt"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
    ).select(F.col("window.start").alias("window_start"), "records", "corrupt", "bytes")


def customer_running_totals(records: DataFrame) -> DataFrame:
    """Per customer: purchases, turnover and latest purchase date, replays counted once."""
    ok = _ok_records(records).dropDuplicates(["key", "value"])
    return ok.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        money_sum(F.col("transaction_amount")).alias("turnover"),
        F.max("date").alias("last_date"),
    )


def utc_day(ts) -> F.Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_purchases(records: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Per UTC publish day: loadable records, those more than ``max_lag_days`` late, and the longest lag."""
    ok = _ok_records(records, keep=("timestamp",))
    lagged = ok.withColumn("publish_day", utc_day(F.col("timestamp"))).withColumn(
        "_lag", F.datediff("publish_day", "date")
    )
    return lagged.groupBy("publish_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_lag") > max_lag_days).alias("late"),
        F.max("_lag").cast("int").alias("max_lag"),
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Loadable records as typed rows with their partition, offset and timestamp."""
    return _ok_records(records, keep=("partition", "offset", "timestamp")).select(
        "partition", "offset", "timestamp", *DECODED_FIELDS
    )


def start_archive(records: DataFrame, folder: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append loadable records to a Parquet folder partitioned by processing_date.

    Spark's file sink commits each micro-batch once in its metadata log, so
    a restart never writes a batch twice and readers see only committed
    files. Rows without a processing_date land in Spark's default partition
    for NULL values.
    """
    return (
        archive_rows(records).writeStream.format("parquet").partitionBy("processing_date")
        .option("path", folder).option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger).start()
    )
