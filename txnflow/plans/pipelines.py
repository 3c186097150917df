"""Multi-step jobs: daily cleaning, per-drop slices, exports, publishing, end to end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnflow.functions.json_codec import encode_json
from txnflow.functions.parsing import coerce_date, message_key
from txnflow.operators import metrics
from txnflow.operators.changes import DELIVERY_ORDER, purchase_changes
from txnflow.operators.chunking import CHUNK_SIZE, assign_chunks, chunk_sizes, number_rows
from txnflow.operators.cleaning import clean_transactions, preview_rows
from txnflow.operators.filters import slice_rows
from txnflow.operators.quality import drop_date as drop_date_of
from txnflow.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from txnflow.sources.csv_files import csv_scan_text
from txnflow.sources import fs
from txnflow.sources.parquet import replace_table
from txnflow.sources.topics import Topic, publish, write_folder_records
from txnflow.streaming import ingest


def read_raw(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """Raw drops as text rows: a Parquet table of parsed rows, or the CSV files themselves."""
    if input_format == "csv":
        return csv_scan_text(spark, input_path).withColumn("line_no", F.lit(None).cast("bigint"))
    return spark.read.parquet(input_path)


def daily_refresh(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_date=None,
    input_format: str = "parquet",
    preview: int = 5,
) -> DataFrame:
    """Full refresh of the clean table from every raw drop; returns the new table.

    ``output_path`` becomes one Snappy Parquet folder with the new rows only;
    a missing input or failed step raises and leaves the previous table as
    it was. The schema and ``preview`` rows are shown first.
    """
    clean = clean_transactions(read_raw(spark, input_path, input_format), run_date)
    if preview:
        preview_rows(clean, preview)
    replace_table(clean, output_path)
    return spark.read.parquet(output_path)


def _in_drop_folder(drop_date: str) -> F.Column:
    return F.col("source_file").rlike(rf"(^|/){drop_date}/[^/]+$")


def daily_drop_clean(spark: SparkSession, input_path: str, output_path: str, drop_date: str, input_format: str = "parquet", run_date: str | None = None, drops_root: str | None = None) -> DataFrame:
    """Clean one drop date's files into that date's slice of a table partitioned by drop_date.

    Only the folder ``drop_date=<D>`` is replaced; other slices are untouched.
    A date without files gives an empty slice. Returns the slice. Rows are
    stamped with ``run_date``, the drop date unless given. With
    ``drops_root``, the folder of all drop folders, the Parquet scan skips
    the row groups of other dates.
    """
    raw = read_raw(spark, input_path, input_format).where(_in_drop_folder(drop_date))
    if drops_root is not None:
        raw = raw.where(F.col("source_file").startswith(f"{drops_root}/{drop_date}/"))
    clean = clean_transactions(raw, run_date or drop_date)
    clean.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/drop_date={drop_date}")
    return read_drop_slices(spark, output_path).where(F.col("drop_date") == F.lit(drop_date).cast("date"))


def clean_drop_slices(raw: DataFrame) -> DataFrame:
    """Every raw row cleaned with its own drop date as run date, plus ``drop_date``."""
    dated = raw.withColumn("_drop", drop_date_of(F.col("source_file")))
    clean = clean_transactions(dated, F.col("_drop"), keep=("_drop",))
    return clean.withColumnRenamed("_drop", "drop_date").where(F.col("drop_date").isNotNull())


def backfill_drop_slices(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Rebuild the slices of every drop date found in one job; returns the whole table.

    Slices of other dates stay untouched. A slice whose date was delivered
    again without a single valid row ends up empty.
    """
    raw = read_raw(spark, input_path, input_format)
    slices = clean_drop_slices(raw)
    earlier = {name.split("=", 1)[1] for name in fs.list_names(spark, output_path) if name.startswith("drop_date=")}
    # Rebalance on the slice column: adaptive execution splits a very large
    # slice over several writers and merges small ones, so one busy day
    # neither stalls a single task nor leaves thousands of tiny files.
    (
        slices.hint("rebalance", "drop_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("drop_date").parquet(output_path)
    )
    if earlier:
        delivered = raw.select(drop_date_of(F.col("source_file")).alias("drop_date")).distinct()
        void = delivered.join(slices.select("drop_date").distinct(), "drop_date", "left_anti").dropna()
        for date in earlier & {row[0].isoformat() for row in void.collect()}:
            slices.drop("drop_date").where("false").write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/drop_date={date}")
    return read_drop_slices(spark, output_path)


def read_drop_slices(spark: SparkSession, output_path: str) -> DataFrame:
    """The slices of all drop dates, with ``drop_date``; no rows if there are none."""
    schema = StructType([*CLEAN_SCHEMA, StructField("drop_date", StringType())])
    table = spark.read.schema(schema).option("basePath", output_path).parquet(output_path)
    return table.withColumn("drop_date", coerce_date(F.col("drop_date")))


def encode_messages(clean: DataFrame, size: int = CHUNK_SIZE, order_by=None, fields: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Clean rows as numbered chunks of keyed JSON messages: ``chunk_id``, ``key``, ``value``."""
    chunked = assign_chunks(clean, size, order_by)
    return chunked.select(
        "chunk_id",
        message_key(F.col("Customer_ID"), F.col("Date")).alias("key"),
        encode_json(*fields).alias("value"),
        "_row_id",
    )


def publish_in_chunks(
    clean: DataFrame,
    topic: Topic,
    outbox: str,
    size: int = CHUNK_SIZE,
    sequential: bool = False,
    order_by=None,
    keep_key_order: bool = False,
    fields: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Publish the clean table as keyed JSON messages in numbered chunks; returns rows per chunk.

    The messages are first written once to ``outbox`` (Parquet, sorted by row
    id; Zstandard halves what JSON takes), so numbering runs once and every message is sent exactly once per
    run. By default the whole outbox is published in one parallel write;
    ``sequential=True`` sends chunk after chunk in chunk order instead, each
    chunk a separate write reading only its row groups of the outbox.

    With ``keep_key_order`` the parallel write sends the messages of each key
    in their numbered order, so the last one by ``order_by`` also arrives
    last. Kafka keeps that order within a key as long as its producer is
    idempotent, which is its default.
    """
    spark = clean.sparkSession
    encode_messages(clean, size, order_by, fields).sortWithinPartitions("_row_id").write.mode("overwrite").parquet(outbox, compression="zstd")
    staged = spark.read.parquet(outbox)
    if not sequential:
        # One task sends all messages of a key, one after the other.
        _send(staged.repartition("key").sortWithinPartitions("_row_id") if keep_key_order else staged, topic)
    else:
        chunks = staged.agg(F.max("chunk_id")).collect()[0][0] or 0
        for chunk in range(1, chunks + 1):
            _send(slice_rows(staged, (chunk - 1) * size, size), topic)
    sizes = chunk_sizes(staged)
    sizes.write.mode("overwrite").parquet(chunk_report_path(outbox))
    return spark.read.parquet(chunk_report_path(outbox))


def drops_to_serving(
    spark: SparkSession, input_path: str, output_path: str, topic: Topic, root: str, run_date=None, input_format: str = "parquet"
) -> DataFrame:
    """Raw drops to the serving table through the topic; per customer and day the last delivered purchase stands.

    Replaces the clean table at ``output_path``, publishes its rows in
    delivery order and loads the topic into the serving table below ``root``,
    where the rejects, the checkpoint and the outbox are kept too. A run that
    stopped anywhere can be started again: what was sent or loaded before is
    then sent again in the same order and replaced by equal rows.
    """
    raw = read_raw(spark, input_path, input_format)
    # Cleaned once for the table, the sampling of the sort and the sort; kept on disk, as these are all rows.
    clean = clean_transactions(raw, run_date, keep=("source_file", "line_no")).persist(StorageLevel.DISK_ONLY)
    try:
        replace_table(clean.select(*CLEAN_COLUMNS), output_path)
        publish_in_chunks(clean, topic, f"{root}/outbox", order_by=DELIVERY_ORDER, keep_key_order=True)
    finally:
        clean.unpersist()
    return ingest.run_ingest_to_end(spark, topic, ingest.IngestPaths.under(root), starting_offsets="earliest").read()


def publish_changes(spark: SparkSession, clean_with_source: DataFrame, feed_path: str, topic: Topic, outbox: str) -> DataFrame:
    """Write the change feed of the drops as a table and send it to the topic; returns the table.

    Each entry is a message of the usual nine fields, its drop date standing
    for the processing date, and ``change``. A key's entries are sent in drop
    order, so loading the topic by key gives the purchases as last known.
    """
    # A key's changes come in drop order, so numbering them as they come needs no sort of the whole feed.
    numbered = number_rows(purchase_changes(clean_with_source))
    replace_table(numbered.drop("_row_id"), feed_path)
    names = {c.lower(): c for c in CLEAN_COLUMNS}
    entries = numbered.withColumnsRenamed({**names, "drop_date": "processing_date"})
    publish_in_chunks(entries, topic, outbox, keep_key_order=True, fields=(*CLEAN_COLUMNS, "change"))
    return spark.read.parquet(feed_path)


def chunk_report_path(outbox: str) -> str:
    """Where publishing leaves the number of rows of each chunk."""
    return f"{outbox.rstrip('/')}-chunks"


def _send(messages: DataFrame, topic: Topic) -> None:
    if topic.is_kafka:
        publish(messages, topic)
    else:
        write_folder_records(
            messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "_row_id"),
            topic,
            row_id="_row_id",
        )


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox).select("chunk_id", "key", "value")


def dashboard_figures(serving: DataFrame) -> DataFrame:
    """The five dashboard figures in one long table: ``figure``, ``label``, ``value``.

    average_ticket and total_turnover have no label; avg_ticket_by_category_gender
    is labelled 'category / gender'; daily_turnover by the date; category_share
    by the category. NaN and infinite amounts are left out of all of them,
    and ``amounts_left_out`` says how many there were.
    """
    unusable = F.isnan("transaction_amount") | F.col("transaction_amount").isin(float("inf"), float("-inf"))
    left_out = serving.agg(F.count_if(unusable).cast("double"))
    serving = serving.where(unusable.isNull() | ~unusable)
    parts = [
        metrics.average_ticket(serving, strict=True).select(F.lit("average_ticket").alias("figure"), F.lit(None).cast("string").alias("label"), F.col("avg_ticket").alias("value")),
        metrics.total_turnover(serving, strict=True).select(F.lit("total_turnover"), F.lit(None).cast("string"), F.col("turnover")),
        metrics.average_ticket_by_category_gender(serving).select(
            F.lit("avg_ticket_by_category_gender"), F.concat_ws(" / ", "category", "gender"), F.col("avg_ticket")
        ),
        metrics.daily_turnover(serving).select(F.lit("daily_turnover"), F.col("date").cast("string"), F.col("turnover")),
        metrics.category_share(serving).select(F.lit("category_share"), F.col("category"), F.col("share")),
    ]
    parts.append(left_out.select(F.lit("amounts_left_out"), F.lit(None).cast("string"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p.toDF("figure", "label", "value"))
    return result


def load_keyed_batch(spark: SparkSession, table_path: str, raw_batch: DataFrame, refused_path: str | None = None) -> DataFrame:
    """Merge a raw batch into the keyed landing table at ``table_path``; returns the new table.

    The merged table is written beside the one it was read from and then
    takes its place; rows refused for a NULL key part go to ``refused_path``.
    """
    from txnflow.operators.keys import keyed_table_load, refused_rows, type_raw_for_landing

    current = spark.read.parquet(table_path)
    merged = keyed_table_load(current, raw_batch)
    replace_table(merged, table_path)
    if refused_path:
        refused_rows(type_raw_for_landing(raw_batch)).write.mode("overwrite").parquet(refused_path)
    return spark.read.parquet(table_path)


def import_landing_csv(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load export lines as the new keyed landing table and quarantine the rest."""
    from txnflow.sources.csv_lines import landing_csv_import, landing_rejects

    replace_table(landing_csv_import(lines), table_path)
    landing_rejects(lines).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)


def write_clean_rejects(raw: DataFrame, quarantine_path: str) -> None:
    """Write the raw rows cleaning removes, with their reason, to a quarantine folder."""
    from txnflow.operators.cleaning import clean_rejects

    clean_rejects(raw).write.mode("overwrite").parquet(quarantine_path)
