"""Topics: Kafka, or a folder of Parquet record files with the same schema.

A :class:`Topic` names either a Kafka topic with caller-given connection
options (``kafka.bootstrap.servers``, security settings and so on) or a
folder whose Parquet files hold records in the schema of Spark's Kafka
source (key, value, topic, partition, offset, timestamp, timestamp_type).
The folder form needs no broker and is what the tests use; both forms give
the same DataFrames to the rest of the library.

Starting offsets follow Kafka's meaning: ``earliest`` reads every record,
``latest`` skips the records present when the query first starts. For a
folder topic, ``latest`` is emulated by saving the highest offset per
partition next to the query's checkpoint at first start and reading only
records above it; a restart reuses the saved marker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.schemas import MESSAGE_SCHEMA
from txnflow.sources import fs

# Partitions of a folder topic created by this library.
DEFAULT_TOPIC_PARTITIONS = 6


@dataclass(frozen=True)
class Topic:
    """A Kafka topic (``kafka_options`` set) or a folder topic (``folder`` set)."""

    name: str
    kafka_options: dict[str, str] = field(default_factory=dict)
    folder: str | None = None
    file_filter: str | None = None
    partitions: int = DEFAULT_TOPIC_PARTITIONS
    # Least number of partitions a Kafka micro-batch is read into, by splitting offset ranges.
    min_partitions: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.folder is None


def stored_topic(spark: SparkSession, name: str, path: str) -> Topic:
    """The folder topic whose records are the table at ``path``, a folder of part files or a single file.

    Spark streams folders only, so a single file is read from its folder by its name.
    """
    if fs.is_folder(spark, path):
        return Topic(name, folder=path)
    folder, file_name = path.rsplit("/", 1)
    return Topic(name, folder=folder, file_filter=file_name)


def _folder_reader(spark: SparkSession, topic: Topic, stream: bool):
    reader = (spark.readStream if stream else spark.read).schema(MESSAGE_SCHEMA)
    if topic.file_filter:
        reader = reader.option("pathGlobFilter", topic.file_filter)
    return reader


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of the topic as a batch DataFrame."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka").options(**topic.kafka_options)
            .option("subscribe", topic.name).option("startingOffsets", "earliest").load()
        )
    return _folder_reader(spark, topic, stream=False).parquet(topic.folder)


def _latest_marker(spark: SparkSession, topic: Topic, checkpoint: str) -> DataFrame:
    """Highest offset per partition at the query's first start, saved beside its checkpoint."""
    marker = f"{checkpoint.rstrip('/')}_start_offsets"
    if not fs.exists(spark, f"{marker}/_SUCCESS"):
        present = read_topic(spark, topic).groupBy("partition").agg(F.max("offset").alias("_start"))
        present.write.mode("overwrite").parquet(marker)
    return spark.read.parquet(marker)


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the topic as a streaming DataFrame.

    ``checkpoint`` is the checkpoint folder of the query that will consume
    the stream; a folder topic keeps its ``latest`` marker beside it.
    """
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**topic.kafka_options)
        if topic.min_partitions:
            reader = reader.option("minPartitions", topic.min_partitions)
        return reader.option("subscribe", topic.name).option("startingOffsets", starting_offsets).load()
    reader = _folder_reader(spark, topic, stream=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(topic.folder)
    if starting_offsets == "earliest":
        return records
    if starting_offsets != "latest":
        raise ValueError("starting_offsets must be 'earliest' or 'latest' for a folder topic")
    start = F.broadcast(_latest_marker(spark, topic, checkpoint))
    return records.join(start, "partition", "left").where(
        F.col("_start").isNull() | (F.col("offset") > F.col("_start"))
    ).drop("_start").select(*MESSAGE_SCHEMA.fieldNames())


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append ``key``/``value`` rows to the topic.

    Kafka assigns partitions and offsets itself. A folder topic places each
    key in partition ``hash(key) mod partitions`` and numbers the new records
    after the highest offset already present, so offsets grow within every
    partition, with gaps.
    """
    payload = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if topic.is_kafka:
        payload.write.format("kafka").options(**topic.kafka_options).option("topic", topic.name).save()
        return
    write_folder_records(payload, topic)


def write_folder_records(payload: DataFrame, topic: Topic, row_id: str | None = None) -> None:
    """Append key/value rows to a folder topic as complete records."""
    from txnflow.operators.chunking import number_rows

    spark = payload.sparkSession
    if fs.exists(spark, topic.folder):
        base = read_topic(spark, topic).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).scalar()
    else:
        base = F.lit(0)
    numbered = payload if row_id else number_rows(payload)
    records = numbered.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(topic.partitions)).cast("int").alias("partition"),
        (base + F.col(row_id or "_row_id")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    records.write.mode("append").parquet(topic.folder, compression="zstd")
