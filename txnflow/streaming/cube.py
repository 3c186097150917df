"""Dashboard turnover per day, category and gender, kept current while the stream rewrites purchases.

Each micro-batch finds the serving rows that it replaces, takes them out of
their groups and adds the new rows to theirs. Only figures that can be taken
back are kept: counts and exact sums, with NaN, infinite and overlong amounts
counted apart, so that an amount leaves no trace once it is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import PARTS, added_parts, money_parts, parts_total
from txnflow.operators.keys import latest_per_key
from txnflow.operators.messages import flatten_struct
from txnflow.schemas import SERVING_COLUMNS, TXN_KEY
from txnflow.sources.keyed_table import KeyedTable
from txnflow.sources.topics import Topic, stream_topic
from txnflow.streaming import ingest

GROUP = ("date", "category", "gender")
BATCH_ORDER = ("_batch",)
# Folders of the serving table's snapshots: micro-batches look up served keys.
BUCKETS = 32


def cube_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, GROUP, (*GROUP, *PARTS), BATCH_ORDER)


def current_figures(cube: DataFrame) -> DataFrame:
    """``date``, ``category``, ``gender``, ``purchases`` and ``turnover`` of all groups with purchases."""
    return cube.where("amounts > 0").select(*GROUP, F.col("amounts").alias("purchases"), parts_total().alias("turnover"))


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Per group, what rows with an amount add (sign 1) or take away (sign -1)."""
    amount = F.col("transaction_amount")
    return rows.where(amount.isNotNull()).groupBy(*GROUP).agg(*money_parts(amount, sign))


def make_batch_writer(spark: SparkSession, paths: ingest.IngestPaths, cube_path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that loads one micro-batch and updates the groups it changes.

    It compares with both tables as they were before the batch, so running a
    batch again writes the same rows.
    """
    serving, cube = ingest.serving_table(spark, paths), cube_table(spark, cube_path)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with ingest.loadable_rows(batch, paths.rejects, batch_id) as accepted:
            stored = [*SERVING_COLUMNS, *ingest.ORDER_COLUMNS]
            winners = latest_per_key(accepted, TXN_KEY, ingest.ORDER_COLUMNS, stored)
            served = serving.lookup(winners, with_order=True, before=batch_id).select(
                *TXN_KEY, F.struct(*ingest.ORDER_COLUMNS).alias("_order"), F.struct(*SERVING_COLUMNS).alias("_old")
            )
            order = F.struct(*ingest.ORDER_COLUMNS)
            # An older record may come in a later batch; it changes nothing.
            newer = F.col("_old").isNull() | F.col("_order.offset").isNull() | (order > F.col("_order"))
            changes = winners.join(served, list(TXN_KEY), "left").where(newer).persist()
            try:
                serving.write_changes(changes.select(*stored), batch_id)
                replaced = flatten_struct(changes.where(F.col("_old").isNotNull()), "_old")
                steps = _contributions(changes.select(*SERVING_COLUMNS), 1).unionByName(_contributions(replaced, -1))
                before = cube.lookup(steps, before=batch_id)
                figures = before.unionByName(steps).groupBy(*GROUP).agg(*added_parts())
                cube.write_changes(figures.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id)
            finally:
                changes.unpersist()

    return load_batch


def start_cube(
    spark: SparkSession,
    topic: Topic,
    root: str,
    initial: DataFrame | None = None,
    starting_offsets: str = "earliest",
    trigger: str = ingest.DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> tuple[StreamingQuery, KeyedTable]:
    """Load the topic into the serving table below ``root`` and keep the figures of all its groups.

    ``initial`` is the serving table's content before the first start. The
    second result is the table of figures; see :func:`current_figures`.
    """
    paths = ingest.IngestPaths.under(root, buckets)
    serving = ingest.ensure_serving_table(spark, paths, initial)
    cube = cube_table(spark, f"{root.rstrip('/')}/cube")
    cube.create(_contributions(serving.read(before=0), 1))
    records = stream_topic(spark, topic, paths.checkpoint, starting_offsets, max_files_per_trigger)
    query = (
        records.writeStream.foreachBatch(make_batch_writer(spark, paths, cube.path))
        .option("checkpointLocation", paths.checkpoint).trigger(processingTime=trigger).start()
    )
    return query, cube


# Plain SQL (DuckDB dialect) for tests: the groups of the serving table after every record is loaded.
STREAM_DASHBOARD_CUBE_SQL = f"""
SELECT date, category, gender, count(*) AS purchases, sum(transaction_amount) AS turnover
FROM ({ingest.INGEST_STREAM_UPSERT_SQL}) WHERE transaction_amount IS NOT NULL
GROUP BY date, category, gender
"""
