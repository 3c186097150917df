"""Bounded-memory estimates for dashboards at scale.

Each estimate is a mergeable sketch that Spark builds per task and combines
map-side, so memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.filters import filter_date_range

# Logarithm of the sketch's buckets: with 16,384 of them a small count is exact
# or nearly so, and a large one deviates by about 0.8 percent.
DISTINCT_LOG_BUCKETS = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter sketch size; its count error is about 3.5 * N / size.
HEAVY_HITTER_ITEMS = 20_000


def _distinct(name: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(name, DISTINCT_LOG_BUCKETS)).cast("double")


def approx_distinct_customers_daily(df: DataFrame) -> DataFrame:
    """Per day: estimated distinct customer_id (HyperLogLog)."""
    return df.groupBy("date").agg(
        _distinct("customer_id").alias("approx_customers")
    )


def approx_distinct_customers_monthly_by_category(df: DataFrame) -> DataFrame:
    """Per calendar month and category: estimated distinct customer_id."""
    return (
        df.where(F.col("category").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"), "category")
        .agg(_distinct("customer_id").alias("approx_customers"))
    )


def approx_amount_quantiles(df: DataFrame) -> DataFrame:
    """Per category: exact count and approximate 50th, 90th and 99th percentile amounts."""
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        df.where(F.col("category").isNotNull() & F.col("transaction_amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_merchants(df: DataFrame, min_share: float = 0.01, tolerance: float = 0.005) -> DataFrame:
    """Merchants holding at least ``min_share`` of purchases, from a frequent-items sketch.

    Every merchant at or above ``min_share`` is returned and none below
    ``min_share - tolerance``; estimates are within about 0.0002 * N.
    """
    k = int(2 / min_share)
    cut = min_share - tolerance / 2
    sketch = F.expr(f"approx_top_k(merchant_name, {k}, {HEAVY_HITTER_ITEMS})")
    summary = df.where(F.col("merchant_name").isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), sketch.alias("_top")
    )
    items = summary.select("_n", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= F.col("_n") * cut).select(
        F.col("_item.item").alias("merchant_name"), F.col("_item.count").cast("double").alias("est_purchases")
    )


# Active customers --------------------------------------------------------------

def daily_customer_sketches(df: DataFrame) -> DataFrame:
    """Per day a mergeable sketch of the customers who bought: all that counts over any range of days need."""
    return df.groupBy("date").agg(F.hll_sketch_agg("customer_id", DISTINCT_LOG_BUCKETS).alias("customers"))


def _united(left, right):
    return F.coalesce(F.hll_union(left, right), left, right)


def active_between(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated distinct customers from ``start`` to ``end``, both included, from the daily sketches alone."""
    return filter_date_range(sketches, start, end).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("active"))


def active_customers_rolling(sketches: DataFrame, ranges: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Per day with purchases: estimated distinct customers of the ranges of days that end on it.

    A customer in two merged sketches still counts once, so two overlapping
    stretches of a power of two days make up any range, and stretches double
    from day to day. The window orders one row per calendar day, however many
    customers there are.
    """
    bounds = sketches.agg(F.min("date").alias("_a"), F.max("date").alias("_b")).where("_a is not null")
    days = bounds.select(F.explode(F.sequence("_a", "_b")).alias("date")).join(sketches, "date", "left")
    in_order = Window.orderBy("date")
    stretches = days.withColumnRenamed("customers", "_1")
    length = 1
    while 2 * length <= max(ranges):
        own = F.col(f"_{length}")
        stretches = stretches.withColumn(f"_{2 * length}", _united(own, F.lag(own, length).over(in_order)))
        length *= 2
    counts = []
    for days_back in ranges:
        length = 1 << (days_back.bit_length() - 1)
        own = F.col(f"_{length}")
        both = _united(own, F.lag(own, days_back - length).over(in_order))
        counts.append(F.hll_sketch_estimate(both).cast("double").alias(f"active_{days_back}"))
    return stretches.select("date", F.col("_1").isNotNull().alias("_bought"), *counts).where("_bought").drop("_bought")
