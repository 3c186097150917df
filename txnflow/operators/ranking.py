"""Ranking helpers that stay parallel when one group is very large.

A window partitioned by a low-cardinality column (a year, or no column at
all) sends the whole group to one task. These helpers first rank within
hash buckets of the group, keep only local winners, and rank the survivors
globally, which gives exactly the same result as one window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per group for the first ranking stage.
DEFAULT_BUCKETS = 64


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    entity_cols: Sequence[str],
    value_col: str,
    k: int,
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank by ``value_col`` (descending) within ``group_cols`` is at most ``k``.

    rank = 1 + the number of rows of the group with a strictly greater value,
    so ties at the cut are all kept. ``df`` holds one row per entity and group.
    Exactness: a row whose true rank is at most k also ranks at most k in its
    bucket, and a row with true rank above k is preceded in the survivors by
    at least k strictly greater rows.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in entity_cols]), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(value_col).desc())
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    spec = Window.orderBy(F.col(value_col).desc())
    if group_cols:
        spec = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return survivors.withColumn(rank_col, F.rank().over(spec)).where(F.col(rank_col) <= k)


def exact_running_sum(value: Column, window) -> Column:
    """Running sum of exact money totals over ``window``, as DOUBLE.

    Finite values are summed as DECIMAL so the last running value equals the
    exact grand total; a frame holding NaN or infinity falls back to DOUBLE.
    """
    non_finite = F.isnan(value) | value.isin(float("inf"), float("-inf"))
    exact = F.sum(value.try_cast("decimal(38,6)")).over(window).cast("double")
    return F.when(F.count_if(non_finite).over(window) > 0, F.sum(value).over(window)).otherwise(exact)
