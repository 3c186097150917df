"""Exact money aggregation.

Amounts are stored as DOUBLE but represent whole cents. Summing doubles gives
results that depend on the order partitions are combined in, so sums are
taken over a DECIMAL image of each amount and converted back to DOUBLE at the
end: the result is the exact sum, identical on every run and partitioning.

``strict=True`` is for dashboard figures that must not hide bad data: any
NaN or infinite amount that reaches the aggregate fails the job. Otherwise a
group holding a non-finite amount falls back to the plain DOUBLE sum, which
carries the NaN or infinity through as arithmetic would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits kept after the decimal point when summing; amounts carry cents.
MONEY_SCALE = 6
_DECIMAL = f"decimal(28,{MONEY_SCALE})"


def _non_finite(amount: Column) -> Column:
    return F.isnan(amount) | amount.isin(float("inf"), float("-inf"))


def money_sum(amount: Column, strict: bool = False) -> Column:
    """Aggregate: exact sum of non-NULL amounts as DOUBLE, NULL when none."""
    # Finite amounts too large for the decimal image are summed as doubles, like the others of their group.
    exact = F.sum(amount.try_cast(_DECIMAL)).cast("double")
    unfit = F.count_if(amount.isNotNull() & amount.try_cast(_DECIMAL).isNull()) > 0
    if strict:
        refused = F.raise_error(F.lit("non-finite transaction amount in a money total")).cast("double")
        amount = F.when(_non_finite(amount), refused).otherwise(amount)
    return F.when(unfit, F.sum(amount)).otherwise(exact)


def money_avg(amount: Column, strict: bool = False) -> Column:
    """Aggregate: exact sum divided by the number of non-NULL amounts."""
    return F.try_divide(money_sum(amount, strict), F.count(amount).cast("double"))


# What running totals keep of amounts: all of it adds up, and can be taken away again without a trace.
PARTS = ("amounts", "exact", "nans", "highs", "lows", "overlong", "overlong_sum")


def money_parts(amount: Column, sign: Column | int = 1) -> list[Column]:
    """Aggregates ``PARTS``: what non-NULL amounts add to a total, or take from it with ``sign`` -1."""
    sign = F.lit(sign) if isinstance(sign, int) else sign
    exact = amount.try_cast(_DECIMAL)
    high, low = amount == float("inf"), amount == float("-inf")
    overlong = amount.isNotNull() & exact.isNull() & ~F.isnan(amount) & ~high & ~low
    counts = {"amounts": amount.isNotNull(), "nans": F.isnan(amount), "highs": high, "lows": low, "overlong": overlong}
    parts = {name: F.sum(F.when(condition, sign).otherwise(0)) for name, condition in counts.items()}
    parts["exact"] = F.coalesce(F.sum(exact * sign), F.lit(0)).cast(f"decimal(38,{MONEY_SCALE})")
    parts["overlong_sum"] = F.sum(F.when(overlong, amount * sign).otherwise(0.0))
    return [parts[name].alias(name) for name in PARTS]


def added_parts() -> list[Column]:
    """Aggregates ``PARTS`` over rows that hold such parts."""
    sums = {name: F.sum(name) for name in PARTS}
    sums["exact"] = sums["exact"].cast(f"decimal(38,{MONEY_SCALE})")
    # Doubles do not cancel out exactly, so an empty sum starts again from zero.
    sums["overlong_sum"] = F.when(sums["overlong"] > 0, sums["overlong_sum"]).otherwise(0.0)
    return [column.alias(name) for name, column in sums.items()]


def parts_total() -> Column:
    """The total as DOUBLE that a row of ``PARTS`` stands for, NULL without amounts."""
    both = (F.col("highs") > 0) & (F.col("lows") > 0)
    return (
        F.when(F.col("amounts") == 0, None)
        .when((F.col("nans") > 0) | both, float("nan"))
        .when(F.col("highs") > 0, float("inf"))
        .when(F.col("lows") > 0, float("-inf"))
        .otherwise(F.col("exact").cast("double") + F.col("overlong_sum"))
    )
