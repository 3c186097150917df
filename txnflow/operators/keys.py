"""Composite-key rules: reporting key collisions and loading into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parsing import parse_double, parse_iso_date, parse_long
from txnflow.operators.cleaning import CLEAN_TXN_CTE, standardize_raw_columns
from txnflow.schemas import LANDING_COLUMNS, TXN_KEY


def key_violations(clean: DataFrame, keys: Sequence[str] = ("Customer_ID", "Date"), amount: str = "Transaction_Amount") -> DataFrame:
    """Keys a primary key would refuse: held by several rows, or with a NULL part.

    Columns: the key under lower-case names, ``rows`` and ``amounts`` (distinct
    amounts among the rows), showing which purchases keying would lose.
    """
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    grouped = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(amount).alias("amounts"),
        F.max(null_part).alias("_null_part"),
    )
    return grouped.where((F.col("rows") > 1) | F.col("_null_part")).select(
        *[F.col(k).alias(k.lower()) for k in keys], "rows", "amounts"
    )


def type_raw_for_landing(raw: DataFrame) -> DataFrame:
    """Raw text rows typed to the landing schema, keeping ``source_file`` and ``line_no``.

    customer_id as a signed 64-bit integer, NULL when negative; amount as in
    cleaning; date exact yyyy-MM-dd; other fields unchanged.
    """
    raw = standardize_raw_columns(raw)
    customer = parse_long(F.col("customer_id"))
    return raw.select(
        F.when(customer >= 0, customer).alias("customer_id"),
        "name",
        "surname",
        "gender",
        "birthdate",
        parse_double(F.col("transaction_amount")).alias("transaction_amount"),
        parse_iso_date(F.col("date")).alias("date"),
        "merchant_name",
        "category",
        "source_file",
        "line_no",
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``, ties broken by the other columns.

    A single grouped ``max`` over a struct, so Spark combines partial winners
    map-side and a hot key never ships all its rows to one task.
    """
    rest = [c for c in columns if c not in keys and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in (*order_by, *rest)])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys]
    ).select(*columns)


def refused_rows(typed: DataFrame, keys: Sequence[str] = TXN_KEY) -> DataFrame:
    """Incoming rows that cannot be loaded because a key part is NULL."""
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return typed.where(null_part)


def merge_keyed(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = TXN_KEY) -> DataFrame:
    """Existing rows whose key is not incoming, plus all incoming rows (which replace the rest).

    Repeated copies of an existing key collapse to one row. The per-key
    aggregate leaves the existing side hash-partitioned on the key, so the
    anti join that follows adds no further shuffle of it.
    """
    existing = latest_per_key(existing, keys, [], existing.columns)
    kept = existing.join(incoming.select(*keys), list(keys), "left_anti").select(*existing.columns)
    return kept.unionByName(incoming.select(*existing.columns))


def keyed_table_load(existing: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Merge a raw batch into the keyed landing table; returns the new table.

    Rows with a NULL key part are not loaded (see :func:`refused_rows`). Per
    key the row with the greatest (source_file, line_no) wins and replaces
    the existing row in every column. Loading the same batch twice gives
    the same table.
    """
    typed = type_raw_for_landing(raw_batch)
    loadable = typed.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    winners = latest_per_key(loadable, TXN_KEY, ["source_file", "line_no"], [*LANDING_COLUMNS, "source_file", "line_no"])
    return merge_keyed(existing.select(*LANDING_COLUMNS), winners.select(*LANDING_COLUMNS))


# Plain SQL (DuckDB dialect) for tests.
KEY_VIOLATIONS_SQL = CLEAN_TXN_CTE + """
SELECT Customer_ID AS customer_id, Date AS date, count(*) AS rows, count(DISTINCT Transaction_Amount) AS amounts
FROM clean GROUP BY 1, 2 HAVING count(*) > 1 OR Customer_ID IS NULL OR Date IS NULL
"""
