"""Cleaning of raw transaction rows into the nine-column clean table.

The clean plan is one narrow, shuffle-free pipeline (filter, parse, project,
drop incomplete rows) that Spark fuses into a single code-generated stage
right behind the scan, so it scales linearly with the input and never moves a
row between executors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parsing import (
    full_name,
    is_blank_name,
    parse_double,
    parse_iso_date,
    parse_long,
)
from txnflow.schemas import CLEAN_COLUMNS, HEADER_TO_RAW

# Order in which clean_rejects reports the first failed rule.
REJECT_REASONS = (
    "blank_name",
    "bad_customer_id",
    "missing_gender",
    "bad_amount",
    "bad_birthdate",
    "bad_date",
    "missing_merchant",
    "missing_category",
)


def run_date_column(run_date: str | _dt.date | Column | None) -> Column:
    """The processing date: the given day or column, or the session's current date."""
    if run_date is None:
        return F.current_date()
    if isinstance(run_date, Column):
        return run_date.cast("date")
    return F.lit(str(run_date)).cast("date")


def standardize_raw_columns(df: DataFrame) -> DataFrame:
    """Rename CSV header names (``Customer ID``...) to snake-case raw fields."""
    present = {c: HEADER_TO_RAW[c] for c in df.columns if c in HEADER_TO_RAW}
    return df.withColumnsRenamed(present) if present else df


def filter_non_blank(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose given columns are non-NULL and non-empty after trimming spaces."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_blank_name(F.col(c))
    return df.where(cond)


def cast_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Parse text columns strictly into ``bigint`` or ``double`` (bad text becomes NULL)."""
    parsers = {"bigint": parse_long, "long": parse_long, "double": parse_double}
    return df.withColumns({c: parsers[t](F.col(c)) for c, t in types.items()})


def parse_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse yyyy-MM-dd text columns into DATE; anything else becomes NULL."""
    return df.withColumns({c: parse_iso_date(F.col(c)) for c in cols})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def project_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.select(*cols)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column or a NaN in a numeric column."""
    return df.na.drop("any")


def stamp_processing_date(df: DataFrame, run_date=None) -> DataFrame:
    return df.withColumn("processing_date", run_date_column(run_date))


def _typed_fields(run_date) -> list[Column]:
    return [
        parse_long(F.col("customer_id")).alias("Customer_ID"),
        full_name(F.col("name"), F.col("surname")).alias("FullName"),
        F.col("gender").alias("Gender"),
        parse_double(F.col("transaction_amount")).alias("Transaction_Amount"),
        parse_iso_date(F.col("birthdate")).alias("Birthdate"),
        parse_iso_date(F.col("date")).alias("Date"),
        F.col("merchant_name").alias("Merchant_Name"),
        F.col("category").alias("Category"),
        run_date_column(run_date).alias("processing_date"),
    ]


def clean_transactions(raw: DataFrame, run_date=None, keep: Iterable[str] = ()) -> DataFrame:
    """Raw text rows to the clean table; one output row per surviving input row.

    A row survives when name and surname are not blank and all nine clean
    fields parse; NaN amounts are dropped, infinite, zero and negative ones
    kept. ``keep`` carries extra raw columns (such as ``source_file``) through
    for lineage reports; they are not part of the completeness check.

    The parsed row comes out of a one-element ``inline`` so the completeness
    filter runs on parsed values instead of being pushed below the parsing,
    which would parse every field twice.
    """
    raw = standardize_raw_columns(raw)
    parsed = F.struct(*_typed_fields(run_date), *[F.col(c) for c in keep])
    typed = filter_non_blank(raw, ["name", "surname"]).select(F.inline(F.array(parsed)))
    return typed.na.drop("any", subset=list(CLEAN_COLUMNS))


def classify_raw(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reject_reason``: the first cleaning rule the row fails.

    The reason is NULL for rows that clean_transactions keeps; otherwise it is
    the first failure in the order of REJECT_REASONS.
    """
    raw = standardize_raw_columns(raw)
    amount = parse_double(F.col("transaction_amount"))
    reason = (
        F.when(is_blank_name(F.col("name")) | is_blank_name(F.col("surname")), "blank_name")
        .when(parse_long(F.col("customer_id")).isNull(), "bad_customer_id")
        .when(F.col("gender").isNull(), "missing_gender")
        .when(amount.isNull() | F.isnan(amount), "bad_amount")
        .when(parse_iso_date(F.col("birthdate")).isNull(), "bad_birthdate")
        .when(parse_iso_date(F.col("date")).isNull(), "bad_date")
        .when(F.col("merchant_name").isNull(), "missing_merchant")
        .when(F.col("category").isNull(), "missing_category")
    )
    return raw.withColumn("reject_reason", reason)


def clean_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning removes, with ``source_file``, ``line_no`` and ``reason``."""
    return (
        classify_raw(raw)
        .where(F.col("reject_reason").isNotNull())
        .select("source_file", "line_no", F.col("reject_reason").alias("reason"))
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: Iterable[str] | None = None) -> list:
    """Print the schema and ``n`` untruncated rows; returns those rows.

    Only ``n`` rows reach the driver. Pass ``order_by`` for a repeatable sample.
    """
    sample = df.orderBy(*order_by) if order_by else df
    rows = sample.limit(n).collect()
    df.printSchema()
    for row in rows:
        print(row)
    return rows


# Plain SQL (DuckDB dialect): the clean rows of txn_raw as a CTE named
# clean, stating the parsing rules with regular expressions. Tests compare
# the Spark jobs built on clean_transactions against queries over it.
CLEAN_TXN_CTE = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(customer_id, '[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*')
         THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END AS p_id,
    CASE WHEN regexp_full_match(transaction_amount, '(?i)[ \t\n\r\f\v]*[+-]?nan[ \t\n\r\f\v]*') THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(transaction_amount, '(?i)[ \t\n\r\f\v]*\+?inf(inity)?[ \t\n\r\f\v]*') THEN 'Infinity'::DOUBLE
         WHEN regexp_full_match(transaction_amount, '(?i)[ \t\n\r\f\v]*-inf(inity)?[ \t\n\r\f\v]*') THEN '-Infinity'::DOUBLE
         WHEN regexp_full_match(transaction_amount, '[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*')
         THEN TRY_CAST(trim(transaction_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS p_amount,
    CASE WHEN regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthdate AS DATE) END AS p_birthdate,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS p_date,
    (name IS NULL OR trim(name, ' ') = '' OR surname IS NULL OR trim(surname, ' ') = '') AS blank_name
  FROM txn_raw),
clean AS (
  SELECT p_id AS Customer_ID, name || ' ' || surname AS FullName, gender AS Gender,
         p_amount AS Transaction_Amount, p_birthdate AS Birthdate, p_date AS Date,
         merchant_name AS Merchant_Name, category AS Category, DATE '2025-06-19' AS processing_date,
         source_file, line_no
  FROM parsed
  WHERE NOT blank_name AND p_id IS NOT NULL AND gender IS NOT NULL AND p_amount IS NOT NULL
    AND NOT isnan(p_amount) AND p_birthdate IS NOT NULL AND p_date IS NOT NULL
    AND merchant_name IS NOT NULL AND category IS NOT NULL)
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_TXN_CTE + """
SELECT Customer_ID, FullName, Gender, Transaction_Amount, Birthdate, Date, Merchant_Name, Category, processing_date
FROM clean
"""

CLEAN_REJECTS_SQL = CLEAN_TXN_CTE + """
SELECT source_file, line_no,
       CASE WHEN blank_name THEN 'blank_name'
            WHEN p_id IS NULL THEN 'bad_customer_id'
            WHEN gender IS NULL THEN 'missing_gender'
            WHEN p_amount IS NULL OR isnan(p_amount) THEN 'bad_amount'
            WHEN p_birthdate IS NULL THEN 'bad_birthdate'
            WHEN p_date IS NULL THEN 'bad_date'
            WHEN merchant_name IS NULL THEN 'missing_merchant'
            WHEN category IS NULL THEN 'missing_category' END AS reason
FROM parsed
WHERE blank_name OR p_id IS NULL OR gender IS NULL OR p_amount IS NULL OR isnan(p_amount)
   OR p_birthdate IS NULL OR p_date IS NULL OR merchant_name IS NULL OR category IS NULL
"""
