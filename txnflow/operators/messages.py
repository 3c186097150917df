"""Decoding and auditing of topic records.

These transforms are row-wise, so the same code serves a batch read of the
topic and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_codec import utf8_text, with_decoded_payload
from txnflow.functions.parsing import cast_to_string
from txnflow.schemas import CLEAN_COLUMNS

DECODED_FIELDS = tuple(c.lower() for c in CLEAN_COLUMNS)


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of struct column ``col`` to top-level columns."""
    return df.select(f"{col}.*")


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed fields under lower-case names plus ``status`` for each topic record.

    status is 'corrupt' when the value is not one complete JSON object,
    'no_key' when customer_id or date is missing, else 'ok'.

    The decoded row comes out of a one-element ``inline``: Spark keeps
    filters on a generator's output above the generator, so a caller's
    ``status = 'ok'`` does not push the JSON parsing into a second,
    pre-filter evaluation.
    """
    with_text = records.select(*keep, cast_to_string(F.col("value")).alias("_value_text"))
    decoded = with_decoded_payload(with_text, "_value_text", list(keep))
    status = (
        F.when(~F.col("_object"), "corrupt")
        .when(F.col("Customer_ID").isNull() | F.col("Date").isNull(), "no_key")
        .otherwise("ok")
    )
    row = F.struct(
        *[F.col(c) for c in keep], *[F.col(c).alias(c.lower()) for c in CLEAN_COLUMNS], status.alias("status")
    )
    return decoded.select(F.inline(F.array(row)))


def message_rejects(records: DataFrame) -> DataFrame:
    """Records the ingest cannot load, with key and value as text and their status."""
    audited = decode_messages(records, keep=("partition", "offset", "timestamp", "key", "value"))
    return audited.where(F.col("status") != "ok").select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "status",
    )


def message_key_conflicts(records: DataFrame) -> DataFrame:
    """Keys published with two or more distinct non-NULL payloads."""
    return (
        records.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("value").alias("payloads"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("payloads") >= 2)
        .select(utf8_text(F.col("key")).alias("key"), "records", "payloads", "first_ts", "last_ts")
    )


# Plain SQL (DuckDB dialect) for tests.
MESSAGE_KEY_CONFLICTS_SQL = """
SELECT decode(key) AS key, count(*) AS records, count(DISTINCT value) AS payloads,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM txn_messages WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT value) >= 2
"""

# Every topic record decoded, as a CTE named decoded: a field of the wrong
# JSON type is NULL, dates must be exact yyyy-MM-dd text.
DECODED_MESSAGES_CTE = """
WITH t AS (SELECT "partition", "offset", "timestamp", key, value, decode(value) AS txt FROM txn_messages),
o AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT', false) AS obj FROM t),
j AS (SELECT *, CASE WHEN obj THEN txt END AS js FROM o),
f AS (
  SELECT "partition", "offset", "timestamp", key, value, obj,
    CASE WHEN json_type(js, '$.Customer_ID') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(js, '$.Customer_ID') AS BIGINT) END AS customer_id,
    CASE WHEN json_type(js, '$.FullName') = 'VARCHAR' THEN json_extract_string(js, '$.FullName') END AS fullname,
    CASE WHEN json_type(js, '$.Gender') = 'VARCHAR' THEN json_extract_string(js, '$.Gender') END AS gender,
    CASE WHEN json_type(js, '$.Transaction_Amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(js, '$.Transaction_Amount') AS DOUBLE) END AS transaction_amount,
    CASE WHEN json_type(js, '$.Birthdate') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(js, '$.Birthdate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(js, '$.Birthdate') AS DATE) END AS birthdate,
    CASE WHEN json_type(js, '$.Date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(js, '$.Date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(js, '$.Date') AS DATE) END AS date,
    CASE WHEN json_type(js, '$.Merchant_Name') = 'VARCHAR' THEN json_extract_string(js, '$.Merchant_Name') END AS merchant_name,
    CASE WHEN json_type(js, '$.Category') = 'VARCHAR' THEN json_extract_string(js, '$.Category') END AS category,
    CASE WHEN json_type(js, '$.processing_date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(js, '$.processing_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(js, '$.processing_date') AS DATE) END AS processing_date
  FROM j),
decoded AS (
  SELECT *, CASE WHEN NOT obj THEN 'corrupt' WHEN customer_id IS NULL OR date IS NULL THEN 'no_key' ELSE 'ok' END AS status
  FROM f)
"""

MESSAGE_DECODE_AUDIT_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", customer_id, fullname, gender, transaction_amount, birthdate, date,
       merchant_name, category, processing_date, status
FROM decoded
"""

INGEST_REJECTS_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value, status
FROM decoded WHERE status <> 'ok'
"""
