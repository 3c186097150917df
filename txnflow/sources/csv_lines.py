"""CSV exports held as a table of text lines: splitting, typing and quarantine.

Input columns: ``source_file``, ``line_no`` and ``line`` (the text without its
line feed). Every line is handled on its own, so the work is a single
narrow stage with no shuffle, and field splitting runs as Java regular
expressions inside Spark's generated code rather than in Python.

Line rules: a leading byte-order mark and a trailing carriage return are
removed; blank lines and lines equal to the header are skipped. Fields are
separated by commas outside double quotes. A field that starts with a quote
is quoted: it runs to the next quote not doubled, keeps commas, turns each
doubled quote into one, and any text after the closing quote up to the next
comma is appended as is. A quote elsewhere is an ordinary character. An
empty field, quoted or not, is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parsing import parse_double, parse_iso_date, parse_long
from txnflow.schemas import CSV_HEADER, LANDING_COLUMNS, TXN_KEY
from txnflow.operators.keys import latest_per_key

HEADER_LINE = ",".join(CSV_HEADER)
FIELD_COUNT = len(CSV_HEADER)

# One field after the separating comma: quoted (possessive, so a quote run
# is never re-split) followed by trailing text, or unquoted text.
_FIELD_TOKEN = r',("(?:[^"]|"")*+"[^,]*|[^,]*)'
_QUOTED_FIELD = r'^"((?:[^"]|"")*+)"(.*)$'


def tidy_line(line) -> F.Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line) -> F.Column:
    """Raw field tokens of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_TOKEN), 1)


def _field_value(token) -> F.Column:
    quoted = F.concat(
        F.replace(F.regexp_extract(token, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(token, _QUOTED_FIELD, 2),
    )
    value = F.when(token.startswith('"'), quoted).otherwise(token)
    return F.when(value != "", value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into fields and classify it.

    Adds ``fields`` (array of field values, NULL for empty), ``field_count``
    and ``line_status``: 'ok', 'unclosed_quote' or 'field_count'. Blank and
    header lines are removed.
    """
    tidy = lines.withColumn("_text", tidy_line(F.col("line")))
    data = tidy.where((F.trim(F.col("_text")) != "") & (F.col("_text") != HEADER_LINE))
    tokens = data.withColumn("_tokens", split_fields(F.col("_text")))
    unclosed = F.exists("_tokens", lambda t: t.startswith('"') & ~t.rlike(_QUOTED_FIELD))
    status = (
        F.when(unclosed, "unclosed_quote")
        .when(F.size("_tokens") != FIELD_COUNT, "field_count")
        .otherwise("ok")
    )
    # A one-element inline keeps callers' filters on line_status above the
    # splitting instead of pushing them below it, which would split twice.
    row = F.struct(
        *[F.col(c) for c in lines.columns],
        F.transform("_tokens", _field_value).alias("fields"),
        F.size("_tokens").alias("field_count"),
        status.alias("line_status"),
    )
    return tokens.select(F.inline(F.array(row)))


def csv_reject_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that do not split into nine fields, with ``reason`` and ``fields`` found."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("line_status") != "ok").select(
        "source_file",
        "line_no",
        "line",
        F.col("line_status").alias("reason"),
        F.when(F.col("line_status") == "field_count", F.col("field_count")).cast("int").alias("fields"),
    )


def typed_landing_rows(lines: DataFrame) -> DataFrame:
    """Nine-field lines typed by position into the landing schema, with file and line number.

    customer_id: unsigned digits with surrounding white space, at most
    2^63-1; transaction_amount as in cleaning; date exact yyyy-MM-dd; other
    fields text. A field failing its type is NULL.
    """
    f = F.col("fields")
    return parse_lines(lines).where(F.col("line_status") == "ok").select(
        "source_file",
        "line_no",
        parse_long(f[0], allow_sign=False).alias("customer_id"),
        f[1].alias("name"),
        f[2].alias("surname"),
        f[3].alias("gender"),
        f[4].alias("birthdate"),
        parse_double(f[5]).alias("transaction_amount"),
        parse_iso_date(f[6]).alias("date"),
        f[7].alias("merchant_name"),
        f[8].alias("category"),
    )


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Every line that cannot load into the landing table, with file, line number and reason.

    Reasons: 'unclosed_quote' and 'field_count' from splitting, 'null_key'
    when customer_id or date is missing after typing.
    """
    bad_shape = csv_reject_quarantine(lines).select("source_file", "line_no", "reason")
    no_key = (
        typed_landing_rows(lines)
        .where(F.col("customer_id").isNull() | F.col("date").isNull())
        .select("source_file", "line_no", F.lit("null_key").alias("reason"))
    )
    return bad_shape.unionByName(no_key)


def landing_csv_import(lines: DataFrame) -> DataFrame:
    """Landing rows from export lines: one per (customer_id, date), latest (file, line) wins."""
    typed = typed_landing_rows(lines).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    winners = latest_per_key(typed, TXN_KEY, ["source_file", "line_no"], [*LANDING_COLUMNS, "source_file", "line_no"])
    return winners.select(*LANDING_COLUMNS)
