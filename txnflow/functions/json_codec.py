"""JSON encoding and decoding of transaction messages.

Encoding writes the nine clean fields in table order with Spark's
``to_json``: NULL fields are omitted, dates are yyyy-MM-dd strings and text
keeps its original Unicode. Spark quotes non-finite doubles, so an infinite
amount is rewritten to the bare ``Infinity`` / ``-Infinity`` token.

Decoding is lenient per field and strict per record: the text must be one
complete JSON object (checked with ``try_parse_json``), field names match
case-sensitively, extra fields are ignored, and a field of the wrong JSON
type (such as a quoted id) is NULL. Dates must be exact yyyy-MM-dd text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parsing import parse_iso_date
from txnflow.schemas import CLEAN_COLUMNS

# Payload fields as read: dates stay text so they can be parsed strictly.
PAYLOAD_DDL = (
    "Customer_ID BIGINT, FullName STRING, Gender STRING, Transaction_Amount DOUBLE, "
    "Birthdate STRING, Date STRING, Merchant_Name STRING, Category STRING, processing_date STRING"
)
_DATE_FIELDS = ("Birthdate", "Date", "processing_date")
_TEXT_FIELDS = ("FullName", "Gender", "Merchant_Name", "Category")

# Matches the encoded fields ahead of the amount, so only the real field is rewritten.
_AMOUNT_PREFIX = (
    r'^(\{(?:"Customer_ID":-?[0-9]+,)?(?:"FullName":"(?:[^"\\]|\\.)*+",)?'
    r'(?:"Gender":"(?:[^"\\]|\\.)*+",)?)"Transaction_Amount":"(-?Infinity)"'
)


def encode_json(*cols: str) -> Column:
    """JSON object of the given columns (default: the nine clean fields)."""
    names = cols or CLEAN_COLUMNS
    text = F.to_json(F.struct(*[F.col(c) for c in names]), {"dateFormat": "yyyy-MM-dd"})
    if "Transaction_Amount" not in names:
        return text
    amount = F.col("Transaction_Amount")
    bare = F.regexp_replace(text, _AMOUNT_PREFIX, '$1"Transaction_Amount":$2')
    return F.when(amount.isin(float("inf"), float("-inf")), bare).otherwise(text)


def _standard_json(text: Column) -> Column:
    """The text with bare NaN/Infinity number tokens replaced by 0, for strict parsers."""
    return F.regexp_replace(text, r"(:\s*)-?(?:Infinity|NaN)(\s*[,}])", "$1 0$2")


def _json_object_test(text: Column, standard: Column, closers: Column) -> Column:
    wrap = closers + 1
    wrapped = F.concat(F.repeat(F.lit("["), wrap), standard, F.repeat(F.lit("]"), wrap))
    single = F.json_array_length(F.concat(F.lit("["), standard, F.lit("]"))) == 1
    bounded = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    valid = F.try_parse_json(wrapped).isNotNull() & single & bounded
    return F.coalesce(valid, F.lit(False))


def _closers_outside_strings(standard: Column) -> Column:
    outside = F.regexp_replace(standard, r'"(?:[^"\\]|\\.)*+"', "")
    return F.length(outside) - F.length(F.regexp_replace(outside, r"[\]}]", ""))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so the text is also parsed wrapped in more brackets than it has
    closing brackets outside strings, and the text must end with ``}``: any
    trailing content then either breaks the wrapper or leaves it open.
    ``json_array_length`` of the text in one bracket pair must be 1, which
    rules out a list of several values. Bare NaN and Infinity number
    tokens, which the encoder writes for non-finite amounts, are accepted.
    """
    standard = _standard_json(text)
    return _json_object_test(text, standard, _closers_outside_strings(standard))


def with_decoded_payload(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_object`` (is one JSON object) and the nine payload fields.

    Each step is its own projection, so the object test and the JSON parse
    run once per record; Spark does not merge projections when that would
    repeat an expensive expression.
    """
    staged = df.select(*keep, F.col(text).alias("_text"))
    staged = staged.select(*keep, "_text", _standard_json(F.col("_text")).alias("_std"))
    staged = staged.select(
        *keep, "_text", "_std", _closers_outside_strings(F.col("_std")).alias("_closers"),
        F.from_json(F.col("_text"), PAYLOAD_DDL).alias("_raw"),
        F.try_parse_json(F.col("_std")).alias("_v"),
    )
    staged = staged.select(
        *keep, _json_object_test(F.col("_text"), F.col("_std"), F.col("_closers")).alias("_object"), "_raw", "_v"
    )
    fields = []
    for name in CLEAN_COLUMNS:
        value = F.col("_raw")[name]
        if name in _DATE_FIELDS:
            value = parse_iso_date(value)
        elif name == "Transaction_Amount":
            # from_json also reads a quoted "NaN" or "Infinity" as a number; only a bare one counts.
            json_type = F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{name}", "variant"))
            value = F.when(json_type != "STRING", value)
        elif name in _TEXT_FIELDS:
            # from_json renders a number or boolean as text; only a JSON string counts.
            json_type = F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{name}", "variant"))
            value = F.when(json_type == "STRING", value)
        fields.append(F.when(F.col("_object"), value).alias(name))
    return staged.select(*keep, "_object", *fields)


def utf8_text(data: Column) -> Column:
    """Binary to UTF-8 text with invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
