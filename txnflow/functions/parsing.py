"""Strict parsing of the text fields found in CSV drops.

Spark's casts are lenient in ways the feed must not be: a string-to-long cast
accepts nothing like ``12.0`` but a string-to-double cast accepts Java forms
such as ``1.5d`` or hexadecimal ``0x1p3``, and a date cast accepts unpadded
months. Each parser below first checks the exact text form with a regular
expression, then converts with ``try_cast`` or ``try_to_date``, so a value
either parses exactly as specified or becomes NULL. Session ANSI mode is left
alone; nothing here raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around numbers: space, tab, LF, CR, FF, VT.
_WS = r"[ \t\n\r\f\x0B]"
_INTEGER = rf"^{_WS}*[+-]?[0-9]+{_WS}*$"
_UNSIGNED_INTEGER = rf"^{_WS}*[0-9]+{_WS}*$"
_DECIMAL = rf"^{_WS}*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_WS}*$"
_NAN = rf"(?i)^{_WS}*[+-]?nan{_WS}*$"
_POS_INF = rf"(?i)^{_WS}*\+?inf(?:inity)?{_WS}*$"
_NEG_INF = rf"(?i)^{_WS}*-inf(?:inity)?{_WS}*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def parse_long(text: Column, allow_sign: bool = True) -> Column:
    """Text to BIGINT: optional sign, ASCII digits, surrounding white space.

    Out-of-range values, decimals such as ``12.0`` and anything else give
    NULL. With ``allow_sign=False`` only unsigned digits are accepted.
    """
    pattern = _INTEGER if allow_sign else _UNSIGNED_INTEGER
    return F.when(text.rlike(pattern), _strip_ws(text).try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Text to DOUBLE: decimal or exponent notation, NaN and Infinity.

    Surrounding white space is allowed; thousands separators, Java suffixes
    and hexadecimal forms give NULL.
    """
    return (
        F.when(text.rlike(_DECIMAL), _strip_ws(text).try_cast("double"))
        .when(text.rlike(_NAN), F.lit(float("nan")))
        .when(text.rlike(_POS_INF), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def parse_iso_date(text: Column) -> Column:
    """Text exactly of the form yyyy-MM-dd naming a real day, else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_blank_name(text: Column) -> Column:
    """True when a name part is NULL or empty once edge spaces are removed.

    Only U+0020 is trimmed, so a lone tab counts as content.
    """
    return text.isNull() | (F.trim(text) == "")


def full_name(first: Column, last: Column) -> Column:
    """Name and surname joined by one space, both kept untrimmed."""
    return F.concat_ws(" ", first, last)


def message_key(customer_id: Column, day: Column) -> Column:
    """Message key ``<customer id>-<yyyy-MM-dd>``; NULL parts are skipped."""
    return F.concat_ws("-", customer_id.cast("string"), F.date_format(day, "yyyy-MM-dd"))


def cast_to_string(col: Column) -> Column:
    """Text of a value: ISO yyyy-MM-dd for dates, UTF-8 for binary payloads."""
    return col.cast("string")


def coerce_date(col: Column) -> Column:
    """A value as DATE without a pattern (dates pass through, bad text becomes NULL)."""
    return col.try_cast("date")
