"""Column expressions: text parsing, money sums, JSON and CSV field handling.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation and serves batch and
streaming plans alike.
"""

from txnflow.functions.parsing import (
    full_name,
    is_blank_name,
    message_key,
    parse_double,
    parse_iso_date,
    parse_long,
)
from txnflow.functions.money import money_avg, money_sum

__all__ = [
    "full_name",
    "is_blank_name",
    "message_key",
    "money_avg",
    "money_sum",
    "parse_double",
    "parse_iso_date",
    "parse_long",
]
