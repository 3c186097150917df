"""Second reading of rejected rows: dates, ids and amounts in other common forms.

Each value in one of these forms is rewritten to the form that cleaning reads,
and the row is then cleaned like any other. So nothing else can pass, and
clean, repaired and still rejected rows together are all raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parsing import parse_iso_date
from txnflow.operators.cleaning import classify_raw, clean_transactions
from txnflow.schemas import CLEAN_COLUMNS

_WS = r"[ \t\n\r\f\x0B]*"
_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
# Year, month and day joined by two hyphens or two slashes; day, month and year joined by full stops.
_YEAR_FIRST = rf"^([0-9]{{4}})([-/])([0-9]{{1,2}})\2([0-9]{{1,2}}){_TIME}\z"
_DAY_FIRST = rf"^([0-9]{{2}})\.([0-9]{{2}})\.([0-9]{{4}}){_TIME}\z"
_WHOLE_DECIMAL = rf"^({_WS}[+-]?[0-9]+)\.0+({_WS})\z"
_GROUPED = rf"^{_WS}[+-]?[0-9]{{1,3}}(?:,[0-9]{{3}})+(?:\.[0-9]*)?{_WS}\z"


def plain_date(text: Column) -> Column:
    """A date in one of the other forms as yyyy-MM-dd, a time after it left out; any other text unchanged."""

    def part(pattern: str, group: int) -> Column:
        return F.lpad(F.regexp_extract(text, pattern, group), 2, "0")

    year_first = F.concat_ws("-", F.regexp_extract(text, _YEAR_FIRST, 1), part(_YEAR_FIRST, 3), part(_YEAR_FIRST, 4))
    day_first = F.concat_ws("-", F.regexp_extract(text, _DAY_FIRST, 3), part(_DAY_FIRST, 2), part(_DAY_FIRST, 1))
    return F.when(text.rlike(_YEAR_FIRST), year_first).when(text.rlike(_DAY_FIRST), day_first).otherwise(text)


def plain_id(text: Column) -> Column:
    """An id without the point and zeros that a spreadsheet adds."""
    return F.regexp_replace(text, _WHOLE_DECIMAL, "$1$2")


def plain_amount(text: Column) -> Column:
    """An amount without the commas that group its whole part in threes."""
    return F.when(text.rlike(_GROUPED), F.replace(text, F.lit(","))).otherwise(text)


def rewritten_rejects(raw: DataFrame) -> DataFrame:
    """Rejected raw rows with their dates, id and amount in the forms that cleaning reads, where they can be."""
    return classify_raw(raw).where("reject_reason is not null").drop("reject_reason").withColumns({
        "customer_id": plain_id(F.col("customer_id")),
        "transaction_amount": plain_amount(F.col("transaction_amount")),
        "birthdate": plain_date(F.col("birthdate")),
        "date": plain_date(F.col("date")),
    })


def repair_rejects(raw: DataFrame, run_date=None) -> DataFrame:
    """Rejected raw rows that are clean once their dates, id and amount are rewritten; with source_file and line_no."""
    return clean_transactions(rewritten_rejects(raw), run_date, keep=("source_file", "line_no")).select("source_file", "line_no", *CLEAN_COLUMNS)


def _usual(clean: DataFrame, value: str, alias: str) -> DataFrame:
    """Each customer's most frequent value; of equally frequent ones the smallest."""
    counted = clean.groupBy("Customer_ID", value).agg((-F.count(F.lit(1))).alias("_rank"))
    return counted.groupBy("Customer_ID").agg(F.min(F.struct("_rank", value)).alias("_usual")).select("Customer_ID", F.col(f"_usual.{value}").alias(alias))


def fill_from_customer_history(raw: DataFrame, run_date=None) -> DataFrame:
    """Rejected rows that lack only gender, birth date or both, completed from the customer's clean purchases.

    Rows that repair alone makes clean are not among them. ``filled`` says
    what was taken from the history: 'gender', 'birthdate' or 'both'.
    """
    no_gender, no_birthdate = F.col("gender").isNull(), parse_iso_date(F.col("birthdate")).isNull()
    lacking = rewritten_rejects(raw).withColumns({"_no_gender": no_gender, "_no_birthdate": no_birthdate}).where("_no_gender or _no_birthdate")
    # With stand-ins for what is missing, cleaning finds the rows that have no other fault.
    complete = lacking.withColumns({
        "gender": F.coalesce("gender", F.lit("")),
        "birthdate": F.when(F.col("_no_birthdate"), "1900-01-01").otherwise(F.col("birthdate")),
    })
    rows = clean_transactions(complete, run_date, keep=("source_file", "line_no", "_no_gender", "_no_birthdate"))
    history = clean_transactions(raw, run_date)
    known = rows.join(_usual(history.where("trim(Gender) != ''"), "Gender", "_gender"), "Customer_ID", "left")
    known = known.join(_usual(history, "Birthdate", "_birthdate"), "Customer_ID", "left")
    won = known.where("(not _no_gender or _gender is not null) and (not _no_birthdate or _birthdate is not null)").withColumns({
        "Gender": F.when(F.col("_no_gender"), F.col("_gender")).otherwise(F.col("Gender")),
        "Birthdate": F.when(F.col("_no_birthdate"), F.col("_birthdate")).otherwise(F.col("Birthdate")),
        "filled": F.when(F.col("_no_gender") & F.col("_no_birthdate"), "both").when(F.col("_no_gender"), "gender").otherwise("birthdate"),
    })
    return won.select("source_file", "line_no", *CLEAN_COLUMNS, "filled")
