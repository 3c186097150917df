"""Every purchase of the drops exactly once, several by one customer on one day included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.changes import CONTENT
from txnflow.operators.cleaning import CLEAN_TXN_CTE


def purchase_ledger(clean_with_source: DataFrame) -> DataFrame:
    """One row per purchase, numbered per customer and day in order of first delivery.

    Clean rows equal in all fields are one purchase delivered more than once;
    ``deliveries`` counts them. The windows hold one customer's purchases of a day.
    """
    key = ("Customer_ID", "Date")
    first = F.min(F.struct("source_file", "line_no")).alias("_first")
    purchases = clean_with_source.groupBy(*key, *CONTENT).agg(first, F.count(F.lit(1)).alias("deliveries"))
    number = F.row_number().over(Window.partitionBy(*key).orderBy("_first", *CONTENT))
    return purchases.select(
        *[F.col(c).alias(c.lower()) for c in key], number.alias("purchase_no"),
        *[F.col(c).alias(c.lower()) for c in CONTENT], "_first.source_file", "_first.line_no", "deliveries",
    )


# Plain SQL (DuckDB dialect) for tests.
PURCHASE_LEDGER_SQL = CLEAN_TXN_CTE + """
, purchases AS (
  SELECT Customer_ID, Date, FullName, Gender, Transaction_Amount + 0.0 AS Transaction_Amount, Birthdate, Merchant_Name, Category,
         min({'f': source_file, 'l': line_no}) AS first, count(*) AS deliveries
  FROM clean GROUP BY ALL)
SELECT Customer_ID AS customer_id, Date AS date,
       row_number() OVER (PARTITION BY Customer_ID, Date
         ORDER BY first, FullName, Gender, Transaction_Amount, Birthdate, Merchant_Name, Category) AS purchase_no,
       FullName AS fullname, Gender AS gender, Transaction_Amount AS transaction_amount, Birthdate AS birthdate,
       Merchant_Name AS merchant_name, Category AS category, first.f AS source_file, first.l AS line_no, deliveries
FROM purchases
"""
