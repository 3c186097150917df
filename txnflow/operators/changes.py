"""Change feed of purchases: what each daily drop adds to, or alters in, the purchases known before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.cleaning import CLEAN_TXN_CTE
from txnflow.operators.keys import latest_per_key
from txnflow.operators.quality import drop_date

# What can change in a customer's purchase of a day.
CONTENT = ("FullName", "Gender", "Transaction_Amount", "Birthdate", "Merchant_Name", "Category")
# Later deliveries come later; rows delivered under one line number follow their content.
DELIVERY_ORDER = ("source_file", "line_no", *CONTENT)


def purchase_changes(clean_with_source: DataFrame) -> DataFrame:
    """One row whenever a drop brings a customer's first purchase for a day, or one that differs from the last known.

    Input: clean rows with ``source_file`` and ``line_no``; files outside a
    dated drop folder are left out. Within a drop the last delivered row of a
    customer and day counts. ``change`` is 'insert' or 'update'. All rows of a
    customer and day come in one partition, in drop order.
    """
    dated = clean_with_source.withColumn("drop_date", drop_date(F.col("source_file"))).where("drop_date is not null")
    key = ("Customer_ID", "Date")
    # At most one row per key and drop is left for the window, with its content in one column, so that it is shuffled once.
    states = latest_per_key(dated, (*key, "drop_date"), DELIVERY_ORDER, (*key, "drop_date", *DELIVERY_ORDER))
    states = states.select(*key, "drop_date", F.struct(*CONTENT).alias("_content"))
    earlier = F.lag("_content").over(Window.partitionBy(*key).orderBy("drop_date"))
    changed = states.withColumn("_earlier", earlier).where(~F.col("_earlier").eqNullSafe(F.col("_content")))
    return changed.select(
        "drop_date",
        F.when(F.col("_earlier").isNull(), "insert").otherwise("update").alias("change"),
        *[F.col(c).alias(c.lower()) for c in key],
        *[F.col(f"_content.{c}").alias(c.lower()) for c in CONTENT],
    )


# Plain SQL (DuckDB dialect) for tests.
PURCHASE_CHANGE_FEED_SQL = CLEAN_TXN_CTE + r"""
, dated AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(source_file, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS drop_date FROM clean),
states AS (
  SELECT *, {'a': FullName, 'b': Gender, 'c': Transaction_Amount, 'd': Birthdate, 'e': Merchant_Name, 'f': Category} AS content
  FROM dated WHERE drop_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Customer_ID, Date, drop_date
    ORDER BY source_file DESC, line_no DESC, FullName DESC, Gender DESC, Transaction_Amount DESC, Birthdate DESC,
             Merchant_Name DESC, Category DESC) = 1),
compared AS (SELECT *, lag(content) OVER (PARTITION BY Customer_ID, Date ORDER BY drop_date) AS earlier FROM states)
SELECT drop_date, CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update' END AS change, Customer_ID AS customer_id, Date AS date,
       FullName AS fullname, Gender AS gender, Transaction_Amount AS transaction_amount, Birthdate AS birthdate,
       Merchant_Name AS merchant_name, Category AS category
FROM compared WHERE earlier IS DISTINCT FROM content
"""

# The serving table after every clean row was sent in delivery order: per customer and day the last one stands.
DROPS_TO_SERVING_SQL = CLEAN_TXN_CTE + """
SELECT Customer_ID AS customer_id, FullName AS fullname, Gender AS gender, Transaction_Amount AS transaction_amount,
       Birthdate AS birthdate, Date AS date, Merchant_Name AS merchant_name, Category AS category, processing_date
FROM clean
QUALIFY row_number() OVER (PARTITION BY Customer_ID, Date
  ORDER BY source_file DESC, line_no DESC, FullName DESC, Gender DESC, Transaction_Amount DESC, Birthdate DESC,
           Merchant_Name DESC, Category DESC) = 1
"""
