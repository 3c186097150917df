"""Purchases for analysts, without anything that names or singles out a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pseudonymised(serving: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Serving rows with a token for the customer and the birth decade for the birth date; names are left out.

    The token is the same in every export with the same ``secret``. Gender
    and decade are hidden together wherever fewer than ``k`` customers of the
    whole table share them.
    """
    decade = (F.floor(F.year("birthdate") / 10) * 10).cast("int")
    rows = serving.withColumn("birth_decade", decade)
    rare = rows.groupBy("gender", "birth_decade").agg(F.count_distinct("customer_id").alias("customers")).where(F.col("customers") < k)
    rare = rare.select(F.col("gender").alias("_gender"), F.col("birth_decade").alias("_decade"), F.lit(True).alias("_rare"))
    same = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("birth_decade").eqNullSafe(F.col("_decade"))
    shown = rows.join(rare, same, "left")
    token = F.sha2(F.concat(F.lit(f"{secret}:"), F.col("customer_id").cast("string")), 256)
    return shown.select(
        token.alias("customer_token"),
        *[F.when(F.col("_rare").isNull(), F.col(c)).alias(c) for c in ("gender", "birth_decade")],
        "date", "transaction_amount", "merchant_name", "category",
    )


# Plain SQL (DuckDB dialect) for tests, with the secret and the limit that the report uses.
PSEUDONYMISED_EXPORT_SQL = """
WITH d AS (SELECT *, CAST(floor(year(birthdate) / 10) * 10 AS INT) AS birth_decade FROM serving_txn),
g AS (SELECT gender, birth_decade, count(DISTINCT customer_id) AS customers FROM d GROUP BY ALL)
SELECT sha256('example-secret:' || d.customer_id) AS customer_token,
       CASE WHEN customers >= 5 THEN d.gender END AS gender, CASE WHEN customers >= 5 THEN d.birth_decade END AS birth_decade,
       date, transaction_amount, merchant_name, category
FROM d JOIN g ON d.gender IS NOT DISTINCT FROM g.gender AND d.birth_decade IS NOT DISTINCT FROM g.birth_decade
"""
