"""Merchants that share customers more often than chance would have it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.text import fold_name
from txnflow.session import checkpoint_root

# Merchants of one customer that a task pairs with all of that customer's merchants.
PIECE = 500


def merchant_affinity(clean: DataFrame, min_support: float = 0.01, piece: int = PIECE) -> DataFrame:
    """Pairs of merchants with enough common customers and a lift above 1.

    Merchant names are compared after folding case, white space and Unicode
    form; a customer counts once per merchant. A pair needs at least
    ``min_support`` of all customers in common, and so does each of its
    merchants alone: all others are set aside before anything is paired,
    which leaves a customer at most the merchants that many others use too.
    The work of a customer who still has very many is dealt out in pieces.
    """
    spellings = clean.select("Customer_ID", "Merchant_Name").distinct()
    bought = spellings.select("Customer_ID", fold_name(F.col("Merchant_Name")).alias("merchant")).where("merchant != ''").distinct()
    checkpoint_root(clean.sparkSession)
    bought = bought.checkpoint()
    total = bought.select("Customer_ID").distinct().count()
    needed = F.lit(Decimal(str(min_support)) * total)
    frequent = bought.groupBy("merchant").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= needed)
    baskets = bought.join(frequent.select("merchant"), "merchant").groupBy("Customer_ID").agg(F.collect_list("merchant").alias("basket"))
    pieces = F.explode(F.sequence(F.lit(0), F.floor((F.size("basket") - 1) / piece).cast("int")))
    dealt = baskets.where(F.size("basket") > 1).withColumn("piece", pieces).repartition("Customer_ID", "piece")
    firsts = dealt.select("basket", F.explode(F.slice("basket", F.col("piece") * piece + 1, F.lit(piece))).alias("merchant_a"))
    pairs = firsts.select("merchant_a", F.explode(F.filter("basket", lambda other: other > F.col("merchant_a"))).alias("merchant_b"))
    common = pairs.groupBy("merchant_a", "merchant_b").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= needed)
    for side in "ab":
        common = common.join(frequent.select(F.col("merchant").alias(f"merchant_{side}"), F.col("customers").alias(f"customers_{side}")), f"merchant_{side}")
    lift = F.col("common").cast("double") * total / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return common.select("merchant_a", "merchant_b", "customers_a", "customers_b", "common", lift.alias("lift")).where("lift > 1")
