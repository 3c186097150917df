"""Merchant pairs, repaired rows and the pseudonymised export against plain statements of their rules."""

import datetime as dt
import itertools
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from txnflow.operators.affinity import merchant_affinity
from txnflow.operators.privacy import pseudonymised
from txnflow.operators.repair import repair_rejects
from txnflow.plans import jobs
from txnflow.schemas import RAW_FIELDS

RUN_DATE = dt.date(2025, 6, 19)


def plain_affinity(purchases, min_support):
    baskets = defaultdict(set)
    for customer, merchant in purchases:
        if name := unicodedata.normalize("NFC", " ".join(merchant.split())).lower():
            baskets[customer].add(name)
    single = Counter(m for b in baskets.values() for m in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    for (a, b), common in pairs.items():
        if common * 1000 >= round(min_support * 1000) * len(baskets) and common * len(baskets) > single[a] * single[b]:
            yield a, b, single[a], single[b], common, common * len(baskets) / (single[a] * single[b])


def test_merchant_pairs_equal_a_count_of_all_pairs(spark, small_tables, odd_tables):
    for folder, support in ((small_tables, 0.01), (odd_tables, 0.005)):
        clean = jobs.clean_transactions(spark, folder)
        purchases = [(r["Customer_ID"], r["Merchant_Name"]) for r in clean.collect()]
        want = sorted(plain_affinity(purchases, support))
        for piece in (500, 2):
            assert sorted(map(tuple, merchant_affinity(clean, support, piece).collect())) == want
    assert want


def test_customer_with_thousands_of_merchants(spark):
    many = spark.range(3000).select(F.lit(1).alias("Customer_ID"), F.concat(F.lit("shop "), "id").alias("Merchant_Name"))
    few = spark.range(2, 100).select(F.col("id").cast("int"), F.lit("SHOP  7")).union(spark.range(2, 60).select(F.col("id").cast("int"), F.lit("shop 8")))
    found = merchant_affinity(many.union(few), 0.02)
    assert list(map(tuple, found.collect())) == []  # everyone buys at shop 7, so nothing is more common than chance
    assert merchant_affinity(many, 1.0).count() == 0 and merchant_affinity(many.where("false")).count() == 0


def plain_repair(row):
    """A raw row with its dates, id and amount in the forms that cleaning reads."""
    row = dict(row)
    for c in ("birthdate", "date"):
        text = row[c] or ""
        if m := re.fullmatch(r"(.*) (\d\d):(\d\d):(\d\d)", text, re.A):
            text = m[1] if int(m[2]) < 24 and int(m[3]) < 60 and int(m[4]) < 60 else text
        if (m := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.A)) or (m := re.fullmatch(r"(\d{4})/(\d\d?)/(\d\d?)", text, re.A)):
            row[c] = f"{m[1]}-{int(m[2]):02}-{int(m[3]):02}"
        elif m := re.fullmatch(r"(\d\d)\.(\d\d)\.(\d{4})", text, re.A):
            row[c] = f"{m[3]}-{m[2]}-{m[1]}"
    row["customer_id"] = re.sub(r"^(\s*[+-]?\d+)\.0+(\s*)\Z", r"\1\2", row["customer_id"] or "", flags=re.A) or None
    if re.fullmatch(r"\s*[+-]?\d{1,3}(,\d{3})+(\.\d*)?\s*", row["transaction_amount"] or "", re.A):
        row["transaction_amount"] = row["transaction_amount"].replace(",", "")
    return row


def _expected_repairs(rows):
    for row in rows:
        if brute.clean_row(row, RUN_DATE) is None and (fixed := brute.clean_row(plain_repair(row), RUN_DATE)):
            yield row["source_file"], row["line_no"], *fixed


def test_repaired_rows_match_rules_and_account_for_all_rows(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        raw = [r.asDict() for r in spark.read.parquet(f"{folder}/txn_raw.parquet").collect()]
        repaired = jobs.repair_rejects(spark, folder)
        assert Counter(map(tuple, repaired.collect())) == Counter(_expected_repairs(raw))
        rejected = sum(brute.clean_row(plain_repair(r), RUN_DATE) is None for r in raw)
        assert jobs.clean_transactions(spark, folder).count() + repaired.count() + rejected == len(raw)


@pytest.mark.parametrize(("field", "text", "passes"), [
    ("date", "2024/1/5", True), ("date", "2024-1-05 23:59:59", True), ("date", "05.01.2024", True), ("date", "5.1.2024", False),
    ("date", "2024-1/5", False), ("date", "2024-01-05 24:00:00", False), ("date", "2024-01-05  10:00:00", False), ("date", "30.02.2024", False),
    ("date", "2024/01/05\n", False), ("customer_id", " 12.00 ", True), ("customer_id", "12.5", False), ("customer_id", "12.", False),
    ("transaction_amount", "-1,234.56", True), ("transaction_amount", "1,234,567", True), ("transaction_amount", "12,34", False),
    ("transaction_amount", "1234,567", False), ("transaction_amount", "1,234e2", False), ("name", "  ", False), ("gender", None, False),
])
def test_only_the_listed_forms_are_repaired(spark, field, text, passes):
    # A made-up row whose birth date needs repair in any case.
    row = dict(zip(RAW_FIELDS, ("7", "Ann", "Lee", "F", "1990/2/3", "5.00", "2024-01-05", "Shop", "Food"), strict=True)) | {field: text}
    raw = spark.createDataFrame([(*row.values(), "f", 2)], ", ".join(f"{f} string" for f in RAW_FIELDS) + ", source_file string, line_no long")
    assert repair_rejects(raw, "2025-06-19").count() == passes


def test_export_shows_only_pairs_of_enough_customers(spark, odd_tables):
    serving = spark.read.parquet(f"{odd_tables}/serving_txn.parquet")
    shown = pseudonymised(serving, "made-up", k=12)
    sizes = shown.groupBy("gender", "birth_decade").agg(F.count_distinct("customer_token").alias("n")).collect()
    assert all(r["n"] >= 12 for r in sizes if r["gender"] is not None or r["birth_decade"] is not None)
    assert any(r["gender"] is None and r["birth_decade"] is None for r in sizes)
    assert shown.count() == serving.count()
    assert pseudonymised(serving.where("false"), "made-up").count() == 0
