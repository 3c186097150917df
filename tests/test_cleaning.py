import datetime as dt
import math
from collections import Counter

import pytest

from tests import brute
from txnflow.operators.cleaning import clean_rejects, clean_transactions, classify_raw
from pyspark.sql.types import LongType, StringType, StructField, StructType

from txnflow.schemas import CLEAN_COLUMNS, RAW_SCHEMA

RUN = dt.date(2025, 6, 19)
RAW_COLS = ["customer_id", "name", "surname", "gender", "birthdate", "transaction_amount", "date",
            "merchant_name", "category", "source_file", "line_no"]


def _raw_rows(spark, path):
    return [r.asDict() for r in spark.read.parquet(path).collect()]


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_clean_matches_rules_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    path = f"{folder}/txn_raw.parquet"
    raw = spark.read.parquet(path)
    got = Counter(_key(tuple(r)) for r in clean_transactions(raw, "2025-06-19").collect())
    want = Counter()
    for r in _raw_rows(spark, path):
        c = brute.clean_row(r, RUN)
        if c is not None:
            want[_key(c)] += 1
    assert got == want


def test_clean_schema_and_no_shuffle(spark, small_tables):
    clean = clean_transactions(spark.read.parquet(f"{small_tables}/txn_raw.parquet"), "2025-06-19")
    assert tuple(clean.columns) == CLEAN_COLUMNS
    assert [f.dataType.simpleString() for f in clean.schema.fields] == [
        "bigint", "string", "string", "double", "date", "date", "string", "string", "date"]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def _rows(spark, rows):
    full = [r + (None,) * (9 - len(r)) + ("f.csv", i) for i, r in enumerate(rows)]
    schema = StructType(RAW_SCHEMA.fields + [StructField("source_file", StringType()), StructField("line_no", LongType())])
    return spark.createDataFrame(full, schema)


def test_edge_cases(spark):
    good = ["12", "Ann", "Lee", "F", "1990-01-01", "10.00", "2023-04-03", "Shop", "Food"]

    def with_(**kw):
        r = list(good)
        for k, v in kw.items():
            r[RAW_COLS.index(k)] = v
        return tuple(r)

    cases = [
        (with_(name=None), None),
        (with_(name="  "), None),
        (with_(surname=""), None),
        (with_(name="\t"), "kept"),
        (with_(name=" Pat "), "kept"),
        (with_(customer_id="n/a"), None),
        (with_(customer_id="12.7"), None),
        (with_(customer_id="12.0"), None),
        (with_(customer_id="18446744073709551615"), None),
        (with_(customer_id=" 12 "), "kept"),
        (with_(customer_id="+12"), "kept"),
        (with_(transaction_amount="1e3"), "kept"),
        (with_(transaction_amount="abc"), None),
        (with_(transaction_amount="NaN"), None),
        (with_(transaction_amount="1,234.56"), None),
        (with_(transaction_amount="1.5d"), None),
        (with_(transaction_amount="0x1p3"), None),
        (with_(transaction_amount="Infinity"), "kept"),
        (with_(transaction_amount="-0.00"), "kept"),
        (with_(transaction_amount=" 56.25 "), "kept"),
        (with_(date="2023-02-30"), None),
        (with_(date="2023-4-3"), None),
        (with_(date="2023-04-03 10:00:00"), None),
        (with_(date="03.04.2023"), None),
        (with_(birthdate="2000-02-29"), "kept"),
        (with_(gender=None), None),
        (with_(gender=""), "kept"),
        (with_(merchant_name=None), None),
        (with_(category=None), None),
    ]
    df = _rows(spark, [c[0] for c in cases])
    got = {r["line_no"] for r in clean_transactions(df, "2025-06-19", keep=("line_no",)).collect()}
    for i, (row, expect) in enumerate(cases):
        assert (i in got) == (expect == "kept"), row
        assert (brute.clean_row(dict(zip(RAW_COLS, row)), RUN) is not None) == (expect == "kept"), row
    fullnames = {r["FullName"] for r in clean_transactions(df, "2025-06-19").collect()}
    assert " Pat  Lee" in fullnames and "\t Lee" in fullnames


def test_repeated_rows_stay_repeated(spark):
    row = ("12", "Ann", "Lee", "F", "1990-01-01", "10.00", "2023-04-03", "Shop", "Food")
    df = _rows(spark, [row, row])
    assert clean_transactions(df, "2025-06-19").count() == 2


def test_rejects_partition_the_input(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/txn_raw.parquet")
    rows = _raw_rows(spark, f"{odd_tables}/txn_raw.parquet")
    want = Counter((r["source_file"], r["line_no"], brute.reject_reason(r)) for r in rows if brute.reject_reason(r))
    got = Counter(tuple(r) for r in clean_rejects(raw).collect())
    assert got == want
    assert sum(want.values()) + clean_transactions(raw, "2025-06-19").count() == len(rows)
    assert classify_raw(raw).count() == len(rows)
