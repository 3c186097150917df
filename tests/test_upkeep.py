"""Checked loads, backfills and purges leave every row accounted for."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import brute
from txnflow.plans import upkeep
from txnflow.schemas import RAW_FIELDS
from txnflow.sources.csv_lines import typed_landing_rows
from txnflow.sources.parquet import read_table


def test_held_drops_are_kept_apart(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "txn_raw")
    checks = upkeep.gated_drop_load(spark, raw, scratch, "2025-06-19", max_reject_share=0.2)
    status = {r["drop_date"]: r for r in checks.collect()}
    assert {r["status"] for r in status.values()} >= {"loaded", "dirty"}
    loaded = {r["drop_date"]: r["count"] for r in spark.read.parquet(f"{scratch}/clean").groupBy("drop_date").count().collect()}
    assert loaded == {d: r["clean_rows"] for d, r in status.items() if r["status"] == "loaded" and r["clean_rows"]}
    held = {r["drop_date"]: r["count"] for r in spark.read.parquet(f"{scratch}/held").groupBy("drop_date").count().collect()}
    assert held == {d: r["rows"] for d, r in status.items() if r["status"] != "loaded"}


def test_rows_delivered_twice_are_found_once_for_checks_and_tables(spark, scratch, monkeypatch):
    plans, replace = [], upkeep.replace_table

    def noting(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(rows, path)

    monkeypatch.setattr(upkeep, "replace_table", noting)
    # Made-up rows: four good ones, one of them twice, then a drop whose rows lack an id, a name or every text; and an undated file.
    good, empty = ("1", "Ann", "Lee", "F", "1990-01-01", "5", "2024-01-01", "Shop", "Food"), (None,) * 9
    first = [(*good, "incoming/2024-02-01/a.csv", line) for line in (1, 2, 3, 4, 4)]
    second = [(*row, "incoming/2024-02-02/a.csv", 1) for row in ((None, *good[1:]), (*good[:1], None, *good[2:]), empty, empty)]
    schema = ", ".join(f"{f} string" for f in (*RAW_FIELDS, "source_file")) + ", line_no long"
    raw = spark.createDataFrame([*first, *second, (*good, "incoming/late/a.csv", 1)], schema)
    for name, rows, want in (("some", raw, {("2024-02-01", 4, 4, "loaded"), ("2024-02-02", 3, 0, "dirty")}), ("none", raw.where("false"), set())):
        checks = upkeep.gated_drop_load(spark, rows, f"{scratch}/{name}", "2025-01-01")
        assert {(str(r["drop_date"]), r["rows"], r["clean_rows"], r["status"]) for r in checks.collect()} == want
    assert spark.read.parquet(f"{scratch}/some/clean").count() == 4 and spark.read.parquet(f"{scratch}/some/held").count() == 3
    assert len(plans) == 4 and all("InMemoryTableScan" in plan for plan in plans)


def test_second_backfill_adds_nothing(spark, odd_tables, scratch):
    landing, serving = (read_table(spark, odd_tables, t) for t in ("txn_landing", "serving_txn"))
    missing = landing.join(serving, ["customer_id", "date"], "left_anti").count()
    filled = upkeep.serving_backfill(spark, landing, serving, f"{scratch}/one", f"{scratch}/refused", "2025-06-19")
    refused = spark.read.parquet(f"{scratch}/refused").count()
    assert missing == filled.count() - serving.count() + refused and refused
    assert upkeep.serving_backfill(spark, landing, filled, f"{scratch}/two", f"{scratch}/refused2").count() == filled.count()


def _owned_rows(spark, folder):
    """(table, customer, day) of every row with a readable customer, by the plain rules."""
    for r in read_table(spark, folder, "txn_raw").collect():
        yield "raw_rows", brute.parse_long(r["customer_id"]), brute.parse_date(r["date"])
    for r in typed_landing_rows(read_table(spark, folder, "txn_csv_lines")).collect():
        yield "csv_rows", r["customer_id"], r["date"]
    for r in read_table(spark, folder, "txn_messages").collect():
        fields, _ = brute.decode_value(r["value"])
        yield "message_rows", fields[0], fields[5]
    for table, column in (("txn_landing", "landing_rows"), ("serving_txn", "serving_rows")):
        for r in read_table(spark, folder, table).collect():
            yield column, r["customer_id"], r["date"]


def test_inactive_customers_leave_every_table(spark, small_tables, odd_tables, scratch):
    for folder in (small_tables, odd_tables):
        last, counts = {}, defaultdict(Counter)
        for column, customer, day in _owned_rows(spark, folder):
            if customer is not None:
                counts[customer][column] += 1
                if day is not None:
                    last[customer] = max(day, last.get(customer, day))
        want = {(c, d, *(counts[c][n] for n in upkeep.PERSONAL_TABLES.values())) for c, d in last.items() if d < dt.date(2024, 1, 1)}
        tables = {name: read_table(spark, folder, name) for name in upkeep.PERSONAL_TABLES}
        target = f"{scratch}/{folder.rsplit('/', 1)[-1]}"
        gone = upkeep.purge_inactive_customers(spark, tables, target)
        assert want and set(map(tuple, gone.collect())) == want
        purged = {name: read_table(spark, target, name) for name in tables}
        removed = gone.agg(*[F.sum(c).alias(n) for n, c in upkeep.PERSONAL_TABLES.items()]).collect()[0]
        assert all(tables[n].count() - purged[n].count() == removed[n] for n in tables)
        assert upkeep.inactive_customers(purged).count() == 0
