"""Purchases sent in delivery order, and the feed of what each drop changes."""

import json
from collections import Counter

from txnflow.operators.changes import purchase_changes
from txnflow.operators.cleaning import clean_transactions
from txnflow.plans import pipelines
from txnflow.schemas import RAW_FIELDS
from txnflow.sources.topics import Topic, read_topic


def _raw(spark, rows):
    """Made-up raw rows from (drop, line, customer, day, amount, merchant)."""
    full = [(str(c), "Ann", "Lee", "F", "1990-01-01", a, f"2024-01-0{d}", m, "Food", f"incoming/{drop}/txn-0001.csv", line) for drop, line, c, d, a, m in rows]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in RAW_FIELDS) + ", source_file string, line_no long")


DELIVERIES = [
    ("2024-02-01", 2, 1, 1, "5.00", "Shop"), ("2024-02-01", 3, 1, 1, "6.00", "Shop"),  # the second row of a day stands
    ("2024-02-02", 2, 1, 1, "6.00", "Shop"), ("2024-02-02", 3, 2, 1, "Infinity", "Café"),  # nothing new for customer 1
    ("2024-02-03", 2, 1, 1, "6.00", "shop"), ("2024-02-03", 3, 2, 2, "1", "Shop"), ("2024-02-03", 4, 3, 2, "oops", "Shop"),
    ("2024-02-04", 9, 1, 1, "6.00", "Shop"), ("2024-02-04", 9, 1, 1, "6.00", "Shop"), ("undated", 9, 9, 9, "6.00", "Shop"),
]
CHANGES = Counter([
    ("2024-02-01", "insert", 1, 6.0, "Shop"), ("2024-02-02", "insert", 2, float("inf"), "Café"), ("2024-02-03", "update", 1, 6.0, "shop"),
    ("2024-02-03", "insert", 2, 1.0, "Shop"), ("2024-02-04", "update", 1, 6.0, "Shop"),
])


def test_changes_are_entries_that_differ_from_the_last_known_state(spark):
    clean = clean_transactions(_raw(spark, DELIVERIES), "2025-01-01", keep=("source_file", "line_no"))
    found = purchase_changes(clean).selectExpr("string(drop_date)", "change", "customer_id", "transaction_amount", "merchant_name")
    assert Counter(map(tuple, found.collect())) == CHANGES


def test_a_freshly_loaded_serving_table_is_read_without_grouping_it_again(spark, scratch):
    _raw(spark, DELIVERIES).write.parquet(f"{scratch}/raw")
    topic = Topic("txn-clean", folder=f"{scratch}/topic")
    table = pipelines.drops_to_serving(spark, f"{scratch}/raw", f"{scratch}/clean", topic, f"{scratch}/run", "2025-01-01")
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["customer_id"], r["date"].day) for r in table.collect()) == [(1, 1), (2, 1), (2, 2), (9, 9)]


def test_drops_are_cleaned_once_for_the_table_and_the_messages(spark, scratch, monkeypatch):
    plans = []

    def noting(step):
        def run(rows, *args, **options):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return step(rows, *args, **options)
        return run

    for name in ("replace_table", "publish_in_chunks"):
        monkeypatch.setattr(pipelines, name, noting(getattr(pipelines, name)))
    # Made-up rows without a customer, a day or a merchant, and one row twice.
    odd = [("2024-02-05", 1, None, 1, "1", "Shop"), ("2024-02-05", 2, 5, None, "1", "Shop"), ("2024-02-05", 3, 5, 1, "1", None)]
    twice = [("2024-02-05", 4, 5, 1, "2", "Shop")] * 2
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    for name, rows, want in (("some", odd + twice, [(5, 1, 2.0)]), ("none", odd, [])):
        _raw(spark, rows).write.parquet(f"{scratch}/{name}/raw")
        topic = Topic("txn-clean", folder=f"{scratch}/{name}/topic")
        table = pipelines.drops_to_serving(spark, f"{scratch}/{name}/raw", f"{scratch}/{name}/clean", topic, f"{scratch}/{name}/run", "2025-01-01")
        assert [(r["customer_id"], r["date"].day, r["transaction_amount"]) for r in table.collect()] == want
        assert spark.read.parquet(f"{scratch}/{name}/clean").count() == 2 * len(want)
    assert len(plans) == 4 and all("InMemoryTableScan" in plan for plan in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_content_is_shuffled_once_to_compare_it(spark):
    clean = clean_transactions(_raw(spark, DELIVERIES), "2025-01-01", keep=("source_file", "line_no"))
    plan = purchase_changes(clean)._jdf.queryExecution().executedPlan().toString()
    to_window = plan.split("Exchange hashpartitioning(Customer_ID")[1].splitlines()[1]
    assert "Project" in to_window and to_window.count(".Merchant_Name") == 1


def test_changes_are_numbered_in_drop_order_without_sorting_the_feed(spark, scratch):
    # Made-up purchases of 40 customers, each altered by every one of four drops.
    rows = [(f"2024-02-0{d}", c, c, 1, f"{d}.00", "Shop") for d in (3, 1, 4, 2) for c in range(40)]
    clean = clean_transactions(_raw(spark, rows), "2025-01-01", keep=("source_file", "line_no"))
    topic = Topic("changes", folder=f"{scratch}/topic")
    feed = pipelines.publish_changes(spark, clean, f"{scratch}/feed", topic, f"{scratch}/outbox")
    assert feed.count() == 160 and "_row_id" not in feed.columns
    staged = spark.read.parquet(f"{scratch}/outbox").orderBy("_row_id").collect()
    assert [r["_row_id"] for r in staged] == list(range(160))
    keys = [r["key"] for r in staged]
    assert all(keys[i] == keys[i + 1] == keys[i + 2] == keys[i + 3] for i in range(0, 160, 4))  # as they come, key by key
    drops = [json.loads(r["value"])["processing_date"] for r in staged]
    assert drops == [f"2024-02-0{d}" for d in (1, 2, 3, 4)] * 40
    assert [r["offset"] for r in read_topic(spark, topic).orderBy("offset").collect()] == list(range(160))


def test_last_delivery_stands_whatever_order_rows_are_read_in_and_however_often(spark, scratch):
    rows = _raw(spark, DELIVERIES)
    want = {(1, 1, 6.0, "Shop"), (2, 1, float("inf"), "Café"), (2, 2, 1.0, "Shop"), (9, 9, 6.0, "Shop")}
    for i, ordered in enumerate((rows.orderBy("line_no"), rows.orderBy("line_no", ascending=False))):
        ordered.coalesce(1).write.parquet(f"{scratch}/raw{i}")
        topic = Topic("txn-clean", folder=f"{scratch}/topic{i}")
        for _ in range(2):  # as after a stop, the whole job runs again
            table = pipelines.drops_to_serving(spark, f"{scratch}/raw{i}", f"{scratch}/clean{i}", topic, f"{scratch}/run{i}", "2025-01-01")
            assert {(r["customer_id"], r["date"].day, r["transaction_amount"], r["merchant_name"]) for r in table.collect()} == want
        assert spark.read.parquet(f"{scratch}/clean{i}").count() == 9
