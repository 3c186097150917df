import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnflow.operators.cleaning import clean_transactions
from txnflow.plans import pipelines
from txnflow.schemas import CLEAN_COLUMNS
from txnflow.sources import parquet
from txnflow.sources.topics import Topic, read_topic


def test_refresh_replaces_output_and_keeps_it_on_failure(spark, small_tables, scratch):
    raw = f"{small_tables}/txn_raw.parquet"
    out = f"{scratch}/clean"
    first = pipelines.daily_refresh(spark, raw, out, "2025-06-19", preview=0)
    assert tuple(first.columns) == CLEAN_COLUMNS
    rows = first.count()
    second = pipelines.daily_refresh(spark, raw, out, "2025-06-20", preview=0)
    assert {r["processing_date"].isoformat() for r in second.select("processing_date").distinct().collect()} == {"2025-06-20"}
    assert second.count() == rows
    with pytest.raises(Exception):
        pipelines.daily_refresh(spark, f"{scratch}/missing.parquet", out, "2025-06-21", preview=0)
    current = spark.read.parquet(out)
    assert {r["processing_date"].isoformat() for r in current.select("processing_date").distinct().collect()} == {"2025-06-20"}


def test_refresh_reads_csv_drops(spark, scratch):
    folder = f"{scratch}/drops/2024-01-02"
    os.makedirs(folder)
    # Made-up CSV drop for the test.
    with open(f"{folder}/txn-0000.csv", "w", encoding="utf-8") as f:
        f.write("Customer ID,Name,Surname,Gender,Birthdate,Transaction Amount,Date,Merchant Name,Category\n")
        f.write('752858,Sean,Rodriguez,U,2002-10-20,35.47,2023-04-03,Smith-Russell,Cosmetic\n')
        f.write('26381,Michelle,Phelps,U,1985-10-24,2552.72,2023-07-17,"Peck, Spence and Young",Travel\n')
        f.write('1,  ,Phelps,U,1985-10-24,1.00,2023-07-17,"Say ""hi""",Travel\n')
    got = pipelines.daily_refresh(spark, f"{scratch}/drops", f"{scratch}/out", "2025-06-19", input_format="csv", preview=0)
    rows = sorted(got.collect())
    assert [r["Customer_ID"] for r in rows] == [26381, 752858]
    assert rows[0]["Merchant_Name"] == "Peck, Spence and Young"
    encoded = pipelines.encode_messages(got).where("key = '752858-2023-04-03'").collect()[0]
    assert json.loads(encoded["value"]) == {
        "Customer_ID": 752858, "FullName": "Sean Rodriguez", "Gender": "U", "Transaction_Amount": 35.47,
        "Birthdate": "2002-10-20", "Date": "2023-04-03", "Merchant_Name": "Smith-Russell", "Category": "Cosmetic",
        "processing_date": "2025-06-19"}


def test_drop_slices_replace_only_their_date(spark, small_tables, scratch):
    # Input: the rows of three drop folders, so the check stays small.
    source = spark.read.parquet(f"{small_tables}/txn_raw.parquet")
    folders = [r[0] for r in source.selectExpr("regexp_extract(source_file, '([0-9-]{10})/', 1) AS d")
               .distinct().orderBy("d").limit(3).collect()]
    raw = f"{scratch}/raw.parquet"
    source.where(F.regexp_extract("source_file", "([0-9-]{10})/", 1).isin(folders)).write.parquet(raw)
    out = f"{scratch}/by_drop"
    everything = pipelines.backfill_drop_slices(spark, raw, out)
    dates = [r[0] for r in everything.select("drop_date").distinct().orderBy("drop_date").limit(2).collect()]
    before = everything.where(F.col("drop_date") == dates[1]).count()
    first = everything.where(F.col("drop_date") == dates[0]).count()
    one = pipelines.daily_drop_clean(spark, raw, out, dates[0].isoformat())
    assert one.count() == first
    assert all(r["processing_date"] == dates[0] for r in one.collect())
    assert pipelines.read_drop_slices(spark, out).where(F.col("drop_date") == dates[1]).count() == before
    empty = pipelines.daily_drop_clean(spark, raw, out, "1999-01-01")
    assert empty.count() == 0


def test_redelivered_drop_without_valid_rows_empties_its_slice(spark, small_tables, scratch):
    source = spark.read.parquet(f"{small_tables}/txn_raw.parquet")
    days = [r[0] for r in clean_transactions(source, "2025-06-19", keep=("source_file",)).selectExpr("split(source_file, '/')[1]").distinct().limit(2).collect()]
    drops = source.where(F.split("source_file", "/")[1].isin(days))
    drops.write.parquet(f"{scratch}/first.parquet")
    before = pipelines.backfill_drop_slices(spark, f"{scratch}/first.parquet", f"{scratch}/slices").groupBy("drop_date").count().collect()
    # Made-up redelivery: the same files of one day, with every amount missing.
    again = drops.where(F.split("source_file", "/")[1] == days[0]).withColumn("transaction_amount", F.lit(None).cast("string"))
    again.write.parquet(f"{scratch}/again.parquet")
    after = pipelines.backfill_drop_slices(spark, f"{scratch}/again.parquet", f"{scratch}/slices").groupBy("drop_date").count().collect()
    assert len(before) == 2 and after == [r for r in before if r["drop_date"].isoformat() != days[0]]


def test_snapshot_exports_round_trip(spark, odd_tables, scratch):
    landing = spark.read.parquet(f"{odd_tables}/txn_landing.parquet")
    parquet.snapshot_export(landing, f"{scratch}/snap")
    parquet.snapshot_export(landing, f"{scratch}/snap")
    back = spark.read.parquet(f"{scratch}/snap")
    norm = lambda rows: Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)
    assert norm(back.collect()) == norm(landing.collect())
    assert norm(parquet.snapshot_export(landing, f"{scratch}/csv", "csv").collect()) == norm(landing.collect())
    serving = spark.read.parquet(f"{odd_tables}/serving_txn.parquet")
    parquet.month_partitioned_export(serving, f"{scratch}/months")
    months = [p for p in os.listdir(f"{scratch}/months") if p.startswith("month=")]
    assert months and spark.read.parquet(f"{scratch}/months").count() == serving.count()


@pytest.mark.parametrize("sequential", [False, True])
def test_publish_sends_each_message_once(spark, small_tables, scratch, sequential):
    clean = clean_transactions(spark.read.parquet(f"{small_tables}/txn_raw.parquet"), "2025-06-19")
    if sequential:
        clean = clean.limit(250)
    topic = Topic("t", folder=f"{scratch}/topic")
    sizes = pipelines.publish_in_chunks(clean, topic, f"{scratch}/outbox", sequential=sequential)
    n = clean.count()
    assert sizes.count() == -(-n // 100)
    assert sum(r["rows"] for r in sizes.collect()) == n
    sent = read_topic(spark, topic)
    outbox = pipelines.read_outbox(spark, f"{scratch}/outbox")
    assert Counter((bytes(r["key"]).decode(), bytes(r["value"]).decode()) for r in sent.collect()) == Counter(
        (r["key"], r["value"]) for r in outbox.collect())
    assert sent.select("partition", "offset").distinct().count() == n


def test_command_line_refresh_and_publish(spark, small_tables, scratch):
    from txnflow.plans import cli

    cli.main(["daily-refresh", "--input", f"{small_tables}/txn_raw.parquet", "--output", f"{scratch}/clean",
              "--run-date", "2025-06-19", "--input-format", "parquet"])
    clean = spark.read.parquet(f"{scratch}/clean")
    cli.main(["publish", "--topic", "t", "--topic-folder", f"{scratch}/topic", "--clean", f"{scratch}/clean",
              "--outbox", f"{scratch}/outbox"])
    assert read_topic(spark, Topic("t", folder=f"{scratch}/topic")).count() == clean.count()
