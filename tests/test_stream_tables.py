"""Streams over every layout of a table, and the dashboard figures they keep current."""

import datetime as dt
import math
import os
from collections import Counter

import pytest

from txnflow.plans import jobs
from txnflow.schemas import MESSAGE_SCHEMA
from txnflow.sources.topics import Topic, stream_topic
from txnflow.streaming import sessions

STREAM_JOBS = (
    "ingest_stream_upsert", "ingest_rejects", "ingest_stream_append", "stream_dedup_replays", "stream_turnover_by_day",
    "stream_hourly_message_counts", "stream_customer_running_totals", "stream_late_purchases", "stream_archive_to_folder",
    "stream_dashboard_cube", "stream_shopping_sessions", "stream_refund_matching",
)


def _counted(df):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def table_layouts(spark, tmp_path_factory):
    """Some records and served rows, as single files and as folders of several part files; and empty tables."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tmp_path_factory.mktemp("layouts")
    messages, serving = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("txn_messages", "serving_txn"))
    messages.repartition(3, "offset").write.parquet(f"{root}/folders/txn_messages.parquet")
    serving.repartition(2).write.parquet(f"{root}/folders/serving_txn.parquet")
    messages.where("false").write.parquet(f"{root}/empty/txn_messages.parquet")
    serving.where("false").write.parquet(f"{root}/empty/serving_txn.parquet")
    return tables, f"{root}/folders", f"{root}/empty"


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_streams_read_files_and_folders_alike(spark, table_layouts, name):
    single, folders, empty = table_layouts
    rows = _counted(getattr(jobs, name)(spark, single))
    assert rows and _counted(getattr(jobs, name)(spark, folders)) == rows
    assert not _counted(getattr(jobs, name)(spark, empty))


def _record(offset, customer, amount, category="Food", gender="F", day=1):
    # A made-up payload for the test.
    value = f'{{"Customer_ID":{customer},"Date":"2023-01-0{day}","Transaction_Amount":{amount},"Category":"{category}","Gender":"{gender}"}}'
    return (b"k", value.encode(), "t", 0, offset, dt.datetime(2023, 1, 1), 0)


def _run_steps(spark, scratch, steps, start):
    """Append each step's records to a topic and run the query again on the same checkpoint; gives the table after each."""
    topic = Topic("t", folder=f"{scratch}/topic")
    for step in steps:
        records = [(b"k", v.encode(), "t", 0, o, dt.datetime(2023, 1, 1, 0, 0, s), 0) for o, s, v in step]
        spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic.folder)
        query, table = start(stream_topic(spark, topic, f"{scratch}/run/checkpoint", "earliest"), f"{scratch}/run")
        query.processAllAvailable()
        query.stop()
        yield table.read()


def _purchase(day, amount="1", merchant="Shop", customer=1):
    # A made-up payload for the test.
    return f'{{"Customer_ID":{customer},"Date":"{day}","Transaction_Amount":{amount},"Merchant_Name":"{merchant}"}}'


def test_late_purchases_extend_and_join_sessions(spark, scratch):
    steps = [
        [(0, 0, _purchase("2023-01-10", "0.1")), (1, 0, _purchase("2023-01-24", "0.2")), (2, 0, _purchase("2023-02-20", "null")), (3, 0, _purchase("2023-01-10", "0.1"))],
        [(4, 0, _purchase("2023-01-17", "0.4")), (5, 0, _purchase("2023-01-24", "0.2"))],  # joins two sessions; one copy
        [(6, 0, _purchase("2023-01-03", "NaN")), (7, 0, _purchase("2023-02-28"))],  # a new start; eight days are too many
    ]
    tables = _run_steps(spark, scratch, steps, lambda records, root: sessions.start_sessions(spark, records, root, f"{root}/checkpoint", buckets=3))
    found = [sorted(tuple(str(v) for v in r[1:]) for r in sessions.current_sessions(t).collect()) for t in tables]
    february = ("2023-02-20", "2023-02-20", "1", "None")
    assert found == [
        [("2023-01-10", "2023-01-10", "1", "0.1"), ("2023-01-24", "2023-01-24", "1", "0.2"), february],
        [("2023-01-10", "2023-01-24", "3", "0.7"), february],
        [("2023-01-03", "2023-01-24", "4", "nan"), february, ("2023-02-28", "2023-02-28", "1", "1.0")],
    ]


def test_refunds_find_purchases_that_arrive_later(spark, scratch):
    steps = [
        [(10, 5, _purchase("2023-03-01", "-5")), (11, 5, _purchase("2023-03-01", "-5", "Other")), (12, 5, _purchase("2023-02-01", "9"))],
        [(13, 5, _purchase("2023-02-20", "6")), (14, 5, _purchase("2023-02-20", "5")), (15, 5, _purchase("2023-02-28", "4")), (16, 5, _purchase("2023-03-02", "5"))],
        [(1, 1, _purchase("2023-03-01", "-5")), (2, 1, _purchase("2023-02-20", "5"))],  # copies that were published first
    ]
    tables = _run_steps(spark, scratch, steps, lambda records, root: sessions.start_refund_matching(spark, records, root, f"{root}/checkpoint", buckets=3))
    found = [{r["offset"]: (r["purchase_offset"], r["purchase_amount"]) for r in sessions.current_matches(t).collect()} for t in tables]
    assert found == [{10: (12, 9.0), 11: (None, None)}, {10: (14, 5.0), 11: (None, None)}, {1: (2, 5.0), 11: (None, None)}]


def test_only_accounts_with_refunds_are_matched(spark, scratch, monkeypatch):
    matched, match = [], sessions.match_refunds

    def noting(entries, window_days):
        matched.append((sorted((r["customer_id"], r["offset"]) for r in entries.collect()), entries.is_cached))
        return match(entries, window_days)

    monkeypatch.setattr(sessions, "match_refunds", noting)
    # Made-up records: refunds without a merchant, copies, and at last a text that is deliberately no JSON.
    no_merchant = _purchase("2023-03-01", "-5", customer=3).replace('"Shop"', "null")
    steps = [
        [(10, 5, _purchase("2023-03-01", "-5")), (11, 5, _purchase("2023-02-01", "9", customer=2)), (12, 5, no_merchant), (13, 5, no_merchant)],
        [(14, 5, _purchase("2023-02-20", "6")), (15, 5, _purchase("2023-02-20", "6")), (16, 5, _purchase("2023-02-20", "5", customer=2))],
        [(17, 5, _purchase("2023-02-25", "null")), (18, 5, "no object")],
    ]
    tables = _run_steps(spark, scratch, steps, lambda records, root: sessions.start_refund_matching(spark, records, root, f"{root}/checkpoint", buckets=3))
    found = [{r["offset"]: r["purchase_offset"] for r in sessions.current_matches(t).collect()} for t in tables]
    assert found == [{10: None, 12: None}, {10: 14, 12: None}, {10: 14, 12: None}]
    # Customer 2 never had a refund. Each start also asks for the columns of no entries.
    assert [rows for rows, kept in matched if kept] == [[(1, 10), (3, 12)], [(1, 10), (1, 14)], []]
