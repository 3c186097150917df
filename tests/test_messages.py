from collections import Counter

from tests import brute
from txnflow.functions.json_codec import with_decoded_payload
from txnflow.operators.messages import decode_messages, message_rejects
from txnflow.plans.pipelines import encode_messages
from txnflow.operators.cleaning import clean_transactions


def test_decode_matches_rules(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        records = spark.read.parquet(f"{folder}/txn_messages.parquet")
        want = Counter()
        for r in records.select("partition", "offset", "value").collect():
            fields, status = brute.decode_value(r["value"])
            want[(r["partition"], r["offset"], *fields, status)] += 1
        got = Counter(tuple(r) for r in decode_messages(records).collect())
        assert got == want


def test_rejects_are_the_non_ok_records(spark, odd_tables):
    records = spark.read.parquet(f"{odd_tables}/txn_messages.parquet")
    audited = decode_messages(records)
    assert message_rejects(records).count() == audited.where("status != 'ok'").count()


def test_made_up_payloads(spark):
    # Hand-written payloads, made up for the test.
    values = [
        '{"Customer_ID":5,"Date":"2023-01-02","Extra":1}',
        '{"Customer_ID":"5","Date":"2023-01-02"}',
        '{"customer_id":5,"Date":"2023-01-02"}',
        '{"Customer_ID":5,"Date":"2023-1-2"}',
        '{"Customer_ID":5,"Date":"2023-01-02"} trailing',
        '{"Customer_ID":5,',
        "",
        None,
        "[1]",
        ' {"Customer_ID":5,"Date":"2023-01-02","Transaction_Amount":Infinity} ',
    ]
    df = spark.createDataFrame([(0, i, v.encode() if v is not None else None) for i, v in enumerate(values)],
                               "partition int, offset bigint, value binary")
    statuses = [r["status"] for r in decode_messages(df).orderBy("offset").collect()]
    assert statuses == ["ok", "no_key", "no_key", "no_key", "corrupt", "corrupt", "corrupt", "corrupt", "corrupt", "ok"]


def test_encode_then_decode_round_trips(spark, small_tables):
    clean = clean_transactions(spark.read.parquet(f"{small_tables}/txn_raw.parquet"), "2025-06-19")
    encoded = encode_messages(clean)
    decoded = with_decoded_payload(encoded, "value", []).drop("_object")
    assert Counter(tuple(r) for r in decoded.collect()) == Counter(tuple(r) for r in clean.collect())
    keys = encoded.select("key").collect()
    assert all(k["key"].count("-") >= 3 for k in keys)


def test_only_bare_numbers_are_amounts(spark):
    # Made-up payloads with the amount as a number and as text.
    values = ['"NaN"', '"Infinity"', '"12.5"', "12.5", "3"]
    df = spark.createDataFrame([(i, '{"Transaction_Amount": %s}' % v) for i, v in enumerate(values)], "i int, value string")
    amounts = {r["i"]: r["Transaction_Amount"] for r in with_decoded_payload(df, "value", ["i"]).collect()}
    assert amounts == {0: None, 1: None, 2: None, 3: 12.5, 4: 3.0}


def test_trailing_content_is_corrupt(spark):
    # Made-up payloads with content after the object.
    values = ['{"Customer_ID":5}] x', '{"Customer_ID":5},{"b":2}', '{"Customer_ID":5} {}',
              '{"Customer_ID":5,"FullName":"a}]b"}', '{"Customer_ID":5,"FullName":"q\\"}"}',
              '{"Customer_ID":5}]]]]', '{"Customer_ID":5}]]}']
    df = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    statuses = [r["status"] for r in decode_messages(df).orderBy("offset").collect()]
    assert statuses == ["corrupt", "corrupt", "corrupt", "no_key", "no_key", "corrupt", "corrupt"]


def test_text_fields_must_be_json_strings(spark):
    # Made-up payloads: a number and a boolean where text belongs.
    values = ['{"Customer_ID":5,"Date":"2023-01-02","FullName":12,"Gender":true,"Category":"A"}']
    df = spark.createDataFrame([(0, 0, v.encode()) for v in values], "partition int, offset bigint, value binary")
    row = decode_messages(df).collect()[0]
    assert (row["fullname"], row["gender"], row["category"], row["status"]) == (None, None, "A", "ok")
