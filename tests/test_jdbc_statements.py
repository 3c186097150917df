"""Statements and connector options, as far as they can be tested without a database or a broker."""

import datetime as dt

import duckdb
import pytest
from txnflow.sources.topics import Topic, publish, read_topic, stream_topic


class Recorder:
    """Stands for a reader or writer and notes the calls made on it."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        if name in ("read", "readStream", "write"):
            self.calls.append((name,))
            return self

        def call(*args, **options):
            self.calls.append((name, *args, *sorted(options.items())))
            return self

        return call


def test_kafka_gets_the_callers_options():
    topic = Topic("txn-clean", kafka_options={"kafka.bootstrap.servers": "broker:9092"}, min_partitions=12)
    settings = ("options", ("kafka.bootstrap.servers", "broker:9092"))
    stream = Recorder()
    stream_topic(stream, topic, "unused", "earliest")
    assert stream.calls == [
        ("readStream",), ("format", "kafka"), settings, ("option", "minPartitions", 12), ("option", "subscribe", "txn-clean"),
        ("option", "startingOffsets", "earliest"), ("load",),
    ]
    batch = Recorder()
    read_topic(batch, topic)
    assert batch.calls[:3] == [("read",), ("format", "kafka"), settings] and ("option", "subscribe", "txn-clean") in batch.calls


def test_kafka_sink_gets_key_and_value(spark):
    sent = Recorder()
    sent.select = lambda *columns: sent.calls.append(len(columns)) or sent
    publish(sent, Topic("txn-clean", kafka_options={"a": "b"}))
    assert sent.calls == [2, ("write",), ("format", "kafka"), ("options", ("a", "b")), ("option", "topic", "txn-clean"), ("save",)]
