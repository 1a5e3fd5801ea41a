"""Kafka and socket sources: record projection and stream wiring without a server."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from kestrel.sources.kafka import KAFKA_RECORD_SCHEMA, stream_kafka, subscribe, topic_list, value_lines
from kestrel.sources.socket import stream_socket_lines


def test_subscription_and_value_decoding(spark):
    t = dt.datetime(2026, 4, 6, 0, 0, 0)
    # Made-up records: a tombstone, a health ping, a retry and an accented value.
    records = spark.createDataFrame(
        [
            (b"dev-1", "café tha".encode(), "term-events", 0, 0, t, 0),
            (b"dev-1", "café tha".encode(), "term-events", 0, 1, t, 0),
            (b"dev-2", None, "term-events-mobile", 3, 7, t, 0),
            (None, b"ping", "ops-heartbeat", 0, 9, t, 0),
            (None, b"", "term-events-mobile", 1, 2, t, 0),
        ],
        KAFKA_RECORD_SCHEMA,
    )
    lines = value_lines(subscribe(records, "term-events, term-events-mobile"))
    assert lines.columns == ["topic", "partition", "offset", "timestamp", "value"]
    got = sorted((r.topic, r.offset, r.value) for r in lines.collect())
    assert got == [("term-events", 0, "café tha"), ("term-events", 1, "café tha"), ("term-events-mobile", 2, "")]


def test_topic_list():
    assert topic_list(" a, b ,,c") == ["a", "b", "c"]
    with pytest.raises(ValueError):
        topic_list(" , ")


def test_socket_stream_is_wired_lazily(spark):
    lines = stream_socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["line_id", "value", "received_at"]


def test_visitor_labels_resolve_on_a_socket(spark):
    from kestrel.streaming.visitors import OCCURRENCE_SCHEMA, labelled

    assert labelled(stream_socket_lines(spark, "localhost", 9)).columns == OCCURRENCE_SCHEMA.names


def test_kafka_stream_options(spark):
    try:
        records = stream_kafka(spark, "broker:9092", "term-events,term-events-mobile", max_offsets_per_trigger=1000)
    except AnalysisException as err:
        if "kafka" not in str(err).lower():
            raise
        pytest.skip("the spark-sql-kafka connector is not on the classpath")
    assert records.isStreaming
