"""Landed records and device sessions on tiny streams, with retries, restarts and failures."""

import datetime as dt

import pytest

from kestrel.session import ship_package
from kestrel.sources.kafka import KAFKA_RECORD_SCHEMA, stream_captured_records
from kestrel.streaming import landing, live_terms, sessions, sinks

ONCE = {"availableNow": True}


def at(seconds):
    return dt.datetime(2026, 1, 1, 23, 59) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module", autouse=True)
def shipped(spark, tmp_path_factory):
    ship_package(spark, str(tmp_path_factory.mktemp("pkg") / "kestrel.zip"))


@pytest.fixture
def job(spark, tmp_path):
    """Feed ``(key, value, offset, seconds)`` records to a job that stops after each call."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))

    def feed(start, records):
        rows = [(key, value, "term-events", 0, offset, at(seconds), 0) for key, value, offset, seconds in records]
        spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).write.mode("append").parquet(source)
        sinks.run_to_end(start(stream_captured_records(spark, source), out, checkpoint, trigger=ONCE), 300)

    feed.out, feed.checkpoint = out, checkpoint
    return feed


def test_every_record_lands_once_or_is_set_aside(spark, job, monkeypatch):
    def landed():
        return sorted((r.offset, r.day.day, r.device, r.value) for r in landing.read_landed(spark, job.out).collect())

    # Made-up records: retries in the same and in later batches, tombstones and broken text.
    job(landing.start_landing, [(b"d", b"x", 1, 0), (b"d", b"x", 2, 0), (None, b"", 3, 61), (b"d", None, 4, 1), (b"\xff", b"y", 5, 1), (b"d", b"\xc3", 6, 1)])
    assert landed() == [(1, 1, "d", "x"), (3, 2, None, "")]
    write_batch = sinks.batch_writer

    def failing(path, transform=None, partition_by=()):
        def write(batch, batch_id):
            write_batch(path, transform, partition_by)(batch, batch_id)
            if path.endswith("landed"):
                raise RuntimeError("lost before the commit")

        return write

    with monkeypatch.context() as patched, pytest.raises(Exception, match="lost before the commit"):
        patched.setattr(sinks, "batch_writer", failing)
        job(landing.start_landing, [(b"d", b"x", 7, 0), (None, b"", 8, 61), (b"d", b"x", 9, 1)])
    job(landing.start_landing, [(b"d", b"x", 10, 1), (b"e", b"x", 11, 1)])
    expected = [(1, 1, "d", "x"), (3, 2, None, ""), (9, 1, "d", "x"), (11, 1, "e", "x")]
    assert landed() == expected
    assert landing.merge_landed(spark, job.out) > 0 and landed() == expected
    assert sorted((r.offset, r.reason) for r in landing.read_set_aside(spark, job.out).collect()) == [
        (4, "no value"), (5, "key is not UTF-8"), (6, "value is not UTF-8"),
    ]


def test_sessions_close_after_idling_and_take_in_late_records(spark, job):
    job(sessions.start_device_sessions, [(b"d", b"a b", 1, 0), (b"d", b"a", 2, 60), (b"e", b"", 3, 0), (None, b"a", 4, 500)])
    assert sorted((r.device, r.n_records, r.terms) for r in sessions.open_sessions(spark, job.checkpoint).collect()) == [("d", 2, ["a", "b"]), ("e", 1, [""])]
    job(sessions.start_device_sessions, [(b"d", b"c", 5, 180), (b"e", b"z", 6, 300)])
    job(sessions.start_device_sessions, [(b"d", b"b d", 7, 120)])  # joins two sessions that were reported
    rows = sessions.read_sessions(spark, job.out, job.checkpoint).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("d", at(0), at(180), 4, 4, True), ("e", at(0), at(0), 1, 1, True), ("e", at(300), at(300), 1, 1, False),
    ]


def test_many_open_sessions_share_few_rows_of_state(spark, job):
    # Made-up devices, each with one search.
    job(sessions.start_device_sessions, [(f"d{i}".encode(), b"x y", i, 0) for i in range(600)])
    assert [r.terms for r in sessions.open_sessions(spark, job.checkpoint).collect()] == [["x", "y"]] * 600
    assert spark.read.format("statestore").load(job.checkpoint).count() <= live_terms.STATE_GROUPS + 1
