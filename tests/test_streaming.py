"""Streaming jobs on tiny replays: one file per micro-batch, with restarts."""

import datetime as dt
import os
import time

import pytest

from kestrel.session import ship_package
from kestrel.sources.kafka import KAFKA_RECORD_SCHEMA, stream_captured_records
from kestrel.streaming import blocklist, sinks, terms, visitors

ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


@pytest.fixture(scope="module", autouse=True)
def shipped(spark, tmp_path_factory):
    ship_package(spark, str(tmp_path_factory.mktemp("pkg") / "kestrel.zip"))


def _publish(spark, rows, schema, folder, index):
    """Write one batch file into the stream source folder."""
    staging = f"{folder}-staging-{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{index:05d}.parquet")
    os.replace(os.path.join(staging, part), target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


def _lines_stream(spark, folder):
    return spark.readStream.schema(blocklist.LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_blocklist_counts_per_interval(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "line_id long, value string, received_at timestamp"
    _publish(spark, [(1, "a\t,\ta\tb!", T0)], schema, src, 0)
    _publish(spark, [(2, "a\t?\t.", T0 + dt.timedelta(seconds=5))], schema, src, 1)
    blocked = spark.createDataFrame([(",",), ("?",), ("!",), (".",)], "token string")
    sinks.run_to_end(blocklist.start_blocklist_counts(_lines_stream(spark, src), blocked, out, ckpt, trigger=ONCE), 300)
    got = sorted((r.batch_start, r.token, r["count"]) for r in blocklist.read_blocklist_counts(spark, out).collect())
    five = T0 + dt.timedelta(seconds=5)
    assert got == [(T0, "a", 2), (T0, "b!", 1), (five, "a", 1)]


def test_new_and_returning_survive_a_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "line_id long, value string, received_at timestamp"
    _publish(spark, [(1, "a b a", T0)], schema, src, 0)
    sinks.run_to_end(visitors.start_visitor_labels(_lines_stream(spark, src), out, ckpt, trigger=ONCE), 300)
    _publish(spark, [(2, "b c", T0 + dt.timedelta(seconds=3))], schema, src, 1)
    sinks.run_to_end(visitors.start_visitor_labels(_lines_stream(spark, src), out, ckpt, trigger=ONCE), 300)
    got = sorted(tuple(r) for r in visitors.read_visitor_labels(spark, out).collect())
    assert got == [
        (1, 0, "a", 1, "new"), (1, 1, "b", 1, "new"), (1, 2, "a", 2, "returning"),
        (2, 0, "b", 2, "returning"), (2, 1, "c", 1, "new"),
    ]
    counts = sorted(tuple(r) for r in visitors.read_new_visitor_counts(spark, out).collect())
    assert counts == [(T0, 2, 1), (T0 + dt.timedelta(seconds=2), 1, 1)]


def test_visitor_counts_are_kept_without_a_python_call_per_handle(spark, tmp_path):
    stream = visitors.with_totals(_lines_stream(spark, str(tmp_path)))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan, plan


def _records(batch):
    return [
        (None, token.encode(), "term-events", 0, offset, T0 + dt.timedelta(seconds=100 + sec), 0)
        for offset, (token, sec) in batch
    ]


TTL_BATCHES = [
    [(0, ("a", 0)), (1, ("b", 0))],
    [(2, ("a", 50))],
    [(3, ("c", 100))],
    [(4, ("b", 105))],
    [(5, ("c", 200))],
]


def test_runs_expire_after_idle_ttl_and_resume(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, batch in enumerate(TTL_BATCHES):
        _publish(spark, _records(batch), KAFKA_RECORD_SCHEMA, src, i)
        if i in (1, 4):  # stop part-way, then restart from the checkpoint
            stream = stream_captured_records(spark, src, max_files_per_trigger=1)
            sinks.run_to_end(terms.start_interval_counts(stream, out, ckpt, trigger=ONCE), 300)
    s = lambda sec: T0 + dt.timedelta(seconds=100 + sec)
    got = sorted(tuple(r) for r in terms.read_ttl_runs(spark, out).collect())
    assert got == [
        ("a", s(0), s(50), 2, True),
        ("b", s(0), s(0), 1, True),
        ("b", s(105), s(105), 1, True),
        ("c", s(100), s(100), 1, True),
        ("c", s(200), s(200), 1, False),
    ]


def test_running_counts_and_live_state(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, batch in enumerate(TTL_BATCHES):
        _publish(spark, _records(batch), KAFKA_RECORD_SCHEMA, src, i)
    stream = stream_captured_records(spark, src, max_files_per_trigger=1)
    sinks.run_to_end(terms.start_interval_counts(stream, out, ckpt, trigger=ONCE), 300)
    s = lambda sec: T0 + dt.timedelta(seconds=100 + sec)
    running = sorted(tuple(r) for r in terms.read_running_counts(spark, out).collect())
    assert running == sorted(
        [(s(0), "a", 1), (s(0), "b", 1), (s(50), "a", 2), (s(100), "b", 2), (s(100), "c", 1), (s(200), "c", 2)]
    )
    live = sorted(tuple(r) for r in terms.read_state_snapshot(spark, out).collect())
    # At the end of the interval starting at 100 s, a (last seen exactly 60 s
    # before) is still live with 2, b restarted at 105 s and c has 1.
    assert live == [(s(0), 2, 2), (s(50), 2, 3), (s(100), 3, 4), (s(200), 1, 1)]


def test_late_records_count_at_their_own_time_after_a_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hours = 3600
    for i, batch in enumerate([[(0, ("a", 5 * hours))], [(1, ("a", 0)), (2, ("a", 30))]]):
        _publish(spark, _records(batch), KAFKA_RECORD_SCHEMA, src, i)
        sinks.run_to_end(terms.start_interval_counts(stream_captured_records(spark, src), out, ckpt, trigger=ONCE), 300)
    s = lambda sec: T0 + dt.timedelta(seconds=100 + sec)
    assert sorted(tuple(r) for r in terms.read_running_counts(spark, out).collect()) == [
        (s(0), "a", 1), (s(30), "a", 2), (s(5 * hours), "a", 3),
    ]
    assert sorted(tuple(r) for r in terms.read_ttl_runs(spark, out).collect()) == [
        ("a", s(0), s(30), 2, True), ("a", s(5 * hours), s(5 * hours), 1, False),
    ]


def test_a_record_without_terms_moves_the_stream_clock(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _publish(spark, _records([(0, ("a", 0)), (1, ("  ", 100))]), KAFKA_RECORD_SCHEMA, src, 0)
    sinks.run_to_end(terms.start_interval_counts(stream_captured_records(spark, src), out, ckpt, trigger=ONCE), 300)
    s = T0 + dt.timedelta(seconds=100)
    assert [tuple(r) for r in terms.read_ttl_runs(spark, out).collect()] == [("a", s, s, 1, True)]


def test_running_totals_stay_in_state(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, batch in enumerate(TTL_BATCHES[:4]):
        _publish(spark, _records(batch), KAFKA_RECORD_SCHEMA, src, i)
        if i % 2:
            sinks.run_to_end(terms.start_term_totals(stream_captured_records(spark, src), out, ckpt, trigger=ONCE), 300)
    assert sorted(tuple(r) for r in terms.read_term_totals(spark, out).collect()) == [("a", 2), ("b", 2), ("c", 1)]


def test_a_hot_handle_is_numbered_in_chunks(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "line_id long, value string, received_at timestamp"
    lines = [(i, "hot " * 3 + f"h{i % 7} hot", T0) for i in range(50)]
    for i, part in enumerate((lines[:23], lines[23:])):
        _publish(spark, part, schema, src, i)
        sinks.run_to_end(visitors.start_visitor_labels(_lines_stream(spark, src), out, ckpt, trigger=ONCE, lines_per_chunk=5), 300)
    seen, expected = {}, []
    for line_id, value, _ in lines:
        for position, token in enumerate(value.split(" ")):
            seen[token] = seen.get(token, 0) + 1
            expected.append((line_id, position, token, seen[token], "new" if seen[token] == 1 else "returning"))
    assert sorted(tuple(r) for r in visitors.read_visitor_labels(spark, out).collect()) == sorted(expected)
    at_rest = visitors.labelled(spark.createDataFrame(lines, schema), lines_per_chunk=5).drop("received_at")
    assert sorted(tuple(r) for r in at_rest.collect()) == sorted(expected)
