"""Term counts in the state store: expiry, corrections by late records, restarts and snapshots."""

import datetime as dt
import random

import pytest

from kestrel.session import ship_package
from kestrel.sources.kafka import KAFKA_RECORD_SCHEMA, stream_captured_records
from kestrel.streaming import live_terms, sinks

ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module", autouse=True)
def shipped(spark, tmp_path_factory):
    ship_package(spark, str(tmp_path_factory.mktemp("pkg") / "kestrel.zip"))


@pytest.fixture
def job(spark, tmp_path):
    """Feed ``(text, seconds)`` records to a job that stops after each call and resumes at the next."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))

    def feed(start, records):
        rows = [(None, text.encode(), "term-events", 0, i, at(seconds), 0) for i, (text, seconds) in enumerate(records)]
        spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).write.mode("append").parquet(source)
        sinks.run_to_end(start(stream_captured_records(spark, source), out, checkpoint, trigger=ONCE), 300)

    feed.out, feed.checkpoint = out, checkpoint
    return feed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def reported(spark, job):
    return rows(sinks.read_batches(spark, job.out, live_terms.RUN_SCHEMA).drop("batch_id"))


def test_a_term_is_reported_once_after_idling_and_starts_again_from_zero(spark, job):
    job(live_terms.start_expiring_counts, [("a b", 0), ("a", 50)])
    assert rows(live_terms.live_terms(spark, job.checkpoint)) == [("a", at(0), at(50), 2), ("b", at(0), at(0), 1)]
    assert reported(spark, job) == []
    job(live_terms.start_expiring_counts, [("c", 110)])  # b idled for more than 60 s, a for exactly 60 s
    assert reported(spark, job) == [("b", at(0), at(0), 1)]
    assert rows(live_terms.live_terms(spark, job.checkpoint)) == [("a", at(0), at(50), 2), ("c", at(110), at(110), 1)]
    job(live_terms.start_expiring_counts, [("b", 115), ("  ", 300)])  # a record without terms moves the clock too
    assert reported(spark, job) == [
        ("a", at(0), at(50), 2), ("b", at(0), at(0), 1), ("b", at(115), at(115), 1), ("c", at(110), at(110), 1),
    ]
    assert rows(live_terms.live_terms(spark, job.checkpoint)) == []


def test_late_records_join_the_runs_they_belong_to(spark, job):
    job(live_terms.start_expiring_counts, [("a", 0), ("a", 100), ("b", 1000)])
    assert [r[-1] for r in rows(live_terms.read_runs(spark, job.out, job.checkpoint))] == [True, True, False]
    job(live_terms.start_expiring_counts, [("a", 50), ("c", 400)])
    assert rows(live_terms.read_runs(spark, job.out, job.checkpoint)) == [
        ("a", at(0), at(100), 3, True), ("b", at(1000), at(1000), 1, False), ("c", at(400), at(400), 1, True),
    ]


def test_totals_rise_when_late_records_come(spark, job):
    job(live_terms.start_running_counts, [("a a b", 3), ("a", 25)])
    job(live_terms.start_running_counts, [("a", 28), ("a", 12), ("b", 1), ("a", 40)])
    assert rows(live_terms.read_running_counts(spark, job.out)) == [
        (at(0), "a", 2), (at(0), "b", 2), (at(10), "a", 3), (at(20), "a", 5), (at(40), "a", 6),
    ]


def expected_runs(records, ttl=60):
    newest, times = max(s for _, s in records), {}
    for text, s in records:
        for term in text.split(" "):
            times.setdefault(term, []).append(s)
    for term, seen in times.items():
        run = []
        for s in [*sorted(seen), float("inf")]:
            if run and s - run[-1] > ttl:
                yield term, at(run[0]), at(run[-1]), len(run), newest - run[-1] > ttl
                run = []
            run.append(s)


def test_any_order_and_any_restarts_give_the_same_rows(spark, job, tmp_path):
    chance = random.Random(5)
    records = [(" ".join(chance.choices("abcde", [9, 3, 1, 1, 1], k=3)), chance.randrange(2000)) for _ in range(120)]
    for part in (records[:50], records[50:60], records[60:]):
        job(live_terms.start_expiring_counts, part)
    assert rows(live_terms.read_runs(spark, job.out, job.checkpoint)) == sorted(expected_runs(records))


def test_running_counts_in_any_order(spark, job):
    chance = random.Random(6)
    records = [(chance.choice("aaab"), chance.randrange(300)) for _ in range(80)]
    for part in (records[:30], records[30:35], records[35:]):
        job(live_terms.start_running_counts, part)
    expected = {
        (at(s // 10 * 10), term, sum(t == term and other < s // 10 * 10 + 10 for t, other in records)) for term, s in records
    }
    assert rows(live_terms.read_running_counts(spark, job.out)) == sorted(expected)


def test_a_batch_that_fails_after_its_write_is_written_again(spark, job, monkeypatch):
    write_batch = sinks.batch_writer

    def failing(path, transform=None):
        def write(batch, batch_id):
            write_batch(path, transform)(batch, batch_id)
            raise RuntimeError("lost before the commit")

        return write

    job(live_terms.start_expiring_counts, [("a", 0), ("b", 10)])
    with monkeypatch.context() as patched, pytest.raises(Exception, match="lost before the commit"):
        patched.setattr(sinks, "batch_writer", failing)
        job(live_terms.start_expiring_counts, [("a", 5), ("a", 500)])
    job(live_terms.start_expiring_counts, [("b", 505)])
    assert rows(live_terms.read_runs(spark, job.out, job.checkpoint)) == [
        ("a", at(0), at(5), 2, True), ("a", at(500), at(500), 1, False),
        ("b", at(10), at(10), 1, True), ("b", at(505), at(505), 1, False),
    ]


def test_many_live_terms_share_few_rows_of_state(spark, job):
    job(live_terms.start_expiring_counts, [(f"t{i}", 0) for i in range(600)])
    assert live_terms.live_terms(spark, job.checkpoint).count() == 600
    assert spark.read.format("statestore").load(job.checkpoint).count() <= live_terms.STATE_GROUPS + 1
