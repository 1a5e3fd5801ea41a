"""Running and trailing sums: small fixtures and a brute-force comparison."""

import datetime as dt
import random

import pytest

from kestrel.operators import windows as win

D = dt.date


def _rows(spark, rows):
    return spark.createDataFrame(rows, "pcode int, event_date date, duration int")


def _result(df):
    return sorted(
        ((r.pcode, r.event_date, r.duration, r.sum_duration) for r in df.collect()),
        key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2], -1 if t[3] is None else t[3]),
    )


SAMPLE = [
    (1438, D(2016, 5, 13), 165),
    (1438, D(2016, 5, 14), 595),
    (1438, D(2016, 5, 15), 105),
    (1629, D(2016, 5, 13), 12340),
    (1629, D(2016, 5, 14), 13850),
    (1629, D(2016, 5, 15), 227),
]
SAMPLE_SUMS = [165, 760, 865, 12340, 26190, 26417]

# Gaps, ties on a date and NULL durations.
FRAMES = [
    (1, D(2020, 1, 1), 1), (1, D(2020, 1, 2), 2), (1, D(2020, 1, 3), 4), (1, D(2020, 1, 4), 8),
    (1, D(2020, 1, 5), 16), (1, D(2020, 1, 10), 32),
    (2, D(2020, 1, 1), 10), (2, D(2020, 1, 1), 20), (2, D(2020, 1, 2), None),
    (3, D(2020, 1, 1), None),
]
EXPECTED = {
    "trailing_rows": [1, 3, 7, 15, 30, 60, 10, 30, 30, None],
    "cumulative_range": [1, 3, 7, 15, 31, 63, 30, 30, 30, None],
    "cumulative_rows": [1, 3, 7, 15, 31, 63, 10, 30, 30, None],
    "trailing_days": [1, 3, 7, 15, 30, 32, 30, 30, 30, None],
}
OPS = {
    "trailing_rows": win.trailing_rows_sum,
    "cumulative_range": win.cumulative_range_sum,
    "cumulative_rows": win.cumulative_rows_sum,
    "trailing_days": win.trailing_days_sum,
}


@pytest.mark.parametrize("name", sorted(OPS))
def test_sample_all_frames_agree(spark, name):
    got = _result(OPS[name](_rows(spark, SAMPLE)))
    assert [t[3] for t in got] == SAMPLE_SUMS


@pytest.mark.parametrize("name", sorted(OPS))
def test_frames_with_gaps_ties_and_nulls(spark, name):
    expected = sorted(
        (r + (s,) for r, s in zip(FRAMES, EXPECTED[name])),
        key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2], -1 if t[3] is None else t[3]),
    )
    assert _result(OPS[name](_rows(spark, FRAMES))) == expected


def _brute(rows, name):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: (r[1], -10**12 if r[2] is None else r[2]))
        for i, r in enumerate(rs):
            if name == "trailing_rows":
                frame = rs[max(0, i - 3): i + 1]
            elif name == "cumulative_rows":
                frame = rs[: i + 1]
            elif name == "cumulative_range":
                frame = [x for x in rs if x[1] <= r[1]]
            else:
                frame = [x for x in rs if r[1] - dt.timedelta(days=3) <= x[1] <= r[1]]
            vals = [x[2] for x in frame if x[2] is not None]
            out.append(r + (sum(vals) if vals else None,))
    return sorted(out, key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2], -1 if t[3] is None else t[3]))


@pytest.mark.parametrize("name", sorted(OPS))
def test_random_series_with_a_hot_key(spark, name):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        # Key 1 holds far more rows than the others; durations repeat.
        key = 1 if rng.random() < 0.4 else rng.randint(2, 6)
        day = D(2016, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 3, 5, 9, 10, 30]))
        duration = None if rng.random() < 0.1 else rng.choice([-5, 0, 7, 7, 100])
        rows.append((key, day, duration))
    assert _result(OPS[name](_rows(spark, rows))) == _brute(rows, name)


def test_daily_tables_and_rollup(spark):
    rows = _rows(spark, FRAMES)
    daily = {(r.pcode, r.event_date): (r.total, r.n_rows) for r in win.daily_totals(rows).collect()}
    assert daily[(2, D(2020, 1, 1))] == (30, 2)
    assert daily[(3, D(2020, 1, 1))] == (None, 1)
    trailing = {(r.pcode, r.event_date): r.trailing_sum for r in win.daily_trailing_rows_sum(rows).collect()}
    assert trailing[(1, D(2020, 1, 10))] == 4 + 8 + 16 + 32
    assert trailing[(2, D(2020, 1, 2))] == 30
    assert trailing[(3, D(2020, 1, 1))] is None
    levels = {(r.pcode, r.event_date, r.level): (r.total_duration, r.n_rows) for r in win.rollup_totals(rows).collect()}
    assert levels[(None, None, 3)] == (93, 10)
    assert levels[(2, None, 1)] == (30, 3)
    assert levels[(3, None, 1)] == (None, 1)


def test_row_frames_do_not_partition_by_key_alone(spark):
    plan = win.trailing_rows_sum(_rows(spark, FRAMES))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(pcode" in plan and "event_date" in plan


@pytest.mark.parametrize("name", ["trailing_rows", "cumulative_rows"])
def test_segments_and_copy_chunks_match_brute_force(spark, name):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        key = rng.choice([1, 1, 1, 2])
        day = D(2016, 1, 1) + dt.timedelta(days=rng.choice([0, 0, 1, 4]))
        duration = None if rng.random() < 0.1 else rng.choice([-7, -1, 0, 3, 3, 3, 9, 40, 41])
        rows.append((key, day, duration))
    rows += [(1, D(2016, 1, 1), 3)] * 50  # one large group of copies
    op = OPS[name]
    got = _result(op(_rows(spark, rows), segment_width=2, copies_per_task=7))
    assert got == _brute(rows, name)
