"""Popular picks and record lateness against plain loops, with narrow ranges."""

import datetime as dt
import random

from kestrel.operators.lateness import record_lateness


def test_lateness_looks_back_across_segments(spark):
    start = dt.datetime(2024, 5, 1)
    seconds = [0, 50, 20, 60, 10, 61, 5, 90, 90]
    rows = [("t", 0, i, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    expected = {i: max([0, *(s - seconds[i] for s in seconds[:i])]) * 1_000_000 for i in range(len(seconds))}
    for segment in (2, 3, 100):
        assert {r["offset"]: r.late_us for r in record_lateness(records, segment).collect()} == expected
