"""Batch folders that are merged while a job goes on writing and readers go on reading."""

import os

from pyspark.sql import types as T

from kestrel.streaming import sinks

SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def values(df):
    return sorted((r.batch_id, r.value) for r in df.collect())


def test_readers_see_the_same_rows_before_during_and_after_a_merge(spark, tmp_path):
    path = str(tmp_path / "out")
    assert values(sinks.read_batches(spark, path, SCHEMA)) == [] and sinks.merge_batches(spark, path) == 0
    write = sinks.batch_writer(path)
    for i in range(4):
        write(spark.createDataFrame([(f"v{i}",), (f"w{i}",)], SCHEMA), i)
    expected = [(i, f"{v}{i}") for i in range(4) for v in "vw"]
    before = sinks.read_batches(spark, path, SCHEMA)
    assert sinks.merge_batches(spark, path) == 3
    assert values(before) == expected  # began before the merge
    assert values(sinks.read_batches(spark, path, SCHEMA)) == expected
    assert list(sinks.batch_folders(spark, path)) == [3] and list(sinks.batch_folders(spark, path, merged=True)) == [0, 1, 2]

    write(spark.createDataFrame([("again",)], SCHEMA), 3)  # the newest batch is replayed
    write(spark.createDataFrame([("v4",)], SCHEMA), 4)
    expected = [*expected[:6], (3, "again"), (4, "v4")]
    assert values(sinks.read_batches(spark, path, SCHEMA)) == expected
    assert sinks.merge_batches(spark, path) == 1
    assert values(sinks.read_batches(spark, path, SCHEMA)) == expected


def test_an_unfinished_or_doubled_merge_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "out")
    for i in range(3):
        sinks.batch_writer(path)(spark.createDataFrame([(f"v{i}",)], SCHEMA), i)
    sinks.merge_batches(spark, path)
    merged = spark.read.parquet(sinks._merged(spark, path)[0][0])
    merged.write.parquet(f"{path}/_merged/0-0-other")  # ran at the same time, and saw less
    merged.write.parquet(f"{path}/_merged/2-9-broken")
    os.remove(f"{path}/_merged/2-9-broken/_SUCCESS")
    assert values(sinks.read_batches(spark, path, SCHEMA)) == [(0, "v0"), (1, "v1"), (2, "v2")]
