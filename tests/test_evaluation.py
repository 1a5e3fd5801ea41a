"""Splits, error metrics and the factor model."""

import math
import random

import pytest
from pyspark.sql import functions as F
from kestrel.operators import evaluation as ev


def test_mean_baseline_and_improvement(spark):
    # Train and validation ratings 2, 4, 3, 3 (mean 3); test ratings 5, 1, 3.
    split = spark.createDataFrame(
        [(1, 1, 2.0, "train"), (2, 2, 4.0, "train"), (1, 2, 3.0, "validation"), (2, 1, 3.0, "validation"),
         (1, 3, 5.0, "test"), (2, 3, 1.0, "test"), (9, 3, 3.0, "test")],
        "user_id int, item_id int, rating double, split string",
    )
    base = ev.mean_baseline(split).first()
    assert base.mean_rating == 3.0 and base.n_test == 3
    assert base.baseline_rmse == pytest.approx((8 / 3) ** 0.5)
    preds = split.where("split = 'test'").withColumn(
        "prediction", F.when(F.col("user_id") == 1, 4.0).when(F.col("user_id") == 2, 2.0)
    )
    row = ev.compare_to_mean(split, preds).first()
    assert row.model_rmse == pytest.approx(1.0)
    assert row.n_test_predicted == 2 and row.n_test == 3
    assert row.baseline_rmse_all == pytest.approx(1.632993, abs=1e-6)
    assert row.baseline_rmse_matched == pytest.approx(2.0)
    assert row.improvement_pct == pytest.approx(38.7628, abs=1e-4)
    assert row.improvement_matched_pct == pytest.approx(50.0)


def test_no_test_rows_gives_null_metrics(spark):
    split = spark.createDataFrame([(1, 1, 2.0, "train")], "user_id int, item_id int, rating double, split string")
    assert ev.mean_baseline(split).first().baseline_rmse is None
    assert ev.prediction_rmse(split).first().rmse is None


def test_time_split_buckets(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, ts) for ts in (10, 16, 17, 18, 29, -1)], "user_id int, item_id int, rating double, ts long")
    got = {r.ts: (r.bucket, r.split) for r in ev.time_split(rows).collect()}
    assert got == {10: (0, "train"), 16: (6, "validation"), 17: (7, "validation"), 18: (8, "test"), 29: (9, "test"), -1: (9, "test")}


def test_random_split_is_seeded_complete_and_partition_independent(spark):
    rows = spark.range(20000).select(
        (F.col("id") % 997).cast("int").alias("user_id"), (F.col("id") % 89).cast("int").alias("item_id"),
        (F.col("id") % 5).cast("double").alias("rating"), F.col("id").alias("ts"))
    a = ev.random_split(rows, seed=42)
    b = ev.random_split(rows.repartition(7), seed=42)
    join = a.join(b.withColumnRenamed("split", "split_b"), ["user_id", "item_id", "rating", "ts"])
    assert join.count() == 20000 and join.where("split <> split_b").count() == 0
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    for name, p in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(counts[name] - 20000 * p) <= 4 * (20000 * p * (1 - p)) ** 0.5
    other = {r.split for r in ev.random_split(rows, seed=7).limit(50).collect()}
    assert other <= {"train", "validation", "test"}


def test_random_split_spreads_a_row_that_is_a_third_of_the_data(spark):
    rows = spark.range(30000).select(F.when(F.col("id") < 10000, -1).otherwise(F.col("id")).alias("user_id"), F.lit(None).cast("double").alias("rating"))
    a = ev.random_split(rows, copies_per_task=700).groupBy("user_id", "split").count()
    b = ev.random_split(rows.repartition(5), copies_per_task=10**6).groupBy("user_id", "split").count()
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    hot = {r.split: r["count"] for r in a.where("user_id = -1").collect()}
    assert sum(hot.values()) == 10000
    for counts, n in ((hot, 10000), ({r.split: r.n for r in a.groupBy("split").agg(F.sum("count").alias("n")).collect()}, 30000)):
        for name, p in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
            assert abs(counts[name] - n * p) <= 4 * (n * p * (1 - p)) ** 0.5


def test_profiles(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, 1), (1, 2, 1.0, 1), (2, 2, 1.0, 1), (2, 2, 1.0, 1)], "user_id int, item_id int, rating double, ts long")
    assert tuple(ev.profile(rows).first()) == (4, 2, 2)
    assert tuple(ev.profile_approx(rows).first()) == (4, 2, 2)


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings from a rank-2 taste model plus noise, split by timestamp digit."""
    rng = random.Random(3)
    users = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(120)]
    items = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(80)]
    rows = []
    for u, (a, b) in enumerate(users):
        for i in rng.sample(range(len(items)), 30):
            c, d = items[i]
            r = min(5.0, max(1.0, round(3 + a * c + b * d + rng.gauss(0, 0.2))))
            rows.append((u, i, float(r), rng.randint(0, 10**6)))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, ts long")
    return ev.time_split(df).cache()


def test_profile_ignores_null_keys_and_handles_empty_input(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1.0, 1), (None, 2, 1.0, 1), (1, None, 1.0, 1)], "user_id int, item_id int, rating double, ts long"
    )
    assert tuple(ev.profile(rows).first()) == (3, 1, 2)
    empty = spark.createDataFrame([], "user_id int, item_id int, rating double, ts long")
    assert tuple(ev.profile(empty).first()) == (0, 0, 0)


@pytest.mark.parametrize("level,tolerance", [(1e5, 1e-9), (1e9, 1e-8)])
def test_errors_keep_their_digits_on_large_ratings(spark, level, tolerance):
    rows = [("train", 1, level), ("train", 1, level + 2), ("test", 1, level), ("test", 1, level + 3), ("test", 1, level), ("test", 2, level + 1)]
    ratings = spark.createDataFrame([(1, item, r, split) for split, item, r in rows], "user_id long, item_id long, rating double, split string")
    every = math.sqrt((1 + 4 + 1 + 0) / 4)
    assert ev.mean_baseline(ratings).first()["baseline_rmse"] == pytest.approx(every, abs=tolerance)
    row = ev.item_mean_comparison(ratings).first()
    assert row["model_rmse"] == pytest.approx(math.sqrt((1 + 4 + 1) / 3), abs=tolerance)
    assert row["baseline_rmse_all"] == pytest.approx(every, abs=tolerance)
    predicted = ratings.where("split = 'test'").withColumn("prediction", F.lit(level + 1))
    assert ev.compare_to_mean(ratings, predicted).first()["baseline_rmse_all"] == pytest.approx(every, abs=tolerance)
