"""Rating-text loading, splits, baselines and ALS model selection.

Input is ``user::item::rating::timestamp`` text; malformed lines go to a
quarantine instead of failing the job.  Two split schemes are offered: a
seeded random 60/20/20 split and a deterministic split on the last digit
of the timestamp (buckets 0-5 train, 6-7 validation, 8-9 test).

``run_model_selection`` is the tuning job end to end: profile, random
split, eight-point ALS grid on train scored on validation, and the winner
(not refitted) scored on the test split against the train+validation mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import als
from kestrel.operators import evaluation as ev
from kestrel.sources.rating_text import (
    rating_line_rejects as _rejects,
    ratings_from_lines,
    read_rating_text,
)
from kestrel.session import persisted, read_table, share_package

LINES_TABLE = "rating_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE).select("line")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_from_lines(_lines(spark, data_dir))


def _time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.time_split(_rows(spark, data_dir))


def ratings_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines as typed rows, repeats kept."""
    return _rows(spark, data_dir)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid rating line with the reason it was set aside."""
    return _rejects(_lines(spark, data_dir))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of ratings, distinct users and distinct items."""
    return ev.profile(_rows(spark, data_dir))


def ratings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count with HyperLogLog distinct users and items."""
    return ev.profile_approx(_rows(spark, data_dir))


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 60/20/20 train, validation and test assignment per row."""
    return ev.random_split(_rows(spark, data_dir), seed=als.DEFAULT_SEED)


def ratings_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split on the last digit of the timestamp: 0-5 train, 6-7 validation, 8-9 test."""
    return _time_split(spark, data_dir)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every test rating with the train+validation mean."""
    return ev.mean_baseline(_time_split(spark, data_dir))


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the per-item train mean over the test rows it can predict."""
    return ev.prediction_rmse(_time_split(spark, data_dir))


def baseline_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent by which the per-item mean beats the global mean, on all and on predicted test rows."""
    compared = ev.item_mean_comparison(_time_split(spark, data_dir))
    return compared.select(
        "model_rmse",
        "baseline_rmse_all",
        "baseline_rmse_matched",
        "improvement_pct",
        "improvement_matched_pct",
    )


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of ALS (rank 8, regularisation 0.1, 10 iterations) fitted on train."""
    model = als.fit(_train(_time_split(spark, data_dir)), rank=8, reg=0.1, iterations=10)
    return als.factors(model)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions for the test rows whose user and item occur in train."""
    split = _time_split(spark, data_dir)
    model = als.fit(_train(split), rank=8, reg=0.1, iterations=10)
    test = split.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    return als.predict(model, test).select("user_id", "item_id", "rating", "prediction")


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten best unrated items by an ALS model fitted on all valid rating lines."""
    share_package(spark)
    rows = _rows(spark, data_dir)
    return als.recommend_unrated(als.fit(rows, rank=8, reg=0.1, iterations=10), rows, 10)


def _time_grid(spark: SparkSession, data_dir: str):
    split = _time_split(spark, data_dir)
    result = als.grid_search(_train(split), split.where(F.col("split") == "validation"))
    return split, result


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the eight ALS grid points, with the winner flagged."""
    _, result = _time_grid(spark, data_dir)
    return result.to_frame(spark)


def _one_row(df: DataFrame) -> DataFrame:
    """Compute a one-row metrics frame now, so its cached inputs can be released."""
    return df.sparkSession.createDataFrame([df.first()], df.schema)


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the best grid point against the mean, with both row counts."""
    # Parse the text once for the grid, the held-out scoring and the baselines.
    with persisted(_time_split(spark, data_dir)) as split:
        result = als.grid_search(_train(split), split.where(F.col("split") == "validation"))
        best = result.best
        return _one_row(
            als.evaluate_best(result, split).select(
                F.lit(best.rank).cast("int").alias("best_rank"),
                F.lit(float(best.reg)).alias("best_reg"),
                F.lit(best.iterations).cast("int").alias("best_iterations"),
                F.col("model_rmse").alias("test_rmse"),
                "n_test_predicted",
                "n_test",
                "mean_rating",
                "baseline_rmse_all",
                "baseline_rmse_matched",
                "improvement_pct",
                "improvement_matched_pct",
            )
        )


def model_selection(lines: DataFrame, seed: int = als.DEFAULT_SEED) -> DataFrame:
    """The tuning job over a DataFrame of text ``line`` rows; one result row.

    The text is parsed and split once and kept (memory, then disk) while the
    profile, the grid and the held-out scoring reuse it.
    """
    with persisted(ev.random_split(ratings_from_lines(lines), seed=seed)) as split:
        return _one_row(_select_and_score(split, seed))


def _select_and_score(split: DataFrame, seed: int) -> DataFrame:
    rows = split.drop("split")
    sizes = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("n_validation"),
    )
    result = als.grid_search(
        split.where(F.col("split") == "train"),
        split.where(F.col("split") == "validation"),
        seed=seed,
    )
    best = result.best
    best_err = next(err for p, err, _ in result.points if p.index == best.index)
    held_out = als.evaluate_best(result, split)
    # All parts are single-row aggregates of the same data; unionByName +
    # max folds them into one row without a join.
    metric_cols = [
        "n_ratings", "n_users", "n_items", "n_train", "n_validation",
        "n_test", "model_rmse", "n_test_predicted", "mean_rating", "baseline_rmse_all",
        "improvement_pct",
    ]
    parts = [ev.profile(rows), sizes, held_out]
    aligned = [
        p.select(*[F.col(c).cast("double") if c in p.columns else F.lit(None).cast("double").alias(c) for c in metric_cols])
        for p in parts
    ]
    folded = aligned[0].unionByName(aligned[1]).unionByName(aligned[2]).agg(
        *[F.max(c).alias(c) for c in metric_cols]
    )
    return folded.select(
        F.col("n_ratings").cast("bigint"),
        F.col("n_users").cast("bigint"),
        F.col("n_items").cast("bigint"),
        F.col("n_train").cast("bigint"),
        F.col("n_validation").cast("bigint"),
        F.col("n_test").cast("bigint"),
        F.lit(best.rank).cast("int").alias("best_rank"),
        F.lit(float(best.reg)).alias("best_reg"),
        F.lit(best.iterations).cast("int").alias("best_iterations"),
        F.lit(best_err).cast("double").alias("validation_rmse"),
        F.col("model_rmse").cast("double").alias("test_rmse"),
        F.col("n_test_predicted").cast("bigint"),
        F.col("mean_rating").cast("double"),
        F.col("baseline_rmse_all").cast("double").alias("baseline_rmse"),
        F.col("improvement_pct").cast("double"),
    )


def run_model_selection(
    spark: SparkSession,
    text_path: str,
    seed: int = als.DEFAULT_SEED,
    rejects_path: str | None = None,
) -> DataFrame:
    """The tuning job with the rating text location as its parameter.

    With ``rejects_path`` the malformed lines and their reasons are written
    there (replacing an earlier quarantine) before tuning starts.
    """
    lines = read_rating_text(spark, text_path)
    if rejects_path:
        _rejects(lines).write.mode("overwrite").parquet(rejects_path)
    return model_selection(lines, seed)


def als_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning job end to end on a random split: profile, grid, test error, gain over the mean."""
    return model_selection(_lines(spark, data_dir))


# Reference SQL (DuckDB dialect) over a view named ``rating_lines``; tests
# compare the Spark jobs with it.
RATING_LINES_PARSED_SQL = r"""
SELECT line, f, len(f) AS n_fields,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS item_id,
       CASE WHEN regexp_full_match(f[3], '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
FROM (SELECT line,
             string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, '::') AS f
      FROM rating_lines)
"""

RATINGS_FROM_TEXT_SQL = f"""
SELECT user_id, item_id, rating, ts FROM ({RATING_LINES_PARSED_SQL})
WHERE n_fields = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND rating IS NOT NULL AND ts IS NOT NULL
"""

RATING_LINE_REJECTS_SQL = f"""
SELECT line, reason FROM (
  SELECT line,
         CASE WHEN trim(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ' ') = '' THEN 'blank line'
              WHEN n_fields <> 4 THEN 'expected 4 fields separated by ''::'''
              WHEN user_id IS NULL THEN 'user id is not a 32-bit integer'
              WHEN item_id IS NULL THEN 'item id is not a 32-bit integer'
              WHEN rating IS NULL THEN 'rating is not a decimal number'
              WHEN ts IS NULL THEN 'timestamp is not a 64-bit integer' END AS reason
  FROM ({RATING_LINES_PARSED_SQL}))
WHERE reason IS NOT NULL
"""

RATINGS_PROFILE_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ({RATINGS_FROM_TEXT_SQL})
"""

RATINGS_TIME_SPLIT_SQL = f"""
SELECT user_id, item_id, rating, ts, CAST(((ts % 10) + 10) % 10 AS INTEGER) AS bucket,
       CASE WHEN ((ts % 10) + 10) % 10 < 6 THEN 'train'
            WHEN ((ts % 10) + 10) % 10 < 8 THEN 'validation' ELSE 'test' END AS split
FROM ({RATINGS_FROM_TEXT_SQL})
"""

MEAN_BASELINE_SQL = f"""
WITH s AS ({RATINGS_TIME_SPLIT_SQL}),
m AS (SELECT avg(rating) AS mean_rating FROM s WHERE split IN ('train', 'validation'))
SELECT m.mean_rating,
       sqrt(avg((m.mean_rating - s.rating) * (m.mean_rating - s.rating))) AS baseline_rmse,
       count(s.rating) AS n_test
FROM m LEFT JOIN s ON s.split = 'test'
GROUP BY m.mean_rating
"""

PREDICTION_RMSE_SQL = f"""
WITH s AS ({RATINGS_TIME_SPLIT_SQL}),
im AS (SELECT item_id, avg(rating) AS p FROM s WHERE split = 'train' GROUP BY item_id)
SELECT sqrt(avg((im.p - s.rating) * (im.p - s.rating))) AS rmse,
       count(im.p) AS n_predicted, count(*) AS n_test
FROM s LEFT JOIN im USING (item_id) WHERE s.split = 'test'
"""

BASELINE_IMPROVEMENT_SQL = f"""
WITH s AS ({RATINGS_TIME_SPLIT_SQL}),
im AS (SELECT item_id, avg(rating) AS p FROM s WHERE split = 'train' GROUP BY item_id),
m AS (SELECT avg(rating) AS mean_rating FROM s WHERE split IN ('train', 'validation')),
t AS (SELECT s.rating, im.p FROM s LEFT JOIN im USING (item_id) WHERE s.split = 'test'),
r AS (SELECT sqrt(avg((t.p - t.rating) ^ 2)) AS model_rmse,
             sqrt(avg((m.mean_rating - t.rating) ^ 2)) AS baseline_rmse_all,
             sqrt(avg(CASE WHEN t.p IS NOT NULL THEN (m.mean_rating - t.rating) ^ 2 END)) AS baseline_rmse_matched
      FROM t, m)
SELECT model_rmse, baseline_rmse_all, baseline_rmse_matched,
       (baseline_rmse_all - model_rmse) / nullif(baseline_rmse_all, 0) * 100 AS improvement_pct,
       (baseline_rmse_matched - model_rmse) / nullif(baseline_rmse_matched, 0) * 100 AS improvement_matched_pct
FROM r
"""
