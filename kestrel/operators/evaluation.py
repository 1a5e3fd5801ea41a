"""Rating data profile, train/validation/test splits and error metrics.

Every metric is one aggregation pass: sums of errors and of squared ratings
are accumulated per split with conditional aggregates, and the baseline
error around a mean m uses

    sum (r - m)^2 = sum r^2 - 2 m sum r + n m^2,

so no one-row result has to be joined back onto the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.copies import COPIES_PER_TASK, expand_copies

SPLITS = ("train", "validation", "test")


def profile(ratings: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Exact number of ratings, distinct users and distinct items.

    Two exact distinct counts in one aggregate would expand every row once
    per distinct column before the shuffle.  Instead, users and items are
    grouped separately (partial aggregation ships one row per key and task)
    and the two one-row results are folded together without a join.
    """
    users = ratings.groupBy(user_col).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n").alias("n_ratings"),
        F.count(user_col).alias("n_users"),
        F.lit(None).cast("bigint").alias("n_items"),
    )
    items = ratings.groupBy(item_col).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.lit(None).cast("bigint").alias("n_ratings"),
        F.lit(None).cast("bigint").alias("n_users"),
        F.count(item_col).alias("n_items"),
    )
    folded = users.unionByName(items).agg(
        F.coalesce(F.max("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce(F.max("n_users"), F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce(F.max("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
    )
    return folded


def profile_approx(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    relative_sd: float = 0.01,
) -> DataFrame:
    """Exact row count with HyperLogLog++ distinct counts (no distinct shuffle)."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct(user_col, relative_sd).alias("n_users"),
        F.approx_count_distinct(item_col, relative_sd).alias("n_items"),
    )


def time_split(
    ratings: DataFrame,
    ts_col: str = "ts",
    modulus: int = 10,
    validation_from: int = 6,
    test_from: int = 8,
) -> DataFrame:
    """Deterministic split on ``ts mod modulus`` (non-negative).

    Buckets below ``validation_from`` train, below ``test_from`` validate,
    the rest test.  Adds ``bucket int`` and ``split string``.
    """
    bucket = F.pmod(F.col(ts_col), F.lit(modulus)).cast("int")
    return ratings.withColumn("bucket", bucket).withColumn(
        "split",
        F.when(F.col("bucket") < validation_from, "train")
        .when(F.col("bucket") < test_from, "validation")
        .otherwise("test"),
    )


def random_split(
    ratings: DataFrame,
    weights: tuple[float, float, float] = (0.6, 0.2, 0.2),
    seed: int = 42,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Seeded per-row split that does not depend on partitioning.

    Each row draws a uniform number from a 64-bit hash of the seed, its
    fields and its number among identical rows, so re-running, repartitioning
    or recomputing a lost partition gives the same assignment, and a row that
    is repeated often is spread over the splits.  Adds ``split``.
    """
    if len(weights) != 3 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must be three non-negative numbers")
    total = float(sum(weights))
    cut_train = weights[0] / total
    cut_validation = (weights[0] + weights[1]) / total
    cols = ratings.columns
    rows = expand_copies(ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")), cols, copies_per_task)
    draw = F.pmod(F.xxhash64(F.lit(seed), *cols, "_k"), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return rows.select(
        *cols,
        F.when(draw < cut_train, "train").when(draw < cut_validation, "validation").otherwise("test").alias("split"),
    )


def _sq(x: Column) -> Column:
    return x * x


def rmse_from_sums(sse: Column, n: Column) -> Column:
    return F.sqrt(F.try_divide(sse, n.cast("double")))


def mean_baseline(split_ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Predict every test rating with the mean of train and validation.

    Returns ``mean_rating``, ``baseline_rmse`` (NULL without test rows) and
    ``n_test``.
    """
    r = F.col(rating_col)
    is_fit = F.col("split").isin("train", "validation")
    is_test = F.col("split") == "test"
    sums = split_ratings.agg(
        F.sum(F.when(is_fit, r)).alias("_s_fit"),
        F.count(F.when(is_fit, r)).alias("_n_fit"),
        F.avg(F.when(is_test, r)).alias("_avg_test"),
        F.var_pop(F.when(is_test, r)).alias("_var_test"),
        F.count(F.when(is_test, F.lit(1))).alias("n_test"),
    )
    m = F.try_divide(F.col("_s_fit"), F.col("_n_fit").cast("double"))
    return sums.select(
        m.alias("mean_rating"),
        "n_test",
        "_avg_test",
        "_var_test",
    ).select(
        "mean_rating",
        _baseline_rmse(F.col("mean_rating"), F.col("_avg_test"), F.col("_var_test")).alias(
            "baseline_rmse"
        ),
        "n_test",
    )


def _baseline_rmse(m: Column, average: Column, variance: Column) -> Column:
    """RMSE of a constant prediction m from the ratings' mean and variance.

    Both terms are squares of small differences, so large ratings lose no digits.
    """
    return F.sqrt(variance + _sq(average - m))


def item_mean_comparison(split_ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """The per-item train mean as a predictor, against the train+validation mean.

    One row: ``model_rmse`` over the test rows whose item has train rows,
    ``n_predicted``, ``n_test``, ``mean_rating``, ``baseline_rmse_all``,
    ``baseline_rmse_matched`` and both improvements in percent.

    An item's squared test error around any constant c is
    n (variance + (mean - c)^2), so one grouping by item gives every figure:
    the data is read once and never joined to the item means.
    """
    r = F.col(rating_col).cast("double")
    split = F.col("split")
    is_train = split == "train"
    is_fit = split.isin("train", "validation")
    is_test = split == "test"
    per_item = split_ratings.groupBy("item_id").agg(
        F.sum(F.when(is_train, r)).alias("_ts"),
        F.count(F.when(is_train, r)).alias("_tn"),
        F.sum(F.when(is_fit, r)).alias("_fs"),
        F.count(F.when(is_fit, r)).alias("_fn"),
        F.count(F.when(is_test, F.lit(1))).alias("_n"),
        F.avg(F.when(is_test, r)).alias("_avg"),
        F.var_pop(F.when(is_test, r)).alias("_var"),
    )
    mean = per_item.agg(F.try_divide(F.sum("_fs"), F.sum("_fn").cast("double")).alias("mean_rating"))
    hit = F.col("_tn") > 0

    def squares(constant: Column) -> Column:
        return F.col("_n") * (F.col("_var") + _sq(F.col("_avg") - constant))

    totals = per_item.withColumn("mean_rating", mean.scalar()).agg(
        F.sum(F.when(hit, squares(F.col("_ts") / F.col("_tn")))).alias("_sse"),
        F.sum(squares(F.col("mean_rating"))).alias("_sse_all"),
        F.sum(F.when(hit, squares(F.col("mean_rating")))).alias("_sse_hit"),
        F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).alias("n_predicted"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_test"),
        F.first("mean_rating").alias("mean_rating"),
    )
    return (
        totals.select(
            rmse_from_sums(F.col("_sse"), F.col("n_predicted")).alias("model_rmse"),
            "n_predicted",
            "n_test",
            "mean_rating",
            rmse_from_sums(F.col("_sse_all"), F.col("n_test")).alias("baseline_rmse_all"),
            rmse_from_sums(F.col("_sse_hit"), F.col("n_predicted")).alias("baseline_rmse_matched"),
        )
        .select(
            "*",
            improvement_pct(F.col("baseline_rmse_all"), F.col("model_rmse")).alias("improvement_pct"),
            improvement_pct(F.col("baseline_rmse_matched"), F.col("model_rmse")).alias(
                "improvement_matched_pct"
            ),
        )
    )


def prediction_rmse(split_ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """RMSE of the per-item mean predictor over the test rows it can predict."""
    return item_mean_comparison(split_ratings, rating_col).select(
        F.col("model_rmse").alias("rmse"), "n_predicted", "n_test"
    )


def improvement_pct(baseline: Column, model: Column) -> Column:
    """(baseline - model) / baseline * 100; NULL when the baseline is 0 or NULL."""
    return F.try_divide(baseline - model, F.when(baseline != 0, baseline)) * 100.0


def compare_to_mean(
    split_ratings: DataFrame,
    predictions: DataFrame,
    rating_col: str = "rating",
) -> DataFrame:
    """Model RMSE on predicted test rows against the train+validation mean.

    ``predictions`` holds the test rows with a nullable ``prediction``
    (NULL = the model cannot predict the row).  Returns one row with
    ``model_rmse``, ``n_test_predicted``, ``n_test``, ``mean_rating``,
    ``baseline_rmse_all`` (all test rows), ``baseline_rmse_matched``
    (predicted rows only) and both improvements in percent.
    """
    r = F.col(rating_col).cast("double")
    fit_rows = split_ratings.where(F.col("split").isin("train", "validation")).select(
        r.alias("_r"), F.lit(None).cast("double").alias("_p"), F.lit(True).alias("_fit")
    )
    test_rows = predictions.select(
        r.alias("_r"), F.col("prediction").cast("double").alias("_p"), F.lit(False).alias("_fit")
    )
    rr = F.col("_r")
    fit = F.col("_fit")
    test = ~F.col("_fit")
    hit = test & F.col("_p").isNotNull()
    both = fit_rows.unionByName(test_rows).agg(
        F.sum(F.when(fit, rr)).alias("_s_fit"),
        F.count(F.when(fit, rr)).alias("_n_fit"),
        F.sum(F.when(hit, _sq(F.col("_p") - rr))).alias("_sse"),
        F.count(F.when(hit, F.lit(1))).alias("n_test_predicted"),
        F.count(F.when(test, F.lit(1))).alias("n_test"),
        F.avg(F.when(test, rr)).alias("_avg_all"),
        F.var_pop(F.when(test, rr)).alias("_var_all"),
        F.avg(F.when(hit, rr)).alias("_avg_hit"),
        F.var_pop(F.when(hit, rr)).alias("_var_hit"),
    )
    m = F.try_divide(F.col("_s_fit"), F.col("_n_fit").cast("double"))
    model = rmse_from_sums(F.col("_sse"), F.col("n_test_predicted"))
    base_all = _baseline_rmse(F.col("mean_rating"), F.col("_avg_all"), F.col("_var_all"))
    base_hit = _baseline_rmse(F.col("mean_rating"), F.col("_avg_hit"), F.col("_var_hit"))
    return (
        both.select("*", m.alias("mean_rating"))
        .select(
            model.alias("model_rmse"),
            "n_test_predicted",
            "n_test",
            "mean_rating",
            base_all.alias("baseline_rmse_all"),
            base_hit.alias("baseline_rmse_matched"),
        )
        .select(
            "*",
            improvement_pct(F.col("baseline_rmse_all"), F.col("model_rmse")).alias("improvement_pct"),
            improvement_pct(F.col("baseline_rmse_matched"), F.col("model_rmse")).alias(
                "improvement_matched_pct"
            ),
        )
    )
