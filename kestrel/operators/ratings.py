"""Rating clean-up and per-entity summaries.

``latest_ratings`` turns a dirty ratings table (repeated rows, re-ratings,
NULL ratings) into one effective rating per user and item.  It is a single
hash aggregation with map-side partial aggregation, so repeated rows
collapse before the shuffle and a hot user or item never needs a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_ratings(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    ts_col: str = "ts",
) -> DataFrame:
    """One row per (user, item) with a non-NULL rating: the latest one wins.

    Latest means the greatest timestamp; a NULL timestamp is older than any
    timestamp, and among equal timestamps the greatest rating wins.  Pairs
    whose ratings are all NULL give no row, nor do rows without a user or
    item.  (Filtering the keys here, rather than letting each join infer it,
    keeps every consumer's plan identical, so Spark computes the
    aggregation's shuffle once and reuses it.)
    """
    best = F.max(
        F.struct(
            F.col(ts_col).isNotNull().alias("has_ts"),
            F.col(ts_col).alias("ts"),
            F.col(rating_col).alias("rating"),
        )
    ).alias("best")
    return (
        ratings.where(
            F.col(rating_col).isNotNull()
            & F.col(user_col).isNotNull()
            & F.col(item_col).isNotNull()
        )
        .groupBy(F.col(user_col).alias(user_col), F.col(item_col).alias(item_col))
        .agg(best)
        .select(
            user_col,
            item_col,
            F.col("best.rating").alias(rating_col),
            F.col("best.ts").alias(ts_col),
        )
    )


def truncate_ratings(ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Ratings truncated toward zero (3.5 counts as 3, -0.5 as 0), as doubles."""
    return ratings.withColumn(
        rating_col, F.col(rating_col).cast("bigint").cast("double")
    )


def rating_norms(
    ratings: DataFrame, by: str, rating_col: str = "rating"
) -> DataFrame:
    """Per ``by`` key: number of ratings and the Euclidean norm of its vector."""
    r = F.col(rating_col).cast("double")
    return ratings.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sqrt(F.sum(r * r)).alias("norm"),
    )


def rating_lists(
    ratings: DataFrame,
    by: str = "user_id",
    member: str = "item_id",
    rating_col: str = "rating",
    list_col: str = "items",
) -> DataFrame:
    """Per ``by`` key, its ``(member, rating)`` pairs sorted by member id.

    The list is the requested output shape: one row holds the whole history
    of a key, so its size is that key's number of ratings.
    """
    entry = F.struct(
        F.col(member).alias(member), F.col(rating_col).cast("double").alias("rating")
    )
    return ratings.groupBy(by).agg(F.array_sort(F.collect_list(entry)).alias(list_col))
