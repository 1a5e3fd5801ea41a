"""Rules about items that the same users like.

Sets grow item by item: only pairs of frequent items are counted, and only
triples whose three pairs are frequent.  Counting is spread by user and
item, so a user who likes very many items is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _counted(sets: DataFrame, items: list[str], least: Column) -> DataFrame:
    return sets.groupBy(*items).agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") >= least)


def _rules(sets: DataFrame, items: list[str]) -> DataFrame:
    """Each item of each set as consequent of the others."""
    turns = [
        F.struct(*[F.col(other).alias(f"antecedent_{i}") for i, other in enumerate((x for x in items if x != item), 1)], F.col(item).alias("consequent"))
        for item in items
    ]
    return sets.select("n_users", F.explode(F.array(*turns)).alias("rule")).select("rule.*", "n_users")


def liked_together(
    ratings: DataFrame, least_rating: float = 4.0, least_users: int = 5, least_share: float = 0.001
) -> DataFrame:
    """Who likes one item, or two, also likes another: with confidence and lift.

    ``ratings`` holds one row per user and item; a rating of ``least_rating`` or
    more is a like.  A set of two or three items counts when at least
    ``least_users`` users, and at least ``least_share`` of all users with a like, like all of it.
    """
    likes = ratings.where(F.col("rating") >= least_rating).select("user_id", "item_id")
    n_users = likes.agg(F.count_distinct("user_id")).scalar()
    least = F.greatest(F.lit(least_users), F.ceil(F.round(n_users * least_share, 6)))
    single = _counted(likes, ["item_id"], least)
    kept = likes.join(single, "item_id", "left_semi")
    by_user = kept.select("user_id", F.col("item_id").alias("a")).join(kept.select("user_id", F.col("item_id").alias("b")), "user_id").where("a < b")
    pairs = _counted(by_user, ["a", "b"], least)
    frequent = by_user.join(pairs, ["a", "b"], "left_semi")
    by_three = (
        frequent.join(frequent.withColumnRenamed("b", "c"), ["user_id", "a"])
        .where("b < c")
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    )
    triples = _counted(by_three, ["a", "b", "c"], least)

    one = single.select(F.col("item_id").alias("antecedent_1"), F.col("n_users").alias("_n_antecedents"))
    two = pairs.select(F.col("a").alias("antecedent_1"), F.col("b").alias("antecedent_2"), F.col("n_users").alias("_n_antecedents"))
    rules = _rules(pairs, ["a", "b"]).join(one, "antecedent_1").unionByName(
        _rules(triples, ["a", "b", "c"]).join(two, ["antecedent_1", "antecedent_2"]), allowMissingColumns=True
    )
    confidence = F.col("n_users") / F.col("_n_antecedents")
    return rules.join(single.select(F.col("item_id").alias("consequent"), F.col("n_users").alias("_n_consequent")), "consequent").select(
        "antecedent_1",
        "antecedent_2",
        "consequent",
        "n_users",
        confidence.alias("confidence"),
        (confidence / (F.col("_n_consequent") / n_users)).alias("lift"),
    )
