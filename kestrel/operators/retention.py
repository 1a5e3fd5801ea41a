"""Visitor retention: how many of an hour's new handles come back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hourly_retention(visits: DataFrame) -> DataFrame:
    """Per cohort hour and later hour: active handles, cohort size and their ratio.

    ``visits`` holds a ``token`` and the ``received_at`` of each visit.  A
    handle's cohort is the UTC clock hour of its first visit.  Repeats are
    folded into one row per handle and hour first, so a busy handle is small.
    """
    hour = F.floor(F.unix_micros("received_at") / HOUR_MICROS)
    active = visits.groupBy("token", hour.alias("hour")).agg(F.lit(1).alias("seen"))
    cohort = F.min("hour").over(Window.partitionBy("token"))
    counts = (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("hour") - F.col("cohort")).cast("int").alias("hours_since"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    # Every handle of a cohort is active in the cohort's own hour.
    size = F.max(F.when(F.col("hours_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.timestamp_micros(F.col("cohort") * HOUR_MICROS).alias("cohort_hour"),
        "hours_since",
        "n_active",
        "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )
