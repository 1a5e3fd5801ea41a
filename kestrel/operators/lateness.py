"""How late the records of a Kafka partition arrive.

Records arrive in offset order.  A record is late by the time between its own
timestamp and the newest timestamp that arrived before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are compared in segments of this many, so a busy partition is spread over tasks.
OFFSETS_PER_SEGMENT = 100_000
MICROS = 1_000_000


def record_lateness(records: DataFrame, segment: int = OFFSETS_PER_SEGMENT) -> DataFrame:
    """``topic, partition, offset, late_us`` of every record; 0 for records on time.

    The newest earlier timestamp is the greater of that of the earlier
    segments and that of smaller offsets in the record's own segment.
    """
    rows = records.select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("us"), F.floor(F.col("offset") / segment).alias("segment")
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (
        rows.groupBy("topic", "partition", "segment")
        .agg(F.max("us").alias("newest"))
        .withColumn("newest_before", F.max("newest").over(earlier))
        .drop("newest")
    )
    own = Window.partitionBy("topic", "partition", "segment").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("newest_before", F.max("us").over(own))  # ignores NULLs
    late = F.greatest(newest - F.col("us"), F.lit(0))
    return rows.join(segments, ["topic", "partition", "segment"]).select("topic", "partition", "offset", late.alias("late_us"))


def lateness_profile(records: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Per topic and partition: records, late ones, those later than ``idle_seconds``, and the greatest lateness."""
    late = F.col("late_us")
    return record_lateness(records).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(late > 0).alias("n_late"),
        F.count_if(late > idle_seconds * MICROS).alias(f"n_late_over_{idle_seconds}s"),
        (F.max(late) / MICROS).alias("max_lateness_seconds"),
    )
