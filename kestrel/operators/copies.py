"""Turn counted rows back into single rows, however often one of them occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that one task emits before they are split into chunks
# spread over the cluster.
COPIES_PER_TASK = 1_000_000


def expand_copies(df: DataFrame, key: list[str], copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """One row per copy, with its 1-based copy number ``_k``; ``_c`` holds the number of copies.

    ``key`` identifies a row of ``df``.  Copies are cut into chunks that are
    dealt out before they are expanded, so a row that makes up a third of the
    data is written by many tasks.
    """
    c = F.col("_c")
    chunk = F.explode(F.sequence(F.lit(0), F.floor((c - 1) / copies_per_task)))
    first = F.col("_chunk") * copies_per_task + 1
    last = F.least((F.col("_chunk") + 1) * copies_per_task, c)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_chunk", chunk)
        .repartition(partitions, *key, "_chunk")
        .withColumn("_k", F.explode(F.sequence(first, last)))
        .drop("_chunk")
    )
