"""Per-interval token counts of a tab-separated line stream, minus a block list.

Lines arrive with a ``received_at`` time; each token is counted in the
epoch-aligned interval (5 s by default) of its line, and nothing carries
over between intervals.  Every micro-batch counts its own rows per
(interval, token) and writes them to its own folder; an interval that
straddles two micro-batches is completed by the reader, which sums the
partial counts.  No state store is needed, and a replayed batch replaces
its partial counts.

The block list is a static table, broadcast when proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import tokens as tok
from kestrel.streaming import sinks

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("token", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def interval_start(ts: str, seconds: int):
    return F.window(ts, f"{seconds} seconds").start


def count_unblocked(
    lines: DataFrame, blocked: DataFrame, interval_seconds: int, broadcast: bool | None = None
) -> DataFrame:
    """Counts per (interval start, token) of the given lines' unblocked tab tokens."""
    tokens = tok.explode_tokens(lines, tok.tab_tokens, keep=("received_at",))
    kept = tok.drop_blocked(tokens, blocked, broadcast=broadcast)
    return kept.groupBy(interval_start("received_at", interval_seconds).alias("batch_start"), "token").agg(
        F.count(F.lit(1)).alias("count")
    )


def start_blocklist_counts(
    lines: DataFrame,
    blocked: DataFrame,
    output_path: str,
    checkpoint: str,
    interval_seconds: int = 5,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job on a stream of ``(value, received_at)`` lines."""
    block = tok.blocklist(blocked)
    small = tok.broadcastable(block)
    trigger = trigger or {"processingTime": f"{interval_seconds} seconds"}
    return sinks.start(
        lines,
        output_path,
        checkpoint,
        trigger,
        transform=lambda batch: count_unblocked(batch, block, interval_seconds, small),
        name=None,
    )


def read_blocklist_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Final counts per (batch_start, token) from the job's output."""
    partial = sinks.read_batches(spark, output_path, PARTIAL_SCHEMA)
    return partial.groupBy("batch_start", "token").agg(F.sum("count").alias("count"))
