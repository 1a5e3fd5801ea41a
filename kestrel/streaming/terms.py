"""Running and expiring term counts over a Kafka record stream.

Records of the subscribed topics are decoded from UTF-8 and split at single
spaces; every occurrence keeps its record ``timestamp``, so a late record
counts at its own time, however late it comes.

``start_interval_counts`` writes, for every micro-batch, the number of
occurrences and the first and last time of each (10-second interval, term).
A reader adds up the parts that micro-batches hold of the same interval, so no state is
kept for late records and no watermark drops any.  This compact table gives:

* running totals (the count of a term in all records before an interval's end),
* term runs that end after 60 idle seconds (a gap of exactly 60 s continues the
  run): no gap above the TTL fits inside an interval, so runs are exact,
* the size of the live expiring state at each interval end.

``start_term_totals`` keeps one running count per term in Spark's state store
for consumers that need totals as they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import tokens as tok
from kestrel.sources.kafka import TERM_TOPICS, subscribe, value_lines
from kestrel.streaming import sinks

DEFAULT_TTL_SECONDS = 60
DEFAULT_INTERVAL_SECONDS = 10
MICROS = 1_000_000


def term_occurrences(
    records: DataFrame, topics: str = TERM_TOPICS, keep_empty: bool = False
) -> DataFrame:
    """``(timestamp, token)`` for every space-separated term of every record.

    With ``keep_empty`` a record whose value holds no term (only spaces)
    yields one row with a NULL token, so the stream clock still sees it.
    """
    lines = value_lines(subscribe(records, topics))
    arr = tok.space_tokens(F.col("value"))
    explode = F.explode_outer if keep_empty else F.explode
    return lines.select("timestamp", explode(arr).alias("token"))


INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("token", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)


def interval_counts(occurrences: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Count, first and last time per (interval, term)."""
    return occurrences.groupBy(
        F.window("timestamp", f"{interval_seconds} seconds").start.alias("batch_start"), "token"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def start_interval_counts(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    topics: str = TERM_TOPICS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the interval-count job on a Kafka record stream.

    Records without a term are kept under a NULL term: their times count for
    the stream's newest timestamp.
    """
    return sinks.start(
        records,
        output_path,
        checkpoint,
        trigger or {"processingTime": f"{interval_seconds} seconds"},
        transform=lambda batch: interval_counts(term_occurrences(batch, topics, keep_empty=True), interval_seconds),
    )


def _merged_parts(spark: SparkSession, output_path: str) -> DataFrame:
    parts = sinks.read_batches(spark, output_path, INTERVAL_SCHEMA)
    return parts.groupBy("batch_start", "token").agg(
        F.sum("count").alias("count"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def read_interval_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Count, first and last time of every (interval, term) over all micro-batches."""
    return _merged_parts(spark, output_path).where("token is not null")


TOTAL_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("total", T.LongType())])


def start_term_totals(
    records: DataFrame, output_path: str, checkpoint: str, topics: str = TERM_TOPICS, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job that keeps one running count per term in the state store."""
    totals = term_occurrences(records, topics).groupBy("token").agg(F.count(F.lit(1)).alias("total"))
    return sinks.start(totals, output_path, checkpoint, trigger, output_mode="update")


def read_term_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Each term's latest running count."""
    rows = sinks.read_batches(spark, output_path, TOTAL_SCHEMA)
    return rows.groupBy("token").agg(F.max("total").alias("total"))


def running_counts(counts: DataFrame) -> DataFrame:
    """Per (interval, term present in it): occurrences before the interval's end.

    The window is per term over its active intervals, which are bounded by
    the time span, not by the number of records.
    """
    upto = Window.partitionBy("token").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("batch_start", "token", F.sum("count").over(upto).alias("total"))


def read_running_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return running_counts(read_interval_counts(spark, output_path))


def trending_terms(counts: DataFrame, n: int = 10, interval_seconds: int = 3600) -> DataFrame:
    """Per interval (``hour_start``), the ``n`` terms whose count rose most over the interval directly before.

    ``counts`` holds the count of every (interval, term).  Ties go to the
    greater count, then to the smaller term; terms that did not rise are left out.
    """
    before = Window.partitionBy("token").orderBy("batch_start")
    adjacent = F.unix_micros("batch_start") - F.unix_micros(F.lag("batch_start").over(before)) == interval_seconds * MICROS
    previous = F.when(adjacent, F.lag("count").over(before))
    order = Window.partitionBy("hour_start").orderBy(F.col("rise").desc(), F.col("count").desc(), "token")
    return (
        counts.select(F.col("batch_start").alias("hour_start"), "token", "count", F.coalesce(previous, F.lit(0)).alias("previous_count"))
        .withColumn("rise", F.col("count") - F.col("previous_count"))
        .where("rise > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("hour_start", "rank", "token", "count", "previous_count", "rise")
    )


def read_trending_terms(spark: SparkSession, output_path: str, n: int = 10) -> DataFrame:
    """Trending terms by clock hour (UTC), from a job with any interval that divides an hour."""
    counts = read_interval_counts(spark, output_path)
    hourly = counts.groupBy(F.window("batch_start", "1 hour").start.alias("batch_start"), "token").agg(F.sum("count").alias("count"))
    return trending_terms(hourly, n)


def live_state_sizes(
    counts: DataFrame,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Live terms and their live totals at the end of every interval with terms.

    A term is live at an interval end T when its latest occurrence before T
    is at most ``ttl`` before T; its live total counts its current run's
    occurrences before T.  Runs cannot share an interval when the TTL is at
    least the interval, so runs are rebuilt from per-interval first and last
    times, and each (term, interval) row is live at a bounded number of
    following interval ends.
    """
    if ttl_seconds < interval_seconds:
        raise ValueError("the TTL must be at least the interval length")
    ttl_us = ttl_seconds * MICROS
    step_us = interval_seconds * MICROS
    w = Window.partitionBy("token").orderBy("batch_start")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_last = F.lag("last_seen").over(w)
    new_run = prev_last.isNull() | (F.unix_micros("first_seen") - F.unix_micros(prev_last) > ttl_us)
    cum = F.sum("count").over(upto)
    staged = counts.select(
        "token",
        "batch_start",
        "count",
        "last_seen",
        cum.alias("_cum"),
        F.when(new_run, cum - F.col("count")).alias("_base"),
        F.lead("batch_start").over(w).alias("_next"),
    )
    # The running base of the current run: the last non-NULL _base so far
    # (cumulative counts never decrease, so a running max finds it).
    with_run = staged.select(
        "token",
        "batch_start",
        "last_seen",
        "_next",
        (F.col("_cum") - F.max("_base").over(upto)).alias("_run_total"),
    )
    start_us = F.unix_micros("batch_start")
    reach = F.floor((F.unix_micros("last_seen") + ttl_us - start_us) / step_us) - 1
    until_next = F.when(
        F.col("_next").isNotNull(), (F.unix_micros("_next") - start_us) / step_us - 1
    )
    steps = F.least(reach, F.coalesce(until_next, reach)).cast("int")
    live = with_run.select(
        "token",
        "_run_total",
        F.explode(F.sequence(F.lit(0), steps)).alias("_k"),
        start_us.alias("_start_us"),
    ).select(
        "token",
        "_run_total",
        F.timestamp_micros(F.col("_start_us") + F.col("_k") * step_us).alias("batch_start"),
    )
    sizes = live.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("live_keys"), F.sum("_run_total").alias("live_total")
    )
    present = counts.select("batch_start").distinct()
    return sizes.join(present, "batch_start", "left_semi")


def read_state_snapshot(
    spark: SparkSession, output_path: str, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    return live_state_sizes(read_interval_counts(spark, output_path), ttl_seconds)


def read_ttl_runs(
    spark: SparkSession, output_path: str, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """One row per run of a term: its start, last occurrence and total.

    ``expired`` is true when the latest kept timestamp of the stream (records
    without terms included) is more than the TTL after the run's last
    occurrence.  The TTL must be at least the job's interval.
    """
    parts = _merged_parts(spark, output_path)
    w = Window.partitionBy("token").orderBy("batch_start")
    idle = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(w))
    runs = (
        parts.where("token is not null")
        .withColumn("_new", F.when(idle <= ttl_seconds * MICROS, 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("token", "_run")
        .agg(F.min("first_seen").alias("run_start"), F.max("last_seen").alias("last_seen"), F.sum("count").alias("total"))
    )
    newest = parts.agg(F.max("last_seen").alias("_newest"))
    idle_now = F.unix_micros("_newest") - F.unix_micros("last_seen")
    return runs.join(F.broadcast(newest), F.lit(True)).select(  # one row
        "token", "run_start", "last_seen", "total", (idle_now > ttl_seconds * MICROS).alias("expired")
    )
