"""Term counts that live in Spark's state store while a stream runs.

Both jobs read Kafka records, keep a few numbers per term between
micro-batches, and resume with them from the checkpoint.  A record counts at
its own timestamp however late it comes: what it changes in rows that were
already written is written as a further row, which the readers add.

``start_expiring_counts`` counts a term until it has been idle for a TTL
(60 seconds).  Then it reports the run once - its start, its last occurrence
and its total - and forgets the term, which starts again from zero.
``live_terms`` shows which terms the job holds, straight from its state.

Terms share a row of state with others of the same hash, so that Python is
called for a group of terms and not for each one.

``start_running_counts`` never forgets: after each 10-second interval it
writes how often each term of the interval has occurred since the beginning.

Time is the stream's own: its clock is the newest timestamp of all records,
so a replay expires the same runs as the live stream did.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.operators import tokens as tok
from kestrel.sources.kafka import TERM_TOPICS, subscribe, value_lines
from kestrel.streaming import sinks
from kestrel.streaming.partials import local_counts
from kestrel.streaming.terms import DEFAULT_INTERVAL_SECONDS, DEFAULT_TTL_SECONDS, MICROS, term_occurrences

#: Terms or devices are held in so many groups.  Spark calls Python once for each group with news, which takes milliseconds.
STATE_GROUPS = 256
# Times are held in microseconds since 1970.
HELD_RUN = "token string, run_start long, last_seen long, total long"
RUN_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("run_start", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("total", T.LongType()),
    ]
)
TOTAL_STATE = "on_time long, late long, newest_slot long"
RUNNING_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("token", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("on_time", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)


def merge_runs(parts: pd.DataFrame, key: str, ttl: int) -> pd.DataFrame:
    """Join runs of the same key that overlap or lie at most ``ttl`` apart; by key, in order of time.

    Runs are rows of the key, ``first``, ``last`` and ``count``.
    """
    parts = parts.sort_values([key, "first"], kind="stable", ignore_index=True)
    keys, starts, ends, counts = (parts[c].to_numpy() for c in (key, "first", "last", "count"))
    reach = parts.groupby(key, sort=False)["last"].cummax().to_numpy()
    begins = (keys[1:] != keys[:-1]) | (starts[1:] - reach[:-1] > ttl)
    at = np.flatnonzero(np.concatenate([[True], begins]))
    return pd.DataFrame({key: keys[at], "first": starts[at], "last": np.maximum.reduceat(ends, at), "count": np.add.reduceat(counts, at)})


def hold_live(runs: pd.DataFrame, key: str, ttl: int, state: GroupState) -> pd.DataFrame:
    """Hold each key's newest run until it has been idle for the TTL; returns the runs that are over."""
    keys = runs[key].to_numpy()
    deadlines_ms = -(-(runs["last"].to_numpy() + ttl) // 1000)
    live = np.append(keys[1:] != keys[:-1], True) & (deadlines_ms >= state.getCurrentWatermarkMs())
    if live.any():
        state.update((list(zip(*(runs.loc[live, c].tolist() for c in runs))),))
        state.setTimeoutTimestamp(int(deadlines_ms[live].min()))
    elif state.exists:
        state.remove()
    return runs[~live]


def hold_newest(chunks: Iterator[pd.DataFrame], state: GroupState, *rest) -> None:
    """Hold the newest timestamp of all records, as a run without a key."""
    newest = max(int(chunk["last"].max()) for chunk in chunks)
    if state.exists:
        newest = max(newest, state.get[0][0][2])
    state.update(([(None, newest, newest, 0, *rest)],))


def expire_runs(ttl: int) -> Callable:
    """The state function of a group of terms; the group NULL holds the newest timestamp of all records instead."""
    columns = ["token", "first", "last", "count"]

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            hold_newest(chunks, state)
            return
        parts = [] if state.hasTimedOut else [chunk[columns] for chunk in chunks]
        if state.exists:
            parts.append(pd.DataFrame(state.get[0], columns=columns))
        over = hold_live(merge_runs(pd.concat(parts), "token", ttl), "token", ttl, state)
        if len(over):
            yield over.set_axis(["token", "run_start", "last_seen", "total"], axis=1)

    return update


def in_groups(rows: DataFrame, key: str) -> DataFrame:
    """Add ``state_group``, NULL without a key."""
    group = F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS))
    return rows.withColumn("state_group", F.when(F.col(key).isNotNull(), group.cast("string")))


def expiring_runs(records: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS, topics: str = TERM_TOPICS) -> DataFrame:
    """The stream of reported runs, with times in microseconds."""
    # Rows of terms carry no clock, so the watermark never drops them as late.  The clock
    # advances with rows of their own: a NULL term for every record.
    terms = F.array_append(tok.space_tokens(F.col("value")), F.lit(None))
    with_clock = value_lines(subscribe(records, topics)).select(F.explode(terms).alias("token"), F.unix_micros("timestamp").alias("at"))
    parts = local_counts(with_clock, min(ttl_seconds, DEFAULT_INTERVAL_SECONDS) * MICROS)
    clocked = parts.withColumn("clock", F.when(F.col("token").isNull(), F.timestamp_micros("last")))
    return in_groups(clocked.withWatermark("clock", "0 seconds"), "token").groupBy("state_group").applyInPandasWithState(
        expire_runs(ttl_seconds * MICROS),
        HELD_RUN,
        f"held array<struct<{HELD_RUN}>>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def start_expiring_counts(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    topics: str = TERM_TOPICS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job that reports a term's run once it has been idle for the TTL.

    An occurrence exactly the TTL after the last one continues the run.  A
    late record that doesn't touch the live run is reported at once, as a run of
    its own; ``read_runs`` joins it with those it belongs to.
    """
    runs = expiring_runs(records, ttl_seconds, topics).select(
        "token", F.timestamp_micros("run_start").alias("run_start"), F.timestamp_micros("last_seen").alias("last_seen"), "total"
    )
    return sinks.start(runs, output_path, checkpoint, trigger)


def read_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """What an expiring job holds for each key after its newest micro-batch, or after ``batch_id``."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint).select(F.inline("value.groupState.held"))


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The newest micro-batch that a stateful job has committed."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def live_terms(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The terms that an expiring job holds after its newest micro-batch, or after ``batch_id``.

    ``(token, run_start, last_seen, total)`` of each current run.  Earlier
    micro-batches can be read for as long as Spark retains their state.
    """
    return read_state(spark, checkpoint, batch_id).where("token is not null").select(
        "token", F.timestamp_micros("run_start").alias("run_start"), F.timestamp_micros("last_seen").alias("last_seen"), "total"
    )


def number_runs(parts: DataFrame, key: str, start: str, end: str, ttl_seconds: int) -> DataFrame:
    """Add ``_run``, the same number for parts of a key that overlap or lie at most the TTL apart.

    The window spans a key's parts, which the time span and the late records bound.
    """
    in_order = Window.partitionBy(key).orderBy(start, end)
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    idle = F.unix_micros(start) - F.unix_micros(reach)
    return parts.withColumn("_new", F.when(idle <= ttl_seconds * MICROS, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )


def read_runs(spark: SparkSession, output_path: str, checkpoint: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Every run of every term so far: reported ones and, not ``expired``, those still live.

    Reads the job's output up to the micro-batch whose state it reads, so the
    rows are right while the job runs.
    """
    batch = last_batch(spark, checkpoint)
    newest = read_state(spark, checkpoint, batch).where("token is null").select("last_seen")
    ended = sinks.read_batches(spark, output_path, RUN_SCHEMA).where(F.col("batch_id") <= batch)
    parts = ended.select(*RUN_SCHEMA.names).unionByName(live_terms(spark, checkpoint, batch))
    return (
        number_runs(parts, "token", "run_start", "last_seen", ttl_seconds)
        .groupBy("token", "_run")
        .agg(F.min("run_start").alias("run_start"), F.max("last_seen").alias("last_seen"), F.sum("total").alias("total"))
        .withColumn("_newest", newest.scalar())
        .select("token", "run_start", "last_seen", "total", (F.col("_newest") - F.unix_micros("last_seen") > ttl_seconds * MICROS).alias("expired"))
    )


def count_on(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The state function of one term's running count.

    Intervals from the newest one on carry the count on; what comes for
    earlier ones is late, and raises all totals from its interval on.
    """
    on_time, late, newest = state.get if state.exists else (0, 0, None)
    slots, counts = np.concatenate([chunk[["slot", "count"]].to_numpy() for chunk in chunks]).astype(np.int64).T
    slots, at = np.unique(slots, return_inverse=True)
    counts = np.bincount(at, counts).astype(np.int64)
    is_late = slots < newest if newest is not None else np.zeros(len(slots), dtype=bool)
    late_counts = np.where(is_late, counts, 0)
    running = on_time + np.cumsum(np.where(is_late, 0, counts))
    state.update((int(running[-1]), int(late + late_counts.sum()), int(max(slots[-1], newest or slots[-1]))))
    yield pd.DataFrame(
        {
            "slot": slots,
            "token": key[0],
            "total": running + late + np.cumsum(late_counts),
            "on_time": np.where(is_late, 0, running),
            "late": late_counts,
        }
    )


def start_running_counts(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    topics: str = TERM_TOPICS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job that writes each term's running count after every interval it occurs in.

    ``total`` is the term's count when the row was written.  ``late`` is the
    number of late occurrences by which all totals of the term from
    ``batch_start`` on have risen since; ``read_running_counts`` applies it.
    """
    occurrences = term_occurrences(records, topics).select("token", F.unix_micros("timestamp").alias("at"))
    counts = local_counts(occurrences, interval_seconds * MICROS).groupBy("token").applyInPandasWithState(
        count_on, "slot long, token string, total long, on_time long, late long", TOTAL_STATE, "append", GroupStateTimeout.NoTimeout
    )
    rows = counts.select(F.timestamp_micros("slot").alias("batch_start"), "token", "total", "on_time", "late")
    return sinks.start(rows, output_path, checkpoint, trigger or {"processingTime": f"{interval_seconds} seconds"})


def read_running_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Per (interval, term in it): the term's occurrences before the interval's end, late ones included.

    The window spans a term's intervals, which the time span bounds, not the number of records.
    """
    rows = sinks.read_batches(spark, output_path, RUNNING_SCHEMA).groupBy("batch_start", "token").agg(
        F.max("on_time").alias("on_time"), F.sum("late").alias("late")
    )
    upto = Window.partitionBy("token").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("batch_start", "token", (F.max("on_time").over(upto) + F.sum("late").over(upto)).alias("total"))
