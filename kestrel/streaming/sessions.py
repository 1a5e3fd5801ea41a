"""Search sessions per device from a Kafka record stream.

A session is a device's records with gaps of at most a minute.  The job holds
each device's open session in Spark's state store (a row for each group of devices), reports it once when
the device has been idle for longer, and forgets it.  As with expiring terms
(``live_terms``), time is the stream's own, and a late record outside the open session is
reported by itself; ``read_sessions`` joins it with the sessions it touches.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.operators import tokens as tok
from kestrel.sources.kafka import TERM_TOPICS, subscribe
from kestrel.streaming import sinks
from kestrel.streaming.live_terms import hold_live, hold_newest, in_groups, last_batch, merge_runs, number_runs, read_state
from kestrel.streaming.partials import local_counts
from kestrel.streaming.terms import DEFAULT_INTERVAL_SECONDS, DEFAULT_TTL_SECONDS, MICROS

HELD_SESSION = "device string, first long, last long, n_records long, terms array<string>"
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
    ]
)


def add_terms(sessions: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    """Add to each session the sorted list of its different ``terms``.

    All records of a slot lie in one session, so a term belongs to the device's last session that began by then.
    """
    rows = pd.concat([sessions[["device", "first"]].assign(begins=1), terms.assign(begins=0)]).sort_values(["device", "first"], kind="stable")
    rows["session"] = rows["begins"].cumsum() - 1
    found = rows.loc[rows["begins"] == 0, ["session", "term"]].drop_duplicates().sort_values(["session", "term"])
    ends = np.searchsorted(found["session"], np.arange(len(sessions)), side="right").tolist()
    every = found["term"].tolist()
    return sessions.assign(terms=[every[a:b] for a, b in zip([0, *ends], ends)])


def close_sessions(ttl: int) -> Callable:
    """The state function of a group of devices; the group NULL holds the newest timestamp of all records instead.

    Rows without a term count records.
    """
    columns = ["device", "first", "last", "count"]

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            hold_newest(chunks, state, [])
            return
        records, terms = [], []
        for chunk in () if state.hasTimedOut else chunks:
            counted = chunk["term"].isna()
            records.append(chunk.loc[counted, columns])
            terms.append(chunk.loc[~counted, ["device", "first", "term"]])
        if state.exists:
            held = pd.DataFrame(state.get[0], columns=[*columns, "term"])
            records.append(held[columns])
            terms.append(held[["device", "first", "term"]].explode("term").dropna())
        sessions = add_terms(merge_runs(pd.concat(records), "device", ttl), pd.concat(terms))
        closed = hold_live(sessions, "device", ttl, state)
        if len(closed):
            yield closed.rename(columns={"count": "n_records"})

    return update


def _timed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "device", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "n_records", "terms"
    )


def start_device_sessions(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    topics: str = TERM_TOPICS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job that reports a device's session once the device has been idle for longer than the TTL.

    Records without a key or value are left out.
    """
    kept = subscribe(records, topics).where("key is not null and value is not null")
    device, none = F.col("key").cast("string"), F.lit(None).cast("string")
    terms = F.array_distinct(tok.space_tokens(F.col("value").cast("string")))
    # One row for the stream's clock, one for the record, and one for each of its terms.
    rows = F.concat(
        F.array(F.struct(none.alias("device"), none.alias("term")), F.struct(device.alias("device"), none.alias("term"))),
        F.transform(terms, lambda term: F.struct(device.alias("device"), term.alias("term"))),
    )
    exploded = kept.select(F.explode(rows).alias("row"), F.unix_micros("timestamp").alias("at")).select("row.*", "at")
    parts = local_counts(exploded, min(ttl_seconds, DEFAULT_INTERVAL_SECONDS) * MICROS, ("device", "term"))
    clocked = parts.withColumn("clock", F.when(F.col("device").isNull(), F.timestamp_micros("last"))).withWatermark("clock", "0 seconds")
    sessions = in_groups(clocked, "device").groupBy("state_group").applyInPandasWithState(
        close_sessions(ttl_seconds * MICROS), HELD_SESSION, f"held array<struct<{HELD_SESSION}>>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return sinks.start(_timed(sessions), output_path, checkpoint, trigger)


def open_sessions(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The sessions that the job holds after its newest micro-batch, or after ``batch_id``."""
    return _timed(read_state(spark, checkpoint, batch_id).where("device is not null"))


def read_sessions(spark: SparkSession, output_path: str, checkpoint: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Every session so far, ``closed`` or still open, with its numbers of records and of different terms."""
    batch = last_batch(spark, checkpoint)
    newest = read_state(spark, checkpoint, batch).where("device is null").select("last")
    ended = sinks.read_batches(spark, output_path, SESSION_SCHEMA).where(F.col("batch_id") <= batch)
    parts = ended.drop("batch_id").unionByName(open_sessions(spark, checkpoint, batch))
    return (
        number_runs(parts, "device", "session_start", "session_end", ttl_seconds)
        .groupBy("device", "_run")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_records").alias("n_records"),
            F.size(F.array_distinct(F.flatten(F.collect_list("terms")))).cast("long").alias("n_terms"),
        )
        .withColumn("_newest", newest.scalar())
        .withColumn("closed", F.col("_newest") - F.unix_micros("session_end") > ttl_seconds * MICROS)
        .drop("_run", "_newest")
    )
