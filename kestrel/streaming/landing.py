"""Land Kafka records in a table by day, each record exactly once.

Producers that get no answer send a record again, so the same key, value and
timestamp can follow at a later offset, however much later.  Copies have one
timestamp and so one day: each micro-batch is compared with what its own
time span of the table already holds, and no state is kept for it.  Every
micro-batch has its own folder, which a repetition of the batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.sources.kafka import TERM_TOPICS, subscribe
from kestrel.streaming import sinks

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("device", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
SET_ASIDE_SCHEMA = T.StructType(
    [
        *LANDED_SCHEMA.fields[:4],
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
SAME_RECORD = ["topic", "partition", "timestamp", "device", "value"]


def with_reason(records: DataFrame) -> DataFrame:
    """Add why a record can't be landed, or NULL."""

    def broken(column: str):
        return ~F.is_valid_utf8(F.col(column).cast("string"))

    return records.withColumn(
        "reason",
        F.when(F.col("value").isNull(), "no value").when(broken("value"), "value is not UTF-8").when(broken("key"), "key is not UTF-8"),
    )


def first_copies(records: DataFrame) -> DataFrame:
    """Decoded records without retries: of equal ones, the smallest offset stays."""
    decoded = records.select(
        "topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("device"), F.col("value").cast("string").alias("value")
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    return decoded.groupBy(*SAME_RECORD).agg(F.min("offset").alias("offset")).withColumn("day", day).select(*LANDED_SCHEMA.names)


def start_landing(
    records: DataFrame, output_path: str, checkpoint: str, topics: str = TERM_TOPICS, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job that lands the records of ``topics`` below ``output_path``.

    Records without a value, or that are not valid UTF-8, are set aside with
    a reason.  Each partition's records must arrive in order of their offsets, as Kafka sends them.
    """
    path = output_path.rstrip("/")
    land = sinks.batch_writer(f"{path}/landed", partition_by=("day",))
    set_aside = sinks.batch_writer(f"{path}/set_aside")

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = with_reason(subscribe(batch, topics))
        set_aside(judged.where("reason is not null").select(*SET_ASIDE_SCHEMA.names), batch_id)
        new = first_copies(judged.where("reason is null"))
        first, last = new.agg(F.min("timestamp"), F.max("timestamp")).first()
        if first is not None:
            earlier = read_landed(batch.sparkSession, path, batch_id).where(
                F.col("timestamp").between(first, last) & F.col("day").between(F.lit(first).cast("date") - 1, F.lit(last).cast("date") + 1)
            )
            known = earlier.select(*[F.col(c).alias(f"_{c}") for c in SAME_RECORD])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SAME_RECORD]
            new = new.join(known, same, "left_anti")
        land(new, batch_id)

    return records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**(trigger or sinks.DEFAULT_TRIGGER)).start()


def read_landed(spark: SparkSession, output_path: str, before_batch: int | None = None) -> DataFrame:
    """The landed records; filters on ``day`` read that day's files only."""
    rows = sinks.read_batches(spark, f"{output_path.rstrip('/')}/landed", LANDED_SCHEMA)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return rows.select(*LANDED_SCHEMA.names)


def read_set_aside(spark: SparkSession, output_path: str) -> DataFrame:
    """The records that were not landed, with the reason."""
    return sinks.read_batches(spark, f"{output_path.rstrip('/')}/set_aside", SET_ASIDE_SCHEMA).select(*SET_ASIDE_SCHEMA.names)


def merge_landed(spark: SparkSession, output_path: str) -> int:
    """Merge the small files of finished batches, day by day; readers see the same rows throughout."""
    path = output_path.rstrip("/")
    sinks.merge_batches(spark, f"{path}/set_aside")
    return sinks.merge_batches(spark, f"{path}/landed", LANDED_SCHEMA, ("day",))
