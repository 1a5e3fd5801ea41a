"""Kafka records: live subscription and captured topics.

A captured topic is any table with Spark's Kafka record schema (``key``,
``value`` binary, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``).  Both the live source and captured tables go through
the same ``subscribe`` / ``value_lines`` projection, so a job can be
replayed from a capture and then pointed at brokers unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Topics the term jobs subscribe to by default.
TERM_TOPICS = "term-events,term-events-mobile"


def topic_list(topics: str) -> list[str]:
    """Parse a comma-separated subscription into topic names."""
    names = [t.strip() for t in topics.split(",") if t.strip()]
    if not names:
        raise ValueError("subscribe needs at least one topic")
    return names


def read_captured_records(spark: SparkSession, path: str) -> DataFrame:
    """A captured topic stored as parquet with the Kafka record schema."""
    return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(path)


def stream_captured_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay captured record files as a stream, oldest file first."""
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str = TERM_TOPICS,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to live Kafka topics (needs the spark-sql-kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topic_list(topics)))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def subscribe(records: DataFrame, topics: str = TERM_TOPICS) -> DataFrame:
    """Keep records of the subscribed topics; other topics are ignored."""
    return records.where(F.col("topic").isin(topic_list(topics)))


def value_lines(records: DataFrame) -> DataFrame:
    """Record values decoded from UTF-8, key dropped, tombstones removed.

    Producer retries are kept: each delivered record counts.
    """
    return records.where(F.col("value").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )
