"""New versus returning visitors from a white-space separated handle stream.

Every handle occurrence is labelled from its running count: ``n`` is the
number of occurrences of the same handle so far (this one included) in
(line_id, position) order, ``new`` when ``n = 1`` and ``returning`` after.
The running count per handle lives in Spark's state store (a streaming
aggregation without a time limit) and survives restarts through the
checkpoint.

State only sees how often a handle occurs, and answers with its count after
the micro-batch.  From that and the handle's counts in each chunk of lines
follows the number at which a chunk starts.  The occurrences
themselves are numbered by Spark inside their (handle, chunk), so a handle
that makes up a third of a micro-batch is spread over as many tasks as it has
chunks.  No step calls Python for a handle, of which there can be as many as lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import tokens as tok
from kestrel.streaming import sinks

OCCURRENCE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("token", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

#: Lines whose occurrences of one handle are numbered together.
LINES_PER_CHUNK = 10_000


def handle_occurrences(lines: DataFrame) -> DataFrame:
    """``(line_id, position, token, received_at)`` for every handle of every line."""
    return tok.explode_tokens(
        lines, tok.whitespace_tokens, keep=("line_id", "received_at"), with_position=True
    )


def _chunked(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    chunk = F.col("line_id") - F.pmod("line_id", F.lit(lines_per_chunk))
    return handle_occurrences(lines).withColumn("chunk", chunk)


def with_totals(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """All occurrences of a stream of lines, and a row for each of their handles with its ``total`` so far."""
    occurrences = _chunked(lines, lines_per_chunk)
    totals = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("total"))
    return occurrences.unionByName(totals, allowMissingColumns=True)


def label_batch(rows: DataFrame) -> DataFrame:
    """Number and label the occurrences of a micro-batch from the rows of ``with_totals``."""
    counts = rows.groupBy("token", "chunk").agg(F.count("line_id").alias("_n"), F.max("total").alias("_total"))
    # Counted back from the total, whose row has no chunk.
    from_here = Window.partitionBy("token").orderBy(F.col("chunk").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    starts = counts.select("token", "chunk", (F.max("_total").over(from_here) - F.sum("_n").over(from_here)).alias("before"))
    occurrences = rows.where("total is null").drop("total")
    return label_chunks(occurrences.unionByName(starts.where("chunk is not null"), allowMissingColumns=True))


def label_chunks(rows: DataFrame) -> DataFrame:
    """Number and label occurrences; each (handle, chunk) has a further row with the count ``before`` it."""
    chunk = Window.partitionBy("token", "chunk")
    # The row that holds ``before`` comes first and takes the number 0.
    in_order = chunk.orderBy(F.col("before").isNull(), "line_id", "position")
    n = F.row_number().over(in_order) - 1 + F.first("before").over(in_order)
    return (
        rows.select("line_id", "position", "token", n.cast("long").alias("n"), "received_at", "before")
        .where("before is null")
        .select("line_id", "position", "token", "n", F.when(F.col("n") == 1, "new").otherwise("returning").alias("label"), "received_at")
    )


def labelled(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """The same labels for a table of lines at rest, such as the history before a stream began."""
    occurrences = _chunked(lines, lines_per_chunk)
    earlier = Window.partitionBy("token").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = occurrences.groupBy("token", "chunk").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("token", "chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("before"))
    return label_chunks(occurrences.unionByName(starts, allowMissingColumns=True)).select(*OCCURRENCE_SCHEMA.names)


def start_visitor_labels(
    lines: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> StreamingQuery:
    """Start the labelling job; a batch is triggered every 2 seconds when live.

    Needs the unique ``line_id`` of each line, in order of arrival.
    """
    return sinks.start(
        with_totals(lines, lines_per_chunk),
        output_path,
        checkpoint,
        trigger or {"processingTime": "2 seconds"},
        output_mode="update",
        transform=label_batch,
        keep=True,
    )


def read_visitor_labels(spark: SparkSession, output_path: str) -> DataFrame:
    """``(line_id, position, token, n, label)`` per occurrence."""
    return sinks.read_batches(spark, output_path, OCCURRENCE_SCHEMA).select(
        "line_id", "position", "token", "n", "label"
    )


def read_new_visitor_counts(
    spark: SparkSession, output_path: str, interval_seconds: int = 2
) -> DataFrame:
    """Per epoch-aligned interval of arrival: new and returning occurrences."""
    occ = sinks.read_batches(spark, output_path, OCCURRENCE_SCHEMA)
    return occ.groupBy(F.window("received_at", f"{interval_seconds} seconds").start.alias("batch_start")).agg(
        F.count(F.when(F.col("label") == "new", 1)).alias("n_new"),
        F.count(F.when(F.col("label") == "returning", 1)).alias("n_returning"),
    )
