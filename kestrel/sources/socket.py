"""Live text-line sockets (one row per line).

Spark's socket source cannot replay after a failure, so it suits demos and
tests of live wiring; production jobs read Kafka or landed files.  Lines get
their arrival time, which the interval jobs use as ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``(line_id, value, received_at)`` for every line read from ``host:port``.

    ``line_id`` is the arrival time in microseconds, so it grows from line to
    line; the socket reader's clock ticks in milliseconds, and lines of the same
    tick share theirs.
    """
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return lines.select(F.unix_micros("timestamp").alias("line_id"), "value", F.col("timestamp").alias("received_at"))
