"""Idempotent per-micro-batch sinks.

Each micro-batch is written to ``<path>/batch_id=<id>`` with overwrite, so a
batch replayed after a failure replaces its own rows and never adds to
them.  Readers see the batch id as a column and resolve updates from it.

A job that writes a batch every ten seconds leaves thousands of small folders
a day.  ``merge_batches`` copies finished batches into one folder of well-sized
files, which readers then use instead.  It neither changes nor deletes what
was there, so readers and the running job notice nothing.
"""

from __future__ import annotations

import re
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None, partition_by: tuple[str, ...] = ()):
    """A ``foreachBatch`` function writing each micro-batch to its own folder, in subfolders by ``partition_by``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}", partitionBy=list(partition_by))

    return write


def kept(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` on micro-batches that are computed once, however often it reads them."""

    def write_kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return write_kept


def start(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    name: str | None = None,
    keep: bool = False,
) -> StreamingQuery:
    """Start ``stream`` into an idempotent batch sink at ``path``; ``keep`` is for a ``transform`` that reads its rows twice."""
    write = batch_writer(path, transform)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(kept(write) if keep else write)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _found(spark: SparkSession, pattern: str, name: str) -> list[tuple[str, ...]]:
    """The groups of ``name``, matched with the ends of all paths of a glob ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    matches = (re.search(f"/{name}$", status.getPath().toString()) for status in found)
    return [match.groups() for match in matches if match]


def _merged(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """The folders of merged batches to read, and the newest batch in them (-1 without any)."""
    ranges = _found(spark, f"{path}/_merged/*/_SUCCESS", r"((\d+)-(\d+)-\w+)/_SUCCESS")
    folders, upto = [], -1
    for folder, first, last in sorted(ranges, key=lambda r: (int(r[1]), -int(r[2]), r[0])):
        if int(first) > upto:  # else a merge that ran at the same time
            folders.append(f"{path}/_merged/{folder}")
            upto = int(last)
    return folders, upto


def batch_folders(spark: SparkSession, path: str, merged: bool = False) -> dict[int, str]:
    """Folders of single batches by id: those that readers need, or those that were ``merged``.

    A merged batch's own folder can be deleted once every reader that
    began before the merge has ended.
    """
    path = path.rstrip("/")
    upto = _merged(spark, path)[1]
    ids = sorted(int(i) for i, in _found(spark, f"{path}/batch_id=*", r"batch_id=(\d+)"))
    return {i: f"{path}/batch_id={i}" for i in ids if (i <= upto) == merged}


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs with their ``batch_id`` column; no rows before the first batch."""
    full = _with_batch_id(schema)
    path = path.rstrip("/")
    merged, single = _merged(spark, path)[0], list(batch_folders(spark, path).values())
    rows = spark.read.schema(full).option("basePath", path).parquet(*single) if single else spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*merged).unionByName(rows) if merged else rows


def merge_batches(spark: SparkSession, path: str, schema: T.StructType | None = None, partition_by: tuple[str, ...] = ()) -> int:
    """Copy the finished batches that no merge has covered yet into one folder; returns how many.

    ``partition_by`` names the columns by which the job's writer makes subfolders;
    batches may then hold no file at all, and the ``schema`` must be given.

    The newest batch is left out, as the job replaces it if it fails before
    its commit.  A merge that breaks off leaves nothing that readers see.
    """
    path = path.rstrip("/")
    finished = list(batch_folders(spark, path).items())[:-1]
    if finished:
        reader = spark.read.schema(_with_batch_id(schema)) if schema else spark.read
        rows = reader.option("basePath", path).parquet(*(folder for _, folder in finished))
        first = _merged(spark, path)[1] + 1
        target = f"{path}/_merged/{first}-{finished[-1][0]}-{uuid.uuid4().hex}"
        rows.hint("rebalance", *partition_by).write.parquet(target, partitionBy=list(partition_by))
    return len(finished)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` and surface its error."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
