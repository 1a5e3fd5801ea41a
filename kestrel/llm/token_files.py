"""Token ids as Parquet list columns that can be read in part.

Documents are stored in ascending ``doc_id`` order, one row each: ``doc_id``,
``n_tokens``, ``part`` and ``part_start`` (the file group and the ids before
the document in it) and ``ids``.  Row groups and pages are small, ids are
dictionary encoded, and the writer adds page indexes, so a reader that
filters on ``doc_id`` or ``n_tokens`` fetches only the pages it needs, and
one that selects the other columns fetches no ids at all.
"""

from __future__ import annotations

import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.encoding import encoder
from kestrel.llm.shingles import text_slices

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10


def _schema(id_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType(), containsNull=False)),
        ]
    )


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path``.

    A NULL or empty text is the single id ``end_id``.  Rows without a
    ``doc_id`` come first; rows that share one are ordered by their text.
    """
    schema = _schema(docs.schema["doc_id"].dataType)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in text_slices(batches, "text"):
            ids, borders = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, borders[1:], end_id).astype(np.int32)
            borders = borders + np.arange(len(borders))
            lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(borders[:-1] + start), pa.array(np.diff(borders)), lists],
                names=schema.names,
            )
            start += int(borders[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(encode, schema)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.dictionary.page.size", 4 << 20)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the ids of all documents before each."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # a row for each file group
    before = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    return stored.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in tokens.schema if f.name != "ids"]
    schema = T.StructType([*kept, T.StructField("ids_crc32", T.LongType())])

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            borders = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())], names=schema.names)

    return tokens.mapInArrow(checksum, schema)
