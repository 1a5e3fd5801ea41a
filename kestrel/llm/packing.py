"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut; every piece then has one of
``capacity`` lengths, so the packing is planned on the number of pieces of
each length (a table of at most ``capacity`` rows, whatever the corpus) and
carried out by ranking the pieces of each length in parallel.

The plan treats large pieces first.  At most two pieces above a third of the
capacity share a sequence, so each one, from the longest on, is matched with
the longest other that still fits beside it.  Smaller pieces, from the longest on,
go where the gap left is smallest.  Equal sequences are planned together.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.encoding import encoder
from kestrel.llm.shingles import text_slices
from kestrel.llm.storage import written

#: Pieces of one length that one task ranks.
PIECES_PER_RANKING = 4096
PLAN = T.StructType(
    [
        T.StructField("length", T.LongType()),
        T.StructField("first_rank", T.LongType()),
        T.StructField("end_rank", T.LongType()),
        T.StructField("per_sequence", T.LongType()),
        T.StructField("first_sequence", T.LongType()),
        T.StructField("first_offset", T.LongType()),
    ]
)


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids``: the piece's number from 0,
    the document's ids before it, and its ids as little-endian unsigned
    32-bit integers.  A NULL or empty text is the single id ``end_id``.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_column].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, borders = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, borders[1:], end_id)
            borders = borders + np.arange(len(borders))
            sizes = np.diff(borders)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            data = np.append((borders[row] + start) * 4, borders[-1] * 4)
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(data), pa.py_buffer(ids.astype("<u4", copy=False))]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), packed.cast(pa.binary())],
                names=schema.names,
            )

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN``.

    A row places the pieces of one length with ranks from ``first_rank`` to
    before ``end_rank``: ``per_sequence`` of them side by side in each
    sequence from ``first_sequence`` on, starting at ``first_offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    rows: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence and how many
    ordered: list[int] = []  # gaps that have sequences
    n_sequences = 0

    def place(length: int, per: int, first: int, n: int, offset: int) -> None:
        rows.append((length, used[length], used[length] + per * n, per, first, offset))
        used[length] += per * n
        left[length] -= per * n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                bisect.insort(ordered, gap)
            gaps[gap].append((first, n))

    large = sorted(x for x in left if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect.bisect_right(large, min(length, capacity - length)) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            if at < 0:
                n, gap = left[length], capacity - length
                place(length, 1, n_sequences, n, 0)
            elif large[at] == length:
                n, gap = left[length] // 2, capacity - 2 * length
                place(length, 2, n_sequences, n, 0)
            else:
                other = large[at]
                n, gap = min(left[length], left[other]), capacity - length - other
                place(length, 1, n_sequences, n, 0)
                place(other, 1, n_sequences, n, length)
            leave(gap, n_sequences, n)
            n_sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(ordered, length)
            if at == len(ordered):  # as many new sequences as the rest of this length fills, and one for its remainder
                n = max(1, left[length] // (capacity // length))
                leave(capacity, n_sequences, n)
                n_sequences += n
                continue
            gap = ordered[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                ordered.pop(at)
            per = min(gap // length, left[length])
            filled = min(n, left[length] // per)
            place(length, per, first, filled, capacity - gap)
            leave(gap - per * length, first, filled)
            leave(gap, first + filled, n - filled)
    return rows


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences have no gaps and no overlaps.  ``pieces`` is read several
    times, so it should be a written table.  Equal rows are packed one by one.
    """
    spark = pieces.sparkSession
    total = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in total.collect()}  # at most `capacity` rows
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), PLAN))  # bounded by `capacity` too
    names = [c for c in pieces.columns]
    shares = spark.createDataFrame(
        [(k, -(-n // PIECES_PER_RANKING)) for k, n in counts.items()], "length long, _shares long"
    )
    key = F.xxhash64(*[c for c in names if c in ("doc_id", "piece")] or names)
    dealt = pieces.join(F.broadcast(shares), "length").withColumn("_key", key)
    dealt = dealt.withColumn("_share", F.pmod("_key", "_shares")).drop("_shares")
    before = (
        dealt.groupBy("length", "_share")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_share")) - F.col("_n"))
        .drop("_n")
    )
    order = Window.partitionBy("length", "_share").orderBy("_key")
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(order) - 1)
        .join(before, ["length", "_share"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    step = F.col("_rank") - F.col("first_rank")
    return ranked.join(
        plan.withColumnRenamed("length", "_length"),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank")),
    ).select(
        *names,
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """All documents tokenised and packed: ``doc_id, piece, start, length, ids, sequence_id, offset``."""
    return pack(written(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces"), capacity)
