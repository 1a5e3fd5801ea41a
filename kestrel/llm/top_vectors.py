"""Exact top-k search by inner product with pivot-table elimination.

The distances of all vectors to some pivots are computed first.  By the
triangle inequality, the largest difference between a query's and a
candidate's distance to the same pivot is a lower bound of the distance
between the two, and so gives an upper bound of their inner product.
Candidates are evaluated in the order of their bounds until no bound
reaches the k-th best score found, so results are exact.

Queries and candidates are dealt out in blocks; every block of queries meets
every block of candidates in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
_STEP = 256
FOUND = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: ``floor(scale * x)`` of every component.

    Vectors that are NULL, or hold a NULL or a component that is not finite, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def best_by_bounds(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, pivots: int = PIVOTS):
    """For each query the rows of its ``k`` best vectors (more in ties) with another id, and their scores."""
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2**53
    q, x = (queries.astype(np.float64), vectors.astype(np.float64)) if exact else (queries, vectors)
    table = x[np.linspace(0, len(x) - 1, min(pivots, len(x))).astype(int)].astype(np.float64)

    def distances(rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.float64)
        squares = (rows**2).sum(1)[:, None] + (table**2).sum(1)[None, :] - 2 * rows @ table.T
        return np.sqrt(np.maximum(squares, 0))

    to_pivots, from_pivots = distances(x).T.copy(), distances(q)
    x_norm, q_norm = (x.astype(np.float64) ** 2).sum(1), (q.astype(np.float64) ** 2).sum(1)
    for i in range(len(q)):
        nearest = np.zeros(len(x))
        for p in range(len(table)):
            np.maximum(nearest, np.abs(to_pivots[p] - from_pivots[i, p]), out=nearest)
        bound = (q_norm[i] + x_norm - nearest**2) / 2
        bound += 1e-6 * (1 + q_norm[i] + x_norm)  # room for rounding
        bound[ids == query_ids[i]] = -np.inf
        order = np.argsort(-bound)
        order = order[: np.searchsorted(-bound[order], np.inf)]
        rows, found = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for at in range(0, len(order), _STEP):
            if len(found) >= k and bound[order[at]] < found.min():
                break
            new = order[at : at + _STEP]
            rows, found = np.append(rows, new), np.append(found, (x[new] @ q[i]).astype(np.int64))
            if len(found) > k:  # the k best, ties to the smaller id
                best = np.lexsort((ids[rows], -found))[:k]
                rows, found = rows[best], found[best]
        yield i, rows, found


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    Both tables hold ``vec_id`` and ``v``, an array of integers.  A query meets every row but those
    with its own id, if they have as many components; ties go to the smaller ``vec_id``.  Repeated rows of
    ``vectors`` count one by one; of queries that share an id, the smallest vector is used.
    """
    sizes = vectors.agg(F.count(F.lit(1))).first()[0], queries.agg(F.count(F.lit(1))).first()[0]
    n_blocks, n_query_blocks = max(1, -(-sizes[0] // CANDIDATES_PER_BLOCK)), max(1, -(-sizes[1] // QUERIES_PER_BLOCK))
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("v").alias("width")
    asked = queries.where("vec_id is not null").groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = asked.select("vec_id", "v", width, F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)).cast("int").alias("asked")).withColumn("block", others(n_blocks))
    held = vectors.select("vec_id", "v", width, F.pmod(F.xxhash64("vec_id", "v"), F.lit(n_blocks)).cast("int").alias("block")).withColumn("asked", others(n_query_blocks))

    def search(q: pa.Table, x: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), dtype=np.int64)]
        if len(q) and len(x) and q.column("width")[0].as_py():
            query_ids = q.column("vec_id").to_numpy()
            ids = x.column("vec_id").combine_chunks()
            known = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            for i, rows, found in best_by_bounds(_matrix(q.column("v")), query_ids, _matrix(x.column("v")), known, k):
                out.append(np.stack([np.full(len(rows), query_ids[i]), known[rows], found]))
        a, b, c = np.concatenate(out, axis=1)
        return pa.table({"query_id": a, "vec_id": b, "score": c})

    key = ["width", "asked", "block"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
