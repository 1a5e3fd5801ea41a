"""Counts added up in the tasks that read a stream, before anything is shuffled.

A streaming ``groupBy`` keeps state of its own, so jobs with keyed state
can't put one in front of it.  ``local_counts`` needs none: each task adds up
the rows it reads, so a term that makes up a third of a micro-batch reaches
its state as a few rows.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

def local_counts(rows: DataFrame, slot_width: int, keys: tuple[str, ...] = ("token",)) -> DataFrame:
    """Partial counts of rows with a whole number ``at`` per slot of it and string ``keys``.

    Returns the keys, ``slot``, ``count``, ``first`` and ``last``.  A slot begins
    at a multiple of ``slot_width``; ``first`` and ``last`` are the outermost
    ``at`` of the counted rows.  The same keys and slot can come from several
    tasks, and several times from one.
    """
    names = [*keys, "slot", "count", "first", "last"]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            table = pa.table({**{key: batch.column(key) for key in keys}, "slot": at - np.mod(at, slot_width), "at": at})
            counted = table.group_by([*keys, "slot"]).aggregate([("at", "count"), ("at", "min"), ("at", "max")])
            yield from counted.select([*keys, "slot", "at_count", "at_min", "at_max"]).rename_columns(names).to_batches()

    schema = ", ".join([*(f"{key} string" for key in keys), "slot long, count long, first long, last long"])
    return rows.select(*keys, "at").mapInArrow(combine, schema)
