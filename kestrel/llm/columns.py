"""Keep a table's other columns out of an operation's way."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


def others_apart(docs: DataFrame, own: tuple[str, ...], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``choose(docs)`` for an operation that picks rows of ``docs`` by its ``own`` columns.

    All other columns get names that clash with nothing while it works, and
    their own names back afterwards, so a table may hold any columns.
    """
    names = docs.columns
    apart = docs.toDF(*[name if name.lower() in own else f"_column_{i}" for i, name in enumerate(names)])
    return choose(apart).toDF(*names)
