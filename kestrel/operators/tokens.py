"""Token extraction, block lists and counts.

Counting is a ``groupBy(token).count()``: map-side partial aggregation
folds a hot token into one row per task before the shuffle, so Zipf-like
vocabularies do not skew the reduce side.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.tokens import split_on, split_whitespace

TAB = "\t"
SPACE = " "

# Block lists up to this many rows are broadcast to every task; larger ones
# are joined with a shuffle.
BROADCAST_BLOCKLIST_ROWS = 100_000


def tab_tokens(value: Column) -> Column:
    return split_on(value, TAB)


def space_tokens(value: Column) -> Column:
    return split_on(value, SPACE)


def whitespace_tokens(value: Column) -> Column:
    return split_whitespace(value)


def explode_tokens(
    lines: DataFrame,
    splitter: Callable[[Column], Column],
    value_col: str = "value",
    keep: tuple[str, ...] = (),
    with_position: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """One row per token of every line, with the ``keep`` columns carried along.

    ``with_position`` adds the 0-based ``position`` of the token in its line
    (positions count empty tokens too).  Empty tokens are kept by default,
    as line splitting produces them; ``drop_empty`` removes them.
    """
    arr = splitter(F.col(value_col))
    if with_position:
        out = lines.select(*keep, F.posexplode(arr).alias("position", "token"))
    else:
        out = lines.select(*keep, F.explode(arr).alias("token"))
    return out.where(F.col("token") != "") if drop_empty else out


def token_counts(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(token, count)`` over every token row."""
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias("count"))


def blocklist(blocked: DataFrame, token_col: str = "token") -> DataFrame:
    """Distinct non-NULL tokens of a block list as ``token``."""
    return blocked.where(F.col(token_col).isNotNull()).select(
        F.col(token_col).alias("token")
    ).distinct()


def broadcastable(df: DataFrame, max_rows: int = BROADCAST_BLOCKLIST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting past it)."""
    return df.limit(max_rows + 1).count() <= max_rows


def drop_blocked(
    tokens: DataFrame,
    blocked_tokens: DataFrame,
    token_col: str = "token",
    broadcast: bool | None = None,
) -> DataFrame:
    """Remove tokens equal to a block-list token (exact, whole-token match).

    The block list is broadcast when it is proven small (``broadcast=None``
    checks its size once), otherwise joined with a shuffle.
    """
    block = blocklist(blocked_tokens).withColumnRenamed("token", token_col)
    if broadcast is None:
        broadcast = broadcastable(block)
    if broadcast:
        block = F.broadcast(block)
    return tokens.join(block, token_col, "left_anti")
