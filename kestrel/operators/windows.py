"""Running and trailing sums over a keyed daily series.

Rows are ``(key, day, value)``.  Sums ignore NULL values and are NULL when
every value in the frame is NULL.  Within a key, row frames order rows by
day, then value ascending with NULL first; rows equal in both are
interchangeable, so any order among them gives the same multiset of sums.

A window partitioned by the key alone sends a whole key to one task, and a
single product code (or one repeated line) can hold a large share of all
rows.  No operator here does that:

* day-level frames (cumulative by date, trailing calendar days, trailing
  active days) are computed on a per-day table, bounded by the calendar,
  and joined back to the rows;
* row-level frames (cumulative by row, trailing rows) first collapse copies
  of a (key, day, value) into a count, then cut each day's distinct values
  into fixed-width value segments.  Each level - values in a segment,
  segments in a day, days in a key - is a window bounded by its own
  dimension, and passes its prefix sum and its last few values on to the
  next.  Rows are expanded back from the counts; groups of very many copies
  are cut into chunks that are shuffled apart before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.copies import COPIES_PER_TASK, expand_copies


def _null_if_empty(total: Column, n_values: Column) -> Column:
    return F.when(n_values > 0, total)


def daily_totals(
    rows: DataFrame, key: str = "pcode", day: str = "event_date", value: str = "duration"
) -> DataFrame:
    """One row per (key, day): ``total`` (NULL if all NULL), ``n_values`` and ``n_rows``."""
    return rows.groupBy(key, day).agg(
        F.sum(value).alias("total"),
        F.count(value).alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _cumulative_days(daily: DataFrame, key: str, day: str) -> DataFrame:
    """Per (key, day): sums and value counts over all days up to and before it."""
    upto = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        key,
        day,
        F.sum(F.coalesce("total", F.lit(0))).over(upto).alias("_sum_upto"),
        F.sum("n_values").over(upto).alias("_n_upto"),
        "total",
        "n_values",
    )


def cumulative_range_sum(
    rows: DataFrame,
    key: str = "pcode",
    day: str = "event_date",
    value: str = "duration",
    out: str = "sum_duration",
) -> DataFrame:
    """Running total by date: rows of the same key and day share one total."""
    cum = _cumulative_days(daily_totals(rows, key, day, value), key, day)
    cum = cum.select(key, day, _null_if_empty(F.col("_sum_upto"), F.col("_n_upto")).alias(out))
    return rows.select(key, day, value).join(cum, [key, day]).select(key, day, value, out)


def trailing_days_sum(
    rows: DataFrame,
    days: int = 3,
    key: str = "pcode",
    day: str = "event_date",
    value: str = "duration",
    out: str = "sum_duration",
) -> DataFrame:
    """Sum over the row's day and the ``days`` calendar days before it."""
    daily = daily_totals(rows, key, day, value)
    span = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-days, 0)
    )
    frame = daily.select(
        key,
        day,
        _null_if_empty(
            F.sum(F.coalesce("total", F.lit(0))).over(span), F.sum("n_values").over(span)
        ).alias(out),
    )
    return rows.select(key, day, value).join(frame, [key, day]).select(key, day, value, out)


def daily_trailing_rows_sum(
    rows: DataFrame,
    preceding: int = 3,
    key: str = "pcode",
    day: str = "event_date",
    value: str = "duration",
) -> DataFrame:
    """Per (key, day): the daily total and the sum with the ``preceding`` active days before."""
    daily = daily_totals(rows, key, day, value)
    frame = Window.partitionBy(key).orderBy(day).rowsBetween(-preceding, 0)
    return daily.select(
        key,
        day,
        F.col("total").alias("daily_duration"),
        _null_if_empty(
            F.sum(F.coalesce("total", F.lit(0))).over(frame), F.sum("n_values").over(frame)
        ).alias("trailing_sum"),
    )


# Distinct values per value segment of a day (row-level frames).
SEGMENT_WIDTH = 1024
# Sorts before every value (NULL durations come first within a day).
_NULL_SEGMENT = -(2**62)


def _last(arr: Column, n: int) -> Column:
    """The last ``n`` elements of ``arr`` (all of them when shorter)."""
    size = F.size(arr)
    return F.slice(arr, F.greatest(size - n + 1, F.lit(1)), F.least(size, F.lit(n)))


def _carry_forward(df: DataFrame, partition: list[str], order: Column, keep: int) -> DataFrame:
    """Per row: ``_sum_before``, ``_n_before`` and ``_carry`` (last ``keep`` values before).

    Rows carry ``_sum`` (sum of non-NULL values), ``_n`` (their count) and
    ``_tail`` (the row's last ``keep`` values, at least one).  Every row has
    a value, so ``keep`` rows before always hold ``keep`` values.  ``order``
    sorts ascending with NULL first.
    """
    w = Window.partitionBy(*partition).orderBy(order.asc_nulls_first())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-keep, -1)
    return df.select(
        "*",
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        _last(F.flatten(F.collect_list("_tail").over(recent)), keep).alias("_carry"),
    )


def _last_of_group(df: DataFrame, group: list[str], order: Column, keep: int) -> DataFrame:
    """Per group: total ``_sum``, ``_n`` and the ``_tail`` of its last ``keep`` values.

    ``df`` rows come from ``_carry_forward`` within the group, so the last
    row's carry followed by its own tail ends with the group's last values.
    """
    last_first = Window.partitionBy(*group).orderBy(order.desc_nulls_last())
    flagged = df.select(
        *group,
        "_sum",
        "_n",
        F.when(
            F.row_number().over(last_first) == 1, _last(F.concat("_carry", "_tail"), keep)
        ).alias("_last_tail"),
    )
    return flagged.groupBy(*group).agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.max("_last_tail").alias("_tail"),
    )


def _ordered_copies(
    rows: DataFrame, key: str, day: str, value: str, keep: int, segment_width: int
) -> DataFrame:
    """Distinct (key, day, value) with copy count ``_c`` and what precedes them.

    Order within a key: day, then value ascending with NULL first.  Adds
    ``_sum_before`` / ``_n_before`` (non-NULL sum and count of all rows
    before the first copy) and ``_carry`` (the last ``keep`` values before
    it, NULLs included).  Rows without a key or a day are left out.
    """
    v = F.col(value)
    placed = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    copies = placed.groupBy(key, day, value).agg(F.count(F.lit(1)).alias("_c"))
    seg = F.coalesce(F.floor(v / segment_width), F.lit(_NULL_SEGMENT)).alias("_seg")
    g = copies.select(
        key,
        day,
        value,
        "_c",
        seg,
        F.when(v.isNull(), F.lit(0)).otherwise(v.cast("bigint") * F.col("_c")).alias("_sum"),
        F.when(v.isNull(), F.lit(0)).otherwise(F.col("_c")).alias("_n"),
        F.array_repeat(v, F.least(F.col("_c"), F.lit(keep)).cast("int")).alias("_tail"),
    )
    # Level 3: distinct values within a value segment of a day.
    in_seg = _carry_forward(g, [key, day, "_seg"], v, keep)
    # Level 2: segments within a day.
    segs = _last_of_group(
        in_seg.select(key, day, "_seg", value, "_sum", "_n", "_tail", "_carry"),
        [key, day, "_seg"], v, keep,
    )
    in_day = _carry_forward(segs, [key, day], F.col("_seg"), keep)
    # Level 1: days within a key.
    days = _last_of_group(
        in_day.select(key, day, "_seg", "_sum", "_n", "_tail", "_carry"),
        [key, day], F.col("_seg"), keep,
    )
    in_key = _carry_forward(days, [key], F.col(day), keep)

    # Join the two small context tables first, then the value-level table
    # once, on the (key, day, segment) partitioning it already has.
    seg_ctx = in_day.select(key, day, "_seg", "_sum_before", "_n_before", "_carry")
    day_ctx = in_key.select(
        key, day,
        F.col("_sum_before").alias("_day_sum"), F.col("_n_before").alias("_day_n"), F.col("_carry").alias("_day_carry"),
    )
    ctx = seg_ctx.join(day_ctx, [key, day]).select(
        key,
        day,
        "_seg",
        (F.col("_day_sum") + F.col("_sum_before")).alias("_ctx_sum"),
        (F.col("_day_n") + F.col("_n_before")).alias("_ctx_n"),
        _last(F.concat("_day_carry", "_carry"), keep).alias("_ctx_carry"),
    )
    joined = in_seg.join(ctx, [key, day, "_seg"])
    return joined.select(
        key,
        day,
        value,
        "_c",
        (F.col("_ctx_sum") + F.col("_sum_before")).alias("_sum_before"),
        (F.col("_ctx_n") + F.col("_n_before")).alias("_n_before"),
        _last(F.concat("_ctx_carry", "_carry"), keep).alias("_carry"),
    )


def cumulative_rows_sum(
    rows: DataFrame,
    key: str = "pcode",
    day: str = "event_date",
    value: str = "duration",
    out: str = "sum_duration",
    segment_width: int = SEGMENT_WIDTH,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Running total row by row: rows of the same day get successive totals."""
    g = _ordered_copies(rows, key, day, value, 1, segment_width)
    k = F.col("_k")
    v = F.col(value).cast("bigint")
    total = F.col("_sum_before") + F.when(v.isNull(), F.lit(0)).otherwise(k * v)
    n_values = F.col("_n_before") + F.when(v.isNull(), F.lit(0)).otherwise(k)
    return expand_copies(g, [key, day, value], copies_per_task).select(
        key, day, value, _null_if_empty(total, n_values).alias(out)
    )


def trailing_rows_sum(
    rows: DataFrame,
    preceding: int = 3,
    key: str = "pcode",
    day: str = "event_date",
    value: str = "duration",
    out: str = "sum_duration",
    segment_width: int = SEGMENT_WIDTH,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Sum of each row's value and the ``preceding`` rows before it in key order.

    The frame counts rows, whatever the date gaps.  The k-th copy of a value
    sees k copies of it and the last ``preceding + 1 - k`` values before its
    group; from the ``preceding + 1``-th copy on, the frame holds copies only.
    """
    g = _ordered_copies(rows, key, day, value, preceding, segment_width)
    k = F.col("_k")
    v = F.col(value).cast("bigint")
    own = F.least(k, F.lit(preceding + 1))
    # The last (preceding + 1 - own) values before the group; none once the
    # frame is all copies.
    need = F.lit(preceding + 1) - own
    earlier = F.slice(
        F.col("_carry"),
        F.greatest(F.size("_carry") - need + 1, F.lit(1)),
        F.least(F.size("_carry"), need),
    )
    earlier_sum = F.aggregate(
        earlier, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0).cast("bigint"))
    )
    earlier_n = F.size(F.filter(earlier, lambda x: x.isNotNull()))
    total = earlier_sum + F.when(v.isNull(), F.lit(0)).otherwise(own * v)
    n_values = earlier_n + F.when(v.isNull(), F.lit(0)).otherwise(own)
    return expand_copies(g, [key, day, value], copies_per_task).select(
        key, day, value, _null_if_empty(total, n_values).alias(out)
    )


def rollup_totals(
    rows: DataFrame, key: str = "pcode", day: str = "event_date", value: str = "duration"
) -> DataFrame:
    """Totals by (key, day), per-key subtotals and a grand total.

    ``level`` is Spark's grouping id: 0 for (key, day), 1 for a key's
    subtotal (day NULL), 3 for the grand total (both NULL).
    """
    return rows.rollup(key, day).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum(value).alias("total_duration"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(key, day, "level", "total_duration", "n_rows")
