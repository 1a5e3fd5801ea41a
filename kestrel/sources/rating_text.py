"""Load ``user::item::rating::timestamp`` rating text without ever failing.

A line is valid when, after dropping one trailing carriage return, splitting
at ``::`` gives exactly four fields: user and item base-10 integers within
32-bit range, the rating a plain decimal number and the timestamp a base-10
integer within 64-bit range - nothing else, spaces included.  Every other
line (blank lines and header lines too) goes to the quarantine with a reason.

Parsing is one projection over the lines, so it runs map-side with no
shuffle; valid rows and rejects are two filters of the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import (
    drop_one_trailing_cr,
    parse_decimal,
    parse_int32,
    parse_int64,
)

RATING_FIELDS = ("user_id", "item_id", "rating", "ts")
FIELD_SEPARATOR = "::"


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a rating text file (or folder) as one ``line`` per row.

    Lines are cut at ``\\n`` only, so a trailing ``\\r`` of CRLF files reaches
    the parser, which removes exactly one.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed(
        "value", "line"
    )


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its typed fields and a ``reason`` (NULL if valid)."""
    text = drop_one_trailing_cr(F.col(line_col))
    # Both steps come out of a list of one: the optimizer would copy plain columns into each of their many uses.
    split = lines.select(F.col(line_col).alias("line"), F.explode(F.array(F.split(text, FIELD_SEPARATOR, -1))).alias("_fields"))
    fields = F.col("_fields")
    values = F.struct(
        parse_int32(F.get(fields, 0)).alias("user_id"),
        parse_int32(F.get(fields, 1)).alias("item_id"),
        parse_decimal(F.get(fields, 2)).alias("rating"),
        parse_int64(F.get(fields, 3)).alias("ts"),
    )
    typed = split.select("line", "_fields", F.inline(F.array(values)))
    n_fields = F.size(fields)
    reason = (
        F.when((n_fields == 1) & (F.trim(F.get(fields, 0)) == ""), F.lit("blank line"))
        .when(n_fields != 4, F.lit("expected 4 fields separated by '::'"))
        .when(F.col("user_id").isNull(), F.lit("user id is not a 32-bit integer"))
        .when(F.col("item_id").isNull(), F.lit("item id is not a 32-bit integer"))
        .when(F.col("rating").isNull(), F.lit("rating is not a decimal number"))
        .when(F.col("ts").isNull(), F.lit("timestamp is not a 64-bit integer"))
    )
    return typed.select("line", *(F.when(n_fields == 4, F.col(c)).alias(c) for c in RATING_FIELDS), reason.alias("reason"))


def ratings_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid rating rows ``(user_id int, item_id int, rating double, ts bigint)``.

    Repeated lines are kept: deduplication is a modelling choice left to the
    caller.
    """
    parsed = parse_rating_lines(lines, line_col)
    return parsed.where(F.col("reason").isNull()).select(*RATING_FIELDS)


def rating_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine of the rating text: ``(line, reason)`` per invalid line."""
    parsed = parse_rating_lines(lines, line_col)
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")
