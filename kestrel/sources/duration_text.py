"""Load ``pcode,event_date,duration`` daily-duration text without failing.

A line is valid when, after dropping one trailing carriage return, it has
exactly three comma-separated fields (an empty last field counts): pcode a
base-10 integer within 32-bit range, event_date ``yyyy-mm-dd`` naming a real
calendar day, duration empty (NULL) or a base-10 integer within 32-bit
range.  Spaces, other date spellings, decimals and units are rejected, each
with a reason.  Negative durations are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import drop_one_trailing_cr, parse_int32, parse_iso_date

DURATION_FIELDS = ("pcode", "event_date", "duration")


def read_duration_text(spark: SparkSession, path: str) -> DataFrame:
    """Read duration text as one ``line`` per row, keeping any ``\\r``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed(
        "value", "line"
    )


def parse_duration_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its typed fields and a ``reason`` (NULL if valid)."""
    text = drop_one_trailing_cr(F.col(line_col))
    fields = F.split(text, ",", -1)
    n_fields = F.size(fields)
    pcode = parse_int32(F.get(fields, 0))
    day = parse_iso_date(F.get(fields, 1))
    duration_text = F.get(fields, 2)
    duration = parse_int32(duration_text)
    reason = (
        F.when(F.trim(text) == "", F.lit("blank line"))
        .when(n_fields != 3, F.lit("expected 3 comma-separated fields"))
        .when(pcode.isNull(), F.lit("pcode is not a 32-bit integer"))
        .when(day.isNull(), F.lit("event_date is not a yyyy-mm-dd calendar day"))
        .when(
            (duration_text != "") & duration.isNull(),
            F.lit("duration is not empty or a 32-bit integer"),
        )
    )
    guard = n_fields == 3
    return lines.select(
        F.col(line_col).alias("line"),
        F.when(guard, pcode).alias("pcode"),
        F.when(guard, day).alias("event_date"),
        F.when(guard, duration).alias("duration"),
        reason.alias("reason"),
    )


def durations_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid rows ``(pcode int, event_date date, duration int)``, repeats kept."""
    parsed = parse_duration_lines(lines, line_col)
    return parsed.where(F.col("reason").isNull()).select(*DURATION_FIELDS)


def duration_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine of the duration text: ``(line, reason)`` per invalid line."""
    parsed = parse_duration_lines(lines, line_col)
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")
