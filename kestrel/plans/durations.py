"""Daily-duration jobs: load the comma text, then running and trailing sums.

``trailing_rows_sum`` is the window job end to end: parse the text with a
fixed schema, set invalid lines aside, and sum each row's duration with the
three rows before it per product code.  ``trailing_rows_sum_sql`` computes
the same result from SQL text over the valid rows registered as a view.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import windows as win
from kestrel.operators.alerts import unusual_days
from kestrel.sources.duration_text import (
    duration_line_rejects as _rejects,
    durations_from_lines,
    read_duration_text,
)
from kestrel.session import read_table

LINES_TABLE = "duration_lines"
TRAILING_ROWS_SQL = resources.files(__package__).joinpath("trailing_rows_sum.sql").read_text(encoding="utf-8")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE).select("line")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations_from_lines(_lines(spark, data_dir))


def trailing_rows_sql(spark: SparkSession, rows: DataFrame, view: str = "duration_rows") -> DataFrame:
    """Register ``rows`` as ``view`` and compute the trailing four-row sums in SQL."""
    rows.createOrReplaceTempView(view)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return spark.sql(TRAILING_ROWS_SQL.replace("{rows}", view).replace("{partitions}", partitions))


def run_trailing_rows_sum(
    spark: SparkSession, text_path: str, rejects_path: str | None = None
) -> DataFrame:
    """The window job over a duration text file or folder.

    With ``rejects_path`` the invalid lines and their reasons are written
    there (replacing an earlier quarantine).
    """
    lines = read_duration_text(spark, text_path)
    if rejects_path:
        _rejects(lines).write.mode("overwrite").parquet(rejects_path)
    return win.trailing_rows_sum(durations_from_lines(lines))


def durations_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid duration lines as typed rows, repeats kept."""
    return _rows(spark, data_dir)


def duration_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid duration line with the reason it was set aside."""
    return _rejects(_lines(spark, data_dir))


def trailing_rows_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's duration plus the three rows before it per product code."""
    return win.trailing_rows_sum(_rows(spark, data_dir))


def trailing_rows_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing four-row sums computed from SQL text over a named view."""
    return trailing_rows_sql(spark, _rows(spark, data_dir))


def cumulative_range_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total by date; rows of the same date share one total."""
    return win.cumulative_range_sum(_rows(spark, data_dir))


def cumulative_rows_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total row by row; rows of the same date get successive totals."""
    return win.cumulative_rows_sum(_rows(spark, data_dir))


def trailing_days_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over the row's day and the three calendar days before it."""
    return win.trailing_days_sum(_rows(spark, data_dir))


def daily_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total duration and row count per product code and day."""
    daily = win.daily_totals(_rows(spark, data_dir))
    return daily.selectExpr("pcode", "event_date", "total AS total_duration", "n_rows")


def daily_trailing_rows_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals plus those of the three previous active days."""
    return win.daily_trailing_rows_sum(_rows(spark, data_dir))


def duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (code, day), per code and overall, with the grouping level."""
    return win.rollup_totals(_rows(spark, data_dir))


def duration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product code's total is more than three standard deviations from its last four weeks."""
    return unusual_days(_rows(spark, data_dir))


# Reference SQL (DuckDB dialect) over a view named ``duration_lines``; tests
# compare the Spark jobs with it.
DURATION_LINES_PARSED_SQL = r"""
SELECT line, len(f) AS n_fields, f[3] AS duration_text,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS pcode,
       CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND strftime(TRY_CAST(f[2] AS DATE), '%Y-%m-%d') = f[2]
            THEN TRY_CAST(f[2] AS DATE) END AS event_date,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS duration
FROM (SELECT line,
             string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ',') AS f
      FROM duration_lines)
"""

DURATIONS_FROM_TEXT_SQL = f"""
SELECT pcode, event_date, duration FROM ({DURATION_LINES_PARSED_SQL})
WHERE n_fields = 3 AND pcode IS NOT NULL AND event_date IS NOT NULL
  AND (duration_text = '' OR duration IS NOT NULL)
"""

DURATION_LINE_REJECTS_SQL = f"""
SELECT line, reason FROM (
  SELECT line,
         CASE WHEN trim(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ' ') = '' THEN 'blank line'
              WHEN n_fields <> 3 THEN 'expected 3 comma-separated fields'
              WHEN pcode IS NULL THEN 'pcode is not a 32-bit integer'
              WHEN event_date IS NULL THEN 'event_date is not a yyyy-mm-dd calendar day'
              WHEN duration_text <> '' AND duration IS NULL THEN 'duration is not empty or a 32-bit integer'
         END AS reason
  FROM ({DURATION_LINES_PARSED_SQL}))
WHERE reason IS NOT NULL
"""

TRAILING_ROWS_SUM_REFERENCE_SQL = f"""
SELECT pcode, event_date, duration,
       CAST(sum(duration) OVER (PARTITION BY pcode ORDER BY event_date, duration ASC NULLS FIRST
                                ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_duration
FROM ({DURATIONS_FROM_TEXT_SQL})
"""

CUMULATIVE_RANGE_SUM_SQL = f"""
SELECT pcode, event_date, duration,
       CAST(sum(duration) OVER (PARTITION BY pcode ORDER BY event_date
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_duration
FROM ({DURATIONS_FROM_TEXT_SQL})
"""

CUMULATIVE_ROWS_SUM_SQL = f"""
SELECT pcode, event_date, duration,
       CAST(sum(duration) OVER (PARTITION BY pcode ORDER BY event_date, duration ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_duration
FROM ({DURATIONS_FROM_TEXT_SQL})
"""

TRAILING_DAYS_SUM_SQL = f"""
SELECT pcode, event_date, duration,
       CAST(sum(duration) OVER (PARTITION BY pcode ORDER BY event_date
                                RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_duration
FROM ({DURATIONS_FROM_TEXT_SQL})
"""

DAILY_DURATIONS_SQL = f"""
SELECT pcode, event_date, CAST(sum(duration) AS BIGINT) AS total_duration, count(*) AS n_rows
FROM ({DURATIONS_FROM_TEXT_SQL}) GROUP BY pcode, event_date
"""

DAILY_TRAILING_ROWS_SUM_SQL = f"""
SELECT pcode, event_date, total_duration AS daily_duration,
       CAST(sum(total_duration) OVER (PARTITION BY pcode ORDER BY event_date
                                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_sum
FROM ({DAILY_DURATIONS_SQL})
"""

DURATION_ROLLUP_SQL = f"""
SELECT pcode, event_date, CAST(grouping(pcode, event_date) AS INTEGER) AS level,
       CAST(sum(duration) AS BIGINT) AS total_duration, count(*) AS n_rows
FROM ({DURATIONS_FROM_TEXT_SQL}) GROUP BY ROLLUP (pcode, event_date)
"""

DURATION_ALERTS_SQL = f"""
WITH d AS (SELECT pcode, event_date, CAST(total_duration AS HUGEINT) AS t FROM ({DAILY_DURATIONS_SQL}) WHERE total_duration IS NOT NULL),
b AS (SELECT d.pcode, d.event_date, d.t, count(*) AS n, sum(p.t) AS s, sum(p.t * p.t) AS q
      FROM d JOIN d p ON p.pcode = d.pcode AND d.event_date - p.event_date BETWEEN 1 AND 28
      GROUP BY ALL)
SELECT pcode, event_date, CAST(t AS BIGINT) AS total_duration, CAST(n AS INTEGER) AS n_days,
       s / n AS mean_before, sqrt(n * q - s * s) / n AS sd_before
FROM b WHERE n >= 7 AND (n * t - s) * (n * t - s) > 9 * (n * q - s * s)
"""
