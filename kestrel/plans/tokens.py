"""Token counts over captured streams, as batch jobs.

* ``kafka_value_lines`` / ``space_token_counts``: Kafka records of the
  subscribed term topics, values split at single spaces.
* ``whitespace_token_counts``: visitor handles split at white space.
* ``tab_token_counts`` / ``unblocked_token_counts``: tab-separated tokens,
  optionally without block-listed tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import tokens as tok
from kestrel.operators.lateness import lateness_profile
from kestrel.operators.retention import hourly_retention
from kestrel.session import read_table, table_path
from kestrel.sources.kafka import TERM_TOPICS, read_captured_records, subscribe, value_lines


def term_lines(spark: SparkSession, data_dir: str, topics: str = TERM_TOPICS) -> DataFrame:
    records = read_captured_records(spark, table_path(data_dir, "messages"))
    return value_lines(subscribe(records, topics))


def kafka_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values of the subscribed term topics as text, key dropped."""
    return term_lines(spark, data_dir)


def space_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every space-separated term of the subscribed topics."""
    return tok.token_counts(tok.explode_tokens(term_lines(spark, data_dir), tok.space_tokens))


def whitespace_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every white-space separated handle of the visitor lines."""
    lines = read_table(spark, data_dir, "word_lines")
    return tok.token_counts(tok.explode_tokens(lines, tok.whitespace_tokens))


def tab_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every tab-separated token, punctuation included."""
    lines = read_table(spark, data_dir, "tab_lines")
    return tok.token_counts(tok.explode_tokens(lines, tok.tab_tokens))


def unblocked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of tab-separated tokens that are not on the block list."""
    lines = read_table(spark, data_dir, "tab_lines")
    blocked = read_table(spark, data_dir, "blocked_tokens")
    tokens = tok.drop_blocked(tok.explode_tokens(lines, tok.tab_tokens), blocked)
    return tok.token_counts(tokens)


def kafka_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records arrive in each partition of the term topics, records without a value included."""
    return lateness_profile(subscribe(read_captured_records(spark, table_path(data_dir, "messages"))))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the handles first seen in an hour, how many come back in each later hour."""
    lines = read_table(spark, data_dir, "word_lines")
    return hourly_retention(tok.explode_tokens(lines, tok.whitespace_tokens, keep=("received_at",)))


# Reference SQL (DuckDB dialect) over views ``messages``, ``word_lines``,
# ``tab_lines`` and ``blocked_tokens``; tests compare the Spark jobs with it.
def _jvm_split_sql(value: str, delimiter_sql: str, delimiter_regex: str) -> str:
    stripped = f"regexp_replace({value}, '({delimiter_regex})+$', '')"
    return (
        f"CASE WHEN {value} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, {delimiter_sql}) END"
    )


TERM_LINES_SQL = """
SELECT topic, partition, "offset", "timestamp", decode(value) AS value
FROM messages
WHERE topic IN ('term-events', 'term-events-mobile') AND value IS NOT NULL
"""

KAFKA_VALUE_LINES_SQL = TERM_LINES_SQL

SPACE_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS count FROM (
  SELECT unnest({_jvm_split_sql("value", "' '", " ")}) AS token FROM ({TERM_LINES_SQL}))
GROUP BY token
"""

TAB_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS count FROM (
  SELECT unnest({_jvm_split_sql("value", "chr(9)", "\\t")}) AS token FROM tab_lines)
GROUP BY token
"""

UNBLOCKED_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS count FROM (
  SELECT unnest({_jvm_split_sql("value", "chr(9)", "\\t")}) AS token FROM tab_lines)
WHERE token NOT IN (SELECT token FROM blocked_tokens WHERE token IS NOT NULL)
GROUP BY token
"""

WHITESPACE_TOKEN_COUNTS_SQL = r"""
SELECT token, count(*) AS count FROM (
  SELECT unnest(CASE WHEN t = '' THEN [''] ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]+') END) AS token
  FROM (SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM word_lines))
GROUP BY token
"""

KAFKA_LATENESS_PROFILE_SQL = """
WITH r AS (
  SELECT topic, partition, epoch_us("timestamp") AS us,
         max(epoch_us("timestamp")) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM messages WHERE topic IN ('term-events', 'term-events-mobile')),
l AS (SELECT topic, partition, greatest(coalesce(newest - us, 0), 0) AS late FROM r)
SELECT topic, partition, count(*) AS n_records, count(*) FILTER (WHERE late > 0) AS n_late,
       count(*) FILTER (WHERE late > 60000000) AS n_late_over_60s, max(late) / 1e6 AS max_lateness_seconds
FROM l GROUP BY topic, partition
"""

VISITOR_RETENTION_SQL = r"""
WITH t AS (
  SELECT epoch_us(received_at) // 3600000000 AS hour,
         unnest(CASE WHEN t = '' THEN [''] ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]+') END) AS token
  FROM (SELECT received_at, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM word_lines)),
c AS (SELECT token, min(hour) AS cohort FROM t GROUP BY token),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT make_timestamp(cohort * 3600000000) AS cohort_hour, CAST(hour - cohort AS INTEGER) AS hours_since,
       count(DISTINCT token) AS n_active, any_value(cohort_size) AS cohort_size,
       count(DISTINCT token) / any_value(cohort_size) AS retention
FROM t JOIN c USING (token) JOIN s USING (cohort)
GROUP BY cohort, hour
"""
