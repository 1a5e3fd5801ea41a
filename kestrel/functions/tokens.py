"""Tokenisers with JVM ``String.split`` / ``String.trim`` semantics.

Spark's ``split`` keeps trailing empty tokens and its ``trim`` removes only
spaces, so the line-splitting rules of classic JVM stream jobs need a small
recipe:

* ``split_on(value, d)``: ``value.split(d)`` for a one-character delimiter:
  trailing empty tokens are dropped, a value made only of delimiters gives no
  token, the empty value gives one empty token, leading and inner empty
  tokens are kept.
* ``split_whitespace(value)``: ``value.trim().split("\\s+")``: characters up
  to U+0020 are stripped from both ends, then the value is split at runs of
  space, tab, newline, vertical tab, form feed and carriage return; an empty
  or blank value gives one empty token.

Both return ``array<string>`` columns and stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's \s matches without the Unicode flag.
JAVA_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Characters removed by Java's String.trim: every code point up to U+0020.
JAVA_TRIM_EDGES = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def _no_tokens() -> Column:
    return F.array().cast("array<string>")


def split_on(value: Column, delimiter: str) -> Column:
    """Split at every occurrence of ``delimiter`` like JVM ``String.split``."""
    quoted = re.escape(delimiter)
    stripped = F.regexp_replace(value, f"(?:{quoted})+\\z", "")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", _no_tokens())
        .otherwise(F.split(stripped, quoted, -1))
    )


def split_whitespace(value: Column) -> Column:
    """Trim control characters and spaces, then split at whitespace runs."""
    trimmed = F.regexp_replace(value, JAVA_TRIM_EDGES, "")
    return F.when(trimmed == "", F.array(F.lit(""))).otherwise(
        F.split(trimmed, JAVA_WHITESPACE_RUN, -1)
    )
