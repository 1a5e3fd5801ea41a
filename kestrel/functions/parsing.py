"""Strict text-to-value parsing as column expressions.

Spark's casts are lenient (they trim spaces and accept ``2016-5-3``), so each
parser first checks the exact text shape with a regular expression and only
then casts, with ``try_cast`` turning an out-of-range value into NULL.  A NULL
result therefore always means "not a valid value", never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, not $: Java's $ also matches before a final line
# terminator, which would let "100\r" pass as an integer.
# Base-10 integer: optional minus sign, then digits; nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal number: optional minus sign, digits with at most one '.'.
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# ISO calendar day, zero-padded.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def drop_one_trailing_cr(text: Column) -> Column:
    """Remove a single trailing carriage return (CRLF files read by line)."""
    return F.when(
        text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)
    ).otherwise(text)


def parse_int32(text: Column) -> Column:
    """A base-10 integer within 32-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """A base-10 integer within 64-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number (no exponent, no spaces) as double, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` string naming a real calendar day, else NULL."""
    day = text.try_cast("date")
    return F.when(
        text.rlike(ISO_DATE_TEXT) & (day.cast("string") == text), day
    )
