"""Column expressions shared by the loaders, the token jobs and the rankers."""

from kestrel.functions.parsing import (
    drop_one_trailing_cr,
    parse_decimal,
    parse_int32,
    parse_int64,
    parse_iso_date,
)
from kestrel.functions.tokens import split_on, split_whitespace

__all__ = [
    "drop_one_trailing_cr",
    "parse_decimal",
    "parse_int32",
    "parse_int64",
    "parse_iso_date",
    "split_on",
    "split_whitespace",
]
