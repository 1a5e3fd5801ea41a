"""Tokenisers follow JVM String.split / String.trim semantics."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.tokens import split_on, split_whitespace
from kestrel.operators.tokens import drop_blocked, explode_tokens, tab_tokens, token_counts


def jvm_split(value: str, delimiter: str) -> list[str]:
    """Brute-force JVM String.split with a literal one-character delimiter."""
    if value == "":
        return [""]
    parts = value.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jvm_trim_split_whitespace(value: str) -> list[str]:
    start, end = 0, len(value)
    while start < end and ord(value[start]) <= 0x20:
        start += 1
    while end > start and ord(value[end - 1]) <= 0x20:
        end -= 1
    trimmed = value[start:end]
    if trimmed == "":
        return [""]
    return re.split(r"[ \t\n\x0b\f\r]+", trimmed)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [list(r[0]) for r in df.select(fn(F.col("value"))).collect()]


def test_fixture_examples(spark):
    assert _apply(spark, ["a  b  ", " a", "  ", ""], lambda c: split_on(c, " ")) == [
        ["a", "", "b"],
        ["", "a"],
        [],
        [""],
    ]
    assert _apply(spark, ["a\t\tb\t"], lambda c: split_on(c, "\t")) == [["a", "", "b"]]
    assert _apply(spark, ["\t a  b ", "", " \x1e\x00 "], split_whitespace) == [["a", "b"], [""], [""]]


ALPHABET = st.sampled_from(["a", "B", " ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1e", "\x00", "é", "é", ".", "!"])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=8).map("".join), min_size=1, max_size=20))
def test_matches_brute_force(spark, values):
    assert _apply(spark, values, lambda c: split_on(c, " ")) == [jvm_split(v, " ") for v in values]
    assert _apply(spark, values, lambda c: split_on(c, "\t")) == [jvm_split(v, "\t") for v in values]
    assert _apply(spark, values, split_whitespace) == [jvm_trim_split_whitespace(v) for v in values]


def test_block_list_is_whole_token_and_exact(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame(
        [("a\t,\ta\tb!",), ("a\t?\t.",), (" .\t.\t\t!",)], "value string"
    )
    blocked = spark.createDataFrame([(",",), ("?",), ("!",), (".",), ("!",), (None,)], "token string")
    for broadcast in (True, False):
        kept = drop_blocked(explode_tokens(lines, tab_tokens), blocked, broadcast=broadcast)
        counts = {r.token: r["count"] for r in token_counts(kept).collect()}
        assert counts == {"a": 3, "b!": 1, " .": 1, "": 1}


def test_empty_tokens_are_kept_unless_dropped(spark):
    lines = spark.createDataFrame([("a\t\tb",), ("",)], "value string")
    kept = sorted(r.token for r in explode_tokens(lines, tab_tokens).collect())
    dropped = sorted(r.token for r in explode_tokens(lines, tab_tokens, drop_empty=True).collect())
    assert kept == ["", "", "a", "b"] and dropped == ["a", "b"]
