"""Runs of periodic words against a search of every start and period."""

import random

import numpy as np
import pytest

from kestrel.llm.periodic_runs import collapse_runs, find_runs
from kestrel.session import share_package


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)  # the smallest period comes first
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def brute_collapsed(words):
    dropped = {i for start, length, period in brute_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    chance = random.Random(4)
    made = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x A a A a A a A a y", "é é é é é é ü", " b  b\x0bb b\tb b b "]
    for _ in range(300):
        made.append(" ".join(chance.choices("abc"[: chance.randint(1, 3)], k=chance.randint(1, 60))))
    for _ in range(60):  # planted runs, cut anywhere, between words that occur once
        parts = []
        for _ in range(chance.randint(1, 4)):
            block = chance.choices("abcdefgh", k=chance.randint(1, 12))
            parts += [f"w{chance.random()}", *(block * 9)[: chance.randint(4, 9 * len(block))]]
        made.append("  ".join(parts))
    return made


def test_runs_and_collapsed_texts_match_brute_force(spark):
    share_package(spark)
    made = texts()
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").selectExpr("*", "'kept' as runs")
    for max_bytes in (4 << 20, 100):
        got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(rows, max_bytes).collect()}
        assert len(got) == len(made)
        for i, text in enumerate(made):
            words = (text or "").split()
            assert got[i] == (brute_runs(words), brute_collapsed(words)), text


def test_an_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a a a a a a a"), (None, "a a a a a a a")], "doc_id string, text string")
    assert collapse_runs(rows.limit(0)).count() == 0
    assert [(r.doc_id, r.collapsed) for r in collapse_runs(rows).collect()] == [(None, "a"), (None, "a")]


@pytest.mark.parametrize("period", [1, 7, 5000])
def test_a_very_long_run(period):
    words = np.arange(200_003) % period
    start, length, found = find_runs(words, np.array([0, len(words)]))
    assert (start.tolist(), length.tolist(), found.tolist()) == ([0], [200_003], [period])
