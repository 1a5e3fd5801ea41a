"""Line-wise quality: exact marginals, held-out accuracy on made-up texts, and odd rows."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import quality
from kestrel.session import share_package


def test_line_probabilities_match_a_sum_over_all_labelings():
    texts = pa.array(["one line. only", "a b\nCC DD!\n\n12 13\nx", None, "\n \n", "last one\nhere"])
    lines = quality.lines_of(texts)
    assert lines.text.tolist() == [0, 1, 1, 1, 1, 4, 4] and lines.number.tolist() == [0, 0, 1, 3, 4, 0, 1]
    chance = np.random.default_rng(1)
    n = lines.features.shape[1]
    edges = np.sort(chance.random((n, quality.BINS - 1)), axis=1)
    model = quality.QualityModel(edges, chance.normal(size=3 * n * (quality.BINS + 1)), chance.normal(size=(2, 2)), 0.5)
    odds = model.weights[quality._bins(lines, edges)].sum(axis=1)
    got = quality.line_probabilities(lines, model)
    for text in (0, 1, 4):
        at = np.flatnonzero(lines.text == text)
        weight = {
            labels: np.exp(sum(odds[i] for i, y in zip(at, labels) if y) + sum(model.transitions[a, b] for a, b in itertools.pairwise(labels)))
            for labels in itertools.product((0, 1), repeat=len(at))
        }
        for k, i in enumerate(at):
            assert got[i] == pytest.approx(sum(w for labels, w in weight.items() if labels[k]) / sum(weight.values()))


def made_up(n):
    """Prose, and the same with shouted, repeated or symbol-ridden lines."""
    chance = random.Random(n)
    for i in range(n):
        lines = [" ".join(chance.choices(["the", "river", "of", "stones", "was", "long,", "and", "quiet."], k=chance.randint(4, 20))) for _ in range(chance.randint(1, 6))]
        good = i % 4 > 0
        if not good:
            spoil = [str.upper, lambda s: s.replace(" ", " ### "), lambda s: (s.split()[0] + " ") * 30][i // 4 % 3]
            lines = [*lines[:1], *(spoil(line) * 2 for line in lines)]
        yield i, "\n".join(lines), int(good)


def test_held_out_documents_are_told_apart(spark):
    share_package(spark)
    rows = spark.createDataFrame(list(made_up(600)), "doc_id long, text string, quality int")
    docs = rows.select("doc_id", "text").withColumn("lines", rows.doc_id)
    model = quality.fit(docs, rows.where("doc_id < 300").select("doc_id", "quality"))
    scored = {r.doc_id: r for r in quality.scores(docs, model).collect()}
    right = [(scored[i].quality >= quality.THRESHOLD) == bool(good) for i, _, good in made_up(600) if i >= 300]
    assert np.mean(right) > 0.97
    assert all(len(scored[i].lines) == text.count("\n") + 1 for i, text, _ in made_up(600))


def test_odd_rows_and_one_sided_labels(spark):
    share_package(spark)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (3, "a b"), (None, "c"), (4, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 1), (3, 1), (None, 0), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality.scores(docs, quality.fit(docs, known)).collect()
        assert len(rows) == 6 and all(0 <= r.quality <= 1 for r in rows)
    assert {r.doc_id: r.lines for r in rows if r.doc_id in (1, 2)} == {1: [None], 2: [None]}
    assert quality.scores(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0


def test_the_sample_is_bounded_by_lines(spark):
    share_package(spark)
    rows = spark.createDataFrame(list(made_up(100)), "doc_id long, text string, quality int")
    model = quality.fit(rows, rows, max_lines=3)
    assert np.isfinite(model.weights).all()
