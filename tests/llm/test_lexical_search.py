"""Ranked search against scores of every document, computed from their definition."""

import math
import random
import re
from collections import Counter

import pytest

from kestrel.llm import lexical_search
from kestrel.session import share_package

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(n_words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1))


def made_up():
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(chance.choices(vocabulary, weights, k=chance.randint(1, 80)))) for i in range(600)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "... --"), (2003, "É,é W1.w2"), (2004, "w1 " * 30_000), (None, "w1 w299"), (3, "w5 w6")]
    items = [(i, " ".join(chance.choices(vocabulary, k=chance.randint(1, 40)))) for i in range(25)]
    items += [(100, None), (101, "!?"), (102, "é É"), (103, "unheard"), (104, "W0 w0")]
    return docs, items


@pytest.mark.parametrize("k,passes", [(7, 1), (50, 3)])
def test_ranking_matches_brute_force(spark, monkeypatch, k, passes):
    share_package(spark)
    docs, items = made_up()
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", -(-len(items) // passes))
    monkeypatch.setattr(lexical_search, "TABLE_ENTRIES", 30_000)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as words").repartition(3)
    got = lexical_search.ranked_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute_ranking(docs, items, k))


def test_rows_of_one_item_are_one_query_and_empty_tables_give_nothing(spark):
    share_package(spark)
    docs = spark.createDataFrame([(1, "a b c"), (2, "a d"), (3, "e")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b"), ("x", "d b"), (None, "a")], "item_id string, text string")
    assert [(r.item_id, r.doc_id) for r in lexical_search.ranked_documents(docs, items).orderBy("rank").collect()] == [("x", 2), ("x", 1)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_reading_stops_before_the_lists_end():
    import numpy as np

    chance = np.random.default_rng(2)
    n, n_words = 5000, 8
    impact = chance.exponential(1000, (n, n_words)).astype(np.int64) + 1
    doc, word = np.divmod(np.arange(n * n_words), n_words)
    lists = lexical_search.ImpactLists(doc, word, impact.ravel(), n, n_words)
    found, scores = lists.search(np.arange(3), 10, 0)
    true = impact[:, :3].sum(axis=1)
    assert sorted(scores)[-10:] == sorted(true)[-10:] and (scores == true[found]).all()
    assert len(found) < n / 2
