"""Collaborative filtering: fixture values, edge cases, laws and plan shape."""

import math

import pytest
from kestrel.operators.ratings import latest_ratings

FIXTURE = [
    (1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 1.0), (3, 30, 5.0),
    (3, 40, 4.0), (4, 10, 5.0), (4, 20, 3.0), (4, 40, 1.0), (5, 50, 4.0),
]
ITEM_COS = {(10, 20): 0.847174, (10, 30): 0.182860, (10, 40): 0.149270, (20, 30): 0.213007, (20, 40): 0.389490, (30, 40): 0.900755}
USER_COS = {(1, 2): 0.766965, (1, 3): 0.079388, (1, 4): 0.985611, (2, 3): 0.345033, (2, 4): 0.755929, (3, 4): 0.182574}
ITEM_CF = {
    10: {1: [(40, 1.914823), (30, 1.553322)], 2: [(20, 3.814709), (40, 2.398591)], 3: [(10, 2.358556)], 4: [(30, 2.454077)]},
    1: {2: [(20, 3.388695), (40, 1.801509)], 3: [(10, 0.847174)], 4: [(30, 0.900755)]},
}
USER_CF = {
    10: {1: [(30, 1.930872), (40, 1.303164)], 2: [(20, 4.913715), (40, 2.136060)], 3: [(10, 2.689944)], 4: [(30, 2.424729)]},
    1: {1: [(40, 0.985611)], 2: [(20, 2.300895)], 3: [(10, 1.380131)]},
}


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(FIXTURE, "user_id long, item_id long, rating double")


def _pairs(df, a):
    return {(r[a], r.neighbor_id): r.cos for r in df.collect()}


def _recs(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r.user_id, []).append((r.item_id, round(r.score, 6)))
    return out


def test_latest_rating_wins_and_nulls_drop(spark):
    raw = spark.createDataFrame(
        [
            (1, 1, 2.0, 10), (1, 1, 4.0, 20), (1, 1, 5.0, None),   # re-rated: ts 20 wins
            (1, 2, 1.0, 5), (1, 2, 3.0, 5),                       # equal ts: greatest rating
            (1, 3, None, 99), (1, 3, 2.0, None),                  # NULL rating ignored
            (1, 4, None, 1),                                      # only NULL: no row
            (2, 1, 3.0, 7), (2, 1, 3.0, 7),                       # exact copies
        ],
        "user_id long, item_id long, rating double, ts long",
    )
    got = sorted(tuple(r) for r in latest_ratings(raw).collect())
    assert got == [(1, 1, 4.0, 20), (1, 2, 3.0, 5), (1, 3, 2.0, None), (2, 1, 3.0, 7)]
