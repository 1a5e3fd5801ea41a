"""ALS factors and predictions from text lines made up from planted tastes."""

import math
import random

import pytest

from kestrel.plans import model_selection as jobs


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A folder with ``rating_lines``, and its ratings as ``(user, item, rating, ts)``."""
    rng = random.Random(5)
    rows = []
    for user in range(60):
        for item in range(40):
            if rng.random() < 0.6:
                liked = user % 2 == item % 2
                rows.append((user, item, 5 if liked else 1, 1_400_000_000 + rng.randrange(10**6)))
    lines = ["::".join(map(str, r)) for r in rows] + ["user::item::rating::ts", "3::4::NA::1400000000", ""]
    folder = str(tmp_path_factory.mktemp("planted"))
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{folder}/rating_lines.parquet")
    return folder, rows


def _split(rows):
    test = [r for r in rows if r[3] % 10 >= 8]
    known = [r for r in rows if r[3] % 10 < 8]
    mean = sum(r[2] for r in known) / len(known)
    return known, test, mean, math.sqrt(sum((r[2] - mean) ** 2 for r in test) / len(test))


def test_factors_and_predictions(spark, planted):
    folder, rows = planted
    train = [r for r in rows if r[3] % 10 < 6]
    assert jobs.als_fit(spark, folder).count() == len({r[0] for r in train}) + len({r[1] for r in train})
    _, test, _, baseline = _split(rows)
    got = jobs.als_predict(spark, folder).collect()
    assert sorted((r.user_id, r.item_id, r.rating) for r in got) == sorted((u, i, float(x)) for u, i, x, _ in test)
    assert math.sqrt(sum((r.rating - r.prediction) ** 2 for r in got) / len(got)) < baseline / 2


def test_recommends_unrated_items_of_the_liked_kind(spark, planted):
    folder, rows = planted
    rated = {}
    for user, item, _, _ in rows:
        rated.setdefault(user, set()).add(item)
    got = {}
    for r in jobs.als_recommend(spark, folder).collect():
        got.setdefault(r.user_id, []).append((r.rank, r["item_id"], r.score))
    items = {r[1] for r in rows}
    assert set(got) == set(rated)
    for user, picks in got.items():
        picks.sort()
        assert [p[0] for p in picks] == list(range(1, min(10, len(items - rated[user])) + 1))
        assert not rated[user] & {p[1] for p in picks}
        liked = {i for i in items - rated[user] if i % 2 == user % 2}
        top = {p[1] for p in picks[: len(liked)]}
        assert top <= liked and [p[2] for p in picks] == sorted((p[2] for p in picks), reverse=True)


def test_users_do_not_meet_items_in_a_cross_join(spark, planted):
    plan = jobs.als_recommend(spark, planted[0])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
