"""Purchase recommendations on made-up orders with two planted tastes."""

import random

import numpy as np

from kestrel.plans.recommendations import purchase_recommend

FAR = 10**12  # ids beyond 32 bits


def _folder(spark, path, orders, lines):
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long").write.parquet(f"{path}/orders.parquet")
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long").write.parquet(f"{path}/lineitem.parquet")
    return str(path)


def _loss(x, y, n, reg=0.1):
    error = ((1 + n) * ((n > 0) - x @ y.T) ** 2).sum()
    return error + reg * ((n > 0).sum(1) @ (x**2).sum(1) + (n > 0).sum(0) @ (y**2).sum(1))


def _alternate(n, rank=8, reg=0.1, turns=10):
    """The same model fitted with dense matrices."""
    x, y = (np.random.default_rng(k).normal(size=(size, rank)) / rank for k, size in enumerate(n.shape))
    for _ in range(turns):
        for own, other, counts in ((x, y, n), (y, x, n.T)):
            for i, c in enumerate(counts):
                own[i] = np.linalg.solve((other.T * (1 + c)) @ other + reg * (c > 0).sum() * np.eye(rank), other.T @ ((1 + c) * (c > 0)))
    return _loss(x, y, n)


def test_offers_the_best_parts_never_bought(spark, tmp_path):
    rng = random.Random(2)
    orders = [(o, FAR + o % 40) for o in range(400)] + [(900, None), (901, FAR + 99)]
    lines = [(o, FAR * 2 + 2 * rng.randrange(15) + o % 2) for o, _ in orders[:400] for _ in range(3)]
    lines += lines[:50] + [(900, 1), (5000, 2), (3, None)] + [(901, p) for p in {p for _, p in lines}]  # one buyer has every part
    rows = purchase_recommend(spark, _folder(spark, tmp_path, orders, lines)).collect()
    customer = dict(orders)
    n = {}
    for o, p in lines:
        if p and customer.get(o):
            n[customer[o], p] = n.get((customer[o], p), 0) + 1
    factors = {side: {r.id: np.array(r.features) for r in rows if r.side == side} for side in ("customer", "part")}
    users, parts = sorted({u for u, _ in n}), sorted({p for _, p in n})
    assert (sorted(factors["customer"]), sorted(factors["part"]), len(rows)) == (users, parts, len(users) + len(parts))
    for r in rows:
        if r.side == "part":
            assert r.parts is None
            continue
        scores = {p: factors["customer"][r.id] @ factors["part"][p] for p in parts if (r.id, p) not in n}
        assert len(set(r.parts)) == len(r.parts) == min(10, len(scores)) and set(r.parts) <= set(scores)
        assert np.allclose([scores[p] for p in r.parts], sorted(scores.values(), reverse=True)[:10], atol=1e-6)
    counts = np.array([[n.get((u, p), 0) for p in parts] for u in users])
    x, y = (np.array([factors[side][i] for i in ids]) for side, ids in (("customer", users), ("part", parts)))
    zero = _loss(0 * x, 0 * y, counts)
    assert zero - _loss(x, y, counts) >= 0.95 * (zero - _alternate(counts))


def test_no_purchases_give_no_rows(spark, tmp_path):
    assert purchase_recommend(spark, _folder(spark, tmp_path, [(1, None)], [(1, 5), (2, None)])).count() == 0
