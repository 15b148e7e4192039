"""Graph search against brute force, on vectors made up for these tests."""

import numpy as np

from innkeep.llm import neighbours
from innkeep.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    monkeypatch.setattr(neighbours, "QUERIES", 40)
    rng = np.random.default_rng(9)
    x = (rng.normal(size=(2000, 16)) + rng.normal(size=(20, 16))[rng.integers(0, 20, 2000)] * 2).astype(np.float32)
    x[500:1100] = x[500]  # one vector with very many copies
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    hits = 0
    for q in range(0, 2000, 20):
        away = np.sqrt(((x.astype(np.float64) - x[q].astype(np.float64)) ** 2).sum(1))
        want = sorted((d, i) for i, d in enumerate(away.tolist()) if i != q)[:10]
        assert got[q] == sorted(got[q]) and all(abs(away[i] - s) < 1e-12 for s, i in got[q])
        hits += len({i for _, i in want} & {i for _, i in got[q]})
    assert hits >= 0.95 * 1000


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, []), (8, [1.0, 0.0]), (9, [1.0]), (8, [1.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = [tuple(r) for r in nearest_neighbours(table, table).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 8, 0.0), (0, 2, 1, 2**0.5), (1, 1, 0, 2**0.5), (1, 2, 8, 2**0.5), (8, 1, 0, 0.0), (8, 2, 1, 2**0.5)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
