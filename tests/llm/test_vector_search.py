"""Recall and exact order against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corbel.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, key string"


def brute_force(rows, k):
    valid = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for at, (query, vector) in enumerate(valid):
        if query % 20 == 0:
            others = [(-float(np.einsum("i,i->", vector, v)), i) for j, (i, v) in enumerate(valid) if j != at]
            out[query] = [(i, -s) for s, i in sorted(others)[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_and_scores(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((3000, 24)) * random.uniform(0.5, 1.5, (3000, 1))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors.astype(np.float32))]
    truth = brute_force(rows, 20)
    got = found(vs.nearest(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0))
    assert got.keys() == truth.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits / (20 * len(truth)) >= 0.9
    for q, neighbours in got.items():
        for i, score in neighbours:
            assert abs(score - vectors[q].astype(np.float32).astype(float) @ vectors[i].astype(np.float32).astype(float)) < 1e-9


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], "x") for i in range(0, 60)] + [(i, [0.5, 1.0], "x") for i in range(60, 70)]
    rows += [(100, None, "x"), (120, [0.0, 0.0], "x"), (140, [nan, 1.0], "x"), (160, [inf, 1.0], "x"), (180, [1.0, None], "x"), (None, [9.0, 9.0], "x")]
    rows += [(200, [1.0, 2.0, 3.0], "x")]
    got = found(vs.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5))
    assert got == brute_force(rows[:-1], 5)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.5], "x"), (1, [0.5, 0.5], "x"), (2, [-1.0, 0.5], "x")]
    assert found(vs.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)) == brute_force(rows, 20)
    assert vs.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
