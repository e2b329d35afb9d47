"""Exact top-k against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecascade.llm import topk, vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def made_up_vectors(seed: int, count: int = 1500) -> list[tuple]:
    """Clustered random vectors with ties, copies of one vector and unusable rows, made up for the test."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 1, (8, 12))
    rows = centres[draw.integers(0, 8, count)] * draw.uniform(0.2, 2, (count, 1)) + draw.normal(0, 0.3, (count, 12))
    rows[::5] = rows[0]
    out = [(i, [float(np.float32(c)) for c in r], None) for i, r in enumerate(rows)]
    return out + [(5000, None, None), (5020, [None] * 12, None), (5040, [float("nan")] * 12, None),
                  (5060, [float("inf")] * 12, None), (5080, [1.0], None), (5100, [0.0] * 12, None)]


def brute(ids: np.ndarray, rows: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = rows @ rows[np.flatnonzero(ids == query)[0]]
    return sorted(((int(i), float(s)) for i, s in zip(ids, scores) if i != query), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("seed,at_once", [(1, 8192), (2, 100)])
def test_equals_all_products(spark, monkeypatch, seed, at_once):
    monkeypatch.setattr(vectors, "ROWS_AT_ONCE", at_once)
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", at_once // 4)
    monkeypatch.setattr(topk, "ANNULUS_ROWS", at_once // 10)
    data = made_up_vectors(seed)
    usable = vectors.usable_vectors(spark.createDataFrame(data, SCHEMA))
    whole = usable.select("vec_id", F.transform("vector", lambda x: F.floor(64 * x).cast("double")).alias("vector"))
    got: dict = {}
    for r in topk.exact_top(whole, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    kept = [(i, v) for i, v, _ in data if i < 5000 or i == 5100]
    ids, rows = np.array([i for i, _ in kept]), np.floor(64 * np.array([v for _, v in kept]))
    assert sorted(got) == [i for i in ids if i % 20 == 0]
    for query, hits in got.items():
        assert hits == brute(ids, rows, query, 20)


def test_few_or_no_vectors(spark):
    few = vectors.usable_vectors(spark.createDataFrame([(0, [1.0, 2.0], None), (1, [3.0, 1.0], None)], SCHEMA))
    assert [tuple(r) for r in topk.exact_top(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 5.0)]
    assert topk.exact_top(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_queries_reach_only_annuli_within_their_radius(spark, monkeypatch):
    """Made-up tight clusters: a query meets its own cluster, not the other rows, which stay unshuffled."""
    monkeypatch.setattr(topk, "ANNULUS_ROWS", 50)
    draw = np.random.default_rng(5)
    centres = np.linalg.qr(draw.normal(size=(16, 16)))[0] * 100
    rows = centres[np.arange(3200) % 16] + draw.normal(0, 0.1, (3200, 16))
    met = spark.sparkContext.accumulator(0)
    searched = topk.annulus_search

    def counting(asked, found, *rest):
        met.add(len(asked) * len(found))
        return searched(asked, found, *rest)

    monkeypatch.setattr(topk, "annulus_search", counting)
    data = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<double>")
    got = topk.exact_top(data, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == 160 * 20 and all(r.vec_id % 16 == r.query_id % 16 for r in got)
    assert 0 < met.value < 0.25 * 160 * 3200
