"""Approximate neighbours: recall against all inner products, exact scores, odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecascade.llm import neighbours, vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def recall(spark, data: list[tuple], k: int = 20) -> float:
    usable = vectors.usable_vectors(spark.createDataFrame(data, SCHEMA))
    got: dict = {}
    for r in neighbours.nearest_neighbours(usable, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    kept = [(i, v) for i, v, _ in data if v and len(v) > 1 and None not in v and np.isfinite(v).all() and any(v)]
    ids, rows = np.array([i for i, _ in kept]), np.array([v for _, v in kept], float)
    shares = []
    assert sorted(got) == [i for i in ids if i % 20 == 0]
    for query, hits in got.items():
        scores = dict(zip(ids.tolist(), rows @ rows[ids == query][0]))
        del scores[query]
        assert hits == sorted(hits, key=lambda h: (-h[1], h[0]))
        assert len(hits) == min(k, len(scores))
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in hits)
        worst = sorted(scores.values())[-len(hits)]
        shares.append(np.mean([score >= worst - 1e-12 for _, score in hits]))
    return float(np.mean(shares))


@pytest.mark.parametrize("clusters", [1, 12])
def test_recall(spark, clusters):
    """Made-up vectors of different lengths, with copies of one vector and unusable rows."""
    draw = np.random.default_rng(clusters)
    rows = draw.normal(0, 1, (clusters, 48))[draw.integers(0, clusters, 3000)] + draw.normal(0, 1, (3000, 48))
    rows[::7] = rows[1]
    data = [(i, [float(np.float32(c)) for c in r], None) for i, r in enumerate(rows)]
    data += [(5000, None, None), (5020, [None] * 48, None), (5040, [float("nan")] * 48, None), (5060, [1.0], None),
             (5080, [0.0] * 48, None)]
    assert recall(spark, data) >= 0.9


def test_few_or_no_vectors(spark):
    assert recall(spark, [(i, [float(i), 1.0], None) for i in range(25)]) == 1
    assert recall(spark, [(0, [1.0, 2.0], None), (1, [3.0, 1.0], None)]) == 1
    none = vectors.usable_vectors(spark.createDataFrame([], SCHEMA))
    assert neighbours.nearest_neighbours(none, F.col("vec_id") == 0).count() == 0
