"""Whitening against numpy's eigenvectors, on rows with repeats, flat dimensions and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from carecascade.llm.whitening import OFFSET, SCALE, Spectrum, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, x string"


def whole_numbers(vectors: list[list[float]]) -> np.ndarray:
    return np.floor(SCALE * np.array(vectors)) + OFFSET


@pytest.mark.filterwarnings("error")
def test_rank_one_updates_equal_the_scatter_of_all_rows():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(60, 7)) * [9, 5, 5, 1, 1, 0, 3]
    rows[10:30] = rows[3]
    rows[:, 6] = rows[:, 0] - rows[:, 3]
    parts = [Spectrum.empty(7) for _ in range(3)]
    for row in rows[:9]:
        parts[0].add_rows(row[None])
    parts[1].add_rows(rows[9:14])
    parts[2].add_rows(rows[14:40])
    parts[2].add_rows(rows[40:])
    whole = parts[2]
    whole.add_spectrum(parts[0])
    whole.add_spectrum(parts[1])
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-9)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(7), atol=1e-12)
    assert whole.count == 60 and np.allclose(whole.mean, rows.mean(0))


def test_whitened_rows_equal_projections_on_exact_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(50, 4)) * [0.4, 0.2, 0.1, 0.05]).tolist()
    vectors += vectors[:5]
    odd = [(90, None, ""), (91, [0.1, None, 0.1, 0.1], ""), (92, [0.1, float("nan"), 0.1, 0.1], ""),
           (93, [float("inf"), 0.0, 0.0, 0.0], ""), (94, [0.5], ""), (95, [1e300, 0.0, 0.0, 0.0], "")]
    df = spark.createDataFrame([(i, v, "extra") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(5)
    got = {r.vec_id: r for r in whiten(df, 3).collect()}
    x = whole_numbers(vectors)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :3]
    assert sorted(got) == list(range(55))
    found = np.array([got[i].whitened for i in range(55)])
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
    deviations = ((55 * x - x.sum(0)) ** 2).sum(1)
    assert all(int(got[i].deviation) == int(deviations[i]) and got[i].n == 55 for i in got)
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors,variances", [([[0.5, 0.25]], 0), ([[0.5, 0.25]] * 3, 0), ([[0.0, 1.0], [0.5, 1.0]], 1)])
def test_components_without_variance_are_null(spark, vectors, variances):
    rows = whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert len(rows) == len(vectors)
    assert all([c is not None for c in r.whitened] == [i < variances for i in range(2)] for r in rows)


def test_empty_tables_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_has_a_row_for_each_component(spark, tmp_path):
    rows = [(i, [i / 7, (i * i % 5) / 9, 0.3 * (i % 2)], "") for i in range(12)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(12) for c in (1, 2, 3)]
    assert abs(sum(r.explained for r in got if r.vec_id == 0) - 1) < 1e-9
    assert all(abs(sum(r.whitened ** 2 for r in got if r.component == c) / 12 - 1) < 1e-9 for c in (1, 2, 3))
