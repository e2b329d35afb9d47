"""The columns that the queries derive from their operators, worked out row by row on small made-up tables."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
import xxhash

from carecascade.llm import licences, lines, mixing, neighbours, simhash, topk

LONG = " ".join(f"word{i * i % 97}" for i in range(60))
TEXTS = [None, "", "One two", f"{LONG} end", f"{LONG.upper()} end", "Released under the MIT License\nby nobody", " \t ", f"x {LONG}\n{LONG}"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "ab"[i % 2] if i else None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{out}/documents.parquet")
    vectors = np.random.default_rng(3).normal(size=(60, 6)).tolist()
    vectors[7], vectors[40] = None, vectors[20]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{out}/embeddings.parquet")
    return out


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_components(spark, folder):
    prints = [fingerprint(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        component = [min(c for c, q in zip(component, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}
    assert component[1] == component[6] == 0 and component[4] == 3


@pytest.mark.parametrize("query,quantised", [(topk.quantised_neighbours, True), (neighbours.embedding_neighbours, False)])
def test_nearest_vectors(spark, folder, query, quantised):
    vectors = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
    vectors = {i: np.floor(64 * v) if quantised else v for i, v in vectors.items()}
    want = {}
    for q in (0, 20, 40):
        best = sorted(((-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q))[:20]
        want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in query(spark, folder).collect()}
    assert got.keys() == want.keys()
    if quantised:
        assert got == want
    else:  # approximate, but every score is exact
        assert len({(k[0], v[0]) for k, v in got.items()} & {(k[0], v[0]) for k, v in want.items()}) >= 0.9 * len(want)
        assert all(math.isclose(score, float(vectors[q] @ vectors[i])) for (q, _), (i, score) in got.items())


def test_licences_lines_and_mixture(spark, folder):
    assert [(r.doc_id, r.licence) for r in licences.licensed_documents(spark, folder).collect()] == [(5, "MIT")]
    shorter = {r.doc_id: r.text for r in lines.deduplicated_documents(spark, folder).collect()}
    assert len(shorter) == len(TEXTS) and shorter[5] == TEXTS[5] and shorter[0] is None
    mixed = {r.doc_id: r for r in mixing.mixed_documents(spark, folder).collect()}
    assert {i: r.size for i, r in mixed.items()} == {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    assert all(0 <= r.taken <= 3 * r.size for r in mixed.values())
