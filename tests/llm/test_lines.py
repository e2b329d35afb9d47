"""Repeated line runs against a search of all runs by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from carecascade.llm import lines

SCHEMA = "doc_id long, text string, deleted_lines string, n_chars long"


def brute_deletions(texts: dict[int, str | None], min_words: int) -> dict[int, list[int]]:
    """Every run with an earlier copy and enough words, tried one by one."""
    corpus = [(d, i, line) for d, t in sorted(texts.items()) if t is not None for i, line in enumerate(t.split("\n"))]
    gone = set()
    for p in range(len(corpus)):
        for q in range(p):
            n = 0
            while (p + n < len(corpus) and corpus[p + n][2] == corpus[q + n][2]
                   and corpus[p + n][0] == corpus[p][0] and corpus[q + n][0] == corpus[q][0]):
                n += 1
            if sum(len(line.split()) for *_, line in corpus[p:p + n]) >= min_words:
                gone |= {x[:2] for x in corpus[p:p + n]}
    return {d: sorted(i for e, i in gone if e == d) for d in texts}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_deletions_equal_brute_force(spark, seed):
    """Random lines of few kinds, blank ones among them, in made-up documents."""
    draw = np.random.default_rng(seed)
    kinds = ["", "", *(" ".join(f"w{k}" for _ in range(n)) for k, n in enumerate([1, 1, 2, 3, 5, 8, 13]))]
    texts: dict[int, str | None] = {1: None, 2: "", 3: "\n\n", 4: "w0\n" * 40}
    for d in range(5, 40):
        chosen = [kinds[i] for i in draw.integers(0, len(kinds), draw.integers(1, 25))]
        chosen[draw.integers(len(chosen))] = f"only here {d}"
        texts[d] = "\n".join(chosen)
    texts |= {90 + d: texts[d] for d in range(5, 12)}
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in texts.items()], SCHEMA)
    want = brute_deletions(texts, 12)
    assert any(want.values())
    rows = lines.without_repeated_runs(docs, 12).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.deleted_lines == want[r.doc_id], r
        left = None if texts[r.doc_id] is None else "\n".join(
            line for i, line in enumerate(texts[r.doc_id].split("\n")) if i not in want[r.doc_id])
        assert r.text == left


def test_repeated_rows_null_ids_and_no_rows(spark):
    long = " ".join(["word"] * 60)
    rows = [(None, long, "", 0), (7, long, "", 0), (7, long, "", 0), (8, "short", "", 0), (9, "short", "", 0)]
    got = lines.without_repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, long), (7, ""), (7, ""), (8, "short"), (9, "short")]
    assert lines.without_repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0
