"""SimHash groups against all pairs compared by brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from carecascade.llm import graph, simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(prints):
        waiting = [] if start in found else [start]
        while waiting:
            i = waiting.pop()
            if i not in found:
                found[i] = start
                waiting += [j for j in prints if j not in found and (prints[i] ^ prints[j]).bit_count() <= 4]
    return found


def made_up_texts() -> list[str | None]:
    """Random texts with exact and near copies, short, empty and very long ones, made up for the test."""
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)] + ["É", "ÀB", "x y", "Z"]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "a b", "A  B", "long text " * 30_000]
    for _ in range(40):
        base = list(draw.choice(words, int(draw.integers(5, 400))))
        texts.append(" ".join(base))
        for _ in range(int(draw.integers(0, 5))):
            base[int(draw.integers(len(base)))] = "changed"
            texts.append("\n".join(base))
    return texts + texts[8:20]


def test_groups_equal_brute_force(spark):
    rows = [(i * 3, t, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    want = brute_components(prints)
    assert {i: r.component_id for i, r in got.items()} == want
    kept = {r.doc_id for r in simhash.without_near_duplicates(docs).collect()}
    assert kept == set(want.values())


@pytest.mark.parametrize("flips", [1, 3])
def test_dense_and_scattered_fingerprints(spark, flips):
    """Thousands of fingerprints around a few centres, and scattered ones with planted neighbours."""
    draw = np.random.default_rng(flips)
    centres = draw.integers(0, 1 << 64, 3, np.uint64)
    bits = lambda n, k: np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (n, k)).astype(np.uint64), axis=1)
    scattered = draw.integers(0, 1 << 64, 1500, np.uint64)
    values = np.unique(np.concatenate([centres[draw.integers(0, 3, 1500)] ^ bits(1500, flips), scattered,
                                       scattered[:300] ^ bits(300, 4)]))
    rows = [(i, int(v)) for i, v in enumerate(values.view(np.int64))]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), 4)
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    want = brute_components({i: int(v) for i, v in enumerate(values)})
    assert {i: got.get(i, i) for i in want} == want


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(900, 901), (901, 901), (None, 3)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_rows_without_text_or_id(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "lone words here today"), (None, "same"), (5, "same")], schema)
    assert sorted(r.component_id or 0 for r in simhash.near_duplicates(rows).collect()) == [0, 5, 5]


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: repeated rows, an id with two texts of different groups, copies without an id."""
    a, b, c = ("alpha beta gamma delta " * 9, "one two three four five " * 9, "red green blue white black " * 9)
    rows = [(1, a), (1, a), (2, b), (5, b), (5, c), (None, a), (None, "no id at all here"), (None, "no id at all here"), (7, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (5, c), (None, "no id at all here"), (7, None)], key=str)
