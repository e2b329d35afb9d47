"""Source mixing: apportionment and targets against brute force, and what is drawn."""

from __future__ import annotations

import heapq
import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from carecascade.llm import mixing

SCHEMA = "doc_id long, text string, source string, n_chars long"


def highest_quotients(weights: list[float], seats: int) -> list[int]:
    """Seat by seat: the next goes to the highest weight / (2 x seats held + 1), ties to the first."""
    held = [0] * len(weights)
    queue = [(-w, i) for i, w in enumerate(weights) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats if queue else 0):
        _, i = heapq.heappop(queue)
        held[i] += 1
        heapq.heappush(queue, (-weights[i] / (2 * held[i] + 1), i))
    return held


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.lists(st.integers(0, 1000), min_size=1, max_size=12), min_size=1, max_size=4), st.integers(0, 200))
def test_apportionment_equals_seat_by_seat(spark, groups, seats):
    rows = [(g, i, float(w), seats) for g, weights in enumerate(groups) for i, w in enumerate(weights)]
    cells = spark.createDataFrame(rows, "g int, i int, w double, m long")
    got = {(r.g, r.i): r.quota for r in mixing.apportion(cells, ["g"], ["i"], "w", "m", "quota").collect()}
    for g, weights in enumerate(groups):
        assert [got[g, i] for i in range(len(weights))] == highest_quotients([float(w) for w in weights], seats)


def brute_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def documents(spark, uneven: bool):
    sizes = {"a": 40, "b": 5 if uneven else 40, "ä": 300 if uneven else 40, None: 60, "empty": 0}
    rows, i = [], 0
    for source, n in sizes.items():
        for k in range(n):
            i += 1
            rows.append((i, " \n".join(f"w{i}.{j}" for j in range(k % 37)) + " " * (k % 2), source, 0))
        rows += [(i + 1, None, source, 0), (i + 2, "", source, 0), (i + 3, " \t", source, 0)]
        i += 3
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("uneven", [False, True])
def test_sources_come_near_their_targets(spark, uneven):
    docs = documents(spark, uneven)
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    sizes: dict = {}
    for r in rows:
        assert r["size"] == len((r.text or "").split())
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = brute_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in own) - want[source]) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_drawn_texts_are_runs_of_the_documents(spark):
    docs = documents(spark, True)
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken: dict = {}
    for r in mixing.drawn_documents(docs).collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert taken == {r.doc_id: r.taken for r in mixing.mix(docs).collect() if r.taken}


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
