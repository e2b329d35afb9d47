"""Operators against brute-force versions on generated inputs, including one hot key."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carecascade.operators.sequence import previous_value, top_per_key
from carecascade.operators.temporal import active_items, band_join, latest_in_band
from carecascade.operators.trends import quadratic_trend

BASE = dt.date(2020, 1, 1)


def _days(n):
    return BASE + dt.timedelta(days=n)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 20),
                          st.one_of(st.none(), st.integers(0, 40)), st.one_of(st.none(), st.sampled_from("xyz"))),
                min_size=1, max_size=60, unique=True))
def test_previous_value_matches_sorted_lag(spark, rows):
    data = [(p, _days(d), None if n is None else _days(n), t) for p, d, n, t in rows]
    df = spark.createDataFrame(data, "p string, d date, n date, t string")
    got = {(r.p, r.d, r.n, r.t): r.prev for r in previous_value(df, ["p"], "d", ["n", "t"], "n", "prev").collect()}
    big = dt.date(9999, 1, 1)
    for p in {r[0] for r in data}:
        seq = sorted([r for r in data if r[0] == p], key=lambda r: (r[1], r[2] or big, r[2] is None, r[3] or "~", r[3] is None))
        prev = None
        for i, r in enumerate(seq):
            assert got[r] == (seq[i - 1][2] if i else None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 30)), min_size=1, max_size=20),
       st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 30), st.integers(1, 500)),
                min_size=0, max_size=40),
       st.integers(-10, 0), st.integers(0, 10))
def test_band_and_latest_match_brute_force(spark, anchors, events, lo, hi):
    left = spark.createDataFrame([(p, _days(d)) for p, d in set(anchors)], "p string, d date")
    right = spark.createDataFrame([(p, _days(d), float(v)) for p, d, v in events] or [("z", None, None)],
                                  "p string, e date, v double")
    pairs = {(r.p, r.d, r.e, r.v) for r in band_join(left, right, ["p"], "d", "e", lo, hi).collect()}
    want = set()
    for p, d in set(anchors):
        hits = [(p, _days(d), _days(e), float(v)) for q, e, v in events if q == p and d + lo <= e <= d + hi]
        want |= set(hits) if hits else {(p, _days(d), None, None)}
    assert pairs == want
    latest = {(r.p, r.d): (r.match_date, r.match_v) for r in
              latest_in_band(left, right, ["p"], "d", "e", ["v"], lo, hi).collect()}
    for p, d in set(anchors):
        hits = sorted(((e, v) for q, e, v in events if q == p and d + lo <= e <= d + hi), key=lambda h: (-h[0], h[1]))
        assert latest[(p, _days(d))] == ((_days(hits[0][0]), float(hits[0][1])) if hits else (None, None))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.sampled_from(["TDF", "3TC", "EFV"]),
                          st.integers(0, 30), st.one_of(st.none(), st.integers(0, 30))), min_size=0, max_size=25),
       st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 30)), min_size=1, max_size=15))
@example(intervals=[("hot", "TDF", 0, None), ("hot", "TDF", 1, 0)], visits=[("hot", 0)])
def test_active_items_match_interval_test(spark, intervals, visits):
    iv = spark.createDataFrame([(p, i, _days(s), None if e is None else _days(e)) for p, i, s, e in intervals]
                               or [("z", "x", None, None)], "p string, item string, s date, e date")
    vs = spark.createDataFrame([(p, _days(d)) for p, d in visits], "p string, d date")
    got = {(r.p, r.d, r.item) for r in active_items(vs, iv, ["p"], "d", "item", "s", "e").collect()}
    want = {(p, _days(d), i) for p, d in visits for q, i, s, e in intervals
            if q == p and s <= d and (e is None or e > d)}
    assert got == want


def test_top_per_key_takes_latest_with_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", _days(3), 2), ("a", _days(1), 3), ("b", None, 4)],
                               "k string, d date, v int")
    got = {r.k: r.v for r in top_per_key(df, ["k"], [F.col("d")]).collect()}
    assert got == {"a": 2, "b": 4}


def test_quadratic_trend_matches_least_squares(spark):
    import numpy as np
    rng = random.Random(7)
    rows = [(g, x, float(rng.randint(0, 50))) for g in ["g1", None] for x in range(8080, 8092)]
    rows.append(("short", 8080, 1.0))
    df = spark.createDataFrame(rows, "g string, x int, y double")
    got = {(r.g, r.x): r.fitted for r in quadratic_trend(df, ["g"], "x", "y").collect()}
    for g in ["g1", None]:
        xs = np.array([x for h, x, _ in rows if h == g], float)
        ys = np.array([y for h, _, y in rows if h == g], float)
        fit = np.polyval(np.polyfit(xs - xs.mean(), ys, 2), xs - xs.mean())
        assert np.allclose([got[(g, int(x))] for x in xs], fit)
    assert got[("short", 8080)] is None
