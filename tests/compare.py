"""Helpers to compare a Spark DataFrame with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["pat", "dem", "vis", "lab", "art", "tb", "vis_tb", "transfers", "line_list", "hospital",
          "lab_tallies", "study"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 5):
    """``(missing_from_spark, extra_in_spark)`` samples and counts; empty when equal."""
    cols = spark_df.columns
    got = normalise(tuple(r[c] for c in cols) for r in spark_df.collect())
    quoted = ", ".join(f'"{c}"' for c in cols)
    res = con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()
    want = normalise(res)
    missing = want - got
    extra = got - want
    return (sum(missing.values()), list(missing.elements())[:limit], sum(extra.values()), list(extra.elements())[:limit])
