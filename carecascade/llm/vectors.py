"""Shared parts of the vector searches: usable rows, groups of rows and queries, and ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows and queries that meet in one task at a time.
ROWS_AT_ONCE = 8192
QUERIES_AT_ONCE = 4096
# Distances that a task holds at a time.
PAIRS_AT_ONCE = 500_000


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of rows whose vector has only finite components, and the commonest length."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = df.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).filter(finite).select("vec_id", x.alias("vector"))
    length = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.filter(F.size("vector") == (length.n if length else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors of a column as the rows of a matrix."""
    return np.stack(vectors.to_list()) if len(vectors) else np.empty((0, 0))


def squared_length(vector: str) -> Column:
    """Squared Euclidean length of an array column."""
    return F.aggregate(vector, F.lit(0.0), lambda total, c: total + c * c)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one component more, which gives all the length ``longest``.

    Among rows of one length the largest inner product with a query (lifted by
    a zero) is the smallest distance to it.
    """
    rest = np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def blocks(rows: int, others: int) -> Iterator[slice]:
    """Cuts rows so that a block's distances to all ``others`` stay bounded."""
    size = max(1, PAIRS_AT_ONCE // max(1, others))
    return (slice(start, start + size) for start in range(0, rows, size))


def search_groups(queries: DataFrame, rows: DataFrame, group_rows: dict[int, int],
                  search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``search`` for every group's queries and rows, in parts of bounded size.

    Both tables have a column ``group``; ``group_rows`` has the number of rows
    of each, so it must have few groups.  Large groups are dealt into parts that
    every query of the group meets, and a group's queries, if many, into chunks
    that its rows meet.  Rows of groups that no query asks for stay where they are.
    """
    asking = {r["group"]: r["count"] for r in queries.groupBy("group").count().collect()}
    sizes = [(g, -(-group_rows[g] // ROWS_AT_ONCE), -(-n // QUERIES_AT_ONCE)) for g, n in asking.items()]
    # One row per group: small whatever the number of vectors.
    cuts = F.broadcast(queries.sparkSession.createDataFrame(sizes, "group int, parts int, chunks int"))
    asked = (queries.join(cuts, "group").withColumn("chunk", F.pmod(F.xxhash64("query_id"), "chunks").cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts", "chunks"))
    dealt = (rows.join(cuts, "group").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("parts", "chunks"))
    # Queries are rows themselves, so the rows' columns are renamed to themselves to tell both sides apart.
    dealt = dealt.select(*(F.col(c).alias(c) for c in dealt.columns))
    keys = ["group", "part", "chunk"]

    def meet(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(asking, found)

    return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(meet, schema)


def best_hits(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    query_ids, vec_ids, scores = query_ids[order], vec_ids[order], scores[order]
    starts = np.r_[True, query_ids[1:] != query_ids[:-1]] if len(order) else np.empty(0, bool)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    kept = place < k
    return pd.DataFrame({"query_id": query_ids[kept], "vec_id": vec_ids[kept], "score": scores[kept]})


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best ``hits``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def kth_scores(hits: DataFrame, k: int) -> DataFrame:
    """(query_id, floor): the score that a query's k hits so far reach; queries with fewer have no row."""
    return (ranked(hits, k).groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") == k).select(F.col("query_id").alias("_query_id"), "floor"))
