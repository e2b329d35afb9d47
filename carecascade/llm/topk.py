"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lifted to one length, so the largest inner product is the smallest
distance.  Each row is keyed by its nearest pivot and its distance to it, and a
pivot's rows are cut into annuli by that distance.  By the triangle inequality a
row at distance d from a pivot is at least |d - d(query, pivot)| from the query.
A query first searches the annulus that it lies in or next to.  The k-th best score
there is a radius, and the query is sent only to annuli that reach into it.
Within an annulus it reads steps of rows from its own distance outwards, and
stops at the first whose bound lies beyond the k-th best score so far.

Pivots grow in number with the square root of the table.

Null vectors, and those with a null or non-finite component or an uncommon
length, take no part.  Queries that share an id are one query, and rows with
the query's id aren't candidates.  Scores are exact while they stay below 2**53.
An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.tables import read_table, stored
from carecascade.llm.vectors import (best_hits, blocks, kth_scores, lifted, matrix, ranked, search_groups,
                                     squared_length, usable_vectors)

FEWEST_PIVOTS, MOST_PIVOTS = 32, 1024
# An annulus has about so many rows, or more where there would be too many annuli to list in every task.
ANNULUS_ROWS = 8192
MOST_ANNULI = 1 << 14
STEP_ROWS = 512
HITS = "query_id long, vec_id long, score double"


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances between lifted vectors and pivots."""
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def unlifted(queries: np.ndarray) -> np.ndarray:
    """Queries beside lifted rows: their further component is zero."""
    return np.column_stack([queries, np.zeros(len(queries))])


def within_radius(bound: np.ndarray, lengths: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Whether a row at least ``bound`` away can score ``floor``; rounding never excludes one that just does."""
    return (bound * (1 - 1e-9)) ** 2 - 1e-6 * lengths <= lengths - 2 * floor


def annulus_search(queries: pd.DataFrame, rows: pd.DataFrame, pivot: np.ndarray, longest: float, k: int) -> pd.DataFrame:
    """The k best rows of one annulus for each query, read in steps from the query's own distance outwards."""
    rows = rows.sort_values("distance")
    vectors, ids, away = matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["distance"].to_numpy()
    asked, asked_ids = matrix(queries["vector"]), queries["query_id"].to_numpy()
    from_pivot = distances(unlifted(asked), pivot[None])[:, 0]
    floor = queries["floor"].fillna(-np.inf).to_numpy(float).copy()
    lengths = (asked ** 2).sum(axis=1) + longest ** 2
    starts = np.arange(0, len(rows), STEP_ROWS)
    ends = np.minimum(starts + STEP_ROWS, len(rows))
    bounds = np.maximum(np.maximum(away[starts] - from_pivot[:, None], from_pivot[:, None] - away[ends - 1]), 0)
    outwards = np.argsort(bounds, axis=1, kind="stable")
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    searching = np.arange(len(asked))
    for turn in range(len(starts)):
        bound = bounds[searching, outwards[searching, turn]]
        searching = searching[within_radius(bound, lengths[searching], floor[searching])]
        steps = outwards[searching, turn]
        for step in np.unique(steps):
            here, a, b = searching[steps == step], starts[step], ends[step]
            scores = asked[here] @ vectors[a:b].T
            scores[asked_ids[here][:, None] == ids[a:b]] = -np.inf
            if b - a >= k:
                floor[here] = np.maximum(floor[here], np.partition(scores, -k, axis=1)[:, -k])
            q, r = np.nonzero((scores >= floor[here][:, None]) & (scores > -np.inf))
            found.append((here[q], ids[a:b][r], scores[q, r]))
    q, v, s = (np.concatenate(x) for x in zip(*found))
    good = s >= floor[q]
    return best_hits(asked_ids[q[good]], v[good], s[good], k)


def keyed_rows(vectors: DataFrame, pivots: np.ndarray, longest: float, count: int) -> DataFrame:
    """``vectors`` with the nearest pivot, the distance to it, and as ``group`` the annulus between two such distances."""

    @F.pandas_udf("pivot int, distance double")
    def key(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = distances(lifted(matrix(batch), longest), pivots)
            yield pd.DataFrame({"pivot": away.argmin(axis=1), "distance": away.min(axis=1)})

    index = stored(vectors.withColumn("key", key("vector")).select("vec_id", "vector", "key.*"))
    annuli = min(math.ceil(count / len(pivots) / ANNULUS_ROWS), MOST_ANNULI // len(pivots))
    shares = [i / annuli for i in range(1, annuli + 1)]
    # A few distances for each pivot, fetched so that every later step cuts alike.
    cuts = index.groupBy("pivot").agg(F.percentile_approx("distance", shares).alias("cuts")).collect()
    cuts = vectors.sparkSession.createDataFrame([(r.pivot, r.cuts) for r in cuts], "pivot int, cuts array<double>")
    annulus = F.col("pivot") * (annuli + 1) + F.size(F.filter("cuts", lambda cut: cut < F.col("distance")))
    return index.join(F.broadcast(cuts), "pivot").withColumn("group", annulus.cast("int")).drop("cuts")


def exact_top(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query over ``vectors`` (vec_id, vector)."""
    totals = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(squared_length("vector")).alias("longest")).first()
    if not totals.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = totals.longest ** 0.5
    # The pivots are a few rows, chosen by a hash of their ids.
    wanted = min(max(FEWEST_PIVOTS, math.ceil(totals.n ** 0.5 / 8)), MOST_PIVOTS)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toPandas()
    pivots = lifted(matrix(chosen["vector"]), longest)
    rows = keyed_rows(vectors, pivots, longest, totals.n)
    annuli = rows.groupBy("group").agg(F.first("pivot").alias("pivot"), F.count(F.lit(1)).alias("n"),
                                       F.min("distance").alias("low"), F.max("distance").alias("high")).toPandas()
    groups, centres, low, high = (annuli[c].to_numpy() for c in ("group", "pivot", "low", "high"))
    # An annulus with few rows gives no radius, so queries start in one that has enough, if any has.
    roomy = (annuli["n"] > k).to_numpy() | (annuli["n"] <= k).all()
    sizes, pivot_of = dict(zip(groups.tolist(), annuli["n"].tolist())), dict(zip(groups.tolist(), centres.tolist()))

    def bounds(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least distances of vectors from the rows of every annulus, and their distances from its pivot."""
        away = distances(unlifted(asked), pivots)[:, centres]
        return np.maximum(np.maximum(low - away, away - high), 0), away

    @F.pandas_udf("int")
    def home(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [np.empty(0, int)]
            for part in blocks(len(batch), len(groups)):
                least, away = bounds(matrix(batch.iloc[part]))
                least = np.where(roomy, least, np.inf)
                found.append(np.where(least == least.min(axis=1, keepdims=True), away, np.inf).argmin(axis=1))
            yield pd.Series(groups[np.concatenate(found)])

    queries = stored(rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector")
                     .dropDuplicates(["query_id"]).withColumn("home", home("vector")))

    def search(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return annulus_search(asking, found, pivots[pivot_of[int(asking["group"].iloc[0])]], longest, k)

    at_home = queries.withColumn("group", F.col("home")).withColumn("floor", F.lit(None).cast("double"))
    near = stored(search_groups(at_home, rows, sizes, search, HITS))
    bounded = queries.join(kth_scores(near, k), F.col("query_id") == F.col("_query_id"), "left").drop("_query_id")

    def open_annuli(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for part in blocks(len(whole), len(groups)):
                batch = whole.iloc[part]
                asked = matrix(batch["vector"])
                lengths = ((asked ** 2).sum(axis=1) + longest ** 2)[:, None]
                floor = batch["floor"].fillna(-np.inf).to_numpy(float)[:, None]
                reached = within_radius(bounds(asked)[0], lengths, floor) & (groups != batch["home"].to_numpy()[:, None])
                q, g = np.nonzero(reached)
                yield batch.iloc[q].assign(group=groups[g])

    away = bounded.mapInPandas(open_annuli, "query_id long, vector array<double>, home int, floor double, group int")
    return ranked(near.union(search_groups(away, rows, sizes, search, HITS)), k)


def quantised_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding, over components in whole 64ths."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    whole = F.transform("vector", lambda x: F.floor(64 * x).cast("double"))
    return (exact_top(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
            .withColumn("score", F.col("score").cast("long")))
