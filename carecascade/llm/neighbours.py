"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are lifted to one length, so the largest inner product is the smallest
distance, and rotated at random, so any few columns are a fair sample of a
distance.  Rows are kept in lists by their nearest centre.  A query probes the
lists with the nearest centres; within a list, candidates are read in blocks of
columns.  After each block a hypothesis test asks whether the distance so far,
scaled to all columns, can still belong to a neighbour: a candidate is abandoned
once it exceeds the k-th best distance by ``DOUBT`` standard errors.  Under a
random rotation the share of a squared distance that d of D columns hold follows
a beta distribution, whose variance gives the standard error.  Candidates that
reach the last column are scored on the original vectors.

Centres are fitted on a bounded sample (``SAMPLE_PER_LIST`` rows for each list);
every row is indexed.  ``probed`` is the share of lists a query reads: 0.85
keeps recall above 0.9 even for vectors without any clusters.

Null and zero vectors, and those with a null or non-finite component or an
uncommon length, take no part.  Queries that share an id are one query, and rows
with the query's id aren't candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.tables import read_table, stored
from carecascade.llm.vectors import (PAIRS_AT_ONCE, best_hits, blocks, kth_scores, lifted, matrix, ranked,
                                     search_groups, squared_length, usable_vectors)

SEED = 11
BLOCK_COLUMNS = 16
DOUBT = 2.5
SAMPLE_PER_LIST = 64
# Blocks are read for all pairs at once until so small a share is left, then pair by pair.
FEW_LEFT = 0.2
HITS = "query_id long, vec_id long, score double"


def fit_centres(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    """k-means centres of a sample."""
    centres = sample[np.random.default_rng(SEED).permutation(len(sample))[:lists]]
    for _ in range(steps):
        nearest = nearest_centre(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre nearest to each vector."""
    lengths = (centres ** 2).sum(axis=1)
    found = [np.argmin(lengths - 2 * vectors[part] @ centres.T, axis=1) for part in blocks(len(vectors), len(centres))]
    return np.concatenate([np.empty(0, int), *found])


def nearest_first(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, the centres' numbers from the nearest on."""
    return np.argsort((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1, kind="stable")


def rotation(columns: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(columns, columns)))[0]


def surviving_pairs(asked: np.ndarray, rows: np.ndarray, radius: np.ndarray,
                    alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of rotated vectors that no test rules out; ``radius`` is squared, ``alive`` has the pairs to try."""
    columns, so_far, q, r = asked.shape[1], np.zeros(alive.shape), None, None
    for done in range(0, columns, BLOCK_COLUMNS):
        a, b = asked[:, done:done + BLOCK_COLUMNS], rows[:, done:done + BLOCK_COLUMNS]
        seen = min(done + BLOCK_COLUMNS, columns)
        error = math.sqrt(2 * (columns - seen) / (seen * (columns + 2)))
        most = radius * (1 + DOUBT * error + 1e-9) * seen / columns
        if q is None:
            so_far += (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
            alive &= so_far <= most[:, None]
            if alive.mean() < FEW_LEFT or seen == columns:
                q, r = np.nonzero(alive)
                so_far = so_far[q, r]
        else:
            gap = a[q] - b[r]
            so_far += np.einsum("ij,ij->i", gap, gap)
            near = so_far <= most[q]
            q, r, so_far = q[near], r[near], so_far[near]
    return q, r


def scan_list(queries: pd.DataFrame, rows: pd.DataFrame, longest: float, k: int) -> pd.DataFrame:
    """The k best rows of one list for each query, as far as the tests let them through."""
    vectors, ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
    asked, asked_ids = matrix(queries["vector"]), queries["query_id"].to_numpy()
    turn = rotation(vectors.shape[1] + 1)
    turned, turned_asked = lifted(vectors, longest) @ turn, np.column_stack([asked, np.zeros(len(asked))]) @ turn
    lengths = (asked ** 2).sum(axis=1) + longest ** 2
    floor = queries["floor"].fillna(-np.inf).to_numpy(float).copy()
    best = pd.DataFrame({"query_id": np.empty(0, int), "vec_id": np.empty(0, int), "score": np.empty(0)})
    step = max(1, PAIRS_AT_ONCE // len(asked))
    for a in range(0, len(ids), step):
        others = asked_ids[:, None] != ids[a:a + step]
        q, r = surviving_pairs(turned_asked, turned[a:a + step], lengths - 2 * floor, others)
        scores = np.einsum("ij,ij->i", asked[q], vectors[r + a])
        # Queries are numbered by their row here, and named at the end.
        best = best_hits(np.concatenate([best["query_id"], q]), np.concatenate([best["vec_id"], ids[r + a]]),
                         np.concatenate([best["score"], scores]), k)
        full = best.groupby("query_id")["score"].agg(["size", "min"])
        full = full[full["size"] == k]
        floor[full.index] = np.maximum(floor[full.index], full["min"])
    return best.assign(query_id=asked_ids[best["query_id"].to_numpy(int)])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, probed: float = 0.85) -> DataFrame:
    """(query_id, rank, vec_id, score): k rows of ``vectors`` (vec_id, vector) with about the highest products."""
    vectors = vectors.filter(squared_length("vector") > 0)
    totals = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(squared_length("vector")).alias("longest")).first()
    if not totals.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest, lists = totals.longest ** 0.5, math.ceil(math.sqrt(totals.n) / 4)
    scale = 1_000_000
    share = math.ceil(scale * min(1.0, SAMPLE_PER_LIST * lists / totals.n))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(scale)) < share).orderBy("vec_id").toPandas()
    if sample.empty:
        sample = vectors.limit(1).toPandas()
    centres = fit_centres(lifted(matrix(sample["vector"]), longest), lists)

    @F.pandas_udf("int")
    def nearest_list(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(nearest_centre(lifted(matrix(batch), longest), centres) if len(batch) else [], dtype="int32")

    index = stored(vectors.withColumn("group", nearest_list("vector")))
    sizes = {r.group: r["count"] for r in index.groupBy("group").count().collect()}
    queries = stored(index.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.col("group").alias("home"))
                     .dropDuplicates(["query_id"]))

    def search(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return scan_list(asking, rows, longest, k)

    at_home = queries.withColumn("group", F.col("home")).withColumn("floor", F.lit(None).cast("double"))
    near = stored(search_groups(at_home, index, sizes, search, HITS))
    bounded = queries.join(kth_scores(near, k), F.col("query_id") == F.col("_query_id"), "left").drop("_query_id")

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most = math.ceil(probed * len(centres))
        for whole in batches:
            for part in blocks(len(whole), len(centres)):
                batch = whole.iloc[part]
                asked = np.column_stack([matrix(batch["vector"]), np.zeros(len(batch))])
                lists = nearest_first(asked, centres)
                # With few rows at hand, more lists are read until there are k candidates.
                held = np.cumsum(np.array([sizes.get(i, 0) for i in range(len(centres))])[lists], axis=1)
                read = (np.arange(len(centres)) < most) | (held - np.diff(held, axis=1, prepend=0) <= k)
                q, place = np.nonzero(read & (lists != batch["home"].to_numpy()[:, None]))
                out = batch.iloc[q].assign(group=lists[q, place])
                yield out[out["group"].isin(list(sizes))]

    away = bounded.mapInPandas(probe, "query_id long, vector array<double>, home int, floor double, group int")
    return ranked(near.union(search_groups(away, index, sizes, search, HITS)), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest neighbours of every 20th embedding."""
    return nearest_neighbours(usable_vectors(read_table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0)
