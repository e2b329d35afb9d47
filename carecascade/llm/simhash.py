"""SimHash near-duplicates, found exactly with vantage-point trees over Hamming distance.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set.  Documents link when their fingerprints differ in at
most ``max_distance`` bits; groups are the connected components of the links.

Search.  The 64 bits are cut into three parts, each with a vantage-point tree of
its own: two fingerprints that differ in d bits differ in at most d / 3 bits of
some part, so a tree over one part needs only that small radius.  At each node
of a tree a fingerprint goes inside or outside by its distance to the node's
vantage point; by the triangle inequality only fingerprints within the radius
of the boundary can have a neighbour on the other side, and of these the inside
ones join the outside as well.  Each leaf is a shard.  Within a shard the tree
goes on until few fingerprints are left, whose whole distances are compared.
Vantage points are random and independent of the data, so every size of input
is treated alike.

Equal fingerprints enter the search once, however many documents share them,
and a shard returns links that connect its groups, not all pairs in them.

A text of fewer words than a shingle is one shingle; one without words, or
null, has fingerprint zero and links like any other.  Rows without an id link
only through an equal fingerprint.  Rows that share an id are compared by their
own texts.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.llm.graph import connected_components
from carecascade.llm.tables import read_table, stored

SEED = 42
BITS = 64
PARTS = 3
# The part of the tree that makes shards has this many levels, and more once a shard would pass the rows given.
SHARD_DEPTH = 10
SHARD_ROWS = 1 << 18
COMPARED_AT_ONCE = 256
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; only A-Z are lower-cased, only ASCII white space parts words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(starts) - span].tolist(), ends[span:].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED)
                            for a, b in zip(starts[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE])])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with each whole text's fingerprint as a long."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return docs.withColumn("fingerprint", fingerprint(F.col(text)))


def part_masks() -> np.ndarray:
    """Bit masks that cut the fingerprint into its parts."""
    edges = np.linspace(0, BITS, PARTS + 1).round().astype(int)
    return np.array([(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])], np.uint64)


def shards_of(values: np.ndarray, mask: np.uint64, radius: int, vantage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves that ``values`` belong to, as (row, leaf); vantage points are stored by node, children of n at 2n, 2n + 1."""
    rows, nodes = np.arange(len(values)), np.ones(len(values), np.int64)
    boundary = int(np.bitwise_count(mask)) // 2
    while nodes.size and nodes[0] < len(vantage):
        distance = np.bitwise_count((values[rows] ^ vantage[nodes]) & mask)
        inside, outside = distance <= boundary, distance + radius > boundary
        rows = np.concatenate([rows[inside], rows[outside]])
        nodes = np.concatenate([2 * nodes[inside], 2 * nodes[outside] + 1])
    return rows, nodes


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``max_distance`` that connect every group of ``values``: each member is reached once."""
    left = np.arange(len(values))
    if left.size <= COMPARED_AT_ONCE:
        near = np.bitwise_count(values[:, None] ^ values) <= max_distance
        left = left[near.sum(axis=1) > 1]
    links = []
    while left.size:
        reached, left = left[:1], left[1:]
        while reached.size and left.size:
            now, reached = reached[:COMPARED_AT_ONCE], reached[COMPARED_AT_ONCE:]
            near = np.bitwise_count(values[now][:, None] ^ values[left]) <= max_distance
            hit = near.any(axis=0)
            links.append((now[near.argmax(axis=0)[hit]], left[hit]))
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]
    return links


def shard_links(values: np.ndarray, ids: np.ndarray, mask: np.uint64, radius: int, max_distance: int,
                draw: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the ids of one shard, whose tree goes on while it still divides the values."""
    waiting = [(values, ids)]
    while waiting:
        values, ids = waiting.pop()
        if len(values) > COMPARED_AT_ONCE:
            distance = np.bitwise_count((values ^ values[draw.integers(len(values))]) & mask)
            boundary = np.median(distance)
            inside, outside = distance <= boundary, distance + radius > boundary
            if max(inside.sum(), outside.sum()) < 0.9 * len(values):
                waiting += [(values[inside], ids[inside]), (values[outside], ids[outside])]
                continue
        for a, b in spanning_links(values, max_distance):
            yield ids[a], ids[b]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between ids of ``prints`` (id, fingerprint; each fingerprint once) that connect all near ones."""
    masks, radius = part_masks(), max_distance // PARTS
    depth = max(SHARD_DEPTH, (prints.count() // SHARD_ROWS).bit_length())
    vantage = np.random.default_rng(SEED).integers(0, 1 << BITS, (PARTS, 1 << depth), np.uint64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, ids = batch["fingerprint"].to_numpy(), batch["id"].to_numpy()
            for part in range(PARTS):
                rows, leaves = shards_of(values.view(np.uint64), masks[part], radius, vantage[part])
                yield pd.DataFrame({"shard": leaves * PARTS + part, "id": ids[rows], "fingerprint": values[rows]})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows, shard = rows.sort_values("fingerprint", kind="stable"), int(rows["shard"].iloc[0])
        links = [*shard_links(rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy(),
                              masks[shard % PARTS], radius, max_distance, np.random.default_rng(shard))]
        ends = [np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*links) if links else ((), ()))]
        return pd.DataFrame({"a": ends[0], "b": ends[1]})

    placed = prints.select("id", "fingerprint").mapInPandas(place, "shard long, id long, fingerprint long")
    return placed.groupBy("shard").applyInPandas(search, "a long, b long")


def grouped_texts(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, fingerprint and component_id."""
    ids = stored(fingerprints(docs.select("doc_id", "text"), shingle_words)
                 .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    first = stored(ids.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(near_links(first.filter("id is not null"), max_distance))
    named = (first.join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("fingerprint").alias("_print"), F.coalesce("component", "id").alias("component_id")))
    return ids.join(named, F.col("fingerprint") == F.col("_print")).drop("_print")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint and component_id, the smallest doc_id of its group."""
    return grouped_texts(docs, shingle_words, max_distance).drop("text_hash")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id, then the smallest hash of its text."""
    rows = stored(grouped_texts(docs, shingle_words, max_distance))
    leads = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # A group has several leading rows only if rows share an id or have none; these few are settled apart.
    rivals = Window.partitionBy("doc_id", "lone")
    tied = stored(rows.filter(leads).withColumn("lone", F.when(F.col("doc_id").isNull(), F.col("fingerprint")))
                  .withColumn("rows", F.count(F.lit(1)).over(rivals)).withColumn("first", F.min("text_hash").over(rivals))
                  .filter("rows > 1").select("doc_id", "text_hash", "first").distinct())

    def named(keys: DataFrame) -> DataFrame:
        return keys.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))

    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    settled = docs.join(named(tied.filter("text_hash = first")), same).dropDuplicates(["_doc_id", "_text_hash"])
    others = docs.join(named(rows.filter(~leads)).union(named(tied)), same, "left_anti")
    return others.select(*docs.columns).union(settled.select(*docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group."""
    return (near_duplicates(read_table(spark, folder, "documents"))
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))
