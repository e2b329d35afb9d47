r"""The tree of conversation openings, found by peeling turns off the ends.

A node stands for a distinct sequence of first turns, so conversations that open
alike share nodes down to where they part.  Conversations are read as chains of
digests: the one at depth d stands for the first d turns.  Starting at the greatest
depth, conversations that end there are merged with the nodes that survive from
below, each node is finished, its last turn is stripped, and what is left is grouped
anew.  Counts and sums travel upwards with the nodes, so each depth is shuffled once.

Most turns belong to openings that no other conversation has.  These ends would pass
every depth unchanged, so they are stripped at once: conversations are compared at the
depths 1, 2, 4, 8 and so on, and one that stands alone at such a depth joins the
peeling from there.  The number of depths peeled singly is thus at most twice the
length of the longest opening that two different conversations share.

Null roles and texts count as empty.  Turns are ordered by turn number, nulls first,
then by role and text; repeated rows are turns of their own.  Rows with a null
conversation id are left out.  An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecascade.llm.tables import dealt_apart, stored

# Ids of neighbouring conversations that are written out together, before a node's ends are digested.
IDS_TOGETHER = 4096
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def gathered(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns (role, text) of each conversation in order."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(row))
    return (turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def digest(value: Column) -> Column:
    """The first 16 bytes of a SHA-256."""
    return F.substring(F.unhex(F.sha2(value.cast("binary"), 256)), 1, 16)


def chains(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, path, tokens): for each depth from 1 the digest of all turns so far and the last one's length."""
    said = F.transform("turns", lambda t: F.struct(
        digest(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])).alias("d"),
        F.length(t["text"]).alias("n")))
    start = F.array().cast("array<binary>")
    path = F.aggregate(F.col("said"), start, lambda path, t: F.concat(
        path, F.array(digest(F.concat(F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(b"")), t["d"])))))
    return (conversations.select("conv_id", said.alias("said"))
            .select("conv_id", F.size("said").alias("depth"), path.alias("path"),
                    F.transform("said", lambda t: t["n"]).alias("tokens")))


def key_at(depth: Column) -> Column:
    """The digest that names a node; the root's is empty."""
    return F.when(depth > 0, F.get("path", depth - 1)).otherwise(F.lit(b""))


def end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the ascending conversation ids at each ``key`` of ``ends``, joined by commas.

    Ids are written out in bounded blocks first, and the digest then runs over a
    node's sorted blocks, so no list of all its ids is ever held.
    """
    block = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy("key", block).agg(ids.alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"], batch["ids"]):
                if key == last:
                    running.update(b"," + ids.encode())
                else:
                    if running:
                        done.append((last, running.hexdigest()))
                    last, running = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if running:
            yield pd.DataFrame([(last, running.hexdigest())], columns=["key", "ends_sha256"])

    return (blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids")
            .mapInPandas(run, "key binary, ends_sha256 string"))


def alone_from(sequences: DataFrame) -> DataFrame:
    """(key, alone): the first probed depth at which a sequence shares its opening with no other one."""
    probes = F.filter(F.lit([2 ** i for i in range(31)]), lambda p: p <= F.col("depth"))
    return (sequences.select("key", "path", F.explode(probes).alias("probe"))
            .groupBy(F.get("path", F.col("probe") - 1).alias("opening"))
            .agg(F.count(F.lit(1)).alias("n"), F.first("key").alias("key"), F.first("probe").alias("probe"))
            .filter(F.col("n") == 1).groupBy("key").agg(F.min("probe").alias("alone")))


def finished(level: DataFrame) -> DataFrame:
    """Nodes of a depth whose ends and children are all in: a childless one is a leaf, and its own turn is added."""
    own = F.coalesce(F.try_element_at("tokens", F.lit(-1)), F.lit(0))
    return (level.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * own))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The nodes of all openings of ``conversations`` (conv_id, turns: array of role and text).

    Returns conv_id (the smallest that opens so), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (what is saved in the subtree by storing each shared turn once) and
    ends_sha256 (of the ids of conversations that end there).
    """
    every = stored(chains(conversations).withColumn("key", key_at(F.col("depth"))))
    sequences = stored(every.groupBy("key", "depth", "path", "tokens")
                       .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")))
    cut = stored(sequences.join(alone_from(sequences), "key", "left")
                 .withColumn("joins_at", F.coalesce("alone", "depth")))

    # Ends that nothing else shares, stripped at once: nodes from the depth where a sequence stands alone.
    at = F.col("at")
    left = F.aggregate(F.slice("tokens", at, F.col("depth") - at + 1), F.lit(0).cast("long"), lambda a, t: a + t)
    alone = (cut.filter(F.col("alone").isNotNull())
             .withColumn("at", F.explode(F.sequence("alone", "depth")))
             .select(at.alias("depth"), key_at(at).alias("key"), key_at(at - 1).alias("parent"), "conv_id", "n_convs",
                     (at < F.col("depth")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * left).alias("saved_tokens")))

    none = F.lit(0).cast("long")
    ended = cut.filter(F.col("alone").isNull()).select(
        "depth", "path", "tokens", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"))
    first = F.col("joins_at")
    upwards = F.aggregate(F.slice("tokens", first, F.col("depth") - first + 1), none, lambda a, t: a + t)
    joining = cut.filter(F.col("alone").isNotNull()).select(
        (first - 1).alias("depth"), F.slice("path", F.lit(1), first - 1).alias("path"),
        F.slice("tokens", F.lit(1), first - 1).alias("tokens"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * upwards).alias("saved_tokens"))
    waiting = stored(ended.unionByName(joining))

    levels, surviving = [alone], None
    deepest = waiting.agg(F.max("depth")).first()[0]
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        new = waiting.filter(F.col("depth") == depth).drop("depth")
        merged = new if surviving is None else new.unionByName(surviving)
        level = stored(finished(merged.groupBy("path", "tokens").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in TOTALS])))
        levels.append(level.select(F.lit(depth).alias("depth"), key_at(F.lit(depth)).alias("key"),
                                   key_at(F.lit(depth - 1)).alias("parent"), "conv_id", *TOTALS))
        if depth:
            surviving = level.select(
                F.slice("path", 1, depth - 1).alias("path") if depth > 1 else F.array().cast("array<binary>").alias("path"),
                F.slice("tokens", 1, depth - 1).alias("tokens") if depth > 1 else F.array().cast("array<int>").alias("tokens"),
                "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    nodes = reduce(DataFrame.unionByName, levels)
    parents = nodes.filter(F.col("n_children") > 0).select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (nodes.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent")))
            .join(dealt_apart(parents, "parent"), "parent", "left")
            .join(end_digests(every.select("key", "conv_id")), "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *TOTALS,
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
