"""Mixing sources to target weights by Sainte-Laguë apportionment.

Sources weigh 1, 2, 3, repeating, in code-point order of their names (null
last), and together take as many words as the corpus has.  No source takes more
than three times its own words; what it leaves is shared by weight among the
others.

Words are dealt in equal blocks.  Seats go to the highest quotients: first each
source gets an integer number of blocks, then each shard of a source does, in
proportion to its words.  Within a shard the documents stand in a seeded order;
whole rounds of the shard are taken first, then a run of blocks from a seeded
starting block, so a document may be taken up to three times, in part, or not
at all.  Shards keep the work of one large source apart.

A null text has no words and is never taken.  Copies of a document count as
documents of their own.  Columns named like an output are replaced; names that
start with ``_mix`` are reserved.  An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.llm.tables import WHITE_SPACE, WORD, read_table

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
BLOCK_WORDS = 16


def apportion(cells: DataFrame, group: list[str], key: list[str], weight: str, seats: str, quota: str) -> DataFrame:
    """``cells`` with each row's number of the group's ``seats``, dealt to the highest weight / (2k - 1).

    ``seats`` is the same in all rows of a group; ties go to the smaller key.
    With S rows and M seats a row's number lies within half a seat of its share
    stretched or shrunk by S / 2M, so only seats between those bounds compete.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(seats) * F.col(weight), F.sum(weight).over(whole)), F.lit(0.0))
    stretch = F.coalesce(F.try_divide(F.count(F.lit(1)).over(whole), 2 * F.col(seats)), F.lit(0.0))
    bounded = (cells.withColumn("_share", share).withColumn("_stretch", stretch)
               .withColumn("_sure", F.greatest(F.ceil(F.col("_share") * (1 - F.col("_stretch")) - 0.5) - 1, F.lit(0)))
               .withColumn("_most", F.floor(F.col("_share") * (1 + F.col("_stretch")) + 0.5) + 1)
               .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole)))
    seat = F.explode(F.sequence(F.col("_sure") + 1, F.col("_most")))
    quotient = F.col(weight) / (2 * F.col("_seat") - 1)
    rank = F.row_number().over(whole.orderBy(quotient.desc(), *key, "_seat"))
    own = [*dict.fromkeys([*group, *key])]
    won = (bounded.filter(F.col(weight) > 0).select(*own, weight, "_open", seat.alias("_seat"))
           .withColumn("_rank", rank).filter("_rank <= _open")
           .groupBy(*[F.col(c).alias(f"_won_{c}") for c in own]).agg(F.count(F.lit(1)).alias("_won")))
    return (bounded.join(won, [F.col(c).eqNullSafe(F.col(f"_won_{c}")) for c in own], "left")
            .select(*cells.columns,
                    F.when(F.col(weight) > 0, F.col("_sure") + F.coalesce("_won", F.lit(0))).otherwise(0).alias(quota)))


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) with each one's target in words.

    The table has one row for each source.  In order of how soon a source
    reaches its limit, it is full if the level that the words left would give
    it and all later ones exceeds that limit.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS) + 1)
    weighed = (sources.withColumn("_weight", weight)
               .withColumn("_limit", MOST_REPEATS * F.col("source_size"))
               .withColumn("_words", F.sum("source_size").over(everything)))
    by_limit = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("_words") - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    levelled = (weighed.withColumn("_level", left / F.sum("_weight").over(onwards))
                .withColumn("_full", F.col("_level") * F.col("_weight") >= F.col("_limit")))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight"))
    return levelled.select("source", "source_size", "_words", target.cast("double").alias("target"))


def overlap(start: Column, end: Column, from_: Column, to: Column) -> Column:
    """The part of the words from ``start`` to ``end`` that lies between ``from_`` and ``to``, within the document."""
    first = F.greatest(from_ - start, F.lit(0))
    return F.struct(first.alias("first"), F.greatest(F.least(to, end) - start - first, F.lit(0)).alias("n"))


def mix(docs: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, source) with what the mix takes of each.

    Adds size (words), source_size, target (words its source should give),
    rounds (how often the whole document is taken), parts (runs of further
    words: first, n) and taken (words in all).
    """
    # Shards and documents in a shard grow alike, so neither gathers too much in one task.
    shards = max(1, math.ceil(math.sqrt(docs.count()) / 8))
    sized = (docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("_mix_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
             .withColumn("_mix_draw", F.xxhash64(F.lit(seed), "doc_id")))
    cells = (sized.groupBy("source", "_mix_shard").agg(F.sum("size").alias("cell_size")))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")))
    blocks = F.round(F.col("_words") / block_words).cast("long")
    by_source = apportion(targets.withColumn("blocks", blocks).withColumn("everything", F.lit(0)),
                          ["everything"], ["source"], "target", "blocks", "source_blocks")
    by_source = by_source.select(F.col("source").alias("_source"), "source_size", "target", "source_blocks")
    by_cell = cells.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    quotas = apportion(by_cell, ["source"], ["_mix_shard"], "cell_size", "source_blocks", "cell_blocks")

    words = F.least(F.col("cell_blocks") * block_words, MOST_REPEATS * F.col("cell_size"))
    one = F.greatest("cell_size", F.lit(1))
    start = F.pmod(F.xxhash64("source", "_mix_shard", F.lit(seed)), F.ceil(one / block_words)) * block_words
    dealt = quotas.select(F.col("source").alias("_mix_source"), F.col("_mix_shard").alias("_mix_cell"), "source_size",
                          "target", F.struct(F.floor(words / one).alias("rounds"), (words % one).alias("rest"),
                                             start.alias("start"), F.col("cell_size").alias("size")).alias("_mix"))
    kept = [c for c in docs.columns if c not in ("source_size", "target", "rounds", "parts", "taken", "size")]
    placed = (sized.select(*kept, "size", "_mix_shard", "_mix_draw")
              .join(dealt, F.col("source").eqNullSafe(F.col("_mix_source")) & (F.col("_mix_shard") == F.col("_mix_cell")))
              .withColumn("_mix_end", F.sum("size").over(
                  Window.partitionBy("source", "_mix_shard").orderBy("_mix_draw", "doc_id", "size")
                  .rowsBetween(Window.unboundedPreceding, 0))))
    begin, end = F.col("_mix_end") - F.col("size"), F.col("_mix_end")
    run = F.col("_mix.start"), F.col("_mix.start") + F.col("_mix.rest")
    # The shard's words form a ring: a run past its end goes on at its beginning.
    parts = F.filter(F.array(overlap(begin, end, *run),
                             overlap(begin, end, run[0] - F.col("_mix.size"), run[1] - F.col("_mix.size"))),
                     lambda p: p["n"] > 0)
    return (placed.withColumn("rounds", F.when(F.col("size") > 0, F.col("_mix.rounds")).otherwise(0))
            .withColumn("parts", parts)
            .withColumn("taken", F.col("rounds") * F.col("size")
                        + F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["n"]))
            .select(*kept, "size", "source_size", "target", "rounds", "parts", "taken"))


def drawn_documents(docs: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: a row for each time a document, or a run of its words, is taken.

    Columns are those of ``docs``; a run keeps its white space, and n_chars, if
    there is one, follows the text.
    """
    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("n"))
    takes = F.concat(F.when(F.col("rounds") > 0, F.array_repeat(whole, F.col("rounds").cast("int")))
                     .otherwise(F.array()), "parts")
    taken = mix(docs, seed, block_words).withColumn("_mix_take", F.explode(takes))
    # Each piece is a word with the white space after it; white space that leads a text is a piece of its own.
    pieces = F.split("text", rf"(?<={WHITE_SPACE[:-1]})(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(f"^{WHITE_SPACE}"), 1).otherwise(0)
    run = F.array_join(F.slice(pieces, (F.col("_mix_take.first") + lead + 1).cast("int"),
                               F.col("_mix_take.n").cast("int")), "")
    text = F.when(F.col("_mix_take.n") == F.col("size"), F.col("text")).otherwise(run)
    drawn = taken.withColumn("text", text)
    if "n_chars" in docs.columns:
        drawn = drawn.withColumn("n_chars", F.length("text").cast("long"))
    return drawn.select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a corpus whose sources have their target weights."""
    return (mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
            .select("doc_id", "size", "source_size", "target", "taken"))
