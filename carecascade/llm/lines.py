r"""Deletion of repeated line runs with a suffix array over line ids.

The corpus is read as one long sequence of lines in doc_id order.  A run of
lines within a document counts as repeated if it has at least ``min_words``
words and occurs earlier in the corpus, in another document or the same one;
later copies are deleted, so every line's first copy stays.

Suffixes are sorted by prefix doubling: knowing their order by the first k
lines, pairs of ranks give their order by the first 2k.  Suffixes that agree in
their first lines stand together and form an interval of the array with that
common prefix.  To find all long enough runs it suffices to look at the shortest
ones: from each line onwards, and back from each line, the fewest lines that
hold ``min_words`` words.  Together these cover exactly the maximal repeated
runs, so sorting stops at the longest of them.  Only lines that occur more than
once take part.

A null text has no lines and stays null; a text whose lines all go becomes
empty.  Rows equal in id and text are one document and get the same result.  A
null id sorts first.  Other columns pass through; one named deleted_lines is
replaced, and names that start with ``_`` and match the internal ones are
reserved.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.llm.tables import WORD, dealt_apart, read_table, stored


def number_lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) at its place ``pos`` in the corpus; a document's places are consecutive.

    ``last`` is the place of the document's last line and names the document.
    Two hashes of different kinds stand for the line's text.
    """
    line = F.transform(F.split("text", "\n"), lambda s: F.struct(
        F.xxhash64(s).alias("hash"), F.hash(s).alias("check"), F.regexp_count(s, F.lit(WORD)).alias("words")))
    ordered = (docs.filter("text is not null")
               .select("doc_id", F.xxhash64("text").alias("text_hash"), line.alias("lines"))
               .repartitionByRange("doc_id", "text_hash")
               .groupBy("doc_id", "text_hash").agg(F.first("lines").alias("lines"))
               .sortWithinPartitions("doc_id", "text_hash"))
    return (ordered.select("doc_id", "text_hash", F.size("lines").alias("count"), F.posexplode("lines").alias("i", "line"))
            .withColumn("pos", F.monotonically_increasing_id())
            .select("doc_id", "text_hash", "count", "pos", (F.col("pos") - F.col("i") + F.col("count") - 1).alias("last"),
                    "line.hash", "line.check", "line.words"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once, with the place of the first copy as their id ``rank``."""
    groups = (lines.groupBy(F.col("hash").alias("_hash"), F.col("check").alias("_check"))
              .agg(F.min("pos").alias("rank"), F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    return (lines.join(dealt_apart(groups, "_hash", "_check"), (F.col("hash") == F.col("_hash")) & (F.col("check") == F.col("_check")))
            .select("pos", "last", "words", "rank"))


def double_prefix(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks (pos, last, rank) of suffixes by their first 2 x ``length`` lines, from those by the first ``length``.

    A suffix whose longer prefix occurs only once, or runs past its document, drops out.
    """
    ahead = Window.partitionBy("last").orderBy("pos").rangeBetween(length, length)
    pairs = ranks.withColumn("next", F.first("rank").over(ahead)).filter("next is not null")
    # Row numbers after a sort over ranges of pairs rise with the pairs, without any one task seeing them all.
    order = (pairs.groupBy(F.col("rank").alias("_rank"), F.col("next").alias("_next"))
             .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
             .repartitionByRange("_rank", "_next").sortWithinPartitions("_rank", "_next")
             .withColumn("_place", F.monotonically_increasing_id()))
    return (pairs.join(order, (F.col("rank") == F.col("_rank")) & (F.col("next") == F.col("_next")))
            .select("pos", "last", F.col("_place").alias("rank")))


def shortest_runs(repeated: DataFrame, min_words: int) -> DataFrame:
    """Runs (start, length, last) of repeated lines: the fewest from, and the fewest back from, each line that suffice.

    Within a stretch of adjacent repeated lines, boundaries between lines are
    ordered by the words before them; a run ends at the first boundary at least
    ``min_words`` further on, or starts at the last one as far back.
    """
    in_document = Window.partitionBy("last").orderBy("pos")
    before = F.coalesce(F.sum("words").over(in_document.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = (repeated.withColumn("stretch", F.col("pos") - F.row_number().over(in_document))
               .withColumn("before", before)
               .withColumn("ends", F.coalesce(F.lead("pos").over(in_document) > F.col("pos") + 1, F.lit(True))))
    after = F.col("before") + F.col("words")

    def event(words: Column, boundary: Column | None, onwards: Column | None, back: Column | None) -> Column:
        none = F.lit(None).cast("long")
        named = {"at_words": words, "boundary": boundary, "onwards": onwards, "back": back}
        return F.struct(*[(none if c is None else c.cast("long")).alias(k) for k, c in named.items()])

    pos = F.col("pos")
    events = F.array(event(F.col("before"), pos, None, None), event(F.when(F.col("ends"), after), pos + 1, None, None),
                     event(F.col("before") + min_words, None, pos, None), event(after - min_words, None, None, pos))
    rows = (counted.select("last", "stretch", F.explode(events).alias("e"))
            .select("last", "stretch", "e.*").filter("at_words is not null"))
    stretch = Window.partitionBy("last", "stretch")
    is_search = F.col("boundary").isNull()
    falling = stretch.orderBy(F.desc("at_words"), is_search, F.desc("boundary"))
    rising = stretch.orderBy("at_words", is_search, "boundary")
    latest = F.last("boundary", ignorenulls=True)
    so_far = (Window.unboundedPreceding, 0)
    found = (rows.withColumn("end", latest.over(falling.rowsBetween(*so_far)))
             .withColumn("begin", latest.over(rising.rowsBetween(*so_far))))
    start = F.coalesce("onwards", "begin")
    end = F.when(F.col("onwards").isNotNull(), F.col("end")).otherwise(F.col("back") + 1)
    # A line long enough by itself is found onwards already.
    return (found.filter("(onwards is not null and end is not null) or (back is not null and begin < back)")
            .select("last", start.alias("start"), (end - start).alias("length")))


def later_copies(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of ``runs`` whose lines occur earlier, found in the suffix order of ``repeated`` lines."""
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, length, levels = repeated.select("pos", "last", "rank"), 1, []
    while length <= longest:
        levels.append(ranks.select(F.lit(length).cast("long").alias("_length"), F.col("pos").alias("_pos"), "rank"))
        if 2 * length <= longest:
            ranks = stored(double_prefix(ranks, length))
        length *= 2
    if not levels:
        return runs
    order = levels[0]
    for level in levels[1:]:
        order = order.union(level)
    # A run is told by the ranks of two prefixes, the longest power of two that fits, at its start and at its end.
    half = F.pow(F.lit(2), F.floor(F.log2("length") + 1e-9)).cast("long")
    at_start = order.select("_length", "_pos", F.col("rank").alias("head"))
    at_end = order.select("_length", "_pos", F.col("rank").alias("tail"))
    told = (runs.withColumn("half", half)
            .join(at_start, (F.col("half") == F.col("_length")) & (F.col("start") == F.col("_pos")))
            .drop("_length", "_pos")
            .join(at_end, (F.col("half") == F.col("_length")) & (F.col("start") + F.col("length") - F.col("half") == F.col("_pos")))
            .select("last", "start", "length", "head", "tail"))
    first = (told.groupBy(F.col("length").alias("_length"), F.col("head").alias("_head"), F.col("tail").alias("_tail"))
             .agg(F.min("start").alias("first")))
    return (told.join(dealt_apart(first, "_length", "_head", "_tail"), (F.col("length") == F.col("_length")) & (F.col("head") == F.col("_head"))
                      & (F.col("tail") == F.col("_tail")))
            .filter("start > first").select("last", "start", "length"))


def deleted_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Documents (doc_id, text_hash) that lose lines, with the indexes of those lines."""
    lines = stored(number_lines(docs.select("doc_id", "text")))
    repeated = stored(repeated_lines(lines))
    runs = stored(shortest_runs(repeated, min_words))
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("last").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    # What a run adds to those that start before it, so that each line comes once.
    fresh = F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    gone = (later_copies(runs, repeated).withColumn("fresh", fresh).filter(F.col("fresh") < end)
            .select(F.col("last").alias("_last"), F.explode(F.sequence("fresh", end - 1)).alias("_gone"))
            .groupBy("_last").agg(F.collect_list("_gone").alias("_gone")))
    named = lines.filter("pos = last").select("doc_id", "text_hash", "count", "last")
    index = F.transform("_gone", lambda p: (p - F.col("last") + F.col("count") - 1).cast("int"))
    return named.join(gone, F.col("last") == F.col("_last")).select("doc_id", "text_hash", F.array_sort(index).alias("deleted_lines"))


def without_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without later copies of repeated line runs.

    Adds deleted_lines, the indexes from 0 of the lines taken out; n_chars, if
    there is one, follows the text.
    """
    cut = deleted_lines(docs, min_words).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_hash"), "deleted_lines")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("deleted_lines"))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    kept_columns = [c for c in docs.columns if c != "deleted_lines"]
    out = (docs.select(*kept_columns)
           .join(cut, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
           .withColumn("text", F.when(F.col("deleted_lines").isNull(), F.col("text")).otherwise(text))
           .withColumn("deleted_lines", F.coalesce("deleted_lines", F.array().cast("array<int>"))))
    if "n_chars" in kept_columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*kept_columns, "deleted_lines")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that earlier documents have already."""
    return without_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))
