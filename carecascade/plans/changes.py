"""What changed between two exports of the register: rows added and removed, and values of patients that differ."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecascade.sources.editions import Edition

COUNTS = "table string, change string, column string, rows long"


def row_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct rows that only one export has, with ``change``: ``added`` or ``removed``.

    One aggregate over both exports; a column that only one of them has is null in the other.
    """
    both = earlier.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)), allowMissingColumns=True)
    columns = [c for c in both.columns if c != "_later"]
    return (both.groupBy(*columns).agg(F.min("_later").alias("_first"), F.max("_later").alias("_last"))
            .filter(F.col("_first") == F.col("_last"))
            .select(*columns, F.when(F.col("_last"), "added").otherwise("removed").alias("change")))


def value_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """(key, column, old, new) for every value that differs between rows of one ``key`` in both exports."""
    both = earlier.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)), allowMissingColumns=True)
    values = [c for c in both.columns if c not in (key, "_later")]
    row = F.struct(*[F.col(c).cast("string").alias(c) for c in values])
    paired = both.groupBy(key).agg(F.max(F.when(~F.col("_later"), row)).alias("old"), F.max(F.when(F.col("_later"), row)).alias("new"))
    differing = F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.struct(
        F.lit(c).alias("column"), F.col("old")[c].alias("old"), F.col("new")[c].alias("new"))) for c in values])
    return (paired.filter("old is not null and new is not null").select(key, F.explode(F.array_compact(differing)).alias("c"))
            .select(key, "c.*"))


def compare_exports(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame], keys: Mapping[str, str], out: str) -> DataFrame:
    """Count the changes between two exports, and publish each of them under ``out``.

    A table named in ``keys`` has one row per key: it is compared by key, and then value by
    value (table ``<name>_values``).  All others are compared by whole rows (``<name>_rows``).
    Returns (table, change, column, rows); a ``changed`` row without a column counts keys.
    """
    spark = next(iter(earlier.values())).sparkSession
    report, counts = Edition(spark, out), []

    def count(name: str, change: str, column: str, rows: DataFrame) -> None:
        counted = rows.groupBy(F.expr(change).alias("change"), F.expr(column).alias("column")).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(counted.select(F.lit(name).alias("table"), "change", "column", "rows"))

    for name in earlier:
        before, after = earlier[name], later[name]
        if name in keys:
            key = keys[name]
            # Only keys that one export lacks altogether are added or removed.
            before, after = before.join(after, key, "left_anti"), after.join(before, key, "left_anti")
            values = report.write(f"{name}_values", value_changes(earlier[name], later[name], key))
            count(name, "'changed'", "column", values)
            count(name, "'changed'", "CAST(NULL AS STRING)", values.select(key).distinct())
        count(name, "change", "CAST(NULL AS STRING)", report.write(f"{name}_rows", row_changes(before, after)))
    report.publish()
    total = spark.createDataFrame([], COUNTS)
    for part in counts:
        total = total.unionByName(part)
    return total
