"""Register cleaning job and the cleaning audits (repeated rows, missing values)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.plans.register import Register
from carecascade.session import output_root
from carecascade.sources.editions import Edition
from carecascade.sources.register import REGISTER_TABLES


def register_clean(spark: SparkSession, root: str, out: str | None = None,
                   tables: Sequence[str] = tuple(REGISTER_TABLES)) -> DataFrame:
    """Clean every register table and publish all of them together under ``out/clean``.

    A rerun replaces earlier output; until it is complete, readers (``read_edition``)
    see the earlier tables.  Returns rows read and rows kept (after dropping exact
    repeats) per table; rows kept are counted from what was written.
    """
    cleaned = Edition(spark, output_root(spark, out) + "/clean")
    reg = Register(spark, root)
    parts = []
    for name in tables:
        kept = cleaned.write(name, reg.cleaned(name, counted=True))
        parts.append(reg.raw(name).select(F.lit(name).alias("table"), F.lit(1).alias("_read"),
                                          F.lit(0).alias("_kept")))
        parts.append(kept.select(F.lit(name).alias("table"), F.lit(0).alias("_read"), F.lit(1).alias("_kept")))
    cleaned.publish()
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.groupBy("table").agg(F.sum("_read").cast("long").alias("rows_read"),
                                     F.sum("_kept").cast("long").alias("rows_kept"))


def duplicate_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``key`` (default: the whole row) that have surplus copies.

    One row per such key value with ``copies``, the group's total rows (at
    least 2).  Nulls compare equal within the key, as grouping treats them.
    """
    cols = list(key) if key else list(df.columns)
    if not key:  # few whole rows repeat, so counting before they are dealt out would only fill memory
        df = df.repartition(*cols)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def visit_duplicates(spark: SparkSession, root: str, key: Sequence[str] | None = None) -> DataFrame:
    """Repeated visit rows of the cleaned visit table, before repeats are dropped."""
    vis = Register(spark, root).cleaned_with_repeats("vis").select(
        "patient", "visit_dmy", "next_visit_dmy", "tb_status", "who_stage")
    return duplicate_rows(vis, key)


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count per column in one pass: ``(column, nulls, rows)``."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"))
                                for i, c in enumerate(df.columns)]))
    return counted.select(pairs.alias("p"), "rows").select("p.column", "p.nulls", "rows")


def visit_missing_profile(spark: SparkSession, root: str, table: str = "vis") -> DataFrame:
    """Missing values per column of a cleaned register table (default: visits)."""
    return missing_profile(Register(spark, root).cleaned(table, counted=True))
