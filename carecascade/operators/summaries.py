"""Grouped counts, indicator tables with totals, cross-tabs and frequency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecascade.functions.derive import percent


def indicator_counts(df: DataFrame, keys: Sequence[str], counts: Mapping[str, Column],
                     ratios: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Named conditional counts per key in one aggregation (null counts as false), then ratios.

    ``ratios`` maps an output name to ``(numerator, denominator)`` count names;
    each is a percentage rounded half-even to 2 places, null on a zero base.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in counts.items()]
    out = df.groupBy(*keys).agg(*aggs)
    for name, (num, den) in (ratios or {}).items():
        out = out.withColumn(name, percent(F.col(num), F.col(den)))
    return out


def to_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure",
            value: str = "value") -> DataFrame:
    """Wide to long, keeping nulls."""
    return df.unpivot(list(ids), list(measures), name, value)


def frequency_table(df: DataFrame, col: str, order: Column | None = None) -> DataFrame:
    """``freq``, ``perc``, running ``cums`` and ``cump`` per value of ``col``.

    Counting is a distributed aggregate; the cumulative pass runs over the
    handful of resulting groups.  ``order`` ranks the groups (default: the
    value itself, nulls last).
    """
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("freq"))
    rank = order if order is not None else F.col(col).asc_nulls_last()
    whole = Window.partitionBy(F.lit(0))
    running = Window.partitionBy(F.lit(0)).orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("freq").over(whole)
    cums = F.sum("freq").over(running)
    return (counted.withColumn("cums", cums).withColumn("_total", total)
            .select(col, "freq",
                    percent(F.col("freq"), F.col("_total")).alias("perc"),
                    "cums",
                    percent(F.col("cums"), F.col("_total")).alias("cump")))
