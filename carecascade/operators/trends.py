"""Trend fits per group as fitted values: ordinary quadratic least squares and loess.

Both solve 3x3 normal equations in closed form with column expressions, so
the fits run inside Spark's generated code; there is no solver library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner",
                 also: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Join on group columns where a null group equals a null group; right's copies are dropped.

    ``also`` adds ``(left column, right column)`` equalities.
    """
    renamed = right.select(*[F.col(c).alias(f"_g_{c}") if c in by else F.col(c) for c in right.columns])
    cond = None
    for c in by:
        term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = term if cond is None else cond & term
    for lc, rc in also:
        term = left[lc] == renamed[rc]
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_g_{c}" for c in by])


def _solve_intercept_and_slopes(s0: Column, s1: Column, s2: Column, s3: Column, s4: Column,
                                t0: Column, t1: Column, t2: Column) -> tuple[Column, Column, Column]:
    """Solve [[s0,s1,s2],[s1,s2,s3],[s2,s3,s4]] @ (a,b,c) = (t0,t1,t2) by Cramer's rule."""
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det_a = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    det_b = s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)
    det_c = s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)
    ok = det != 0
    return (F.when(ok, det_a / det), F.when(ok, det_b / det), F.when(ok, det_c / det))


def quadratic_trend(df: DataFrame, by: Sequence[str], x: str, y: str, out: str = "fitted") -> DataFrame:
    """Add the least-squares fit of ``y ~ a + b*x + c*x^2`` per group, evaluated at each row.

    ``x`` is centred on the group mean before the power sums are taken.  A
    group with fewer than three distinct ``x`` values gets null.
    """
    by = list(by)
    xd = F.col(x).cast("double")
    means = df.groupBy(*by).agg(F.avg(xd).alias("_mx"), F.count_distinct(x).alias("_nx"))
    centred = _join_groups(df, means, by)
    centred = centred.withColumn("_u", xd - F.col("_mx"))
    u, yy = F.col("_u"), F.col(y).cast("double")
    sums = centred.groupBy(*by).agg(
        F.count(F.lit(1)).cast("double").alias("_s0"), F.sum(u).alias("_s1"), F.sum(u * u).alias("_s2"),
        F.sum(u * u * u).alias("_s3"), F.sum(u * u * u * u).alias("_s4"),
        F.sum(yy).alias("_t0"), F.sum(u * yy).alias("_t1"), F.sum(u * u * yy).alias("_t2"))
    a, b, c = _solve_intercept_and_slopes(*[F.col(n) for n in ["_s0", "_s1", "_s2", "_s3", "_s4", "_t0", "_t1", "_t2"]])
    coef = sums.select(*by, a.alias("_a"), b.alias("_b"), c.alias("_c"))
    fitted = _join_groups(centred, coef, by)
    value = F.when(F.col("_nx") >= 3, F.col("_a") + F.col("_b") * u + F.col("_c") * u * u)
    return fitted.withColumn(out, value).drop("_mx", "_nx", "_u", "_a", "_b", "_c")


def loess_trend(df: DataFrame, by: Sequence[str], x: str, y: str, span: float = 0.75,
                out: str = "fitted") -> DataFrame:
    """Add a local quadratic fit with tricube weights at each point (R's loess defaults, direct fit).

    For a point ``x0`` in a group of ``n`` points, the ``ceiling(span*n)``
    nearest points (ties all kept) set the radius ``d``; weights are
    ``(1-(|x-x0|/d)^3)^3`` inside it and zero beyond.  The weighted quadratic
    is evaluated at ``x0``.  A zero radius or a singular fit gives null.

    Every point is paired with the other points of its group, so ``df`` should
    hold aggregated points (for example one per calendar quarter), whose count
    per group is bounded by the calendar rather than by the data volume.
    """
    by = list(by)
    pts = df.select(*by, F.col(x).alias("_x"), F.col(y).cast("double").alias("_y"))
    ctr = df.select(*by, F.col(x).alias("_x0"))
    ctr_n = ctr.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*by)))
    pairs = _join_groups(ctr_n, pts, by)
    dist = F.abs(F.col("_x") - F.col("_x0")).cast("double")
    pairs = pairs.withColumn("_dist", dist)
    near = Window.partitionBy(*by, "_x0").orderBy("_dist")
    pairs = pairs.withColumn("_rank", F.row_number().over(near))
    q = F.ceil(F.col("_n") * F.lit(span))
    radius = F.max(F.when(F.col("_rank") <= q, F.col("_dist"))).over(Window.partitionBy(*by, "_x0"))
    pairs = pairs.withColumn("_d", radius)
    ratio = F.try_divide("_dist", "_d")
    w = F.when((F.col("_d") > 0) & (ratio < 1), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(F.lit(0.0))
    u = (F.col("_x") - F.col("_x0")).cast("double")
    yy = F.col("_y")
    pairs = pairs.withColumn("_w", w)
    wc = F.col("_w")
    sums = pairs.groupBy(*by, "_x0").agg(
        F.sum(wc).alias("_s0"), F.sum(wc * u).alias("_s1"), F.sum(wc * u * u).alias("_s2"),
        F.sum(wc * u * u * u).alias("_s3"), F.sum(wc * u * u * u * u).alias("_s4"),
        F.sum(wc * yy).alias("_t0"), F.sum(wc * u * yy).alias("_t1"), F.sum(wc * u * u * yy).alias("_t2"),
        F.count_if(wc > 0).alias("_support"), F.max("_d").alias("_d"))
    a, _, _ = _solve_intercept_and_slopes(*[F.col(n) for n in ["_s0", "_s1", "_s2", "_s3", "_s4", "_t0", "_t1", "_t2"]])
    fit = sums.select(*by, F.col("_x0").alias("_fx"),
                      F.when((F.col("_d") > 0) & (F.col("_support") >= 3), a).alias(out))
    return _join_groups(df, fit, by, "left", [(x, "_fx")]).drop("_fx")
