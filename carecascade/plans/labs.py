"""Laboratory reporting over the register: volumes, CD4 summaries, reflex testing, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.functions.derive import month_label, quarter_label
from carecascade.operators.temporal import band_join
from carecascade.plans.ahd import VISIT_KEY
from carecascade.plans.register import Register

GRAINS = ("month", "facility", "facility_quarter")


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _in_period(col: str, start: dt.date, end: dt.date):
    return F.col(col).between(F.lit(start), F.lit(end))


def quarter_labels(start: dt.date, end: dt.date) -> list[str]:
    """``yyyy-Qn`` labels of every quarter that overlaps ``[start, end]``."""
    labels = []
    year, q = start.year, (start.month - 1) // 3 + 1
    while (year, q) <= (end.year, (end.month - 1) // 3 + 1):
        labels.append(f"{year}-Q{q}")
        year, q = (year + 1, 1) if q == 4 else (year, q + 1)
    return labels


def lab_visit_matches(reg: Register, test: str = "CD4A", lo: int = -7, hi: int = 7) -> DataFrame:
    """Every lab result of ``test`` within ``[visit+lo, visit+hi]`` of each distinct visit key."""
    keys = reg.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull()).select(*VISIT_KEY).distinct()
    # Rows that differ in their episode only are different results, so each is matched.
    labs = (reg.labs_of(test).filter(F.col("lab_v").isNotNull() | F.col("lab_t").isNotNull())
            .select("patient", "lab_dmy", "lab_v", "lab_t"))
    return band_join(keys, labs, ["patient"], "visit_dmy", "lab_dmy", lo, hi).select(
        *VISIT_KEY, "lab_dmy", "lab_v", "lab_t")


def lab_visit_band(spark: SparkSession, root: str, test: str = "CD4A", lo: int = -7, hi: int = 7) -> DataFrame:
    """All lab results of a test falling within a day band around each visit."""
    return lab_visit_matches(Register(spark, root), test, lo, hi)


def volumes(reg: Register, test: str, start: dt.date, end: dt.date, grains=GRAINS) -> DataFrame:
    """Tests of one type in the period per month, per facility (valued only), or per facility and quarter.

    Tests are counted once per facility and month; the grains sum these counts.
    """
    for grain in set(grains) - set(GRAINS):
        raise ValueError(f"unknown grain {grain!r}")
    counted = (reg.labs_of(test).filter(_in_period("lab_dmy", start, end))
               .join(reg.patients.select("patient", "facility"), "patient", "left")
               .groupBy("facility", F.trunc("lab_dmy", "month").alias("first_day"))
               .agg(F.count(F.lit(1)).alias("all"), F.count("lab_v").alias("valued")))
    null = F.lit(None).cast("string")
    month, quarter = month_label(F.col("first_day")), quarter_label(F.col("first_day"))
    of = {"month": (month, null, null, F.col("all")), "facility": (null, F.col("facility"), null, F.col("valued")),
          "facility_quarter": (null, F.col("facility"), quarter, F.col("all"))}
    rows = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), *[
        c.alias(n) for c, n in zip(of[g], ("month", "facility", "quarter", "tests"))]) for g in grains]))
    return (counted.select(rows.alias("r")).select("r.*").filter("tests > 0")
            .groupBy("grain", "month", "facility", "quarter").agg(F.sum("tests").alias("tests")))


def lab_volume(spark: SparkSession, root: str, test: str = "RNA", start: str = "2022-01-01",
               end: str = "2022-03-31", grain: str | None = None) -> DataFrame:
    """Viral-load or CD4 tests per month, per facility or per facility and quarter (all grains by default)."""
    grains = GRAINS if grain is None else (grain,)
    return volumes(Register(spark, root), test, _date(start), _date(end), grains)


def initiation_incidence(spark: SparkSession, root: str, since: str = "2021-01-01", grain: str = "month") -> DataFrame:
    """Visit rows of patients started on ART since a date, per month or Monday week, facility and gender."""
    vis = Register(spark, root).visits.filter((F.col("haart_dmy") >= F.lit(_date(since)))
                                              & F.col("visit_dmy").isNotNull())
    unit = {"month": "month", "week": "week"}[grain]
    bucket = F.trunc(F.col("visit_dmy"), unit)
    return vis.groupBy(bucket.alias("bucket"), "facility", "gender").agg(F.count(F.lit(1)).alias("visits"))


def cd4_summary(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """CD4 tests in the period: all rows, under 200, 200 and over."""
    cd4 = Register(spark, root).labs_of("CD4A").filter(_in_period("lab_dmy", _date(start), _date(end)))
    return cd4.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.coalesce(F.col("lab_v") < 200, F.lit(False))).alias("lt200"),
                   F.count_if(F.coalesce(F.col("lab_v") >= 200, F.lit(False))).alias("ge200"))


def reflex(reg: Register, test: str, start: dt.date, end: dt.date) -> DataFrame:
    """Per facility: CD4 tests, those under 200, those with a same-month ``test`` result, positives.

    Results are first reduced to one per patient and month (``+`` if any is),
    so several results in a month count a CD4 once.
    """
    cd4 = (reg.labs_of("CD4A").filter(F.col("lab_v").isNotNull() & _in_period("lab_dmy", start, end))
           .withColumn("month", F.trunc("lab_dmy", "month")))
    results = (reg.labs.filter((F.col("lab_id") == test) & F.col("lab_t").isin("+", "-") & F.col("lab_dmy").isNotNull())
               .groupBy("patient", F.trunc("lab_dmy", "month").alias("month"))
               .agg(F.min("lab_t").alias("reflex")))
    low = F.col("lab_v") < 200
    rows = (cd4.join(results, ["patient", "month"], "left")
            .join(reg.patients.select("patient", "facility"), "patient", "left"))
    return rows.groupBy("facility").agg(
        F.count(F.lit(1)).alias("cd4_tests"),
        F.count_if(low).alias("cd4_lt200"),
        F.count_if(low & F.col("reflex").isNotNull()).alias("reflex_done"),
        F.count_if(low & F.coalesce(F.col("reflex") == "+", F.lit(False))).alias("reflex_pos"))


def reflex_testing(spark: SparkSession, root: str, test: str = "LAM", start: str = "2022-01-01",
                   end: str = "2022-03-31") -> DataFrame:
    """Per facility: CD4 tests, under 200, with a same-month LAM (or CrAg) result, and positives."""
    return reflex(Register(spark, root), test, _date(start), _date(end))


def reconciliation(reg: Register, start: dt.date, end: dt.date) -> DataFrame:
    """Register VL counts beside the laboratory's requests and results, per facility and quarter, long form."""
    register_vl = (volumes(reg, "RNA", start, end, ("facility_quarter",))
                   .select("facility", "quarter", F.col("tests").cast("double").alias("register_vl")))
    tallies = (reg.export("lab_tallies").filter(F.col("quarter").isin(*quarter_labels(start, end)))
               .select("facility", "quarter", "lab_req", "lab_res"))
    joined = register_vl.join(tallies, ["facility", "quarter"], "full")
    return joined.unpivot(["facility", "quarter"], ["register_vl", "lab_req", "lab_res"], "measure", "value")


def lab_reconciliation(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """Register viral-load counts beside the laboratory's own tallies, in long form."""
    return reconciliation(Register(spark, root), _date(start), _date(end))
