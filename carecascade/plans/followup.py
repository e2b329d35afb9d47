"""Follow-up of enrolled patients: overdue appointments, cohort size and retention, viral-load suppression."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.codes import METHOD_NEW, METHOD_TRANSFER_IN, OUTCOME_IN_CARE, OUTCOMES_TRANSFERRED_OUT
from carecascade.functions.derive import percent
from carecascade.operators.sequence import top_per_key
from carecascade.plans.linelist import cascade_with_total, vl_cascade_12m
from carecascade.plans.register import Register

# How patients leave care, by outcome code.
EXITS = {"transferred_out": OUTCOMES_TRANSFERRED_OUT, "died": ("10", "11"), "lost": ("40", "41")}
SUPPRESSION_STEPS = ("active", "started", "visited", "vl_done", "suppressed")


def count_where(condition: Column) -> Column:
    """Rows that meet a condition; null counts as not met."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def valued_loads(reg: Register) -> DataFrame:
    """Viral loads with a number and a date."""
    return reg.labs_of("RNA").filter(F.col("lab_v").isNotNull() & F.col("lab_dmy").isNotNull())


def latest_load(loads: DataFrame) -> DataFrame:
    """Each patient's latest viral load, the highest within a day."""
    return top_per_key(loads.select("patient", F.col("lab_dmy").alias("last_vl_date"), F.col("lab_v").alias("last_vl")),
                       ["patient"], [F.col("last_vl_date"), F.col("last_vl")])


def last_visits(reg: Register, day: Column) -> DataFrame:
    """Each patient's latest visit up to ``day``: last_visit_dmy, next_visit_dmy and tb_status."""
    visits = (reg.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull() & (F.col("visit_dmy") <= day))
              .select("patient", F.col("visit_dmy").alias("last_visit_dmy"), "next_visit_dmy", "tb_status"))
    return top_per_key(visits, ["patient"], [F.col("last_visit_dmy"), F.col("next_visit_dmy"), F.col("tb_status")])


def missed_appointment_list(spark: SparkSession, root: str, as_of: str = "2022-06-30", late_days: int = 90) -> DataFrame:
    """Patients recorded as in care whose last appointment is more than ``late_days`` past, for tracing."""
    reg, day = Register(spark, root), F.lit(dt.date.fromisoformat(as_of))
    patients = reg.patients.filter(F.col("outcome") == OUTCOME_IN_CARE).select("patient", "folder_number", "facility")
    overdue = last_visits(reg, day).withColumn("days_overdue", F.datediff(day, "next_visit_dmy")).filter(F.col("days_overdue") > late_days)
    return (patients.join(overdue, "patient")
            .join(latest_load(valued_loads(reg).filter(F.col("lab_dmy") <= day)), "patient", "left")
            .select("patient", "folder_number", "facility", "last_visit_dmy", "next_visit_dmy", "days_overdue",
                    "last_vl_date", "last_vl"))


def active_cohort(spark: SparkSession, root: str, first_year: int = 2015, last_year: int = 2022) -> DataFrame:
    """Enrolments so far less exits so far, per facility and quarter of the years given.

    Each patient adds to the quarter of enrolment and of exit; running sums over
    a facility's quarters give the totals.  Earlier events count from the first
    quarter on.
    """
    patients = Register(spark, root).patients
    facilities = patients.select("facility").distinct()
    labels = [(y * 4 + q, f"{y}-Q{q + 1}") for y in range(first_year, last_year + 1) for q in range(4)]

    def quarter(day: Column) -> Column:
        return F.greatest(F.year(day) * 4 + F.quarter(day) - 1, F.lit(labels[0][0]))

    enrolled = patients.filter(F.col("enrol_date").isNotNull())
    left = F.col("outcome").isin(*[code for codes in EXITS.values() for code in codes])
    ways = {"new_patients": F.col("method_into_art") == METHOD_NEW, "transfers_in": F.col("method_into_art") == METHOD_TRANSFER_IN,
            "undated_exits": left & F.col("outcome_dmy").isNull()}
    entries = (enrolled.groupBy("facility", quarter(F.col("enrol_date")).alias("q"))
               .agg(*[count_where(c).alias(n) for n, c in ways.items()], *[F.lit(0).cast("long").alias(n) for n in EXITS]))
    # A patient can't leave the cohort before joining it.
    gone = F.greatest("enrol_date", "outcome_dmy")
    exits = (enrolled.filter(left & F.col("outcome_dmy").isNotNull()).groupBy("facility", quarter(gone).alias("q"))
             .agg(*[F.lit(0).cast("long").alias(n) for n in ways],
                  *[count_where(F.col("outcome").isin(*codes)).alias(n) for n, codes in EXITS.items()]))
    names = [*ways, *EXITS]
    every = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.lit(label).alias("quarter")) for q, label in labels]))
    grid = facilities.select("facility", every.alias("s")).select("facility", "s.*", *[F.lit(0).cast("long").alias(n) for n in names])
    moves = entries.unionByName(exits).withColumn("quarter", F.lit(None).cast("string")).filter(F.col("q") <= labels[-1][0])
    summed = (grid.unionByName(moves).groupBy("facility", "q")
              .agg(F.max("quarter").alias("quarter"), *[F.sum(n).alias(n) for n in names]))
    so_far = Window.partitionBy("facility").orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    totals = summed.select("facility", "quarter", *[F.sum(n).over(so_far).alias(n) for n in names])
    active = F.col("new_patients") + F.col("transfers_in") - F.col("transferred_out") - F.col("died") - F.col("lost")
    return totals.select("facility", "quarter", "new_patients", "transfers_in", *EXITS, active.alias("active"), "undated_exits")


def cohort_retention(spark: SparkSession, root: str, cutoff: str = "2021-12-31",
                     months: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Where each year's enrolments are some months later, for patients followed that long by ``cutoff``."""
    rows = (Register(spark, root).patients.filter(F.col("enrol_date").isNotNull())
            .select("enrol_date", "enrol_year", "outcome", "outcome_dmy", F.explode(F.array(*map(F.lit, months))).alias("months"))
            .withColumn("horizon", F.add_months("enrol_date", F.col("months")))
            .filter(F.col("horizon") <= F.lit(dt.date.fromisoformat(cutoff))))
    coded = F.col("outcome").isin(*[code for codes in EXITS.values() for code in codes])
    by_then = F.col("outcome_dmy") <= F.col("horizon")
    state = F.lit("unknown")
    for name, codes in EXITS.items():
        state = F.when(F.col("outcome").isin(*codes) & by_then, name).otherwise(state)
    state = F.when((F.col("outcome") == OUTCOME_IN_CARE) | (coded & ~by_then), "in_care").otherwise(state)
    states = ["in_care", *EXITS, "unknown"]
    return (rows.withColumn("state", state).groupBy("enrol_year", "months")
            .agg(F.count(F.lit(1)).alias("enrolled"), *[count_where(F.col("state") == s).alias(s) for s in states])
            .withColumn("pct_in_care", percent(F.col("in_care"), F.col("enrolled"))))


def vl_suppression_register(spark: SparkSession, root: str, start: str = "2021-04-01", end: str = "2022-03-31") -> DataFrame:
    """Viral-load suppression steps per facility, counted from the register and from the line list side by side."""
    reg, first, last = Register(spark, root), *(F.lit(dt.date.fromisoformat(d)) for d in (start, end))
    seen = (reg.cleaned_with_repeats("vis").filter(F.col("visit_dmy").between(first, last))
            .select("patient", F.lit(True).alias("seen")).distinct())
    loads = latest_load(valued_loads(reg).filter(F.col("lab_dmy").between(first, last)))
    rows = (reg.patients.filter(F.col("outcome") == OUTCOME_IN_CARE).select("patient", "facility", "haart_dmy")
            .join(seen, "patient", "left").join(loads, "patient", "left"))
    register = cascade_with_total(rows, [("active", F.lit(True)), ("started", F.col("haart_dmy") < first), ("visited", F.col("seen")),
                                         ("vl_done", F.col("last_vl").isNotNull()), ("suppressed", F.col("last_vl") < 1000)])

    def long(counts: DataFrame, name: str) -> DataFrame:
        return counts.unpivot(["level", "facility"], list(SUPPRESSION_STEPS), "step", name)

    both = (long(register, "register_count").withColumn("list_count", F.lit(None).cast("long"))
            .unionByName(long(vl_cascade_12m(spark, root, start, end), "list_count")
                         .withColumn("register_count", F.lit(None).cast("long"))))
    paired = both.groupBy("level", "facility", "step").agg(F.max("register_count").alias("register_count"),
                                                           F.max("list_count").alias("list_count"))
    # A total exists even when a source has no active patient at all.
    return paired.select("level", "facility", "step", *[
        F.when(F.col("level") == "total", F.coalesce(n, F.lit(0))).otherwise(F.col(n)).alias(n)
        for n in ("register_count", "list_count")])
