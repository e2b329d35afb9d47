"""Programme monitoring: who stays in care, which tests are owed, what becomes of high viral loads, and TB cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.codes import METHOD_NEW, OUTCOME_IN_CARE, OUTCOMES_TRANSFERRED_OUT
from carecascade.functions.derive import quarter_label
from carecascade.functions.text import cleaned_sql, first_number
from carecascade.operators.sequence import top_per_key
from carecascade.plans.ahd import HIGH_VL, NEW_INITIATIONS, NO_CD4, RETURNEES
from carecascade.plans.enrolment import tb_episodes
from carecascade.plans.followup import EXITS, count_where, last_visits
from carecascade.plans.regimens import regimen_timeline
from carecascade.plans.register import Register

# Days after an appointment until a patient counts as interrupted.
GRACE_DAYS = 90
HIGH_LOAD = 1000
# Results that state a load too low to measure.
UNDETECTABLE = ("ldl", "tnd", "indetectable")
FLOWS = ["opening", "new_patients", "returned", "died", "transferred_out", "interrupted", "in_care"]


# ---------------------------------------------------------------- patients in care per quarter

def quarter_number(day: Column) -> Column:
    """Quarters counted from year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def care_flow(spark: SparkSession, root: str, first_year: int = 2015, last_year: int = 2022) -> DataFrame:
    """Quarterly balance of patients in care per facility, judged by their visits.

    Each visit day keeps a patient in care until the next one, or until its
    appointment is ``GRACE_DAYS`` past, so it covers the ends of some quarters.
    Being in care at both ends, or at one end only, then tells the patient's part
    in a quarter's balance.
    """
    reg, first, last = Register(spark, root), first_year * 4, last_year * 4 + 3
    facts = reg.patients.select("patient", "facility", "outcome", "outcome_dmy")
    visits = (reg.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull() & F.col("visit_dmy").isNotNull())
              .select("patient", "visit_dmy", "next_visit_dmy", "tb_status").repartition("patient", "visit_dmy"))
    # One row per patient and day, so a window over a patient holds at most a row for each calendar day.
    days = top_per_key(visits, ["patient", "visit_dmy"], [F.col("next_visit_dmy"), F.col("tb_status")])
    history = Window.partitionBy("patient").orderBy("visit_dmy")
    left = F.when(F.col("outcome").isin(*EXITS["died"], *OUTCOMES_TRANSFERRED_OUT), F.col("outcome_dmy"))
    horizon = F.lit(dt.date(last_year + 1, 1, 1))  # appointments can lie in a far future
    until = F.least(F.lead("visit_dmy").over(history), F.date_add(F.least(F.coalesce("next_visit_dmy", "visit_dmy"), horizon), GRACE_DAYS + 1))
    spans = (days.select("patient", "visit_dmy", until.alias("until"), F.first("visit_dmy").over(history).alias("first_visit"))
             .join(facts, "patient")
             .withColumn("from", F.greatest(quarter_number(F.col("visit_dmy")), F.lit(first - 1)))
             .withColumn("to", F.least(quarter_number(F.least("until", left)) - 1, F.lit(last))))
    ends = spans.filter(F.col("from") <= F.col("to")).withColumn("q", F.explode(F.sequence("from", "to")))
    # The end of a quarter is also the opening of the next.
    sides = F.explode(F.array(F.struct(F.col("q"), F.lit(False).alias("opens")), F.struct((F.col("q") + 1).alias("q"), F.lit(True).alias("opens"))))
    states = (ends.select("patient", "facility", "outcome", "outcome_dmy", "first_visit", sides.alias("s"))
              .groupBy("patient", "facility", "outcome", "outcome_dmy", "first_visit", "s.q")
              .agg(F.max("s.opens").alias("opened"), F.max(~F.col("s.opens")).alias("closed"))
              .filter(F.col("q").between(first, last)))
    joined, gone = F.col("closed") & ~F.col("opened"), F.col("opened") & ~F.col("closed")
    new = quarter_number(F.col("first_visit")) >= F.col("q")
    dated = F.coalesce(quarter_number(F.col("outcome_dmy")) <= F.col("q"), F.lit(False))
    died, moved = (dated & F.coalesce(F.col("outcome").isin(*codes), F.lit(False)) for codes in (EXITS["died"], OUTCOMES_TRANSFERRED_OUT))
    counts = dict(zip(FLOWS, [F.col("opened"), joined & new, joined & ~new, gone & died, gone & moved, gone & ~died & ~moved, F.col("closed")]))
    flows = states.groupBy("facility", "q").agg(*[count_where(c).alias(n) for n, c in counts.items()])
    grid = facts.select("facility").distinct().select(
        "facility", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("q"), *[F.lit(0).cast("long").alias(n) for n in FLOWS])
    quarter = F.format_string("%d-Q%d", F.floor(F.col("q") / 4), F.col("q") % 4 + 1)
    return (grid.unionByName(flows).groupBy("facility", "q").agg(*[F.sum(n).alias(n) for n in FLOWS])
            .select("facility", quarter.alias("quarter"), *FLOWS))


# ---------------------------------------------------------------- owed tests

def tests_due(spark: SparkSession, root: str, as_of: str = "2022-06-30") -> DataFrame:
    """Patients in care who are owed a viral load, CD4, CrAg or LAM test on a day.

    All a patient's results go into one aggregate, which keeps the latest viral load
    and CD4 and the days of recent CrAg and LAM tests.
    """
    reg, day = Register(spark, root), F.lit(dt.date.fromisoformat(as_of))
    patients = reg.patients.filter(F.col("outcome") == OUTCOME_IN_CARE).select(
        "patient", "folder_number", "facility", "haart_dmy", "method_into_art", "enrol_date")
    age, test, value = F.datediff(day, "lab_dmy"), F.col("lab_id"), F.col("lab_v")
    cd4 = (test == "CD4A") & value.isNotNull()

    def days_of(name: str) -> Column:
        near = (test == name) & F.col("lab_t").isNotNull() & (age <= GRACE_DAYS + 7)
        return F.collect_set(F.when(near, F.col("lab_dmy")))

    results = reg.lab_rows.filter(F.col("lab_dmy") <= day).groupBy("patient").agg(
        F.max(F.when((test == "RNA") & (age <= 360), F.struct("lab_dmy", "lab_v"))).alias("load"),
        F.min(F.when(cd4 & (age <= GRACE_DAYS), F.struct(age.alias("age"), value.alias("value")))).alias("cd4"),
        F.max(cd4).alias("tested"), days_of("CRAG").alias("crag"), days_of("LAM").alias("lam"))
    people = patients.join(last_visits(reg, day), "patient").join(results, "patient", "left")

    def since(column: str) -> Column:
        return F.datediff(day, column)

    def owed(days: str) -> Column:
        near = F.exists(days, lambda d: F.abs(F.datediff(d, F.date_sub(day, F.col("cd4.age")))) <= 7)
        return F.coalesce((F.col("cd4.value") < 200) & ~near, F.lit(False))

    reason = (F.when(F.col("cd4").isNotNull(), None)
              .when((F.col("method_into_art") == METHOD_NEW) & since("haart_dmy").between(0, GRACE_DAYS), NEW_INITIATIONS)
              .when(since("next_visit_dmy") > GRACE_DAYS, RETURNEES)
              .when(F.col("load.lab_v") > HIGH_LOAD, HIGH_VL)
              .when(~F.coalesce("tested", F.lit(False)) & (since("enrol_date") > 365), NO_CD4))
    vl_due = F.coalesce((since("haart_dmy") > 360) & F.col("load").isNull(), F.lit(False))
    return (people.select("patient", "folder_number", "facility", "next_visit_dmy", vl_due.alias("vl_due"),
                          reason.alias("cd4_reason"), owed("crag").alias("crag_due"), owed("lam").alias("lam_due"))
            .filter(F.col("vl_due") | F.col("cd4_reason").isNotNull() | F.col("crag_due") | F.col("lam_due")))


# ---------------------------------------------------------------- high viral loads

def daily_loads(reg: Register) -> DataFrame:
    """(patient, day, load): each day's highest viral load; results stated as undetectable are 0."""
    columns = ["patient", "lab_dmy", "lab_id", "lab_v"]
    trimmed, typed = zip(*[cleaned_sql(c, "date" if c == "lab_dmy" else "text") for c in columns])
    result = F.col("lab_v")
    load = F.when(F.lower(result).isin(*UNDETECTABLE), 0.0).otherwise(first_number(result))
    return (reg.raw("lab").selectExpr(*trimmed).selectExpr(*typed)
            .filter((F.col("lab_id") == "RNA") & F.col("patient").isNotNull() & F.col("lab_dmy").isNotNull())
            .groupBy("patient", F.col("lab_dmy").alias("day")).agg(F.max(load).alias("load")).filter("load is not null"))


def high_vl_followup(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of high viral load with its repeat tests, its end and the change of regimen after it.

    A spell runs from a load over ``HIGH_LOAD`` to the next one under it.  Windows
    over a patient hold one row for each day with a result.
    """
    reg = Register(spark, root)
    history = Window.partitionBy("patient").orderBy("day")
    high = F.when(F.col("load") > HIGH_LOAD, True).when(F.col("load") < HIGH_LOAD, False)
    is_open = F.coalesce(F.last("high", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    marked = (daily_loads(reg).withColumn("high", high).withColumn("open", is_open)
              .withColumn("opens", F.coalesce(F.col("high") & ~F.col("open"), F.lit(False)))
              .withColumn("spell", F.sum(F.col("opens").cast("int")).over(history)))
    later = F.col("open")
    spells = (marked.filter(F.col("open") | F.col("opens")).groupBy("patient", "spell").agg(
        F.min("day").alias("start_dmy"), F.max(F.when(F.col("opens"), F.col("load"))).alias("start_vl"),
        F.min(F.when(later, F.col("day"))).alias("next_test_dmy"), F.count_if(later).alias("tests"),
        F.max("load").alias("peak_vl"), F.max(F.when(~F.col("high"), F.col("day"))).alias("suppressed_dmy")))
    regimens = (regimen_timeline(spark, root).groupBy("patient")
                .agg(F.array_sort(F.collect_list(F.struct("start_dmy", "end_dmy", "regimen"))).alias("spans")))
    start = F.col("start_dmy")
    held = F.filter("spans", lambda s: (s["start_dmy"] <= start) & (s["end_dmy"].isNull() | (s["end_dmy"] > start)))
    switch = F.get(F.filter("spans", lambda s: (s["start_dmy"] > start) & (s["regimen"] != F.col("regimen"))), F.lit(0))
    return (spells.join(reg.patients.select("patient", "facility"), "patient", "left").join(regimens, "patient", "left")
            .withColumn("regimen", F.get(held, F.lit(0))["regimen"]).withColumn("switch", switch)
            .select("patient", "facility", "start_dmy", "start_vl", "next_test_dmy", "tests", "peak_vl", "suppressed_dmy",
                    "regimen", F.col("switch.start_dmy").alias("switch_dmy"), F.col("switch.regimen").alias("switch_regimen")))


# ---------------------------------------------------------------- tuberculosis

def tb_report(spark: SparkSession, root: str) -> DataFrame:
    """TB treatment cohorts per facility and registration quarter, with the timing of HIV treatment."""
    reg = Register(spark, root)
    visited = (reg.cleaned_with_repeats("vis_tb").select("patient", "episode_id").distinct().withColumn("visited", F.lit(True)))
    began, ended, art = F.col("tb_start_dmy"), F.col("tb_end_dmy"), F.col("haart_dmy")
    before = F.coalesce(art <= began, F.lit(False))
    during = F.coalesce((art > began) & (ended.isNull() | (art <= ended)), F.lit(False))
    started = began.isNotNull()
    return (tb_episodes(reg).join(visited, ["patient", "episode_id"], "left")
            .join(reg.patients.select("patient", "facility", "haart_dmy"), "patient", "left")
            .groupBy("facility", F.when(F.col("reg_dmy").isNotNull(), quarter_label(F.col("reg_dmy"))).alias("quarter"), "tb_outcome")
            .agg(F.count(F.lit(1)).alias("episodes"), F.count("visited").alias("visited"), F.count_if(started).alias("started"),
                 F.count_if(started & before).alias("art_before"), F.count_if(started & during).alias("art_during"),
                 F.count_if(started & ~before & ~during).alias("art_not"), F.avg(F.datediff(ended, began)).alias("mean_days")))
