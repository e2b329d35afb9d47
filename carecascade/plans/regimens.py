"""Drug regimen reconstruction from single-drug ART episodes.

A regimen is the set of known drugs taken together, written in canonical
order (TDF, D4T, AZT, ABC, 3TC, FTC, EFV, NVP, LPV, ATV, DRV, DTG) and joined
with ``/``.  Regimens are rebuilt per drug episode, per visit (drugs active on
the visit day), and as the current regimen (drugs still open).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.codes import OUTCOME_IN_CARE
from carecascade.functions.derive import (age_band_ceiling, age_band_floor, age_type, art_years_band,
                                          canonical_drug_list, canonical_regimen, quarter_label,
                                          start_group, years_ceiling, years_floor)
from carecascade.operators.sequence import top_per_key
from carecascade.operators.summaries import frequency_table
from carecascade.operators.temporal import Attachment, active_items, attach_latest, best_per_day
from carecascade.plans.followup import EXITS
from carecascade.plans.register import Register
from carecascade.sources.exports import load_line_list
from carecascade.sources.register import table_path

AGE_BANDS_FLOOR = ["<5", "5-9", "10-14", "15-19", ">19"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def episodes(reg: Register, as_of: dt.date) -> DataFrame:
    """One row per patient drug episode ``(start, end)`` with its drugs and ceiling ages."""
    grouped = (reg.drugs.filter(F.col("art_sd_dmy").isNotNull())
               .groupBy("patient", "art_sd_dmy", "art_ed_dmy")
               .agg(F.collect_set("drug").alias("_drugs"), F.max("birth_dmy").alias("birth_dmy")))
    age = years_ceiling(F.col("birth_dmy"), F.lit(as_of))
    age_start = years_ceiling(F.col("birth_dmy"), F.col("art_sd_dmy"))
    return grouped.select(
        "patient", "art_sd_dmy", "art_ed_dmy",
        canonical_drug_list(F.col("_drugs")).alias("drugs"),
        quarter_label(F.col("art_sd_dmy")).alias("start_quarter"),
        F.year("art_sd_dmy").alias("start_year"),
        age.alias("age"), age_band_ceiling(age).alias("age_band"),
        age_start.alias("age_at_start"), start_group(age_start).alias("start_group"))


def regimens_at_visits(reg: Register, start: dt.date, end: dt.date) -> DataFrame:
    """``(patient, visit_dmy, regimen, counting)`` from drugs active on each visit day in the period."""
    # Exact repeated visit rows cannot change the distinct visit days, so they are not removed first.
    visits = (reg.cleaned_with_repeats("vis")
              .filter(F.col("patient").isNotNull() & F.col("visit_dmy").between(F.lit(start), F.lit(end)))
              .select("patient", "visit_dmy").distinct())
    known = reg.drugs.filter(F.col("drug").isNotNull())
    active = active_items(visits, known, ["patient"], "visit_dmy", "drug", "art_sd_dmy", "art_ed_dmy")
    regimen = canonical_drug_list(F.collect_set("drug"))
    return (active.groupBy("patient", "visit_dmy").agg(regimen.alias("regimen"))
            .withColumn("counting", F.length("regimen")))


def regimen_spans(drugs: DataFrame) -> DataFrame:
    """Each patient's longest spans of days on one set of drugs, from ``drugs`` (patient, drug, art_sd_dmy, art_ed_dmy).

    Drugs can change only on days when an episode starts or ends, so the drugs
    taken on those days tell the whole history.
    """
    taken = drugs.filter(F.col("patient").isNotNull() & F.col("drug").isNotNull() & F.col("art_sd_dmy").isNotNull()
                         & (F.col("art_ed_dmy").isNull() | (F.col("art_ed_dmy") > F.col("art_sd_dmy"))))
    days = (taken.select("patient", F.explode(F.array("art_sd_dmy", "art_ed_dmy")).alias("start_dmy"))
            .filter("start_dmy is not null").distinct())
    active = active_items(days, taken, ["patient"], "start_dmy", "drug", "art_sd_dmy", "art_ed_dmy")
    history = Window.partitionBy("patient").orderBy("start_dmy")
    # The days themselves, without a drug, keep those on which the patient stops all drugs.
    return (active.unionByName(days.withColumn("drug", F.lit(None).cast("string")))
            .groupBy("patient", "start_dmy").agg(canonical_drug_list(F.collect_set("drug")).alias("regimen"))
            .withColumn("before", F.lag("regimen").over(history)).filter(~F.col("regimen").eqNullSafe(F.col("before")))
            .withColumn("end_dmy", F.lead("start_dmy").over(history)).filter("regimen is not null")
            .withColumn("previous_regimen", F.lag("regimen").over(history))
            .select("patient", "start_dmy", "end_dmy", "regimen", "previous_regimen"))


def current_regimens(reg: Register) -> DataFrame:
    """Each patient's distinct open known drugs as a regimen, with the latest start among them."""
    open_known = reg.drugs.filter(F.col("art_ed_dmy").isNull() & F.col("drug").isNotNull())
    return open_known.groupBy("patient").agg(
        canonical_drug_list(F.collect_set("drug")).alias("regimen"),
        F.max("art_sd_dmy").alias("start_dmy"))


def snapshot(reg: Register, as_of: dt.date) -> DataFrame:
    """Current regimen with latest visit, appointment, last VL, ages and years on ART."""
    current = current_regimens(reg)
    vis = reg.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull()).select("patient", "visit_dmy", "next_visit_dmy")
    last_visit = (top_per_key(vis, ["patient"], [F.col("visit_dmy"), F.col("next_visit_dmy")])
                  .withColumnRenamed("visit_dmy", "last_visit_dmy"))
    pats = reg.patients.select("patient", "birth_dmy", "haart_dmy", "outcome", "facility")
    base = current.join(last_visit, "patient", "left").join(pats, "patient", "left")
    vl = best_per_day(reg.labs_of("RNA").filter(F.col("lab_v").isNotNull()),
                      ["patient"], "lab_dmy", ["lab_v"], [-F.col("lab_v")])
    found = attach_latest(last_visit.select("patient", "last_visit_dmy"), ["patient"], "last_visit_dmy",
                          [Attachment("vl", vl, "lab_dmy", ("lab_v",), -365, 0, (("lab_v", "last_vl"),))])
    age = years_floor(F.col("birth_dmy"), F.lit(as_of))
    on_art = years_floor(F.col("haart_dmy"), F.lit(as_of))
    return (base.join(found.drop("vl_date"), ["patient", "last_visit_dmy"], "left")
            .select("patient", "regimen", "start_dmy", "last_visit_dmy", "next_visit_dmy", "last_vl",
                    age.alias("age"), age_band_floor(age).alias("age_band"), age_type(age).alias("age_type"),
                    on_art.alias("years_on_art"), art_years_band(on_art).alias("art_band"),
                    "outcome", "facility"))


def _band_rank(col: Column, bands: list[str]) -> Column:
    pos = F.array_position(F.array(*[F.lit(b) for b in bands]), col)
    return F.when(col.isNull(), F.lit(len(bands) + 1)).otherwise(pos)


# ---------------------------------------------------------------- jobs

def drug_episodes(spark: SparkSession, root: str, as_of: str = "2021-12-31") -> DataFrame:
    """Patient drug episodes with combined drugs, start quarter and ceiling ages."""
    return episodes(Register(spark, root), _date(as_of))


def regimen_at_visit(spark: SparkSession, root: str, start: str = "2021-01-01", end: str = "2021-12-31") -> DataFrame:
    """The regimen each patient was on at each visit of the period."""
    return regimens_at_visits(Register(spark, root), _date(start), _date(end))


def regimen_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's treatment history as successive regimens, to follow switches between drug lines."""
    return regimen_spans(Register(spark, root).cleaned_with_repeats("art"))


def drug_consumption(spark: SparkSession, root: str, first_year: int = 2015, last_year: int = 2022) -> DataFrame:
    """Patients, patient-days and starts of each drug per facility and month, from which medicines are ordered.

    Episodes of a drug that overlap or adjoin are first joined into one course.  A
    course only states where it begins and ends: running totals per facility and
    drug give the months between, so long courses cost no more than short ones.
    """
    begin, end = F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year + 1, 1, 1))
    exit_day = F.when(F.col("outcome").isin(*[code for codes in EXITS.values() for code in codes]), F.col("outcome_dmy"))
    taken = (Register(spark, root).drugs_with("outcome_dmy").filter(F.col("drug").isNotNull() & F.col("art_sd_dmy").isNotNull())
             .withColumn("until", F.least("art_ed_dmy", exit_day, end)).filter(F.col("until") > F.col("art_sd_dmy"))
             .groupBy("patient", "facility", "drug", F.col("art_sd_dmy").alias("from")).agg(F.max("until").alias("until")))
    history = Window.partitionBy("patient", "drug").orderBy("from")
    reached = F.max("until").over(history.rowsBetween(Window.unboundedPreceding, -1))
    courses = (taken.withColumn("begins", F.coalesce(F.col("from") > reached, F.lit(True)).cast("int"))
               .withColumn("course", F.sum("begins").over(history))
               .groupBy("patient", "facility", "drug", "course").agg(F.min("from").alias("from"), F.max("until").alias("until"))
               .withColumns({"earlier_from": F.lag("from").over(history), "earlier_until": F.lag("until").over(history)})
               .filter(F.col("until") > begin))
    opening = F.greatest("from", begin)
    first, last = F.trunc(opening, "month"), F.trunc(F.date_sub("until", 1), "month")
    # In its first month a patient may already count, and may already have started, with the course before.
    again = F.coalesce(F.col("earlier_until") > first, F.lit(False))
    starts = (F.col("from") >= begin) & ~F.coalesce(F.col("earlier_from") >= first, F.lit(False))

    def change(month: Column, running: int, again: Column, unused: Column, started: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(running).alias("running"), again.cast("int").alias("again"),
                        unused.alias("unused"), started.cast("int").alias("started"))

    after, none = F.add_months(last, 1), F.lit(0)
    changes = F.explode(F.array(change(first, 1, again, F.datediff(opening, first), starts),
                                change(last, 0, none, F.datediff(after, "until"), none), change(after, -1, none, none, none)))
    months = Window.partitionBy("facility", "drug").orderBy("month")
    totals = (courses.select("facility", "drug", changes.alias("c")).groupBy("facility", "drug", "c.month")
              .agg(*[F.sum(f"c.{n}").alias(n) for n in ("running", "again", "unused", "started")])
              .withColumn("running", F.sum("running").over(months)).withColumn("next", F.lead("month").over(months))
              .filter("running > 0").withColumn("changed", F.col("month"))
              .withColumn("month", F.explode(F.expr("sequence(changed, add_months(next, -1), interval 1 month)"))))

    def here(name: str) -> Column:
        return F.when(F.col("month") == F.col("changed"), F.col(name)).otherwise(0)

    length = F.datediff(F.add_months("month", 1), "month")
    return totals.select("facility", F.date_format("month", "yyyy-MM").alias("month"), "drug",
                         (F.col("running") - here("again")).alias("patients"),
                         (F.col("running") * length - here("unused")).alias("patient_days"), here("started").alias("started"))


def current_regimen(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's current regimen from still-open drugs."""
    return current_regimens(Register(spark, root))


def regimen_snapshot(spark: SparkSession, root: str, as_of: str = "2021-12-31") -> DataFrame:
    """Per patient: current regimen, latest visit, last viral load, ages and years on ART."""
    return snapshot(Register(spark, root), _date(as_of))


def in_care_by_age(spark: SparkSession, root: str, as_of: str = "2021-12-31") -> DataFrame:
    """Frequency table of in-care patients on a current regimen by age band."""
    snap = snapshot(Register(spark, root), _date(as_of)).filter(F.col("outcome") == OUTCOME_IN_CARE)
    return frequency_table(snap, "age_band", _band_rank(F.col("age_band"), AGE_BANDS_FLOOR))


def in_care_by_regimen(spark: SparkSession, root: str, as_of: str = "2021-12-31") -> DataFrame:
    """Frequency table of in-care patients by canonical current regimen."""
    snap = snapshot(Register(spark, root), _date(as_of)).filter(F.col("outcome") == OUTCOME_IN_CARE)
    return frequency_table(snap, "regimen", F.col("regimen").asc_nulls_last())


def canonical_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Prescribed regimens of the line list in canonical drug order, rows per regimen."""
    ll = load_line_list(spark, table_path(root, "line_list", "parquet"))
    return (ll.select(canonical_regimen(F.col("last_art_prescription_code")).alias("regimen"))
            .groupBy("regimen").agg(F.count(F.lit(1)).alias("rows")))


def open_episode_pairs(drugs: DataFrame) -> DataFrame:
    """Each open drug episode with the patient's other open episodes begun on or before it.

    The output is one row per pair, so its size is that of the answer; the
    join is an equi-join on patient with the start-date condition as residual.
    """
    opened = (drugs.filter(F.col("art_ed_dmy").isNull())
              .select("patient", "art_id", "art_sd_dmy").distinct())
    a = opened.alias("a")
    b = opened.select("patient", F.col("art_id").alias("other_art_id"),
                      F.col("art_sd_dmy").alias("other_art_sd_dmy")).alias("b")
    cond = [(F.col("a.patient") == F.col("b.patient")),
            (F.col("b.other_art_sd_dmy") <= F.col("a.art_sd_dmy")),
            ~(F.col("b.other_art_id").eqNullSafe(F.col("a.art_id"))
              & F.col("b.other_art_sd_dmy").eqNullSafe(F.col("a.art_sd_dmy")))]
    return a.join(b, cond, "left").select("a.patient", "a.art_id", "a.art_sd_dmy", "b.other_art_id",
                                          "b.other_art_sd_dmy")


def concurrent_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of open drug episodes of a patient, the partner begun on or before."""
    return open_episode_pairs(Register(spark, root).drugs)
