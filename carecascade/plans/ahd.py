"""Advanced HIV disease (AHD) screening cascade.

Visits are enriched with five lab attachments (current CD4 in +-7 days, CrAg
and LAM in +-7 days of that CD4, the last viral load and a recent CD4 in
look-back bands), the appointment gap and any same-day transfer.  Eligible
visits in the report period then sort patients into five cohorts:

1. new ART initiations: visit on the ART start date as a new patient;
2. returnees: back more than 90 days after a missed appointment;
3. high viral load: last VL above 1000 copies;
4. no CD4: long-enrolled, never CD4-tested before the period;
5. other patients: in none of the above, judged at their latest visit.

All five are found in one per-patient aggregation over eligible visits (each
cohort's chosen visit is a ``max`` over a struct), so the enrichment plan runs
once and nothing gathers a patient's rows into one task.  The cascade counts
CD4, CrAg and LAM screening per cohort plus a total.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.codes import METHOD_NEW, OUTCOMES_TRANSFERRED_OUT
from carecascade.functions.derive import cd4_band, percent, quarter_label
from carecascade.operators.sequence import previous_appointments
from carecascade.plans.register import FREE_TEXT_COLUMNS, Register, free_text_results
from carecascade.session import output_root
from carecascade.sources.editions import Edition

VISIT_KEY = ["patient", "visit_dmy", "next_visit_dmy", "tb_status"]

NEW_INITIATIONS = "new art initiations"
RETURNEES = "returnees"
HIGH_VL = "high vl"
NO_CD4 = "patient with no cd4"
OTHERS = "Other patients"
TOTAL = "Total(patient)"
CATEGORIES = [NEW_INITIATIONS, RETURNEES, HIGH_VL, NO_CD4, OTHERS]
NAMED_COHORTS = CATEGORIES[:4]

COUNTS = ["eligible", "cd4_done", "cd4_lt200", "lam_done", "crag_done", "lam_pos", "crag_pos"]
RATIOS = {
    "pct_cd4_done": ("cd4_done", "eligible"),
    "pct_cd4_lt200": ("cd4_lt200", "cd4_done"),
    "pct_lam_done": ("lam_done", "cd4_lt200"),
    "pct_crag_done": ("crag_done", "cd4_lt200"),
    "pct_lam_pos": ("lam_pos", "lam_done"),
    "pct_crag_pos": ("crag_pos", "crag_done"),
}
CASCADE_COLUMNS = ["category", "eligible", "cd4_done", "pct_cd4_done", "cd4_lt200", "pct_cd4_lt200",
                   "lam_done", "pct_lam_done", "crag_done", "pct_crag_done", "lam_pos", "pct_lam_pos",
                   "crag_pos", "pct_crag_pos"]

ENRICHED_COLUMNS = ["patient", "visit_dmy", "next_visit_dmy", "tb_status", "facility", "birth_dmy", "haart_dmy",
                    "method_into_art", "transfer_in_dmy", "outcome", "outcome_dmy", "enrol_date", "cd4_date",
                    "cd4_value", "cd4_category", "crag_date", "crag_value", "tbm_date", "tbm_value",
                    "lastvl_date", "lastvl_value", "last3cd4_date", "last3cd4_value", "last_next_app",
                    "miss_app_days", "transfer", "vis_quarter"]
LINE_LIST_COLUMNS = ["folder_number", "facility", "visit_dmy", "next_visit_dmy", "birth_dmy", "haart_dmy",
                     "cd4_date", "cd4_value", "cd4_category", "crag_date", "crag_value", "tbm_date", "tbm_value",
                     "lastvl_date", "lastvl_value", "last3cd4_date", "last3cd4_value"]
# Fields carried with each chosen visit; the first three order visits (latest first) and tell a patient's visits apart.
VISIT_ORDER = ["visit_dmy", "next_visit_dmy", "tb_status"]
CHOSEN_FIELDS = [*VISIT_ORDER, "facility", "folder_number", "birth_dmy",
                 "haart_dmy", "enrol_date", "cd4_date", "cd4_value", "cd4_category", "crag_date", "crag_value",
                 "tbm_date", "tbm_value", "lastvl_date", "lastvl_value", "last3cd4_date", "last3cd4_value",
                 "miss_app_days"]
SCREENING_FIELDS = ["cd4_value", "crag_value", "tbm_value"]


@dataclass(frozen=True)
class CascadeRules:
    """Period and clinical rules of one cascade run (defaults: the general preset)."""

    start: dt.date = dt.date(2022, 1, 1)
    end: dt.date = dt.date(2022, 6, 30)
    cd4_band_days: int = 7
    reflex_band_days: int = 7
    vl_lookback_days: int = 360
    recent_cd4_days: int = 90
    min_age_days: int | None = 1825
    late_days: int = 90
    high_vl: float = 1000.0
    low_cd4: float = 200.0
    exclude_covered: bool = True
    exclude_returnees_from_high_vl: bool = True
    enrolled_before_days: int = 365

    def with_period(self, start: dt.date | str | None = None, end: dt.date | str | None = None) -> "CascadeRules":
        return replace(self, start=_as_date(start) or self.start, end=_as_date(end) or self.end)


GENERAL = CascadeRules()
# Site preset: calendar year, longer VL look-back, under-fives and covered visits kept.
SITE = CascadeRules(start=dt.date(2021, 1, 1), end=dt.date(2021, 12, 31), vl_lookback_days=390,
                    min_age_days=None, exclude_covered=False, exclude_returnees_from_high_vl=False)


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _lit(d: dt.date) -> Column:
    return F.lit(d)


def result_rank(lab_t: Column) -> Column:
    """Same-day order of qualitative results: ``+`` first, then ``-``, then anything else."""
    return F.when(lab_t == "+", 0).when(lab_t == "-", 1).otherwise(2)


# ---------------------------------------------------------------- enrichment

def lab_days(reg: Register, rules: CascadeRules | None = None, free_text: bool = True) -> DataFrame:
    """One row per patient, day and test (CD4A, RNA, CRAG, LAM) with that day's deciding result.

    Same-day conflicts are settled here as a partial aggregate: CD4 keeps the
    lowest value, VL the highest, CrAg and LAM ``+`` before ``-``.  With
    ``rules``, only the lab history the period's bands can reach is kept.
    Results typed as visit free text count too unless ``free_text`` is off.
    """
    labs = (reg.lab_rows if free_text else reg.cleaned_with_repeats("lab")).filter(
        F.col("patient").isNotNull() & F.col("lab_dmy").isNotNull()
        & ((F.col("lab_id").isin("CD4A", "RNA") & F.col("lab_v").isNotNull())
           | (F.col("lab_id").isin("CRAG", "LAM") & F.col("lab_t").isNotNull())))
    if rules is not None:
        reach = max(rules.vl_lookback_days, rules.recent_cd4_days, rules.cd4_band_days + rules.reflex_band_days)
        lo = _lit(rules.start - dt.timedelta(days=reach))
        hi = _lit(rules.end + dt.timedelta(days=rules.cd4_band_days + rules.reflex_band_days))
        labs = labs.filter(F.col("lab_dmy").between(lo, hi))
    best_text = F.min(F.struct(result_rank(F.col("lab_t")).alias("r"), F.col("lab_t").alias("t")))["t"]
    return labs.groupBy("patient", "lab_dmy", "lab_id").agg(
        F.min("lab_v").alias("vmin"), F.max("lab_v").alias("vmax"), best_text.alias("txt"))


def lab_attachments(days: DataFrame, labs: DataFrame, rules: CascadeRules, known: DataFrame | None = None) -> DataFrame:
    """Per ``(patient, visit_dmy)``: the five lab attachments of a visit day.

    Visit days and lab days go through one union and one shuffle on patient.
    A first window gives every CD4 day its latest CrAg and LAM within the
    reflex band; a second window, on the same partitioning and order, gives
    every visit day its latest CD4 (carrying that CrAg and LAM), last VL and
    recent CD4.  A partition holds at most a few rows per calendar day of one
    patient's history, whatever the number of rows that patient has.

    With the patients of the register in ``known``, the days are those of
    :func:`visit_days`: they keep their columns, the free-text results of known
    patients count as lab results, and ``previous_appointment`` is what the
    patient's visit day before had fixed.
    """
    kind = F.col("_kind")
    day = F.struct(*[c for c in days.columns if c != "patient"]).alias("_day")
    anchors = days.select("patient", F.col("visit_dmy").alias("_d"), F.lit("visit").alias("_kind"), day)
    events = labs.select("patient", F.col("lab_dmy").alias("_d"), F.col("lab_id").alias("_kind"), "vmin", "vmax", "txt")
    u = anchors.unionByName(events, allowMissingColumns=True)
    if known is not None:
        u = u.unionByName(known.select("patient", F.lit("patient").alias("_kind")), allowMissingColumns=True)
    # The row that makes a patient known has no date and comes before all others.
    u = u.withColumn("_t", F.coalesce(F.unix_date("_d"), F.lit(-10_000_000)))
    w = Window.partitionBy("patient").orderBy("_t")

    def latest(happened: Column, fields: list[Column], lo: int | None, hi: int) -> Column:
        # The latest event up to day +hi, kept only if it is not older than day +lo: a growing frame
        # that Spark evaluates incrementally, where a sliding one would rescan the band for every row.
        found = F.max(F.when(happened, F.struct(F.col("_d").alias("d"), *fields))).over(
            w.rangeBetween(Window.unboundedPreceding, hi))
        return found if lo is None else F.when(F.unix_date(found["d"]) >= F.col("_t") + lo, found)

    result = {test: F.when(kind == test, F.col("txt")) for test in ("CRAG", "LAM")}
    if known is not None:
        u = u.withColumn("_known", F.max(kind == "patient").over(w.rangeBetween(Window.unboundedPreceding, 0)))
        result = {test: F.coalesce(found, F.when(F.col("_known"), F.col("_day")[test])) for test, found in result.items()}
    r = rules.reflex_band_days
    for test, found in result.items():
        # A day can have both a lab result and a free-text one.
        seen = latest(found.isNotNull(), [(-result_rank(found)).alias("rank"), found.alias("v")], -r, r)
        u = u.withColumn(f"_{test}", F.when(kind == "CD4A", seen))
    b = rules.cd4_band_days
    cd4 = latest(kind == "CD4A", [F.col("vmin").alias("v"), F.col("_CRAG").alias("crag"), F.col("_LAM").alias("lam")], -b, b)
    vl = latest(kind == "RNA", [F.col("vmax").alias("v")], -rules.vl_lookback_days, -1)
    recent = latest(kind == "CD4A", [F.col("vmin").alias("v")], -rules.recent_cd4_days, -1)
    before = [] if known is None else [
        latest(kind == "visit", [F.col("_day.appointment").alias("v")], None, -1)["v"].alias("previous_appointment")]
    found = (u.select("patient", "_day", "_kind", cd4.alias("c"), vl.alias("l"), recent.alias("r3"), *before)
             .filter(kind == "visit"))
    return found.select(
        "patient", "_day.*",
        F.col("c.d").alias("cd4_date"), F.col("c.v").alias("cd4_value"),
        F.col("c.crag.d").alias("crag_date"), F.col("c.crag.v").alias("crag_value"),
        F.col("c.lam.d").alias("tbm_date"), F.col("c.lam.v").alias("tbm_value"),
        F.col("l.d").alias("lastvl_date"), F.col("l.v").alias("lastvl_value"),
        F.col("r3.d").alias("last3cd4_date"), F.col("r3.v").alias("last3cd4_value"), *found.columns[6:])


def same_day_transfer_flags(reg: Register) -> DataFrame:
    """Per patient and date: the facilities that day's transfers left from and went to."""
    tr = reg.cleaned("transfers").filter(F.col("patient").isNotNull() & F.col("transfer_dmy").isNotNull())
    return tr.groupBy("patient", F.col("transfer_dmy").alias("visit_dmy")).agg(
        F.collect_set("facility_from").alias("_from"), F.collect_set("facility_to").alias("_to"))


def transfer_label() -> Column:
    """``transfer out`` when a same-day transfer left the patient's facility, else ``transfer in`` when one went to it."""
    return (F.when(F.array_contains(F.col("_from"), F.col("facility")), F.lit("transfer out"))
            .when(F.array_contains(F.col("_to"), F.col("facility")), F.lit("transfer in")))


def visit_keys(reg: Register) -> DataFrame:
    """Distinct visit keys with a patient and a visit date, still partitioned by patient and day."""
    return reg.dated_visits(*VISIT_KEY)


def visit_days(reg: Register, rules: CascadeRules, period_only: bool = False) -> DataFrame:
    """One row per patient and day with visits, whatever their number: all that cohorts need to know of them.

    ``last`` is the day's last visit key, ``late`` its last one that came too late for the appointment of a key
    before it on that day, and ``first`` the one that follows the day before (null when it is the last one too).
    ``appointment`` is what the next visit day is held against; ``CRAG`` and ``LAM`` are results typed as free text.
    Visits are shuffled and sorted once for all of this.  With ``period_only``, days that are too early for the
    period's lab bands are left out, but for each patient's last one, of which only the appointment is given.
    """
    missing = {"_no_next": F.col("next_visit_dmy").isNull(), "_no_tb": F.col("tb_status").isNull()}
    order = ["_no_next", "next_visit_dmy", "_no_tb", "tb_status"]  # ascending with nulls last
    texts = {"CRAG": FREE_TEXT_COLUMNS[0], "LAM": FREE_TEXT_COLUMNS[1]}
    visits = reg.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull() & F.col("visit_dmy").isNotNull())
    reach = dt.timedelta(days=rules.cd4_band_days + rules.reflex_band_days)
    near = visits.filter(F.col("visit_dmy").between(_lit(rules.start - reach), _lit(rules.end + reach))) if period_only else visits
    key = F.struct("next_visit_dmy", "tb_status")
    within = Window.partitionBy("patient", "visit_dmy").orderBy(*order)
    keys = (near.select(*VISIT_KEY, *[c.alias(n) for n, c in missing.items()],
                        *[free_text_results(F.col(c)).alias(test) for test, c in texts.items()])
            .repartition("patient", "visit_dmy")
            .select("*", F.lag(key).over(within).alias("_before")))
    # A repeated key comes right after its first copy, which alone counts.
    counts = ~key.eqNullSafe(F.col("_before"))
    follows, before = F.col("_before").isNotNull(), F.col("_before.next_visit_dmy")
    key = F.struct("next_visit_dmy", "tb_status", follows.alias("follows"), before.alias("before"))
    days = keys.groupBy("patient", "visit_dmy").agg(
        F.max(F.when(counts, key)).alias("last"),
        F.max(F.when(counts & (F.datediff("visit_dmy", before) > rules.late_days), key)).alias("late"),
        F.max(F.when(~follows, key)).alias("first"),
        F.max(F.struct("_no_next", "next_visit_dmy"))["next_visit_dmy"].alias("appointment"),
        *[F.min(test).alias(test) for test in texts])  # "+" comes before "-"
    days = days.withColumn("first", F.when(F.col("last.follows"), F.col("first")))
    if not period_only:
        return days
    earlier = last_appointments(visits.filter(F.col("visit_dmy") < _lit(rules.start - reach)))
    return days.unionByName(earlier, allowMissingColumns=True)


def last_appointments(visits: DataFrame) -> DataFrame:
    """Each patient's last visit day with its last ``appointment``, null if a visit of that day fixed none.

    Both dates make up one number, the day first, so that Spark can take its maximum without sorting the visits.
    """
    base, none = 1_000_000, 9_999_999  # added to days since 1970, these are never negative and always below ``none``
    visited = F.unix_date("visit_dmy").cast("long") + base
    fixed = F.coalesce(F.unix_date("next_visit_dmy") + base, F.lit(none))
    both, day = F.col("_both"), F.expr(f"_both DIV {none + 1}")
    return (visits.groupBy("patient").agg(F.max(visited * (none + 1) + fixed).alias("_both"))
            .select("patient", F.date_from_unix_date((day - base).cast("int")).alias("visit_dmy"),
                    F.when(both % (none + 1) != none, F.date_from_unix_date((both % (none + 1) - base).cast("int"))).alias("appointment")))


def cohort_candidates(days: DataFrame, rules: CascadeRules) -> DataFrame:
    """The visit keys that a cohort can choose: each patient-day's last one, and its last late one.

    Cohorts take a patient's latest visit that meets their conditions, and all of
    these but lateness hold for whole days.  So a patient joins its attributes and
    goes into the per-patient aggregate with two rows a day at most, however many
    visits it has.
    """
    first = F.coalesce("first", F.col("last"))
    first_late = F.when(F.datediff("visit_dmy", "previous_appointment") > rules.late_days, first)
    late = F.greatest("late", first_late)
    chosen = F.explode(F.array_compact(F.array("last", F.when(~late.eqNullSafe(F.col("last")), late))))
    rest = [c for c in days.columns if c not in ("last", "late", "first", "appointment", "CRAG", "LAM", "previous_appointment")]
    last_next = F.when(F.col("k.follows"), F.col("k.before")).otherwise(F.col("previous_appointment"))
    return (days.select(*rest, "previous_appointment", chosen.alias("k"))
            .select(*rest, "k.next_visit_dmy", "k.tb_status", last_next.alias("last_next_app"))
            .withColumn("miss_app_days", F.datediff("visit_dmy", "last_next_app")))


def enrich(reg: Register, rules: CascadeRules = GENERAL, period_only: bool = False,
           candidates_only: bool = False) -> DataFrame:
    """Visit keys with patient attributes, appointment gap, five lab attachments and transfer.

    Gaps always use the whole visit history.  With ``period_only`` the keys
    are cut to the rules' period (and the age rule applied) before labs are
    attached, so only the needed lab history is read.  With ``candidates_only``
    keys that no cohort would choose are left out, and one pass over patients'
    days finds both gaps and lab results.
    """
    in_period = F.col("visit_dmy").between(_lit(rules.start), _lit(rules.end)) if period_only else F.lit(True)
    attrs = reg.patients.select("patient", "facility", "birth_dmy", "haart_dmy", "method_into_art",
                                "transfer_in_dmy", "outcome", "outcome_dmy", "enrol_date", "folder_number")
    if candidates_only:
        labs = lab_days(reg, rules if period_only else None, free_text=False)
        days = visit_days(reg, rules, period_only).join(same_day_transfer_flags(reg), ["patient", "visit_dmy"], "left")
        ev = cohort_candidates(lab_attachments(days, labs, rules, reg.patient_keys).filter(in_period), rules)
    else:
        reg.share_visits()
        distinct_keys = visit_keys(reg)
        days = distinct_keys.select("patient", "visit_dmy").filter(in_period)
        attached = lab_attachments(days.distinct(), lab_days(reg, rules if period_only else None), rules)
        # Day-level joins first (keys are already partitioned by patient and day), patient attributes last.
        ev = (previous_appointments(distinct_keys).filter(in_period).join(attached, ["patient", "visit_dmy"], "left")
              .join(same_day_transfer_flags(reg), ["patient", "visit_dmy"], "left"))
    ev = ev.join(attrs, "patient", "left")
    if period_only and rules.min_age_days is not None:
        ev = ev.filter(F.datediff(_lit(rules.start), F.col("birth_dmy")) >= rules.min_age_days)
    return (ev.withColumn("transfer", transfer_label())
            .drop("_from", "_to")
            .withColumn("cd4_category", cd4_band(F.col("cd4_value")))
            .withColumn("vis_quarter", quarter_label(F.col("visit_dmy"))))


def eligible(reg: Register, rules: CascadeRules = GENERAL) -> DataFrame:
    """Enriched visits in the period by patients old enough at its start."""
    return enrich(reg, rules, period_only=True)


# ---------------------------------------------------------------- cohorts

def never_tested_patients(reg: Register, before: dt.date) -> DataFrame:
    """Patients of the register with no valued CD4 dated strictly before ``before``."""
    # Free-text results are CrAg and LAM only, so the cleaned lab table holds every CD4.
    tested = (reg.cleaned_with_repeats("lab").filter((F.col("lab_id") == "CD4A") & F.col("lab_v").isNotNull()
                              & (F.col("lab_dmy") < _lit(before)))
              .select("patient").distinct())
    return reg.patient_keys.join(tested, "patient", "left_anti")


def first_cd4_dates(reg: Register) -> DataFrame:
    """Patients of the register (``_known``) with the date of their first valued CD4, null if they have none."""
    first = (reg.cleaned_with_repeats("lab").filter((F.col("lab_id") == "CD4A") & F.col("lab_v").isNotNull())
             .groupBy("patient").agg(F.min("lab_dmy").alias("_first_cd4")))
    return reg.patient_keys.withColumn("_known", F.lit(True)).join(first, "patient", "left")


def _chosen(fields: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in fields])


def cohort_visits(reg: Register, rules: CascadeRules = GENERAL) -> DataFrame:
    """``(category, patient, chosen visit fields...)``: each patient's visit for each cohort it is in."""
    return sort_into_cohorts(reg, enrich(reg, rules, period_only=True, candidates_only=True), rules, _lit(rules.start))


def sort_into_cohorts(reg: Register, ev: DataFrame, rules: CascadeRules, start: Column,
                      by: tuple[str, ...] = (), fields: list[str] = CHOSEN_FIELDS) -> DataFrame:
    """Cohorts of the enriched visits ``ev``, formed anew for each value of ``by``; ``start`` is the period's first day.

    One aggregation per patient finds every cohort's candidate visit; later
    cohorts then exclude patients of earlier ones.  ``fields`` of the chosen visit
    are returned, those of ``VISIT_ORDER`` first.
    """
    covered = F.col("last3cd4_value").isNotNull() & F.col("cd4_value").isNull()
    not_covered = ~covered if rules.exclude_covered else F.lit(True)
    is_new = ((F.col("visit_dmy") == F.col("haart_dmy")) & (F.col("method_into_art") == METHOD_NEW)
              & not_covered)
    not_on_transfer_in = F.coalesce(F.col("visit_dmy") != F.col("transfer_in_dmy"), F.lit(True))
    not_transferred_out = ~((F.col("visit_dmy") == F.col("outcome_dmy"))
                            & F.col("outcome").isin(*OUTCOMES_TRANSFERRED_OUT))
    is_returnee = (F.col("miss_app_days") > rules.late_days) & not_on_transfer_in & not_transferred_out
    is_high_vl = (F.col("lastvl_value") > rules.high_vl) & not_covered
    row = _chosen(fields)

    def pick(cond: Column) -> Column:
        return F.max(F.when(F.coalesce(cond, F.lit(False)), row))

    per_patient = ev.groupBy("patient", *by).agg(
        pick(is_new).alias("ni"),
        pick(is_returnee).alias("ret"),
        pick(is_high_vl).alias("hvl"),
        F.max(F.struct(F.col("cd4_date").alias("k"), row.alias("r")))["r"].alias("nc"),
        F.max(row).alias("latest"),
        F.first("enrol_date", ignorenulls=True).alias("_enrol"),
    )
    pp = (per_patient.join(first_cd4_dates(reg), "patient", "left")
          .withColumn("_never", F.col("_known") & F.coalesce(F.col("_first_cd4") >= start, F.lit(True))))
    hvl = F.col("hvl")
    if rules.exclude_returnees_from_high_vl:
        hvl = F.when(F.col("ret").isNull(), hvl)
    pp = pp.withColumn("hvl", hvl)
    long_enrolled = F.datediff(start, F.col("_enrol")) > rules.enrolled_before_days
    in_earlier = F.col("ni").isNotNull() | F.col("ret").isNotNull() | F.col("hvl").isNotNull()
    pp = pp.withColumn("nc", F.when(F.coalesce(F.col("_never"), F.lit(False)) & ~in_earlier
                                    & F.coalesce(long_enrolled, F.lit(False)), F.col("nc")))
    pp = pp.withColumn("latest", F.when(~in_earlier & F.col("nc").isNull(), F.col("latest")))
    tagged = F.explode(F.array(*[F.struct(F.lit(label).alias("category"), F.col(c).alias("v"))
                                 for label, c in zip(CATEGORIES, ["ni", "ret", "hvl", "nc", "latest"])]))
    return (pp.select("patient", *by, tagged.alias("t"))
            .filter(F.col("t.v").isNotNull())
            .select(F.col("t.category").alias("category"), "patient", *by, "t.v.*"))


def cascade_counts(cohorts: DataFrame, by: list[str] | None = None, rules: CascadeRules = GENERAL) -> DataFrame:
    """Per cohort (and ``by``): screening counts and percentages, plus a total row per group."""
    by = list(by or [])
    low = F.col("cd4_value") < rules.low_cd4
    counts = {
        "eligible": F.lit(True),
        "cd4_done": F.col("cd4_value").isNotNull(),
        "cd4_lt200": low,
        "lam_done": low & F.col("tbm_value").isNotNull(),
        "crag_done": low & F.col("crag_value").isNotNull(),
        "lam_pos": low & (F.col("tbm_value") == "+"),
        "crag_pos": low & (F.col("crag_value") == "+"),
    }
    aggs = [F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in counts.items()]
    # One aggregate gives the per-cohort rows and the per-group total rows.
    both = (cohorts.groupingSets([[*[F.col(c) for c in by], F.col("category")], [F.col(c) for c in by]],
                                 *by, "category")
            .agg(F.grouping("category").alias("_total"), *aggs)
            .withColumn("category", F.when(F.col("_total") == 1, F.lit(TOTAL)).otherwise(F.col("category")))
            .drop("_total"))
    no_base = F.col("category").isin(OTHERS, TOTAL)
    both = both.withColumn("eligible", F.when(~no_base, F.col("eligible")))
    for name, (num, den) in RATIOS.items():
        both = both.withColumn(name, percent(F.col(num), F.col(den)))
    return both.select(*by, *CASCADE_COLUMNS)


def category_order(col: Column) -> Column:
    """Display rank of a cascade category."""
    return F.array_position(F.array(*[F.lit(c) for c in CATEGORIES + [TOTAL]]), col)


# ---------------------------------------------------------------- jobs

def enrich_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit key of the whole history with its lab attachments, gap and transfer."""
    return enrich(Register(spark, root), GENERAL).select(*ENRICHED_COLUMNS)


def eligible_visits(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Enriched visits in the report period by patients at least five years old at its start."""
    rules = GENERAL.with_period(start, end)
    return eligible(Register(spark, root), rules).select(
        "patient", "visit_dmy", "next_visit_dmy", "tb_status", "cd4_value", "crag_value", "tbm_value",
        "lastvl_value", "last3cd4_value", "miss_app_days")


def never_tested(spark: SparkSession, root: str, start: str = "2022-01-01") -> DataFrame:
    """Patients with no valued CD4 result before the period start."""
    return never_tested_patients(Register(spark, root), dt.date.fromisoformat(start))


def _cohort(spark: SparkSession, root: str, category: str, cols: list[str],
            rules: CascadeRules = GENERAL) -> DataFrame:
    rows = cohort_visits(Register(spark, root), rules)
    return rows.filter(F.col("category") == category).select("patient", *cols)


def new_initiations(spark: SparkSession, root: str) -> DataFrame:
    """Patients starting ART in the period as new patients, not covered by a recent CD4."""
    return _cohort(spark, root, NEW_INITIATIONS, ["visit_dmy", "cd4_value", "crag_value", "tbm_value"])


def returnees(spark: SparkSession, root: str) -> DataFrame:
    """Patients back more than 90 days after a missed appointment during the period."""
    return _cohort(spark, root, RETURNEES, ["visit_dmy", "miss_app_days", "cd4_value", "crag_value", "tbm_value"])


def high_viral_load(spark: SparkSession, root: str) -> DataFrame:
    """Non-returnees whose last viral load before a period visit exceeds 1000 copies."""
    return _cohort(spark, root, HIGH_VL, ["visit_dmy", "lastvl_value", "cd4_value", "crag_value", "tbm_value"])


def no_cd4(spark: SparkSession, root: str) -> DataFrame:
    """Long-enrolled patients never CD4-tested before the period, in no earlier cohort."""
    return _cohort(spark, root, NO_CD4, ["visit_dmy", "enrol_date", "cd4_date", "cd4_value", "crag_value",
                                         "tbm_value"])


def other_patients(spark: SparkSession, root: str) -> DataFrame:
    """Eligible patients in none of the named cohorts, at their latest period visit."""
    return _cohort(spark, root, OTHERS, ["visit_dmy", "cd4_value", "crag_value", "tbm_value"])


def ahd_cascade(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Flagship AHD cascade: screening counts and percentages per cohort plus a total row."""
    rules = GENERAL.with_period(start, end)
    out = cascade_counts(cohort_visits(Register(spark, root), rules), rules=rules)
    return out.orderBy(category_order(F.col("category")))


def ahd_cascade_trend(spark: SparkSession, root: str) -> DataFrame:
    """The screening cascade for every half-year with an eligible visit, in one pass over the history.

    Cohorts are formed anew for each half-year: age, time since enrolment and
    earlier CD4 tests are judged at its first day.
    """
    reg, visited = Register(spark, root), F.col("visit_dmy")
    first_month = F.when(F.month(visited) <= 6, 1).otherwise(7)
    ev = (enrich(reg, GENERAL, candidates_only=True).withColumn("_half_start", F.make_date(F.year(visited), first_month, F.lit(1)))
          .filter(F.datediff("_half_start", "birth_dmy") >= GENERAL.min_age_days))
    cohorts = sort_into_cohorts(reg, ev, GENERAL, F.col("_half_start"), ("_half_start",), VISIT_ORDER + SCREENING_FIELDS)
    half = F.concat(F.date_format("_half_start", "yyyy"), F.when(F.month("_half_start") == 1, "-H1").otherwise("-H2"))
    return cascade_counts(cohorts.withColumn("half_year", half), ["half_year"])


def ahd_cascade_by_facility(spark: SparkSession, root: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """The AHD cascade per facility under the site rules."""
    rules = SITE.with_period(start, end)
    out = cascade_counts(cohort_visits(Register(spark, root), rules), by=["facility"], rules=rules)
    return out.orderBy(F.col("facility").asc_nulls_last(), category_order(F.col("category")))


def line_lists(cohorts: DataFrame) -> DataFrame:
    """Rows of the four named cohorts with their export columns."""
    return (cohorts.filter(F.col("category").isin(*NAMED_COHORTS))
            .select("category", "patient", *LINE_LIST_COLUMNS))


def ahd_line_lists(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Patient lists of the four named AHD cohorts for clinical follow-up."""
    rules = GENERAL.with_period(start, end)
    return line_lists(cohort_visits(Register(spark, root), rules))


def patients_seen_count(reg: Register, rules: CascadeRules = GENERAL) -> DataFrame:
    """Exact number of distinct patients visiting in the period, after the age rule."""
    v = (reg.cleaned_with_repeats("vis").filter(F.col("visit_dmy").between(_lit(rules.start), _lit(rules.end)))
         .filter(F.col("patient").isNotNull()).select("patient").distinct())
    if rules.min_age_days is not None:
        old_enough = F.datediff(_lit(rules.start), F.col("birth_dmy")) >= rules.min_age_days
        v = v.join(reg.patients.filter(old_enough), "patient", "left_semi")
    return v.agg(F.count(F.lit(1)).alias("patients"))


def patients_seen(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct patients with a visit in the period, under-fives excluded."""
    return patients_seen_count(Register(spark, root), GENERAL.with_period(start, end))


# Parent of each per-category node, and the count that is its base.
FLOW_EDGES = [
    ("cd4_done", "eligible", "eligible"),
    ("cd4_lt200", "cd4_done", "cd4_done"),
    ("lam_done", "cd4_lt200", "cd4_lt200"),
    ("lam_pos", "lam_done", "lam_done"),
    ("crag_done", "cd4_lt200", "cd4_lt200"),
    ("crag_pos", "crag_done", "crag_done"),
]


def flow_nodes(cascade: DataFrame, seen: DataFrame) -> DataFrame:
    """Flow-chart nodes ``(node, parent, numerator, denominator, pct)`` of a cascade.

    The seen count travels to the cascade rows through a window over the
    handful of summary rows, so no join is needed.
    """
    rows = (cascade.select("category", *COUNTS, F.lit(None).cast("long").alias("_seen"))
            .unionByName(seen.select(F.lit(None).cast("string").alias("category"),
                                     *[F.lit(None).cast("long").alias(c) for c in COUNTS],
                                     F.col("patients").cast("long").alias("_seen"))))
    rows = rows.withColumn("_seen", F.max("_seen").over(Window.partitionBy(F.lit(0))))
    nodes = [F.struct(F.concat(F.col("category"), F.lit("|eligible")).alias("node"),
                      F.lit("seen").alias("parent"), F.col("eligible").alias("numerator"),
                      F.col("_seen").alias("denominator"))]
    for measure, parent, base in FLOW_EDGES:
        nodes.append(F.struct(F.concat(F.col("category"), F.lit("|" + measure)).alias("node"),
                              F.concat(F.col("category"), F.lit("|" + parent)).alias("parent"),
                              F.col(measure).alias("numerator"), F.col(base).alias("denominator")))
    per_category = (rows.filter(F.col("category").isNotNull())
                    .select(F.explode(F.array(*nodes)).alias("n")).select("n.*"))
    root_node = seen.select(F.lit("seen").alias("node"), F.lit(None).cast("string").alias("parent"),
                            F.col("patients").cast("long").alias("numerator"),
                            F.lit(None).cast("long").alias("denominator"))
    out = root_node.unionByName(per_category)
    return out.withColumn("pct", percent(F.col("numerator"), F.col("denominator")))


def ahd_flow(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The cascade's flow-chart nodes as numerator, denominator and percentage rows."""
    rules = GENERAL.with_period(start, end)
    reg = Register(spark, root)
    cascade = cascade_counts(cohort_visits(reg, rules), rules=rules)
    return flow_nodes(cascade, patients_seen_count(reg, rules))


def report_folder(spark: SparkSession, out: str | None, run_date: str) -> str:
    """Folder of one dated report run."""
    return f"{output_root(spark, out)}/ahd_report/run_date={run_date}"


def cohort_folder_name(category: str) -> str:
    """Folder name of a cohort's line list."""
    return "line_list_" + "".join(ch if ch.isalnum() else "_" for ch in category.lower()).strip("_")


def ahd_report(spark: SparkSession, root: str, run_date: str | None = None, out: str | None = None,
               start: str | None = None, end: str | None = None) -> DataFrame:
    """Whole flagship run published under a dated folder, replacing an earlier run of that date.

    The chosen cohort visits are computed once and written as a table of the
    report; the cascade table and one line list per named cohort are made from
    it.  All are published together, so readers (``read_edition``) see the earlier
    run until this one is complete.  Returns the cascade counts.
    """
    rules = GENERAL.with_period(start, end)
    run_date = run_date or dt.date.today().isoformat()
    report = Edition(spark, report_folder(spark, out, run_date))
    cohorts = report.write("cohort_visits", cohort_visits(Register(spark, root), rules))
    cascade = report.write("cascade", cascade_counts(cohorts, rules=rules))
    lists = line_lists(cohorts)
    for category in NAMED_COHORTS:
        report.write(cohort_folder_name(category), lists.filter(F.col("category") == category))
    report.publish()
    return cascade.select("category", *COUNTS).orderBy(category_order(F.col("category")))


def latest_cd4_distribution(spark: SparkSession, root: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Each patient's latest CD4 in the period (same-day ties: lowest), counted by band."""
    rules = GENERAL.with_period(start, end)
    cd4 = (Register(spark, root).labs_of("CD4A")
           .filter(F.col("lab_v").isNotNull() & F.col("lab_dmy").between(_lit(rules.start), _lit(rules.end))))
    latest = cd4.groupBy("patient").agg(F.max(F.struct("lab_dmy", (-F.col("lab_v")).alias("neg")))["neg"].alias("neg"))
    return (latest.select(cd4_band(-F.col("neg")).alias("cd4_category"))
            .groupBy("cd4_category").agg(F.count(F.lit(1)).alias("patients")))


def appointment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For every visit key, the previous appointment and days late (or early)."""
    return previous_appointments(visit_keys(Register(spark, root))).select(
        *VISIT_KEY, "last_next_app", "miss_app_days")


def same_day_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Visit keys labelled ``transfer out``/``transfer in`` when a transfer falls on the visit day."""
    reg = Register(spark, root)
    keys = (reg.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull()).select(*VISIT_KEY).distinct()
            .join(reg.patients.select("patient", "facility"), "patient", "left"))
    return (keys.join(same_day_transfer_flags(reg), ["patient", "visit_dmy"], "left")
            .select(*VISIT_KEY, "facility", transfer_label().alias("transfer")))
