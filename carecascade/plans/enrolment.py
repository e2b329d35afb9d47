"""Enrolment, retention and transfers, plus patient-level labelled views.

Enrolment date is the transfer-in date for transferred-in patients and the
ART start for new ones.  Transfers are classified as in or out of the
patient's own facility and banded by months since enrolment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.codes import (GENDER_LABELS, HAART_LABELS, METHOD_LABELS, METHOD_NEW, METHOD_TRANSFER_IN,
                               OUTCOME_DEATH_UNKNOWN_LINK, OUTCOME_IN_CARE, OUTCOME_LABELS)
from carecascade.functions.derive import (folder_date, folder_tail, month_band, months_365, quarter_label,
                                          year_label)
from carecascade.operators.sequence import previous_appointments, top_per_key
from carecascade.operators.summaries import to_long
from carecascade.plans.ahd import visit_keys
from carecascade.plans.register import Register

MONTH_BANDS = ["0-6M", "6-12M", ">12M"]
TRANSFER_OUT = "transfer out"
TRANSFER_IN = "transfer in"


def _date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _label(codebook: dict[str, str], col: str):
    mapping = F.create_map(*[F.lit(x) for pair in codebook.items() for x in pair])
    return F.try_element_at(mapping, F.col(col))


# ---------------------------------------------------------------- patient views

def labelled(reg: Register) -> DataFrame:
    """Patient register with coded fields shown as labels (unknown codes give null)."""
    return reg.patients.select(
        "patient",
        _label(GENDER_LABELS, "gender").alias("gender_label"),
        _label(HAART_LABELS, "haart").alias("haart_label"),
        _label(OUTCOME_LABELS, "outcome").alias("outcome_label"),
        _label(METHOD_LABELS, "method_into_art").alias("method_label"))


def labelled_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients with gender, ART status, outcome and entry method as labels."""
    return labelled(Register(spark, root))


def folder_dates(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment month encoded in each patient's folder number, and the folder's tail."""
    pats = Register(spark, root).patients.filter(F.col("folder_number").isNotNull())
    return pats.select("patient", "folder_number", folder_date(F.col("folder_number")).alias("folder_date"),
                       folder_tail(F.col("folder_number")).alias("folder_tail"))


def is_referral() -> Column:
    """Whether a folder number marks a short-term hospital referral: it starts with ``CP`` or ends with ``/CP``."""
    return F.col("folder_number").startswith("CP") | F.col("folder_number").endswith("/CP")


def referral_patients(reg: Register, facility: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Short-term hospital referrals at ``facility``."""
    pats = reg.patients.filter((F.col("facility") == facility.strip()) & is_referral())
    if start is not None:
        pats = pats.filter(F.col("enrol_date") >= F.lit(start))
    if end is not None:
        pats = pats.filter(F.col("enrol_date") <= F.lit(end))
    return pats.select("patient", "folder_number", "enrol_date", "facility")


def referral_cohort(spark: SparkSession, root: str, facility: str = "HGR Tembeli",
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """Short-term hospital referrals of one facility, marked by their folder number."""
    return referral_patients(Register(spark, root), facility, _date(start), _date(end))


def referral_report(spark: SparkSession, root: str, start: str = "2016-01-01", end: str = "2021-12-31") -> DataFrame:
    """What short-term hospital referrals do per facility, quarter and cohort: ART starts, visits and transfers.

    Each count goes by its own date.  Visits and transfers are reduced to
    distinct ones before they meet the patients.
    """
    reg, group = Register(spark, root), ["facility", "quarter", "cohort"]
    people = reg.patients.filter(is_referral()).select("patient", "facility", "cohort", "haart_dmy", "method_into_art")

    def dated(rows: DataFrame, day: str) -> DataFrame:
        return (rows.filter(F.col(day).between(F.lit(_date(start)), F.lit(_date(end))))
                .withColumn("quarter", quarter_label(F.col(day))))

    starts = dated(people, "haart_dmy").groupBy(*group).agg(
        F.count(F.lit(1)).alias("art_starts"), F.count_if(F.col("method_into_art") == METHOD_NEW).alias("new_patients"),
        F.count_if(F.col("method_into_art") == METHOD_TRANSFER_IN).alias("transferred_in"))
    seen = (dated(reg.cleaned_with_repeats("vis"), "visit_dmy").select("patient", "quarter").distinct()
            .join(people, "patient").groupBy(*group).agg(F.count(F.lit(1)).alias("patients_seen")))
    leaves = F.coalesce(F.col("facility_from") == F.col("facility"), F.lit(False))
    moves = (dated(reg.cleaned_with_repeats("transfers"), "transfer_dmy")
             .select("patient", "transfer_dmy", "facility_from", "facility_to", "quarter").distinct()
             .join(people, "patient").groupBy(*group)
             .agg(F.count_if(leaves).alias("transfers_out"),
                  F.count_if(~leaves & (F.col("facility_to") == F.col("facility"))).alias("transfers_in")))
    counts = ["art_starts", "new_patients", "transferred_in", "patients_seen", "transfers_out", "transfers_in"]
    together = starts.unionByName(seen, allowMissingColumns=True).unionByName(moves, allowMissingColumns=True)
    return (together.groupBy(*group).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .filter(F.greatest(*counts) > 0))


def patients_in_care(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose latest outcome is in care."""
    pats = Register(spark, root).patients
    return pats.filter(F.col("outcome") == OUTCOME_IN_CARE).select("patient", "facility", "enrol_date")


def surviving_cohort_visits(spark: SparkSession, root: str, cutoff: str = "2022-03-31") -> DataFrame:
    """Visits of patients on ART by the cutoff whose outcome is known and not death of unknown link."""
    vis = Register(spark, root).visits
    return (vis.filter((F.col("haart_dmy") <= F.lit(_date(cutoff))) & F.col("outcome").isNotNull()
                       & (F.col("outcome") != OUTCOME_DEATH_UNKNOWN_LINK))
            .select("patient", "visit_dmy", "next_visit_dmy", "haart_dmy", "outcome", "facility"))


def tb_episodes(reg: Register) -> DataFrame:
    """One row per patient and TB episode, the latest registered."""
    return top_per_key(reg.cleaned_with_repeats("tb").filter(F.col("patient").isNotNull() & F.col("episode_id").isNotNull())
                       .select("patient", "episode_id", "reg_dmy", "tb_start_dmy", "tb_end_dmy", "tb_outcome"),
                       ["patient", "episode_id"], [F.col("reg_dmy")])


def tb_visits(reg: Register) -> DataFrame:
    """TB visits with their episode's dates and outcome and the patient's facility."""
    vt = (reg.cleaned("vis_tb").filter(F.col("patient").isNotNull())
          .select("patient", "episode_id", "visit_dmy", "next_visit_dmy").distinct())
    return (vt.join(tb_episodes(reg), ["patient", "episode_id"], "left")
            .join(reg.patients.select("patient", "facility"), "patient", "left")
            .select("patient", "episode_id", "visit_dmy", "next_visit_dmy", "reg_dmy", "tb_start_dmy",
                    "tb_end_dmy", "tb_outcome", "facility"))


def tb_visit_episodes(spark: SparkSession, root: str) -> DataFrame:
    """TB visits with their episode's registration, treatment dates and outcome."""
    return tb_visits(Register(spark, root))


# ---------------------------------------------------------------- enrolment

def enrolments(reg: Register) -> DataFrame:
    """``(grain, period, method_into_art, enrolments)`` per quarter and method, quarter, and year.

    The patient table is aggregated once to quarter and method; the coarser
    grains are sums of that small result.
    """
    pats = reg.patients.filter(F.col("enrol_date").isNotNull())
    fine = pats.groupBy(quarter_label(F.col("enrol_date")).alias("quarter"),
                        year_label(F.col("enrol_date")).alias("year"), "method_into_art") \
        .agg(F.count(F.lit(1)).alias("enrolments"))
    by_method = fine.select(F.lit("quarter_method").alias("grain"), F.col("quarter").alias("period"),
                            "method_into_art", "enrolments") \
        .groupBy("grain", "period", "method_into_art").agg(F.sum("enrolments").alias("enrolments"))
    by_quarter = fine.groupBy(F.col("quarter").alias("period")).agg(F.sum("enrolments").alias("enrolments")) \
        .select(F.lit("quarter").alias("grain"), "period", F.lit(None).cast("string").alias("method_into_art"),
                "enrolments")
    by_year = fine.groupBy(F.col("year").alias("period")).agg(F.sum("enrolments").alias("enrolments")) \
        .select(F.lit("year").alias("grain"), "period", F.lit(None).cast("string").alias("method_into_art"),
                "enrolments")
    return by_method.unionByName(by_quarter).unionByName(by_year) \
        .withColumn("enrolments", F.col("enrolments").cast("long"))


def enrolment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments per quarter and entry method, per quarter, and per year."""
    return enrolments(Register(spark, root))


# ---------------------------------------------------------------- transfers

def classified_transfers(reg: Register) -> DataFrame:
    """Distinct transfers with direction relative to the patient's facility and months since enrolment."""
    tr = reg.cleaned("transfers").filter(F.col("patient").isNotNull())
    pats = reg.patients.select("patient", "facility", "transfer_in_dmy", "method_into_art", "enrol_date")
    t = tr.join(pats, "patient", "left")
    same = F.col("facility_from") == F.col("facility_to")
    cat = (F.when(same & (F.col("transfer_dmy") > F.col("transfer_in_dmy")), F.lit(TRANSFER_OUT))
           .when(same & (F.col("method_into_art") == METHOD_TRANSFER_IN), F.lit(TRANSFER_IN))
           .when(F.col("facility_from") == F.col("facility"), F.lit(TRANSFER_OUT))
           .when(F.col("facility_to") == F.col("facility"), F.lit(TRANSFER_IN)))
    months = months_365(F.col("enrol_date"), F.col("transfer_dmy"))
    return t.select("patient", "transfer_dmy", "facility_from", "facility_to", "episode_id",
                    cat.alias("trans_cat"), months.alias("months"), month_band(months).alias("month_band"))


def classify_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer classified as in or out, with months since enrolment and their band."""
    return classified_transfers(Register(spark, root))


def hiv_only_transfers(reg: Register) -> DataFrame:
    """Classified transfers not belonging to a started TB episode of the same patient."""
    tb = (reg.cleaned("tb").filter(F.col("tb_start_dmy").isNotNull())
          .select("patient", "episode_id").distinct())
    return classified_transfers(reg).join(tb, ["patient", "episode_id"], "left_anti")


def hiv_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that do not belong to a TB episode of the same patient."""
    return hiv_only_transfers(Register(spark, root)).select(
        "patient", "transfer_dmy", "episode_id", "trans_cat", "month_band")


def transfer_out_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per enrolment year: enrolments and transfer-out events per month band, in long form."""
    reg = Register(spark, root)
    pats = reg.patients.filter(F.col("enrol_year").isNotNull()).select("patient", "enrol_year")
    totals = pats.groupBy("enrol_year").agg(F.count(F.lit(1)).alias("total_enrol"))
    outs = (hiv_only_transfers(reg).filter(F.col("trans_cat") == TRANSFER_OUT)
            .join(pats, "patient", "inner")
            .groupBy("enrol_year").pivot("month_band", MONTH_BANDS).count())
    wide = totals.join(outs, "enrol_year", "left")
    long = to_long(wide, ["enrol_year"], ["total_enrol", *MONTH_BANDS])
    return long.withColumn("value", F.col("value").cast("long"))


def repeat_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Patients with more than one transfer in the same direction."""
    t = classified_transfers(Register(spark, root))
    return (t.groupBy("trans_cat", "patient").agg(F.count(F.lit(1)).alias("transfers"))
            .filter(F.col("transfers") > 1))


# ---------------------------------------------------------------- retention

def cohort_last_visit(spark: SparkSession, root: str, start: str = "2016-01-01", end: str = "2021-12-31",
                      lag_months: int = 3) -> DataFrame:
    """Per patient and report year (dates shifted back ``lag_months``): latest visit and its gap."""
    reg = Register(spark, root)
    lo, hi = F.lit(_date(start)), F.lit(_date(end))
    # Only a day's last visit can be a year's latest; a patient is joined with a row a day, however many visits it has.
    gaps = top_per_key(previous_appointments(visit_keys(reg)), ["patient", "visit_dmy"],
                       [F.col("next_visit_dmy"), F.col("tb_status")])
    pats = reg.patients.select("patient", "enrol_date")
    shifted_visit = F.add_months(F.col("visit_dmy"), -lag_months)
    shifted_enrol = F.add_months(F.col("enrol_date"), -lag_months)
    rows = (gaps.join(pats, "patient", "inner")
            .filter(shifted_visit.between(lo, hi) & shifted_enrol.between(lo, hi))
            .withColumn("report_year", F.year(shifted_visit))
            .select("patient", "report_year", "visit_dmy", "next_visit_dmy", "tb_status", "miss_app_days",
                    "enrol_date"))
    latest = top_per_key(rows, ["patient", "report_year"],
                         [F.col("visit_dmy"), F.col("next_visit_dmy"), F.col("tb_status")])
    return latest.select("patient", "report_year", "visit_dmy", "next_visit_dmy", "miss_app_days", "enrol_date")


# ---------------------------------------------------------------- trends

def enrolment_points(reg: Register) -> DataFrame:
    """Quarterly enrolments per facility as trend points ``(facility, quarter, x, y)``, x = 4*year + quarter."""
    pats = reg.patients.filter(F.col("enrol_date").isNotNull())
    return pats.groupBy("facility", quarter_label(F.col("enrol_date")).alias("quarter"),
                        (F.year("enrol_date") * 4 + F.quarter("enrol_date")).alias("x")) \
        .agg(F.count(F.lit(1)).alias("y"))


def enrolment_quadratic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Degree-two least-squares trend of quarterly enrolments per facility, as fitted values."""
    from carecascade.operators.trends import quadratic_trend
    pts = enrolment_points(Register(spark, root))
    return quadratic_trend(pts, ["facility"], "x", "y").select("facility", "quarter", "x", "y", "fitted")


def enrolment_loess_trend(spark: SparkSession, root: str, span: float = 0.75) -> DataFrame:
    """Local quadratic (loess) trend of quarterly enrolments per facility, as fitted values."""
    from carecascade.operators.trends import loess_trend
    pts = enrolment_points(Register(spark, root))
    return loess_trend(pts, ["facility"], "x", "y", span).select("facility", "quarter", "x", "y", "fitted")
