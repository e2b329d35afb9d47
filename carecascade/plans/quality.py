"""Data-quality audits of the register: folder dates, diagnosis dates, enrolment and transfer dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.codes import METHOD_NEW, METHOD_TRANSFER_IN
from carecascade.functions.derive import folder_date, month_label, quarter_label
from carecascade.operators.summaries import indicator_counts
from carecascade.plans.register import Register


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def folder_date_mismatch(spark: SparkSession, root: str, since: str = "2021-01-01", weeks: int = 12) -> DataFrame:
    """Per facility and ART-start quarter: patients whose folder date is over ``weeks`` weeks from ART start."""
    pats = Register(spark, root).patients.filter(F.col("haart_dmy") >= F.lit(_date(since)))
    fd = folder_date(F.col("folder_number"))
    gap = F.abs(F.datediff(fd, F.col("haart_dmy")))
    return indicator_counts(pats.withColumn("quarter", quarter_label(F.col("haart_dmy"))), ["facility", "quarter"], {
        "patients": F.lit(True), "mismatch": gap > weeks * 7, "no_folder_date": fd.isNull()})


def missing_diagnosis(spark: SparkSession, root: str, since: str = "2021-01-01") -> DataFrame:
    """Per facility and ART-start quarter: visit rows of patients with no HIV diagnosis date."""
    vis = Register(spark, root).visits.filter(F.col("haart_dmy") >= F.lit(_date(since)))
    return indicator_counts(vis.withColumn("quarter", quarter_label(F.col("haart_dmy"))), ["facility", "quarter"], {
        "rows": F.lit(True), "no_hivp": F.col("hivp_dmy").isNull()})


def diagnosis_completeness(spark: SparkSession, root: str, since: str = "2021-01-01") -> DataFrame:
    """New patients on ART per facility and start month, with and without a diagnosis date."""
    pats = Register(spark, root).patients.filter((F.col("method_into_art") == METHOD_NEW) & (F.col("haart") == "1")
                                                 & (F.col("haart_dmy") >= F.lit(_date(since))))
    return indicator_counts(pats.withColumn("month", month_label(F.col("haart_dmy"))), ["facility", "month"], {
        "with_hivp": F.col("hivp_dmy").isNotNull(), "without_hivp": F.col("hivp_dmy").isNull()})


def enrolment_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per enrolment year: counts exposing inconsistent ART, transfer-in and first-visit dates."""
    pats = Register(spark, root).patients
    tin = F.col("method_into_art") == METHOD_TRANSFER_IN
    new = F.col("method_into_art") == METHOD_NEW
    return indicator_counts(pats, ["enrol_year"], {
        "art_before_tin": tin & (F.col("haart_dmy") < F.col("transfer_in_dmy")),
        "transfers_in": tin,
        "frsvis_before_art": F.col("frsvis_dmy") < F.col("haart_dmy"),
        "new_patients": new,
        "new_no_frsvis": new & F.col("frsvis_dmy").isNull(),
    })


def transfer_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Transferred-in patients whose ART start differs from their transfer-in date."""
    pats = Register(spark, root).patients
    return (pats.filter((F.col("method_into_art") == METHOD_TRANSFER_IN) & F.col("haart_dmy").isNotNull()
                        & F.col("transfer_in_dmy").isNotNull() & (F.col("haart_dmy") != F.col("transfer_in_dmy")))
            .select("patient", "facility", "haart_dmy", "transfer_in_dmy"))
