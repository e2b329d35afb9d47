"""Plan shape of the patient-level jobs: no Python evaluation, no pairing of all rows."""

from __future__ import annotations

import pytest

from carecascade.plans import ahd, cleaning, labs, monitoring, regimens
from carecascade.plans.register import clean_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", [ahd.ahd_cascade, ahd.enrich_visits, ahd.ahd_cascade_by_facility,
                                 regimens.regimen_at_visit, regimens.regimen_snapshot, labs.lab_visit_band])
def test_plan_stays_in_the_jvm_without_cross_products(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan


def test_hot_patient_join_is_split_before_a_per_patient_aggregate(spark):
    """A patient owning most rows is split across tasks and the per-patient result stays exact."""
    from pyspark.sql import functions as F
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
           "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        visits = spark.range(0, 100000).select(
            F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("patient"),
            (F.col("id") % 3000).alias("day"))
        patients = spark.range(0, 500).select(F.col("id").cast("string").alias("patient"),
                                              (F.col("id") % 7).alias("attr")).unionByName(
            spark.createDataFrame([("hot", 3)], "patient string, attr long"))
        per_patient = (visits.join(patients, "patient", "inner").groupBy("patient")
                       .agg(F.max(F.struct("day", "attr")).alias("m"), F.count("*").alias("n")))
        rows = {r.patient: r for r in per_patient.collect()}
        plan = per_patient._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    want: dict[str, list[int]] = {}
    for i in range(100000):
        want.setdefault("hot" if i % 10 < 7 else str(i % 500), []).append(i % 3000)
    attr = {str(i): i % 7 for i in range(500)} | {"hot": 3}
    assert {p: (r.n, r.m.day, r.m.attr) for p, r in rows.items()} == \
        {p: (len(days), max(days), attr[p]) for p, days in want.items()}


@pytest.mark.parametrize("job", [cleaning.visit_missing_profile, cleaning.visit_duplicates, monitoring.care_flow])
def test_visits_are_dealt_out_before_they_are_grouped(spark, data_dir, job):
    """Rows that hardly repeat are not grouped within each part of the input, which would hold the part in memory."""
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "VISIT_DMY" in line)
    exchange = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
    assert not any("Aggregate" in line for line in plan[exchange:scan])


def test_long_courses_are_counted_without_a_row_per_patient_and_month(spark, data_dir):
    """Patients are grouped by course only; months appear once totals per facility and drug are known."""
    plan = regimens.drug_consumption(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    months = next(i for i, line in enumerate(plan) if "Generate explode(sequence(" in line)
    below = [line for line in plan[months:] if "Aggregate [" in line]
    assert "patient" not in below[0] and "month" in below[0]


def test_filtered_values_are_cleaned_once(spark):
    """A filter on cleaned columns uses their values, it doesn't clean the text again."""
    raw = spark.createDataFrame([("p", "2020-01-02", " 5"), ("p", "x", "6"), (None, "2020-01-03", "7")], "PATIENT string, LAB_DMY string, LAB_V string")
    kept = clean_table(raw, "lab").filter("patient is not null and lab_dmy between '2020-01-01' and '2020-12-31' and lab_v > 1")
    assert [tuple(map(str, r)) for r in kept.collect()] == [("p", "2020-01-02", "5.0")]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("RLIKE("), plan.count("regexp_extract(")) == (1, 1)
