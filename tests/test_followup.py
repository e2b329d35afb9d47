"""Follow-up jobs: hand-worked rows, and laws that hold on whole data folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from carecascade.plans import ahd, followup, linelist
from tests.rawdata import day, patient, write_register


def test_missed_appointments(spark, tmp_path):
    visit = {"VISIT_DMY": "2022-01-01"}
    folder = write_register(tmp_path / "r", {
        "pat": [patient(p) for p in "abcd"] + [patient("e", OUTCOME="10")],
        "vis": [{"PATIENT": "a", **visit, "NEXT_VISIT_DMY": day("2022-06-30", -91)},
                {"PATIENT": "a", "VISIT_DMY": "2022-07-02", "NEXT_VISIT_DMY": "2022-08-01"},
                {"PATIENT": "b", **visit, "NEXT_VISIT_DMY": day("2022-06-30", -90)}, {"PATIENT": "c", **visit},
                {"PATIENT": "e", **visit, "NEXT_VISIT_DMY": "2022-01-09"}],
        "lab": [{"PATIENT": "a", "LAB_ID": "RNA", "LAB_DMY": "2022-01-01", "LAB_V": v} for v in ("20", "900", "LDL")]})
    got = followup.missed_appointment_list(spark, folder).collect()
    assert [(r.patient, r.days_overdue, r.last_vl) for r in got] == [("a", 91, 900.0)]


def test_cohort_states(spark, tmp_path):
    start = {"HAART_DMY": "2020-11-30"}
    rows = [patient("1", **start), patient("2", **start, OUTCOME="40", OUTCOME_DMY="2021-02-28"),
            patient("3", **start, OUTCOME="11", OUTCOME_DMY="2021-03-01"), patient("4", **start, OUTCOME="30"),
            patient("5", HAART_DMY="2021-10-01")]
    folder = write_register(tmp_path / "r", {"pat": rows})
    got = {(r.enrol_year, r.months): r for r in followup.cohort_retention(spark, folder).collect()}
    assert set(got) == {(2020, 3), (2020, 6), (2020, 12)}
    three, six = got[2020, 3], got[2020, 6]
    assert (three.enrolled, three.in_care, three.lost, three.died, three.unknown, three.pct_in_care) == (4, 2, 1, 0, 1, 50.0)
    assert (six.in_care, six.lost, six.died, six.unknown) == (1, 1, 1, 1)
    active = {r.quarter: r for r in followup.active_cohort(spark, folder).collect()}
    assert len(active) == 32
    assert (active["2020-Q3"].active, active["2020-Q4"].active, active["2021-Q1"].active, active["2022-Q4"].active) == (0, 4, 2, 3)
    assert active["2021-Q1"].undated_exits == 1


def test_laws_on_a_whole_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cohort = followup.active_cohort(spark, folder)
    assert cohort.filter("active < 0").count() == 0
    assert cohort.groupBy("facility").count().filter("count <> 32").count() == 0
    both = followup.vl_suppression_register(spark, folder).cache()
    listed = linelist.vl_cascade_12m(spark, folder).filter("level = 'total'").first()
    total = {r.step: r for r in both.filter("level = 'total'").collect()}
    assert [total[s].list_count for s in followup.SUPPRESSION_STEPS] == [listed[s] for s in followup.SUPPRESSION_STEPS]
    counts = [total[s].register_count for s in followup.SUPPRESSION_STEPS]
    assert counts == sorted(counts, reverse=True) and counts[0] > 0


def test_trend_holds_the_default_period(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    half = ahd.ahd_cascade_trend(spark, folder).filter(F.col("half_year") == "2022-H1").drop("half_year")
    assert sorted(map(str, half.collect())) == sorted(map(str, ahd.ahd_cascade(spark, folder).collect()))
