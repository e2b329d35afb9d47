"""Hand-worked results of single jobs, on small rows made up for each test."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carecascade.operators.trends import loess_trend
from carecascade.plans import ahd, cleaning, enrolment, hospital, labs, register
from tests.rawdata import patient, write_register


def test_study_field_keeps_the_word_null(spark, tmp_path):
    values = ["POS12A3", " NEG ", "NULL", "", None, "Pos160"]
    folder = write_register(tmp_path / "r", {"study": [{"CRAG": v} for v in values]})
    got = {(r.crag, r.cragresult, r.cragres) for r in hospital.study_crag_split(spark, folder).collect()}
    assert got == {("POS12A3", "POS", "12A"), ("NEG", "NEG", None), ("NULL", "NULL", None), (None, None, None),
                   ("Pos160", "Pos", "160")}


def test_results_that_differ_only_in_episode_are_both_matched(spark, tmp_path):
    lab = {"PATIENT": "1", "LAB_DMY": "2021-03-02", "LAB_ID": "CD4A", "LAB_V": "150"}
    folder = write_register(tmp_path / "r", {
        "pat": [patient("1")], "vis": [{"PATIENT": "1", "VISIT_DMY": "2021-03-01"}, {"PATIENT": "1", "VISIT_DMY": "2020-01-01"}],
        "lab": [{**lab, "EPISODE_ID": "1"}, {**lab, "EPISODE_ID": "2"}, {**lab, "EPISODE_ID": "2"}]})
    got = sorted((str(r.visit_dmy), r.lab_v) for r in labs.lab_visit_band(spark, folder).fillna(0.0).collect())
    assert got == [("2020-01-01", 0.0), ("2021-03-01", 150.0), ("2021-03-01", 150.0)]


def test_flow_has_a_node_for_every_step_of_every_category(spark):
    counts = {"eligible": 8, "cd4_done": 4, "cd4_lt200": 2, "lam_done": 1, "crag_done": 2, "lam_pos": 0, "crag_pos": 1}
    columns = ["category", *ahd.COUNTS]
    rows = [(ahd.RETURNEES, *[counts[c] for c in ahd.COUNTS]),
            (ahd.OTHERS, None, *[counts[c] for c in ahd.COUNTS[1:]])]
    cascade = spark.createDataFrame(rows, ", ".join(f"`{c}` {'string' if c == 'category' else 'long'}" for c in columns))
    got = {r.node: tuple(r)[1:] for r in ahd.flow_nodes(cascade, spark.createDataFrame([(16,)], "patients long")).collect()}
    assert len(got) == 1 + 2 * 7
    assert got["seen"] == (None, 16, None, None)
    assert got[f"{ahd.RETURNEES}|eligible"] == ("seen", 8, 16, 50.0)
    assert got[f"{ahd.OTHERS}|eligible"] == ("seen", None, 16, None)
    assert got[f"{ahd.RETURNEES}|crag_pos"] == (f"{ahd.RETURNEES}|crag_done", 1, 2, 50.0)


def test_missing_profile_counts_nulls_after_cleaning(spark, tmp_path):
    rows = [{"PATIENT": "1", "VISIT_DMY": "2021-02-30"}, {"PATIENT": "2", "VISIT_DMY": "2021-02-03", "TB_STATUS": " NULL "}]
    folder = write_register(tmp_path / "r", {"vis": rows})
    profile = {r[0]: r[1] for r in cleaning.visit_missing_profile(spark, folder).collect()}
    assert (profile["patient"], profile["visit_dmy"], profile["tb_status"]) == (0, 1, 2)


def test_loess_follows_a_parabola_and_gives_null_for_a_lone_point(spark):
    points = [("a", i, float(i * i - 3 * i)) for i in range(12)] + [("b", 4, 1.0)]
    got = loess_trend(spark.createDataFrame(points, "f string, x int, y double"), ["f"], "x", "y").collect()
    for r in got:
        assert r.fitted is None if r.f == "b" else r.fitted == pytest.approx(r.y, abs=1e-6)


def scans(df, table: str) -> int:
    """How often the final plan reads a table."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count(f"/{table}.parquet")


def test_measured_results_do_not_read_visits(spark, data_dir):
    for job in (labs.cd4_summary, labs.lab_volume, labs.lab_reconciliation):
        assert scans(job(spark, f"{data_dir}/sf0.001"), "vis") == 0


def test_hot_patient_is_spread_over_its_days(spark, tmp_path):
    """Half of all visits belong to one patient; a plain session must not gather them in one partition."""
    days = [(dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(400)]
    visits = [{"PATIENT": "hot", "VISIT_DMY": d} for d in days] + [{"PATIENT": str(i), "VISIT_DMY": d} for i, d in enumerate(days)]
    folder = write_register(tmp_path / "r", {"vis": visits, "pat": [patient("hot")]})
    keys = ahd.visit_keys(ahd.Register(spark, folder)).withColumn("p", F.spark_partition_id())
    sizes = [r["count"] for r in keys.groupBy("p").count().collect()]
    assert sum(sizes) == 800 and (len(sizes) == 1 or max(sizes) < 500)


def test_a_patient_with_most_visits_brings_two_rows_a_day_to_its_cohorts(spark, tmp_path):
    """Without any setting for skewed joins, and with the cohorts that all of its visits would give."""
    days = [(dt.date(2022, 1, 3) + dt.timedelta(days=i)).isoformat() for i in range(30)]
    visits = [{"PATIENT": "hot", "VISIT_DMY": d, "NEXT_VISIT_DMY": f"202{year}-0{month}-11", "TB_STATUS": str(tb)}
              for d in days for year in (0, 1, 2) for month in range(1, 8) for tb in range(3)]
    visits += [{"PATIENT": str(i), "VISIT_DMY": d, "NEXT_VISIT_DMY": "2022-03-01"} for i, d in enumerate(days)]
    people = [patient("hot")] + [patient(str(i), HAART_DMY=days[i]) for i in range(0, 30, 2)]
    results = [{"PATIENT": "hot", "LAB_DMY": days[3], "LAB_ID": "RNA", "LAB_V": "5000"},
               {"PATIENT": "4", "LAB_DMY": days[4], "LAB_ID": "CD4A", "LAB_V": "120"}]
    reg = ahd.Register(spark, write_register(tmp_path / "r", {"vis": visits, "pat": people, "lab": results}))
    candidates = ahd.enrich(reg, period_only=True, candidates_only=True)
    assert max(r["count"] for r in candidates.groupBy("patient", "visit_dmy").count().collect()) <= 2
    start = F.lit(ahd.GENERAL.start)
    every = ahd.sort_into_cohorts(reg, ahd.eligible(reg), ahd.GENERAL, start)
    assert sorted(map(str, ahd.cohort_visits(reg).collect())) == sorted(map(str, every.collect()))
    assert {r.category for r in every.filter("patient = 'hot'").collect()} == {ahd.RETURNEES}


@pytest.mark.parametrize("rules", [ahd.GENERAL, ahd.SITE])
def test_cohorts_from_patient_days_equal_those_from_every_visit(spark, tmp_path, rules):
    """Repeated visits, several a day, missing appointments, free text beside lab results, and patients nobody registered."""
    rnd = random.Random(3)  # all rows are made up

    def day(first: int, last: int) -> str:
        return (rules.start + dt.timedelta(days=rnd.randint(first, last))).isoformat()

    visits = [{"PATIENT": str(rnd.randrange(200)), "VISIT_DMY": day(-200, 190), "NEXT_VISIT_DMY": rnd.choice([None, day(-330, 190)]),
               "TB_STATUS": rnd.choice([None, "0", "1"]), "USER_DEFINED_VISIT_VAR2": rnd.choice([None, "pos", "neg", "?"]),
               "USER_DEFINED_VISIT_VAR3": rnd.choice([None, "Positif", "n"])} for _ in range(600)]
    visits += [{**v, "NEXT_VISIT_DMY": rnd.choice([v["NEXT_VISIT_DMY"], None, day(-330, 0)]), "USER_DEFINED_VISIT_VAR2": "neg"} for v in visits[:400]]
    labs_ = [{"PATIENT": str(rnd.randrange(80)), "LAB_DMY": day(-100, 190), "LAB_ID": rnd.choice(["CD4A", "CD4A", "RNA", "CRAG", "LAM"]),
              "LAB_V": str(rnd.randrange(3000)), "LAB_T": rnd.choice(["+", "-", "unclear"])} for _ in range(900)]
    started = {v["PATIENT"]: v["VISIT_DMY"] for v in visits if int(v["PATIENT"]) % 3 == 0}
    people = [patient(str(i), HAART_DMY=started.get(str(i), day(-900, -400))) for i in range(150)]
    reg = ahd.Register(spark, write_register(tmp_path / "r", {"vis": visits, "pat": people, "lab": labs_}))
    every = ahd.sort_into_cohorts(reg, ahd.eligible(reg, rules), rules, F.lit(rules.start)).collect()
    assert sorted(map(str, ahd.cohort_visits(reg, rules).collect())) == sorted(map(str, every))
    assert {r.category for r in every} == set(ahd.CATEGORIES) and any(r.crag_value for r in every)


def test_cohorts_of_all_half_years_take_one_pass_over_the_visits(spark, data_dir, monkeypatch):
    monkeypatch.setattr(register, "cut_lineage", lambda df, fallback: pytest.fail("stored a pass over the visits"))
    assert scans(ahd.ahd_cascade_trend(spark, f"{data_dir}/sf0.001"), "vis") == 1


def test_patients_are_counted_without_comparing_whole_visits(spark, tmp_path):
    visits = [{"PATIENT": p, "VISIT_DMY": d, "WHO_STAGE": w} for p in ("1", "2", "3") for d in ("2022-02-01", "2022-03-01") for w in "12"]
    visits += [{"PATIENT": "4", "VISIT_DMY": "2021-12-31"}]
    people = [patient("1"), patient("1", HAART_DMY="2010-01-01"), patient("2", BIRTH_DMY="2020-01-01"), patient("4")]
    seen = ahd.patients_seen(spark, write_register(tmp_path / "r", {"vis": visits, "pat": people}))
    assert [r.patients for r in seen.collect()] == [1]
    plan = seen._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("Aggregate [" in line and "who_stage" in line for line in plan)


def test_jobs_that_need_visits_once_store_nothing(spark, data_dir, monkeypatch):
    monkeypatch.setattr(register, "cut_lineage", lambda df, fallback: pytest.fail("stored a pass over the visits"))
    for job in (ahd.appointment_gaps, register.free_text_labs, register.lab_register):
        assert scans(job(spark, f"{data_dir}/sf0.001"), "vis") == 1
    assert enrolment.cohort_last_visit(spark, f"{data_dir}/sf0.001").columns


def test_visits_meet_their_results_in_one_join(spark, data_dir):
    """Visits without a result come out of the same join, so visits are read and shuffled for it once."""
    assert scans(labs.lab_visit_band(spark, f"{data_dir}/sf0.001"), "vis") == 1


def test_a_large_table_is_dealt_into_more_parts_to_drop_repeats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(register, "ROWS_A_TASK", 10)
    rows = [{"PATIENT": str(i), "VISIT_DMY": "2022-02-01"} for i in range(100)] * 2
    folder = write_register(tmp_path / "r", {"vis": rows})
    vis = register.Register(spark, folder).cleaned("vis", counted=True)
    assert vis.rdd.getNumPartitions() == 21 and vis.count() == 100
    monkeypatch.setattr(register, "ROWS_A_TASK", 1000)
    assert register.Register(spark, folder).cleaned("vis", counted=True).count() == 100


def test_an_added_column_changes_no_count_of_measured_results(spark, tmp_path):
    rows = [{"PATIENT": "A", "LAB_DMY": "2022-02-01", "LAB_ID": test, "LAB_V": "150"} for test in ("CD4A", "RNA") for _ in range(2)]
    visits = [{"PATIENT": "A", "VISIT_DMY": "2022-02-01"}]
    folder = write_register(tmp_path / "r", {"pat": [patient("A")], "lab": rows, "vis": visits})
    table = pq.read_table(f"{folder}/lab.parquet")
    pq.write_table(table.append_column("ENTERED_BY", pa.array(["a", "b", "c", "d"])), f"{folder}/lab.parquet")
    assert [r.total for r in labs.cd4_summary(spark, folder).collect()] == [1]
    assert {r.tests for r in labs.lab_volume(spark, folder).collect()} == {1}
    assert labs.lab_visit_band(spark, folder).count() == 1
