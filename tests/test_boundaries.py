"""Hand-built boundary cases of the cleaning, attachment, cohort and report rules.

All patients, dates and results below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecascade.functions.derive import canonical_regimen, folder_date, percent, split_at_letter_digit
from carecascade.plans import ahd, enrolment, labs, quality, register
from tests.rawdata import day, patient, write_register

D = dt.date.fromisoformat


def rows_by_patient(df, *cols):
    return {r["patient"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module")
def attachments_folder(tmp_path_factory):
    v = "2022-03-10"
    pats = [patient(p) for p in ["P1", "P2", "P3", "P4", "P5", "P6", "P7", "P8"]]
    vis = [{"PATIENT": p, "VISIT_DMY": v, "NEXT_VISIT_DMY": "2022-04-10", "TB_STATUS": "0"}
           for p in ["P1", "P2", "P3", "P4", "P5", "P6", "P7", "P8"]]
    lab = [
        # Latest CD4 in the band, not the nearest: -8 and +8 are outside.
        {"PATIENT": "P1", "LAB_DMY": day(v, -8), "LAB_ID": "CD4A", "LAB_V": "100"},
        {"PATIENT": "P1", "LAB_DMY": day(v, 0), "LAB_ID": "CD4A", "LAB_V": "300"},
        {"PATIENT": "P1", "LAB_DMY": day(v, 7), "LAB_ID": "CD4A", "LAB_V": "500"},
        {"PATIENT": "P1", "LAB_DMY": day(v, 8), "LAB_ID": "CD4A", "LAB_V": "50"},
        # Same-day conflict: the lowest CD4 wins.
        {"PATIENT": "P2", "LAB_DMY": v, "LAB_ID": "CD4A", "LAB_V": "300"},
        {"PATIENT": "P2", "LAB_DMY": v, "LAB_ID": "CD4A", "LAB_V": " 150 "},
        # CrAg follows the chosen CD4, so +14 from the visit still attaches.
        {"PATIENT": "P3", "LAB_DMY": day(v, 7), "LAB_ID": "CD4A", "LAB_V": "120"},
        {"PATIENT": "P3", "LAB_DMY": day(v, 14), "LAB_ID": "CRAG", "LAB_T": "+"},
        # Without a CD4 there is no CrAg attachment.
        {"PATIENT": "P4", "LAB_DMY": v, "LAB_ID": "CRAG", "LAB_T": "+"},
        # Viral load look-back is -360 to -1 days.
        {"PATIENT": "P5", "LAB_DMY": day(v, -361), "LAB_ID": "RNA", "LAB_V": "5000"},
        {"PATIENT": "P6", "LAB_DMY": day(v, -360), "LAB_ID": "RNA", "LAB_V": "5000"},
        {"PATIENT": "P7", "LAB_DMY": day(v, -1), "LAB_ID": "RNA", "LAB_V": "5000"},
        {"PATIENT": "P8", "LAB_DMY": v, "LAB_ID": "RNA", "LAB_V": "5000"},
    ]
    return write_register(tmp_path_factory.mktemp("attach"), {"pat": pats, "vis": vis, "lab": lab})


def test_cd4_band_takes_latest_and_lowest(spark, attachments_folder):
    got = rows_by_patient(ahd.enrich_visits(spark, attachments_folder), "cd4_date", "cd4_value")
    assert got["P1"] == (D("2022-03-17"), 500.0)
    assert got["P2"] == (D("2022-03-10"), 150.0)


def test_crag_follows_the_chosen_cd4(spark, attachments_folder):
    got = rows_by_patient(ahd.enrich_visits(spark, attachments_folder), "crag_date", "crag_value")
    assert got["P3"] == (D("2022-03-24"), "+")
    assert got["P4"] == (None, None)


def test_viral_load_lookback_ends(spark, attachments_folder):
    got = rows_by_patient(ahd.enrich_visits(spark, attachments_folder), "lastvl_value")
    assert [got[p][0] for p in ["P5", "P6", "P7", "P8"]] == [None, 5000.0, 5000.0, None]


@pytest.fixture(scope="module")
def cohort_folder(tmp_path_factory):
    start = "2022-01-01"
    pats = [
        patient("AGE1824", BIRTH_DMY=day(start, -1824)),
        patient("AGE1825", BIRTH_DMY=day(start, -1825)),
        patient("NOBIRTH", BIRTH_DMY=None),
        patient("LATE90"), patient("LATE91"),
        patient("LATE91NULL", OUTCOME=None, OUTCOME_DMY=None),
        patient("VL999"), patient("VL1000"), patient("VL1001"),
        patient("ENR365", HAART_DMY=day(start, -365)),
        patient("ENR366", HAART_DMY=day(start, -366)),
    ]
    vis = [{"PATIENT": p, "VISIT_DMY": "2022-02-01", "NEXT_VISIT_DMY": "2022-03-01", "TB_STATUS": "0"}
           for p in ["AGE1824", "AGE1825", "NOBIRTH", "VL999", "VL1000", "VL1001"]]
    for p, late in [("LATE90", 90), ("LATE91", 91), ("LATE91NULL", 91)]:
        vis.append({"PATIENT": p, "VISIT_DMY": "2021-11-01", "NEXT_VISIT_DMY": "2021-12-10", "TB_STATUS": "0"})
        vis.append({"PATIENT": p, "VISIT_DMY": day("2021-12-10", late), "NEXT_VISIT_DMY": None, "TB_STATUS": "0"})
    for p in ["ENR365", "ENR366"]:
        vis.append({"PATIENT": p, "VISIT_DMY": "2022-02-01", "NEXT_VISIT_DMY": "2022-03-01", "TB_STATUS": "0"})
        vis.append({"PATIENT": p, "VISIT_DMY": "2022-02-01", "NEXT_VISIT_DMY": "2022-03-01", "TB_STATUS": "1"})
    lab = [{"PATIENT": p, "LAB_DMY": "2021-12-01", "LAB_ID": "RNA", "LAB_V": v}
           for p, v in [("VL999", "999"), ("VL1000", "1000"), ("VL1001", "1,001")]]
    return write_register(tmp_path_factory.mktemp("cohorts"), {"pat": pats, "vis": vis, "lab": lab})


def test_age_rule_at_1825_days(spark, cohort_folder):
    got = {r["patient"] for r in ahd.eligible_visits(spark, cohort_folder).collect()}
    assert "AGE1825" in got and "AGE1824" not in got and "NOBIRTH" not in got


def test_returnees_need_more_than_90_days(spark, cohort_folder):
    got = {r["patient"]: r["miss_app_days"] for r in ahd.returnees(spark, cohort_folder).collect()}
    assert got == {"LATE91": 91}


def test_high_viral_load_is_above_1000(spark, cohort_folder):
    got = {r["patient"] for r in ahd.high_viral_load(spark, cohort_folder).collect()}
    assert got == {"VL1001"}


def test_no_cd4_needs_more_than_365_days_enrolled_and_one_row(spark, cohort_folder):
    got = [r["patient"] for r in ahd.no_cd4(spark, cohort_folder).collect()]
    assert "ENR366" in got and "ENR365" not in got
    assert got.count("ENR366") == 1


def test_cascade_rows_are_one_per_patient(spark, cohort_folder):
    rows = {r["category"]: r for r in ahd.ahd_cascade(spark, cohort_folder).collect()}
    total = rows.pop("Total(patient)")
    assert total["cd4_done"] == sum(r["cd4_done"] for r in rows.values())
    assert total["eligible"] is None and rows["Other patients"]["eligible"] is None


def test_percent_rounds_half_even_and_nulls_zero_base(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (1, 8), (2, 3)], "n int, d int")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [3.12, None, 12.5, 66.67]


def test_cleaning_numbers_dates_and_padding(spark, tmp_path):
    # Made-up raw lab values in the shapes registers export.
    values = ["<40", "1,200 c/ml", "1e+05", "12,5", "LDL", "\t350 ", " NULL ", ""]
    dates = ["2021-02-30", "21/03/2020", "2020-4-7", "2021-03-04 10:00", " 2021-03-04\t", "N/A", "2999-01-01", None]
    lab = [{"PATIENT": f"L{i}", "LAB_DMY": d, "LAB_ID": "CD4A", "LAB_V": v, "LAB_T": "\tx　"}
           for i, (v, d) in enumerate(zip(values, dates))]
    folder = write_register(tmp_path, {"lab": lab})
    got = {r["patient"]: (r["lab_v"], r["lab_dmy"], r["lab_t"]) for r in register.lab_register(spark, folder).collect()}
    assert [got[f"L{i}"][0] for i in range(8)] == [40.0, 1200.0, 100000.0, 125.0, None, 350.0, None, None]
    assert [got[f"L{i}"][1] for i in range(8)] == [None, None, None, None, D("2021-03-04"), None, D("2999-01-01"), None]
    assert {v[2] for v in got.values()} == {"x"}


def test_free_text_results(spark, tmp_path):
    # Made-up free-text CrAg entries typed by clerks.
    texts = ["Pos", "neg", "non fait", "pas fait", "NF", "NULL", " négatif ", "en attente", "pn 12/03", "P"]
    vis = [{"PATIENT": "F1", "VISIT_DMY": day("2022-01-01", i), "USER_DEFINED_VISIT_VAR2": t}
           for i, t in enumerate(texts)]
    vis.append({"PATIENT": "GHOST", "VISIT_DMY": "2022-01-01", "USER_DEFINED_VISIT_VAR2": "Pos"})
    folder = write_register(tmp_path, {"pat": [patient("F1")], "vis": vis})
    got = {(r["lab_dmy"] - D("2022-01-01")).days: r["lab_t"] for r in register.free_text_labs(spark, folder).collect()
           if r["patient"] == "F1"}
    assert got == {0: "+", 1: "-", 2: "-", 6: "-", 9: "+"}
    assert all(r["patient"] == "F1" for r in register.free_text_labs(spark, folder).collect())


def test_folder_dates_split_and_regimens(spark):
    df = spark.createDataFrame([("AB/CD/22/01/007", "POS12A3", "DTG/XYZ/3TC/TDF/3TC"),
                                ("CP12", "NEG", " TDF / 3TC /  EFV"),
                                ("AB/CD/22/13/007", None, None)], "f string, c string, r string")
    pieces = split_at_letter_digit(F.col("c"))
    got = df.select(folder_date(F.col("f")).alias("fd"), F.get(pieces, 0).alias("a"), F.get(pieces, 1).alias("b"),
                    canonical_regimen(F.col("r")).alias("reg")).collect()
    assert [r["fd"] for r in got] == [D("2022-01-01"), None, None]
    assert [(r["a"], r["b"]) for r in got] == [("POS", "12A"), ("NEG", None), (None, None)]
    assert [r["reg"] for r in got] == ["TDF/3TC/DTG/XYZ", "TDF/3TC/EFV", None]


def test_transfer_month_bands(spark, tmp_path):
    enrol = "2020-01-01"
    tr = [{"PATIENT": "T1", "TRANSFER_DMY": day(enrol, d), "FACILITY_FROM": "Site A", "FACILITY_TO": "Site B"}
          for d in [0, 182, 183, 365, 366]]
    folder = write_register(tmp_path, {"pat": [patient("T1", HAART_DMY=enrol)], "transfers": tr})
    got = {r["transfer_dmy"]: (r["trans_cat"], r["month_band"]) for r in enrolment.classify_transfers(spark, folder).collect()}
    bands = [got[D(day(enrol, d))][1] for d in [0, 182, 183, 365, 366]]
    assert bands == [None, "0-6M", "6-12M", "6-12M", ">12M"]
    assert {v[0] for v in got.values()} == {"transfer out"}


def test_folder_date_mismatch_threshold(spark, tmp_path):
    pats = [patient("M84", HAART_DMY=day("2021-03-01", 84)), patient("M85", HAART_DMY=day("2021-03-01", 85))]
    dem = [{"PATIENT": "M84", "FOLDER_NUMBER": "AB/CD/21/03/001"}, {"PATIENT": "M85", "FOLDER_NUMBER": "AB/CD/21/03/002"}]
    folder = write_register(tmp_path, {"pat": pats, "dem": dem})
    got = quality.folder_date_mismatch(spark, folder).agg(F.sum("patients"), F.sum("mismatch")).first()
    assert tuple(got) == (2, 1)


def test_reflex_counts_a_cd4_once(spark, tmp_path):
    lab = [{"PATIENT": "R1", "LAB_DMY": "2022-02-03", "LAB_ID": "CD4A", "LAB_V": "90"},
           {"PATIENT": "R1", "LAB_DMY": "2022-02-10", "LAB_ID": "LAM", "LAB_T": "-"},
           {"PATIENT": "R1", "LAB_DMY": "2022-02-20", "LAB_ID": "LAM", "LAB_T": "+"}]
    folder = write_register(tmp_path, {"pat": [patient("R1")], "lab": lab})
    row = labs.reflex_testing(spark, folder).first()
    assert (row["cd4_tests"], row["cd4_lt200"], row["reflex_done"], row["reflex_pos"]) == (1, 1, 1, 1)
