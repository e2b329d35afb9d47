"""Treatment histories, the programme report and the referral report: hand-worked rows, and laws on whole folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from carecascade.plans import enrolment, linelist, regimens
from tests.rawdata import patient, write_register

TDF, LAMIVUDINE, EFV, DTG = "J05AF07", "J05AF05", "J05AG03", "J05AX12"


def episode(pid: str, drug: str, start: str | None, end: str | None = None) -> dict:
    return {"PATIENT": pid, "ART_ID": drug, "ART_SD_DMY": start, "ART_ED_DMY": end}


def test_regimen_spans(spark, tmp_path):
    art = [episode("a", TDF, "2020-01-01", "2020-03-01"), episode("a", TDF, "2020-03-01"), episode("a", LAMIVUDINE, "2020-01-01"),
           episode("a", EFV, "2020-01-01", "2020-06-01"), episode("a", DTG, "2020-06-01"), episode("a", DTG, "2020-06-01"),
           # A break without drugs, then the same drug again; an episode without days; an unknown drug; no start.
           episode("b", TDF, "2020-01-01", "2020-02-01"), episode("b", TDF, "2020-05-01", "2020-06-01"),
           episode("b", EFV, "2020-05-10", "2020-05-10"), episode("b", "X", "2020-05-11"), episode("b", DTG, None),
           episode(None, TDF, "2020-01-01")]
    folder = write_register(tmp_path / "r", {"pat": [patient("a")], "art": art})
    got = regimens.regimen_timeline(spark, folder).collect()
    assert sorted((r.patient, str(r.start_dmy), str(r.end_dmy), r.regimen, r.previous_regimen) for r in got) == [
        ("a", "2020-01-01", "2020-06-01", "TDF/3TC/EFV", None), ("a", "2020-06-01", "None", "TDF/3TC/DTG", "TDF/3TC/EFV"),
        ("b", "2020-01-01", "2020-02-01", "TDF", None), ("b", "2020-05-01", "2020-06-01", "TDF", "TDF")]


def test_spans_agree_with_regimens_at_visits(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    spans = regimens.regimen_timeline(spark, folder).withColumnRenamed("regimen", "held")
    visits = regimens.regimen_at_visit(spark, folder).cache()
    found = visits.join(spans, "patient").filter("start_dmy <= visit_dmy and (end_dmy is null or end_dmy > visit_dmy)")
    assert found.filter(F.col("held") == F.col("regimen")).count() == found.count() == visits.count() > 0


def test_programme_report_holds_each_job(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"):
        report = linelist.programme_report(spark, folder).collect()
        got = {(r.section, r.level, r.facility, r.month, r.measure): r.value for r in report}
        assert len(got) == len(report)
        expected = {}
        for job in (linelist.initiation_report, linelist.vl_cascade_12m, linelist.vl_cascade_early,
                    linelist.crag_screening, linelist.cd4_at_initiation):
            for row in map(lambda r: r.asDict(), job(spark, folder).collect()):
                level, facility, month = row.pop("level", "facility"), row.pop("facility"), row.pop("month", None)
                row.pop("quarter", None)
                for measure, value in row.items():
                    places = [(level, facility, month)]
                    if job in (linelist.crag_screening, linelist.cd4_at_initiation):
                        places.append(("total", None, None))
                    for place in places:
                        key = (job.__name__, *place, measure)
                        expected[key] = expected.get(key, 0) + value
        early = {k: v for k, v in got.items() if k[0] == "early_initiations"}
        assert {k: v for k, v in got.items() if k not in early} == expected
        total = early["early_initiations", "total", None, None, "total"]
        assert total == got["vl_cascade_early", "total", None, None, "visited"]
        assert total == sum(v for k, v in early.items() if k[1] == "facility_month" and k[4] != "total")


def test_programme_report_of_nobody(spark, tmp_path):
    rows = linelist.programme_report(spark, write_register(tmp_path / "r", {})).collect()
    assert {(r.level, r.value) for r in rows} == {("total", 0)}
    assert len({r.section for r in rows}) == 6 and len(rows) == 25


def test_referral_report(spark, tmp_path):
    def move(pid: str, day: str, from_: str | None, to: str | None) -> dict:
        return {"PATIENT": pid, "TRANSFER_DMY": day, "FACILITY_FROM": from_, "FACILITY_TO": to}

    folder = write_register(tmp_path / "r", {
        "pat": [patient("1", HAART_DMY="2020-02-01", COHORT="x"), patient("2", HAART_DMY="2020-03-31", COHORT="x", METHOD_INTO_ART="1"),
                patient("3", HAART_DMY="2020-02-01"), patient("4", HAART_DMY="2015-12-31", FACILITY=None)],
        "dem": [{"PATIENT": p, "FOLDER_NUMBER": f} for p, f in zip("1234", ("CP/1", "9/CP", "cp/3", "CP4"))],
        "vis": [{"PATIENT": p, "VISIT_DMY": d} for p, d in [("1", "2020-01-05"), ("1", "2020-01-06"), ("3", "2020-01-05"),
                                                           ("4", "2021-12-31"), ("4", "2022-01-01")]],
        "transfers": [move("1", "2020-04-01", "Site A", "Site B"), move("1", "2020-04-01", "Site A", "Site B"),
                      move("2", "2020-04-02", None, "Site A"), move("2", "2020-07-02", "Site B", "Site C"),
                      move("4", "2020-04-02", None, None)]})
    got = enrolment.referral_report(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("Site A", "2020-Q1", "x", 2, 1, 1, 1, 0, 0), ("Site A", "2020-Q2", "x", 0, 0, 0, 0, 1, 1),
        (None, "2021-Q4", None, 0, 0, 0, 1, 0, 0)], key=str)
