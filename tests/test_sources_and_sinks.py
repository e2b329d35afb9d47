"""Loading with declared schemas, and jobs that write outputs and must replace them on rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carecascade.plans import ahd, cleaning
from carecascade.session import cut_lineage
from carecascade.sources.editions import Edition, published, read_edition
from carecascade.sources.register import MissingColumnError, load_register, register_load
from tests.rawdata import patient, write_register


def test_register_load_counts_every_row(spark, data_dir):
    got = {r["table"]: r["rows"] for r in register_load(spark, f"{data_dir}/sf0.001").collect()}
    import pyarrow.parquet as pq
    for table, rows in got.items():
        assert rows == pq.ParquetFile(f"{data_dir}/sf0.001/{table}.parquet").metadata.num_rows


def test_csv_headers_match_ignoring_case_and_padding(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "dem.csv").write_text(" patient ,Folder_Number\nP1,AB/CD/21/01/1\nP1,AB/CD/21/01/1\n")
    tables = load_register(spark, str(folder), ["dem"], fmt="csv", include_optional=False)
    assert tables["dem"].columns[:2] == ["PATIENT", "FOLDER_NUMBER"]
    assert tables["dem"].count() == 2


def test_missing_required_column_fails(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "dem.csv").write_text("PATIENT\nP1\n")
    with pytest.raises(MissingColumnError):
        load_register(spark, str(folder), ["dem"], fmt="csv", include_optional=False)


def test_absent_optional_tables_are_skipped(spark, data_dir):
    tables = load_register(spark, f"{data_dir}/sf0.001")
    assert "infant" not in tables and set(tables) >= {"pat", "vis", "lab"}


def test_register_clean_rerun_replaces(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    first = {r["table"]: (r["rows_read"], r["rows_kept"]) for r in
             cleaning.register_clean(spark, f"{data_dir}/sf0.001", out).collect()}
    second = {r["table"]: (r["rows_read"], r["rows_kept"]) for r in
              cleaning.register_clean(spark, f"{data_dir}/sf0.001", out).collect()}
    assert first == second
    assert read_edition(spark, f"{out}/clean", "vis").count() == first["vis"][1]


def test_ahd_report_rerun_leaves_one_copy(spark, data_dir, tmp_path):
    out = str(tmp_path / "reports")
    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, ahd.ahd_report(spark, root, run_date="2022-07-01", out=out).collect()))
    second = sorted(map(tuple, ahd.ahd_report(spark, root, run_date="2022-07-01", out=out).collect()))
    assert first == second
    folder = ahd.report_folder(spark, out, "2022-07-01")
    lists = ahd.ahd_line_lists(spark, root)
    for category in ahd.NAMED_COHORTS:
        written = read_edition(spark, folder, ahd.cohort_folder_name(category)).count()
        assert written == lists.filter(F.col("category") == category).count()


def test_readers_keep_the_earlier_tables_when_a_run_dies_midway(spark, data_dir, tmp_path, monkeypatch):
    out, root = str(tmp_path / "reports"), f"{data_dir}/sf0.001"
    folder = ahd.report_folder(spark, out, "2022-07-01")
    ahd.ahd_report(spark, root, run_date="2022-07-01", out=out)
    tables = ["cascade", *map(ahd.cohort_folder_name, ahd.NAMED_COHORTS)]
    before = {t: read_edition(spark, folder, t).inputFiles() for t in tables}
    whole_write = Edition.write

    def dies(self, table, rows):
        if table == tables[3]:
            raise RuntimeError("executor lost")  # made up for the test
        return whole_write(self, table, rows)

    monkeypatch.setattr(Edition, "write", dies)
    with pytest.raises(RuntimeError):
        ahd.ahd_report(spark, root, run_date="2022-07-01", out=out, start="2021-01-01")
    assert {t: read_edition(spark, folder, t).inputFiles() for t in tables} == before
    monkeypatch.undo()
    ahd.ahd_report(spark, root, run_date="2022-07-01", out=out, start="2021-01-01")
    after = {t: read_edition(spark, folder, t).inputFiles() for t in tables}
    assert published(spark, folder).count() == 2 and not any(set(after[t]) & set(before[t]) for t in tables)


def test_reading_before_anything_is_published_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_edition(spark, str(tmp_path), "cascade")


def test_duplicate_rows_by_key(spark, tmp_path):
    vis = [{"PATIENT": "D1", "VISIT_DMY": "2022-01-01", "NEXT_VISIT_DMY": "2022-02-01"},
           {"PATIENT": "D1", "VISIT_DMY": "2022-01-01", "NEXT_VISIT_DMY": "2022-02-01 "},
           {"PATIENT": "D1", "VISIT_DMY": "2022-01-01", "NEXT_VISIT_DMY": "2022-03-01"}]
    folder = write_register(tmp_path, {"pat": [patient("D1")], "vis": vis})
    whole = cleaning.visit_duplicates(spark, folder).collect()
    assert [r["copies"] for r in whole] == [2]
    by_day = cleaning.visit_duplicates(spark, folder, ["patient", "visit_dmy"]).collect()
    assert [r["copies"] for r in by_day] == [3]


def test_cut_lineage_checkpoints_into_the_session_folder(spark, tmp_path):
    fallback = tmp_path / "fallback"
    out = cut_lineage(spark.range(5).selectExpr("id * 2 AS v"), str(fallback))
    assert sorted(r.v for r in out.collect()) == [0, 2, 4, 6, 8]
    assert "Range" not in out._jdf.queryExecution().analyzed().toString()
    assert not fallback.exists()
