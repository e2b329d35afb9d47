"""Every job with a reference SQL statement equals it, on two data folders."""

from __future__ import annotations

import pytest

from carecascade.plans import (ahd, ahd_sql, cleaning, enrolment, enrolment_sql, hospital, hospital_sql, labs,
                               labs_sql, linelist, linelist_sql, quality, quality_sql, regimens, regimens_sql,
                               linkage, monitoring, monitoring_sql, register, register_sql)
from carecascade.sources import exports
from tests.compare import diff, duck

PAIRS = {
    "care_flow": (monitoring.care_flow, monitoring_sql.CARE_FLOW_SQL),
    "tests_due": (monitoring.tests_due, monitoring_sql.TESTS_DUE_SQL),
    "high_vl_followup": (monitoring.high_vl_followup, monitoring_sql.HIGH_VL_FOLLOWUP_SQL),
    "tb_report": (monitoring.tb_report, monitoring_sql.TB_REPORT_SQL),
    "drug_consumption": (regimens.drug_consumption, monitoring_sql.DRUG_CONSUMPTION_SQL),
    "line_list_match": (linkage.line_list_match, monitoring_sql.LINE_LIST_MATCH_SQL),
    "silent_transfers": (linkage.silent_transfers, monitoring_sql.SILENT_TRANSFERS_SQL),
    "patient_register": (register.patient_register, register_sql.PATIENT_REGISTER_SQL),
    "visit_register": (register.visit_register, register_sql.VISIT_REGISTER_SQL),
    "free_text_labs": (register.free_text_labs, register_sql.FREE_TEXT_LABS_SQL),
    "lab_register": (register.lab_register, register_sql.LAB_REGISTER_SQL),
    "drug_register": (register.drug_register, register_sql.DRUG_REGISTER_SQL),
    "line_list_load": (exports.line_list_load, linelist_sql.LINE_LIST_LOAD_SQL),
    "duplicate_rows": (cleaning.visit_duplicates, quality_sql.DUPLICATE_ROWS_SQL),
    "enrich_visits": (ahd.enrich_visits, ahd_sql.ENRICH_VISITS_SQL),
    "never_tested": (ahd.never_tested, ahd_sql.NEVER_TESTED_SQL),
    "eligible_visits": (ahd.eligible_visits, ahd_sql.ELIGIBLE_VISITS_SQL),
    "new_initiations": (ahd.new_initiations, ahd_sql.NEW_INITIATIONS_SQL),
    "returnees": (ahd.returnees, ahd_sql.RETURNEES_SQL),
    "high_viral_load": (ahd.high_viral_load, ahd_sql.HIGH_VIRAL_LOAD_SQL),
    "no_cd4": (ahd.no_cd4, ahd_sql.NO_CD4_SQL),
    "other_patients": (ahd.other_patients, ahd_sql.OTHER_PATIENTS_SQL),
    "ahd_cascade": (ahd.ahd_cascade, ahd_sql.AHD_CASCADE_SQL),
    "ahd_cascade_by_facility": (ahd.ahd_cascade_by_facility, ahd_sql.AHD_CASCADE_BY_FACILITY_SQL),
    "ahd_line_lists": (ahd.ahd_line_lists, ahd_sql.AHD_LINE_LISTS_SQL),
    "latest_cd4_distribution": (ahd.latest_cd4_distribution, ahd_sql.LATEST_CD4_DISTRIBUTION_SQL),
    "patients_seen": (ahd.patients_seen, ahd_sql.PATIENTS_SEEN_SQL),
    "appointment_gaps": (ahd.appointment_gaps, ahd_sql.APPOINTMENT_GAPS_SQL),
    "same_day_transfers": (ahd.same_day_transfers, ahd_sql.SAME_DAY_TRANSFERS_SQL),
    "tb_visit_episodes": (enrolment.tb_visit_episodes, enrolment_sql.TB_VISIT_EPISODES_SQL),
    "lab_visit_band": (labs.lab_visit_band, labs_sql.LAB_VISIT_BAND_SQL),
    "concurrent_episodes": (regimens.concurrent_episodes, regimens_sql.CONCURRENT_EPISODES_SQL),
    "drug_episodes": (regimens.drug_episodes, regimens_sql.DRUG_EPISODES_SQL),
    "regimen_at_visit": (regimens.regimen_at_visit, regimens_sql.REGIMEN_AT_VISIT_SQL),
    "current_regimen": (regimens.current_regimen, regimens_sql.CURRENT_REGIMEN_SQL),
    "regimen_snapshot": (regimens.regimen_snapshot, regimens_sql.REGIMEN_SNAPSHOT_SQL),
    "in_care_by_age": (regimens.in_care_by_age, regimens_sql.IN_CARE_BY_AGE_SQL),
    "in_care_by_regimen": (regimens.in_care_by_regimen, regimens_sql.IN_CARE_BY_REGIMEN_SQL),
    "referral_cohort": (enrolment.referral_cohort, enrolment_sql.REFERRAL_COHORT_SQL),
    "enrolment_counts": (enrolment.enrolment_counts, enrolment_sql.ENROLMENT_COUNTS_SQL),
    "classify_transfers": (enrolment.classify_transfers, enrolment_sql.CLASSIFY_TRANSFERS_SQL),
    "hiv_transfers": (enrolment.hiv_transfers, enrolment_sql.HIV_TRANSFERS_SQL),
    "transfer_out_timing": (enrolment.transfer_out_timing, enrolment_sql.TRANSFER_OUT_TIMING_SQL),
    "repeat_transfers": (enrolment.repeat_transfers, enrolment_sql.REPEAT_TRANSFERS_SQL),
    "cohort_last_visit": (enrolment.cohort_last_visit, enrolment_sql.COHORT_LAST_VISIT_SQL),
    "patients_in_care": (enrolment.patients_in_care, enrolment_sql.PATIENTS_IN_CARE_SQL),
    "surviving_cohort_visits": (enrolment.surviving_cohort_visits, enrolment_sql.SURVIVING_COHORT_VISITS_SQL),
    "labelled_patients": (enrolment.labelled_patients, enrolment_sql.LABELLED_PATIENTS_SQL),
    "folder_dates": (enrolment.folder_dates, enrolment_sql.FOLDER_DATES_SQL),
    "lab_volume": (labs.lab_volume, labs_sql.LAB_VOLUME_SQL),
    "initiation_incidence": (labs.initiation_incidence, labs_sql.INITIATION_INCIDENCE_SQL),
    "cd4_summary": (labs.cd4_summary, labs_sql.CD4_SUMMARY_SQL),
    "reflex_testing": (labs.reflex_testing, labs_sql.REFLEX_TESTING_SQL),
    "active_file": (linelist.active_file, linelist_sql.ACTIVE_FILE_SQL),
    "period_initiations": (linelist.period_initiations, linelist_sql.PERIOD_INITIATIONS_SQL),
    "initiation_report": (linelist.initiation_report, linelist_sql.INITIATION_REPORT_SQL),
    "cd4_at_initiation": (linelist.cd4_at_initiation, linelist_sql.CD4_AT_INITIATION_SQL),
    "crag_screening": (linelist.crag_screening, linelist_sql.CRAG_SCREENING_SQL),
    "vl_cascade_12m": (linelist.vl_cascade_12m, linelist_sql.VL_CASCADE_12M_SQL),
    "vl_cascade_early": (linelist.vl_cascade_early, linelist_sql.VL_CASCADE_EARLY_SQL),
    "discharges": (hospital.discharges, hospital_sql.DISCHARGES_SQL),
    "inpatient_tb": (hospital.inpatient_tb, hospital_sql.INPATIENT_TB_SQL),
    "inpatient_cascade": (hospital.inpatient_cascade, hospital_sql.INPATIENT_CASCADE_SQL),
    "inpatient_vl": (hospital.inpatient_vl, hospital_sql.INPATIENT_VL_SQL),
    "folder_date_mismatch": (quality.folder_date_mismatch, quality_sql.FOLDER_DATE_MISMATCH_SQL),
    "missing_diagnosis": (quality.missing_diagnosis, quality_sql.MISSING_DIAGNOSIS_SQL),
    "diagnosis_completeness": (quality.diagnosis_completeness, quality_sql.DIAGNOSIS_COMPLETENESS_SQL),
    "enrolment_consistency": (quality.enrolment_consistency, quality_sql.ENROLMENT_CONSISTENCY_SQL),
    "transfer_date_mismatch": (quality.transfer_date_mismatch, quality_sql.TRANSFER_DATE_MISMATCH_SQL),
    "lab_reconciliation": (labs.lab_reconciliation, labs_sql.LAB_RECONCILIATION_SQL),
}
# Every job also runs over the copy with nulls, repeated rows and repeated keys.
ODD = sorted(PAIRS)

_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = PAIRS[name]
    folder = f"{data_dir}/sf0.001"
    missing, want, extra, got = diff(job(spark, folder), _con(folder), sql)
    assert (missing, extra) == (0, 0), f"missing {want} extra {got}"


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    import os
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    job, sql = PAIRS[name]
    missing, want, extra, got = diff(job(spark, folder), _con(folder), sql)
    assert (missing, extra) == (0, 0), f"missing {want} extra {got}"
