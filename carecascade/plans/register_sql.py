"""Reference SQL (DuckDB, over the raw exports) for the merged register tables."""

from carecascade.plans.sql_common import with_register

PATIENT_REGISTER_SQL = with_register("""
SELECT patient, facility, gender, birth_dmy, haart_dmy, method_into_art, transfer_in_dmy, outcome, outcome_dmy,
       hivp_dmy, frsvis_dmy, enrol_date, enrol_year, folder_number
FROM patients
""")

VISIT_REGISTER_SQL = with_register("""
SELECT v.patient, v.visit_dmy, v.next_visit_dmy, v.tb_status, v.who_stage, year(v.visit_dmy) AS vis_year,
       p.facility, p.gender, p.birth_dmy, p.haart_dmy, p.method_into_art, p.transfer_in_dmy, p.outcome,
       p.outcome_dmy, p.enrol_date, p.folder_number
FROM vis_c v LEFT JOIN patients p ON p.patient = v.patient
WHERE v.patient IS NOT NULL
""")

FREE_TEXT_LABS_SQL = with_register("""
SELECT patient, lab_dmy, lab_id, lab_t, CAST(NULL AS DOUBLE) AS lab_v, CAST(NULL AS VARCHAR) AS episode_type,
       CAST(NULL AS VARCHAR) AS episode_id
FROM ft WHERE lab_t IS NOT NULL AND patient IS NOT NULL
""")

LAB_REGISTER_SQL = with_register("""
SELECT patient, lab_dmy, lab_id, lab_v, lab_t, episode_type, episode_id FROM labs
""")

DRUG_REGISTER_SQL = with_register("""
SELECT d.patient, d.art_id, d.drug, d.art_sd_dmy, d.art_ed_dmy, p.facility, p.birth_dmy, p.haart_dmy, p.outcome
FROM drugs d LEFT JOIN patients p ON p.patient = d.patient
""")
