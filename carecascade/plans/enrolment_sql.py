"""Reference SQL (DuckDB, over the raw exports) for enrolment, transfer and patient-level jobs."""

from carecascade.plans.ahd_sql import enriched_ctes
from carecascade.plans.sql_common import clean, clean_date, folder_date_sql, quarter_sql, with_register

_CLASSIFIED = """
ct AS (SELECT t.patient, t.transfer_dmy, t.facility_from, t.facility_to, t.episode_id,
    CASE WHEN t.facility_from = t.facility_to AND t.transfer_dmy > p.transfer_in_dmy THEN 'transfer out'
         WHEN t.facility_from = t.facility_to AND p.method_into_art = '1' THEN 'transfer in'
         WHEN t.facility_from = p.facility THEN 'transfer out'
         WHEN t.facility_to = p.facility THEN 'transfer in' END AS trans_cat,
    (t.transfer_dmy - p.enrol_date) / (365.0 / 12) AS months
  FROM transfers_c t LEFT JOIN patients p ON p.patient = t.patient WHERE t.patient IS NOT NULL),
ctb AS (SELECT *, CASE WHEN months <= 0 THEN NULL WHEN months <= 6 THEN '0-6M' WHEN months <= 12 THEN '6-12M'
                       WHEN months IS NOT NULL THEN '>12M' END AS month_band FROM ct),
hiv AS (SELECT * FROM ctb WHERE NOT EXISTS (SELECT 1 FROM tb_c b WHERE b.patient = ctb.patient
        AND b.episode_id = ctb.episode_id AND b.tb_start_dmy IS NOT NULL))"""

CLASSIFY_TRANSFERS_SQL = with_register(f"""{_CLASSIFIED}
SELECT patient, transfer_dmy, facility_from, facility_to, episode_id, trans_cat, months, month_band FROM ctb""")

HIV_TRANSFERS_SQL = with_register(f"""{_CLASSIFIED}
SELECT patient, transfer_dmy, episode_id, trans_cat, month_band FROM hiv""")

REPEAT_TRANSFERS_SQL = with_register(f"""{_CLASSIFIED}
SELECT trans_cat, patient, count(*) AS transfers FROM ctb GROUP BY trans_cat, patient HAVING count(*) > 1""")

TRANSFER_OUT_TIMING_SQL = with_register(f"""{_CLASSIFIED},
yrs AS (SELECT enrol_year, count(*) AS total FROM patients WHERE enrol_year IS NOT NULL GROUP BY 1),
ev AS (SELECT p.enrol_year, h.month_band, count(*) AS n FROM hiv h JOIN patients p ON p.patient = h.patient
       WHERE h.trans_cat = 'transfer out' AND p.enrol_year IS NOT NULL AND h.month_band IS NOT NULL GROUP BY 1, 2),
bands(measure) AS (VALUES ('0-6M'), ('6-12M'), ('>12M'))
SELECT enrol_year, 'total_enrol' AS measure, total AS value FROM yrs
UNION ALL
SELECT y.enrol_year, b.measure, ev.n FROM yrs y CROSS JOIN bands b
LEFT JOIN ev ON ev.enrol_year = y.enrol_year AND ev.month_band = b.measure""")

ENROLMENT_COUNTS_SQL = with_register(f"""
e AS (SELECT {quarter_sql("enrol_date")} AS q, CAST(year(enrol_date) AS VARCHAR) AS y, method_into_art
      FROM patients WHERE enrol_date IS NOT NULL)
SELECT 'quarter_method' AS grain, q AS period, method_into_art, count(*) AS enrolments FROM e GROUP BY q, method_into_art
UNION ALL SELECT 'quarter', q, NULL, count(*) FROM e GROUP BY q
UNION ALL SELECT 'year', y, NULL, count(*) FROM e GROUP BY y""")

COHORT_LAST_VISIT_SQL = with_register(f"""{enriched_ctes()},
rows AS (SELECT g.patient, year(CAST(g.visit_dmy - INTERVAL 3 MONTH AS DATE)) AS report_year, g.visit_dmy,
                g.next_visit_dmy, g.tb_status, CAST(g.visit_dmy - g.last_next_app AS INTEGER) AS miss_app_days,
                p.enrol_date
         FROM gaps g JOIN patients p ON p.patient = g.patient
         WHERE CAST(g.visit_dmy - INTERVAL 3 MONTH AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2021-12-31'
           AND CAST(p.enrol_date - INTERVAL 3 MONTH AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2021-12-31'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY patient, report_year
           ORDER BY visit_dmy DESC, next_visit_dmy DESC NULLS LAST, tb_status DESC NULLS LAST) AS rn FROM rows)
SELECT patient, report_year, visit_dmy, next_visit_dmy, miss_app_days, enrol_date FROM ranked WHERE rn = 1""")

PATIENTS_IN_CARE_SQL = with_register("""
SELECT patient, facility, enrol_date FROM patients WHERE outcome = '20'""")

SURVIVING_COHORT_VISITS_SQL = with_register("""
SELECT v.patient, v.visit_dmy, v.next_visit_dmy, p.haart_dmy, p.outcome, p.facility
FROM vis_c v JOIN patients p ON p.patient = v.patient
WHERE p.haart_dmy <= DATE '2022-03-31' AND p.outcome IS NOT NULL AND p.outcome <> '11'""")

LABELLED_PATIENTS_SQL = with_register("""
SELECT patient,
  CASE gender WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' WHEN '95' THEN 'Missing' WHEN '99' THEN 'Missing' END
    AS gender_label,
  CASE haart WHEN '0' THEN 'Not on ART' WHEN '1' THEN 'On ART' END AS haart_label,
  CASE outcome WHEN '10' THEN 'HIV-related death' WHEN '11' THEN 'Death unknown link' WHEN '20' THEN 'In care'
    WHEN '30' THEN 'Transferred out' WHEN '31' THEN 'Transferred out' WHEN '40' THEN 'LTFU' WHEN '41' THEN 'LTFU'
    WHEN '95' THEN 'Unknown' END AS outcome_label,
  CASE method_into_art WHEN '0' THEN 'New' WHEN '1' THEN 'Transfer In' WHEN '88' THEN 'Missing' END AS method_label
FROM patients""")

FOLDER_DATES_SQL = with_register(f"""
SELECT patient, folder_number, {folder_date_sql("folder_number")} AS folder_date,
       CASE WHEN length(folder_number) <= 8 THEN folder_number ELSE right(folder_number, 8) END AS folder_tail
FROM patients WHERE folder_number IS NOT NULL""")

REFERRAL_COHORT_SQL = with_register("""
SELECT patient, folder_number, enrol_date, facility FROM patients
WHERE facility = 'HGR Tembeli' AND (starts_with(folder_number, 'CP') OR ends_with(folder_number, '/CP'))""")

TB_VISIT_EPISODES_SQL = with_register(f"""
vt AS (SELECT DISTINCT {clean("PATIENT")} AS patient, {clean("EPISODE_ID")} AS episode_id,
       {clean_date("VISIT_DMY")} AS visit_dmy, {clean_date("NEXT_VISIT_DMY")} AS next_visit_dmy FROM vis_tb),
ep AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY patient, episode_id
        ORDER BY reg_dmy DESC NULLS LAST, tb_start_dmy DESC NULLS LAST, tb_end_dmy DESC NULLS LAST,
                 tb_outcome DESC NULLS LAST) AS rn FROM tb_c WHERE patient IS NOT NULL AND episode_id IS NOT NULL)
       WHERE rn = 1)
SELECT vt.patient, vt.episode_id, vt.visit_dmy, vt.next_visit_dmy, ep.reg_dmy, ep.tb_start_dmy, ep.tb_end_dmy,
       ep.tb_outcome, p.facility
FROM vt LEFT JOIN ep ON ep.patient = vt.patient AND ep.episode_id = vt.episode_id
LEFT JOIN patients p ON p.patient = vt.patient WHERE vt.patient IS NOT NULL""")

del enriched_ctes
