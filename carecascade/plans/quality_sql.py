"""Reference SQL (DuckDB, over the raw exports) for the data-quality audits."""

from carecascade.plans.sql_common import clean, clean_date, clean_number, folder_date_sql, quarter_sql, with_register

FOLDER_DATE_MISMATCH_SQL = with_register(f"""
f AS (SELECT facility, {quarter_sql("haart_dmy")} AS quarter, haart_dmy, {folder_date_sql("folder_number")} AS fd
      FROM patients WHERE haart_dmy >= DATE '2021-01-01')
SELECT facility, quarter, count(*) AS patients, count(*) FILTER (WHERE abs(fd - haart_dmy) > 84) AS mismatch,
       count(*) FILTER (WHERE fd IS NULL) AS no_folder_date
FROM f GROUP BY facility, quarter""")

MISSING_DIAGNOSIS_SQL = with_register(f"""
SELECT p.facility, {quarter_sql("p.haart_dmy")} AS quarter, count(*) AS rows,
       count(*) FILTER (WHERE p.hivp_dmy IS NULL) AS no_hivp
FROM vis_c v JOIN patients p ON p.patient = v.patient
WHERE v.patient IS NOT NULL AND p.haart_dmy >= DATE '2021-01-01' GROUP BY 1, 2""")

DIAGNOSIS_COMPLETENESS_SQL = with_register("""
SELECT facility, strftime(haart_dmy, '%Y-%m') AS month, count(*) FILTER (WHERE hivp_dmy IS NOT NULL) AS with_hivp,
       count(*) FILTER (WHERE hivp_dmy IS NULL) AS without_hivp
FROM patients WHERE method_into_art = '0' AND haart = '1' AND haart_dmy >= DATE '2021-01-01' GROUP BY 1, 2""")

ENROLMENT_CONSISTENCY_SQL = with_register("""
SELECT enrol_year,
       count(*) FILTER (WHERE method_into_art = '1' AND haart_dmy < transfer_in_dmy) AS art_before_tin,
       count(*) FILTER (WHERE method_into_art = '1') AS transfers_in,
       count(*) FILTER (WHERE frsvis_dmy < haart_dmy) AS frsvis_before_art,
       count(*) FILTER (WHERE method_into_art = '0') AS new_patients,
       count(*) FILTER (WHERE method_into_art = '0' AND frsvis_dmy IS NULL) AS new_no_frsvis
FROM patients GROUP BY enrol_year""")

TRANSFER_DATE_MISMATCH_SQL = with_register("""
SELECT patient, facility, haart_dmy, transfer_in_dmy FROM patients
WHERE method_into_art = '1' AND haart_dmy IS NOT NULL AND transfer_in_dmy IS NOT NULL AND haart_dmy <> transfer_in_dmy""")

DUPLICATE_ROWS_SQL = with_register(f"""
vr AS (SELECT {clean("PATIENT")} AS patient, {clean_date("VISIT_DMY")} AS visit_dmy,
       {clean_date("NEXT_VISIT_DMY")} AS next_visit_dmy, {clean("TB_STATUS")} AS tb_status,
       {clean_number("WHO_STAGE")} AS who_stage FROM vis)
SELECT patient, visit_dmy, next_visit_dmy, tb_status, who_stage, count(*) AS copies FROM vr
GROUP BY ALL HAVING count(*) > 1""")
