"""Reference SQL (DuckDB, over the raw exports) for the laboratory reports."""

from carecascade.plans.sql_common import quarter_sql, trimmed, with_register

LAB_VISIT_BAND_SQL = with_register("""
keys AS (SELECT DISTINCT patient, visit_dmy, next_visit_dmy, tb_status FROM vis_c WHERE patient IS NOT NULL),
lb AS (SELECT patient, lab_dmy, lab_v, lab_t FROM labs
       WHERE lab_id = 'CD4A' AND (lab_v IS NOT NULL OR lab_t IS NOT NULL))
SELECT k.patient, k.visit_dmy, k.next_visit_dmy, k.tb_status, l.lab_dmy, l.lab_v, l.lab_t
FROM keys k LEFT JOIN lb l ON l.patient = k.patient AND l.lab_dmy BETWEEN k.visit_dmy - 7 AND k.visit_dmy + 7""")

_VL = """
vlp AS (SELECT l.*, p.facility FROM labs l LEFT JOIN patients p ON p.patient = l.patient
        WHERE l.lab_id = 'RNA' AND l.lab_dmy BETWEEN DATE '2022-01-01' AND DATE '2022-03-31')"""

LAB_VOLUME_SQL = with_register(f"""{_VL}
SELECT 'month' AS grain, strftime(lab_dmy, '%Y-%m') AS month, CAST(NULL AS VARCHAR) AS facility,
       CAST(NULL AS VARCHAR) AS quarter, count(*) AS tests FROM vlp GROUP BY 2
UNION ALL
SELECT 'facility', NULL, facility, NULL, count(*) FROM vlp WHERE lab_v IS NOT NULL GROUP BY facility
UNION ALL
SELECT 'facility_quarter', NULL, facility, {quarter_sql("lab_dmy")}, count(*) FROM vlp GROUP BY 3, 4""")

INITIATION_INCIDENCE_SQL = with_register("""
SELECT CAST(date_trunc('month', v.visit_dmy) AS DATE) AS bucket, p.facility, p.gender, count(*) AS visits
FROM vis_c v LEFT JOIN patients p ON p.patient = v.patient
WHERE v.patient IS NOT NULL AND v.visit_dmy IS NOT NULL AND p.haart_dmy >= DATE '2021-01-01'
GROUP BY 1, 2, 3""")

CD4_SUMMARY_SQL = with_register("""
SELECT count(*) AS total, count(*) FILTER (WHERE lab_v < 200) AS lt200, count(*) FILTER (WHERE lab_v >= 200) AS ge200
FROM labs WHERE lab_id = 'CD4A' AND lab_dmy BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'""")

REFLEX_TESTING_SQL = with_register("""
c AS (SELECT * FROM labs WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL
      AND lab_dmy BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'),
r AS (SELECT patient, date_trunc('month', lab_dmy) AS m,
             CASE WHEN bool_or(lab_t = '+') THEN '+' ELSE '-' END AS res
      FROM labs WHERE lab_id = 'LAM' AND lab_t IN ('+', '-') GROUP BY 1, 2)
SELECT p.facility, count(*) AS cd4_tests, count(*) FILTER (WHERE c.lab_v < 200) AS cd4_lt200,
       count(*) FILTER (WHERE c.lab_v < 200 AND r.res IS NOT NULL) AS reflex_done,
       count(*) FILTER (WHERE c.lab_v < 200 AND r.res = '+') AS reflex_pos
FROM c LEFT JOIN r ON r.patient = c.patient AND r.m = date_trunc('month', c.lab_dmy)
LEFT JOIN patients p ON p.patient = c.patient GROUP BY p.facility""")

LAB_RECONCILIATION_SQL = with_register(f"""{_VL},
reg AS (SELECT facility, {quarter_sql("lab_dmy")} AS quarter, CAST(count(*) AS DOUBLE) AS register_vl
        FROM vlp GROUP BY 1, 2),
tal AS (SELECT {trimmed("facility")} AS facility, {trimmed("quarter")} AS quarter, lab_req, lab_res
        FROM lab_tallies WHERE {trimmed("quarter")} = '2022-Q1'),
j AS (SELECT coalesce(reg.facility, tal.facility) AS facility, coalesce(reg.quarter, tal.quarter) AS quarter,
             register_vl, lab_req, lab_res
      FROM reg FULL JOIN tal ON reg.facility = tal.facility AND reg.quarter = tal.quarter)
SELECT facility, quarter, 'register_vl' AS measure, register_vl AS value FROM j
UNION ALL SELECT facility, quarter, 'lab_req', lab_req FROM j
UNION ALL SELECT facility, quarter, 'lab_res', lab_res FROM j""")
