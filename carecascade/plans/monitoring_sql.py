"""What the monitoring and linkage jobs return, stated day by day and pair by pair in DuckDB SQL."""

from __future__ import annotations

from carecascade.plans.sql_common import clean, clean_date, clean_number, quarter_sql, with_register, EXPORT_CTES

LAST_VISIT = """SELECT patient, visit_dmy, next_visit_dmy FROM (SELECT *, row_number() OVER (PARTITION BY patient ORDER BY
    visit_dmy DESC, next_visit_dmy DESC NULLS LAST, tb_status DESC NULLS LAST) AS rn FROM vis_c WHERE visit_dmy <= {day}) WHERE rn = 1"""

CARE_FLOW_SQL = with_register(f"""
ends AS (SELECT CAST(e - INTERVAL 1 DAY AS DATE) AS day FROM generate_series(DATE '2015-01-01', DATE '2023-01-01', INTERVAL 3 MONTH) t(e)),
latest AS (SELECT patient, day, next_visit_dmy, visit_dmy FROM (SELECT v.*, e.day, row_number() OVER (PARTITION BY v.patient, e.day ORDER BY
    visit_dmy DESC, next_visit_dmy DESC NULLS LAST, tb_status DESC NULLS LAST) AS rn FROM vis_c v JOIN ends e ON v.visit_dmy <= e.day) WHERE rn = 1),
care AS (SELECT l.patient, l.day FROM latest l JOIN patients p USING (patient)
    WHERE coalesce(l.next_visit_dmy, l.visit_dmy) >= l.day - INTERVAL 90 DAY
      AND NOT coalesce(p.outcome IN ('10', '11', '30', '31') AND p.outcome_dmy <= l.day, false)),
firsts AS (SELECT patient, min(visit_dmy) AS first_visit FROM vis_c GROUP BY patient),
quarters AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM ends),
states AS (SELECT p.patient, p.facility, p.outcome, p.outcome_dmy, f.first_visit, q.day, q.before,
        o.patient IS NOT NULL AS opened, c.patient IS NOT NULL AS closed
    FROM quarters q CROSS JOIN patients p LEFT JOIN firsts f USING (patient)
    LEFT JOIN care o ON o.patient = p.patient AND o.day = q.before LEFT JOIN care c ON c.patient = p.patient AND c.day = q.day
    WHERE q.before IS NOT NULL),
moves AS (SELECT *, closed AND NOT opened AS came, opened AND NOT closed AS went,
    CASE WHEN outcome_dmy <= day AND outcome IN ('10', '11') THEN 'died' WHEN outcome_dmy <= day AND outcome IN ('30', '31') THEN 'out' ELSE 'gone' END AS how FROM states)
SELECT facility, {quarter_sql("day")} AS quarter, count(*) FILTER (opened) AS opening, count(*) FILTER (came AND first_visit > before) AS new_patients,
    count(*) FILTER (came AND first_visit <= before) AS returned, count(*) FILTER (went AND how = 'died') AS died,
    count(*) FILTER (went AND how = 'out') AS transferred_out, count(*) FILTER (went AND how = 'gone') AS interrupted,
    count(*) FILTER (closed) AS in_care FROM moves GROUP BY facility, day""")

TESTS_DUE_SQL = with_register(f"""
d AS (SELECT DATE '2022-06-30' AS today),
past AS (SELECT * FROM labs, d WHERE lab_dmy <= today),
load AS (SELECT patient, lab_v FROM (SELECT *, row_number() OVER (PARTITION BY patient ORDER BY lab_dmy DESC, lab_v DESC NULLS LAST) AS rn
    FROM past WHERE lab_id = 'RNA' AND today - lab_dmy <= 360) WHERE rn = 1),
recent AS (SELECT patient, lab_dmy, lab_v FROM (SELECT *, row_number() OVER (PARTITION BY patient ORDER BY lab_dmy DESC, lab_v) AS rn
    FROM past WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL AND today - lab_dmy <= 90) WHERE rn = 1),
owed AS (SELECT r.patient, t.test FROM recent r CROSS JOIN (VALUES ('CRAG'), ('LAM')) t(test) WHERE r.lab_v < 200 AND NOT EXISTS (
    SELECT 1 FROM past l WHERE l.patient = r.patient AND l.lab_id = t.test AND l.lab_t IS NOT NULL AND abs(l.lab_dmy - r.lab_dmy) <= 7)),
seen AS ({LAST_VISIT.format(day="DATE '2022-06-30'")}),
flags AS (SELECT p.patient, p.folder_number, p.facility, s.next_visit_dmy,
    coalesce(today - p.haart_dmy > 360, false) AND p.patient NOT IN (SELECT patient FROM load) AS vl_due,
    CASE WHEN p.patient IN (SELECT patient FROM recent) THEN NULL
         WHEN p.method_into_art = '0' AND today - p.haart_dmy BETWEEN 0 AND 90 THEN 'new art initiations'
         WHEN today - s.next_visit_dmy > 90 THEN 'returnees' WHEN l.lab_v > 1000 THEN 'high vl'
         WHEN today - p.enrol_date > 365 AND p.patient NOT IN (SELECT patient FROM past WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL)
         THEN 'patient with no cd4' END AS cd4_reason,
    p.patient IN (SELECT patient FROM owed WHERE test = 'CRAG') AS crag_due, p.patient IN (SELECT patient FROM owed WHERE test = 'LAM') AS lam_due
    FROM patients p JOIN seen s USING (patient) LEFT JOIN load l USING (patient), d WHERE p.outcome = '20')
SELECT * FROM flags WHERE vl_due OR cd4_reason IS NOT NULL OR crag_due OR lam_due""")

HIGH_VL_FOLLOWUP_SQL = with_register(f"""
loads AS (SELECT patient, day, max(load) AS load FROM (SELECT {clean("PATIENT")} AS patient, {clean_date("LAB_DMY")} AS day,
        CASE WHEN lower({clean("LAB_V")}) IN ('ldl', 'tnd', 'indetectable') THEN 0 ELSE {clean_number("LAB_V")} END AS load
    FROM lab WHERE {clean("LAB_ID")} = 'RNA') WHERE patient IS NOT NULL AND day IS NOT NULL AND load IS NOT NULL GROUP BY patient, day),
seen AS (SELECT *, max(day) FILTER (load > 1000) OVER before AS high, max(day) FILTER (load < 1000) OVER before AS low FROM loads
    WINDOW before AS (PARTITION BY patient ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
opened AS (SELECT s.patient, s.day, s.load, (SELECT min(l.day) FROM loads l WHERE l.patient = s.patient AND l.day > s.day AND l.load < 1000) AS closed
    FROM seen s WHERE load > 1000 AND (high IS NULL OR low > high)),
spells AS (SELECT o.patient, o.day AS start_dmy, o.load AS start_vl, o.closed AS suppressed_dmy, min(l.day) AS next_test_dmy,
    count(l.day) AS tests, greatest(o.load, max(l.load)) AS peak_vl FROM opened o LEFT JOIN loads l
    ON l.patient = o.patient AND l.day > o.day AND (o.closed IS NULL OR l.day <= o.closed)
    GROUP BY o.patient, o.day, o.load, o.closed),
taken AS (SELECT * FROM drugs WHERE drug IS NOT NULL AND art_sd_dmy IS NOT NULL AND (art_ed_dmy IS NULL OR art_ed_dmy > art_sd_dmy)),
days AS (SELECT patient, art_sd_dmy AS day FROM taken UNION SELECT patient, art_ed_dmy FROM taken WHERE art_ed_dmy IS NOT NULL),
held AS (SELECT patient, day, string_agg(drug, '/' ORDER BY pos) AS regimen FROM (SELECT DISTINCT y.patient, y.day, t.drug, c.pos FROM days y
    LEFT JOIN taken t ON t.patient = y.patient AND t.art_sd_dmy <= y.day AND (t.art_ed_dmy IS NULL OR t.art_ed_dmy > y.day)
    LEFT JOIN canon c ON c.drug = t.drug) GROUP BY patient, day),
changes AS (SELECT patient, day, regimen FROM (SELECT *, lag(regimen) OVER w AS was, row_number() OVER w AS rn FROM held
    WINDOW w AS (PARTITION BY patient ORDER BY day)) WHERE rn = 1 OR regimen IS DISTINCT FROM was),
on_start AS (SELECT s.*, (SELECT arg_max(c.regimen, c.day) FROM (SELECT patient, day, coalesce(regimen, '') AS regimen FROM changes) c
    WHERE c.patient = s.patient AND c.day <= s.start_dmy) AS r FROM spells s),
named AS (SELECT * EXCLUDE (r), nullif(r, '') AS regimen FROM on_start),
switched AS (SELECT n.patient, n.start_dmy, min(c.day) AS switch_dmy, arg_min(c.regimen, c.day) AS switch_regimen FROM named n
    JOIN changes c ON c.patient = n.patient AND c.day > n.start_dmy AND c.regimen <> n.regimen GROUP BY ALL)
SELECT n.*, p.facility, w.switch_dmy, w.switch_regimen FROM named n LEFT JOIN patients p USING (patient)
LEFT JOIN switched w ON w.patient = n.patient AND w.start_dmy = n.start_dmy""")

TB_REPORT_SQL = with_register(f"""
ep AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY patient, episode_id
        ORDER BY reg_dmy DESC NULLS LAST, tb_start_dmy DESC NULLS LAST, tb_end_dmy DESC NULLS LAST,
                 tb_outcome DESC NULLS LAST) AS rn FROM tb_c WHERE patient IS NOT NULL AND episode_id IS NOT NULL) WHERE rn = 1),
seen AS (SELECT DISTINCT {clean("PATIENT")} AS patient, {clean("EPISODE_ID")} AS episode_id, true AS visited FROM vis_tb),
timed AS (SELECT e.*, p.facility, s.visited, CASE WHEN tb_start_dmy IS NULL THEN NULL WHEN haart_dmy <= tb_start_dmy THEN 'before'
    WHEN haart_dmy <= coalesce(tb_end_dmy, haart_dmy) THEN 'during' ELSE 'not' END AS art
    FROM ep e LEFT JOIN patients p USING (patient) LEFT JOIN seen s ON s.patient = e.patient AND s.episode_id = e.episode_id)
SELECT facility, {quarter_sql("reg_dmy")} AS quarter, tb_outcome, count(*) AS episodes, count(visited) AS visited, count(tb_start_dmy) AS started,
    count(*) FILTER (art = 'before') AS art_before, count(*) FILTER (art = 'during') AS art_during, count(*) FILTER (art = 'not') AS art_not,
    avg(tb_end_dmy - tb_start_dmy) AS mean_days FROM timed GROUP BY ALL""")

DRUG_CONSUMPTION_SQL = with_register("""
taken AS (SELECT d.patient, p.facility, d.drug, d.art_sd_dmy AS since, least(coalesce(d.art_ed_dmy, DATE '2023-01-01'), DATE '2023-01-01',
        coalesce(CASE WHEN p.outcome IN ('10', '11', '30', '31', '40', '41') THEN p.outcome_dmy END, DATE '2023-01-01')) AS until
    FROM drugs d LEFT JOIN patients p USING (patient) WHERE d.drug IS NOT NULL AND d.art_sd_dmy IS NOT NULL),
days AS (SELECT DISTINCT patient, facility, drug, CAST(unnest(generate_series(since, until - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
    FROM taken WHERE until > since),
marked AS (SELECT *, coalesce(lag(day) OVER (PARTITION BY patient, drug ORDER BY day) < day - 1, true) AS starts FROM days)
SELECT facility, strftime(day, '%Y-%m') AS month, drug, count(DISTINCT patient) AS patients, count(*) AS patient_days,
    count(DISTINCT patient) FILTER (starts) AS started FROM marked WHERE day >= DATE '2015-01-01' GROUP BY ALL""")

LINE_LIST_MATCH_SQL = with_register(f"""{EXPORT_CTES},
r AS (SELECT patient, folder_number, facility, birth_dmy AS birth, haart_dmy AS art, outcome = '20' AS active FROM patients),
rows_once AS (SELECT DISTINCT * FROM ll),
e AS (SELECT row_number() OVER () AS entry, folder_number, facility, date_of_birth AS birth, art_start_date AS art, active = 'OUI' AS active FROM rows_once),
one AS (SELECT r.patient, e.entry FROM r JOIN e USING (folder_number) WHERE
    folder_number NOT IN (SELECT folder_number FROM r WHERE folder_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1) AND
    folder_number NOT IN (SELECT folder_number FROM e WHERE folder_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
r2 AS (SELECT *, count(*) OVER (PARTITION BY facility, birth, art) AS n FROM r WHERE patient NOT IN (SELECT patient FROM one)),
e2 AS (SELECT *, count(*) OVER (PARTITION BY facility, birth, art) AS n FROM e WHERE entry NOT IN (SELECT entry FROM one)),
two AS (SELECT r2.patient, e2.entry FROM r2 JOIN e2 USING (facility, birth, art) WHERE r2.n = 1 AND e2.n = 1),
pairs AS (SELECT *, 'folder number' AS matched_by FROM one UNION ALL SELECT *, 'dates' FROM two)
SELECT r.patient, r.folder_number, e.folder_number AS list_folder, p.matched_by, r.facility = e.facility AS same_facility,
    r.birth = e.birth AS same_birth, r.art = e.art AS same_art_start, r.active = e.active AS same_activity
FROM pairs p JOIN r USING (patient) JOIN e USING (entry)
UNION ALL SELECT patient, folder_number, NULL, 'register only', NULL, NULL, NULL, NULL FROM r WHERE patient NOT IN (SELECT patient FROM pairs)
UNION ALL SELECT NULL, NULL, folder_number, 'list only', NULL, NULL, NULL, NULL FROM e WHERE entry NOT IN (SELECT entry FROM pairs)""")

SILENT_TRANSFERS_SQL = with_register("""
seen AS (SELECT patient, max(visit_dmy) AS last_visit_dmy FROM vis_c WHERE visit_dmy <= DATE '2022-12-31' GROUP BY patient),
pairs AS (SELECT l.patient, l.facility, s.last_visit_dmy, c.patient AS new_patient, c.facility AS new_facility, c.enrol_date AS new_enrol_date,
        coalesce(l.haart_dmy = c.haart_dmy, false) AS same_art_start
    FROM patients l JOIN seen s USING (patient) JOIN patients c ON c.patient <> l.patient AND c.gender = l.gender AND c.birth_dmy = l.birth_dmy
        AND c.facility <> l.facility AND c.enrol_date > s.last_visit_dmy
    WHERE l.outcome IN ('40', '41') AND l.gender IN ('1', '2'))
SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY patient) AS candidates, row_number() OVER (PARTITION BY patient
    ORDER BY same_art_start DESC, new_enrol_date, new_patient) AS rn FROM pairs) WHERE rn = 1""")
