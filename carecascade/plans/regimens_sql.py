"""Reference SQL (DuckDB, over the raw exports) for the regimen jobs."""

from carecascade.plans.ahd_sql import enriched_ctes
from carecascade.plans.sql_common import quarter_sql, pct_sql, with_register


def _ceil_age(start: str, end: str) -> str:
    return f"CAST(ceil(({end} - {start}) / 365.0) AS INTEGER)"


def _floor_age(start: str, end: str) -> str:
    return f"CAST(floor(({end} - {start}) / 365.0) AS INTEGER)"


DRUG_EPISODES_SQL = with_register(f"""
eg AS (SELECT d.patient, d.art_sd_dmy, d.art_ed_dmy, max(p.birth_dmy) AS birth_dmy
       FROM drugs d LEFT JOIN patients p ON p.patient = d.patient
       WHERE d.art_sd_dmy IS NOT NULL GROUP BY d.patient, d.art_sd_dmy, d.art_ed_dmy),
ed AS (SELECT DISTINCT d.patient, d.art_sd_dmy, d.art_ed_dmy, d.drug, c.pos FROM drugs d JOIN canon c ON c.drug = d.drug
       WHERE d.art_sd_dmy IS NOT NULL),
ej AS (SELECT patient, art_sd_dmy, art_ed_dmy, string_agg(drug, '/' ORDER BY pos) AS drugs FROM ed
       GROUP BY patient, art_sd_dmy, art_ed_dmy),
ea AS (SELECT eg.*, ej.drugs, {_ceil_age("eg.birth_dmy", "DATE '2021-12-31'")} AS age,
              {_ceil_age("eg.birth_dmy", "eg.art_sd_dmy")} AS age_at_start
       FROM eg LEFT JOIN ej ON ej.patient = eg.patient AND ej.art_sd_dmy = eg.art_sd_dmy
        AND ej.art_ed_dmy IS NOT DISTINCT FROM eg.art_ed_dmy)
SELECT patient, art_sd_dmy, art_ed_dmy, drugs, {quarter_sql("art_sd_dmy")} AS start_quarter,
       year(art_sd_dmy) AS start_year, age,
       CASE WHEN age < 5 THEN '<5' WHEN age <= 9 THEN '5-9' WHEN age <= 14 THEN '10-14' WHEN age <= 18 THEN '15-18'
            WHEN age IS NOT NULL THEN '>18' END AS age_band,
       age_at_start,
       CASE WHEN age_at_start < 15 THEN 'paediatric' WHEN age_at_start IS NOT NULL THEN 'adult' END AS start_group
FROM ea""")

REGIMEN_AT_VISIT_SQL = with_register("""
vd AS (SELECT DISTINCT patient, visit_dmy FROM vis_c
       WHERE patient IS NOT NULL AND visit_dmy BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'),
act AS (SELECT DISTINCT v.patient, v.visit_dmy, d.drug, c.pos FROM vd v
        JOIN drugs d ON d.patient = v.patient AND d.art_sd_dmy <= v.visit_dmy
         AND (d.art_ed_dmy IS NULL OR d.art_ed_dmy > v.visit_dmy)
        JOIN canon c ON c.drug = d.drug)
SELECT patient, visit_dmy, string_agg(drug, '/' ORDER BY pos) AS regimen,
       CAST(length(string_agg(drug, '/' ORDER BY pos)) AS INTEGER) AS counting
FROM act GROUP BY patient, visit_dmy""")

_CURRENT = """
cur_d AS (SELECT DISTINCT d.patient, d.drug, c.pos FROM drugs d JOIN canon c ON c.drug = d.drug
          WHERE d.art_ed_dmy IS NULL),
cur AS (SELECT c.patient, c.regimen, s.start_dmy FROM
          (SELECT patient, string_agg(drug, '/' ORDER BY pos) AS regimen FROM cur_d GROUP BY patient) c
        JOIN (SELECT patient, max(art_sd_dmy) AS start_dmy FROM drugs
              WHERE art_ed_dmy IS NULL AND drug IS NOT NULL GROUP BY patient) s ON s.patient = c.patient)"""

CURRENT_REGIMEN_SQL = with_register(f"""{_CURRENT}
SELECT patient, regimen, start_dmy FROM cur""")

_SNAPSHOT = f"""{_CURRENT},
lv AS (SELECT patient, visit_dmy AS last_visit_dmy, next_visit_dmy FROM (
        SELECT patient, visit_dmy, next_visit_dmy, row_number() OVER (PARTITION BY patient
          ORDER BY visit_dmy DESC NULLS LAST, next_visit_dmy DESC NULLS LAST) AS rn
        FROM vis_c WHERE patient IS NOT NULL) WHERE rn = 1),
base AS (SELECT c.*, lv.last_visit_dmy, lv.next_visit_dmy, p.birth_dmy, p.haart_dmy, p.outcome, p.facility
         FROM cur c LEFT JOIN lv ON lv.patient = c.patient LEFT JOIN patients p ON p.patient = c.patient),
vl AS (SELECT patient, last_visit_dmy, lab_v AS last_vl FROM (
        SELECT b.patient, b.last_visit_dmy, l.lab_v, row_number() OVER (PARTITION BY b.patient
          ORDER BY l.lab_dmy DESC, l.lab_v DESC) AS rn
        FROM base b JOIN labs l ON l.patient = b.patient AND l.lab_id = 'RNA' AND l.lab_v IS NOT NULL
         AND l.lab_dmy BETWEEN b.last_visit_dmy - 365 AND b.last_visit_dmy) WHERE rn = 1),
snap0 AS (SELECT b.*, vl.last_vl, {_floor_age("b.birth_dmy", "DATE '2021-12-31'")} AS age,
                 {_floor_age("b.haart_dmy", "DATE '2021-12-31'")} AS years_on_art
          FROM base b LEFT JOIN vl ON vl.patient = b.patient),
snap AS (SELECT patient, regimen, start_dmy, last_visit_dmy, next_visit_dmy, last_vl, age,
    CASE WHEN age < 5 THEN '<5' WHEN age <= 9 THEN '5-9' WHEN age <= 14 THEN '10-14' WHEN age <= 19 THEN '15-19'
         WHEN age IS NOT NULL THEN '>19' END AS age_band,
    CASE WHEN age <= 19 THEN 'Child' WHEN age IS NOT NULL THEN 'Adult' END AS age_type,
    years_on_art,
    CASE WHEN years_on_art < 1 THEN '<1' WHEN years_on_art <= 2 THEN '1-2' WHEN years_on_art IS NOT NULL THEN '>2' END
      AS art_band,
    outcome, facility FROM snap0)"""

REGIMEN_SNAPSHOT_SQL = with_register(f"""{_SNAPSHOT}
SELECT * FROM snap""")


def _frequency(col: str, order: str) -> str:
    return with_register(f"""{_SNAPSHOT},
f AS (SELECT {col}, count(*) AS freq FROM snap WHERE outcome = '20' GROUP BY {col}),
c AS (SELECT {col}, freq, sum(freq) OVER (ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS cums,
             sum(freq) OVER () AS total FROM f)
SELECT {col}, freq, {pct_sql("freq", "total")} AS perc, CAST(cums AS BIGINT) AS cums,
       {pct_sql("cums", "total")} AS cump FROM c""")


IN_CARE_BY_AGE_SQL = _frequency(
    "age_band", "CASE age_band WHEN '<5' THEN 1 WHEN '5-9' THEN 2 WHEN '10-14' THEN 3 WHEN '15-19' THEN 4 "
                "WHEN '>19' THEN 5 ELSE 6 END")
IN_CARE_BY_REGIMEN_SQL = _frequency("regimen", "regimen COLLATE \"binary\"")

CONCURRENT_EPISODES_SQL = with_register("""
op AS (SELECT DISTINCT patient, art_id, art_sd_dmy FROM drugs WHERE art_ed_dmy IS NULL)
SELECT a.patient, a.art_id, a.art_sd_dmy, b.art_id AS other_art_id, b.art_sd_dmy AS other_art_sd_dmy
FROM op a LEFT JOIN op b ON b.patient = a.patient AND b.art_sd_dmy <= a.art_sd_dmy
 AND NOT (b.art_id IS NOT DISTINCT FROM a.art_id AND b.art_sd_dmy IS NOT DISTINCT FROM a.art_sd_dmy)""")

del enriched_ctes
