"""Reference SQL (DuckDB, over the raw exports) for the AHD cascade jobs.

Attachments are written as plain range joins with ``row_number`` selection,
and cohorts as chained ``NOT IN`` filters: the direct reading of the rules.
"""

from __future__ import annotations

from carecascade.plans.sql_common import with_register

LATEST_FIRST = "visit_dmy DESC, next_visit_dmy DESC NULLS LAST, tb_status DESC NULLS LAST"
RESULT_ORDER = "CASE lab_t WHEN '+' THEN 0 WHEN '-' THEN 1 ELSE 2 END, lab_t"


def _attach(name: str, anchors: str, anchor: str, events: str, lo: int, hi: int, tie: str,
            date_out: str, value: str, value_out: str) -> str:
    return f"""{name} AS (SELECT patient, {anchor}, lab_dmy AS {date_out}, {value} AS {value_out} FROM (
    SELECT a.patient, a.{anchor}, e.lab_dmy, e.{value}, row_number() OVER (
        PARTITION BY a.patient, a.{anchor} ORDER BY e.lab_dmy DESC, {tie}) AS rn
    FROM {anchors} a JOIN {events} e ON e.patient = a.patient
     AND e.lab_dmy BETWEEN a.{anchor} + ({lo}) AND a.{anchor} + ({hi})) WHERE rn = 1)"""


def enriched_ctes(vl_days: int = 360) -> str:
    """CTEs ending in ``enriched``: every visit key with attachments, gap and transfer."""
    return f"""
vk AS (SELECT DISTINCT patient, visit_dmy, next_visit_dmy, tb_status FROM vis_c
       WHERE patient IS NOT NULL AND visit_dmy IS NOT NULL),
gaps AS (SELECT *, lag(next_visit_dmy) OVER (PARTITION BY patient
         ORDER BY visit_dmy, next_visit_dmy ASC NULLS LAST, tb_status ASC NULLS LAST) AS last_next_app FROM vk),
vdays AS (SELECT DISTINCT patient, visit_dmy FROM vk),
cd4 AS (SELECT patient, lab_dmy, lab_v FROM labs WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL AND lab_dmy IS NOT NULL),
rna AS (SELECT patient, lab_dmy, lab_v FROM labs WHERE lab_id = 'RNA' AND lab_v IS NOT NULL AND lab_dmy IS NOT NULL),
crag AS (SELECT patient, lab_dmy, lab_t FROM labs WHERE lab_id = 'CRAG' AND lab_t IS NOT NULL AND lab_dmy IS NOT NULL),
lam AS (SELECT patient, lab_dmy, lab_t FROM labs WHERE lab_id = 'LAM' AND lab_t IS NOT NULL AND lab_dmy IS NOT NULL),
{_attach("a_cd4", "vdays", "visit_dmy", "cd4", -7, 7, "e.lab_v ASC", "cd4_date", "lab_v", "cd4_value")},
{_attach("a_vl", "vdays", "visit_dmy", "rna", -vl_days, -1, "e.lab_v DESC", "lastvl_date", "lab_v", "lastvl_value")},
{_attach("a_l3", "vdays", "visit_dmy", "cd4", -90, -1, "e.lab_v ASC", "last3cd4_date", "lab_v", "last3cd4_value")},
cdays AS (SELECT DISTINCT patient, cd4_date FROM a_cd4),
{_attach("a_crag", "cdays", "cd4_date", "crag", -7, 7, RESULT_ORDER.replace("lab_t", "e.lab_t"), "crag_date", "lab_t", "crag_value")},
{_attach("a_lam", "cdays", "cd4_date", "lam", -7, 7, RESULT_ORDER.replace("lab_t", "e.lab_t"), "tbm_date", "lab_t", "tbm_value")},
trf AS (SELECT t.patient, t.transfer_dmy, bool_or(t.facility_from = p.facility) AS o,
               bool_or(t.facility_to = p.facility) AS i
        FROM transfers_c t JOIN patients p ON p.patient = t.patient
        WHERE t.transfer_dmy IS NOT NULL GROUP BY t.patient, t.transfer_dmy),
enriched AS (
  SELECT g.patient, g.visit_dmy, g.next_visit_dmy, g.tb_status, p.facility, p.birth_dmy, p.haart_dmy,
         p.method_into_art, p.transfer_in_dmy, p.outcome, p.outcome_dmy, p.enrol_date, p.folder_number,
         c.cd4_date, c.cd4_value,
         CASE WHEN c.cd4_value < 200 THEN '0-199' WHEN c.cd4_value < 1000 THEN '200-999'
              WHEN c.cd4_value IS NOT NULL THEN '1000+' END AS cd4_category,
         cr.crag_date, cr.crag_value, lm.tbm_date, lm.tbm_value, v.lastvl_date, v.lastvl_value,
         l3.last3cd4_date, l3.last3cd4_value, g.last_next_app,
         CAST(g.visit_dmy - g.last_next_app AS INTEGER) AS miss_app_days,
         CASE WHEN t.o THEN 'transfer out' WHEN t.i THEN 'transfer in' END AS transfer,
         CAST(year(g.visit_dmy) AS VARCHAR) || '-Q' || CAST(quarter(g.visit_dmy) AS VARCHAR) AS vis_quarter
  FROM gaps g
  LEFT JOIN patients p ON p.patient = g.patient
  LEFT JOIN a_cd4 c ON c.patient = g.patient AND c.visit_dmy = g.visit_dmy
  LEFT JOIN a_vl v ON v.patient = g.patient AND v.visit_dmy = g.visit_dmy
  LEFT JOIN a_l3 l3 ON l3.patient = g.patient AND l3.visit_dmy = g.visit_dmy
  LEFT JOIN a_crag cr ON cr.patient = g.patient AND cr.cd4_date = c.cd4_date
  LEFT JOIN a_lam lm ON lm.patient = g.patient AND lm.cd4_date = c.cd4_date
  LEFT JOIN trf t ON t.patient = g.patient AND t.transfer_dmy = g.visit_dmy)"""


def _pick(where: str, order: str = LATEST_FIRST) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY patient ORDER BY {order}) AS rn "
            f"FROM elig WHERE {where}) WHERE rn = 1)")


def cohort_ctes(start: str, end: str, vl_days: int = 360, min_age: int | None = 1825,
                exclude_covered: bool = True, exclude_returnees: bool = True) -> str:
    """CTEs ending in ``cohorts``: (category, chosen visit row) for the five AHD cohorts."""
    cov = "NOT (last3cd4_value IS NOT NULL AND cd4_value IS NULL)" if exclude_covered else "TRUE"
    age = f"AND DATE '{start}' - birth_dmy >= {min_age}" if min_age is not None else ""
    not_ret = "AND patient NOT IN (SELECT patient FROM c_ret)" if exclude_returnees else ""
    earlier = "SELECT patient FROM c_ni UNION SELECT patient FROM c_ret UNION SELECT patient FROM c_hvl"
    return f"""{enriched_ctes(vl_days)},
elig AS (SELECT * FROM enriched WHERE visit_dmy BETWEEN DATE '{start}' AND DATE '{end}' {age}),
c_ni AS {_pick(f"visit_dmy = haart_dmy AND method_into_art = '0' AND {cov}")},
c_ret AS {_pick("miss_app_days > 90 AND (transfer_in_dmy IS NULL OR visit_dmy <> transfer_in_dmy) "
                "AND NOT (visit_dmy = outcome_dmy AND outcome IN ('30', '31'))")},
c_hvl AS {_pick(f"lastvl_value > 1000 AND {cov} {not_ret}")},
never AS (SELECT patient FROM patients WHERE patient NOT IN (
    SELECT patient FROM labs WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL AND lab_dmy < DATE '{start}')),
c_nc AS {_pick(f"patient IN (SELECT patient FROM never) AND patient NOT IN ({earlier}) "
               f"AND DATE '{start}' - enrol_date > 365", "cd4_date DESC NULLS LAST, " + LATEST_FIRST)},
c_oth AS {_pick(f"patient NOT IN ({earlier} UNION SELECT patient FROM c_nc)")},
cohorts AS (
    SELECT 'new art initiations' AS category, * FROM c_ni UNION ALL
    SELECT 'returnees', * FROM c_ret UNION ALL
    SELECT 'high vl', * FROM c_hvl UNION ALL
    SELECT 'patient with no cd4', * FROM c_nc UNION ALL
    SELECT 'Other patients', * FROM c_oth)"""


def _pct(n: str, d: str) -> str:
    return f"round_even(10000.0 * {n} / NULLIF({d}, 0), 0) / 100"


def cascade_sql(start: str, end: str, by_facility: bool = False, **rules) -> str:
    """The cascade table, per category (and facility) plus total rows."""
    key = "facility, " if by_facility else ""
    counts = """count(*) AS eligible, count(cd4_value) AS cd4_done, count(*) FILTER (WHERE cd4_value < 200) AS cd4_lt200,
        count(*) FILTER (WHERE cd4_value < 200 AND tbm_value IS NOT NULL) AS lam_done,
        count(*) FILTER (WHERE cd4_value < 200 AND crag_value IS NOT NULL) AS crag_done,
        count(*) FILTER (WHERE cd4_value < 200 AND tbm_value = '+') AS lam_pos,
        count(*) FILTER (WHERE cd4_value < 200 AND crag_value = '+') AS crag_pos"""
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in
                     ["eligible", "cd4_done", "cd4_lt200", "lam_done", "crag_done", "lam_pos", "crag_pos"])
    return with_register(f"""{cohort_ctes(start, end, **rules)},
cnt AS (SELECT {key}category, {counts} FROM cohorts GROUP BY {key}category),
tot AS (SELECT {key}'Total(patient)' AS category, {sums} FROM cnt {"GROUP BY facility" if by_facility else ""}),
allr AS (SELECT * FROM cnt UNION ALL SELECT * FROM tot),
fin AS (SELECT {key}category, CASE WHEN category IN ('Other patients', 'Total(patient)') THEN NULL ELSE eligible END
        AS eligible, cd4_done, cd4_lt200, lam_done, crag_done, lam_pos, crag_pos FROM allr)
SELECT {key}category, eligible, cd4_done, {_pct("cd4_done", "eligible")} AS pct_cd4_done,
       cd4_lt200, {_pct("cd4_lt200", "cd4_done")} AS pct_cd4_lt200,
       lam_done, {_pct("lam_done", "cd4_lt200")} AS pct_lam_done,
       crag_done, {_pct("crag_done", "cd4_lt200")} AS pct_crag_done,
       lam_pos, {_pct("lam_pos", "lam_done")} AS pct_lam_pos,
       crag_pos, {_pct("crag_pos", "crag_done")} AS pct_crag_pos
FROM fin""")


def cohort_sql(category: str, columns: str, start: str = "2022-01-01", end: str = "2022-06-30") -> str:
    """One cohort's rows."""
    return with_register(f"""{cohort_ctes(start, end)}
SELECT patient, {columns} FROM cohorts WHERE category = '{category}'""")


ENRICH_VISITS_SQL = with_register(f"""{enriched_ctes()}
SELECT patient, visit_dmy, next_visit_dmy, tb_status, facility, birth_dmy, haart_dmy, method_into_art,
       transfer_in_dmy, outcome, outcome_dmy, enrol_date, cd4_date, cd4_value, cd4_category, crag_date, crag_value,
       tbm_date, tbm_value, lastvl_date, lastvl_value, last3cd4_date, last3cd4_value, last_next_app, miss_app_days,
       transfer, vis_quarter
FROM enriched""")

APPOINTMENT_GAPS_SQL = with_register(f"""{enriched_ctes()}
SELECT patient, visit_dmy, next_visit_dmy, tb_status, last_next_app,
       CAST(visit_dmy - last_next_app AS INTEGER) AS miss_app_days
FROM gaps""")

ELIGIBLE_VISITS_SQL = with_register(f"""{enriched_ctes()}
SELECT patient, visit_dmy, next_visit_dmy, tb_status, cd4_value, crag_value, tbm_value, lastvl_value,
       last3cd4_value, miss_app_days
FROM enriched WHERE visit_dmy BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
  AND DATE '2022-01-01' - birth_dmy >= 1825""")

NEVER_TESTED_SQL = with_register("""
SELECT patient FROM patients WHERE patient NOT IN (
    SELECT patient FROM labs WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL AND lab_dmy < DATE '2022-01-01')""")

NEW_INITIATIONS_SQL = cohort_sql("new art initiations", "visit_dmy, cd4_value, crag_value, tbm_value")
RETURNEES_SQL = cohort_sql("returnees", "visit_dmy, miss_app_days, cd4_value, crag_value, tbm_value")
HIGH_VIRAL_LOAD_SQL = cohort_sql("high vl", "visit_dmy, lastvl_value, cd4_value, crag_value, tbm_value")
NO_CD4_SQL = cohort_sql("patient with no cd4", "visit_dmy, enrol_date, cd4_date, cd4_value, crag_value, tbm_value")
OTHER_PATIENTS_SQL = cohort_sql("Other patients", "visit_dmy, cd4_value, crag_value, tbm_value")

AHD_CASCADE_SQL = cascade_sql("2022-01-01", "2022-06-30")
AHD_CASCADE_BY_FACILITY_SQL = cascade_sql("2021-01-01", "2021-12-31", by_facility=True, vl_days=390, min_age=None,
                                          exclude_covered=False, exclude_returnees=False)

AHD_LINE_LISTS_SQL = with_register(f"""{cohort_ctes("2022-01-01", "2022-06-30")}
SELECT category, patient, folder_number, facility, visit_dmy, next_visit_dmy, birth_dmy, haart_dmy, cd4_date,
       cd4_value, cd4_category, crag_date, crag_value, tbm_date, tbm_value, lastvl_date, lastvl_value,
       last3cd4_date, last3cd4_value
FROM cohorts WHERE category <> 'Other patients'""")

PATIENTS_SEEN_SQL = with_register("""
SELECT count(DISTINCT v.patient) AS patients
FROM vis_c v JOIN patients p ON p.patient = v.patient
WHERE v.visit_dmy BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' AND DATE '2022-01-01' - p.birth_dmy >= 1825""")

LATEST_CD4_DISTRIBUTION_SQL = with_register("""
latest AS (SELECT patient, lab_v, row_number() OVER (PARTITION BY patient ORDER BY lab_dmy DESC, lab_v ASC) AS rn
    FROM labs WHERE lab_id = 'CD4A' AND lab_v IS NOT NULL AND lab_dmy BETWEEN DATE '2022-01-01' AND DATE '2022-06-30')
SELECT CASE WHEN lab_v < 200 THEN '0-199' WHEN lab_v < 1000 THEN '200-999' ELSE '1000+' END AS cd4_category,
       count(*) AS patients
FROM latest WHERE rn = 1 GROUP BY 1""")

SAME_DAY_TRANSFERS_SQL = with_register(f"""{enriched_ctes()},
keys AS (SELECT DISTINCT patient, visit_dmy, next_visit_dmy, tb_status FROM vis_c WHERE patient IS NOT NULL)
SELECT k.patient, k.visit_dmy, k.next_visit_dmy, k.tb_status, p.facility,
       CASE WHEN t.o THEN 'transfer out' WHEN t.i THEN 'transfer in' END AS transfer
FROM keys k LEFT JOIN patients p ON p.patient = k.patient
LEFT JOIN trf t ON t.patient = k.patient AND t.transfer_dmy = k.visit_dmy""")
