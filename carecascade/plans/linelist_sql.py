"""Reference SQL (DuckDB, over the raw exports) for the line-list reports."""

from carecascade.plans.sql_common import folder_date_sql, quarter_sql, with_exports


def _active(start: str, end: str) -> str:
    return f"""act AS (SELECT * FROM ll WHERE active = 'OUI' AND NOT (
    coalesce(outcome IN ('Décédé', 'Transféré ailleurs', 'Perdu de vue'), FALSE)
    AND outcome_date BETWEEN DATE '{start}' AND DATE '{end}'))"""


ACTIVE_FILE_SQL = with_exports(f"""{_active("2022-01-01", "2022-03-31")}
SELECT folder_number, facility, art_start_date, last_art_visit_date, last_art_vl_date, last_art_vl_count,
       method_into_art, prior_art, last_art_visit_code FROM act""")

_INITS = f"""
ini0 AS (SELECT *, {folder_date_sql("folder_number")} AS folder_date FROM ll
         WHERE method_into_art = 'Nouveau' AND prior_art = 'Aucun (naïf)'
           AND art_start_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'),
ini AS (SELECT *, CASE WHEN folder_date IS NULL THEN 'code_format_not_correct'
                       WHEN folder_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31' THEN 'start_meet_report_period'
                       ELSE 'start_out_report_period' END AS category_init FROM ini0)"""

PERIOD_INITIATIONS_SQL = with_exports(f"""{_INITS}
SELECT folder_number, facility, art_start_date, folder_date, category_init, last_art_cd4_date, last_art_cd4_count
FROM ini""")

_COUNTS = """count(*) AS total,
    count(*) FILTER (WHERE category_init = 'code_format_not_correct') AS code_format_not_correct,
    count(*) FILTER (WHERE category_init = 'start_meet_report_period') AS start_meet_report_period,
    count(*) FILTER (WHERE category_init = 'start_out_report_period') AS start_out_report_period"""

INITIATION_REPORT_SQL = with_exports(f"""{_INITS}
SELECT 'facility_month' AS level, facility, strftime(art_start_date, '%Y-%m') AS month, {_COUNTS}
FROM ini GROUP BY facility, strftime(art_start_date, '%Y-%m')
UNION ALL SELECT 'facility', facility, NULL, {_COUNTS} FROM ini GROUP BY facility
UNION ALL SELECT 'total', NULL, NULL, {_COUNTS} FROM ini""")

CD4_AT_INITIATION_SQL = with_exports(f"""{_INITS}
SELECT facility, {quarter_sql("art_start_date")} AS quarter, count(*) AS starts,
       count(*) FILTER (WHERE last_art_cd4_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
                        AND last_art_cd4_count IS NOT NULL) AS cd4_done,
       count(*) FILTER (WHERE last_art_cd4_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
                        AND last_art_cd4_count < 200) AS cd4_lt200
FROM ini WHERE category_init = 'start_meet_report_period' GROUP BY 1, 2""")

CRAG_SCREENING_SQL = with_exports(f"""{_active("2022-01-01", "2022-03-31")},
s AS (SELECT facility, last_art_cd4_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
             AND last_art_cd4_count IS NOT NULL AS done, last_art_cd4_count < 200 AS low,
             last_cr_ag_result FROM act)
SELECT facility, count(*) FILTER (WHERE done) AS cd4_done, count(*) FILTER (WHERE done AND low) AS cd4_lt200,
       count(*) FILTER (WHERE done AND low AND last_cr_ag_result IS NOT NULL) AS crag_done,
       count(*) FILTER (WHERE done AND low AND last_cr_ag_result = 'Positif') AS crag_pos
FROM s GROUP BY facility""")


def _funnel(steps: list[tuple[str, str]], start: str, end: str) -> str:
    flags = []
    acc = []
    for name, cond in steps:
        acc.append(f"coalesce({cond}, FALSE)")
        flags.append(f"count(*) FILTER (WHERE {' AND '.join(acc)}) AS {name}")
    cols = ", ".join(flags)
    return with_exports(f"""{_active(start, end)}
SELECT 'facility' AS level, facility, {cols} FROM act GROUP BY facility
UNION ALL SELECT 'total', NULL, {cols} FROM act""")


VL_CASCADE_12M_SQL = _funnel([
    ("active", "TRUE"),
    ("started", "art_start_date < DATE '2021-04-01'"),
    ("visited", "last_art_visit_date BETWEEN DATE '2021-04-01' AND DATE '2022-03-31'"),
    ("vl_done", "last_art_vl_date BETWEEN DATE '2021-04-01' AND DATE '2022-03-31' AND last_art_vl_count IS NOT NULL"),
    ("suppressed", "last_art_vl_count < 1000"),
], "2021-04-01", "2022-03-31")

VL_CASCADE_EARLY_SQL = _funnel([
    ("active", "TRUE"),
    ("initiated", "method_into_art = 'Nouveau' AND prior_art = 'Aucun (naïf)' "
                  "AND art_start_date BETWEEN DATE '2021-09-01' AND DATE '2021-11-30'"),
    ("visited", "last_art_visit_date BETWEEN DATE '2021-09-01' AND DATE '2022-03-31' AND last_art_visit_code = '1T3O'"),
    ("vl_done", "last_art_vl_date BETWEEN DATE '2021-09-01' AND DATE '2022-03-31' AND last_art_vl_count IS NOT NULL "
                f"AND {folder_date_sql('folder_number')} BETWEEN DATE '2021-09-01' AND DATE '2022-03-31'"),
    ("suppressed", "last_art_vl_count < 1000"),
], "2021-09-01", "2022-03-31")

LINE_LIST_LOAD_SQL = with_exports("""
SELECT facility, count(*) AS rows, count(folder_number) AS with_folder FROM ll GROUP BY facility""")
