"""Shared pieces of the reference SQL: the cleaning rules restated for DuckDB.

The reference statements read the raw exports registered as views under
their table names and re-derive the cleaned register with these common table
expressions.  They are written as plain joins and ``row_number`` selections,
a different plan from the Spark jobs, so that tests can compare the two.
"""

from __future__ import annotations

# Unicode white space (the same set as Java's White_Space property) for RE2.
WS = r"[\t\n\x0B\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trimmed(col: str) -> str:
    """SQL for text trimmed of Unicode white space at both ends."""
    return f"regexp_replace(CAST({col} AS VARCHAR), '^{WS}+|{WS}+$', '', 'g')"


def clean(col: str) -> str:
    """SQL for trimmed text with '' and 'NULL' as null."""
    t = trimmed(col)
    return f"(CASE WHEN {t} IN ('', 'NULL') THEN NULL ELSE {t} END)"


def clean_date(col: str) -> str:
    """SQL for an exact yyyy-mm-dd real date, else null."""
    c = clean(col)
    return f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def clean_number(col: str) -> str:
    """SQL for the first decimal number of the text (commas removed), else null."""
    c = clean(col)
    return (f"TRY_CAST(NULLIF(regexp_extract(replace({c}, ',', ''), "
            f"'[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?', 0), '') AS DOUBLE)")


PAT_TEXT = ["COHORT", "FACILITY", "GENDER", "HAART", "FHV_STAGE_WHO", "TB_FHV", "METHOD_INTO_ART", "OUTCOME"]
PAT_DATES = ["BIRTH_DMY", "FRSVIS_DMY", "HIVP_DMY", "HAART_DMY", "TRANSFER_IN_DMY", "OUTCOME_DMY"]
# Column order of the cleaned patient table; conflicting rows of one patient
# are settled by the latest ART start, then by these columns, largest first.
PAT_ORDER = ["cohort", "facility", "gender", "birth_dmy", "frsvis_dmy", "hivp_dmy", "haart", "fhv_stage_who",
             "tb_fhv", "method_into_art", "transfer_in_dmy", "outcome", "outcome_dmy", "enrol_date", "enrol_year"]


def _cols(spec: list[tuple[str, str]]) -> str:
    out = []
    for name, kind in spec:
        expr = {"t": clean, "d": clean_date, "n": clean_number}[kind](name)
        out.append(f"{expr} AS {name.lower()}")
    return ", ".join(out)


_PAT_SPEC = [("PATIENT", "t"), ("COHORT", "t"), ("FACILITY", "t"), ("GENDER", "t"), ("BIRTH_DMY", "d"),
             ("FRSVIS_DMY", "d"), ("HIVP_DMY", "d"), ("HAART", "t"), ("HAART_DMY", "d"), ("FHV_STAGE_WHO", "t"),
             ("TB_FHV", "t"), ("METHOD_INTO_ART", "t"), ("TRANSFER_IN_DMY", "d"), ("OUTCOME", "t"),
             ("OUTCOME_DMY", "d")]
_VIS_SPEC = [("PATIENT", "t"), ("VISIT_DMY", "d"), ("NEXT_VISIT_DMY", "d"), ("TB_STATUS", "t"), ("WHO_STAGE", "n"),
             ("USER_DEFINED_VISIT_VAR2", "t"), ("USER_DEFINED_VISIT_VAR3", "t")]
_LAB_SPEC = [("PATIENT", "t"), ("LAB_DMY", "d"), ("LAB_ID", "t"), ("LAB_V", "n"), ("LAB_T", "t"),
             ("EPISODE_TYPE", "t"), ("EPISODE_ID", "t")]
_ART_SPEC = [("PATIENT", "t"), ("ART_ID", "t"), ("ART_SD_DMY", "d"), ("ART_ED_DMY", "d")]
_TB_SPEC = [("PATIENT", "t"), ("TB_OUTCOME", "t"), ("EPISODE_ID", "t"), ("REG_DMY", "d"), ("TB_START_DMY", "d"),
            ("TB_END_DMY", "d")]
_TR_SPEC = [("PATIENT", "t"), ("EPISODE_ID", "t"), ("TRANSFER_DMY", "d"), ("FACILITY_FROM", "t"), ("FACILITY_TO", "t"),
            ("TRANSFER_ACTION", "t")]
_DRUGS = "('J05AE08','ATV'),('J05AE10','DRV'),('J05AF01','AZT'),('J05AF04','D4T'),('J05AF05','3TC'),('J05AF06','ABC')," \
         "('J05AF07','TDF'),('J05AF09','FTC'),('J05AG01','NVP'),('J05AG03','EFV'),('J05AR10','LPV'),('J05AX12','DTG')"
# Canonical position of each drug inside a regimen name.
CANONICAL = "('TDF',1),('D4T',2),('AZT',3),('ABC',4),('3TC',5),('FTC',6),('EFV',7),('NVP',8),('LPV',9),('ATV',10)," \
            "('DRV',11),('DTG',12)"

CLEAN_CTES = f"""
pat_c0 AS (SELECT DISTINCT {_cols(_PAT_SPEC)} FROM pat),
pat_c AS (SELECT *, CASE WHEN method_into_art = '1' THEN transfer_in_dmy WHEN method_into_art = '0' THEN haart_dmy END
                    AS enrol_date FROM pat_c0),
pat_e AS (SELECT *, year(enrol_date) AS enrol_year FROM pat_c),
dem_c AS (SELECT DISTINCT {clean('PATIENT')} AS patient, {clean('FOLDER_NUMBER')} AS folder_number FROM dem),
vis_c AS (SELECT DISTINCT {_cols(_VIS_SPEC)} FROM vis),
lab_c AS (SELECT DISTINCT {_cols(_LAB_SPEC)} FROM lab),
art_c AS (SELECT DISTINCT {_cols(_ART_SPEC)} FROM art),
tb_c AS (SELECT DISTINCT {_cols(_TB_SPEC)} FROM tb),
transfers_c AS (SELECT DISTINCT {_cols(_TR_SPEC)} FROM transfers),
drug_codes(code, drug) AS (VALUES {_DRUGS}),
canon(drug, pos) AS (VALUES {CANONICAL}),
pbest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient ORDER BY haart_dmy DESC NULLS LAST,
        {", ".join(c + " DESC NULLS LAST" for c in PAT_ORDER)}) AS rn
    FROM pat_e WHERE patient IS NOT NULL) WHERE rn = 1),
patients AS (SELECT p.*, f.folder_number FROM pbest p LEFT JOIN (
    SELECT patient, min(folder_number) AS folder_number FROM dem_c WHERE patient IS NOT NULL GROUP BY patient) f
    USING (patient)),
ft_raw AS (
    SELECT patient, visit_dmy AS lab_dmy, 'CRAG' AS lab_id, lower(user_defined_visit_var2) AS t FROM vis_c
    UNION ALL
    SELECT patient, visit_dmy, 'LAM', lower(user_defined_visit_var3) FROM vis_c),
ft AS (SELECT DISTINCT patient, lab_dmy, lab_id,
        CASE WHEN t LIKE 'pa%' OR t LIKE 'pc%' OR t LIKE 'pn%' OR t LIKE 'nf%' THEN NULL
             WHEN t LIKE 'n%' THEN '-' WHEN t LIKE 'p%' THEN '+' END AS lab_t
    FROM ft_raw WHERE patient IN (SELECT patient FROM pat_c WHERE patient IS NOT NULL) AND lab_dmy IS NOT NULL),
labs AS (SELECT DISTINCT * FROM (
    SELECT patient, lab_dmy, lab_id, lab_v, lab_t, episode_type, episode_id FROM lab_c
    UNION ALL
    SELECT patient, lab_dmy, lab_id, CAST(NULL AS DOUBLE), lab_t, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM ft WHERE lab_t IS NOT NULL) WHERE patient IS NOT NULL),
drugs AS (SELECT a.*, d.drug FROM (SELECT DISTINCT patient, art_id, art_sd_dmy, art_ed_dmy FROM art_c
    WHERE patient IS NOT NULL) a LEFT JOIN drug_codes d ON a.art_id = d.code)
"""


def with_register(body: str) -> str:
    """A full statement: the cleaning CTEs followed by ``body`` (more CTEs then a SELECT)."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {CLEAN_CTES}\n{body}"
    return f"WITH {CLEAN_CTES},\n{body}"


def blank_null(col: str) -> str:
    """SQL for export text trimmed, '' as null."""
    t = trimmed(col)
    return f"(CASE WHEN {t} = '' THEN NULL ELSE {t} END)"


def folder_date_sql(col: str) -> str:
    """SQL for the enrolment month coded as yy/MM after the second '/' of a folder number."""
    code = f"regexp_extract({col}, '^[^/]*/[^/]*/(.{{5}})', 1)"
    text = f"'20' || substr({code}, 1, 2) || '-' || substr({code}, 4, 2) || '-01'"
    return f"(CASE WHEN regexp_full_match({code}, '\\d{{2}}/\\d{{2}}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)"


def quarter_sql(col: str) -> str:
    """SQL for the yyyy-Qn label of a date."""
    return f"(CAST(year({col}) AS VARCHAR) || '-Q' || CAST(quarter({col}) AS VARCHAR))"


def pct_sql(n: str, d: str) -> str:
    """SQL for 100*n/d rounded half-even to 2 places, null on a zero base."""
    return f"(round_even(10000.0 * {n} / NULLIF({d}, 0), 0) / 100)"


LINE_LIST_TEXT = ["folder_number", "facility", "gender", "active", "outcome", "prior_art", "method_into_art",
                  "last_art_visit_code", "last_art_prescription_code", "last_cr_ag_result"]
LINE_LIST_DATES = ["date_of_birth", "outcome_date", "art_start_date", "first_visit_date", "last_art_visit_date",
                   "last_art_next_appointment_date", "last_art_cd4_date", "last_art_vl_date",
                   "last_art_prescription_date"]
HOSPITAL_TEXT = ["historique_arv", "examen_tb_lam", "cr_ag_sang", "tb_diagnostiquee_en_hospit", "traitement_tb_commence",
                 "cryptococcique_o_n"]
HOSPITAL_DATES = ["date_dadmission", "date_de_sortie", "date_debut_arv", "date_charge_virale"]

EXPORT_CTES = f"""
ll AS (SELECT {", ".join(f"{blank_null(c)} AS {c}" for c in LINE_LIST_TEXT)},
              {", ".join(f"CAST({c} AS DATE) AS {c}" for c in LINE_LIST_DATES)},
              last_art_cd4_count, last_art_vl_count FROM line_list),
hosp AS (SELECT {", ".join(f"{blank_null(c)} AS {c}" for c in HOSPITAL_TEXT)},
                {", ".join(f"CAST({c} AS DATE) AS {c}" for c in HOSPITAL_DATES)},
                valeur_cd4, valeur_cv FROM hospital)
"""


def with_exports(body: str) -> str:
    """A full statement over the line list (``ll``) and hospital (``hosp``) exports."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {EXPORT_CTES}\n{body}"
    return f"WITH {EXPORT_CTES},\n{body}"
