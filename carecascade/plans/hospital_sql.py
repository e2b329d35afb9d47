"""Reference SQL (DuckDB, over the raw exports) for the hospital reports."""

from carecascade.plans.sql_common import with_exports

_DIS = """dis AS (SELECT *, strftime(date_de_sortie, '%Y-%m') AS month FROM hosp
       WHERE date_de_sortie BETWEEN DATE '2022-01-01' AND DATE '2022-03-31')"""

DISCHARGES_SQL = with_exports(f"""{_DIS}
SELECT date_dadmission, date_de_sortie, month, historique_arv, date_debut_arv, valeur_cd4, examen_tb_lam, cr_ag_sang,
       tb_diagnostiquee_en_hospit, traitement_tb_commence, cryptococcique_o_n, valeur_cv FROM dis""")

INPATIENT_TB_SQL = with_exports(f"""{_DIS},
d AS (SELECT * FROM dis WHERE examen_tb_lam IS NOT NULL AND examen_tb_lam <> 'Sous Traitement TB'),
c AS (SELECT month,
        count(*) FILTER (WHERE tb_diagnostiquee_en_hospit = 'Oui') AS tb_diagn_hospi,
        count(*) FILTER (WHERE tb_diagnostiquee_en_hospit = 'Oui' AND traitement_tb_commence = 'Oui') AS tb_start_hospi,
        count(*) FILTER (WHERE tb_diagnostiquee_en_hospit = 'Oui' AND traitement_tb_commence = 'Oui'
                         AND examen_tb_lam IN ('Positif', 'Négatif')) AS tb_start_bact
      FROM d GROUP BY month)
SELECT month, tb_diagn_hospi, tb_start_hospi, tb_start_bact, tb_start_hospi - tb_start_bact AS tb_start_clin FROM c""")

INPATIENT_CASCADE_SQL = with_exports(f"""{_DIS},
c AS (SELECT month,
        count(*) FILTER (WHERE valeur_cd4 < 200) AS cd4_lt_200,
        count(*) FILTER (WHERE examen_tb_lam = 'Sous Traitement TB') AS sous_ttt_tb,
        count(*) FILTER (WHERE valeur_cd4 < 200 AND examen_tb_lam IN ('Positif', 'Négatif')) AS tb_lam_done,
        count(*) FILTER (WHERE valeur_cd4 < 200 AND examen_tb_lam = 'Positif') AS tb_lam_pos,
        count(*) FILTER (WHERE valeur_cd4 < 200 AND examen_tb_lam = 'Positif' AND traitement_tb_commence = 'Oui')
          AS tb_ttt_start,
        count(*) FILTER (WHERE valeur_cd4 < 200 AND cr_ag_sang IN ('Sang Nég', 'Sang pos')) AS crag_done,
        count(*) FILTER (WHERE valeur_cd4 < 200 AND cr_ag_sang = 'Sang pos') AS crag_pos,
        count(*) FILTER (WHERE valeur_cd4 < 200 AND cr_ag_sang = 'Sang pos' AND cryptococcique_o_n = 'Oui')
          AS cryp_ttt_start
      FROM dis GROUP BY month)
SELECT month, cd4_lt_200, sous_ttt_tb, cd4_lt_200 - sous_ttt_tb AS elig_tb_lam, tb_lam_done, tb_lam_pos, tb_ttt_start,
       crag_done, crag_pos, cryp_ttt_start FROM c""")

# Whole calendar months: month difference, less one when the end day is before the start day.
_MONTHS = ("((year(date_dadmission) - year(date_debut_arv)) * 12 + month(date_dadmission) - month(date_debut_arv)"
           " - CASE WHEN day(date_dadmission) < day(date_debut_arv) THEN 1 ELSE 0 END)")

INPATIENT_VL_SQL = with_exports(f"""{_DIS}
SELECT month, count(*) FILTER (WHERE valeur_cv IS NOT NULL) AS total_cv,
       count(*) FILTER (WHERE historique_arv = 'Sous ARV' AND {_MONTHS} > 3) AS total_pat_cv,
       count(*) FILTER (WHERE valeur_cv IS NOT NULL AND historique_arv = 'Sous ARV' AND {_MONTHS} > 3) AS cv_fait
FROM dis GROUP BY month""")
