"""Referral-hospital reports (admissions with no patient id) and the study's CrAg field."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.codes import (HOSP_CRAG_DONE, HOSP_CRAG_POSITIVE, HOSP_LAM_ON_TB_TREATMENT, HOSP_LAM_POSITIVE,
                               HOSP_LAM_READ, HOSP_ON_ART, HOSP_YES)
from carecascade.functions.derive import month_label, split_at_letter_digit, whole_calendar_months
from carecascade.operators.summaries import indicator_counts
from carecascade.plans.register import Register

DISCHARGE_COLUMNS = ["date_dadmission", "date_de_sortie", "month", "historique_arv", "date_debut_arv", "valeur_cd4",
                     "examen_tb_lam", "cr_ag_sang", "tb_diagnostiquee_en_hospit", "traitement_tb_commence",
                     "cryptococcique_o_n", "valeur_cv"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def discharged(reg: Register, start: dt.date, end: dt.date) -> DataFrame:
    """Admissions discharged in the period, with the discharge month."""
    h = reg.export("hospital").filter(F.col("date_de_sortie").between(F.lit(start), F.lit(end)))
    return h.withColumn("month", month_label(F.col("date_de_sortie"))).select(*DISCHARGE_COLUMNS)


def discharges(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """Hospital admissions discharged in the period."""
    return discharged(Register(spark, root), _date(start), _date(end))


def inpatient_tb(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """Per discharge month: TB diagnosed, treated, treated with a LAM read, clinical remainder."""
    d = discharged(Register(spark, root), _date(start), _date(end))
    d = d.filter(F.col("examen_tb_lam").isNotNull() & (F.col("examen_tb_lam") != HOSP_LAM_ON_TB_TREATMENT))
    diag = F.col("tb_diagnostiquee_en_hospit") == HOSP_YES
    started = diag & (F.col("traitement_tb_commence") == HOSP_YES)
    bact = started & F.col("examen_tb_lam").isin(*HOSP_LAM_READ)
    out = indicator_counts(d, ["month"], {"tb_diagn_hospi": diag, "tb_start_hospi": started, "tb_start_bact": bact})
    return out.withColumn("tb_start_clin", F.col("tb_start_hospi") - F.col("tb_start_bact"))


def inpatient_cascade(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """Per discharge month: low CD4, on TB treatment, LAM-eligible, then LAM and CrAg steps."""
    d = discharged(Register(spark, root), _date(start), _date(end))
    low = F.col("valeur_cd4") < 200
    lam_done = low & F.col("examen_tb_lam").isin(*HOSP_LAM_READ)
    lam_pos = low & (F.col("examen_tb_lam") == HOSP_LAM_POSITIVE)
    crag_done = low & F.col("cr_ag_sang").isin(*HOSP_CRAG_DONE)
    crag_pos = low & (F.col("cr_ag_sang") == HOSP_CRAG_POSITIVE)
    out = indicator_counts(d, ["month"], {
        "cd4_lt_200": low,
        "sous_ttt_tb": F.col("examen_tb_lam") == HOSP_LAM_ON_TB_TREATMENT,
        "tb_lam_done": lam_done,
        "tb_lam_pos": lam_pos,
        "tb_ttt_start": lam_pos & (F.col("traitement_tb_commence") == HOSP_YES),
        "crag_done": crag_done,
        "crag_pos": crag_pos,
        "cryp_ttt_start": crag_pos & (F.col("cryptococcique_o_n") == HOSP_YES),
    })
    return out.withColumn("elig_tb_lam", F.col("cd4_lt_200") - F.col("sous_ttt_tb")).select(
        "month", "cd4_lt_200", "sous_ttt_tb", "elig_tb_lam", "tb_lam_done", "tb_lam_pos", "tb_ttt_start",
        "crag_done", "crag_pos", "cryp_ttt_start")


def inpatient_vl(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """Per discharge month: viral loads done, patients eligible by time on ART, eligible and done."""
    d = discharged(Register(spark, root), _date(start), _date(end))
    done = F.col("valeur_cv").isNotNull()
    eligible = ((F.col("historique_arv") == HOSP_ON_ART)
                & (whole_calendar_months(F.col("date_debut_arv"), F.col("date_dadmission")) > 3))
    return indicator_counts(d, ["month"], {"total_cv": done, "total_pat_cv": eligible, "cv_fait": done & eligible})


def study_crag_split(spark: SparkSession, root: str) -> DataFrame:
    """The study's composite CrAg field split into result word and titre."""
    # Loading has trimmed the text already; the word NULL in it is a result like any other.
    study, crag = Register(spark, root).export("study"), F.col("crag")
    pieces = split_at_letter_digit(crag)
    return study.select(crag.alias("crag"), F.get(pieces, 0).alias("cragresult"), F.get(pieces, 1).alias("cragres"))
