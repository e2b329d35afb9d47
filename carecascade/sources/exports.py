"""Flat exports: the patient line list, the hospital database, laboratory tallies, study file.

These come typed as a spreadsheet gives them: text with padding, date-times at
midnight and doubles.  Loading normalises headers to snake_case, trims text
(``''`` becomes null), turns date-times into dates and keeps counts as doubles.
Repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecascade.functions.text import clean_names, clean_text
from carecascade.sources.register import read_text_table, table_path

# Declared export schemas: column name to type after loading.
LINE_LIST_SCHEMA = {
    "folder_number": "string", "facility": "string", "gender": "string", "date_of_birth": "date",
    "active": "string", "outcome": "string", "outcome_date": "date", "prior_art": "string",
    "method_into_art": "string", "art_start_date": "date", "first_visit_date": "date",
    "last_art_visit_date": "date", "last_art_visit_code": "string",
    "last_art_next_appointment_date": "date", "last_art_cd4_date": "date",
    "last_art_cd4_count": "double", "last_art_vl_date": "date", "last_art_vl_count": "double",
    "last_art_prescription_date": "date", "last_art_prescription_code": "string",
    "last_cr_ag_result": "string",
}
HOSPITAL_SCHEMA = {
    "date_dadmission": "date", "date_de_sortie": "date", "historique_arv": "string",
    "date_debut_arv": "date", "valeur_cd4": "double", "examen_tb_lam": "string", "cr_ag_sang": "string",
    "tb_diagnostiquee_en_hospit": "string", "traitement_tb_commence": "string",
    "cryptococcique_o_n": "string", "valeur_cv": "double", "date_charge_virale": "date",
}
TALLIES_SCHEMA = {"facility": "string", "quarter": "string", "lab_req": "double", "lab_res": "double"}
STUDY_SCHEMA = {"crag": "string"}


def _typed(col_name: str, dtype: T.DataType, target: str):
    col = F.col(f"`{col_name}`")
    if target == "string":
        return clean_text(col, ("",)).alias(col_name)
    if target == "date":
        if isinstance(dtype, T.StringType):
            text = clean_text(col, ("",))
            return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"),
                              F.try_to_timestamp(text).cast("date")).alias(col_name)
        return col.cast("date").alias(col_name)
    if isinstance(dtype, T.StringType):
        return clean_text(col, ("",)).try_cast(target).alias(col_name)
    return col.cast(target).alias(col_name)


def apply_schema(df: DataFrame, schema: dict[str, str], table: str) -> DataFrame:
    """Normalise headers, require the declared columns and type them; extra columns stay."""
    df = clean_names(df)
    missing = [c for c in schema if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required column(s) {missing}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    typed = [_typed(c, types[c], t) for c, t in schema.items()]
    extras = [F.col(f"`{c}`") for c in df.columns if c not in schema]
    return df.select(*typed, *extras)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_text_table(spark, path, fmt)


def load_line_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The reporting tool's patient line list with the declared export schema."""
    return apply_schema(_read(spark, path, fmt), LINE_LIST_SCHEMA, "line_list")


def load_hospital(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Admissions of the referral hospital database."""
    return apply_schema(_read(spark, path, fmt), HOSPITAL_SCHEMA, "hospital")


def load_lab_tallies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The laboratory's own request and result counts per facility and quarter."""
    return apply_schema(_read(spark, path, fmt), TALLIES_SCHEMA, "lab_tallies")


def load_study(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Study export with its composite CrAg field."""
    return apply_schema(_read(spark, path, fmt), STUDY_SCHEMA, "study")


def line_list_load(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Rows of the loaded line list per facility, and how many carry a folder number."""
    ll = load_line_list(spark, table_path(root, "line_list", fmt), fmt)
    return ll.groupBy("facility").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("folder_number").alias("with_folder"),
    )
