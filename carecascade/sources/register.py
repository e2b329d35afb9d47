"""Load register exports: one folder (or file) per table, every column as text.

Exports carry upper-case headers.  Each table has a declared list of columns
it must provide; header names are matched ignoring case and surrounding white
space.  Columns the source has beyond the declared ones are kept, also as
text, so loading changes no value and drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each register table must provide, as exported.
REGISTER_COLUMNS: dict[str, list[str]] = {
    "pat": ["PATIENT", "COHORT", "FACILITY", "GENDER", "BIRTH_DMY", "FRSVIS_DMY", "HIVP_DMY", "HAART",
            "HAART_DMY", "FHV_STAGE_WHO", "TB_FHV", "METHOD_INTO_ART", "TRANSFER_IN_DMY", "OUTCOME",
            "OUTCOME_DMY"],
    "dem": ["PATIENT", "FOLDER_NUMBER"],
    "vis": ["PATIENT", "VISIT_DMY", "NEXT_VISIT_DMY", "TB_STATUS", "WHO_STAGE"],
    "lab": ["PATIENT", "LAB_DMY", "LAB_ID", "LAB_V", "LAB_T", "EPISODE_TYPE", "EPISODE_ID"],
    "art": ["PATIENT", "ART_ID", "ART_SD_DMY", "ART_ED_DMY"],
    "tb": ["PATIENT", "TB_OUTCOME", "EPISODE_ID", "REG_DMY", "TB_START_DMY", "TB_END_DMY"],
    "vis_tb": ["PATIENT", "EPISODE_ID", "VISIT_DMY", "NEXT_VISIT_DMY"],
    "transfers": ["PATIENT", "EPISODE_ID", "TRANSFER_DMY", "FACILITY_FROM", "FACILITY_TO", "TRANSFER_ACTION"],
}

# Columns that only some sites export; when absent they load as null text.
OPTIONAL_COLUMNS: dict[str, list[str]] = {
    "vis": ["USER_DEFINED_VISIT_VAR2", "USER_DEFINED_VISIT_VAR3"],
    "art": ["ART_RS", "INFO_SOURCE"],
}

REGISTER_TABLES = list(REGISTER_COLUMNS)
# Tables some exports include; loaded when present and never required.
OPTIONAL_TABLES = ["infant", "vis_infant", "pregnancy", "vis_preg"]


class MissingColumnError(ValueError):
    """A register table lacks a column its declared schema requires."""


def table_path(root: str, name: str, fmt: str) -> str:
    """Location of a table under ``root``: ``<root>/<name>.<fmt>`` (file or folder)."""
    suffix = "csv" if fmt in ("csv", "text") else fmt
    return f"{root.rstrip('/')}/{name}.{suffix}"


def read_text_table(spark: SparkSession, path: str, fmt: str = "parquet",
                    sep: str = ",") -> DataFrame:
    """Read one table with every column as text, under the source's own names."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt in ("csv", "text"):
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("sep", sep).option("encoding", "UTF-8").option("multiLine", False).csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    if all(kind == "string" for _, kind in df.dtypes):
        return df
    return df.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in df.columns])


def conform(df: DataFrame, required: Iterable[str], optional: Iterable[str] = (),
            table: str = "table") -> DataFrame:
    """Put declared columns first under their declared names; fail when one is missing.

    Header names are compared ignoring case and surrounding white space.
    Optional columns that are absent are added as null text.
    """
    by_key = {c.strip().upper(): c for c in df.columns}
    declared = list(required) + list(optional)
    missing = [c for c in required if c.upper() not in by_key]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    cols = []
    for name in declared:
        source = by_key.get(name.upper())
        cols.append(f"`{source}` AS `{name}`" if source else f"CAST(NULL AS STRING) AS `{name}`")
    used = {by_key[c.upper()] for c in declared if c.upper() in by_key}
    extras = [f"`{c}`" for c in df.columns if c not in used]
    return df.selectExpr(*cols, *extras)


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One register table conformed to its declared text schema."""
    df = read_text_table(spark, table_path(root, name, fmt), fmt)
    return conform(df, REGISTER_COLUMNS.get(name, []), OPTIONAL_COLUMNS.get(name, []), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def load_register(spark: SparkSession, root: str, tables: Iterable[str] | None = None,
                  fmt: str = "parquet", include_optional: bool = True) -> dict[str, DataFrame]:
    """Load the named register tables (all eight by default) as text DataFrames.

    Optional tables (infant and pregnancy registers) are loaded when present
    and skipped only when their path is absent; one that can't be read fails, as
    does a missing required table or column.
    """
    names = list(tables) if tables is not None else list(REGISTER_TABLES)
    out = {name: load_table(spark, root, name, fmt) for name in names}
    if include_optional:
        for name in OPTIONAL_TABLES:
            if name in out:
                continue
            path = table_path(root, name, fmt)
            if path_exists(spark, path):
                out[name] = read_text_table(spark, path, fmt)
    return out


def register_load(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Rows read per register table: ``(table, rows)``, repeated rows counted every time."""
    tables = load_register(spark, root, fmt=fmt)
    counts = [df.groupBy().count().select(F.lit(name).alias("table"), F.col("count").alias("rows"))
              for name, df in tables.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
