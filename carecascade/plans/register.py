"""The cleaned register and the merged tables every analysis starts from.

Cleaning (per table): lower-case snake_case headers; Unicode white space
trimmed at both ends; ``''`` and ``'NULL'`` become null; ``*_dmy`` columns
become dates when the text is an exact ``yyyy-mm-dd`` real day; ``lab_v`` and
``who_stage`` become the first decimal number in the text; then exact repeated
rows are dropped.  ``art`` gains the drug abbreviation, ``pat`` the enrolment
date and year, ``vis`` the visit year.

A :class:`Register` builds these lazily from one folder of exports; nothing
is computed until a job's result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.codes import DRUG_CODES, FREE_TEXT_SKIP_PREFIXES, METHOD_NEW, METHOD_TRANSFER_IN
from carecascade.functions.text import clean_names, cleaned_sql
from carecascade.sources import exports
from carecascade.session import cut_lineage, output_root
from carecascade.sources.register import REGISTER_TABLES, load_table, table_path

# Rows that one task compares with each other when repeats are dropped from a counted table.
ROWS_A_TASK = 1_000_000
NUMERIC_COLUMNS = ("lab_v", "who_stage")

PATIENT_COLUMNS = ["patient", "facility", "gender", "birth_dmy", "haart_dmy", "method_into_art",
                   "transfer_in_dmy", "outcome", "outcome_dmy", "hivp_dmy", "frsvis_dmy", "enrol_date",
                   "enrol_year", "folder_number"]
VISIT_COLUMNS = ["patient", "visit_dmy", "next_visit_dmy", "tb_status", "who_stage", "vis_year", "facility",
                 "gender", "birth_dmy", "haart_dmy", "method_into_art", "transfer_in_dmy", "outcome",
                 "outcome_dmy", "enrol_date", "folder_number"]
FREE_TEXT_COLUMNS = ["user_defined_visit_var2", "user_defined_visit_var3"]
LAB_COLUMNS = ["patient", "lab_dmy", "lab_id", "lab_v", "lab_t", "episode_type", "episode_id"]
DRUG_COLUMNS = ["patient", "art_id", "drug", "art_sd_dmy", "art_ed_dmy", "facility", "birth_dmy",
                "haart_dmy", "outcome"]


def drug_name(art_id: Column) -> Column:
    """Drug abbreviation of an ATC code; null when the code is unknown."""
    codebook = F.create_map(*[F.lit(x) for pair in DRUG_CODES.items() for x in pair])
    return F.try_element_at(codebook, art_id)


def enrolment_date(method: Column, transfer_in: Column, haart: Column) -> Column:
    """Transfer-in date for transferred-in patients, ART start for new ones, else null."""
    return F.when(method == METHOD_TRANSFER_IN, transfer_in).when(method == METHOD_NEW, haart)


def clean_table(raw: DataFrame, name: str) -> DataFrame:
    """Typed, trimmed form of one raw register table (repeated rows not yet dropped).

    Trimming is its own projection so the white-space pattern runs once per
    value; sentinels and typing then work on the trimmed column.
    """
    df = clean_names(raw)
    kinds = ["date" if c.endswith("_dmy") else "number" if c in NUMERIC_COLUMNS else "text" for c in df.columns]
    trimmed, typed = zip(*map(cleaned_sql, df.columns, kinds))
    # Spark moves filters below a projection, where each would clean its values anew, several times a row.  It leaves
    # them above one that asks for the partition's number, which is never negative; every table has a patient.
    typed = [t.replace("CASE WHEN ", "CASE WHEN spark_partition_id() >= 0 AND ", 1) if c == "patient" else t
             for c, t in zip(df.columns, typed)]
    return df.selectExpr(*trimmed).selectExpr(*typed)


def with_derived(df: DataFrame, name: str) -> DataFrame:
    """Columns the cleaning step adds: drug, enrolment date and year, visit year."""
    if name == "art":
        return df.withColumn("drug", drug_name(F.col("art_id")))
    if name == "pat":
        enrol = enrolment_date(F.col("method_into_art"), F.col("transfer_in_dmy"), F.col("haart_dmy"))
        return df.withColumn("enrol_date", enrol).withColumn("enrol_year", F.year("enrol_date"))
    if name == "vis":
        return df.withColumn("vis_year", F.year("visit_dmy"))
    return df


def free_text_results(text: Column, skip_prefixes: tuple[str, ...] = FREE_TEXT_SKIP_PREFIXES) -> Column:
    """``+``/``-`` from a free-text result; null for pending, not-done and unreadable text."""
    low = F.lower(text)
    skipped = F.lit(False)
    for prefix in skip_prefixes:
        skipped = skipped | low.startswith(prefix)
    return (F.when(low.isNull() | skipped, F.lit(None).cast("string"))
            .when(low.startswith("n"), F.lit("-"))
            .when(low.startswith("p"), F.lit("+")))


class Register:
    """Lazy cleaned register over one folder of exports (one file or folder per table)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ raw and cleaned tables
    def raw(self, name: str) -> DataFrame:
        """The table as exported, every column as text."""
        key = "raw:" + name
        if key not in self._cache:
            self._cache[key] = load_table(self.spark, self.root, name, self.fmt)
        return self._cache[key]

    def cleaned_with_repeats(self, name: str) -> DataFrame:
        """Cleaned and typed table, repeated rows still present."""
        key = "repeats:" + name
        if key not in self._cache:
            self._cache[key] = with_derived(clean_table(self.raw(name), name), name)
        return self._cache[key]

    def cleaned(self, name: str, counted: bool = False) -> DataFrame:
        """Cleaned table with exact repeated rows dropped.

        Few rows repeat, so they are dealt out first: dropping repeats within each
        part of the input would hold nearly all of that part in memory.  With
        ``counted`` the rows are counted first, and a table too large for the
        session's number of shuffle partitions is dealt into more.
        """
        key = "clean:" + name
        if key not in self._cache:
            rows = self.cleaned_with_repeats(name)
            parts = self.raw(name).count() // ROWS_A_TASK + 1 if counted else 0
            more = [parts] if parts > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else []
            self._cache[key] = rows.repartition(*more, *rows.columns).distinct()
        return self._cache[key]

    # ------------------------------------------------------------ merged registers
    @cached_property
    def patients(self) -> DataFrame:
        """One row per patient with folder number; the latest ART start wins among conflicting rows."""
        # Repeated rows cannot change a max, so the repeats need no separate removal.
        pat = self.cleaned_with_repeats("pat").filter(F.col("patient").isNotNull())
        rest = [c for c in pat.columns if c not in ("patient", "haart_dmy")]
        best = (pat.groupBy("patient")
                .agg(F.max(F.struct("haart_dmy", *rest)).alias("p"))
                .select("patient", "p.*"))
        folders = (self.cleaned_with_repeats("dem").filter(F.col("patient").isNotNull())
                   .groupBy("patient").agg(F.min("folder_number").alias("folder_number")))
        return best.join(folders, "patient", "left")

    @cached_property
    def patient_keys(self) -> DataFrame:
        """Distinct patients of the patient table."""
        return self.cleaned_with_repeats("pat").filter(F.col("patient").isNotNull()).select("patient").distinct()

    @cached_property
    def visits(self) -> DataFrame:
        """Cleaned visits with patient attributes; patients missing from ``pat`` keep nulls."""
        vis = self.cleaned("vis").filter(F.col("patient").isNotNull())
        attrs = self.patients.select("patient", *[c for c in VISIT_COLUMNS[6:]], "hivp_dmy", "haart")
        return vis.join(attrs, "patient", "left")

    def dated_visits(self, *columns: str) -> DataFrame:
        """Distinct ``columns`` of dated visits, partitioned by patient and day.

        The partitioning spreads a patient with very many visits over its days.
        """
        visits = self._cache.get("shared visits")
        if visits is None:
            visits = (self.cleaned_with_repeats("vis").filter(F.col("patient").isNotNull() & F.col("visit_dmy").isNotNull())
                      .select(*columns).repartition("patient", "visit_dmy"))
        return visits.select(*columns).distinct()

    def share_visits(self) -> None:
        """Read and shuffle visits once for a job that needs both their keys and their free text.

        What both need is kept in the checkpoint folder and used from then on.
        """
        if "shared visits" not in self._cache:
            self._cache["shared visits"] = cut_lineage(self.dated_visits(*VISIT_COLUMNS[:4], *FREE_TEXT_COLUMNS),
                                                       f"{output_root(self.spark)}/checkpoints")

    @cached_property
    def free_text_rows(self) -> DataFrame:
        """CrAg and LAM results typed as visit free text, as lab rows (repeats not removed)."""
        vis = (self.dated_visits("patient", "visit_dmy", *FREE_TEXT_COLUMNS)
               .filter(F.col("user_defined_visit_var2").isNotNull() | F.col("user_defined_visit_var3").isNotNull())
               .join(self.patient_keys, "patient", "left_semi"))
        pairs = F.explode(F.array(
            F.struct(F.lit("CRAG").alias("lab_id"), free_text_results(F.col("user_defined_visit_var2")).alias("lab_t")),
            F.struct(F.lit("LAM").alias("lab_id"), free_text_results(F.col("user_defined_visit_var3")).alias("lab_t")),
        ))
        return (vis.select("patient", F.col("visit_dmy").alias("lab_dmy"), pairs.alias("r"))
                .select("patient", "lab_dmy", "r.lab_id", "r.lab_t")
                .filter(F.col("lab_t").isNotNull()))

    @cached_property
    def free_text_labs(self) -> DataFrame:
        """CrAg and LAM results typed as visit free text, as lab rows dated at the visit."""
        return (self.free_text_rows.distinct()
                .select("patient", "lab_dmy", "lab_id", "lab_t",
                        F.lit(None).cast("double").alias("lab_v"),
                        F.lit(None).cast("string").alias("episode_type"),
                        F.lit(None).cast("string").alias("episode_id")))

    @cached_property
    def labs(self) -> DataFrame:
        """All lab results plus free-text CrAg and LAM results, repeats dropped."""
        lab = self.cleaned_with_repeats("lab").select(*LAB_COLUMNS)
        return (lab.unionByName(self.free_text_labs.select(*LAB_COLUMNS))
                .filter(F.col("patient").isNotNull())
                .distinct())

    @cached_property
    def measured_labs(self) -> DataFrame:
        """CD4 and viral-load results, repeats dropped; free text never holds these, so visits aren't read."""
        return (self.cleaned_with_repeats("lab").select(*LAB_COLUMNS)
                .filter(F.col("patient").isNotNull() & F.col("lab_id").isin("CD4A", "RNA")).distinct())

    def labs_of(self, test: str) -> DataFrame:
        """All distinct results of one test."""
        source = self.measured_labs if test in ("CD4A", "RNA") else self.labs
        return source.filter(F.col("lab_id") == test)

    @cached_property
    def lab_rows(self) -> DataFrame:
        """Lab and free-text results with repeats kept, for jobs that only take minima or maxima."""
        lab = self.cleaned_with_repeats("lab").select(*LAB_COLUMNS).filter(F.col("patient").isNotNull())
        ft = self.free_text_rows.select("patient", "lab_dmy", "lab_id", F.lit(None).cast("double").alias("lab_v"),
                                        "lab_t", F.lit(None).cast("string").alias("episode_type"),
                                        F.lit(None).cast("string").alias("episode_id"))
        return lab.unionByName(ft)

    @cached_property
    def drugs(self) -> DataFrame:
        """Single-drug ART episodes with drug names and patient attributes."""
        return self.drugs_with()

    def drugs_with(self, *more: str) -> DataFrame:
        """The same episodes with ``more`` attributes of the patient."""
        art = (self.cleaned_with_repeats("art").filter(F.col("patient").isNotNull())
               .select("patient", "art_id", "art_sd_dmy", "art_ed_dmy").distinct()
               .withColumn("drug", drug_name(F.col("art_id"))))
        attrs = self.patients.select("patient", "facility", "birth_dmy", "haart_dmy", "outcome", *more)
        return art.join(attrs, "patient", "left").select(*DRUG_COLUMNS, *more)

    # ------------------------------------------------------------ side files
    def export(self, name: str) -> DataFrame:
        """A flat side file (line_list, hospital, lab_tallies, study) with its declared schema."""
        key = "export:" + name
        if key not in self._cache:
            loader = {"line_list": exports.load_line_list, "hospital": exports.load_hospital,
                      "lab_tallies": exports.load_lab_tallies, "study": exports.load_study}[name]
            self._cache[key] = loader(self.spark, table_path(self.root, name, self.fmt), self.fmt)
        return self._cache[key]


# ---------------------------------------------------------------- jobs over a folder

def patient_register(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned patients merged with their folder number, one row per patient."""
    return Register(spark, root).patients.select(*PATIENT_COLUMNS)


def visit_register(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned visits with patient attributes, the table the visit analyses start from."""
    return Register(spark, root).visits.select(*VISIT_COLUMNS)


def free_text_labs(spark: SparkSession, root: str) -> DataFrame:
    """CrAg and LAM results typed as visit free text, turned into lab rows."""
    return Register(spark, root).free_text_labs.select(
        "patient", "lab_dmy", "lab_id", "lab_t", "lab_v", "episode_type", "episode_id")


def lab_register(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lab results and free-text results, appended by column name."""
    return Register(spark, root).labs.select(*LAB_COLUMNS)


def drug_register(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned single-drug ART episodes with decoded drug names and patient attributes."""
    return Register(spark, root).drugs


def cleaned_tables(reg: Register) -> dict[str, DataFrame]:
    """Every register table cleaned, with repeated rows dropped."""
    return {name: reg.cleaned(name) for name in REGISTER_TABLES}
