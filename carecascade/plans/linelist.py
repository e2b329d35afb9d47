"""Reports over the reporting tool's patient line list: active file, initiations, CD4, CrAg, VL cascades.

Literals of the export (``OUI``, ``Décédé``, ``Nouveau``, ``Aucun (naïf)``,
``1T3O``, ``Positif``) are matched exactly, accents and case included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.codes import (EXPORT_ACTIVE, EXPORT_CRAG_POSITIVE, EXPORT_EXIT_OUTCOMES, EXPORT_FIRST_LINE_VISIT,
                               EXPORT_NAIVE, EXPORT_NEW)
from carecascade.functions.derive import folder_date, month_label, quarter_label
from carecascade.plans.register import Register

ACTIVE_COLUMNS = ["folder_number", "facility", "art_start_date", "last_art_visit_date", "last_art_vl_date",
                  "last_art_vl_count", "method_into_art", "prior_art", "last_art_visit_code"]
CATEGORIES_INIT = ["code_format_not_correct", "start_meet_report_period", "start_out_report_period"]
# Default periods: the report's quarter, its twelve months, and the early cascade's start, last ART start and end.
QUARTER = ("2022-01-01", "2022-03-31")
TWELVE_MONTHS = ("2021-04-01", "2022-03-31")
EARLY = ("2021-09-01", "2021-11-30", "2022-03-31")
# Named conditions, in order.
Steps = list[tuple[str, Column]]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _between(col: str, start: dt.date, end: dt.date) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def cumulative(steps: Steps) -> Steps:
    """The steps with each one also requiring those before it; unknown counts as not met."""
    met, out = F.lit(True), []
    for name, step in steps:
        met = met & F.coalesce(step, F.lit(False))
        out.append((name, met))
    return out


def is_active(start: dt.date, end: dt.date) -> Column:
    """Whether a patient is active in care and does not exit (death, transfer, loss) in the period.

    A listed exit with no date counts as unknown, which leaves the row out.
    """
    listed = F.coalesce(F.col("outcome").isin(*EXPORT_EXIT_OUTCOMES), F.lit(False))
    return (F.col("active") == EXPORT_ACTIVE) & ~(listed & _between("outcome_date", start, end))


def active_rows(reg: Register, start: dt.date, end: dt.date) -> DataFrame:
    """Line-list rows active in care, less those exiting in the period."""
    return reg.export("line_list").filter(is_active(start, end))


def active_file(spark: SparkSession, root: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Patients of the line list actively in care, less those exiting in the period."""
    return active_rows(Register(spark, root), _date(start), _date(end)).select(*ACTIVE_COLUMNS)


def naive_start(start: dt.date, end: dt.date) -> Column:
    """Whether a patient new to treatment started ART in the period."""
    return ((F.col("method_into_art") == EXPORT_NEW) & (F.col("prior_art") == EXPORT_NAIVE)
            & _between("art_start_date", start, end))


def start_category(start: dt.date, end: dt.date) -> Column:
    """Whether the folder number dates a start in the period, outside it, or not at all."""
    fd = folder_date(F.col("folder_number"))
    return (F.when(fd.isNull(), F.lit(CATEGORIES_INIT[0]))
            .when(fd.between(F.lit(start), F.lit(end)), F.lit(CATEGORIES_INIT[1]))
            .otherwise(F.lit(CATEGORIES_INIT[2])))


def initiations(reg: Register, start: dt.date, end: dt.date) -> DataFrame:
    """Naive ART starts in the period with the folder-date category."""
    return (reg.export("line_list").filter(naive_start(start, end))
            .select("folder_number", "facility", "art_start_date", folder_date(F.col("folder_number")).alias("folder_date"),
                    start_category(start, end).alias("category_init"), "last_art_cd4_date", "last_art_cd4_count"))


def period_initiations(spark: SparkSession, root: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Naive ART starts in the period, categorised by the folder-number date."""
    return initiations(Register(spark, root), _date(start), _date(end))


def initiation_rollup(inits: DataFrame) -> DataFrame:
    """Totals and category counts per facility and month, per facility, and overall."""
    aggs = [F.count(F.lit(1)).alias("total")] + [F.count_if(F.col("category_init") == c).alias(c)
                                                 for c in CATEGORIES_INIT]
    rolled = (inits.withColumn("month", month_label(F.col("art_start_date")))
              .rollup("facility", "month").agg(F.grouping_id().alias("_gid"), *aggs))
    level = (F.when(F.col("_gid") == 0, F.lit("facility_month")).when(F.col("_gid") == 1, F.lit("facility"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "facility", "month", "total", *CATEGORIES_INIT)


def initiation_report(spark: SparkSession, root: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Initiations and their folder-date categories per facility and month, per facility, overall."""
    return initiation_rollup(initiations(Register(spark, root), _date(start), _date(end)))


def start_cd4_steps(start: dt.date, end: dt.date) -> Steps:
    """CD4 steps of patients who start ART."""
    return [("starts", F.lit(True)),
            ("cd4_done", _between("last_art_cd4_date", start, end) & F.col("last_art_cd4_count").isNotNull()),
            ("cd4_lt200", F.col("last_art_cd4_count") < 200)]


def cd4_at_initiation(spark: SparkSession, root: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """For starts dated in the period by their folder: CD4 done in the period and under 200."""
    s, e = _date(start), _date(end)
    inits = initiations(Register(spark, root), s, e).filter(F.col("category_init") == CATEGORIES_INIT[1])
    return (inits.groupBy("facility", quarter_label(F.col("art_start_date")).alias("quarter"))
            .agg(*[F.count_if(c).alias(n) for n, c in cumulative(start_cd4_steps(s, e))]))


def crag_steps(start: dt.date, end: dt.date) -> Steps:
    """Cryptococcal screening steps of active patients."""
    return [("cd4_done", _between("last_art_cd4_date", start, end) & F.col("last_art_cd4_count").isNotNull()),
            ("cd4_lt200", F.col("last_art_cd4_count") < 200),
            ("crag_done", F.col("last_cr_ag_result").isNotNull()),
            ("crag_pos", F.col("last_cr_ag_result") == EXPORT_CRAG_POSITIVE)]


def crag_screening(spark: SparkSession, root: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Per facility: last CD4 in the period, under 200, CrAg result present, CrAg positive."""
    s, e = _date(start), _date(end)
    rows = active_rows(Register(spark, root), s, e)
    return rows.groupBy("facility").agg(*[F.count_if(c).alias(n) for n, c in cumulative(crag_steps(s, e))])


def cascade_with_total(rows: DataFrame, steps: Steps) -> DataFrame:
    """Cumulative funnel counts per facility plus a total row; each step lies within the previous."""
    rolled = rows.rollup("facility").agg(F.grouping_id().alias("_gid"),
                                         *[F.count_if(c).alias(n) for n, c in cumulative(steps)])
    level = F.when(F.col("_gid") == 0, F.lit("facility")).otherwise(F.lit("total"))
    return rolled.select(level.alias("level"), "facility", *[n for n, _ in steps])


def load_steps(start: dt.date, end: dt.date) -> Steps:
    """Viral-load steps of patients on treatment since before the period."""
    return [("active", F.lit(True)),
            ("started", F.col("art_start_date") < F.lit(start)),
            ("visited", _between("last_art_visit_date", start, end)),
            ("vl_done", _between("last_art_vl_date", start, end) & F.col("last_art_vl_count").isNotNull()),
            ("suppressed", F.col("last_art_vl_count") < 1000)]


def early_load_steps(start: dt.date, init_end: dt.date, end: dt.date) -> Steps:
    """Viral-load steps of patients who start between ``start`` and ``init_end``."""
    return [("active", F.lit(True)),
            ("initiated", naive_start(start, init_end)),
            ("visited", _between("last_art_visit_date", start, end) & (F.col("last_art_visit_code") == EXPORT_FIRST_LINE_VISIT)),
            ("vl_done", _between("last_art_vl_date", start, end) & F.col("last_art_vl_count").isNotNull()
             & folder_date(F.col("folder_number")).between(F.lit(start), F.lit(end))),
            ("suppressed", F.col("last_art_vl_count") < 1000)]


def vl_cascade_12m(spark: SparkSession, root: str, start: str = TWELVE_MONTHS[0], end: str = TWELVE_MONTHS[1]) -> DataFrame:
    """Twelve-month viral-load cascade of active patients, per facility and in total."""
    s, e = _date(start), _date(end)
    return cascade_with_total(active_rows(Register(spark, root), s, e), load_steps(s, e))


def vl_cascade_early(spark: SparkSession, root: str, start: str = EARLY[0], init_end: str = EARLY[1],
                     end: str = EARLY[2]) -> DataFrame:
    """Viral-load cascade of recent naive starts followed to the report end."""
    s, i, e = _date(start), _date(init_end), _date(end)
    return cascade_with_total(active_rows(Register(spark, root), s, e), early_load_steps(s, i, e))


def report_sections() -> dict[str, tuple[Column, Steps]]:
    """Per section of the programme report: the patients it is about, and what it counts among them."""
    quarter, year, early = ([_date(d) for d in days] for days in (QUARTER, TWELVE_MONTHS, EARLY))
    whole = early[0], early[-1]

    def starts(start: dt.date, end: dt.date) -> Steps:
        return [("total", F.lit(True)), *[(c, start_category(start, end) == c) for c in CATEGORIES_INIT]]

    dated = naive_start(*quarter) & (start_category(*quarter) == CATEGORIES_INIT[1])
    visited = dict(cumulative(early_load_steps(*early)))["visited"]
    return {
        "initiation_report": (naive_start(*quarter), starts(*quarter)),
        "cd4_at_initiation": (dated, cumulative(start_cd4_steps(*quarter))),
        "crag_screening": (is_active(*quarter), cumulative(crag_steps(*quarter))),
        "vl_cascade_12m": (is_active(*year), cumulative(load_steps(*year))),
        "vl_cascade_early": (is_active(*whole), cumulative(early_load_steps(*early))),
        "early_initiations": (is_active(*whole) & visited, starts(*whole)),
    }


def programme_report(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly line-list report in one long table: every section's counts per facility and in total.

    The line list is read once and counted per facility and month of ART start;
    the levels are sums of these few rows.  The sections on initiations also
    have their months.  A section's total is there even when nobody is in it.
    """
    sections = report_sections()
    counts = {}
    for section, (member, steps) in sections.items():
        for measure, step in [("", F.lit(True)), *steps]:
            counts[section, measure] = F.count_if(F.coalesce(member & step, F.lit(False))).alias(f"{section}:{measure}")
    counted = (Register(spark, root).export("line_list")
               .groupBy("facility", month_label(F.col("art_start_date")).alias("month")).agg(*counts.values()))
    nobody = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in ("facility", "month")],
                                   *[F.lit(0).cast("long").alias(f"{s}:{m}") for s, m in counts])
    cells = F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(m).alias("measure"), F.col(f"{s}:{m}").alias("value"),
                 F.col(f"{s}:").alias("patients")) for s, m in counts if m]))
    by_month = F.col("section").isin("initiation_report", "early_initiations")
    none = F.lit(None).cast("string")
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), facility.alias("facility"), month.alias("month"))
                                 for level, facility, month in [("facility_month", F.col("facility"), F.col("month")),
                                                                ("facility", F.col("facility"), none), ("total", none, none)]]))
    rows = (counted.union(nobody).select("facility", "month", cells.alias("c")).select("facility", "month", "c.*")
            .select("section", "measure", "value", "patients", levels.alias("l"))
            .select("section", "l.*", "measure", "value", "patients").filter((F.col("level") != "facility_month") | by_month))
    return (rows.groupBy("section", "level", "facility", "month", "measure")
            .agg(F.sum("value").alias("value"), F.sum("patients").alias("patients"))
            .filter("level = 'total' or patients > 0").drop("patients"))
