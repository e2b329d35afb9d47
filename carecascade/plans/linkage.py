"""Records of one person in two places: register against line list, and patients enrolled again elsewhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.codes import EXPORT_ACTIVE, OUTCOME_IN_CARE
from carecascade.plans.followup import EXITS, last_visits
from carecascade.plans.register import Register


def sole_pairs(people: DataFrame, entries: DataFrame, *keys: str) -> DataFrame:
    """(patient, entry) that share the ``keys`` with each other and with no other row on either side.

    One aggregate over both sides: a key held by very many rows is counted, never listed.
    """
    key = F.when(F.forall(F.array(*[F.col(k).cast("string") for k in keys]), lambda v: v.isNotNull()), F.struct(*keys))
    none = F.lit(None).cast("string")
    both = (people.select(key.alias("k"), "patient", none.alias("entry"))
            .unionByName(entries.select(key.alias("k"), none.alias("patient"), "entry")).filter("k is not null"))
    return (both.groupBy("k").agg(F.count("patient").alias("n"), F.count("entry").alias("m"),
                                  F.min("patient").alias("patient"), F.min("entry").alias("entry"))
            .filter("n = 1 and m = 1").select("patient", "entry"))


def line_list_match(spark: SparkSession, root: str) -> DataFrame:
    """Register and line list matched patient by patient: first by folder number, then by site and dates."""
    reg = Register(spark, root)
    people = reg.patients.select("patient", "folder_number", "facility", F.col("birth_dmy").alias("birth"),
                                 F.col("haart_dmy").alias("art_start"), (F.col("outcome") == OUTCOME_IN_CARE).alias("active"))
    rows = reg.export("line_list").distinct()
    # A row of the list has no number of its own; its content names it.
    entries = rows.select(F.sha2(F.to_json(F.struct("*")), 256).alias("entry"), "folder_number", "facility",
                          F.col("date_of_birth").alias("birth"), F.col("art_start_date").alias("art_start"),
                          (F.col("active") == EXPORT_ACTIVE).alias("active"))
    by_folder = sole_pairs(people, entries, "folder_number")
    by_dates = sole_pairs(people.join(by_folder, "patient", "left_anti"), entries.join(by_folder, "entry", "left_anti"),
                          "facility", "birth", "art_start")
    pairs = (by_folder.withColumn("matched_by", F.lit("folder number"))
             .unionByName(by_dates.withColumn("matched_by", F.lit("dates"))))
    listed = entries.select("entry", *[F.col(c).alias(f"list_{c}") for c in entries.columns if c != "entry"])
    both = people.join(pairs, "patient", "left").join(listed, "entry", "full")
    source = F.when(F.col("patient").isNull(), "list only").when(F.col("entry").isNull(), "register only").otherwise(F.col("matched_by"))
    same = {"facility": "same_facility", "birth": "same_birth", "art_start": "same_art_start", "active": "same_activity"}
    return both.select("patient", "folder_number", F.col("list_folder_number").alias("list_folder"), source.alias("matched_by"),
                       *[(F.col(c) == F.col(f"list_{c}")).alias(n) for c, n in same.items()])


def silent_transfers(spark: SparkSession, root: str, as_of: str = "2022-12-31") -> DataFrame:
    """Patients recorded as lost who may have enrolled again at another facility, with the likeliest new record.

    New records that differ only in their number are counted together before they
    meet the lost patients, so a birth date that many share makes few pairs.
    """
    reg = Register(spark, root)
    known = reg.patients.filter(F.col("gender").isin("1", "2") & F.col("birth_dmy").isNotNull() & F.col("facility").isNotNull())
    lost = (known.filter(F.col("outcome").isin(*EXITS["lost"])).select("patient", "facility", "gender", "birth_dmy", "haart_dmy")
            .join(last_visits(reg, F.lit(dt.date.fromisoformat(as_of))).select("patient", "last_visit_dmy"), "patient"))
    found = (known.filter(F.col("enrol_date").isNotNull())
             .groupBy("gender", "birth_dmy", F.col("facility").alias("new_facility"), F.col("enrol_date").alias("new_enrol_date"),
                      F.col("haart_dmy").alias("new_haart"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("patient").alias("new_patient")))
    same: Column = F.coalesce(F.col("haart_dmy") == F.col("new_haart"), F.lit(False))
    best = F.min(F.struct((~same).alias("other_start"), "new_enrol_date", "new_patient", "new_facility"))
    return (lost.join(found, ["gender", "birth_dmy"])
            .filter((F.col("facility") != F.col("new_facility")) & (F.col("new_enrol_date") > F.col("last_visit_dmy")))
            .groupBy("patient", "facility", "last_visit_dmy").agg(F.sum("n").alias("candidates"), best.alias("b"))
            .select("patient", "facility", "last_visit_dmy", "candidates", "b.new_patient", "b.new_facility", "b.new_enrol_date",
                    (~F.col("b.other_start")).alias("same_art_start")))
