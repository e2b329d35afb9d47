"""Per-patient sequences: previous row's value and the top row per key.

Both avoid gathering one patient's rows into a single task.  The top row per
key is a ``max`` over a struct, which Spark pre-aggregates on the map side.
The previous-row lookup works in two levels: within a patient-day, then across
the patient's distinct days, whose number is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, entity: Sequence[str], day: str, tiebreak: Sequence[str],
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same entity.

    Rows are ordered by ``day`` then ``tiebreak`` ascending, nulls last.  The
    first row of an entity gets null; rows with a null ``day`` get null.
    """
    entity = list(entity)
    tie = [F.col(t).asc_nulls_last() for t in tiebreak]
    within = Window.partitionBy(*entity, day).orderBy(*tie) if tie else Window.partitionBy(*entity, day).orderBy(F.lit(0))
    staged = (df.withColumn("_prev_in_day", F.lag(value).over(within))
              .withColumn("_first_in_day", F.row_number().over(within) == 1))
    last_key = F.struct(*[x for t in tiebreak for x in (F.col(t).isNull().alias(f"_n_{t}"), F.col(t).alias(f"_v_{t}"))],
                        F.col(value).alias("_value"))
    daily = (df.filter(F.col(day).isNotNull()).groupBy(*entity, day)
             .agg(F.max(last_key)["_value"].alias("_day_last")))
    days = Window.partitionBy(*entity).orderBy(day)
    daily = daily.withColumn("_prev_day_last", F.lag("_day_last").over(days)).drop("_day_last")
    joined = staged.join(daily, entity + [day], "left")
    result = F.when(F.col(day).isNull(), F.lit(None)).when(F.col("_first_in_day"), F.col("_prev_day_last")) \
        .otherwise(F.col("_prev_in_day"))
    return joined.withColumn(out, result).drop("_prev_in_day", "_first_in_day", "_prev_day_last")


def top_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """The row of each key that is greatest in ``rank`` (then in its other columns).

    ``rank`` columns compare with nulls smallest, so a plain column means
    "latest first, nulls last".  Negate a column (or wrap it) for other orders.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *[F.col(c) for c in rest]))
    return df.groupBy(*keys).agg(best.alias("_top")).select(*keys, *[F.col("_top")[c].alias(c) for c in rest])


def previous_appointments(visit_keys: DataFrame) -> DataFrame:
    """Add ``last_next_app`` and ``miss_app_days`` to distinct visit keys.

    Within a patient, keys are ordered by visit date, appointment date and TB
    status, ascending with nulls last.  ``last_next_app`` is the previous key's
    appointment; ``miss_app_days`` is the visit date minus it (negative when
    early), null on a first visit or when that appointment is null.
    """
    with_prev = previous_value(visit_keys, ["patient"], "visit_dmy", ["next_visit_dmy", "tb_status"],
                               "next_visit_dmy", "last_next_app")
    return with_prev.withColumn("miss_app_days", F.datediff("visit_dmy", "last_next_app"))
