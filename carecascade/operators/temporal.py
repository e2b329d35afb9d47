"""Joins on a patient and a date: day bands, as-of lookbacks, validity intervals.

Registers have a placeholder patient that can own a large share of all rows,
so nothing here pairs every row of a patient with every other row of that
patient.  Instead:

* Band joins that return every match bucket the date axis by the band width
  and equi-join on ``(key, bucket)``; each event is in at most two buckets.
* "Latest match in a band" first reduces events to one row per key and day and
  anchors to distinct key-days, then runs one window over their union: the
  latest event up to the band's end, kept when it is not before the band's
  start.  A window partition holds at most a few rows per calendar day of a
  patient's history, however many rows the patient has, and the growing frame
  is evaluated in one pass.
* Interval membership ("which drugs are active on this date") is a sweep: +1
  at each start, -1 at each end, summed per key, item and day, and looked up
  as-of the anchor date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(col: Column) -> Column:
    return F.unix_date(col)


# ---------------------------------------------------------------- band join (all matches)

def band_join(left: DataFrame, right: DataFrame, by: Sequence[str], anchor: str, date: str,
              lo: int, hi: int) -> DataFrame:
    """Left range join: every right row with ``anchor+lo <= date <= anchor+hi`` and equal ``by``.

    A left row without a match appears once with null right columns.  Null
    anchors or dates match nothing.  The join is an equi-join on ``by`` plus a
    date bucket of width ``hi-lo+1``: a left row is in one bucket, a right row in
    the two at most that its band touches, so left rows are joined only once.
    """
    width = hi - lo + 1
    touched = [F.floor((_day(F.col(date)) - reach) / width) for reach in (hi, lo)]
    events = (right.filter(F.col(date).isNotNull())
              .withColumn("_event_bucket", F.explode(F.array_distinct(F.array(*touched))))
              .withColumnsRenamed({c: "_event_" + c for c in by}))
    near = ((F.col("_bucket") == F.col("_event_bucket"))
            & F.col(date).between(F.date_add(F.col(anchor), lo), F.date_add(F.col(anchor), hi)))
    for c in by:
        near = near & (F.col(c) == F.col("_event_" + c))
    return (left.withColumn("_bucket", F.floor(_day(F.col(anchor)) / width)).join(events, near, "left")
            .drop("_bucket", "_event_bucket", *["_event_" + c for c in by]))


# ---------------------------------------------------------------- latest match in a band

def best_per_day(events: DataFrame, by: Sequence[str], date: str, values: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """One event per key and day: the row smallest in ``order`` (then in ``values``).

    This is where same-day conflicts are settled, as a partial aggregate, so
    it never gathers a patient's events in one place.
    """
    ranked = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(v) for v in values])).alias("_best")
    return (events.filter(F.col(date).isNotNull())
            .groupBy(*by, date).agg(ranked)
            .select(*by, date, *[F.col("_best")[v].alias(v) for v in values]))


@dataclass(frozen=True)
class Attachment:
    """One "latest event in a day band" lookup.

    ``events`` has the key columns, ``date`` and ``values``, at most one row
    per key and day (see :func:`best_per_day`).  The band is
    ``[anchor+lo, anchor+hi]`` in days, both ends included.  Output columns
    are ``prefix + "_date"`` and ``prefix + "_" + value``.
    """

    prefix: str
    events: DataFrame
    date: str
    values: tuple[str, ...]
    lo: int
    hi: int
    rename: tuple[tuple[str, str], ...] = ()

    def out_name(self, value: str) -> str:
        mapping = dict(self.rename)
        return mapping.get(value, f"{self.prefix}_{value}")


def attach_latest(anchors: DataFrame, by: Sequence[str], anchor: str,
                  attachments: Sequence[Attachment]) -> DataFrame:
    """Distinct ``(by, anchor)`` rows with the latest event of each attachment in its band.

    Anchors with a null anchor date are dropped here (they match nothing); join
    the result back to the anchored rows with a left join to keep them.
    """
    by = list(by)
    a = (anchors.filter(F.col(anchor).isNotNull()).select(*by, F.col(anchor).alias("_at")).distinct()
         .select(*by, _day(F.col("_at")).alias("_t"), F.lit(-1).alias("_src"), "_at"))
    a = a.withColumns({f"_p{i}": F.lit(None).cast(_payload_type(att)) for i, att in enumerate(attachments)})
    parts = [a]
    for i, att in enumerate(attachments):
        ev = att.events.select(*by, att.date, *att.values).filter(F.col(att.date).isNotNull())
        payload = F.struct(F.col(att.date).alias("d"), *[F.col(v).alias(v) for v in att.values])
        cols = {f"_p{j}": (payload if j == i else F.lit(None).cast(_payload_type(attachments[j])))
                for j in range(len(attachments))}
        parts.append(ev.select(*by, _day(F.col(att.date)).alias("_t"), F.lit(i).alias("_src"),
                               F.lit(None).cast("date").alias("_at"), *[c.alias(k) for k, c in cols.items()]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    ordered = Window.partitionBy(*by).orderBy("_t")
    # Latest event up to day +hi, dropped when older than day +lo.  A frame growing from the
    # partition start is evaluated incrementally; a sliding band frame would rescan per row.
    upto = {f"_u{i}": F.max(f"_p{i}").over(ordered.rangeBetween(Window.unboundedPreceding, att.hi))
            for i, att in enumerate(attachments)}
    found = {f"_f{i}": F.when(F.unix_date(F.col(f"_u{i}")["d"]) >= F.col("_t") + att.lo, F.col(f"_u{i}"))
             for i, att in enumerate(attachments)}
    result = union.withColumns(upto).filter(F.col("_src") == -1).withColumns(found)
    out = [*[F.col(c) for c in by], F.col("_at").alias(anchor)]
    for i, att in enumerate(attachments):
        out.append(F.col(f"_f{i}")["d"].alias(f"{att.prefix}_date"))
        out.extend(F.col(f"_f{i}")[v].alias(att.out_name(v)) for v in att.values)
    return result.select(*out)


def _payload_type(att: Attachment) -> str:
    fields = {f.name: f.dataType.simpleString() for f in att.events.schema.fields}
    inner = ",".join([f"d:{fields[att.date]}"] + [f"{v}:{fields[v]}" for v in att.values])
    return f"struct<{inner}>"


def latest_in_band(left: DataFrame, right: DataFrame, by: Sequence[str], anchor: str, date: str,
                   values: Sequence[str], lo: int, hi: int, order: Sequence[Column] | None = None,
                   prefix: str = "match") -> DataFrame:
    """Left rows with the latest right row in ``[anchor+lo, anchor+hi]`` (not the nearest).

    Same-day ties take the row smallest in ``order`` (default: smallest values).
    Every left row survives; a null anchor matches nothing.
    """
    order = list(order) if order else [F.col(v) for v in values]
    ev = best_per_day(right, by, date, list(values), order)
    att = Attachment(prefix, ev, date, tuple(values), lo, hi)
    found = attach_latest(left, by, anchor, [att])
    return left.join(found, list(by) + [anchor], "left")


# ---------------------------------------------------------------- validity intervals

def active_items(anchors: DataFrame, intervals: DataFrame, by: Sequence[str], anchor: str,
                 item: str, start: str, end: str) -> DataFrame:
    """``(by, anchor, item)`` for every item with an interval ``start <= anchor < end``.

    A null ``end`` means the interval is still open; a null ``start`` never
    matches, nor does an interval ending on or before its start (it covers no
    day, and its end must not cancel another interval's start).  Overlapping
    intervals of the same item count once.  Computed as a
    sweep: interval starts add one and ends subtract one, summed per key, item
    and day; an item is active on a date when the running total at the latest
    change on or before it is positive.
    """
    by = list(by)
    iv = intervals.filter(F.col(start).isNotNull() & F.col(item).isNotNull()
                          & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    changes = (iv.select(*by, item, F.col(start).alias("_d"), F.lit(1).alias("_delta"))
               .unionByName(iv.filter(F.col(end).isNotNull())
                            .select(*by, item, F.col(end).alias("_d"), F.lit(-1).alias("_delta")))
               .groupBy(*by, item, "_d").agg(F.sum("_delta").alias("_delta")))
    items = changes.select(*by, item).distinct()
    days = anchors.filter(F.col(anchor).isNotNull()).select(*by, F.col(anchor).alias("_d")).distinct()
    probes = days.join(items, by, "inner").select(*by, item, "_d", F.lit(None).cast("long").alias("_delta"),
                                                  F.lit(1).alias("_probe"))
    stream = changes.withColumn("_probe", F.lit(0)).unionByName(probes)
    running = Window.partitionBy(*by, item).orderBy("_d", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    level = F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running)
    return (stream.withColumn("_level", level)
            .filter((F.col("_probe") == 1) & (F.col("_level") > 0))
            .select(*by, F.col("_d").alias(anchor), item))


# ---------------------------------------------------------------- membership
