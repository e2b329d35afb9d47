"""Derived fields: calendar labels, elapsed time, bands, folder dates, regimens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecascade.codes import CANONICAL_DRUG_ORDER
from carecascade.functions.text import strip_space


# ---------------------------------------------------------------- calendar

def quarter_label(col: Column) -> Column:
    """``yyyy-Qn`` label of a date."""
    return F.format_string("%d-Q%d", F.year(col), F.quarter(col))


def month_label(col: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(col, "yyyy-MM")


def year_label(col: Column) -> Column:
    """``yyyy`` label of a date."""
    return F.format_string("%d", F.year(col))


# ---------------------------------------------------------------- elapsed time

def years_floor(start: Column, end: Column) -> Column:
    """Completed 365-day years."""
    return F.floor(F.datediff(end, start) / 365).cast("int")


def years_ceiling(start: Column, end: Column) -> Column:
    """365-day years rounded up."""
    return F.ceil(F.datediff(end, start) / 365).cast("int")


def months_365(start: Column, end: Column) -> Column:
    """Months as days divided by 365/12."""
    return F.datediff(end, start) / (365.0 / 12.0)


def whole_calendar_months(start: Column, end: Column) -> Column:
    """Completed calendar months (Jan 31 to Feb 28 is 0)."""
    return F.timestamp_diff("MONTH", start.cast("timestamp"), end.cast("timestamp"))


# ---------------------------------------------------------------- bands

def band(col: Column, cuts: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """First label whose condition holds; ``otherwise`` for the rest of non-null values."""
    expr = None
    for cond, label in cuts:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if otherwise is not None:
        expr = expr.when(col.isNotNull(), F.lit(otherwise))
    return expr


def cd4_band(col: Column) -> Column:
    """Three-way CD4 band: ``0-199``, ``200-999``, ``1000+``."""
    return band(col, [(col < 200, "0-199"), (col < 1000, "200-999")], "1000+")


def age_band_floor(age: Column) -> Column:
    """Age band on completed years: ``<5``, ``5-9``, ``10-14``, ``15-19``, ``>19``."""
    return band(age, [(age < 5, "<5"), (age <= 9, "5-9"), (age <= 14, "10-14"), (age <= 19, "15-19")], ">19")


def age_band_ceiling(age: Column) -> Column:
    """Age band on rounded-up years: ``<5``, ``5-9``, ``10-14``, ``15-18``, ``>18``."""
    return band(age, [(age < 5, "<5"), (age <= 9, "5-9"), (age <= 14, "10-14"), (age <= 18, "15-18")], ">18")


def age_type(age: Column) -> Column:
    """``Child`` up to 19 years, else ``Adult``."""
    return band(age, [(age <= 19, "Child")], "Adult")


def start_group(age: Column) -> Column:
    """``paediatric`` under 15 years at drug start, else ``adult``."""
    return band(age, [(age < 15, "paediatric")], "adult")


def art_years_band(years: Column) -> Column:
    """Years on ART: ``<1``, ``1-2``, ``>2``."""
    return band(years, [(years < 1, "<1"), (years <= 2, "1-2")], ">2")


def month_band(months: Column) -> Column:
    """Months since enrolment: ``0-6M`` (0, 6], ``6-12M`` (6, 12], ``>12M``; zero or less is null."""
    return band(months, [(months <= 0, None), (months <= 6, "0-6M"), (months <= 12, "6-12M")], ">12M")


# ---------------------------------------------------------------- folder numbers

def folder_date(folder: Column) -> Column:
    """Enrolment month coded as ``yy/MM`` in the 5 characters after the second ``/``."""
    code = F.regexp_extract(folder, r"^[^/]*/[^/]*/(.{5})", 1)
    text = F.concat(F.lit("20"), F.substring(code, 1, 2), F.lit("-"), F.substring(code, 4, 2), F.lit("-01"))
    return F.when(code.rlike(r"^\d{2}/\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def folder_tail(folder: Column) -> Column:
    """Last 8 characters of the folder number (all of it when shorter)."""
    return F.substring(folder, -8, 8)


# ---------------------------------------------------------------- composite fields

def split_at_letter_digit(col: Column) -> Column:
    """Pieces of a text split wherever a letter is followed by a digit."""
    return F.split(col, r"(?<=\p{L})(?=\p{Nd})")


def _canonical_rank(drug: Column) -> Column:
    order = F.array(*[F.lit(d) for d in CANONICAL_DRUG_ORDER])
    return F.array_position(order, drug)


def canonical_drug_list(drugs: Column) -> Column:
    """Distinct known drugs of an array, in canonical order, joined with ``/``; null if empty."""
    known = F.array_distinct(F.filter(drugs, lambda d: _canonical_rank(d) > 0))
    ordered = F.array_sort(F.transform(known, lambda d: F.struct(_canonical_rank(d).alias("r"), d.alias("d"))))
    joined = F.array_join(F.transform(ordered, lambda s: s["d"]), "/")
    return F.when(F.size(known) > 0, joined)


def canonical_regimen(text: Column) -> Column:
    """Regimen text in canonical drug order.

    Splits on ``/``, trims pieces, drops empty pieces and repeats (first kept),
    then sorts known drugs in canonical order with unknown pieces after them
    in their input order.
    """
    pieces = F.transform(F.split(text, "/"), strip_space)
    pieces = F.array_distinct(F.filter(pieces, lambda p: p != ""))
    n_known = len(CANONICAL_DRUG_ORDER)
    keyed = F.transform(
        pieces,
        lambda p, i: F.struct(
            F.when(_canonical_rank(p) > 0, _canonical_rank(p)).otherwise(F.lit(n_known + 1) + i).alias("r"),
            p.alias("d"),
        ),
    )
    joined = F.array_join(F.transform(F.array_sort(keyed), lambda s: s["d"]), "/")
    return F.when(F.size(pieces) > 0, joined)


def percent(numerator: Column, denominator: Column) -> Column:
    """100·n/d rounded half-even to 2 places; null when d is 0 or null."""
    return F.bround(F.try_divide(numerator.cast("double") * 10000.0, denominator.cast("double")), 0) / 100.0
