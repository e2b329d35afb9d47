"""Cleaning expressions for register text: padding, sentinels, dates and numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters (tabs and no-break spaces included), trimmed at either end:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                       0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
# Values that mean "missing" after trimming.
MISSING_SENTINELS = ("", "NULL")
# First decimal number in a text: optional sign, fraction and exponent.
FIRST_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def strip_space(col: Column) -> Column:
    """Remove Unicode white space at both ends (a character scan, no regular expression)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def cleaned_sql(name: str, kind: str = "text") -> tuple[str, str]:
    """SQL text that cleans the column ``name``: first trimmed, then without sentinels and typed (``text``, ``date``, ``number``).

    The same rules as the functions below, for whole tables: one text per column
    instead of a tree of column objects, which takes the session far longer to build.
    """
    sentinels = ", ".join(f"'{s}'" for s in MISSING_SENTINELS)
    value = f"CASE WHEN `{name}` NOT IN ({sentinels}) THEN `{name}` END"
    if kind == "date":
        value = f"TRY_CAST(CASE WHEN `{name}` RLIKE r'{ISO_DATE}' THEN `{name}` END AS DATE)"
    elif kind == "number":
        value = f"TRY_CAST(regexp_extract(replace({value}, ',', ''), r'{FIRST_NUMBER}', 0) AS DOUBLE)"
    text = f"CAST(`{name}` AS STRING)"
    # Text with a printable ASCII character at both ends has nothing to trim; seeing that is far cheaper than the scan.
    bare = f"substr({text}, 1, 1) BETWEEN '!' AND '~' AND substr({text}, -1, 1) BETWEEN '!' AND '~'"
    return f"CASE WHEN {bare} THEN {text} ELSE btrim({text}, '{WHITE_SPACE}') END AS `{name}`", f"{value} AS `{name}`"


def clean_text(col: Column, sentinels: tuple[str, ...] = MISSING_SENTINELS) -> Column:
    """Trimmed text with the missing-value sentinels turned into null."""
    trimmed = strip_space(col.cast("string"))
    return F.when(~trimmed.isin(*sentinels), trimmed)


def iso_date(col: Column) -> Column:
    """Date from exact ``yyyy-mm-dd`` text naming a real day, else null.

    Behind the exact-shape guard a plain cast reads the same dates as a
    ``yyyy-MM-dd`` pattern (impossible days such as 02-30 give null) at a
    fraction of the cost of a formatter.
    """
    return F.when(col.rlike(ISO_DATE), col).try_cast("date")


def first_number(col: Column) -> Column:
    """First decimal number in the text with thousands commas removed, else null."""
    return F.regexp_extract(F.replace(col, F.lit(","), F.lit("")), FIRST_NUMBER, 0).try_cast("double")


def snake_case(name: str) -> str:
    """ASCII snake_case form of a header: accents folded, other characters to ``_``."""
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    ascii_name = re.sub(r"['`]", "", ascii_name)
    ascii_name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", ascii_name.strip())
    ascii_name = re.sub(r"[^0-9A-Za-z]+", "_", ascii_name).strip("_").lower()
    return ascii_name or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Rename columns to unique ASCII snake_case names."""
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        base = snake_case(name)
        count = seen.get(base, 0)
        seen[base] = count + 1
        names.append(base if count == 0 else f"{base}_{count + 1}")
    return df.toDF(*names)
