"""Period labels to integer keys.

Monthly extracts label periods as ``Mon-YY``; the annual extract uses four-digit years.
Anything else gives a null key, so a malformed label is never silently read as another month.
Built-in column expressions only, so the parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.specs import CENTURY_PIVOT, MONTH_ABBREVIATIONS

# Exactly 'Mon-YY': a month abbreviation with its case, a hyphen, two ASCII digits, nothing else.
MON_YY_PATTERN = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{2}\z"
YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_mon_yy(label: Column | str) -> Column:
    """True when the label is exactly ``Mon-YY``; null labels give false."""
    return F.coalesce(_col(label).rlike(MON_YY_PATTERN), F.lit(False))


def month_number(label: Column | str) -> Column:
    """Month 1..12 from the first three characters of a well-formed label."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, F.substring(_col(label), 1, 3)).cast("int")


def two_digit_year(label: Column | str) -> Column:
    return F.substring(_col(label), 5, 2).cast("int")


def month_key(label: Column | str, century: str = "fixed", pivot: int = CENTURY_PIVOT) -> Column:
    """YYYYMM key of a ``Mon-YY`` label, or null.

    ``century="fixed"`` reads every two-digit year as 20YY. ``century="pivot"`` reads years at
    or above ``pivot`` as 19YY and the rest as 20YY, for series that start in the last century.
    """
    yy = two_digit_year(label)
    if century == "fixed":
        year = F.lit(2000) + yy
    elif century == "pivot":
        year = F.when(yy >= pivot, F.lit(1900) + yy).otherwise(F.lit(2000) + yy)
    else:
        raise ValueError(f"unknown century rule: {century!r}")
    return F.when(is_mon_yy(label), (year * 100 + month_number(label)).cast("int"))


def month_key_of_valid(label: Column | str, century: str = "fixed", pivot: int = CENTURY_PIVOT) -> Column:
    """``month_key`` for labels already known to be well formed (filter with ``is_mon_yy`` first),
    so the pattern test runs once per row."""
    yy = two_digit_year(label)
    if century == "fixed":
        year = F.lit(2000) + yy
    elif century == "pivot":
        year = F.when(yy >= pivot, F.lit(1900) + yy).otherwise(F.lit(2000) + yy)
    else:
        raise ValueError(f"unknown century rule: {century!r}")
    return (year * 100 + month_number(label)).cast("int")


def century_dependent(label: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """True for well-formed labels whose year differs between the two century rules."""
    return is_mon_yy(label) & (two_digit_year(label) >= pivot)


def year_key(label: Column | str) -> Column:
    """The year of a label that is exactly four ASCII digits, else null."""
    c = _col(label)
    return F.when(F.coalesce(c.rlike(YEAR_PATTERN), F.lit(False)), c.cast("int"))


def key_year(key: Column | str) -> Column:
    """Year part of a YYYYMM key."""
    return F.floor(_col(key) / 100).cast("int")


def key_month(key: Column | str) -> Column:
    """Month part of a YYYYMM key."""
    return F.pmod(_col(key), F.lit(100)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """First day of the month of a YYYYMM key."""
    return F.make_date(key_year(key), key_month(key), F.lit(1))


def date_to_key(d: Column | str) -> Column:
    c = _col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_index(key: Column | str) -> Column:
    """Months since year 0 of a YYYYMM key, so calendar distances are plain differences."""
    return (key_year(key) * 12 + key_month(key) - 1).cast("int")
