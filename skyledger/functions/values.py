"""Text figures to numbers.

The extracts publish every figure as text. A figure counts only when, trimmed of spaces, it is
a plain decimal number: an optional minus, digits, and an optional fraction. Blanks, nulls,
flags such as '..' and grouped figures such as '1,234' are missing, never zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
FRACTION_PATTERN = r"\.[0-9]*[1-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value: Column | str) -> Column:
    """The text with leading and trailing spaces removed."""
    return F.trim(_col(value))


def is_number(value: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null text gives false."""
    return F.coalesce(trimmed(value).rlike(NUMBER_PATTERN), F.lit(False))


def is_blank(value: Column | str) -> Column:
    """True when the text is null or empty after trimming spaces."""
    c = _col(value)
    return c.isNull() | (trimmed(c) == F.lit(""))


def is_junk(value: Column | str) -> Column:
    """Text that is neither blank nor a plain number, such as '..' or '1,234'."""
    return ~is_blank(value) & ~is_number(value)


def has_fraction(value: Column | str) -> Column:
    """True for plain numbers whose fraction is not zero."""
    return is_number(value) & trimmed(value).rlike(FRACTION_PATTERN)


def integer_part(value: Column | str) -> Column:
    """The integer part of a counted figure as bigint (fractions truncate), else null."""
    digits = F.regexp_extract(trimmed(value), r"^(-?[0-9]+)", 1)
    return F.when(is_number(value), digits.try_cast("bigint"))


def decimal_value(value: Column | str) -> Column:
    """The full value of a counted figure as double, else null."""
    return F.when(is_number(value), trimmed(value).try_cast("double"))
