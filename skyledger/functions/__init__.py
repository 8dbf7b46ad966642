"""Column expressions shared by the jobs: period keys, figure parsing and name matching."""

from skyledger.functions.periods import (
    century_dependent,
    date_to_key,
    is_mon_yy,
    key_month,
    key_to_date,
    key_year,
    month_index,
    month_key,
    year_key,
)
from skyledger.functions.values import (
    decimal_value,
    has_fraction,
    integer_part,
    is_blank,
    is_junk,
    is_number,
)

__all__ = [
    "century_dependent", "date_to_key", "decimal_value", "has_fraction", "integer_part",
    "is_blank", "is_junk", "is_mon_yy", "is_number", "key_month", "key_to_date", "key_year",
    "month_index", "month_key", "year_key",
]
