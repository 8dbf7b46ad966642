"""Report measures over fact tables: fixed baselines, recovery rates, shares and changes.

Measures aggregate first and divide afterwards. A percentage is 100 x numerator / denominator
and is null when either side is null or the denominator is 0. Baselines come from a fixed year
and ignore any year selection applied afterwards; they are attached by windows over the
entity's own rows, so no row ever looks at another airport's figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import key_month, month_index


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator as double; null on a null side or a zero denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n * F.lit(100.0), d)


def with_baseline(df: DataFrame, keys: Sequence[str], measure: str, is_baseline: Column,
                  out: str) -> DataFrame:
    """Attach ``out`` = the ``measure`` of the row of the same ``keys`` where ``is_baseline`` holds."""
    w = Window.partitionBy(*keys)
    return df.withColumn(out, F.max(F.when(is_baseline, F.col(measure))).over(w))


def with_prior(df: DataFrame, keys: Sequence[str], order: Column | str, measure: str, out: str,
               lag: int = 1) -> DataFrame:
    """Attach the ``measure`` of the row exactly ``lag`` steps earlier; a gap gives null."""
    o = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(o).rangeBetween(-lag, -lag)
    return df.withColumn(out, F.max(measure).over(w))


def with_same_month_baseline(df: DataFrame, keys: Sequence[str], measure: str, baseline_year: int,
                             out: str, date_key: str = "date_key") -> DataFrame:
    """Attach the ``measure`` of the same calendar month of ``baseline_year``."""
    base_key = F.lit(baseline_year * 100) + key_month(date_key)
    w = Window.partitionBy(*keys, key_month(date_key))
    return df.withColumn(out, F.max(F.when(F.col(date_key) == base_key, F.col(measure))).over(w))


def trailing_months(df: DataFrame, keys: Sequence[str], measure: str, months: int,
                    date_key: str = "date_key") -> DataFrame:
    """Rolling sum and count of non-null ``measure`` over the month and the ``months - 1`` before it."""
    w = (Window.partitionBy(*keys).orderBy(month_index(date_key))
         .rangeBetween(-(months - 1), 0))
    return (df.withColumn("rolling_total", F.sum(measure).over(w))
            .withColumn("months_present", F.count(measure).over(w).cast("int")))


def shares(df: DataFrame, parts: dict[str, str], total: str) -> DataFrame:
    """Add ``name`` = 100 x part / total for each (name, part column)."""
    for name, part in parts.items():
        df = df.withColumn(name, pct(part, total))
    return df


def ratio_to_fixed_year(df: DataFrame, group: Sequence[str], year_col: str, measure: str,
                        baseline_year: int) -> DataFrame:
    """Per (group, year): ``total`` = sum of non-null ``measure``, ``baseline`` = the same for the
    baseline year, ``recovery_pct``; also ``reporting`` = rows with a non-null measure."""
    per_year = df.groupBy(*group, year_col).agg(
        F.sum(measure).alias("total"), F.count(measure).alias("reporting"))
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    with_base = per_year.withColumn(
        "baseline", F.max(F.when(F.col(year_col) == baseline_year, F.col("total"))).over(w))
    return with_base.withColumn("recovery_pct", pct("total", "baseline"))
