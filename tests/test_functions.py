"""Golden cases for the period and figure rules, on rows built here (odd ones included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.functions import (
    century_dependent,
    has_fraction,
    integer_part,
    is_blank,
    is_junk,
    is_number,
    month_key,
    year_key,
)
from skyledger.functions.names import loose_name_text

FIXED = [("Apr-19", 201904), ("Jan-50", 205001), ("Dec-49", 204912), ("apr-19", None), ("APR-19", None),
         ("Apr-2019", None), ("2019-04", None), ("Sept-21", None), ("Apr-xx", None), (" Apr-19", None),
         ("Apr-19 ", None), ("", None), (None, None), ("Apr-19\n", None)]
PIVOT = [("Jan-81", 198101), ("Jan-50", 195001), ("Dec-49", 204912), ("Apr-19", 201904), ("mar-05", None),
         ("Jan-1990", None), ("2003-07", None)]


def _eval(spark, rows, expr):
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@pytest.mark.parametrize("rule,cases", [("fixed", FIXED), ("pivot", PIVOT)])
def test_month_keys(spark, rule, cases):
    got = _eval(spark, [c for c, _ in cases], lambda c: month_key(c, rule))
    assert got == [k for _, k in cases]


def test_century_dependence(spark):
    assert _eval(spark, ["Jan-50", "Dec-49", "Jan-99", "jan-99", None], century_dependent) == \
        [True, False, True, False, False]


def test_year_key(spark):
    assert _eval(spark, ["2019", " 2022", "2019/2020", "2021-01", "20190", None], year_key) == \
        [2019, None, None, None, None, None]


def test_figures(spark):
    texts = ["12", " 12 ", "12.0", "12.7", "-3.5", "1,234", "..", "", "   ", None, "x", "12.", ".5", "+4"]
    assert _eval(spark, texts, integer_part) == [12, 12, 12, 12, -3, None, None, None, None, None, None,
                                                 None, None, None]
    assert _eval(spark, texts, is_number) == [True, True, True, True, True] + [False] * 9
    assert _eval(spark, texts, is_blank) == [False] * 7 + [True, True, True] + [False] * 4
    assert _eval(spark, texts, is_junk) == [False] * 5 + [True, True, False, False, False, True, True, True, True]
    assert _eval(spark, texts, has_fraction) == [False, False, False, True, True] + [False] * 9


def test_loose_names():
    # made-up place names: trailing space, upper case, decomposed accent
    assert loose_name_text("Montréal Intl, North ") == loose_name_text("montréal intl, north")
    assert loose_name_text("A  B") != loose_name_text("A B")
    assert loose_name_text(None) is None
