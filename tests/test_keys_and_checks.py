"""Surrogate ids, constraint checks and the calendar, each with passing and failing input."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.operators.calendar import calendar_attributes, month_spine
from skyledger.operators.checks import duplicate_keys, grain_summary, null_counts, orphan_count
from skyledger.operators.keys import assign_surrogate_ids


def test_surrogate_ids_are_one_to_n(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") / 97).cast("int").alias("b"))
    ids = assign_surrogate_ids(df, ["a", "b"], buckets=13)
    got = sorted(r[0] for r in ids.select("fact_id").collect())
    assert got == list(range(1, 5001))
    assert ids.columns == ["fact_id", "a", "b"]


def test_surrogate_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_surrogate_ids(df, ["a"]).count() == 0


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, 2019), (1, 2019), (2, 2019), (None, 2020), (None, 2020)], "a long, y int")
    got = {(r.key_value, r.rows) for r in duplicate_keys(df, ["a", "y"], "t").collect()}
    assert got == {("1|2019", 2), ("2020", 2)}


def test_null_counts_and_orphans(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    dim = spark.createDataFrame([(1,)], "k long")
    assert {r.column_name: r.null_rows for r in null_counts(fact, ["k"], "t").collect()} == {"k": 1}
    assert orphan_count(fact, "k", dim, "k").first()[0] == 2  # 2 and the null


def test_grain_summary(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (None, 2), (None, 2), (3, 3)], "a int, b int")
    r = grain_summary(df, ["a", "b"], "t").first()
    assert (r.rows, r.grain_values, r.surplus_rows) == (5, 3, 2)


def test_calendar_has_no_gaps_and_at_least_one_row(spark):
    keys = spark.createDataFrame([(201911,), (202103,), (None,)], "k int")
    cal = calendar_attributes(month_spine(keys, "k", 201901)).orderBy("date_key").collect()
    assert [r.date_key for r in cal][:3] == [201901, 201902, 201903] and cal[-1].date_key == 202103
    assert len(cal) == 27 and cal[0].month_name == "January" and cal[0].is_baseline == 1
    assert {r.quarter for r in cal if r.month_num in (10, 11, 12)} == {4}
    empty = spark.createDataFrame([(None,)], "k int")
    assert [r.date_key for r in calendar_attributes(month_spine(empty, "k", 201901)).collect()] == [201901]
    early = spark.createDataFrame([(201805,)], "k int")
    assert calendar_attributes(month_spine(early, "k", 201901)).count() == 1
