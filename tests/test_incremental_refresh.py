"""An incremental refresh ends with the tables of a full one and leaves untouched months alone."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, assert_same
from skyledger.plans.incremental import read_star, refresh_months, refresh_star_schema_incremental
from skyledger.plans.refresh import StarValidationError, refresh
from skyledger.plans.refresh_sql import TOUCHED_MONTHS_SQL
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.sources.tables import committed_version, version_path
from skyledger.specs import STAR_TABLES


def screening(ex: Extracts, monthly) -> Extracts:
    return Extracts(ex.annual, monthly, ex.airline, ex.airports)


def rows_of(tables: dict, name: str, *dropped: str):
    return as_multiset(tables[name].drop(*dropped).collect())


def test_equals_a_full_refresh_and_keeps_ids(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    # The last two months have no row yet, and one earlier month lacks some.
    new = F.col("ref_date").isin("Mar-26", "Apr-26") | ((F.col("ref_date") == "May-21") & (F.pmod(F.xxhash64("coordinate"), F.lit(3)) == 0))
    root, full = f"{scratch}/star", f"{scratch}/full"
    refresh(spark, screening(ex, ex.monthly.where(~new)), root)
    before = {name: df.collect() for name, df in read_star(spark, root).items()}
    first = refresh_months(spark, root, ex, ex.monthly.where(new)).collect()
    assert sorted(r.date_key for r in first) == [202105, 202603, 202604]
    assert all((r.fact_rows_before == 0) == (r.date_key > 202600) and r.fact_rows_after > 0 for r in first)

    refresh(spark, ex, full)
    after, want = read_star(spark, root), read_star(spark, full)
    for name in STAR_TABLES:
        assert rows_of(after, name, "fact_id") == rows_of(want, name, "fact_id"), name
    ids = {(r.airport_id, r.date_key): r.fact_id for r in after["fact_airport_monthly"].collect()}
    assert len(set(ids.values())) == len(ids)
    assert all(ids[r.airport_id, r.date_key] == r.fact_id for r in before["fact_airport_monthly"])
    assert set(os.listdir(version_path(root, committed_version(spark, root)))) == {"dim_date", "data_quality_report"}  # beside the months

    again = refresh_months(spark, root, ex, ex.monthly.where(new)).collect()
    assert {r.date_key: r.fact_rows_after for r in first} == {r.date_key: r.fact_rows_before for r in again}
    assert {(r.airport_id, r.date_key): r.fact_id for r in read_star(spark, root)["fact_airport_monthly"].collect()} == ids
    assert refresh_months(spark, root, ex, ex.monthly.limit(0)).count() == 0

    refresh(spark, screening(ex, ex.monthly.where(~new)), root)  # a full refresh replaces the rebuilt months
    assert rows_of(read_star(spark, root), "fact_airport_monthly", "fact_id") == as_multiset([r[1:] for r in before["fact_airport_monthly"]])


def test_repeated_keys_or_a_stop_change_nothing(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    refresh(spark, ex, scratch)
    before, version = rows_of(read_star(spark, scratch), "fact_airport_monthly"), committed_version(spark, scratch)
    doubled = Extracts(ex.annual, ex.monthly, ex.airline, ex.airports.union(ex.airports))
    with pytest.raises(StarValidationError):
        refresh_months(spark, scratch, doubled, ex.monthly.where("ref_date = 'May-21'"))
    assert not os.path.exists(f"{scratch}/months")
    spark.createDataFrame([(1, datetime(2020, 1, 1))], "fact_id long, t timestamp").write.parquet(f"{version_path(f'{scratch}/months', 'zz-stopped')}/date_key=202105")
    assert committed_version(spark, scratch) == version and rows_of(read_star(spark, scratch), "fact_airport_monthly") == before


def test_touched_months_match_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert_same(refresh_star_schema_incremental(spark, folder), folder, TOUCHED_MONTHS_SQL)
