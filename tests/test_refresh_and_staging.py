"""Staging keeps every row, refresh is repeatable and refuses to commit broken tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset
from skyledger.plans.refresh import StarValidationError, refresh, reset_star_schema, stage
from skyledger.sources.staging import Extracts, SchemaMismatch, read_declared, read_extracts
from skyledger.sources.tables import committed_version, read_committed, version_path
from skyledger.specs import ANNUAL_SCHEMA


def test_staging_is_an_exact_copy(spark, odd_root, scratch):
    ex = read_extracts(spark, odd_root)
    counts = {r.table_name: (r.row_count, r.column_count) for r in stage(spark, ex, f"{scratch}/stg").collect()}
    assert counts["screened_monthly"][1] == 15 and counts["airports"][1] == 7
    staged = read_committed(spark, f"{scratch}/stg", "annual_traffic")
    assert as_multiset(staged.collect()) == as_multiset(ex.annual.collect())


def test_missing_column_is_rejected(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    ex.annual.withColumnRenamed("status", "STATUS_FLAG").write.parquet(f"{scratch}/renamed")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch}/renamed", ANNUAL_SCHEMA)


def test_undeclared_columns_are_staged_too(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    ex.annual.select(F.lit("kept").alias("note"), "*").write.parquet(f"{scratch}/wider")
    wider = read_declared(spark, f"{scratch}/wider", ANNUAL_SCHEMA)
    assert wider.columns == [*ANNUAL_SCHEMA.fieldNames(), "note"] and wider.first().note == "kept"


def test_csv_round_trip(spark, odd_root, scratch):
    ex = read_extracts(spark, odd_root)
    src = ex.annual.select(*[c for c in ex.annual.columns if c != "released_at"])
    src.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                      ignoreTrailingWhiteSpace=False).csv(f"{scratch}/annual_csv")
    schema = ANNUAL_SCHEMA.__class__([f for f in ANNUAL_SCHEMA.fields if f.name != "released_at"])
    back = read_declared(spark, f"{scratch}/annual_csv", schema, fmt="csv")
    # CSV cannot tell an empty text from a null: compare with empties read as nulls
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in src.columns]
    assert as_multiset(back.select(*blank_to_null).collect()) == as_multiset(src.select(*blank_to_null).collect())


def test_refresh_is_repeatable(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    root = f"{scratch}/star"
    first = refresh(spark, ex, root).collect()
    v1 = committed_version(spark, root)
    tables = {n: read_committed(spark, root, n, v1).drop("fact_id").collect()
              for n in ("dim_airport", "dim_date", "fact_airport_annual", "fact_airport_monthly")}
    second = refresh(spark, ex, root).collect()
    v2 = committed_version(spark, root)
    assert v2 > v1 and as_multiset(first) == as_multiset(second)
    for n, rows in tables.items():
        assert as_multiset(read_committed(spark, root, n, v2).drop("fact_id").collect()) == as_multiset(rows)


def test_refresh_blocks_repeated_keys(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    first_id = ex.airports.agg(F.min("airport_id")).first()[0]
    doubled = Extracts(ex.annual, ex.monthly, ex.airline,
                       ex.airports.unionByName(ex.airports.where(F.col("airport_id") == first_id)))
    root = f"{scratch}/star_bad"
    with pytest.raises(StarValidationError):
        refresh(spark, doubled, root)
    assert committed_version(spark, root) is None and not os.path.exists(root)  # no table files either


def test_reset_and_interrupted_refresh(spark, data_root, scratch):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    root = f"{scratch}/star_restart"
    empty = reset_star_schema(spark, root)
    assert read_committed(spark, root, "fact_airport_monthly").count() == 0
    assert read_committed(spark, root, "dim_date").columns[0] == "date_key"
    # a refresh stopped after writing part of its tables leaves an uncommitted folder
    ex.airports.write.parquet(f"{version_path(root, 'zz-stopped')}/dim_airport")
    assert committed_version(spark, root) == empty
    refresh(spark, ex, root)
    assert committed_version(spark, root) not in (empty, "zz-stopped")
    assert read_committed(spark, root, "fact_airport_monthly").count() > 0
