"""Release laws: latest-version choice, order-free idempotent merges, and streaming that
matches the batch result whatever the batching, order or restarts."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from helpers import as_multiset
from skyledger.operators import releases as release_operators
from skyledger.operators.releases import latest_versions, merge_versions
from skyledger.plans import releases as release_plans
from skyledger.plans.releases import merge_release, read_merged_fact, upsert_release_into_monthly_fact
from skyledger.sources.staging import read_extracts
from skyledger.sources.tables import committed_parts
from skyledger.specs import AIRPORTS_SCHEMA, SCREENED_SCHEMA


def _rows(spark, rows):
    # made-up screening cells: (ref_date, geo, point, label, value, status, released_at)
    full = [(r[0], r[1], None, r[2], r[3], None, None, None, None, r[4], r[5], None, None, None, r[6]) for r in rows]
    return spark.createDataFrame(full, SCREENED_SCHEMA)


T1, T2, T3 = datetime(2020, 1, 1), datetime(2021, 1, 1), datetime(2022, 1, 1)


def test_latest_version_tie_breaks(spark):
    df = _rows(spark, [
        ("Jan-20", "A", "P", "Total passengers", "5", None, T1),
        ("Jan-20", "A", "P", "Total passengers", "7", None, T2),
        ("Jan-20", "A", "P", "Total passengers", None, "x", T2),
        ("Jan-20", "A", "P", "Total passengers", "6", None, T2),
        ("Feb-20", "A", "P", "Total passengers", None, "x", T1),
        ("Feb-20", "A", "P", "Total passengers", None, "x", T1),
    ])
    got = {r.ref_date: (r.value, r.versions) for r in latest_versions(df).collect()}
    assert got == {"Jan-20": ("7", 4), "Feb-20": (None, 2)}
    snapshot = latest_versions(df)
    again = latest_versions(snapshot.select(*[c for c in snapshot.columns if c != "versions"]))
    assert {r.versions for r in again.collect()} == {1}


def test_merge_is_order_free_and_idempotent(spark):
    rows = [("Jan-20", "A", "P", "Total passengers", str(v), None, t)
            for v, t in [(5, T1), (9, T3), (7, T2)]]
    releases = [_rows(spark, [r]) for r in rows]
    want = None
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1, 0]):
        cells = None
        for i in order:
            cells = merge_versions(cells, releases[i])
        got = as_multiset(cells.collect())
        want = want or got
        assert got == want
    assert [r.value for r in cells.collect()] == ["9"]


def test_merge_release_keeps_fact_current(spark, data_root):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    parts = ex.monthly.randomSplit([1.0, 1.0, 1.0], seed=7)
    whole = upsert_release_into_monthly_fact(spark, f"{data_root}/sf0.001")
    root = f"{spark.conf.get('spark.checkpoint.dir')}/tests/merge-{random.getrandbits(40)}"
    for part in (parts[2], parts[0], parts[1], parts[0]):  # any order, one release twice
        merge_release(spark, root, part, ex.airports)
    merged = read_merged_fact(spark, root)
    assert as_multiset(merged.collect()) == as_multiset(whole.collect())


@pytest.fixture()
def split_source(spark, data_root, scratch):
    """The sf0.001 screening extract rewritten as several files, to stream in batches."""
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    folder = f"{scratch}/screening"
    ex.monthly.repartition(5).write.parquet(folder)
    return folder, ex


def test_merge_reads_each_month_from_one_version(spark, scratch):
    airports = spark.createDataFrame([tuple((dict.fromkeys(AIRPORTS_SCHEMA.fieldNames(), "A") | {"airport_id": 1}).values())], AIRPORTS_SCHEMA)
    for n in range(3):
        merge_release(spark, scratch, _rows(spark, [
            ("Jan-20", "A", "P", "Total passengers", str(n), None, datetime(2021 + n, 1, 1)),
            (f"{('Feb', 'Mar', 'Apr')[n]}-20", "A", "P", "Total passengers", "9", None, T1)]), airports)
    fact = read_merged_fact(spark, scratch)
    assert {(r.date_key, r.total_pax) for r in fact.collect()} == {(202001, 2), (202002, 9), (202003, 9), (202004, 9)}
    held = committed_parts(spark, scratch)
    assert len(set(held.values())) == 3 and held["202001"] == max(held.values())


def test_hot_cell_with_many_copies(spark):
    # made-up extract where one cell is republished thousands of times
    hot = [("Mar-21", "Hub", "Main", "Total passengers", "100", None, T1)] * 3000
    hot += [("Mar-21", "Hub", "Main", "Total passengers", "120", None, T2)] * 1000
    cold = [("Mar-21", f"Small {i}", "Main", "Total passengers", str(i), None, T1) for i in range(50)]
    df = _rows(spark, hot + cold)
    from skyledger.operators.releases import repeated_cells, revisions

    rep = {r.geo: (r.rows, r.distinct_rows, r.distinct_values) for r in repeated_cells(df).collect()}
    assert rep == {"Hub": (4000, 2, 2)}
    rev = {r.geo: (r.revised_cells, r.net_change) for r in revisions(df).collect()}
    assert rev == {"Hub": (1, 20)}
    latest = {r.geo: (r.value, r.versions) for r in latest_versions(df).where("geo = 'Hub'").collect()}
    assert latest == {"Hub": ("120", 4000)}


def test_cells_are_grouped_by_numbers_instead_of_texts(spark, monkeypatch):
    rows = [("Jan-24", "A", None, "x"), ("Jan-24", "A", "p", "x"), ("Jan-24", "B", "", "x"), (None, "A", None, "x")]
    df = spark.createDataFrame([(*r, str(i), None, datetime(2024, 2, 1)) for i, r in enumerate(rows * 2)],
                               "ref_date string, geo string, screening_point string, screened_traffic string, value string, status string, released_at timestamp")
    numbers, with_texts = release_operators.numbered_texts(df, release_operators.SCREENING_CELL)
    assert [kind for _, kind in numbers.dtypes] == ["bigint"] * 4 + ["string", "string", "timestamp"]
    assert sorted(with_texts(numbers).collect(), key=str) == sorted(df.collect(), key=str)
    expected = sorted([(*r, str(i + 4), 2) for i, r in enumerate(rows)], key=str)

    def latest():
        return sorted([(*r[:5], r.versions) for r in release_operators.latest_versions(df).collect()], key=str)

    assert latest() == expected
    monkeypatch.setattr(release_operators, "MAX_BROADCAST_ROWS", 1)  # only the label has a single text
    assert release_operators.numbered_texts(df, ["geo", "screened_traffic"])[0].schema["geo"].dataType.typeName() == "string"
    assert latest() == expected


def test_a_first_release_is_grouped_once(spark, scratch, monkeypatch):
    calls = []

    def merge(*args, **options):
        calls.append(args)
        return release_operators.merge_versions(*args, **options)

    monkeypatch.setattr(release_plans, "merge_versions", merge)
    df = spark.createDataFrame([("Jan-24", "A", "p", "Total passengers", v, None, datetime(2024, d, 1)) for v, d in (("5", 2), ("7", 3))],
                               "ref_date string, geo string, screening_point string, screened_traffic string, value string, status string, released_at timestamp")
    airports = spark.createDataFrame([(1, "A")], "airport_id long, geo_name_monthly string")
    release_plans.merge_release(spark, f"{scratch}/store", df, airports)
    assert [r.total_pax for r in release_plans.read_merged_fact(spark, f"{scratch}/store").collect()] == [7]
    assert len(calls) == 1


def test_quarantine_writes_outcomes_side_by_side(spark, data_root, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    classify = release_plans.classify_rows
    monkeypatch.setattr(release_plans, "classify_rows", lambda *args: seen.append(spark.conf.get(name)) or classify(*args))
    release_plans.quarantine_bad_rows(spark, f"{data_root}/sf0.001")
    assert seen == ["5"] and spark.conf.get(name) == before
