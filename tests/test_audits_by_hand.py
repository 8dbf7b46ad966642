"""Audits of a star schema small enough to work out the answers by hand."""

from __future__ import annotations

import pytest

from skyledger.plans import audits

RELEASED = "2024-01-01 00:00:00"
COMMON = {"dguid": "d", "uom": "Number", "scalar_factor": "units", "vector": "v", "coordinate": "1", "status": None,
          "symbol": None, "terminated": None, "decimals": "0"}


@pytest.fixture(scope="module")
def small_star(spark, tmp_path_factory) -> str:
    """One airport screened in January and February 2019; airline figures go on to April."""
    folder = str(tmp_path_factory.mktemp("star"))

    def write(name: str, rows: list[dict]) -> None:
        columns = list(rows[0])
        frame = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
        if "released_at" in columns:
            frame = frame.withColumn("released_at", frame["released_at"].cast("timestamp"))
        if "airport_id" in columns:
            frame = frame.withColumn("airport_id", frame["airport_id"].cast("long"))
        frame.write.parquet(f"{folder}/{name}.parquet")

    write("airports", [{"airport_id": "1", "airport_code": "CAAA", "city": "A", "province": "P", "airport_name": "A field",
                        "geo_name_annual": "A, P", "geo_name_monthly": "A field, P"}])
    write("annual_traffic", [
        {"ref_date": year, "geo": geo, "air_passenger_traffic": "Total, passenger sector", "value": value,
         **COMMON, "released_at": RELEASED}
        for year, geo, value in [("2019", "A, P", "10"), ("2020", "A, P", "0"), ("2021", "A, P", "-3"), ("2022", "A, P", None),
                                 ("2020", "Elsewhere", "0")]])
    write("screened_monthly", [
        {"ref_date": month, "geo": geo, "screening_point": "Main", "screened_traffic": "Total passengers", "value": "5",
         **COMMON, "released_at": RELEASED}
        for month, geo in [("Jan-19", "A field, P"), ("Feb-19", "A field, P"), ("Jan-19", "Elsewhere")]])
    write("airline_monthly", [
        {"ref_date": month, "geo": "Canada", "operational_and_financial_statistics": "Passengers", "value": "7",
         **COMMON, "released_at": RELEASED}
        for month in ("Dec-18", "Jan-19", "Feb-19", "Mar-19", "Apr-19")])
    return folder


def test_orphans(spark, small_star):
    assert [tuple(r) for r in audits.dq_orphan_airport_monthly_rows(spark, small_star).collect()] == [(0,)]
    assert [tuple(r) for r in audits.dq_orphan_airport_monthly_dates(spark, small_star).collect()] == [(0,)]
    assert [tuple(r) for r in audits.dq_orphan_airline_dates(spark, small_star).collect()] == [(2,)]


def test_non_positive_totals(spark, small_star):
    rows = audits.dq_non_positive_totals(spark, small_star).collect()
    assert {(r.airport_id, r.year, r.total_pax) for r in rows} == {(1, 2020, 0), (1, 2021, -3)}
