"""Recovery as published and the trend of chosen cities on made-up figures with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from skyledger.plans.recovery import city_trend_rows
from skyledger.plans.vintages import recovery_vintages
from skyledger.specs import SCREENED_SCHEMA


def screening(spark, rows):
    # (ref_date, geo, label, value, released_at)
    return spark.createDataFrame([(r[0], r[1], None, "Main", r[2], *[None] * 4, r[3], *[None] * 4, r[4]) for r in rows], SCREENED_SCHEMA)


def test_later_releases_never_change_an_earlier_date(spark):
    pax, other = "Total passengers", "Non-passengers"
    rows = [
        ("Jan-19", "A", pax, "100", datetime(2019, 3, 1)), ("Jan-19", "B", pax, "50", datetime(2020, 8, 1)),
        ("Jan-20", "A", pax, "60", datetime(2020, 3, 1)), ("Jan-20", "A", pax, "60", datetime(2020, 3, 1)),  # repeated
        ("Jan-20", "A", pax, "90", datetime(2020, 7, 1)),  # released when the third quarter starts: seen from the fourth
        ("Jan-20", "B", other, "1", datetime(2020, 3, 1)), ("Feb-20", "B", other, "1", datetime(2020, 5, 1)), ("Jan-20", "gone", pax, "7", datetime(2020, 3, 1)),
    ]
    later = [("Jan-20", "A", pax, None, datetime(2020, 11, 1)), ("Jan-19", "A", pax, "1", datetime(2021, 1, 1))]
    airports = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "airport_id long, geo_name_monthly string")
    dates = [date(2020, 4, 1), date(2020, 7, 1), date(2020, 10, 1), date(2021, 1, 1)]
    want = {
        (dates[0], 202001): (1, 60, 100, 60.0), (dates[1], 202001): (1, 60, 100, 60.0), (dates[1], 202002): (0, None, None, None),
        (dates[2], 202001): (1, 90, 200, 45.0), (dates[2], 202002): (0, None, None, None), (dates[3], 202002): (0, None, None, None),
    }
    for more, last in (([], (1, 90, 200, 45.0)), (later, (0, None, 200, None))):
        found = recovery_vintages(screening(spark, rows + more), airports, dates).collect()
        assert {(r.as_of, r.date_key): tuple(r)[2:] for r in found} == want | {(dates[3], 202001): last}


def test_cities_are_chosen_by_exact_name(spark):
    fact = "airport_id long, date_key int, total_pax long, domestic_pax long, transborder_pax long, intl_pax long"
    monthly = spark.createDataFrame([
        (1, 201905, 80, None, None, None), (2, 201905, 20, None, None, None), (1, 202205, 40, 10, 20, None), (2, 202205, 10, 10, None, None),
        (3, 202205, 999, 1, 1, 1), (2, 202206, None, None, None, None), (1, 202305, 5, 5, 5, 5)], fact)
    dim = spark.createDataFrame([(1, "Port"), (2, "Port"), (3, "port")], "airport_id long, city string")
    want = {(202205, 50, 40.0, 40.0, None, 100, 50.0), (202206, None, None, None, None, None, None)}
    for cities in (["Port"], ["Port", "Port", "Nowhere"]):
        assert {tuple(r) for r in city_trend_rows(monthly, dim, cities, [2022]).collect()} == want
