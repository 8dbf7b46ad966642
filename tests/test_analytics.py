"""Sketch tolerances against brute force, and the models on series with known answers."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from skyledger.operators.raking import rake
from skyledger.operators.seasonal import decompose, linear_fit, robust_scores
from skyledger.plans import analytics, star
from skyledger.plans.recovery import recovery_rows
from skyledger.plans.star import annual_fact, dim_airport, monthly_fact, store
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.specs import AIRPORTS_SCHEMA, SCREENED_SCHEMA


def test_approx_distinct_within_two_percent(spark, data_root):
    src = f"{data_root}/sf0.01"
    ex = read_extracts(spark, src)
    exact = {"annual_traffic": ex.annual, "screened_monthly": ex.monthly, "airline_monthly": ex.airline}
    for r in analytics.approx_distinct_series(spark, src).collect():
        df = exact[r.table_name]
        n = df.where(F.col("vector").isNotNull()).select("vector").distinct().count()
        assert r.rows == df.count()
        assert abs(r.approx_series - n) <= 0.02 * n


def _lower_quantile(values, q):
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


def test_approx_quantiles_within_one_percent(spark, data_root):
    src = f"{data_root}/sf0.01"
    ex = read_extracts(spark, src)
    fact = monthly_fact(ex.monthly, ex.airports).where(F.col("total_pax").isNotNull())
    by_month = {}
    for r in fact.select("date_key", "total_pax").collect():
        by_month.setdefault(r.date_key, []).append(r.total_pax)
    for r in analytics.approx_monthly_pax_quantiles(spark, src).collect():
        vals = by_month[r.date_key]
        assert r.airports == len(vals)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            want = _lower_quantile(vals, q)
            assert abs(got - want) <= 0.01 * abs(want)
    rec = recovery_rows(annual_fact(ex.annual, ex.airports), dim_airport(ex.airports))
    per_year = {}
    for r in rec.where(F.col("recovery_pct").isNotNull()).collect():
        per_year.setdefault(r.year, []).append(r.recovery_pct)
    for r in analytics.approx_median_recovery(spark, src).collect():
        want = _lower_quantile(per_year[r.year], 0.5)
        assert r.airports == len(per_year[r.year]) and abs(r.median_recovery_pct - want) <= 0.01 * abs(want)


def test_linear_fit_matches_numpy(spark):
    # made-up points for two entities
    pts = [(1, x, 3.0 + 0.5 * x + (0.1 if x % 2 else -0.1)) for x in range(10)] + [(2, x, 7.0 - x) for x in range(6)]
    df = spark.createDataFrame(pts, "k int, x int, y double")
    fits = {r.k: r for r in linear_fit(df, ["k"], "x", "y").collect()}
    slope, intercept = np.polyfit([p[1] for p in pts[:10]], [p[2] for p in pts[:10]], 1)
    assert math.isclose(fits[1].slope, slope, rel_tol=1e-9) and math.isclose(fits[1].intercept, intercept, rel_tol=1e-9)
    assert fits[2].points == 6 and math.isclose(fits[2].slope, -1.0)


def test_decompose_recovers_seasonality(spark):
    # made-up series: flat level 1000 times a fixed monthly pattern, four full years
    pattern = [0.8, 0.85, 0.95, 1.0, 1.05, 1.1, 1.25, 1.2, 1.0, 0.95, 0.9, 0.95]
    mean = sum(pattern) / 12
    rows = [(1, y * 100 + m, int(round(1000 * pattern[m - 1]))) for y in range(2016, 2020) for m in range(1, 13)]
    out = decompose(spark.createDataFrame(rows, "k int, date_key int, v long"), ["k"], "v").collect()
    factors = {r.date_key % 100: r.seasonal_factor for r in out}
    for m in range(1, 13):
        assert abs(factors[m] - pattern[m - 1] / mean) < 0.01
    adjusted = [r.adjusted for r in out]
    assert max(adjusted) - min(adjusted) < 0.02 * max(adjusted)


def test_robust_scores_flag_a_spike(spark):
    rows = [(1, i, 1.0 + 0.01 * (i % 5)) for i in range(40)] + [(1, 99, 5.0)]
    scored = {r.i: r.robust_z for r in robust_scores(spark.createDataFrame(rows, "k int, i int, v double"), ["k"], "v").collect()}
    assert scored[99] > 10 and all(abs(z) < 3.5 for i, z in scored.items() if i != 99)


def test_rake_meets_consistent_margins(spark):
    # made-up 3x3 table with known truth; two cells suppressed in each row
    truth = {("a", "d"): 50.0, ("a", "t"): 30.0, ("b", "d"): 20.0, ("b", "t"): 40.0, ("c", "d"): 10.0, ("c", "t"): 10.0}
    unknown = spark.createDataFrame([(2020, e, c) for e, c in truth], "year int, geo string, sector string")
    rows = spark.createDataFrame([(2020, e, sum(v for (e2, _), v in truth.items() if e2 == e)) for e in "abc"],
                                 "year int, geo string, row_target double")
    cols = spark.createDataFrame([(2020, c, sum(v for (_, c2), v in truth.items() if c2 == c)) for c in "dt"],
                                 "year int, sector string, col_target double")
    est = {(r.geo, r.sector): r.estimate for r in rake(unknown, rows, cols, ["year"], "geo", "sector", sweeps=50, tolerance=1e-4).collect()}
    for e in "abc":
        assert abs(sum(v for (e2, _), v in est.items() if e2 == e) - sum(v for (e2, _), v in truth.items() if e2 == e)) < 1e-6
    for c in "dt":
        assert abs(sum(v for (_, c2), v in est.items() if c2 == c) - sum(v for (_, c2), v in truth.items() if c2 == c)) < 1e-3


def test_models_cover_every_airport(spark, data_root):
    src = f"{data_root}/sf0.01"
    ex = read_extracts(spark, src)
    airports_with_rows = {r.airport_id for r in monthly_fact(ex.monthly, ex.airports).select("airport_id").distinct().collect()}
    forecast = analytics.forecast_monthly_traffic(spark, src).collect()
    per_airport = {}
    for r in forecast:
        per_airport.setdefault(r.airport_id, []).append(r.horizon)
    assert set(per_airport) == airports_with_rows and all(sorted(h) == list(range(1, 13)) for h in per_airport.values())
    clusters = analytics.cluster_airports_by_route_mix(spark, src).collect()
    assert len({r.airport_id for r in clusters}) == len(clusters)
    assert any(r.profile == "domestic-dependent" for r in clusters)
    raked = analytics.rake_suppressed_sectors(spark, src).cache()
    assert raked.groupBy("airport_id", "year", "sector").count().where("count > 1").isEmpty()
    off = raked.groupBy("geo", "year").agg(F.max("total_pax").alias("total"), F.sum("estimate").alias("sum"), F.count("estimate").alias("n"),
                                               F.max("imputed").alias("imputed"), F.sum("value").alias("known"))
    assert off.where("imputed AND n = 3 AND known <= total AND abs(total - sum) > 0.001").isEmpty()
    assert raked.agg(F.max(F.abs("sector_gap") / F.col("national_total"))).first()[0] < 0.001
    assert raked.where(F.col("imputed") & F.col("estimate").isNull() & F.col("total_pax").isNotNull()).count() == 0
    anomalies = analytics.traffic_anomaly_detection(spark, src)
    assert anomalies.where(F.col("is_anomaly") & (F.col("suppressed_cells") > 0)).count() == 0


def _published(spark, figures):
    """Made-up screening extract: (area, year, month, figure, year of release) for each row."""
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    rows = []
    for geo, year, month, figure, released in figures:
        for label in ("Total screened traffic", "Total passengers"):
            row = dict.fromkeys(SCREENED_SCHEMA.fieldNames())
            row |= {"ref_date": f"{months[month - 1]}-{year % 100:02d}", "geo": geo, "screening_point": "P",
                    "screened_traffic": label, "value": str(figure), "released_at": datetime(released, 1, 1)}
            rows.append(tuple(row.values()))
    names = sorted({f[0] for f in figures})
    airports = []
    for i, name in enumerate(names, 1):
        row = dict.fromkeys(AIRPORTS_SCHEMA.fieldNames(), name) | {"airport_id": i}
        airports.append(tuple(row.values()))
    return Extracts(monthly=spark.createDataFrame(rows, SCREENED_SCHEMA), airports=spark.createDataFrame(airports, AIRPORTS_SCHEMA))


def test_monthly_models_keep_every_month_and_airport(spark):
    # Hub: steady but for a month without traffic and one published twice; Late: ten months only; Sinking: falls to nothing
    hub = [("Hub", y, m, 1000 + m, 2025) for y in range(2017, 2025) for m in range(1, 13)]
    hub = [(g, y, m, 0 if (y, m) == (2024, 3) else v, r) for g, y, m, v, r in hub] + [("Hub", 2023, 5, 1004, 2024)]
    late = [("Late", 2024, m, 50 + m, 2025) for m in range(3, 13)]
    sinking = [("Sinking", y, m, max(2400 - 100 * (12 * (y - 2023) + m), 0), 2025) for y in (2023, 2024) for m in range(1, 13)]
    ex = analytics.latest_published(_published(spark, hub + late + sinking))
    monthly = analytics.build_star(ex).monthly

    scored = {(r.airport_id, r.date_key): r for r in
              analytics.anomaly_rows(monthly, analytics.suppressed_cells(ex.monthly, ex.airports)).collect()}
    assert len(scored) == 96 + 10 + 24  # first and last months too
    assert [k for k, r in scored.items() if k[0] == 1 and r.is_anomaly] == [(1, 202403)]
    assert scored[1, 202305].total_screened == 1005

    ahead = {}
    for r in analytics.forecast_rows(monthly).collect():
        ahead.setdefault(r.airport_id, []).append(r.forecast_pax)
    assert {k: len(v) for k, v in ahead.items()} == {1: 12, 2: 12, 3: 12}
    assert all(x >= 0 for v in ahead.values() for x in v)


def test_anomalies_work_out_published_figures_once(spark, data_root, monkeypatch):
    stored = []

    def keep(session, name, df):
        stored.append(name)
        return store(session, name, df)

    monkeypatch.setattr(analytics, "store", keep, raising=False)
    assert analytics.traffic_anomaly_detection(spark, f"{data_root}/sf0.001").count()
    assert stored == ["published_figures"]


def test_monthly_models_add_up_figures_by_area_numbers(spark, data_root, monkeypatch):
    kinds, pivot = [], star.pivot_metrics

    def seen(df, *args):
        kinds.append(df.schema["geo"].dataType.typeName())
        return pivot(df, *args)

    monkeypatch.setattr(star, "pivot_metrics", seen)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    for query in (analytics.seasonal_adjustment, analytics.forecast_monthly_traffic):
        assert query(spark, f"{data_root}/sf0.001").count()
    assert kinds == ["long", "long"]  # names would make the shuffled rows several times as long
    assert spark.conf.get(setting) == before
