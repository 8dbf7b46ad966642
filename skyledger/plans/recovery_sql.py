"""Reference SQL (DuckDB dialect) for the recovery measures and report pages."""

from skyledger.plans.star_sql import STAR_CTES

_PCT = "100.0::DOUBLE * {n} / nullif({d}, 0)"


def _pct(n: str, d: str) -> str:
    return _PCT.format(n=n, d=d)


FIXED_BASELINE_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, f.year, f.total_pax, b.total_pax AS baseline_pax
FROM fact_airport_annual f LEFT JOIN fact_airport_annual b ON b.airport_id = f.airport_id AND b.year = 2019"""

RECOVERY_BY_AIRPORT_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, d.iata_code, f.year, f.total_pax, b.total_pax AS baseline_pax,
       {_pct('f.total_pax', 'b.total_pax')} AS recovery_pct
FROM fact_airport_annual f
LEFT JOIN fact_airport_annual b ON b.airport_id = f.airport_id AND b.year = 2019
LEFT JOIN dim_airport d ON d.airport_id = f.airport_id"""

SYSTEM_RECOVERY_SQL = f"""
WITH {STAR_CTES},
y AS (SELECT year, CAST(sum(total_pax) AS BIGINT) AS total_pax FROM fact_airport_annual GROUP BY year)
SELECT y.year, y.total_pax, b.total_pax AS baseline_pax, {_pct('y.total_pax', 'b.total_pax')} AS recovery_pct
FROM y LEFT JOIN y b ON b.year = 2019"""

RANKING_SQL = f"""
WITH {STAR_CTES},
r AS (SELECT f.airport_id, d.iata_code, f.year, {_pct('f.total_pax', 'b.total_pax')} AS recovery_pct
      FROM fact_airport_annual f
      LEFT JOIN fact_airport_annual b ON b.airport_id = f.airport_id AND b.year = 2019
      LEFT JOIN dim_airport d ON d.airport_id = f.airport_id)
SELECT airport_id, iata_code, year, recovery_pct,
       CAST(rank() OVER (PARTITION BY year ORDER BY recovery_pct DESC) AS INTEGER) AS rank,
       recovery_pct - 100.0 AS gap_pct, recovery_pct >= 100.0 AS recovered,
       rank() OVER (PARTITION BY year ORDER BY recovery_pct DESC) = 1 AS is_leader,
       recovery_pct = min(recovery_pct) OVER (PARTITION BY year) AS is_laggard
FROM r WHERE recovery_pct IS NOT NULL"""

ROUTE_MIX_SQL = f"""
WITH {STAR_CTES}
SELECT airport_id, year, {_pct('domestic_pax', 'total_pax')} AS domestic_share,
       {_pct('transborder_pax', 'total_pax')} AS transborder_share, {_pct('intl_pax', 'total_pax')} AS intl_share
FROM fact_airport_annual"""

SECTOR_RECOVERY_SQL = f"""
WITH {STAR_CTES},
long AS (
  SELECT airport_id, year, 'domestic' AS sector, domestic_pax AS value FROM fact_airport_annual
  UNION ALL SELECT airport_id, year, 'transborder', transborder_pax FROM fact_airport_annual
  UNION ALL SELECT airport_id, year, 'intl', intl_pax FROM fact_airport_annual)
SELECT l.airport_id, l.year, l.sector, l.value, b.value AS baseline, l.value - b.value AS change,
       {_pct('l.value', 'b.value')} AS recovery_pct
FROM long l LEFT JOIN long b ON b.airport_id = l.airport_id AND b.sector = l.sector AND b.year = 2019"""

YOY_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, f.year, f.total_pax, p.total_pax AS prior_total_pax,
       {_pct('(f.total_pax - p.total_pax)', 'p.total_pax')} AS yoy_pct
FROM fact_airport_annual f LEFT JOIN fact_airport_annual p ON p.airport_id = f.airport_id AND p.year = f.year - 1"""

_SELECTED = """(SELECT airport_id, city FROM dim_airport
  WHERE city IN (SELECT city FROM dim_airport WHERE province = 'Northmark'))"""

SLICED_RECOVERY_SQL = f"""
WITH {STAR_CTES},
c AS (SELECT s.city, f.year, CAST(sum(f.total_pax) AS BIGINT) AS total_pax
      FROM fact_airport_annual f JOIN {_SELECTED} s ON s.airport_id = f.airport_id GROUP BY s.city, f.year)
SELECT c.city, c.year, c.total_pax, b.total_pax AS baseline_pax, {_pct('c.total_pax', 'b.total_pax')} AS recovery_pct
FROM c LEFT JOIN c b ON b.city = c.city AND b.year = 2019 WHERE c.year IN (2023, 2024)"""

PROVINCE_RECOVERY_SQL = f"""
WITH {STAR_CTES},
p AS (SELECT d.province, f.year, count(f.total_pax) AS airports, CAST(sum(f.total_pax) AS BIGINT) AS total_pax
      FROM fact_airport_annual f JOIN dim_airport d ON d.airport_id = f.airport_id GROUP BY d.province, f.year)
SELECT p.province, p.year, p.airports, p.total_pax, b.total_pax AS baseline_pax,
       {_pct('p.total_pax', 'b.total_pax')} AS recovery_pct
FROM p LEFT JOIN p b ON b.province IS NOT DISTINCT FROM p.province AND b.year = 2019"""

ROUTE_MIX_SHIFT_SQL = f"""
WITH {STAR_CTES},
m AS ({ROUTE_MIX_SQL.split(STAR_CTES, 1)[1].strip()})
SELECT a.airport_id, a.domestic_share AS domestic_share_2019, b.domestic_share AS domestic_share_2024,
       b.domestic_share - a.domestic_share AS domestic_change,
       b.transborder_share - a.transborder_share AS transborder_change, b.intl_share - a.intl_share AS intl_change
FROM m a JOIN m b ON b.airport_id = a.airport_id AND a.year = 2019 AND b.year = 2024"""

SCORECARD_SQL = f"""
WITH {STAR_CTES},
r AS (SELECT f.airport_id, d.iata_code, d.city, f.year, f.total_pax, b.total_pax AS baseline_pax,
             {_pct('f.total_pax', 'b.total_pax')} AS recovery_pct, {_pct('(f.total_pax - p.total_pax)', 'p.total_pax')} AS yoy_pct
      FROM fact_airport_annual f
      LEFT JOIN fact_airport_annual b ON b.airport_id = f.airport_id AND b.year = 2019
      LEFT JOIN fact_airport_annual p ON p.airport_id = f.airport_id AND p.year = f.year - 1
      LEFT JOIN dim_airport d ON d.airport_id = f.airport_id),
ranked AS (SELECT airport_id, year, CAST(rank() OVER (PARTITION BY year ORDER BY recovery_pct DESC) AS INTEGER) AS rank
           FROM r WHERE recovery_pct IS NOT NULL),
y AS (SELECT year, sum(total_pax) AS total_pax FROM fact_airport_annual GROUP BY year),
s AS (SELECT {_pct('(SELECT total_pax FROM y WHERE year = 2024)', '(SELECT total_pax FROM y WHERE year = 2019)')} AS system_recovery_pct)
SELECT r.airport_id, r.iata_code, r.city, r.total_pax, r.baseline_pax, r.recovery_pct, r.yoy_pct, k.rank,
       s.system_recovery_pct
FROM r LEFT JOIN ranked k ON k.airport_id = r.airport_id AND k.year = r.year CROSS JOIN s
WHERE r.year = 2024"""

SAME_MONTH_RECOVERY_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, f.date_key, f.total_pax, b.total_pax AS baseline_pax, {_pct('f.total_pax', 'b.total_pax')} AS recovery_pct
FROM fact_airport_monthly f
LEFT JOIN fact_airport_monthly b ON b.airport_id = f.airport_id AND b.date_key = 201900 + f.date_key % 100
WHERE f.date_key >= 202001"""

ROLLING_12_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, f.date_key, CAST(sum(w.total_pax) AS BIGINT) AS rolling_total_pax,
       CAST(count(w.total_pax) AS INTEGER) AS months_present
FROM fact_airport_monthly f
JOIN fact_airport_monthly w ON w.airport_id = f.airport_id
 AND (w.date_key // 100) * 12 + w.date_key % 100 BETWEEN (f.date_key // 100) * 12 + f.date_key % 100 - 11
                                                     AND (f.date_key // 100) * 12 + f.date_key % 100
GROUP BY f.airport_id, f.date_key"""

MILESTONE_SQL = f"""
WITH {STAR_CTES},
r AS (SELECT f.airport_id, f.date_key,
             f.total_pax IS NOT NULL AND b.total_pax IS NOT NULL AND b.total_pax > 0 AND f.total_pax >= b.total_pax AS ok
      FROM fact_airport_monthly f
      LEFT JOIN fact_airport_monthly b ON b.airport_id = f.airport_id AND b.date_key = 201900 + f.date_key % 100)
SELECT airport_id, min(date_key) FILTER (WHERE ok AND date_key >= 202001) AS first_recovered_month,
       CAST(count(*) FILTER (WHERE ok AND date_key >= 202001) AS INTEGER) AS months_recovered
FROM r GROUP BY airport_id"""

MONTHLY_TREND_SQL = f"""
WITH {STAR_CTES}
SELECT d.date_key, d.year, d.month_name, count(f.total_pax) AS airports_reporting,
       CAST(sum(f.total_pax) AS BIGINT) AS total_pax, CAST(sum(f.total_screened) AS BIGINT) AS total_screened
FROM dim_date d LEFT JOIN fact_airport_monthly f ON f.date_key = d.date_key
GROUP BY d.date_key, d.year, d.month_name"""

STAR_JOIN_MONTHLY_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, a.iata_code, a.city, a.province, f.date_key, d.year, d.month_num, d.month_name, d.quarter,
       d.is_baseline, d.is_pandemic, f.total_screened, f.total_pax, f.domestic_pax, f.transborder_pax, f.intl_pax,
       f.non_pax
FROM fact_airport_monthly f LEFT JOIN dim_airport a ON a.airport_id = f.airport_id
LEFT JOIN dim_date d ON d.date_key = f.date_key"""

AIRPORT_DETAIL_SQL = f"""
WITH {STAR_CTES}
SELECT f.airport_id, s.city, f.date_key, f.total_pax, {_pct('f.domestic_pax', 'f.total_pax')} AS domestic_pct,
       {_pct('f.transborder_pax', 'f.total_pax')} AS transborder_pct, {_pct('f.intl_pax', 'f.total_pax')} AS intl_pct,
       b.total_pax AS baseline_pax, {_pct('f.total_pax', 'b.total_pax')} AS recovery_pct
FROM fact_airport_monthly f
JOIN {_SELECTED} s ON s.airport_id = f.airport_id
JOIN dim_date d ON d.date_key = f.date_key AND d.year IN (2023, 2024)
LEFT JOIN fact_airport_monthly b ON b.airport_id = f.airport_id AND b.date_key = 201900 + f.date_key % 100"""

CITY_TREND_SQL = f"""
WITH {STAR_CTES},
t AS (SELECT date_key, CAST(sum(total_pax) AS BIGINT) AS total_pax, sum(domestic_pax) AS domestic_pax,
             sum(transborder_pax) AS transborder_pax, sum(intl_pax) AS intl_pax
      FROM fact_airport_monthly
      WHERE airport_id IN (SELECT airport_id FROM dim_airport WHERE city IN ('Grand Meridian', 'Barrèulbar', 'Venzelostsel'))
      GROUP BY date_key)
SELECT t.date_key, t.total_pax, {_pct('t.domestic_pax', 't.total_pax')} AS domestic_pct,
       {_pct('t.transborder_pax', 't.total_pax')} AS transborder_pct, {_pct('t.intl_pax', 't.total_pax')} AS intl_pct,
       b.total_pax AS baseline_pax, {_pct('t.total_pax', 'b.total_pax')} AS recovery_pct
FROM t LEFT JOIN t b ON b.date_key = 201900 + t.date_key % 100
WHERE t.date_key // 100 IN (2022, 2024)"""

_ADDITIVE = ("passengers", "available_seat_km", "passenger_km", "hours_flown", "fuel_consumed", "total_revenue",
             "total_expenses")

AIRLINE_RECOVERY_SQL = f"""
WITH {STAR_CTES},
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT date_key // 100 AS year, date_key % 100 AS month, '{m}' AS measure, {m} AS value FROM fact_airline_monthly"
    for m in _ADDITIVE) + f"""),
j AS (SELECT l.year, l.measure, l.value, b.value AS base, l.value IS NOT NULL AND b.value IS NOT NULL AS both_present
      FROM long l LEFT JOIN long b ON b.month = l.month AND b.measure = l.measure AND b.year = 2019)
SELECT CAST(year AS INTEGER) AS year, measure, CAST(count(*) FILTER (WHERE both_present) AS INTEGER) AS months_compared,
       CAST(sum(value) FILTER (WHERE both_present) AS BIGINT) AS value_sum,
       CAST(sum(base) FILTER (WHERE both_present) AS BIGINT) AS baseline_sum,
       {_pct('sum(value) FILTER (WHERE both_present)', 'sum(base) FILTER (WHERE both_present)')} AS recovery_pct
FROM j GROUP BY year, measure"""

LOAD_FACTOR_SQL = f"""
WITH {STAR_CTES},
y AS (SELECT CAST(date_key // 100 AS INTEGER) AS year, CAST(count(load_factor) AS INTEGER) AS months,
             CAST(sum(CAST(load_factor AS DECIMAL(38,6))) AS DOUBLE) / count(load_factor) AS avg_load_factor, min(load_factor) AS min_load_factor, max(load_factor) AS max_load_factor
      FROM fact_airline_monthly GROUP BY date_key // 100)
SELECT y.*, b.avg_load_factor AS baseline_avg, y.avg_load_factor - b.avg_load_factor AS change_points
FROM y LEFT JOIN y b ON b.year = 2019"""

AIRLINE_PERFORMANCE_SQL = f"""
WITH {STAR_CTES}
SELECT f.date_key, f.load_factor, f.passengers, f.total_revenue,
       {_pct('f.total_revenue', 'b.total_revenue')} AS revenue_recovery_pct,
       {_pct('f.passengers', 'b.passengers')} AS passenger_recovery_pct
FROM fact_airline_monthly f LEFT JOIN fact_airline_monthly b ON b.date_key = 201900 + f.date_key % 100
WHERE f.date_key >= 202001"""
