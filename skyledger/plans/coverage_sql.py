"""Reference SQL (DuckDB dialect) for the coverage and unit-economics views."""

from skyledger.plans.star_sql import AIRLINE_FACT_SQL, MONTH_KEY_FIXED

POINT_COVERAGE_SQL = f"""
WITH m AS (SELECT geo, screening_point, {MONTH_KEY_FIXED} AS date_key, count(*) AS rows
           FROM screened_monthly GROUP BY ALL HAVING {MONTH_KEY_FIXED} IS NOT NULL)
SELECT geo, screening_point, min(date_key) AS first_month, max(date_key) AS last_month,
       count(*) AS months_reported,
       CAST(((max(date_key) // 100) * 12 + max(date_key) % 100) - ((min(date_key) // 100) * 12 + min(date_key) % 100)
            + 1 - count(*) AS BIGINT) AS gap_months,
       CAST(sum(rows) AS BIGINT) AS rows
FROM m GROUP BY geo, screening_point"""

UNIT_ECONOMICS_SQL = f"""
WITH f AS ({AIRLINE_FACT_SQL}),
y AS (SELECT CAST(date_key // 100 AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months,
             sum(total_revenue) AS rev, sum(total_expenses) AS exp, sum(passenger_km) AS pkm,
             sum(available_seat_km) AS ask
      FROM f WHERE total_revenue IS NOT NULL AND total_expenses IS NOT NULL AND passenger_km IS NOT NULL
                   AND available_seat_km IS NOT NULL
      GROUP BY date_key // 100),
r AS (SELECT year, months, rev::DOUBLE / nullif(pkm, 0) AS revenue_per_pkm, exp::DOUBLE / nullif(ask, 0) AS expense_per_ask,
             rev::DOUBLE / nullif(ask, 0) AS revenue_per_ask, 100.0::DOUBLE * pkm / nullif(ask, 0) AS implied_load_factor
      FROM y)
SELECT r.*, 100.0::DOUBLE * r.revenue_per_pkm / nullif(b.revenue_per_pkm, 0) AS yield_vs_baseline_pct,
       100.0::DOUBLE * r.expense_per_ask / nullif(b.expense_per_ask, 0) AS unit_cost_vs_baseline_pct
FROM r LEFT JOIN r b ON b.year = 2019"""
