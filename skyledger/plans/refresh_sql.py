"""Reference SQL (DuckDB dialect) for staging and the star-schema refresh."""

from skyledger.plans.star_sql import MONTH_KEY_FIXED, MONTHLY_FACT_SQL, STAR_CTES, monthly_fact_over

STAGED_TABLES_SQL = """
SELECT 'annual_traffic' AS table_name, count(*) AS row_count, 14 AS column_count FROM annual_traffic
UNION ALL SELECT 'screened_monthly', count(*), 15 FROM screened_monthly
UNION ALL SELECT 'airline_monthly', count(*), 14 FROM airline_monthly
UNION ALL SELECT 'airports', count(*), 7 FROM airports"""

STAR_ROW_COUNTS_SQL = f"""
WITH {STAR_CTES}
SELECT 'dim_airport' AS table_name, count(*) AS row_count FROM dim_airport
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_airport_annual', count(*) FROM fact_airport_annual
UNION ALL SELECT 'fact_airport_monthly', count(*) FROM fact_airport_monthly
UNION ALL SELECT 'fact_airline_monthly', count(*) FROM fact_airline_monthly"""


# What the screening rows published from June 2026 on change in the monthly fact.
TOUCHED_MONTHS_SQL = f"""
WITH keyed AS (SELECT *, {MONTH_KEY_FIXED} AS month_key FROM screened_monthly),
arrived AS (SELECT month_key AS date_key, count(*) AS arrived_rows FROM keyed
            WHERE released_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND month_key IS NOT NULL GROUP BY month_key),
before AS (SELECT date_key, count(*) AS n FROM
           ({monthly_fact_over("(SELECT * FROM screened_monthly WHERE released_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')")}) b GROUP BY date_key),
after AS (SELECT date_key, count(*) AS n, CAST(sum(total_pax) AS BIGINT) AS total_pax FROM ({MONTHLY_FACT_SQL}) a GROUP BY date_key)
SELECT date_key, arrived_rows, coalesce(before.n, 0) AS fact_rows_before, coalesce(after.n, 0) AS fact_rows_after, total_pax
FROM arrived LEFT JOIN before USING (date_key) LEFT JOIN after USING (date_key)"""
