"""Reference SQL (DuckDB dialect) for the exactly stated analytics: the recovery trend fit."""

from skyledger.plans.recovery_sql import SAME_MONTH_RECOVERY_SQL

RECOVERY_TREND_SQL = f"""
WITH r AS ({SAME_MONTH_RECOVERY_SQL}),
p AS (SELECT airport_id, ((date_key // 100) * 12 + date_key % 100) - (2024 * 12 + 5) AS x, recovery_pct AS y
      FROM r WHERE recovery_pct IS NOT NULL AND date_key BETWEEN 202405 AND 202604)
SELECT airport_id, CAST(count(*) AS INTEGER) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + 23 * regr_slope(y, x) AS fitted_latest
FROM p GROUP BY airport_id HAVING count(*) >= 6"""
