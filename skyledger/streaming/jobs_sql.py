"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from skyledger.plans.releases_sql import UPSERT_FACT_SQL
from skyledger.plans.star_sql import IS_BLANK, MONTH_KEY_FIXED

# Once every row is processed, the streamed fact equals the batch merge of the latest versions.
STREAMED_FACT_SQL = UPSERT_FACT_SQL

QUALITY_COUNTS_SQL = f"""
SELECT {MONTH_KEY_FIXED} AS date_key, count(*) AS rows,
       count(*) FILTER (WHERE status IN ('x', '..')) AS suppressed_rows,
       count(*) FILTER (WHERE {IS_BLANK}) AS blank_value_rows, max(released_at) AS last_released_at
FROM screened_monthly GROUP BY {MONTH_KEY_FIXED}"""

LATE_ROWS_SQL = f"""
WITH k AS (SELECT geo, {MONTH_KEY_FIXED} AS date_key, released_at FROM screened_monthly),
t AS (SELECT geo, date_key,
             epoch(released_at) - epoch(make_timestamptz(CAST(date_key // 100 + (CASE WHEN date_key % 100 = 12 THEN 1 ELSE 0 END) AS BIGINT),
                                                        CAST(CASE WHEN date_key % 100 = 12 THEN 1 ELSE date_key % 100 + 1 END AS BIGINT),
                                                        1, 0, 0, 0, 'UTC')) AS past
      FROM k WHERE date_key IS NOT NULL)
SELECT geo, date_key, count(*) AS late_rows, CAST(max(floor(past / 86400)) AS INTEGER) AS max_delay_days
FROM t WHERE past > 90 * 86400 GROUP BY geo, date_key"""
