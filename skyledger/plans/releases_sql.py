"""Reference SQL (DuckDB dialect) for the release-aware screening queries.

Versions of a cell are ranked explicitly: latest release first, then the greatest value text
with a null value last, then the greatest status with a null status last.
"""

from skyledger.plans.star_sql import INTEGER_VALUE, IS_BLANK, IS_NUMBER, MONTH_KEY_FIXED, monthly_fact_over

CELL = "ref_date, geo, screening_point, screened_traffic"
VERSION_ORDER = "released_at DESC NULLS LAST, value DESC NULLS LAST, status DESC NULLS LAST"

LATEST_SNAPSHOT_SQL = f"""
SELECT {CELL}, value, status, released_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY {CELL} ORDER BY {VERSION_ORDER}) AS pick,
         count(*) OVER (PARTITION BY {CELL}) AS versions
  FROM screened_monthly) t
WHERE pick = 1"""

REPEATED_CELLS_SQL = f"""
SELECT {CELL}, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM screened_monthly s2
          WHERE s2.ref_date IS NOT DISTINCT FROM s.ref_date AND s2.geo IS NOT DISTINCT FROM s.geo
            AND s2.screening_point IS NOT DISTINCT FROM s.screening_point
            AND s2.screened_traffic IS NOT DISTINCT FROM s.screened_traffic)) AS distinct_rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(released_at) AS first_released_at, max(released_at) AS last_released_at
FROM screened_monthly s GROUP BY {CELL} HAVING count(*) >= 2"""

REVISIONS_SQL = f"""
WITH v AS (SELECT *, {INTEGER_VALUE} AS n,
                  row_number() OVER (PARTITION BY {CELL} ORDER BY {VERSION_ORDER}) AS latest_pick
           FROM screened_monthly),
first_counted AS (
  SELECT {CELL}, n AS first FROM (
    SELECT *, row_number() OVER (PARTITION BY {CELL} ORDER BY released_at ASC, n ASC) AS k
    FROM v WHERE n IS NOT NULL) t WHERE k = 1),
cells AS (
  SELECT {CELL}, count(DISTINCT n) AS distinct_counted,
         max(CASE WHEN latest_pick = 1 THEN n END) AS latest
  FROM v GROUP BY {CELL})
SELECT c.geo, c.ref_date, count(*) AS revised_cells, CAST(sum(c.latest - f.first) AS BIGINT) AS net_change
FROM cells c LEFT JOIN first_counted f USING ({CELL})
WHERE c.distinct_counted >= 2
GROUP BY c.geo, c.ref_date"""

CHANGED_SINCE_SQL = f"""
WITH before AS (
  SELECT {CELL}, value FROM (
    SELECT *, row_number() OVER (PARTITION BY {CELL} ORDER BY {VERSION_ORDER}) AS k
    FROM screened_monthly WHERE released_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') t WHERE k = 1),
after AS (
  SELECT {CELL}, value FROM (
    SELECT *, row_number() OVER (PARTITION BY {CELL} ORDER BY {VERSION_ORDER}) AS k
    FROM screened_monthly) t WHERE k = 1),
touched AS (
  SELECT DISTINCT {CELL} FROM screened_monthly WHERE released_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT t.ref_date, t.geo, t.screening_point, t.screened_traffic, b.value AS previous_value, a.value AS new_value,
       CASE WHEN b.ref_date IS NULL THEN 'new'
            WHEN b.value IS DISTINCT FROM a.value THEN 'revised' ELSE 'unchanged' END AS change_kind
FROM touched t JOIN after a USING ({CELL}) LEFT JOIN before b USING ({CELL})"""

QUARANTINE_SQL = f"""
SELECT ref_date, geo, screening_point, screened_traffic, value, released_at, reason FROM (
  SELECT *, CASE
    WHEN {MONTH_KEY_FIXED} IS NULL THEN 'bad_period'
    WHEN NOT EXISTS (SELECT 1 FROM airports a WHERE a.geo_name_monthly = s.geo) THEN 'unmapped_geo'
    WHEN screened_traffic IS NULL OR screened_traffic NOT IN ('Total screened traffic', 'Total passengers',
      'Domestic sector passengers', 'Transborder sector passengers', 'Other International sector passengers',
      'Non-passengers') THEN 'unknown_label'
    WHEN NOT {IS_BLANK} AND NOT {IS_NUMBER} THEN 'bad_value' END AS reason
  FROM screened_monthly s) t
WHERE reason IS NOT NULL"""

UPSERT_FACT_SQL = monthly_fact_over(f"({LATEST_SNAPSHOT_SQL})")

TOP_POINTS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
g AS (SELECT geo, screening_point, CAST(sum({INTEGER_VALUE}) AS BIGINT) AS total_pax FROM latest
      WHERE screened_traffic = 'Total passengers' AND {MONTH_KEY_FIXED} // 100 = 2025
      GROUP BY geo, screening_point HAVING sum({INTEGER_VALUE}) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_pax DESC, geo, screening_point) AS INTEGER) AS rank,
       geo, screening_point, total_pax
FROM g ORDER BY total_pax DESC, geo, screening_point LIMIT 20"""
