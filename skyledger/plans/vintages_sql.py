"""Reference SQL (DuckDB dialect) for recovery as published: the whole fact again for each date."""

from skyledger.plans.releases_sql import LATEST_SNAPSHOT_SQL
from skyledger.plans.star_sql import monthly_fact_over


def _known_at(day: str) -> str:
    released = f"(SELECT * FROM screened_monthly WHERE released_at < TIMESTAMPTZ '{day} 00:00:00+00') s"
    fact = monthly_fact_over("(" + LATEST_SNAPSHOT_SQL.replace("FROM screened_monthly", f"FROM {released}") + ")")
    return f"""
SELECT DATE '{day}' AS as_of, date_key, count(total_pax) AS airports, CAST(sum(total_pax) AS BIGINT) AS total_pax
FROM ({fact}) f GROUP BY date_key"""


RECOVERY_AS_PUBLISHED_SQL = "WITH known AS (" + "\nUNION ALL ".join(
    _known_at(f"{year}-{month:02d}-01") for year in range(2020, 2027) for month in (1, 4, 7, 10)
    if (2020, 4) <= (year, month) <= (2026, 7)) + """)
SELECT k.as_of, k.date_key, k.airports, k.total_pax, b.total_pax AS baseline_pax,
       CASE WHEN b.total_pax <> 0 THEN k.total_pax * 100.0 / b.total_pax END AS recovery_pct
FROM known k LEFT JOIN known b ON b.as_of = k.as_of AND b.date_key = 201900 + k.date_key % 100
WHERE k.date_key >= 202001"""
