"""Keep a refreshed star schema current by rebuilding only the months that new screening releases touch.

The monthly fact sums every published row of a month, so a month is built anew from all of its rows,
and nothing else is read or written. Rebuilt months lie beside the last full refresh and replace its
months for readers. One commit shows a refresh as a whole; until then, and after a stop, readers see
the state before it. Running again with the same rows finds every figure as it is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.periods import month_key
from skyledger.operators.calendar import calendar_attributes, month_spine
from skyledger.operators.keys import assign_surrogate_ids
from skyledger.plans.audits import quality_report
from skyledger.plans.refresh import refresh, require_valid, star_of
from skyledger.plans.releases import read_months
from skyledger.plans.star import conform_to_spec, monthly_fact
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.sources.tables import (
    commit_version,
    committed_parts,
    new_run_id,
    read_committed,
    shared_dir,
    version_path,
    work_path,
)
from skyledger.specs import CALENDAR_START_KEY, DIM_DATE, FACT_AIRPORT_MONTHLY, MONTH_ABBREVIATIONS, STAR_TABLES

FACT = FACT_AIRPORT_MONTHLY.name
#: Screening rows published from here on are the new releases of ``refresh_star_schema_incremental``.
NEW_RELEASES_FROM = datetime(2026, 6, 1, tzinfo=timezone.utc)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables under ``root``, rebuilt months in place of those of the last full refresh."""
    parts = committed_parts(spark, root)
    tables = {name: read_committed(spark, root, name, parts[name]) for name in STAR_TABLES}
    # A full refresh makes the months that were rebuilt before it obsolete.
    months = {int(part.split("/")[1]): v for part, v in parts.items() if part.startswith(f"{FACT}/") and v > parts[FACT]}
    if months:
        rest = tables[FACT].where(~F.col("date_key").isin(list(months)))
        rebuilt = read_months(spark, root, "months", FACT_AIRPORT_MONTHLY.schema, months)
        tables[FACT] = rest.unionByName(conform_to_spec(rebuilt, FACT_AIRPORT_MONTHLY))
    return tables


def refresh_months(spark: SparkSession, root: str, ex: Extracts, arrived: DataFrame) -> DataFrame:
    """Bring the star schema under ``root`` up to date after screening rows have ``arrived``.

    ``ex`` holds the extracts as they are now, arrived rows included. A month is touched if any arrived
    row is of that month, whatever its area or label. Fact rows keep their fact_id, also in touched
    months; new ones get ids above all others. The calendar grows when a later month arrives. Repeated
    keys or missing required values raise ``StarValidationError`` before anything is written. One refresh
    at a time may run on a star schema.

    Returns a row for each touched month: date_key, arrived_rows, fact_rows_before, fact_rows_after and
    total_pax, the sum of the month's passengers afterwards. Rows without a month touch nothing.
    """
    shared_dir(spark)
    arrivals = (arrived.groupBy(month_key("ref_date", "fixed").alias("date_key")).agg(F.count(F.lit(1)).alias("arrived_rows"))
                .where("date_key is not null").checkpoint())
    # At most one key for each month of the century that two-digit years can name.
    touched = sorted(r.date_key for r in arrivals.collect())
    before = read_star(spark, root)
    held = before[FACT].where(F.col("date_key").isin(touched))
    if touched:
        labels = [f"{MONTH_ABBREVIATIONS[k % 100 - 1]}-{k // 100 % 100:02d}" for k in touched]
        built = monthly_fact(ex.monthly.where(F.col("ref_date").isin(labels)), ex.airports).checkpoint()
        calendar = calendar_attributes(month_spine(before["dim_date"].select("date_key").union(arrivals.select("date_key")), "date_key", CALENDAR_START_KEY))
        tables = before | {FACT: built, DIM_DATE.name: calendar}
        require_valid(tables)

        numbered = built.join(held.select(*FACT_AIRPORT_MONTHLY.grain, "fact_id"), [*FACT_AIRPORT_MONTHLY.grain], "left").checkpoint()
        last = before[FACT].agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
        new = assign_surrogate_ids(numbered.where("fact_id is null").drop("fact_id"), FACT_AIRPORT_MONTHLY.grain)
        rows = numbered.where("fact_id is not null").unionByName(new.withColumn("fact_id", F.col("fact_id") + last))
        version = new_run_id()
        months = version_path(f"{root}/months", version)
        conform_to_spec(rows, FACT_AIRPORT_MONTHLY).hint("rebalance", "date_key").write.partitionBy("date_key").parquet(months)
        written = [f"{FACT}/{k}" for k in touched]
        if calendar.count() > before["dim_date"].count():
            conform_to_spec(calendar, DIM_DATE).write.parquet(f"{version_path(root, version)}/{DIM_DATE.name}")
            written.append(DIM_DATE.name)
        rest = before[FACT].where(~F.col("date_key").isin(touched))
        stored = read_months(spark, root, "months", FACT_AIRPORT_MONTHLY.schema, dict.fromkeys(touched, version))
        after = star_of(tables | {FACT: rest.unionByName(conform_to_spec(stored, FACT_AIRPORT_MONTHLY))})
        quality_report(after, ex.annual).write.parquet(f"{version_path(root, version)}/data_quality_report")
        commit_version(spark, root, version, [*written, "data_quality_report"])

    rows_before = held.groupBy("date_key").agg(F.count(F.lit(1)).alias("fact_rows_before"))
    rows_after = (read_star(spark, root)[FACT].where(F.col("date_key").isin(touched)).groupBy("date_key")
                  .agg(F.count(F.lit(1)).alias("fact_rows_after"), F.sum("total_pax").alias("total_pax")))
    return (arrivals.join(rows_before, "date_key", "left").join(rows_after, "date_key", "left")
            .select("date_key", "arrived_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("fact_rows_before", "fact_rows_after")), "total_pax"))


def refresh_star_schema_incremental(spark: SparkSession, sf_dir: str, since: datetime = NEW_RELEASES_FROM) -> DataFrame:
    """Build the star schema as of ``since``, then bring it up to date with the screening rows published from then on."""
    ex = read_extracts(spark, sf_dir)
    root = work_path(spark, "star_incremental", new_run_id())
    is_new = F.coalesce(F.col("released_at") >= F.lit(since), F.lit(False))
    refresh(spark, Extracts(ex.annual, ex.monthly.where(~is_new), ex.airline, ex.airports), root)
    return refresh_months(spark, root, ex, ex.monthly.where(is_new))
