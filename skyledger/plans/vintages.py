"""System-wide recovery as it stood at past dates, to see how later releases changed the picture.

Nothing is computed once per date. Each release of a cell is reduced to what it changes: the figure it
adds and the one it takes back. These changes are added up by month and date, and running sums along
the dates then give the picture at each of them. So the extract is read once however many dates there are.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import is_mon_yy, month_key_of_valid
from skyledger.functions.values import integer_part
from skyledger.operators.measures import pct
from skyledger.operators.releases import SCREENING_CELL, numbered_texts, version_order
from skyledger.plans.releases import TOTAL_PASSENGERS
from skyledger.sources.staging import read_extracts
from skyledger.specs import BASELINE_YEAR

#: The first day of each quarter from April 2020 to July 2026.
QUARTER_STARTS = [date(y, m, 1) for y in range(2020, 2027) for m in (1, 4, 7, 10) if (2020, 4) <= (y, m) <= (2026, 7)]


def recovery_vintages(monthly: DataFrame, airports: DataFrame, dates: list[date]) -> DataFrame:
    """One row for each date and month from 2020 on for which an airport had a row by then.

    Only rows released before the date, at 00:00 UTC, count, and each cell counts once, at its latest
    value then. Columns: as_of, date_key, airports (with a passenger figure), total_pax, baseline_pax
    (the same month of 2019, as known at the date), recovery_pct. Sums without a figure are null.
    Repeated rows change nothing. ``dates`` must rise; rows without a release time never count.
    """
    starts = [datetime.combine(d, time(), timezone.utc) for d in dates]
    # The number of the first date that sees a row.
    seen_from = sum((F.when(F.col("released_at") >= F.lit(s), 1).otherwise(0) for s in starts), F.lit(0)).alias("seen_from")
    known = (monthly.where(is_mon_yy("ref_date") & (F.col("released_at") < F.lit(starts[-1])))
             .select(*SCREENING_CELL, "released_at", "value", "status", (F.col("screened_traffic") == TOTAL_PASSENGERS).alias("counts")))
    cells, with_texts = numbered_texts(known, SCREENING_CELL)
    rows = cells.groupBy(*SCREENING_CELL, "counts", seen_from).agg(F.max(version_order()).alias("version"))

    valued = rows.select(*SCREENING_CELL, "seen_from", F.when(F.col("counts"), integer_part("version.value")).alias("pax"))
    earlier = F.lag("pax").over(Window.partitionBy(*SCREENING_CELL).orderBy("seen_from"))
    changes = with_texts(valued.withColumn("earlier", earlier), ["geo", "ref_date"]).groupBy("geo", month_key_of_valid("ref_date").alias("date_key"), "seen_from").agg(
        F.sum(F.coalesce("pax", F.lit(0)) - F.coalesce("earlier", F.lit(0))).alias("pax"),
        F.sum(F.col("pax").isNotNull().cast("int") - F.col("earlier").isNotNull().cast("int")).alias("figures"))

    # An airport's month: how its sum and its having any figure change from date to date.
    along = Window.partitionBy("geo", "date_key").orderBy("seen_from")
    state = changes.select("geo", "date_key", "seen_from", "pax", (F.sum("figures").over(along) > 0).cast("int").alias("has"))
    state = state.withColumn("step", F.col("has") - F.coalesce(F.lag("has").over(along), F.lit(0)))
    names = airports.groupBy(F.col("geo_name_monthly").alias("geo")).agg(F.count(F.lit(1)).alias("n"))
    per_month = (state.join(names, "geo").groupBy("date_key", "seen_from")
                 .agg(F.sum(F.col("pax") * F.col("n")).alias("pax"), F.sum(F.col("step") * F.col("n")).alias("airports")))

    # From here on there are at most as many rows as dates times months.
    as_of = F.explode(F.sequence("seen_from", F.lit(len(dates) - 1))).alias("k")
    totals = (per_month.select("date_key", "pax", "airports", as_of).groupBy("k", "date_key")
              .agg(F.sum("airports").alias("airports"), F.sum("pax").alias("pax"))
              .withColumn("total_pax", F.when(F.col("airports") > 0, F.col("pax"))))
    baseline = (totals.where(F.floor(F.col("date_key") / 100) == BASELINE_YEAR)
                .select("k", (F.col("date_key") % 100).alias("month"), F.col("total_pax").alias("baseline_pax")))
    recent = totals.where(F.col("date_key") > BASELINE_YEAR * 100 + 99).withColumn("month", F.col("date_key") % 100)
    day = F.element_at(F.array(*(F.lit(d) for d in dates)), F.col("k") + 1)
    return (recent.join(baseline, ["k", "month"], "left")
            .select(day.alias("as_of"), "date_key", "airports", "total_pax", "baseline_pax", pct("total_pax", "baseline_pax").alias("recovery_pct")))


def recovery_as_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly system-wide recovery as it was known at the start of each quarter since April 2020."""
    ex = read_extracts(spark, sf_dir)
    return recovery_vintages(ex.monthly, ex.airports, QUARTER_STARTS)
