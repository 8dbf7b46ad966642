"""The star schema: two dimensions and three facts built from the raw extracts.

Every fact is built aggregate-first: the long extract is filtered on its period, reduced to one
row per (area name, period) by a single conditional-sum aggregation, and only then joined to
the airport dimension on the source's own name alias. The join therefore sees a few thousand
rows however large the extract is, and a hub airport holding a large share of the rows is
pre-combined on the map side before the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.periods import is_mon_yy, month_key, month_key_of_valid, year_key
from skyledger.functions.values import decimal_value, integer_part
from skyledger.operators.calendar import calendar_attributes, month_spine
from skyledger.operators.keys import assign_surrogate_ids
from skyledger.operators.reshape import attach_dimension, bounded_broadcast, pivot_metrics
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.sources.tables import publish_tables, read_committed, shared_dir, work_path
from skyledger.specs import (
    AIRLINE_DOUBLE_MEASURES,
    AIRLINE_MEASURES,
    ANNUAL_FIRST_YEAR,
    ANNUAL_LAST_YEAR,
    ANNUAL_MEASURES,
    CALENDAR_START_KEY,
    DIM_AIRPORT,
    DIM_DATE,
    FACT_AIRLINE_MONTHLY,
    FACT_AIRPORT_ANNUAL,
    FACT_AIRPORT_MONTHLY,
    MONTHLY_MEASURES,
    NATIONAL_GEO,
    TableSpec,
)


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the spec's columns, in order and with the spec's types."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in spec.schema.fields])


def dim_airport(airports: DataFrame) -> DataFrame:
    """One row per lookup row, names copied unchanged, both source aliases kept."""
    return airports.select(
        "airport_id",
        F.col("airport_code").alias("iata_code"),
        "city",
        "province",
        F.col("airport_name").alias("airport_name_full"),
        "geo_name_annual",
        "geo_name_monthly",
    )


def dim_date(monthly: DataFrame) -> DataFrame:
    """Calendar from January 2019 to the latest well-formed month of the screening extract."""
    spine = month_spine(monthly, month_key("ref_date", "fixed"), CALENDAR_START_KEY)
    return calendar_attributes(spine)


def _integral(mapping: dict[str, str]) -> dict:
    return {c: F.col("__int") for c in mapping.values()}


def annual_fact(annual: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport-year fact (without ``fact_id``): five passenger measures, 2019 to 2024."""
    # The string range is a superset that reaches the Parquet scan; the exact year test follows.
    scoped = annual.where((F.col("ref_date") >= str(ANNUAL_FIRST_YEAR)) & (F.col("ref_date") <= str(ANNUAL_LAST_YEAR)))
    year = year_key("ref_date")
    counted = (scoped.select("geo", year.alias("year"), "air_passenger_traffic",
                             integer_part("value").alias("__int"))
               .where(F.col("year").between(ANNUAL_FIRST_YEAR, ANNUAL_LAST_YEAR)))
    per_name = pivot_metrics(counted, ["geo", "year"], "air_passenger_traffic", ANNUAL_MEASURES,
                             _integral(ANNUAL_MEASURES))
    joined = attach_dimension(per_name, bounded_broadcast(airports), "geo", "geo_name_annual", ["airport_id"])
    return conform_to_spec(joined, FACT_AIRPORT_ANNUAL).drop("fact_id")


def monthly_counted(monthly: DataFrame) -> DataFrame:
    """Screening rows with a month key, reduced to the columns the monthly fact reads."""
    return (monthly.where(is_mon_yy("ref_date"))
            .select("geo", month_key_of_valid("ref_date", "fixed").alias("date_key"), "screened_traffic",
                    integer_part("value").alias("__int")))


def monthly_per_name(counted: DataFrame) -> DataFrame:
    """Six screening measures per (area name, month), summed over screening points; every name."""
    return pivot_metrics(counted, ["geo", "date_key"], "screened_traffic", MONTHLY_MEASURES,
                         _integral(MONTHLY_MEASURES))


def monthly_fact_from_per_name(per_name: DataFrame, airports: DataFrame) -> DataFrame:
    joined = attach_dimension(per_name, bounded_broadcast(airports), "geo", "geo_name_monthly", ["airport_id"])
    return conform_to_spec(joined, FACT_AIRPORT_MONTHLY).drop("fact_id")


def monthly_fact_from_counted(counted: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport-month fact from keyed screening rows: six measures summed over screening points."""
    return monthly_fact_from_per_name(monthly_per_name(counted), airports)


def monthly_fact(monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport-month fact (without ``fact_id``) over every keyed month, no date filter."""
    return monthly_fact_from_counted(monthly_counted(monthly), airports)


def airline_history(airline: DataFrame) -> DataFrame:
    """National airline series by month over its full history, under the pivot-at-50 century rule."""
    counted = (airline.where(F.col("geo") == F.lit(NATIONAL_GEO))
               .select(month_key("ref_date", "pivot").alias("date_key"),
                       "operational_and_financial_statistics",
                       integer_part("value").alias("__int"), decimal_value("value").alias("__dbl"))
               .where(F.col("date_key").isNotNull()))
    values = {c: F.col("__dbl") if c in AIRLINE_DOUBLE_MEASURES else F.col("__int")
              for c in AIRLINE_MEASURES.values()}
    wide = pivot_metrics(counted, ["date_key"], "operational_and_financial_statistics",
                         AIRLINE_MEASURES, values)
    return conform_to_spec(wide, FACT_AIRLINE_MONTHLY).drop("fact_id")


def airline_fact(airline: DataFrame) -> DataFrame:
    """Airline fact (without ``fact_id``): months from January 2019, no upper bound."""
    return airline_history(airline).where(F.col("date_key") >= CALENDAR_START_KEY)


class Star:
    """The five star-schema tables, facts without surrogate ids.

    Built from extracts, each table is planned on first use, so a job opens only the sources it
    needs. Jobs read a fact several times (counts, checks, baselines), each time needing other
    columns, so the small aggregated results are checkpointed once into the shared checkpoint
    folder: the per-name monthly aggregate (which also gives the calendar's last month, since
    every keyed row of any name or label is in it) and the annual and airline facts. The
    extracts are then scanned once per job however many times a fact is used. Tables can also be
    given directly, for instance as written tables.
    """

    _TABLES = ("dim_airport", "dim_date", "annual", "monthly", "airline")

    def __init__(self, ex: Extracts | None = None, materialize: bool = True, **tables: DataFrame):
        unknown = set(tables) - set(self._TABLES)
        if unknown:
            raise TypeError(f"unknown star tables: {sorted(unknown)}")
        self._ex = ex
        self._materialize = materialize
        self._frames: dict[str, DataFrame] = dict(tables)

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self._materialize:
            return df
        shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
        return df.checkpoint(eager=True)

    def _monthly_per_name(self) -> DataFrame:
        if "__per_name" not in self._frames:
            self._frames["__per_name"] = self._keep(monthly_per_name(monthly_counted(self._ex.monthly)))
        return self._frames["__per_name"]

    def _build(self, name: str) -> DataFrame:
        ex = self._ex
        if ex is None:
            raise ValueError(f"no table or extracts for {name}")
        if name == "dim_airport":
            return dim_airport(ex.airports)
        if name == "dim_date":
            return calendar_attributes(month_spine(self._monthly_per_name(), "date_key", CALENDAR_START_KEY))
        if name == "annual":
            return self._keep(annual_fact(ex.annual, ex.airports))
        if name == "monthly":
            return monthly_fact_from_per_name(self._monthly_per_name(), ex.airports)
        return self._keep(airline_fact(ex.airline))

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._build(name)
        return self._frames[name]

    @property
    def dim_airport(self) -> DataFrame:
        return self._get("dim_airport")

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date")

    @property
    def annual(self) -> DataFrame:
        return self._get("annual")

    @property
    def monthly(self) -> DataFrame:
        return self._get("monthly")

    @property
    def airline(self) -> DataFrame:
        return self._get("airline")

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_airport": self.dim_airport, "dim_date": self.dim_date,
                "fact_airport_annual": self.annual, "fact_airport_monthly": self.monthly,
                "fact_airline_monthly": self.airline}


def build_star(ex: Extracts, materialize: bool = True) -> Star:
    return Star(ex, materialize)


def with_fact_id(fact: DataFrame, spec: TableSpec) -> DataFrame:
    return conform_to_spec(assign_surrogate_ids(fact, spec.grain), spec)


def store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write one table atomically under the shared folder and read it back."""
    root = work_path(spark, "tables", name)
    version = publish_tables(spark, root, {name: df})
    return read_committed(spark, root, name, version)


# Queries over a folder of source tables ------------------------------------------------------

def build_dim_airport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airport dimension from the curated lookup, written as ``dim_airport``."""
    ex = read_extracts(spark, sf_dir)
    return store(spark, "dim_airport", conform_to_spec(dim_airport(ex.airports), DIM_AIRPORT))


def build_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly calendar, written as ``dim_date``."""
    ex = read_extracts(spark, sf_dir)
    return store(spark, "dim_date", conform_to_spec(dim_date(ex.monthly), DIM_DATE))


def build_fact_airport_annual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annual airport fact with surrogate ids, written as ``fact_airport_annual``."""
    ex = read_extracts(spark, sf_dir)
    fact = with_fact_id(annual_fact(ex.annual, ex.airports), FACT_AIRPORT_ANNUAL)
    return store(spark, "fact_airport_annual", fact)


def build_fact_airport_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly airport fact with surrogate ids, written as ``fact_airport_monthly``.

    Screening rows whose period has no month key are set aside in ``unkeyed_screening_rows``
    for review instead of vanishing from the load.
    """
    ex = read_extracts(spark, sf_dir)
    unkeyed = ex.monthly.where(month_key("ref_date", "fixed").isNull())
    store(spark, "unkeyed_screening_rows", unkeyed)
    fact = with_fact_id(monthly_fact(ex.monthly, ex.airports), FACT_AIRPORT_MONTHLY)
    return store(spark, "fact_airport_monthly", fact)


def build_fact_airline_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National airline fact from January 2019 with surrogate ids, written as ``fact_airline_monthly``."""
    ex = read_extracts(spark, sf_dir)
    fact = with_fact_id(airline_fact(ex.airline), FACT_AIRLINE_MONTHLY)
    return store(spark, "fact_airline_monthly", fact)


def airline_monthly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The national airline series from its first month (1981), not cut at 2019."""
    return airline_history(read_extracts(spark, sf_dir).airline)


def _grain_text(spec: TableSpec):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in spec.grain])


def fact_ids(star: Star) -> DataFrame:
    """(table_name, grain_key, fact_id) for every row of the three facts; ids are 1..n per table."""
    parts = []
    for spec, fact in ((FACT_AIRPORT_ANNUAL, star.annual), (FACT_AIRPORT_MONTHLY, star.monthly),
                       (FACT_AIRLINE_MONTHLY, star.airline)):
        numbered = assign_surrogate_ids(fact.select(*spec.grain), spec.grain)
        parts.append(numbered.select(F.lit(spec.name).alias("table_name"),
                                     _grain_text(spec).alias("grain_key"), "fact_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_fact_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surrogate ids 1..n for each fact table, numbered in parallel hash buckets."""
    return fact_ids(build_star(read_extracts(spark, sf_dir)))
