"""Table specifications: staging schemas, star-schema targets, metric labels and constants.

Staging extracts are declared, never inferred: every extract column is text except the
release timestamp. Target tables carry their grain, the columns that must be filled and the
dimension references that the validation jobs check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Comparison years used by every recovery measure.
BASELINE_YEAR = 2019
SHOCK_YEAR = 2020
# The annual fact covers these years, both ends included.
ANNUAL_FIRST_YEAR = 2019
ANNUAL_LAST_YEAR = 2024
# The calendar and the airline fact start with this month.
CALENDAR_START_KEY = 201901
# Two-digit years at or above this value belong to the 1900s under the pivot rule.
CENTURY_PIVOT = 50
# The nation-wide airline rows carry exactly this area name.
NATIONAL_GEO = "Canada"

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Status flags of the statistics agency: suppressed for confidentiality, and not available.
STATUS_SUPPRESSED = "x"
STATUS_NOT_AVAILABLE = ".."


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_EXTRACT_FLAGS = ("uom", "scalar_factor", "vector", "coordinate", "value", "status",
                  "symbol", "terminated", "decimals")

ANNUAL_SCHEMA = StructType(
    _text("ref_date", "geo", "dguid", "air_passenger_traffic")
    + _text(*_EXTRACT_FLAGS)
    + [StructField("released_at", TimestampType(), True)]
)
SCREENED_SCHEMA = StructType(
    _text("ref_date", "geo", "dguid", "screening_point", "screened_traffic")
    + _text(*_EXTRACT_FLAGS)
    + [StructField("released_at", TimestampType(), True)]
)
AIRLINE_SCHEMA = StructType(
    _text("ref_date", "geo", "dguid", "operational_and_financial_statistics")
    + _text(*_EXTRACT_FLAGS)
    + [StructField("released_at", TimestampType(), True)]
)
AIRPORTS_SCHEMA = StructType(
    [StructField("airport_id", LongType(), True)]
    + _text("airport_code", "city", "province", "airport_name",
            "geo_name_annual", "geo_name_monthly")
)

# Source tables by name, with their declared schema and metric-label column.
EXTRACTS = {
    "annual_traffic": (ANNUAL_SCHEMA, "air_passenger_traffic"),
    "screened_monthly": (SCREENED_SCHEMA, "screened_traffic"),
    "airline_monthly": (AIRLINE_SCHEMA, "operational_and_financial_statistics"),
}
SOURCE_SCHEMAS = {name: schema for name, (schema, _) in EXTRACTS.items()}
SOURCE_SCHEMAS["airports"] = AIRPORTS_SCHEMA

# Metric labels, exactly as published, and the fact column each one loads.
ANNUAL_MEASURES = {
    "Domestic sector": "domestic_pax",
    "Transborder sector": "transborder_pax",
    "Other International sector": "intl_pax",
    "Total, passenger sector": "total_pax",
    "Passenger flights": "passenger_flights",
}
MONTHLY_MEASURES = {
    "Total screened traffic": "total_screened",
    "Total passengers": "total_pax",
    "Domestic sector passengers": "domestic_pax",
    "Transborder sector passengers": "transborder_pax",
    "Other International sector passengers": "intl_pax",
    "Non-passengers": "non_pax",
}
AIRLINE_MEASURES = {
    "Passengers": "passengers",
    "Load factor": "load_factor",
    "Available seat-kilometres": "available_seat_km",
    "Passenger-kilometres": "passenger_km",
    "Hours flown": "hours_flown",
    "Turbo fuel consumed": "fuel_consumed",
    "Total operating revenues": "total_revenue",
    "Total operating expenses": "total_expenses",
}
# The airline load factor is a percentage with decimals; every other measure is integral.
AIRLINE_DOUBLE_MEASURES = ("load_factor",)
# Airline measures that add up across months.
AIRLINE_ADDITIVE = ["passengers", "available_seat_km", "passenger_km", "hours_flown",
                    "fuel_consumed", "total_revenue", "total_expenses"]
# Route sectors of the annual fact, by the name used in reports.
SECTORS = {"domestic": "domestic_pax", "transborder": "transborder_pax", "intl": "intl_pax"}


@dataclass(frozen=True)
class TableSpec:
    """A star-schema target: ordered typed columns, grain, required columns and references."""

    name: str
    schema: StructType
    grain: tuple[str, ...]
    required: tuple[str, ...]
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, dim table, dim column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def measures(self) -> list[str]:
        skip = {"fact_id", "year", *self.grain}
        return [c for c in self.columns if c not in skip]


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


DIM_AIRPORT = TableSpec(
    "dim_airport",
    _schema(("airport_id", LongType()), ("iata_code", StringType()), ("city", StringType()),
            ("province", StringType()), ("airport_name_full", StringType()),
            ("geo_name_annual", StringType()), ("geo_name_monthly", StringType())),
    grain=("airport_id",),
    required=("airport_id", "iata_code", "city", "province", "airport_name_full",
              "geo_name_annual", "geo_name_monthly"),
)
DIM_DATE = TableSpec(
    "dim_date",
    _schema(("date_key", IntegerType()), ("year", IntegerType()), ("month_num", IntegerType()),
            ("month_name", StringType()), ("quarter", IntegerType()),
            ("is_baseline", IntegerType()), ("is_pandemic", IntegerType())),
    grain=("date_key",),
    required=("date_key", "year", "month_num", "month_name", "quarter", "is_baseline", "is_pandemic"),
)
FACT_AIRPORT_ANNUAL = TableSpec(
    "fact_airport_annual",
    _schema(("fact_id", LongType()), ("airport_id", LongType()), ("year", IntegerType()),
            *[(c, LongType()) for c in ANNUAL_MEASURES.values()]),
    grain=("airport_id", "year"),
    required=("airport_id", "year"),
    references=(("airport_id", "dim_airport", "airport_id"),),
)
FACT_AIRPORT_MONTHLY = TableSpec(
    "fact_airport_monthly",
    _schema(("fact_id", LongType()), ("airport_id", LongType()), ("date_key", IntegerType()),
            *[(c, LongType()) for c in MONTHLY_MEASURES.values()]),
    grain=("airport_id", "date_key"),
    required=("airport_id", "date_key"),
    references=(("airport_id", "dim_airport", "airport_id"), ("date_key", "dim_date", "date_key")),
)
FACT_AIRLINE_MONTHLY = TableSpec(
    "fact_airline_monthly",
    _schema(("fact_id", LongType()), ("date_key", IntegerType()),
            *[(c, DoubleType() if c in AIRLINE_DOUBLE_MEASURES else LongType())
              for c in AIRLINE_MEASURES.values()]),
    grain=("date_key",),
    required=("date_key",),
    references=(("date_key", "dim_date", "date_key"),),
)

DIMENSIONS = (DIM_AIRPORT, DIM_DATE)
FACTS = (FACT_AIRPORT_ANNUAL, FACT_AIRPORT_MONTHLY, FACT_AIRLINE_MONTHLY)
STAR_TABLES = {spec.name: spec for spec in (*DIMENSIONS, *FACTS)}
