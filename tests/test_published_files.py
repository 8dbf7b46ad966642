"""Published CSV files: headers in any order, fields kept as they are, incomplete files refused."""

from __future__ import annotations

import os

import pytest

from helpers import as_multiset
from skyledger.plans.published import load_published_files, measure_totals
from skyledger.plans.refresh import StarValidationError
from skyledger.plans.star import airline_fact, annual_fact, monthly_fact
from skyledger.sources.staging import SchemaMismatch, read_extracts, read_published
from skyledger.specs import AIRPORTS_SCHEMA, ANNUAL_SCHEMA, EXTRACTS

# Made-up rows as the agency might publish them.
HEADER = "VALUE,\"Air passenger traffic\",GEO,REF_DATE,DGUID,UOM,SCALAR_FACTOR,VECTOR,COORDINATE,STATUS,SYMBOL,TERMINATED,DECIMALS"
ROWS = ['" 12 ","Total, passenger sector","Élan ""Nord"" Field , Île",2020,,Passengers,units,v1,1.1,,,,0',
        ',"Domestic sector"," Élan, Île",2021,,Passengers,units,v2,1.2,x,,,0']


def written(folder: str, header: str, rows: list[str], encoding: str = "utf-8") -> str:
    path = os.path.join(folder, f"file{len(os.listdir(folder))}.csv")
    with open(path, "w", encoding=encoding) as out:
        out.write("\n".join([header, *rows]) + "\n")
    return path


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_fields_survive_whatever_the_order_of_columns(spark, scratch, encoding):
    found = read_published(spark, written(scratch, HEADER, ROWS, encoding), ANNUAL_SCHEMA)
    assert found.columns == [c for c in ANNUAL_SCHEMA.fieldNames() if c != "released_at"]
    assert [(r.ref_date, r.geo, r.air_passenger_traffic, r.value, r.status) for r in found.collect()] == [
        ("2020", 'Élan "Nord" Field , Île', "Total, passenger sector", " 12 ", None), ("2021", " Élan, Île", "Domestic sector", None, "x")]


def test_undeclared_columns_stay_and_missing_or_repeated_ones_are_refused(spark, scratch):
    more = read_published(spark, written(scratch, HEADER + ",Note", [r + ",kept" for r in ROWS]), ANNUAL_SCHEMA)
    assert [r.note for r in more.collect()] == ["kept", "kept"]
    for header in (HEADER.replace("GEO", "Place"), HEADER.replace("DGUID", "geo")):
        with pytest.raises(SchemaMismatch):
            read_published(spark, written(scratch, header, ROWS), ANNUAL_SCHEMA)


def test_a_broken_row_stops_the_load(spark, scratch):
    with pytest.raises(Exception, match="MALFORMED"):
        read_published(spark, written(scratch, HEADER, [*ROWS, "1,2"]), ANNUAL_SCHEMA).collect()


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    """The smallest extracts as published files, columns in reverse order."""
    ex, folder = read_extracts(spark, f"{data_root}/sf0.001"), str(tmp_path_factory.mktemp("published"))
    for name in EXTRACTS:
        table = ex.by_name()[name].drop("released_at")
        headers = [table[c].alias(c.replace("_", " ").capitalize() if len(c) > 14 else c.upper()) for c in reversed(table.columns)]
        table.select(*headers).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}")
    return ex, {name: f"{folder}/{name}" for name in EXTRACTS}


def test_facts_equal_those_of_the_extracts(spark, scratch, published):
    ex, files = published
    facts = load_published_files(spark, files, ex.airports, scratch)
    want = {"fact_airport_annual": annual_fact(ex.annual, ex.airports), "fact_airport_monthly": monthly_fact(ex.monthly, ex.airports),
            "fact_airline_monthly": airline_fact(ex.airline)}
    for name, fact in want.items():
        assert as_multiset(facts[name].drop("fact_id").collect()) == as_multiset(fact.collect())
    totals = measure_totals(facts).collect()
    assert len(totals) == 19 and {r.row_count for r in totals if r.fact_table == "fact_airport_annual"} == {want["fact_airport_annual"].count()}


def test_repeated_airports_stop_the_load_before_a_fact_is_written(spark, scratch, published):
    ex, files = published
    with pytest.raises(StarValidationError):
        load_published_files(spark, files, ex.airports.union(spark.createDataFrame(ex.airports.limit(3).collect(), AIRPORTS_SCHEMA)), scratch)
    assert os.listdir(scratch) == ["staging"]
