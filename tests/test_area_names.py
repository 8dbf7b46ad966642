"""Area names of the two extracts are paired without the lookup, which then judges the result."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from skyledger.operators.matching import match_names, one_to_one
from skyledger.plans.area_names import match_airport_names


def of(spark, names: dict):
    return spark.createDataFrame(list(names.items()), "name string, rows long")


def test_spellings_regions_and_shorter_names(spark):
    # Made-up places; the annual source also lists a region and a place of its own.
    annual = {"Élan/Moor International, Westland": 5, "ÉLAN/MOOR INTERNATIONAL, WESTLAND": 5, "Élan / Moor International, Westland": 1, "Tarn Regional, Westland": 9, "Westland": 50,
              "Bray Field, Eastland": 3, "Cove Field, Eastland": 3, "Dune Field, Eastland": 2}
    monthly = ["Élan International, Westland", unicodedata.normalize("NFD", "élan  international, westland"), "Tarn Regional, Westland ", "Bray (Bray Field), Eastland", "Isle Field, Eastland", "Westland", "", None]
    found = {r.name: r.match for r in match_names(of(spark, dict.fromkeys(monthly, 1)), of(spark, annual)).collect()}
    best = "ÉLAN/MOOR INTERNATIONAL, WESTLAND"  # as many rows as another spelling, and less in binary order
    assert found == dict(zip(monthly, [best, best, "Tarn Regional, Westland", "Bray Field, Eastland", None, "Westland", None, None], strict=True))
    assert match_names(of(spark, {"A": 1}), spark.createDataFrame([], "name string, rows long")).first().match is None


def test_each_name_gets_one_partner_and_good_pairs_come_first(spark):
    pairs = [("a", "x", 0.9), ("a", "y", 0.8), ("b", "x", 0.85), ("b", "z", 0.7), ("c", "x", 0.9), ("d", "z", 0.7)]
    found = one_to_one(spark.createDataFrame(pairs, "left string, right string, score double"))
    assert {tuple(r) for r in found.collect()} == {("a", "x"), ("b", "z")}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_pairs_agree_with_the_curated_lookup(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    found = {r.geo_name_monthly: r.geo_name_annual for r in match_airport_names(spark, source).collect()}
    annual = {r.geo for r in spark.read.parquet(f"{source}/annual_traffic.parquet").select("geo").distinct().collect()}
    airports = spark.read.parquet(f"{source}/airports.parquet").select("geo_name_monthly", "geo_name_annual").collect()
    uses = Counter(name for r in airports for name in {*r})
    known = [r for r in airports if r.geo_name_monthly in found and r.geo_name_annual in annual and max(uses[x] for x in r) == 1]
    right = sum(found[r.geo_name_monthly] == r.geo_name_annual for r in known)
    wrong = sum(found[r.geo_name_monthly] not in (None, r.geo_name_annual) for r in known)
    assert right >= 0.9 * len(known) and wrong <= 0.05 * len(known)
    assert all(found[name] for name in annual & found.keys())
