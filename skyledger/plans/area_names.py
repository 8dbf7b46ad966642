"""Pair the area names of the annual and the monthly extract, from which an airport lookup can be drawn up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.matching import match_names
from skyledger.sources.staging import read_extracts


def match_airport_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each area name of the monthly extract with the name that the annual extract gives to the same airport."""
    ex = read_extracts(spark, sf_dir)
    annual, monthly = (df.groupBy(F.col("geo").alias("name")).agg(F.count(F.lit(1)).alias("rows")) for df in (ex.annual, ex.monthly))
    return match_names(monthly, annual).select(F.col("name").alias("geo_name_monthly"), F.col("match").alias("geo_name_annual"))
