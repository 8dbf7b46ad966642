"""Load the statistics files as the agency publishes them.

The agency's CSV files have headers of their own and no release time. They are staged as text under
the declared column names and then feed the same three facts as the curated extracts do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.checks import union_all
from skyledger.plans.refresh import require_valid
from skyledger.plans.star import build_star, with_fact_id
from skyledger.sources.staging import Extracts, read_published
from skyledger.sources.tables import publish_tables, read_committed
from skyledger.specs import EXTRACTS, FACTS, STAR_TABLES


def load_published_files(spark: SparkSession, files: dict[str, str], airports: DataFrame, root: str) -> dict[str, DataFrame]:
    """Stage the published CSV files and build the three facts from them; returns the facts as written.

    ``files`` gives the path of each extract by its table name: annual_traffic, screened_monthly and
    airline_monthly. Staging tables go to ``root``/staging, one for each file, and the facts to
    ``root``/facts. Each set becomes visible as a whole. A file without a declared column stops the load
    before anything is written, and repeated keys or missing required values before a fact is.
    """
    published = {name: read_published(spark, files[name], schema) for name, (schema, _) in EXTRACTS.items()}
    version = publish_tables(spark, f"{root}/staging", published)
    staged = {name: read_committed(spark, f"{root}/staging", name, version) for name in published}
    star = build_star(Extracts(staged["annual_traffic"], staged["screened_monthly"], staged["airline_monthly"], airports))
    require_valid(star.tables())
    facts = {spec.name: with_fact_id(star.tables()[spec.name], spec) for spec in FACTS}
    version = publish_tables(spark, f"{root}/facts", facts)
    return {name: read_committed(spark, f"{root}/facts", name, version) for name in facts}


def measure_totals(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows, values and their sum for each measure of the given facts; one pass over each fact."""
    parts = []
    for name, fact in facts.items():
        measures = STAR_TABLES[name].measures
        wide = fact.agg(F.count(F.lit(1)).alias("row_count"), F.array(*(
            F.struct(F.lit(c).alias("measure"), F.count(c).alias("value_count"), F.sum(c).cast("double").alias("value_sum")) for c in measures)).alias("found"))
        parts.append(wide.select(F.lit(name).alias("fact_table"), "row_count", F.inline("found"))
                     .select("fact_table", "measure", "row_count", "value_count", "value_sum"))
    return union_all(parts)
