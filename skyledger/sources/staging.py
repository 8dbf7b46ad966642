"""Read the raw extracts under declared schemas.

Every extract column is text except the release timestamp, and nothing is inferred, trimmed,
parsed or dropped: the staging tables hold exactly the published rows. A file that lacks a
declared column is rejected before any data is read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.specs import SOURCE_SCHEMAS


#: Bytes of compressed files, a million rows or two, that a task reads before it sorts them.
SCAN_BYTES = 16 << 20


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Let a task read few rows at once, so that it can sort them in memory however large the extract is."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns."""


def _file_schema(spark: SparkSession, path: str, fmt: str) -> StructType:
    if fmt == "parquet":
        return spark.read.parquet(path).schema  # footer only
    if fmt == "csv":
        return spark.read.options(header=True, inferSchema=False).csv(path).schema
    raise ValueError(f"unsupported staging format: {fmt!r}")


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema, failing on missing or renamed columns.

    Columns that the schema doesn't declare follow the declared ones, unchanged.
    """
    found = _file_schema(spark, path, fmt)
    declared = {f.name: f for f in schema.fields}
    missing = [name for name in declared if name not in found.fieldNames()]
    if missing:
        raise SchemaMismatch(f"{path}: missing declared columns {missing}; found {found.fieldNames()}")
    others = [f.name for f in found.fields if f.name not in declared]
    # CSV columns are positional: the file's own order is read, then projected.
    file_schema = StructType([declared.get(f.name, f) for f in found.fields])
    if fmt == "csv":
        df = (spark.read.schema(file_schema)
              .options(header=True, escape='"', multiLine=True, enforceSchema=False,
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
              .csv(path))
    else:
        df = spark.read.schema(file_schema).parquet(path)
    return df.select(*declared, *others)


def column_name(header: str) -> str:
    """The column that a published header stands for: 'GEO' and 'Screening point' are geo and screening_point."""
    return "_".join(header.removeprefix("\ufeff").lower().split())


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of them, as the statistics agency publishes it.

    Headers are matched to declared columns by name, whatever their order; every column is text and
    stays as published. Published files carry no release time, so ``released_at`` is left out unless
    the file has it. A missing declared column, or two headers for one column, is refused before any
    row is read. Undeclared columns follow the declared ones under their own column names.

    A field may hold commas, quotes and outer spaces, but no line end, so that large files are read
    in parallel. A row with another number of fields than the header fails the job.
    """
    headers = _file_schema(spark, path, "csv").fieldNames()
    found = [column_name(h) for h in headers]
    declared = [f.name for f in schema.fields if f.name != "released_at" or "released_at" in found]
    missing = [name for name in declared if name not in found]
    if missing or len(set(found)) < len(found):
        raise SchemaMismatch(f"{path}: missing columns {missing}, repeated ones {sorted({c for c in found if found.count(c) > 1})}")
    rows = (spark.read.schema(StructType([StructField(h, StringType()) for h in headers]))
            .options(header=True, escape='"', enforceSchema=False, mode="FAILFAST", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path).toDF(*found))
    return rows.select(*declared, *(c for c in found if c not in declared))


class Extracts:
    """The three long-format extracts and the airport lookup under ``root``.

    Each table is opened (and its columns checked) on first use, so a job touches only the
    sources it reads. Frames can also be given directly, for tables built in memory.
    """

    _NAMES = {"annual": "annual_traffic", "monthly": "screened_monthly",
              "airline": "airline_monthly", "airports": "airports"}

    def __init__(self, annual: DataFrame | None = None, monthly: DataFrame | None = None,
                 airline: DataFrame | None = None, airports: DataFrame | None = None, *,
                 spark: SparkSession | None = None, root: str | None = None, fmt: str = "parquet"):
        self._frames = {"annual": annual, "monthly": monthly, "airline": airline, "airports": airports}
        self._spark, self._root, self._fmt = spark, root, fmt

    def _get(self, attr: str) -> DataFrame:
        if self._frames[attr] is None:
            if self._spark is None or self._root is None:
                raise ValueError(f"no source for {self._NAMES[attr]}")
            name = self._NAMES[attr]
            self._frames[attr] = read_declared(self._spark, source_path(self._root, name, self._fmt),
                                               SOURCE_SCHEMAS[name], self._fmt)
        return self._frames[attr]

    @property
    def annual(self) -> DataFrame:
        return self._get("annual")

    @property
    def monthly(self) -> DataFrame:
        return self._get("monthly")

    @property
    def airline(self) -> DataFrame:
        return self._get("airline")

    @property
    def airports(self) -> DataFrame:
        return self._get("airports")

    def by_name(self) -> dict[str, DataFrame]:
        return {"annual_traffic": self.annual, "screened_monthly": self.monthly,
                "airline_monthly": self.airline, "airports": self.airports}


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def stream_location(path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming ``path``.

    A file stream watches a folder; a source stored as one file is streamed from its folder with
    a file-name filter, and a source stored as a folder of part files is streamed as is.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return folder, name
    return path, None


def read_extracts(spark: SparkSession, root: str, fmt: str = "parquet") -> Extracts:
    """Declared-schema readers for the four source tables found under ``root``."""
    return Extracts(spark=spark, root=root, fmt=fmt)
