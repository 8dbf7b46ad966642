"""Where jobs write: the shared folder, atomic table sets and their readers.

Tables go under the folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage. A set of tables is written into a fresh version folder and becomes visible only when a
commit marker for that version is written last, so readers never see half a refresh, and a run
stopped part way leaves nothing that a reader would pick up.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    Only a local-mode session without the setting gets a fresh private folder; a cluster
    session must name shared storage.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(str(path))
        return str(path).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="skyledger-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "skyledger", *parts])


def new_run_id() -> str:
    """Sortable, unique version identifier: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root}/v={version}"


def commit_version(spark: SparkSession, root: str, version: str, tables: list[str]) -> None:
    """Make a fully written version visible to readers; written last."""
    marker = spark.createDataFrame([(version, tables)], "version string, tables array<string>")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{root}/{_COMMITS}/commit={version}")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   version: str | None = None) -> str:
    """Write every table into ``root/v=<version>/<name>``, then commit the version.

    Returns the version. Tables are written in the given order (dimensions before facts).
    """
    version = version or new_run_id()
    base = version_path(root, version)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    commit_version(spark, root, version, list(tables))
    return version


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{_COMMITS}")
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


def committed_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version under ``root``, or None."""
    commits = _commits(spark, root)
    return commits.agg(F.max("version")).first()[0] if commits else None


def committed_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The latest committed version of each table, for stores whose versions hold some tables only."""
    commits = _commits(spark, root)
    if not commits:
        return {}
    parts = commits.select("version", F.explode("tables").alias("part"))
    return {r["part"]: r["version"] for r in parts.groupBy("part").agg(F.max("version").alias("version")).collect()}


def read_committed(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """A table of the given version, or else of the latest one that holds it."""
    version = version or committed_parts(spark, root).get(name)
    if version is None:
        raise FileNotFoundError(f"no committed table {name} under {root}")
    return spark.read.parquet(f"{version_path(root, version)}/{name}")


def source_store(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder for what a job keeps between runs about the files of its ``sources``.

    New files are more of the same source, so the job goes on with what it has. A file that was seen
    before and is now changed or gone makes all of it obsolete: the job then gets an empty folder.
    """
    key = hashlib.sha256("\n".join(s.rstrip("/") for s in sources).encode()).hexdigest()[:16]
    root = work_path(spark, job, key)
    files = spark.read.format("binaryFile").load(list(sources)).select("path", "length", "modificationTime")  # contents stay unread
    store = new_run_id()
    if committed_version(spark, root):
        seen = read_committed(spark, root, "files")
        last = seen.select("store").first()
        if last and seen.drop("store").subtract(files).isEmpty():
            store = last.store
    # Noted before the job reads a file, so a change is seen even after a run that stopped part way.
    publish_tables(spark, root, {"files": files.withColumn("store", F.lit(store))})
    return f"{root}/{store}"
