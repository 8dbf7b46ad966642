"""Sources and sinks: declared-schema extract readers and committed table sets."""

from skyledger.sources.staging import Extracts, SchemaMismatch, read_declared, read_extracts
from skyledger.sources.tables import (
    committed_version,
    publish_tables,
    read_committed,
    shared_dir,
    work_path,
)

__all__ = ["Extracts", "SchemaMismatch", "committed_version", "publish_tables", "read_committed",
           "read_declared", "read_extracts", "shared_dir", "work_path"]
