"""Reading the fleet tables and writing lake tables."""

from fleetdeck.sources.tables import TABLE_SCHEMAS, FleetTables, read_jdbc_table, read_table, scan_documents
from fleetdeck.sources.lake import scratch_dir, write_table

__all__ = [
    "TABLE_SCHEMAS",
    "FleetTables",
    "read_jdbc_table",
    "read_table",
    "scan_documents",
    "scratch_dir",
    "write_table",
]
