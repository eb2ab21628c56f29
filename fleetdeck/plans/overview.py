"""Data set overview: exact row counts per table, as the operator's panel shows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.sources.tables import FleetTables

# The tables and collections that the panel lists.
PANEL = (
    "route", "route_stop", "users", "vehicle", "trip", "ticket", "road_segment", "vehicle_telemetry", "vehicle_alerts",
    "sensor_reading", "road_congestion_ts", "door_status",
)


def dataset_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and exact row count (0 when empty).

    Each count is a global aggregate that reads no columns from Parquet; the
    per-table results are stacked into one small DataFrame.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def dataset_storage(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """Storage per table in MiB to one place, with the engine version, as the
    overview panel shows beside the counts.  File sizes come from a listing
    (only the ``length`` column of a binary-file scan is read, never the
    file contents)."""
    names = list(names or PANEL)
    sizes = [
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(f"{tables_dir.rstrip('/')}/{name}.parquet")
        .agg(F.sum("length").alias("bytes"))
        .select(F.lit(name).alias("table_name"), F.round(F.col("bytes") / F.lit(1024.0 * 1024.0), 1).alias("storage_mib"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, sizes).withColumn("engine_version", F.version())


def dataset_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return dataset_overview({name: t.table(name) for name in PANEL})


DATASET_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in PANEL
)
