"""Loading sensor readings and road congestion as day-partitioned time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.operators.validation import violations
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables
from fleetdeck.sources.timeseries import series_layout, stored_series

SENSOR_SERIES_SCHEMA = "sensor_id BIGINT, ts TIMESTAMP_NTZ, value DOUBLE, day DATE"
CONGESTION_SERIES_SCHEMA = "segment_id BIGINT, ts TIMESTAMP_NTZ, congestion_fact DOUBLE, day DATE"


def sensor_series(sensor_reading: DataFrame) -> DataFrame:
    """Sensor readings with sensor and time present, as series rows (``_id`` dropped)."""
    timed = sensor_reading.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    return series_layout(timed, "sensor_id", "ts", ["value"])


def sensor_series_rejects(sensor_reading: DataFrame) -> DataFrame:
    """Readings that cannot be placed in a series (no sensor or no time), with the reason."""
    rules = [("sensor_id", F.col("sensor_id").isNotNull()), ("ts", F.col("ts").isNotNull())]
    return sensor_reading.where(F.col("sensor_id").isNull() | F.col("ts").isNull()).withColumn(
        "violations", violations(rules)
    )


def load_sensor_series(sensor_reading: DataFrame, path: str, quarantine_path: str, load: str) -> StoredTable:
    """Add readings to the per-sensor series at ``path`` and the rest to quarantine.
    Loads with other names stay; a rerun of the same load changes nothing."""
    spark = sensor_reading.sparkSession
    rejects = sensor_series_rejects(sensor_reading)
    StoredTable(spark, quarantine_path, rejects.schema).load(rejects, load)
    series = stored_series(spark, path, SENSOR_SERIES_SCHEMA, "sensor_id")
    series.load(sensor_series(sensor_reading), load)
    return series


def congestion_series(road_congestion_ts: DataFrame) -> DataFrame:
    """Congestion measurements as series rows, every row kept (NULLs too)."""
    return series_layout(road_congestion_ts, "segment_id", "ts", ["congestion_fact"])


def load_congestion_series(road_congestion_ts: DataFrame, path: str, load: str) -> StoredTable:
    """Add measurements to the per-segment series at ``path``, as ``load_sensor_series`` does."""
    series = stored_series(road_congestion_ts.sparkSession, path, CONGESTION_SERIES_SCHEMA, "segment_id")
    series.load(congestion_series(road_congestion_ts), load)
    return series


# ---------------------------------------------------------------- saved runs

def sensor_timeseries_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings as a series in a fresh folder and return what was stored."""
    work = scratch_dir(spark, "sensor-series")
    readings = FleetTables(spark, tables_dir).sensor_reading
    return load_sensor_series(readings, f"{work}/series", f"{work}/quarantine", "whole table").read()


def congestion_timeseries_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store congestion measurements as a per-segment series in a fresh folder
    and return what was stored."""
    work = scratch_dir(spark, "congestion-series")
    return load_congestion_series(FleetTables(spark, tables_dir).road_congestion_ts, f"{work}/series", "whole table").read()


# ------------------------------------------------ reference SQL (DuckDB dialect)

SENSOR_TIMESERIES_LOAD_SQL = """
SELECT sensor_id, ts, value, CAST(ts AS DATE) AS day FROM sensor_reading
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
"""

CONGESTION_TIMESERIES_LOAD_SQL = """
SELECT segment_id, ts, congestion_fact, CAST(ts AS DATE) AS day FROM road_congestion_ts
"""
