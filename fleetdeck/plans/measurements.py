"""Loading the fleet's measurements batch by batch into stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import as_of_value, job_as_of, ts_literal
from fleetdeck.plans.ingest import store_alerts, store_telemetry
from fleetdeck.plans.series import load_congestion_series, load_sensor_series
from fleetdeck.sources.lake import read_once, scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables


def load_measurements(tables: FleetTables, path: str, load: str, chosen: Column) -> dict[str, StoredTable]:
    """Add the ``chosen`` rows of all four measurement collections to the tables under
    ``path``, as the load of that name; returns the tables by name.

    Each table is complete for readers at any time: they see a load once all its rows
    are written.  Rows that break the rules go to ``path``/quarantine with the reasons.
    """

    def places(name: str) -> tuple[str, str]:
        return f"{path}/{name}", f"{path}/quarantine/{name}"

    def stored(store: Callable, rows: DataFrame, *paths: str):
        # A load may be a small part of a table, which is searched for it once, not for every write.
        with read_once(rows):
            return store(rows, *paths, load)

    return {
        "vehicle_telemetry": stored(store_telemetry, tables.vehicle_telemetry.where(chosen), *places("vehicle_telemetry"))[0],
        "vehicle_alerts": stored(store_alerts, tables.vehicle_alerts.where(chosen), *places("vehicle_alerts"))[0],
        "sensor_reading": stored(load_sensor_series, tables.sensor_reading.where(chosen), *places("sensor_reading")),
        "road_congestion_ts": stored(load_congestion_series, tables.road_congestion_ts.where(chosen), f"{path}/road_congestion_ts"),
    }


def stored_days(tables: dict[str, StoredTable]) -> DataFrame:
    """Stored rows per table and UTC day."""
    return reduce(DataFrame.unionByName, [
        table.read().groupBy(F.lit(name).alias("table_name"), "day").agg(F.count("*").alias("row_count")) for name, table in tables.items()
    ])


def measurement_store_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything up to the day of the report clock, then the rest, into fresh tables."""
    tables, path = FleetTables(spark, tables_dir), scratch_dir(spark, "measurements")
    today = as_of_value(job_as_of(spark)).date()
    earlier = F.coalesce(F.col("ts") < ts_literal(today), F.lit(False))
    load_measurements(tables, path, f"before {today}", earlier)
    return stored_days(load_measurements(tables, path, f"since {today}", ~earlier))


MEASUREMENT_STORE_SQL = """
SELECT 'vehicle_telemetry' AS table_name, CAST(ts AS DATE) AS day, COUNT(*) AS row_count FROM vehicle_telemetry
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 120 AND temp >= -20 AND NOT isnan(temp)
  AND battery BETWEEN 0 AND 100 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 2
UNION ALL
SELECT 'vehicle_alerts', CAST(ts AS DATE), COUNT(*) FROM vehicle_alerts
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND severity IN ('LOW', 'MEDIUM', 'HIGH')
  AND alert_type IN ('OVER_SPEED', 'HIGH_TEMP', 'HARSH_BRAKE', 'BATTERY_LOW')
GROUP BY 2
UNION ALL
SELECT 'sensor_reading', CAST(ts AS DATE), COUNT(*) FROM sensor_reading
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'road_congestion_ts', CAST(ts AS DATE), COUNT(*) FROM road_congestion_ts GROUP BY 2
"""
