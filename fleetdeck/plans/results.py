"""Result presentation as the dashboard shows it: date detection in text
columns and flattening of nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdeck.functions.clock import job_as_of
from fleetdeck.operators.reshape import flatten_structs, infer_timestamps
from fleetdeck.plans.sensors import battery_daily_average
from fleetdeck.sources.tables import FleetTables


def infer_timestamp_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily battery trend with its text ``day`` column turned into a
    timestamp, as the dashboard does before charting."""
    trend = battery_daily_average(FleetTables(spark, tables_dir).sensor_reading, as_of=job_as_of(spark))
    return infer_timestamps(trend)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Nested document fields as dotted top-level columns, arrays kept whole."""
    return flatten_structs(documents)


INFER_TIMESTAMP_COLUMNS_SQL = """
SELECT CAST(strftime(ts, '%Y-%m-%d') AS TIMESTAMP) AS day, AVG(value) AS "avgBat" FROM sensor_reading
WHERE sensor_id = 3 AND ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 DAY
GROUP BY 1
"""
