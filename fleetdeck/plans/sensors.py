"""Sensor checks and trends over the in-vehicle sensor readings.

Fleet sensors are identified by id alone (2 is a temperature, 3 a battery
level, 7 a distance increment per reading, 9 a CO2 level); readings are never
joined to a registry to find a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import job_as_of
from fleetdeck.functions.time import day_of
from fleetdeck.operators.filters import filter_since, global_sum
from fleetdeck.operators.latest import latest_per_key
from fleetdeck.operators.skew import join_facts
from fleetdeck.sources.tables import FleetTables


def sensor_drift(sensor_reading: DataFrame, sensor_id: int = 2, hours: float = 24, threshold: float = 2,
                 as_of=None) -> DataFrame:
    """One row when the sample standard deviation of the sensor's values since
    ``as_of - hours`` is strictly above ``threshold`` (needs two values)."""
    return (
        filter_since(sensor_reading, "ts", as_of, hours=hours)
        .where((F.col("sensor_id") == F.lit(sensor_id)) & F.col("value").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("stdDev"))
        .where((F.col("_n") >= 2) & (F.col("stdDev") > F.lit(threshold)))
        .select("sensor_id", "stdDev")
    )


def sensor_drift_all(sensor_reading: DataFrame, hours: float = 24, threshold: float = 2, as_of=None) -> DataFrame:
    """Every sensor whose values since ``as_of - hours`` spread more than ``threshold``."""
    return (
        filter_since(sensor_reading, "ts", as_of, hours=hours)
        .where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.stddev_samp("value").alias("stdDev"))
        .where((F.col("readings") >= 2) & (F.col("stdDev") > F.lit(threshold)))
    )


def latest_sensor_readings(sensor_reading: DataFrame) -> DataFrame:
    """Newest reading of every sensor over all history (NULL time lowest, ties
    to the greater ``_id``); its value may be NULL."""
    latest = latest_per_key(sensor_reading, ["sensor_id"], "ts", ["_id"], ["value"])
    return latest.select("sensor_id", F.col("value").alias("lastValue"), F.col("ts").alias("lastTime"))


def latest_co2_reading(sensor_reading: DataFrame, sensor_id: int = 9) -> DataFrame:
    """The single newest reading of one sensor: ``_id``, value and time."""
    newest = (
        sensor_reading.where(F.col("sensor_id") == F.lit(sensor_id))
        .agg(F.max(F.struct("ts", "_id", "value")).alias("_r"))
        .where(F.col("_r").isNotNull())
    )
    return newest.select(F.col("_r._id").alias("_id"), F.col("_r.value").alias("value"), F.col("_r.ts").alias("ts"))


def battery_daily_average(sensor_reading: DataFrame, sensor_id: int = 3, days: float = 30, as_of=None) -> DataFrame:
    """Mean of one sensor's values per UTC day since ``as_of - days``; ``day``
    is text ``yyyy-MM-dd``; days without readings are absent."""
    return (
        filter_since(sensor_reading, "ts", as_of, days=days)
        .where(F.col("sensor_id") == F.lit(sensor_id))
        .groupBy(F.date_format("ts", "yyyy-MM-dd").alias("day"))
        .agg(F.avg("value").alias("avgBat"))
        .orderBy("day")
    )


def total_mileage(sensor_reading: DataFrame, sensor_id: int = 7, hours: float = 24, as_of=None) -> DataFrame:
    """Plain sum of one distance-increment sensor since ``as_of - hours``:
    one row (0 if every value is NULL) when it has readings, else none."""
    readings = filter_since(sensor_reading, "ts", as_of, hours=hours).where(F.col("sensor_id") == F.lit(sensor_id))
    return global_sum(readings, "value", "totalKm", rows_required=True)


def sensor_daily_stats(sensor_reading: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings, non-NULL values, mean, extremes, sum."""
    return (
        sensor_reading.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("sensor_id", day_of("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("value").alias("values"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
        )
    )


def sensor_spike_readings(sensor_reading: DataFrame, z: float = 4) -> DataFrame:
    """Readings more than ``z`` sample standard deviations from their sensor's
    whole-history mean.  The per-sensor statistics (one row per sensor) are
    joined back to the readings, a hot sensor's readings over many tasks."""
    readings = sensor_reading.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull())
    stats = readings.groupBy("sensor_id").agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"), F.count(F.lit(1)).alias("_n")
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    score = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (
        join_facts(readings, stats, "sensor_id", "_id")
        .withColumn("zscore", score)
        .where(F.abs("zscore") > F.lit(z))
        .select("_id", "sensor_id", "ts", "value", "zscore")
    )


# ---------------------------------------------------------------- saved runs

def sensor_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_drift(FleetTables(spark, tables_dir).sensor_reading, as_of=job_as_of(spark))


def sensor_drift_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_drift_all(FleetTables(spark, tables_dir).sensor_reading, as_of=job_as_of(spark))


def latest_sensor_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_sensor_readings(FleetTables(spark, tables_dir).sensor_reading)


def latest_co2_reading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_co2_reading(FleetTables(spark, tables_dir).sensor_reading)


def battery_daily_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery_daily_average(FleetTables(spark, tables_dir).sensor_reading, as_of=job_as_of(spark))


def total_mileage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_mileage(FleetTables(spark, tables_dir).sensor_reading, as_of=job_as_of(spark))


def sensor_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_daily_stats(FleetTables(spark, tables_dir).sensor_reading)


def sensor_spike_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_spike_readings(FleetTables(spark, tables_dir).sensor_reading)


# ------------------------------------------------ reference SQL (DuckDB dialect)

SENSOR_DRIFT_SQL = """
SELECT sensor_id, STDDEV_SAMP(value) AS "stdDev" FROM sensor_reading
WHERE sensor_id = 2 AND ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR AND value IS NOT NULL
GROUP BY sensor_id HAVING COUNT(*) >= 2 AND STDDEV_SAMP(value) > 2
"""

SENSOR_DRIFT_ALL_SQL = """
SELECT sensor_id, COUNT(*) AS readings, STDDEV_SAMP(value) AS "stdDev" FROM sensor_reading
WHERE sensor_id IS NOT NULL AND value IS NOT NULL AND ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR
GROUP BY sensor_id HAVING COUNT(*) >= 2 AND STDDEV_SAMP(value) > 2
"""

LATEST_SENSOR_READINGS_SQL = """
SELECT sensor_id, value AS "lastValue", ts AS "lastTime" FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC NULLS LAST, _id DESC NULLS LAST) AS rn
  FROM sensor_reading
) WHERE rn = 1
"""

LATEST_CO2_READING_SQL = """
SELECT _id, value, ts FROM sensor_reading WHERE sensor_id = 9
ORDER BY ts DESC NULLS LAST, _id DESC NULLS LAST LIMIT 1
"""

BATTERY_DAILY_AVERAGE_SQL = """
SELECT strftime(ts, '%Y-%m-%d') AS day, AVG(value) AS "avgBat" FROM sensor_reading
WHERE sensor_id = 3 AND ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 DAY
GROUP BY 1
"""

TOTAL_MILEAGE_SQL = """
SELECT COALESCE(SUM(value), 0) AS "totalKm" FROM sensor_reading
WHERE sensor_id = 7 AND ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR
HAVING COUNT(*) > 0
"""

SENSOR_DAILY_STATS_SQL = """
SELECT sensor_id, CAST(ts AS DATE) AS day, COUNT(*) AS readings, COUNT(value) AS "values",
       AVG(value) AS avg_value, MIN(value) AS min_value, MAX(value) AS max_value, SUM(value) AS sum_value
FROM sensor_reading WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""

SENSOR_SPIKE_READINGS_SQL = """
WITH r AS (SELECT * FROM sensor_reading WHERE sensor_id IS NOT NULL AND value IS NOT NULL),
s AS (SELECT sensor_id, AVG(value) AS m, STDDEV_SAMP(value) AS sd FROM r GROUP BY sensor_id
      HAVING COUNT(*) >= 2 AND STDDEV_SAMP(value) > 0)
SELECT r._id, r.sensor_id, r.ts, r.value, (r.value - s.m) / s.sd AS zscore
FROM r JOIN s ON s.sensor_id = r.sensor_id
WHERE abs((r.value - s.m) / s.sd) > 4
"""
