"""Vehicle alerts: counts, shares and where on the map each alert happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import job_as_of
from fleetdeck.operators.asof import asof_join
from fleetdeck.operators.filters import filter_since
from fleetdeck.operators.reshape import category_share
from fleetdeck.operators.validation import accepted_rows, alert_rules
from fleetdeck.plans.telemetry import VALID_TELEMETRY_SQL, valid_telemetry
from fleetdeck.sources.tables import FleetTables


def valid_alerts(alerts: DataFrame) -> DataFrame:
    """Alert rows that pass the declared alert rules."""
    return accepted_rows(alerts, alert_rules())


def alert_counts_by_type(alerts: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Stored alerts per exact ``alert_type`` since ``as_of - hours``."""
    return (
        filter_since(alerts, "ts", as_of, hours=hours)
        .groupBy("alert_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def alert_type_share(alerts: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Pie data: count and share of each alert type since ``as_of - hours``.
    The total is a scalar subquery over the per-type counts."""
    recent = filter_since(alerts, "ts", as_of, hours=hours).where(F.col("alert_type").isNotNull())
    return category_share(recent, "alert_type").select(
        "alert_type", F.col("total").alias("cnt"), F.col("share").cast("double").alias("share")
    )


def alert_locations(alerts: DataFrame, telemetry: DataFrame, within_seconds: float = 60) -> DataFrame:
    """Every valid alert with the position of its vehicle's latest valid
    reading at most ``within_seconds`` before it (NULL when none)."""
    base = valid_alerts(alerts).select("_id", "vehicle_id", "alert_type", "severity", "ts")
    matched = asof_join(
        base, valid_telemetry(telemetry), "vehicle_id", "ts", "ts", within_seconds, "_id", ["lon", "lat"],
        prefix="reading_",
    )
    return matched.select(
        "_id", "vehicle_id", "alert_type", "severity", "ts",
        F.col("reading_lon").alias("lon"), F.col("reading_lat").alias("lat"), "reading_ts",
    )


# ---------------------------------------------------------------- saved runs

def alert_counts_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_counts_by_type(FleetTables(spark, tables_dir).vehicle_alerts, as_of=job_as_of(spark))


def alert_type_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_type_share(FleetTables(spark, tables_dir).vehicle_alerts, as_of=job_as_of(spark))


def alert_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return alert_locations(t.vehicle_alerts, t.vehicle_telemetry)


# ------------------------------------------------ reference SQL (DuckDB dialect)

ALERT_COUNTS_BY_TYPE_SQL = """
SELECT alert_type, COUNT(*) AS cnt FROM vehicle_alerts
WHERE ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR GROUP BY alert_type
"""

ALERT_TYPE_SHARE_SQL = """
WITH c AS (
  SELECT alert_type, COUNT(*) AS cnt FROM vehicle_alerts
  WHERE alert_type IS NOT NULL AND ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR GROUP BY alert_type
)
SELECT alert_type, cnt, cnt / SUM(cnt) OVER () AS share FROM c
"""

VALID_ALERTS_SQL = """
SELECT * FROM vehicle_alerts
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
  AND alert_type IN ('OVER_SPEED', 'HIGH_TEMP', 'HARSH_BRAKE', 'BATTERY_LOW')
  AND severity IN ('LOW', 'MEDIUM', 'HIGH')
"""

ALERT_LOCATIONS_SQL = f"""
WITH a AS ({VALID_ALERTS_SQL}), v AS ({VALID_TELEMETRY_SQL}), m AS (
  SELECT a._id, v.lon, v.lat, v.ts AS reading_ts,
         row_number() OVER (PARTITION BY a._id ORDER BY v.ts DESC, v._id DESC) AS rn
  FROM a JOIN v ON v.vehicle_id = a.vehicle_id AND v.ts BETWEEN a.ts - INTERVAL 60 SECOND AND a.ts
)
SELECT a._id, a.vehicle_id, a.alert_type, a.severity, a.ts, m.lon, m.lat, m.reading_ts
FROM a LEFT JOIN m ON m._id = a._id AND m.rn = 1
"""
