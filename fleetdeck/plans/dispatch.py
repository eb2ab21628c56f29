"""Dispatcher reports: vehicles on the road, their load, congestion and doors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import job_as_of
from fleetdeck.operators.filters import filter_on_date, filter_since
from fleetdeck.operators.topk import top_k
from fleetdeck.sources.tables import FleetTables


def vehicles_in_progress_today(vehicle: DataFrame, trip: DataFrame, as_of=None) -> DataFrame:
    """One row per IN_PROGRESS trip scheduled on the UTC date of ``as_of``,
    with its vehicle's position; a vehicle with two such trips shows twice.
    The day is a half-open timestamp range, so the filter reaches the scan."""
    today = filter_on_date(trip.where(F.col("status") == "IN_PROGRESS"), "sched_start", as_of).select("vehicle_id")
    return today.join(vehicle, "vehicle_id").select("vehicle_id", "plate", "lon", "lat", "updated_at")


def congested_segments(road_segment: DataFrame, threshold: float = 1.8) -> DataFrame:
    """Segments whose current factor is strictly above ``threshold``, worst first."""
    return (
        road_segment.where(F.col("congestion_fact") > F.lit(threshold))
        .select("segment_id", "from_stop_id", "to_stop_id", "congestion_fact", "distance_m")
        .orderBy(F.col("congestion_fact").desc())
    )


def live_vehicle_load(vehicle: DataFrame, trip: DataFrame, route: DataFrame, minutes: float = 5, as_of=None) -> DataFrame:
    """Trips in progress whose vehicle reported strictly after ``as_of - minutes``,
    with position and load, ordered by route name then start (NULLs last)."""
    fresh = filter_since(vehicle, "updated_at", as_of, inclusive=False, minutes=minutes).select(
        "vehicle_id", "plate", "lon", "lat", "current_load", "max_capacity"
    )
    running = trip.where(F.col("status") == "IN_PROGRESS").select("vehicle_id", "route_id", "direction", "sched_start")
    return (
        running.join(fresh, "vehicle_id")
        .join(route.select("route_id", "route_name"), "route_id")
        .select(
            "vehicle_id", "plate", "lon", "lat", "current_load", "max_capacity", "route_name", "direction", "sched_start"
        )
        .orderBy(F.col("route_name").asc_nulls_last(), F.col("sched_start").asc_nulls_last())
    )


def active_vehicle_locations(vehicle: DataFrame, trip: DataFrame) -> DataFrame:
    """Vehicle records with at least one IN_PROGRESS trip, each once, every
    column passed through.  A semi-join: membership without collecting ids."""
    active = trip.where(F.col("status") == "IN_PROGRESS").select("vehicle_id")
    return vehicle.join(active, "vehicle_id", "left_semi")


def open_doors(door_status: DataFrame) -> DataFrame:
    """Every door record whose status is exactly OPEN, over all history."""
    return door_status.where(F.col("status") == "OPEN").select("_id", "vehicle_id", "door", "ts")


def top_congested_segments(road_congestion_ts: DataFrame, minutes: float = 5, k: int = 5, as_of=None) -> DataFrame:
    """The ``k`` segments with the highest mean factor since ``as_of - minutes``;
    ties to the lower segment id, NULL means and NULL ids last."""
    means = (
        filter_since(road_congestion_ts, "ts", as_of, minutes=minutes)
        .groupBy("segment_id")
        .agg(F.avg("congestion_fact").alias("avgCF"))
    )
    return top_k(means, k, F.col("avgCF").desc_nulls_last(), F.col("segment_id").asc_nulls_last())


# ---------------------------------------------------------------- saved runs

def vehicles_in_progress_today_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return vehicles_in_progress_today(t.vehicle, t.trip, as_of=job_as_of(spark))


def congested_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return congested_segments(FleetTables(spark, tables_dir).road_segment)


def live_vehicle_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return live_vehicle_load(t.vehicle, t.trip, t.route, as_of=job_as_of(spark))


def active_vehicle_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return active_vehicle_locations(t.vehicle, t.trip)


def open_doors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_doors(FleetTables(spark, tables_dir).door_status)


def top_congested_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_congested_segments(FleetTables(spark, tables_dir).road_congestion_ts, as_of=job_as_of(spark))


# ------------------------------------------------ reference SQL (DuckDB dialect)

VEHICLES_IN_PROGRESS_TODAY_SQL = """
SELECT v.vehicle_id, v.plate, v.lon, v.lat, v.updated_at
FROM trip t JOIN vehicle v ON v.vehicle_id = t.vehicle_id
WHERE t.status = 'IN_PROGRESS' AND CAST(t.sched_start AS DATE) = DATE '2026-04-30'
"""

CONGESTED_SEGMENTS_SQL = """
SELECT segment_id, from_stop_id, to_stop_id, congestion_fact, distance_m
FROM road_segment WHERE congestion_fact > 1.8
"""

LIVE_VEHICLE_LOAD_SQL = """
SELECT v.vehicle_id, v.plate, v.lon, v.lat, v.current_load, v.max_capacity, r.route_name, t.direction, t.sched_start
FROM trip t JOIN vehicle v ON v.vehicle_id = t.vehicle_id JOIN route r ON r.route_id = t.route_id
WHERE t.status = 'IN_PROGRESS' AND v.updated_at > TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 5 MINUTE
"""

ACTIVE_VEHICLE_LOCATIONS_SQL = """
SELECT * FROM vehicle v
WHERE EXISTS (SELECT 1 FROM trip t WHERE t.vehicle_id = v.vehicle_id AND t.status = 'IN_PROGRESS')
"""

OPEN_DOORS_SQL = """
SELECT _id, vehicle_id, door, ts FROM door_status WHERE status = 'OPEN'
"""

TOP_CONGESTED_SEGMENTS_SQL = """
SELECT segment_id, AVG(congestion_fact) AS "avgCF" FROM road_congestion_ts
WHERE ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 5 MINUTE
GROUP BY segment_id
ORDER BY "avgCF" DESC NULLS LAST, segment_id ASC NULLS LAST
LIMIT 5
"""
