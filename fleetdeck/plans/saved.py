"""Saved queries: run any report by name with bound parameters and a fixed
clock, and write its result for the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetdeck.functions.clock import job_as_of
from fleetdeck.plans import admin, alerts, congestion, dispatch, doors, riders, sensors, telemetry
from fleetdeck.sources.lake import scratch_dir, write_table
from fleetdeck.sources.tables import FleetTables

Saved = Callable[..., DataFrame]

# Saved report name -> function of (tables, as_of, **parameters).
SAVED_QUERIES: dict[str, Saved] = {
    "remaining_seats": lambda t, as_of, **p: riders.remaining_seats(t.trip, t.vehicle, t.ticket, **p),
    "user_spend": lambda t, as_of, **p: riders.user_spend(t.ticket, as_of=as_of, **p),
    "available_trips": lambda t, as_of, **p: riders.available_trips(
        t.trip, t.route, t.vehicle, t.route_stop, t.ticket, as_of=as_of, **p),
    "vehicles_in_progress_today": lambda t, as_of, **p: dispatch.vehicles_in_progress_today(
        t.vehicle, t.trip, as_of=as_of, **p),
    "congested_segments": lambda t, as_of, **p: dispatch.congested_segments(t.road_segment, **p),
    "live_vehicle_load": lambda t, as_of, **p: dispatch.live_vehicle_load(
        t.vehicle, t.trip, t.route, as_of=as_of, **p),
    "negative_balance_users": lambda t, as_of, **p: admin.negative_balance_users(t.users, **p),
    "balance_stats_by_role": lambda t, as_of, **p: admin.balance_stats_by_role(t.users, **p),
    "vehicle_utilization": lambda t, as_of, **p: admin.vehicle_utilization(t.vehicle, t.trip, as_of=as_of, **p),
    "max_temp_per_vehicle": lambda t, as_of, **p: telemetry.max_temp_per_vehicle(
        t.vehicle_telemetry, as_of=as_of, **p),
    "min_battery_per_vehicle": lambda t, as_of, **p: telemetry.min_battery_per_vehicle(
        t.vehicle_telemetry, as_of=as_of, **p),
    "avg_speed_per_vehicle": lambda t, as_of, **p: telemetry.avg_speed_per_vehicle(
        t.vehicle_telemetry, as_of=as_of, **p),
    "sensor_drift": lambda t, as_of, **p: sensors.sensor_drift(t.sensor_reading, as_of=as_of, **p),
    "latest_sensor_readings": lambda t, as_of, **p: sensors.latest_sensor_readings(t.sensor_reading, **p),
    "latest_co2_reading": lambda t, as_of, **p: sensors.latest_co2_reading(t.sensor_reading, **p),
    "top_congested_segments": lambda t, as_of, **p: dispatch.top_congested_segments(
        t.road_congestion_ts, as_of=as_of, **p),
    "active_vehicle_locations": lambda t, as_of, **p: dispatch.active_vehicle_locations(
        t.vehicle, t.trip, **p),
    "open_doors": lambda t, as_of, **p: dispatch.open_doors(t.door_status, **p),
    "battery_daily_average": lambda t, as_of, **p: sensors.battery_daily_average(
        t.sensor_reading, as_of=as_of, **p),
    "total_mileage": lambda t, as_of, **p: sensors.total_mileage(t.sensor_reading, as_of=as_of, **p),
    "alert_counts_by_type": lambda t, as_of, **p: alerts.alert_counts_by_type(t.vehicle_alerts, as_of=as_of, **p),
    "door_current_state": lambda t, as_of, **p: doors.door_current_state(t.door_status, as_of=as_of, **p),
    "congestion_hourly_profile": lambda t, as_of, **p: congestion.congestion_hourly_profile(
        t.road_congestion_ts, **p),
}


def run_saved_query(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    params: Mapping[str, Any] | None = None,
    as_of=None,
    output_path: str | None = None,
) -> DataFrame:
    """Run saved report ``name`` over the tables in ``tables_dir``.

    ``params`` binds the report's parameters by name (unknown names raise
    ``TypeError``); ``as_of`` fixes the clock.  With ``output_path`` the result
    is written there as Parquet and the stored result is returned.
    """
    if name not in SAVED_QUERIES:
        raise KeyError(f"no saved query named {name!r}; known: {sorted(SAVED_QUERIES)}")
    result = SAVED_QUERIES[name](FleetTables(spark, tables_dir), as_of, **dict(params or {}))
    if output_path is None:
        return result
    write_table(result, output_path)
    return spark.read.schema(result.schema).parquet(output_path)


def run_sql(spark: SparkSession, text: str, params: Mapping[str, Any] | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL text with named parameters bound as ``:name`` and DataFrames
    referenced as ``{name}``; values are bound, never pasted into the text."""
    return spark.sql(text, args=dict(params or {}), **tables)


def saved_query_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's default run: fleet utilisation over the last week,
    written to a fresh result folder and read back."""
    out = scratch_dir(spark, "saved-query") + "/vehicle_utilization"
    return run_saved_query(spark, tables_dir, "vehicle_utilization", {"days": 7}, job_as_of(spark), out)
