"""Every report with reference SQL returns the same rows as DuckDB running it
over the same tables (order ignored), on the regular and the odd tables."""

import pytest

from fleetdeck.plans import alerts, congestion, dispatch, doors, ingest, planning, quality, riders, sensors, telemetry
from tests.sqlcheck import assert_matches

CASES = {
    "remaining_seats": (riders.remaining_seats_job, riders.REMAINING_SEATS_SQL),
    "trip_remaining_seats_all": (riders.trip_remaining_seats_all_job, riders.TRIP_REMAINING_SEATS_ALL_SQL),
    "user_spend": (riders.user_spend_job, riders.USER_SPEND_SQL),
    "user_spend_all": (riders.user_spend_all_job, riders.USER_SPEND_ALL_SQL),
    "available_trips": (riders.available_trips_job, riders.AVAILABLE_TRIPS_SQL),
    "stop_pair_availability": (riders.stop_pair_availability_job, riders.STOP_PAIR_AVAILABILITY_SQL),
    "vehicles_in_progress_today": (dispatch.vehicles_in_progress_today_job, dispatch.VEHICLES_IN_PROGRESS_TODAY_SQL),
    "congested_segments": (dispatch.congested_segments_job, dispatch.CONGESTED_SEGMENTS_SQL),
    "live_vehicle_load": (dispatch.live_vehicle_load_job, dispatch.LIVE_VEHICLE_LOAD_SQL),
    "active_vehicle_locations": (dispatch.active_vehicle_locations_job, dispatch.ACTIVE_VEHICLE_LOCATIONS_SQL),
    "open_doors": (dispatch.open_doors_job, dispatch.OPEN_DOORS_SQL),
    "top_congested_segments": (dispatch.top_congested_segments_job, dispatch.TOP_CONGESTED_SEGMENTS_SQL),
    "max_temp_per_vehicle": (telemetry.max_temp_per_vehicle_job, telemetry.MAX_TEMP_PER_VEHICLE_SQL),
    "min_battery_per_vehicle": (telemetry.min_battery_per_vehicle_job, telemetry.MIN_BATTERY_PER_VEHICLE_SQL),
    "avg_speed_per_vehicle": (telemetry.avg_speed_per_vehicle_job, telemetry.AVG_SPEED_PER_VEHICLE_SQL),
    "latest_telemetry_per_vehicle": (
        telemetry.latest_telemetry_per_vehicle_job, telemetry.LATEST_TELEMETRY_PER_VEHICLE_SQL),
    "stale_vehicles": (telemetry.stale_vehicles_job, telemetry.STALE_VEHICLES_SQL),
    "vehicle_position_merge": (telemetry.vehicle_position_merge_job, telemetry.VEHICLE_POSITION_MERGE_SQL),
    "telemetry_minute_rollup": (telemetry.telemetry_minute_rollup_job, telemetry.TELEMETRY_MINUTE_ROLLUP_SQL),
    "vehicle_daily_summary": (telemetry.vehicle_daily_summary_job, telemetry.VEHICLE_DAILY_SUMMARY_SQL),
    "speed_heatmap": (telemetry.speed_heatmap_job, telemetry.SPEED_HEATMAP_SQL),
    "telemetry_dedup": (telemetry.telemetry_dedup_job, telemetry.TELEMETRY_DEDUP_SQL),
    "telemetry_gaps": (telemetry.telemetry_gaps_job, telemetry.TELEMETRY_GAPS_SQL),
    "derived_overspeed_events": (telemetry.derived_overspeed_events_job, telemetry.DERIVED_OVERSPEED_EVENTS_SQL),
    "battery_drain_rate": (telemetry.battery_drain_rate_job, telemetry.BATTERY_DRAIN_RATE_SQL),
    "heavy_hitter_vehicles": (telemetry.heavy_hitter_vehicles_job, telemetry.HEAVY_HITTER_VEHICLES_SQL),
}


CASES.update({
    "sensor_drift": (sensors.sensor_drift_job, sensors.SENSOR_DRIFT_SQL),
    "sensor_drift_all": (sensors.sensor_drift_all_job, sensors.SENSOR_DRIFT_ALL_SQL),
    "latest_sensor_readings": (sensors.latest_sensor_readings_job, sensors.LATEST_SENSOR_READINGS_SQL),
    "latest_co2_reading": (sensors.latest_co2_reading_job, sensors.LATEST_CO2_READING_SQL),
    "battery_daily_average": (sensors.battery_daily_average_job, sensors.BATTERY_DAILY_AVERAGE_SQL),
    "total_mileage": (sensors.total_mileage_job, sensors.TOTAL_MILEAGE_SQL),
    "sensor_daily_stats": (sensors.sensor_daily_stats_job, sensors.SENSOR_DAILY_STATS_SQL),
    "sensor_spike_readings": (sensors.sensor_spike_readings_job, sensors.SENSOR_SPIKE_READINGS_SQL),
    "congestion_hourly_profile": (congestion.congestion_hourly_profile_job, congestion.CONGESTION_HOURLY_PROFILE_SQL),
    "daily_top_congested_segments": (
        congestion.daily_top_congested_segments_job, congestion.DAILY_TOP_CONGESTED_SEGMENTS_SQL),
    "segment_congestion_refresh": (
        congestion.segment_congestion_refresh_job, congestion.SEGMENT_CONGESTION_REFRESH_SQL),
    "door_current_state": (doors.door_current_state_job, doors.DOOR_CURRENT_STATE_SQL),
    "door_open_sessions": (doors.door_open_sessions_job, doors.DOOR_OPEN_SESSIONS_SQL),
    "door_open_while_moving": (doors.door_open_while_moving_job, doors.DOOR_OPEN_WHILE_MOVING_SQL),
    "alert_counts_by_type": (alerts.alert_counts_by_type_job, alerts.ALERT_COUNTS_BY_TYPE_SQL),
    "alert_type_share": (alerts.alert_type_share_job, alerts.ALERT_TYPE_SHARE_SQL),
    "alert_locations": (alerts.alert_locations_job, alerts.ALERT_LOCATIONS_SQL),
    "route_daily_revenue": (planning.route_daily_revenue_job, planning.ROUTE_DAILY_REVENUE_SQL),
    "route_load_factor_daily": (planning.route_load_factor_daily_job, planning.ROUTE_LOAD_FACTOR_DAILY_SQL),
    "revenue_hierarchy_totals": (planning.revenue_hierarchy_totals_job, planning.REVENUE_HIERARCHY_TOTALS_SQL),
    "ticket_lead_times": (planning.ticket_lead_times_job, planning.TICKET_LEAD_TIMES_SQL),
    "relational_integrity_report": (quality.relational_integrity_report_job, quality.RELATIONAL_INTEGRITY_REPORT_SQL),
    "seat_conflicts": (quality.seat_conflicts_job, quality.SEAT_CONFLICTS_SQL),
    "ticket_load": (quality.ticket_load_job, quality.TICKET_LOAD_SQL),
    "overbooked_trips": (quality.overbooked_trips_job, quality.OVERBOOKED_TRIPS_SQL),
    "telemetry_clock_faults": (telemetry.telemetry_clock_faults_job, telemetry.TELEMETRY_CLOCK_FAULTS_SQL),
    "telemetry_ingest": (ingest.telemetry_ingest_job, ingest.TELEMETRY_INGEST_SQL),
    "alert_ingest": (ingest.alert_ingest_job, ingest.ALERT_INGEST_SQL),
})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_matches(job(spark, d), d, sql)
