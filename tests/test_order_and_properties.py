"""Row order where a report promises one, invariants, and plan shape."""

import importlib

import pytest
from pyspark.sql import functions as F

from fleetdeck.operators.filters import find_rows, global_sum
from fleetdeck.operators.validation import telemetry_rules, validation_report
from fleetdeck.plans import admin, dispatch, riders, sensors, telemetry
from fleetdeck.sources.tables import FleetTables
from tests.sqlcheck import rows_of

T0 = "2026-04-30 12:00:00"


def _is_sorted(values, desc=False, nulls_first=False):
    present = [v for v in values if v is not None and v == v]
    nulls = [i for i, v in enumerate(values) if v is None]
    if nulls:
        expect = list(range(len(nulls))) if nulls_first else list(range(len(values) - len(nulls), len(values)))
        assert nulls == expect
    assert present == sorted(present, reverse=desc)


def test_promised_orders(spark, sf001):
    t = FleetTables(spark, sf001)
    _is_sorted([r.congestion_fact for r in dispatch.congested_segments(t.road_segment).collect()], desc=True)
    live = dispatch.live_vehicle_load(t.vehicle, t.trip, t.route, as_of=T0).collect()
    keys = [((r.route_name is None, r.route_name or ""), (r.sched_start is None, r.sched_start)) for r in live]
    assert keys == sorted(keys)
    _is_sorted([r.avg_balance for r in admin.balance_stats_by_role(t.users).collect()], desc=True, nulls_first=True)
    _is_sorted([r.avg_utilization_percent for r in admin.vehicle_utilization(t.vehicle, t.trip, as_of=T0).collect()],
               desc=True)
    _is_sorted([r.max_temp for r in telemetry.max_temp_per_vehicle(t.vehicle_telemetry, as_of=T0).collect()],
               desc=True)
    _is_sorted([r.min_battery for r in telemetry.min_battery_per_vehicle(t.vehicle_telemetry, as_of=T0).collect()],
               nulls_first=True)
    _is_sorted([r.avg_speed for r in telemetry.avg_speed_per_vehicle(t.vehicle_telemetry, as_of=T0).collect()],
               desc=True)
    top = dispatch.top_congested_segments(t.road_congestion_ts, as_of=T0).collect()
    _is_sorted([r.avgCF for r in top], desc=True)
    days = [r.day for r in sensors.battery_daily_average(t.sensor_reading, as_of=T0).collect()]
    assert days == sorted(days)


def test_results_survive_repartitioning(spark, sf001):
    t = FleetTables(spark, sf001)
    shuffled = t.vehicle_telemetry.repartition(13, "ts")
    a = sorted(rows_of(telemetry.telemetry_gaps(t.vehicle_telemetry)))
    b = sorted(rows_of(telemetry.telemetry_gaps(shuffled)))
    assert a == b
    a = sorted(rows_of(telemetry.derived_overspeed_events(t.vehicle_telemetry, 60)), key=str)
    b = sorted(rows_of(telemetry.derived_overspeed_events(shuffled, 60)), key=str)
    assert a == b


def test_accepted_plus_rejected_is_the_input(spark, odd):
    raw = FleetTables(spark, odd).vehicle_telemetry
    report = validation_report(raw, telemetry_rules())
    counts = {r[0]: r[1] for r in report.groupBy("accepted").count().collect()}
    assert counts[True] + counts[False] == raw.count()
    assert report.where(F.col("violations").isNull()).count() == 0


def test_single_trip_seats_agree_with_all_trips(spark, sf001):
    t = FleetTables(spark, sf001)
    every = {r.trip_id: r.remaining_seats for r in riders.trip_remaining_seats_all(t.trip, t.vehicle, t.ticket)
             .orderBy("trip_id").limit(25).collect()}
    for trip_id, seats in every.items():
        assert rows_of(riders.remaining_seats(t.trip, t.vehicle, t.ticket, trip_id)) == [(seats,)]


def test_available_trips_agree_with_remaining_seats_on_simple_routes(spark, sf001):
    t = FleetTables(spark, sf001)
    simple = (t.route_stop.groupBy("route_id").agg(F.count("*").alias("n"), F.countDistinct("stop_id").alias("d"))
              .where("n = d").select("route_id"))
    offered = riders.available_trips(t.trip.join(simple, "route_id", "left_semi"), t.route, t.vehicle,
                                     t.route_stop, t.ticket, 1, 3, as_of=T0).collect()
    seats = {r.trip_id: r.remaining_seats for r in riders.trip_remaining_seats_all(t.trip, t.vehicle, t.ticket)
             .collect()}
    assert offered
    for r in offered:
        assert r.available_seats == seats[r.trip_id]


def test_find_rows_and_global_sum_conventions(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "k int, v double")
    assert find_rows(df, F.col("k") > 1, ["k"], [F.col("k").desc()], 0).count() == 2
    assert rows_of(find_rows(df, None, ["k"], [F.col("k").desc()], 1)) == [(3,)]
    empty = df.where("k > 9")
    assert rows_of(global_sum(empty, "v", "s")) == [(None,)]
    assert rows_of(global_sum(empty, "v", "s", rows_required=True)) == []
    assert rows_of(global_sum(df.where("k = 2"), "v", "s", rows_required=True)) == [(0.0,)]


@pytest.mark.parametrize("name", ["max_temp_per_vehicle", "telemetry_gaps", "alert_locations", "vehicle_utilization",
                                  "door_open_sessions", "stop_pair_availability", "revenue_hierarchy_totals"])
def test_plans_have_no_python_or_cartesian_products(spark, sf001, name):
    module = {"max_temp_per_vehicle": "telemetry", "telemetry_gaps": "telemetry", "alert_locations": "alerts",
              "vehicle_utilization": "admin", "door_open_sessions": "doors",
              "stop_pair_availability": "riders", "revenue_hierarchy_totals": "planning"}[name]
    job = getattr(importlib.import_module(f"fleetdeck.plans.{module}"), f"{name}_job")
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_look_back_filter_reaches_the_scan(spark, sf001):
    df = telemetry.max_temp_per_vehicle_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts,2026-04-29T12:00)" in plan
