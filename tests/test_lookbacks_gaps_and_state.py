"""Expectations worked out by hand for look-backs, silent periods, stored loads and kept state."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetdeck.operators.filters import filter_since
from fleetdeck.plans import ingest, quality, telemetry
from fleetdeck.plans.saved import run_saved_query
from fleetdeck.sources.tables import FleetTables
from fleetdeck.streaming import jobs

NOON = dt.datetime(2026, 4, 30, 12)


def readings(spark, rows):
    made = spark.createDataFrame(rows, "vehicle_id bigint, ts timestamp_ntz")
    return made.selectExpr("uuid() _id", "vehicle_id", "ts", "30d speed", "20d temp", "60d battery", "0d lon", "0d lat")


def test_an_unrelated_day_column_changes_no_look_back(spark):
    rows = spark.createDataFrame([(1, NOON)], "vehicle_id bigint, updated_at timestamp_ntz")
    bought = rows.withColumn("day", F.lit(dt.date(2019, 1, 1)))
    assert filter_since(bought, "updated_at", NOON, minutes=10).count() == 1


def test_silent_periods_at_above_and_below_the_limit(spark):
    at = [NOON + dt.timedelta(minutes=m) for m in (0, 0, 9, 19, 29.5, 60)]
    other = [NOON + dt.timedelta(minutes=m) for m in (5, 100)]
    table = readings(spark, [(1, t) for t in at] + [(2, t) for t in other] + [(None, NOON), (3, NOON)])
    got = sorted(tuple(r) for r in telemetry.telemetry_gaps(table).collect())
    assert got == [(1, at[3], at[4], 630.0), (1, at[4], at[5], 1830.0), (2, other[0], other[1], 5700.0)]
    assert telemetry.telemetry_gaps(table, 0).count() == 5


@pytest.mark.parametrize("name", ["open_doors", "negative_balance_users", "latest_sensor_readings",
                                  "active_vehicle_locations", "vehicles_in_progress_today", "door_current_state",
                                  "congestion_hourly_profile"])
def test_saved_queries_refuse_unknown_parameters(spark, sf0001, name):
    with pytest.raises(TypeError):
        run_saved_query(spark, sf0001, name, {"no_such_parameter": 3})


def test_registered_loads_leave_their_tables(spark, odd):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    report = ingest.telemetry_ingest_job(spark, odd)
    tickets = quality.ticket_load_job(spark, odd)
    made = {n.rsplit("-", 1)[0]: f"{root}/{n}" for n in set(os.listdir(root)) - before}
    raw, folder = FleetTables(spark, odd).vehicle_telemetry, made["telemetry-ingest"]
    kept = ingest.stored_measurements(spark, f"{folder}/accepted", raw.schema).read().count()
    assert kept == report.where("accepted").count() > 0
    assert ingest.stored_quarantine(spark, f"{folder}/quarantine", raw.schema).read().count() == report.count() - kept == raw.count() - kept
    assert spark.read.parquet(made["ticket-load"] + "/ticket").count() == tickets.count()


def test_sensor_state_is_read_from_complete_versions_only(spark):
    path = tempfile.mkdtemp(prefix="state-")
    row = spark.createDataFrame([(1, NOON, "a", 7.0)], jobs.SENSOR_STATE_PARTIAL)
    row.write.parquet(f"{path}/version=0")
    os.makedirs(f"{path}/version=1/_temporary")
    assert jobs.sensor_latest_state(spark, path).count() == 1
    with pytest.raises(RuntimeError, match="no complete version 1"):
        jobs._state_version(spark, path, 1)
