"""Stored tables: complete versions, stopped writers, compaction and setting back."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetdeck.plans import dashboard, measurements
from fleetdeck.sources.lake import read_once
from fleetdeck.sources.tables import TABLE_SCHEMAS, FleetTables
from tests.sqlcheck import assert_matches

ROWS = "vehicle_id long, ts timestamp_ntz, speed double"


def rows(spark, ids, day=28):
    return spark.createDataFrame([(k, dt.datetime(2026, 4, day, 1), 1.0) for k in ids], ROWS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_measurements_of_both_loads_are_there(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(measurements.measurement_store_load_job(spark, tables), tables, measurements.MEASUREMENT_STORE_SQL)


def test_a_load_reads_every_row_once_and_keeps_odd_ones(spark, tmp_path):
    seen, noon = spark.sparkContext.accumulator(0), dt.datetime(2026, 4, 28, 12)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Rows without a key or a time, and a row that comes twice, are made up for the test.
    data = {
        "vehicle_telemetry": [("a", 1, noon, 5.0, 5.0, 5.0, 5.0, 5.0)] * 2 + [("b", None, noon, *[5.0] * 5), (None, 1, None, *[None] * 5)],
        "vehicle_alerts": [("a", 1, "HIGH_TEMP", noon, "LOW"), ("b", None, "", None, None)],
        "sensor_reading": [("a", 1, noon, None), ("a", 1, noon, None), ("b", None, noon, 1.0)],
        "road_congestion_ts": [(None, noon, None), (1, noon, 1.0)],
    }
    tables = SimpleNamespace(**{
        name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]).mapInArrow(counted, TABLE_SCHEMAS[name]) for name, rows in data.items()
    })
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    for times, load in enumerate(("first", "second"), 1):
        stored_tables = measurements.load_measurements(tables, str(tmp_path), load, F.lit(True))
        assert seen.value == times * sum(map(len, data.values()))
        assert {r.table_name: r.row_count for r in measurements.stored_days(stored_tables).collect()} == {
            "vehicle_telemetry": 2 * times, "vehicle_alerts": times, "sensor_reading": 2 * times, "road_congestion_ts": 2 * times
        }
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept


def test_rows_that_the_caller_cached_stay_cached(spark):
    kept = rows(spark, [1, 2]).persist()
    with read_once(kept):
        assert kept.count() == 2
    assert kept.storageLevel.useMemory
    kept.unpersist()


def test_the_dashboard_has_all_its_queries(spark, sf0001):
    outcomes = {r.query: r.row_count for r in dashboard.dashboard_refresh_job(spark, sf0001).collect()}
    assert len(outcomes) == 21 and None not in outcomes.values()
    for name in ("vehicle_utilization", "latest_sensor_readings"):
        assert outcomes[name] == dashboard.SAVED_QUERIES[name](FleetTables(spark, sf0001), "2026-04-30 12:00:00").count()
