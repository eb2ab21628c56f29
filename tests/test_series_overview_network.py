import heapq
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetdeck.operators.filters import days_since
from fleetdeck.plans import alerts, network, overview, sensors, series, telemetry
from fleetdeck.sources.lake import write_table
from fleetdeck.sources.tables import FleetTables
from tests.sqlcheck import assert_matches, assert_same_rows, rows_of, run_sql

T0 = "2026-04-30 12:00:00"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_series_loads_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(series.sensor_timeseries_load_job(spark, d), d, series.SENSOR_TIMESERIES_LOAD_SQL)
    assert_matches(series.congestion_timeseries_load_job(spark, d), d, series.CONGESTION_TIMESERIES_LOAD_SQL)
    assert_matches(overview.dataset_overview_job(spark, d), d, overview.DATASET_OVERVIEW_SQL)


def _dijkstra(edges, source):
    graph = {}
    for a, b, w in edges:
        graph.setdefault(a, []).append((b, w))
    best = {source: 0}
    heap = [(0, source)]
    while heap:
        d, n = heapq.heappop(heap)
        if d > best.get(n, float("inf")):
            continue
        for m, w in graph.get(n, []):
            if d + w < best.get(m, float("inf")):
                best[m] = d + w
                heapq.heappush(heap, (d + w, m))
    return best


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shortest_distance_equals_dijkstra(spark, request, folder):
    d = request.getfixturevalue(folder)
    cols, segs = run_sql(d, "SELECT from_stop_id, to_stop_id, distance_m FROM road_segment "
                            "WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL AND distance_m >= 0")
    want = _dijkstra(segs, 1)
    got = dict(rows_of(network.stop_shortest_distance_job(spark, d)))
    assert got == want


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_components_equal_union_find(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, nodes = run_sql(d, "SELECT stop_id FROM route_stop WHERE stop_id IS NOT NULL UNION "
                          "SELECT from_stop_id FROM road_segment WHERE from_stop_id IS NOT NULL UNION "
                          "SELECT to_stop_id FROM road_segment WHERE to_stop_id IS NOT NULL")
    _, edges = run_sql(d, "SELECT from_stop_id, to_stop_id FROM road_segment "
                          "WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL")
    want = _components([n for (n,) in nodes], edges)
    got = dict(rows_of(network.stop_connected_components_job(spark, d)))
    assert got == want


def test_shortest_distance_sql_runs(sf001):
    cols, rows = run_sql(sf001, network.STOP_SHORTEST_DISTANCE_SQL)
    assert cols == ["stop_id", "distance_m"] and rows


def test_storage_overview_lists_sizes_without_reading_files(spark, sf001):
    out = overview.dataset_storage(spark, sf001, ["trip", "ticket"]).collect()
    sizes = {r.table_name: r.storage_mib for r in out}
    want = {n: round(os.path.getsize(os.path.join(sf001, f"{n}.parquet")) / 1048576, 1) for n in ("trip", "ticket")}
    assert sizes == want and out[0].engine_version


def test_look_backs_prune_day_partitions(spark, odd):
    work = tempfile.mkdtemp(prefix="days-")
    t = FleetTables(spark, odd)
    write_table(t.vehicle_telemetry.withColumn("day", F.to_date("ts")), work + "/tel", partition_by=["day"])
    write_table(t.sensor_reading.withColumn("day", F.to_date("ts")), work + "/read", partition_by=["day"])
    write_table(t.vehicle_alerts.withColumn("day", F.to_date("ts")), work + "/alerts", partition_by=["day"])
    tel = spark.read.parquet(work + "/tel")
    reads = spark.read.parquet(work + "/read")
    alr = spark.read.parquet(work + "/alerts")
    pairs = [
        (telemetry.max_temp_per_vehicle(days_since(tel, "day", T0, hours=24), as_of=T0), telemetry.max_temp_per_vehicle(t.vehicle_telemetry, as_of=T0)),
        (telemetry.speed_heatmap(days_since(tel, "day", T0, days=7), as_of=T0), telemetry.speed_heatmap(t.vehicle_telemetry, as_of=T0)),
        (sensors.battery_daily_average(days_since(reads, "day", T0, days=30), as_of=T0), sensors.battery_daily_average(t.sensor_reading, as_of=T0)),
        (sensors.sensor_drift_all(days_since(reads, "day", T0, hours=24), as_of=T0), sensors.sensor_drift_all(t.sensor_reading, as_of=T0)),
        (alerts.alert_counts_by_type(days_since(alr, "day", T0, hours=24), as_of=T0), alerts.alert_counts_by_type(t.vehicle_alerts, as_of=T0)),
    ]
    for partitioned, flat in pairs:
        assert_same_rows(partitioned, flat)
        plan = partitioned._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan.split("PartitionFilters: [")[1][:120]
