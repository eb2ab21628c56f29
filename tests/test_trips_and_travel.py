"""Trips and travel times against nested loops, on the tables and on small rows made up here."""

import datetime as dt
import math
import random

import pytest

from fleetdeck.operators.nearest import nearest_place
from fleetdeck.plans import travel, trips
from tests.sqlcheck import assert_matches

T0 = dt.datetime(2026, 4, 30, 12)
TRIP = "trip_id long, route_id long, vehicle_id long, status string, sched_start timestamp_ntz"
RUN = "trip_id long, departed_at timestamp_ntz, arrived_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (trips.trip_punctuality_job, trips.TRIP_PUNCTUALITY_SQL),
    (trips.trip_telemetry_summary_job, trips.TRIP_TELEMETRY_SUMMARY_SQL),
    (trips.vehicle_double_bookings_job, trips.VEHICLE_DOUBLE_BOOKINGS_SQL),
    (travel.segment_travel_times_job, travel.SEGMENT_TRAVEL_TIMES_SQL),
])
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)


def test_readings_of_runs_of_any_length(spark):
    rng = random.Random(1)

    def moment(spread):
        return T0 + dt.timedelta(seconds=rng.randint(-spread, spread))

    readings = [(f"{k:03}", k % 2 + 1, moment(10 ** rng.randint(2, 8)), 30.0 + k % 50, 20.0, float(k % 100), 8.0, 47.0) for k in range(600)]
    runs = []
    for k in range(120):
        start = rng.choice([moment(10 ** rng.randint(2, 8)), rng.choice(readings)[2]])
        runs.append((k, start, start + dt.timedelta(seconds=rng.choice([0, 1, 600, 5_000, 10**6, 10**8, 10**9]))))
    runs += [(200, T0, None), (201, T0, T0 - dt.timedelta(seconds=1)), (202, T0, T0)]
    trip = spark.createDataFrame([(k, None, k % 3 + 1 if k != 202 else None, "COMPLETED", T0) for k, _, _ in runs], TRIP)
    sent = spark.createDataFrame(readings, "_id string, vehicle_id long, ts timestamp_ntz, speed double, temp double, battery double, lon double, lat double")
    got = {r.trip_id: r for r in trips.trip_telemetry_summary(spark.createDataFrame(runs, RUN), trip, sent).collect()}
    assert sorted(got) == list(range(120))
    for k, start, end in runs[:120]:
        own = sorted((r[2], r[0], r[3], r[5]) for r in readings if r[1] == k % 3 + 1 and start <= r[2] <= end)
        assert got[k].readings == len(own)
        if own:
            assert math.isclose(got[k].avg_speed, sum(r[2] for r in own) / len(own)) and got[k].battery_used == own[0][3] - own[-1][3]
        else:
            assert got[k].avg_speed is got[k].max_temp is got[k].battery_used is None


def test_double_bookings_count_equal_starts_and_no_ended_trips(spark):
    rng = random.Random(2)
    runs = [(k, T0, T0 + dt.timedelta(minutes=30 + k)) for k in range(4)]  # medians of 30.5 and 32.5 minutes
    rows = [(k, k // 2, 1, "COMPLETED", T0) for k in range(4)]
    rows += [(10 + k, rng.choice([0, 1, 1, None, 9]), rng.choice([1, 2, None]), rng.choice(["PLANNED", "PLANNED", "IN_PROGRESS", "CANCELLED"]),
              T0 + dt.timedelta(seconds=rng.choice([0, 1830, 1950, 2, 60 * rng.randint(-60, 600)]))) for k in range(150)]
    minutes = {0: 30.5, 1: 32.5}
    active = [r for r in rows if r[3] in ("PLANNED", "IN_PROGRESS") and r[1] in minutes and r[2]]
    want = {}
    for a in active:
        n = sum(b[0] != a[0] and b[2] == a[2] and b[4] <= a[4] < b[4] + dt.timedelta(minutes=minutes[b[1]]) for b in active)
        if n and a[3] == "PLANNED" and a[4] > T0:
            want[a[0]] = n
    out = trips.vehicle_double_bookings(spark.createDataFrame(rows, TRIP), spark.createDataFrame(runs, RUN), T0)
    assert {r.trip_id: r.overlaps for r in out.collect()} == want and want


def test_nearest_place_at_the_date_line_and_the_poles(spark):
    rng = random.Random(3)
    anchors = [(180.0, 10.0), (-180.0, 10.0), (0.0, 90.0), (77.0, -90.0), (8.5, 47.4), (0.0, 0.0)]

    def around(k):
        lon, lat = anchors[k % len(anchors)]
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.002, 0.002)))
        lon = rng.uniform(-180, 180) if abs(lat) > 89 else lon + rng.uniform(-0.002, 0.002)
        return (lon + 180) % 360 - 180, lat

    places = [(k, *around(k)) for k in range(60)] + [(100, 8.5, 47.4), (99, 8.5, 47.4), (101, 999.0, 0.0), (102, None, 0.0)]
    points = [(k, *around(k)) for k in range(300)] + [(900, 8.5, 47.4), (901, 999.0, 0.0), (902, None, None)]

    def metres(a, b):
        (x, y), (u, v) = map(lambda p: (math.radians(p[0]), math.radians(p[1])), (a, b))
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))

    want = {}
    for k, *point in points:
        if k not in (901, 902):
            m, place = min((metres(point, where), p) for p, *where in places if p < 101)
            if m <= 120:
                want[k] = place
    out = nearest_place(spark.createDataFrame(points, "point_id long, lon double, lat double"),
                        spark.createDataFrame(places, "stop_id long, lon double, lat double"), "stop_id", 120)
    assert {r.point_id: r.stop_id for r in out.collect()} == want and want[900] == 99 and len(want) > 100
