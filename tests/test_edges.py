"""Hand-made boundary cases: NULLs, NaN, ties, exact cutoffs and empty inputs.

All rows here are made up for the tests, including the deliberately invalid
readings and labels.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from fleetdeck.operators.reshape import flatten_structs, hierarchy_totals, infer_timestamps, pivot_mean
from fleetdeck.operators.validation import alert_rules, telemetry_rules, validation_report
from fleetdeck.plans import dispatch, riders, sensors, telemetry
from tests.sqlcheck import rows_of

T0 = "2026-04-30 12:00:00"
TRIP = "trip_id bigint, route_id bigint, vehicle_id bigint, status string, direction string, sched_start string"
VEHICLE = ("vehicle_id bigint, plate string, model string, max_capacity int, current_load int, lon double, "
           "lat double, updated_at string")
TICKET = "trip_id bigint, user_id bigint, seat_no int, status string, price decimal(12,2), purchase_time string"
TELEMETRY = "_id string, vehicle_id bigint, ts string, speed double, temp double, battery double, lon double, lat double"
READING = "_id string, sensor_id bigint, ts string, value double"


def frame(spark, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    for f in df.schema.fields:
        if f.name in ("sched_start", "updated_at", "purchase_time", "ts"):
            df = df.withColumn(f.name, F.col(f.name).cast("timestamp_ntz"))
    return df


def test_remaining_seats_counts_valid_seated_tickets(spark):
    trip = frame(spark, [(1, 0, 10, "PLANNED", "OUT", T0)], TRIP)
    vehicle = frame(spark, [(10, "P", "M", 3, 0, 0.0, 0.0, T0)], VEHICLE)
    tickets = frame(spark, [(1, 1, 1, "VALID", Decimal("1"), T0), (1, 2, None, "VALID", Decimal("1"), T0),
                            (1, 3, 2, "REFUNDED", Decimal("1"), T0)], TICKET)
    assert rows_of(riders.remaining_seats(trip, vehicle, tickets, 1)) == [(2,)]
    assert rows_of(riders.remaining_seats(trip, vehicle, tickets, 2)) == []
    four = frame(spark, [(1, i, i, "VALID", Decimal("1"), T0) for i in range(4)], TICKET)
    assert rows_of(riders.remaining_seats(trip, vehicle, four, 1)) == [(-1,)]
    none = frame(spark, [], TICKET)
    assert rows_of(riders.remaining_seats(trip, vehicle, none, 1)) == [(3,)]


def test_user_spend_window_and_statuses(spark):
    tickets = frame(spark, [
        (1, 1, 1, "VALID", Decimal("2.50"), "2026-03-31 12:00:00"),
        (1, 1, 2, "USED", Decimal("1.00"), "2026-05-01 12:00:00"),
        (1, 1, 3, "REFUNDED", Decimal("9.00"), T0),
        (1, 1, 4, None, Decimal("4.00"), T0),
    ], TICKET)
    assert rows_of(riders.user_spend(tickets, 1, as_of=T0)) == [("3.5",)]
    assert rows_of(riders.user_spend(tickets, 2, as_of=T0)) == [(None,)]


def test_available_trips_counts_each_stop_pair(spark):
    route_stop = spark.createDataFrame([(1, 1, 0), (1, 3, 1), (1, 1, 2), (1, 3, 3)],
                                       "route_id bigint, stop_id bigint, seq_in_route int")
    route = spark.createDataFrame([(1, "Loop")], "route_id bigint, route_name string")
    trip = frame(spark, [(5, 1, 10, "PLANNED", "OUT", "2026-05-01 08:00:00"),
                         (6, 1, 10, "PLANNED", "OUT", T0)], TRIP)
    vehicle = frame(spark, [(10, "P", "M", 10, 0, 0.0, 0.0, T0)], VEHICLE)
    tickets = frame(spark, [(5, 1, 1, "VALID", Decimal("1"), T0), (5, 2, 2, "VALID", Decimal("1"), T0)], TICKET)
    got = rows_of(riders.available_trips(trip, route, vehicle, route_stop, tickets, 1, 3, as_of=T0))
    assert got == [(5, "Loop", "2026-05-01T08:00:00", "P", 4)]


def test_congested_segments_is_strict(spark):
    seg = spark.createDataFrame([(1, 1, 2, 1.8, 10), (2, 1, 2, 1.81, 10), (3, 1, 2, None, 10)],
                                "segment_id bigint, from_stop_id bigint, to_stop_id bigint, congestion_fact double, "
                                "distance_m int")
    assert [r[0] for r in rows_of(dispatch.congested_segments(seg))] == [2]


def test_live_vehicle_load_cutoff_is_strict(spark):
    vehicle = frame(spark, [(1, "A", "M", 5, 1, 0.0, 0.0, "2026-04-30 11:55:00"),
                            (2, "B", "M", 5, 1, 0.0, 0.0, "2026-04-30 11:55:00.000001")], VEHICLE)
    trip = frame(spark, [(1, 1, 1, "IN_PROGRESS", "OUT", T0), (2, 1, 2, "IN_PROGRESS", "OUT", T0)], TRIP)
    route = spark.createDataFrame([(1, "R")], "route_id bigint, route_name string")
    assert [r[0] for r in rows_of(dispatch.live_vehicle_load(vehicle, trip, route, as_of=T0))] == [2]


def test_look_back_is_inclusive_without_upper_bound(spark):
    rows = [("a", 1, "2026-04-29 12:00:00", 10.0, 5.0, 50.0, 0.0, 0.0),
            ("b", 1, "2026-04-29 11:59:59.999", 99.0, 99.0, 1.0, 0.0, 0.0),
            ("c", 1, "2026-04-30 13:00:00", 20.0, 6.0, 40.0, 0.0, 0.0)]
    tel = frame(spark, rows, TELEMETRY)
    assert rows_of(telemetry.avg_speed_per_vehicle(tel, as_of=T0)) == [(1, 15.0)]
    assert rows_of(telemetry.max_temp_per_vehicle(tel, as_of=T0)) == [(1, 6.0)]
    assert rows_of(telemetry.min_battery_per_vehicle(tel, as_of=T0)) == [(1, 40.0)]


def test_nan_ranks_below_numbers(spark):
    nan = float("nan")
    rows = [("a", 1, T0, 1.0, nan, 50.0, 0.0, 0.0), ("b", 1, T0, 1.0, 3.0, nan, 0.0, 0.0),
            ("c", 2, T0, 1.0, nan, 20.0, 0.0, 0.0), ("d", 3, T0, 1.0, None, None, 0.0, 0.0)]
    tel = frame(spark, rows, TELEMETRY)
    assert rows_of(telemetry.max_temp_per_vehicle(tel, as_of=T0)) == [(1, 3.0), (2, "nan"), (3, None)]
    assert rows_of(telemetry.min_battery_per_vehicle(tel, as_of=T0)) == [(3, None), (1, "nan"), (2, 20.0)]


def test_sensor_drift_needs_two_values_and_strict_threshold(spark):
    def drift(values):
        rows = [(str(i), 2, T0, v) for i, v in enumerate(values)]
        return rows_of(sensors.sensor_drift(frame(spark, rows, READING), as_of=T0))

    assert drift([5.0]) == []
    assert drift([0.0, 2.0, 4.0]) == []
    assert drift([0.0, 3.0, 6.0]) == [(2, 3.0)]


def test_latest_reading_null_value_and_ties(spark):
    rows = [("a", 1, "2026-04-30 10:00:00", 7.0), ("b", 1, "2026-04-30 11:00:00", None),
            ("c", 2, T0, 1.0), ("d", 2, T0, 2.0), ("e", 3, None, 5.0)]
    got = rows_of(sensors.latest_sensor_readings(frame(spark, rows, READING)))
    assert sorted(got) == [(1, None, "2026-04-30T11:00:00"), (2, 2.0, "2026-04-30T12:00:00"), (3, 5.0, None)]
    co2 = [("a", 9, T0, 1.0), ("b", 9, T0, 2.0)]
    assert rows_of(sensors.latest_co2_reading(frame(spark, co2, READING))) == [("b", 2.0, "2026-04-30T12:00:00")]


def test_top_congested_ties_to_lower_ids(spark):
    rows = [(i, T0, 2.0) for i in range(6, 0, -1)] + [(None, T0, 5.0), (9, T0, None)]
    df = spark.createDataFrame(rows, "segment_id bigint, ts string, congestion_fact double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    got = rows_of(dispatch.top_congested_segments(df, as_of=T0))
    assert got == [(None, 5.0), (1, 2.0), (2, 2.0), (3, 2.0), (4, 2.0)]


def test_daily_average_splits_at_midnight_and_mileage_rules(spark):
    rows = [("a", 3, "2026-04-29 23:59:59.999", 10.0), ("b", 3, "2026-04-30 00:00:00", 20.0)]
    got = rows_of(sensors.battery_daily_average(frame(spark, rows, READING), as_of=T0))
    assert got == [("2026-04-29", 10.0), ("2026-04-30", 20.0)]
    assert rows_of(sensors.total_mileage(frame(spark, [], READING), as_of=T0)) == []
    nulls = [("a", 7, T0, None), ("b", 7, T0, None)]
    assert rows_of(sensors.total_mileage(frame(spark, nulls, READING), as_of=T0)) == [(0.0,)]


def test_active_vehicles_once_and_open_doors_case_sensitive(spark):
    vehicle = frame(spark, [(1, "A", "M", 5, 1, 0.0, 0.0, T0), (2, "B", "M", 5, 1, 0.0, 0.0, T0)], VEHICLE)
    trip = frame(spark, [(1, 1, 1, "IN_PROGRESS", "OUT", T0), (2, 1, 1, "IN_PROGRESS", "OUT", T0),
                         (3, 1, 2, "PLANNED", "OUT", T0)], TRIP)
    assert [r[0] for r in rows_of(dispatch.active_vehicle_locations(vehicle, trip))] == [1]
    doors = spark.createDataFrame([("a", 1, "FRONT", "OPEN", T0), ("b", 1, "FRONT", "open", T0)],
                                  "_id string, vehicle_id bigint, door string, status string, ts string")
    assert [r[0] for r in rows_of(dispatch.open_doors(doors))] == ["a"]


def test_telemetry_rules_accept_bounds_and_name_failures_in_order(spark):
    nan = float("nan")
    rows = [
        ("ok0", 1, T0, 0.0, -20.0, 0.0, -180.0, -90.0),
        ("ok1", 1, T0, 120.0, 900.0, 100.0, 180.0, 90.0),
        ("fast", 1, T0, 120.01, 10.0, 50.0, 0.0, 0.0),
        ("cold", 1, T0, 10.0, -20.01, 50.0, 0.0, 0.0),
        ("nan", 1, T0, 10.0, nan, 50.0, 0.0, 0.0),
        ("nolat", 1, T0, 10.0, 10.0, 50.0, 0.0, None),
        ("many", None, None, -1.0, 10.0, 104.5, 999.0, -91.0),
    ]
    got = dict((r[0], (r[1], list(r[2]))) for r in rows_of(validation_report(frame(spark, rows, TELEMETRY),
                                                                               telemetry_rules())))
    assert got["ok0"] == (True, []) and got["ok1"] == (True, [])
    assert got["fast"] == (False, ["speed"])
    assert got["cold"] == (False, ["temp"])
    assert got["nan"] == (False, ["temp"])
    assert got["nolat"] == (False, ["lat"])
    assert got["many"] == (False, ["vehicle_id", "ts", "speed", "battery", "lon", "lat"])


def test_alert_rules_are_case_and_space_sensitive(spark):
    rows = [("a", 1, "OVER_SPEED", T0, "LOW"), ("b", 1, "over_speed", T0, "low"),
            ("c", 1, "OVER_SPEED ", T0, "HIGH"), ("d", 1, None, None, "CRITICAL")]
    df = frame(spark, rows, "_id string, vehicle_id bigint, alert_type string, ts string, severity string")
    got = {r[0]: list(r[2]) for r in rows_of(validation_report(df, alert_rules()))}
    assert got == {"a": [], "b": ["alert_type", "severity"], "c": ["alert_type"],
                   "d": ["alert_type", "ts", "severity"]}


def test_flatten_keeps_arrays_whole(spark):
    df = spark.createDataFrame([((1,), [1, 2])], "a struct<b:int>, c array<int>")
    out = flatten_structs(df)
    assert out.columns == ["a.b", "c"] and rows_of(out) == [(1, (1, 2))]


def test_infer_timestamps_only_when_whole_column_parses(spark):
    df = spark.createDataFrame([("2024-01-02", "2024-01-02", "1234"), (None, "x", "2024-01-02")],
                               "good string, mixed string, year string")
    out = infer_timestamps(df)
    types = dict(out.dtypes)
    assert types == {"good": "timestamp_ntz", "mixed": "string", "year": "string"}


def test_infer_timestamps_reads_zones_as_utc(spark):
    rows = [("2026-04-30T12:00:00Z", "2026-04-30 12:00", "2026-04-30T12:00:00Z", "2026-02-30", "2026-04-30T12:00+99:00"),
            ("2026-05-01T01:30:00.5+05:30", None, "2026-04-30T12:00:00", "2026-02-28", None)]
    out = infer_timestamps(spark.createDataFrame(rows, "`a.zone` string, plain string, mixed string, unreal string, far string"))
    assert [t for _, t in out.dtypes] == ["timestamp_ntz", "timestamp_ntz", "string", "string", "string"]
    assert [str(r[0]) for r in out.collect()] == ["2026-04-30 12:00:00", "2026-04-30 20:00:00.500000"]


def test_pivot_mean_drops_null_keys_and_values(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 3.0), (None, "x", 9.0), ("b", "y", None)],
                               "r string, c string, v double")
    out = pivot_mean(df, "r", "c", "v")
    assert out.columns == ["r", "x"] and rows_of(out) == [("a", 2.0)]


def test_hierarchy_children_sum_to_parents(spark):
    rows = [("R1", "OUT", "VALID", 1.0), ("R1", "OUT", "USED", 2.0), ("R1", None, "VALID", 4.0),
            (None, "IN", "VALID", 8.0)]
    df = spark.createDataFrame(rows, "route string, dir string, status string, amount double")
    out = {(r[0], r[1], r[2], r[3]): r[4] for r in rows_of(hierarchy_totals(df, ["route", "dir", "status"],
                                                                            {"amount": "sum"}))}
    assert out[(1, "R1", None, None)] == 7.0
    assert out[(2, "R1", "OUT", None)] == 3.0 and out[(2, "R1", None, None)] == 4.0
    assert out[(1, None, None, None)] == 8.0
    assert sum(v for k, v in out.items() if k[0] == 3) == sum(v for k, v in out.items() if k[0] == 1) == 15.0


def test_time_fields_ignore_the_session_zone(spark):
    from fleetdeck.functions.time import epoch_micros, minute_of

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:15.250000",)], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("t"))
        row = df.select(minute_of("t").alias("m"), epoch_micros("t").alias("e")).first()
        assert row.m.isoformat() == "2026-03-08T02:30:00"
        assert row.e == 1772937015250000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = spark.createDataFrame([("2026-03-08 02:30:15.250000",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    assert utc.select(epoch_micros("t").alias("e")).first().e == 1772937015250000


def test_loop_routes_can_count_each_ticket_once(spark):
    route_stop = spark.createDataFrame([(1, 1, 0), (1, 3, 1), (1, 1, 2), (1, 3, 3)],
                                       "route_id bigint, stop_id bigint, seq_in_route int")
    route = spark.createDataFrame([(1, "Loop")], "route_id bigint, route_name string")
    trip = frame(spark, [(5, 1, 10, "PLANNED", "OUT", "2026-05-01 08:00:00")], TRIP)
    vehicle = frame(spark, [(10, "P", "M", 10, 0, 0.0, 0.0, T0)], VEHICLE)
    tickets = frame(spark, [(5, 1, 1, "VALID", Decimal("1"), T0), (5, 2, 2, "VALID", Decimal("1"), T0)], TICKET)
    got = rows_of(riders.available_trips(trip, route, vehicle, route_stop, tickets, 1, 3, as_of=T0,
                                         count_seats_once=True))
    assert [r[-1] for r in got] == [8]
    pairs = rows_of(riders.stop_pair_availability(trip, route, vehicle, route_stop, tickets, as_of=T0))
    assert sorted(pairs) == [(1, 3, 1, 4), (3, 1, 1, 8)]
