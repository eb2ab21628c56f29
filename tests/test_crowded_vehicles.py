"""Vehicles with very many rows within a few minutes: no join pairs all of them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetdeck.plans import alerts, doors, trips

T0 = dt.datetime(2026, 4, 30, 12)
ROWS = 600


@pytest.fixture
def fixed_plans(spark):
    was = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", was)


def rows_and_most_joined(df):
    """The result, and the most rows that any one of its joins gave out."""
    rows, most, nodes = df.collect(), 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        if "Join" in node.nodeName():
            most = max(most, node.metrics().apply("numOutputRows").value())
    return rows, most


def each_tenth_second(spark):
    """``ROWS`` moments of one minute, a tenth of a second apart."""
    ts = F.lit(T0) + F.make_dt_interval(secs=(F.col("id") / 10).cast("decimal(18,6)"))
    return spark.range(ROWS).select(F.format_string("%04d", "id").alias("_id"), "id", F.lit(1).cast("long").alias("vehicle_id"), ts.cast("timestamp_ntz").alias("ts"))


def readings(spark):
    return each_tenth_second(spark).select(
        "_id", "vehicle_id", "ts", (F.col("id") % 100).cast("double").alias("speed"), F.lit(20.0).alias("temp"),
        (100 - F.col("id") / 10).alias("battery"), (F.col("id") / 10).alias("lon"), F.lit(47.0).alias("lat"),
    )


def test_trips_of_one_vehicle_at_the_same_time(spark, fixed_plans):
    begun = each_tenth_second(spark)
    run = begun.select(F.col("id").alias("trip_id"), F.col("ts").alias("departed_at"), F.lit(T0 + dt.timedelta(minutes=2)).cast("timestamp_ntz").alias("arrived_at"))
    trip = begun.select(F.col("id").alias("trip_id"), F.lit(1).cast("long").alias("route_id"), "vehicle_id")
    rows, most = rows_and_most_joined(trips.trip_telemetry_summary(run, trip, readings(spark)))
    assert {r.trip_id: r.readings for r in rows} == {k: ROWS - k for k in range(ROWS)}
    assert all(r.battery_used == pytest.approx((ROWS - 1 - r.trip_id) / 10) for r in rows)
    assert most < ROWS * 60  # all pairs would be 180,300


def test_alerts_and_doors_take_one_reading_each(spark, fixed_plans):
    raised = each_tenth_second(spark).withColumns({"alert_type": F.lit("OVER_SPEED"), "severity": F.lit("LOW")})
    rows, most = rows_and_most_joined(alerts.alert_locations(raised, readings(spark)))
    assert {r["_id"]: r.lon for r in rows} == {f"{k:04}": k / 10 for k in range(ROWS)}
    assert most <= ROWS

    opened = each_tenth_second(spark).withColumns({"door": F.lit("FRONT"), "status": F.lit("OPEN")})
    rows, most = rows_and_most_joined(doors.door_open_while_moving(opened, readings(spark)))
    assert {r["_id"]: r.speed for r in rows} == {f"{k:04}": float(k % 100) for k in range(ROWS) if k % 100 > 5}
    assert most <= ROWS
