"""The telemetry rules agree with a plain-Python reading of them on random
values clustered around every bound (values made up for the test)."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetdeck.operators.validation import telemetry_rules, validation_report

EDGES = [-180.0, -90.0, -20.0, 0.0, 100.0, 120.0, 90.0, 180.0]
near = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from(EDGES),
    st.sampled_from(EDGES).flatmap(lambda e: st.floats(e - 1.0, e + 1.0, allow_nan=False)),
    st.floats(-1000.0, 1000.0, allow_nan=False),
)
row = st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.booleans(), near, near, near, near, near)


def expected(vehicle_id, has_ts, speed, temp, battery, lon, lat):
    def ok(v, low, high):
        return v is not None and not math.isnan(v) and (low is None or v >= low) and (high is None or v <= high)

    checks = [("vehicle_id", vehicle_id is not None), ("ts", has_ts), ("speed", ok(speed, 0, 120)),
              ("temp", ok(temp, -20, None)), ("battery", ok(battery, 0, 100)), ("lon", ok(lon, -180, 180)),
              ("lat", ok(lat, -90, 90))]
    return [name for name, good in checks if not good]


@settings(max_examples=20, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_rules_match_plain_reading(spark, rows):
    data = [(f"{i:04d}", r[0], "2026-04-30 12:00:00" if r[1] else None, *r[2:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        data, "_id string, vehicle_id bigint, ts string, speed double, temp double, battery double, lon double, "
              "lat double",
    ).selectExpr("_id", "vehicle_id", "cast(ts as timestamp_ntz) ts", "speed", "temp", "battery", "lon", "lat")
    got = {r["_id"]: (r["accepted"], list(r["violations"])) for r in validation_report(df, telemetry_rules()).collect()}
    for (i, r) in enumerate(rows):
        want = expected(*r)
        assert got[f"{i:04d}"] == (not want, want)
