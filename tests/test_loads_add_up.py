"""A later load adds to the stored tables; rerunning it changes nothing."""

import datetime as dt

from fleetdeck.plans import ingest
from fleetdeck.sources.timeseries import series_layout, stored_series

ALERT = "_id string, vehicle_id long, alert_type string, ts timestamp_ntz, severity string"


def alerts(spark, first, days):
    rows = [(f"{k:024x}", 1, "OVER_SPEED" if k % 3 else "UNKNOWN", dt.datetime(2026, 4, day), "LOW")
            for k, day in enumerate(days, first)]
    return spark.createDataFrame(rows, ALERT)


def test_alerts_of_an_earlier_day_stay(spark, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    ingest.store_alerts(alerts(spark, 0, [28, 28, 28]), good, bad, load="a")
    for _ in range(2):  # the second load brings a late row for the first day, and runs twice
        ingest.store_alerts(alerts(spark, 3, [29, 28, 29]), good, bad, load="b")
        stored = sorted((int(r._id, 16), r.ts.day) for r in ingest.stored_measurements(spark, good, ALERT).read().collect())
        assert stored == [(1, 28), (2, 28), (4, 28), (5, 29)]
        assert sorted(int(r._id, 16) for r in ingest.stored_quarantine(spark, bad, ALERT).read().collect()) == [0, 3]


def test_series_of_an_earlier_load_stay(spark, tmp_path):
    series = stored_series(spark, str(tmp_path / "series"), "sensor_id long, ts timestamp_ntz, value double", "sensor_id")
    for load, day in (("a", 28), ("b", 29), ("b", 29)):
        rows = spark.createDataFrame([(1, dt.datetime(2026, 4, day), 2.0)], "sensor_id long, ts timestamp_ntz, value double")
        series.load(series_layout(rows, "sensor_id", "ts", ["value"]), load)
    assert sorted(r.day.day for r in series.read().collect()) == [28, 29]
