"""Approximate, sampled, learned and written results, checked against exact
brute-force computations, held-out bounds or round trips."""

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetdeck.plans import congestion, ingest, planning, quality, saved, telemetry
from fleetdeck.sources.tables import FleetTables
from tests.sqlcheck import assert_matches, run_sql

T0 = "2026-04-30 12:00:00"


def _valid(d):
    return run_sql(d, telemetry.VALID_TELEMETRY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, exact = run_sql(d, "SELECT t.route_id, COUNT(DISTINCT k.user_id) FROM ticket k JOIN trip t "
                          "ON t.trip_id = k.trip_id GROUP BY 1")
    got = {r[0]: r[1] for r in planning.distinct_riders_per_route_approx_job(spark, d).collect()}
    assert set(got) == {r[0] for r in exact}
    for route, n in exact:
        assert abs(got[route] - n) <= 0.05 * n
    _, exact = run_sql(d, "SELECT CAST(ts AS DATE), COUNT(DISTINCT vehicle_id) FROM vehicle_telemetry "
                          "WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1")
    got = {r[0]: r[1] for r in telemetry.distinct_vehicles_per_day_approx_job(spark, d).collect()}
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_speed_quantiles_are_near_target_ranks(spark, sf001):
    cols, rows = _valid(sf001)
    speeds = pd.DataFrame(rows, columns=cols).groupby("vehicle_id")["speed"].apply(sorted).to_dict()
    for r in telemetry.speed_quantiles_approx_job(spark, sf001).collect():
        values = speeds[r["vehicle_id"]]
        assert r["readings"] == len(values)
        slack = max(1, 0.01 * len(values))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= slack + 1


def test_heavy_hitters_cover_the_share(spark, sf001):
    _, counts = run_sql(sf001, "SELECT vehicle_id, COUNT(*) FROM vehicle_telemetry WHERE vehicle_id IS NOT NULL "
                               "GROUP BY 1")
    total = sum(n for _, n in counts)
    got = {r[0]: r[1] for r in telemetry.heavy_hitter_vehicles_job(spark, sf001).collect()}
    exact = dict(counts)
    assert {v for v, n in counts if n >= 0.01 * total} <= set(got)
    assert all(exact[v] >= 0.009 * total and abs(got[v] - exact[v]) <= 0.001 * total for v in got)


def test_sample_is_repeatable_and_within_bounds(spark, sf001):
    t = FleetTables(spark, sf001).vehicle_telemetry
    a = telemetry.telemetry_sample(t, 0.1, seed=3)
    b = telemetry.telemetry_sample(t.repartition(7), 0.1, seed=3)
    ids = sorted(r[0] for r in a.select("_id").collect())
    assert ids == sorted(r[0] for r in b.select("_id").collect())
    assert len(ids) == len(set(ids))
    cols, rows = _valid(sf001)
    valid = pd.DataFrame(rows, columns=cols)
    kept = pd.DataFrame(a.collect(), columns=a.columns)
    assert set(kept["_id"]) <= set(valid["_id"])
    for vehicle, n in valid.groupby("vehicle_id").size().items():
        k = int((kept["vehicle_id"] == vehicle).sum())
        assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    other = telemetry.telemetry_sample(t, 0.1, seed=4).select("_id").collect()
    assert sorted(r[0] for r in other) != ids


def test_congestion_forecast_equals_shrunk_hourly_means(spark, sf001):
    got = congestion.congestion_forecast_job(spark, sf001)
    assert got.columns == ["segment_id", "forecast_ts", "hour_of_day", "forecast_cf", "samples"]
    want_sql = """
    WITH h AS (SELECT * FROM road_congestion_ts WHERE segment_id IS NOT NULL AND congestion_fact IS NOT NULL
               AND congestion_fact >= 0 AND ts <= TIMESTAMP '2026-04-30 12:00:00'),
    s AS (SELECT segment_id, AVG(congestion_fact) m FROM h GROUP BY 1),
    p AS (SELECT segment_id, hour(ts) hr, SUM(congestion_fact) hs, COUNT(*) n FROM h GROUP BY 1, 2),
    g AS (SELECT s.segment_id, TIMESTAMP '2026-04-30 13:00:00' + INTERVAL (i) HOUR AS forecast_ts FROM s,
          range(6) r(i))
    SELECT g.segment_id, g.forecast_ts, CAST(hour(g.forecast_ts) AS INTEGER) AS hour_of_day,
           (COALESCE(p.hs, 0) + 30 * s.m) / (COALESCE(p.n, 0) + 30) AS forecast_cf,
           CAST(COALESCE(p.n, 0) AS BIGINT) AS samples
    FROM g JOIN s ON s.segment_id = g.segment_id LEFT JOIN p ON p.segment_id = g.segment_id
      AND p.hr = hour(g.forecast_ts)
    """
    assert_matches(got, sf001, want_sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_congestion_forecast_holds_up_on_held_out_hours(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = FleetTables(spark, d).road_congestion_ts
    cut = "2026-04-29 12:00:00"
    actual = (t.where(F.col("segment_id").isNotNull() & F.col("congestion_fact").isNotNull()
                      & (F.col("ts") >= F.lit("2026-04-29 13:00:00").cast("timestamp_ntz"))
                      & (F.col("ts") < F.lit("2026-04-29 19:00:00").cast("timestamp_ntz")))
              .groupBy("segment_id", F.hour("ts").alias("hour_of_day")).agg(F.avg("congestion_fact").alias("y")))

    def mae(prior):
        f = congestion.congestion_forecast(t, prior_samples=prior, as_of=cut)
        return actual.join(f, ["segment_id", "hour_of_day"]).agg(F.avg(F.abs(F.col("y") - F.col("forecast_cf")))).first()[0]

    shrunk, raw, flat = mae(30), mae(0), mae(1e12)
    assert shrunk <= raw and shrunk <= 1.05 * flat
def test_ridership_forecast_equals_shrunk_weekday_means(spark, sf001):
    got = planning.ridership_forecast_job(spark, sf001)
    want_sql = """
    WITH d AS (
      SELECT t.route_id, CAST(k.purchase_time AS DATE) AS day, COUNT(*) AS n
      FROM ticket k JOIN trip t ON t.trip_id = k.trip_id
      WHERE k.status IS NOT NULL AND k.status <> 'REFUNDED'
        AND k.purchase_time < TIMESTAMP '2026-04-30 00:00:00'
      GROUP BY 1, 2
    ), o AS (
      SELECT r.route_id, CAST(g.day AS DATE) AS day, COALESCE(d.n, 0) AS n
      FROM (SELECT route_id, MIN(day) AS start FROM d GROUP BY 1) r,
           generate_series(r.start, DATE '2026-04-29', INTERVAL 1 DAY) g(day)
      LEFT JOIN d ON d.route_id = r.route_id AND d.day = CAST(g.day AS DATE)
    ), w AS (SELECT route_id, isodow(day) % 7 + 1 AS wd, SUM(n) AS s, COUNT(*) AS c FROM o GROUP BY 1, 2),
    m AS (SELECT route_id, SUM(s) / SUM(c) AS m FROM w GROUP BY 1),
    h AS (SELECT m.route_id, m.m, CAST(DATE '2026-05-01' + INTERVAL (i) DAY AS DATE) AS day FROM m, range(7) x(i))
    SELECT h.route_id, h.day, (COALESCE(w.s, 0) + 4 * h.m) / (COALESCE(w.c, 0) + 4) AS forecast_tickets,
           CAST(COALESCE(w.c, 0) AS BIGINT) AS days
    FROM h LEFT JOIN w ON w.route_id = h.route_id AND w.wd = isodow(h.day) % 7 + 1
    """
    assert_matches(got, sf001, want_sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ridership_forecast_holds_up_on_held_out_days(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = FleetTables(spark, d)
    cut = "2026-04-23 12:00:00"
    sold = (t.ticket.where(F.col("status").isNotNull() & (F.col("status") != "REFUNDED"))
            .where((F.col("purchase_time") >= F.lit("2026-04-24").cast("timestamp_ntz"))
                   & (F.col("purchase_time") < F.lit("2026-04-30").cast("timestamp_ntz")))
            .join(t.trip.select("trip_id", "route_id"), "trip_id")
            .groupBy("route_id", F.to_date("purchase_time").alias("day")).agg(F.count("*").alias("y")))

    def mae(prior):
        f = planning.ridership_forecast(t.ticket, t.trip, horizon_days=6, prior_days=prior, as_of=cut)
        joined = f.join(sold, ["route_id", "day"], "left").fillna(0, ["y"])
        return joined.agg(F.avg(F.abs(F.col("y") - F.col("forecast_tickets")))).first()[0]

    shrunk, raw, flat = mae(4), mae(0), mae(1e12)
    assert shrunk <= raw * 1.02 and shrunk <= 1.05 * flat


def test_planted_faults_rank_highest_among_anomaly_scores(spark, sf001):
    raw = FleetTables(spark, sf001).vehicle_telemetry
    faults = spark.createDataFrame(  # made up for the test: impossible readings of a known, an unknown and no vehicle
        [("hot", 1, 9e5), ("new", -5, 9e5), ("none", None, 9e5)], "_id string, vehicle_id bigint, temp double"
    ).selectExpr("_id", "vehicle_id", "timestamp_ntz'2026-04-30 10:00:00' ts", "30d speed", "temp", "60d battery",
                 "0d lon", "0d lat")
    got = telemetry.telemetry_anomaly_scores(raw.unionByName(faults))
    assert got.count() == raw.count() + 3
    top = got.orderBy(F.col("anomaly_score").desc_nulls_last()).limit(3).collect()
    assert {r["_id"] for r in top} == {"hot", "new", "none"}


def test_anomaly_scores_measure_from_the_vehicles_median(spark):
    speeds = [10.0, 20.0, 30.0, 40.0, 50.0]
    rows = [(f"r{i}", 1, s, 20.0 + i, 50.0 + i) for i, s in enumerate(speeds)]
    made = spark.createDataFrame(rows, "_id string, vehicle_id bigint, speed double, temp double, battery double")
    made = made.selectExpr("_id", "vehicle_id", "timestamp_ntz'2026-04-30 10:00:00' ts", "speed", "temp", "battery",
                           "0d lon", "0d lat")
    got = {r["_id"]: r["speed_z"] for r in telemetry.telemetry_anomaly_scores(made).collect()}
    assert got["r2"] == 0 and math.isclose(got["r4"], 20 * 1.349 / 20) and math.isclose(got["r0"], -got["r4"])


def test_ingest_writes_are_rerunnable_and_strict_mode_refuses(spark, odd):
    raw = FleetTables(spark, odd).vehicle_telemetry
    work = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        good, held = ingest.store_telemetry(raw, work + "/ok", work + "/bad", "today")
        ok, bad = good.read(), held.read()
        assert ok.count() + bad.count() == raw.count()
        assert "day" in ok.columns and "violations" in bad.columns and "violations" not in ok.columns
    with pytest.raises(ingest.RejectedRowsError):
        ingest.store_telemetry(raw, work + "/strict_ok", work + "/strict_bad", "today", strict=True)
    assert not os.path.exists(work + "/strict_ok")


def test_saved_query_runs_by_name_with_parameters(spark, sf001):
    out = tempfile.mkdtemp(prefix="saved-") + "/r"
    df = saved.run_saved_query(spark, sf001, "congested_segments", {"threshold": 2.0}, T0, out)
    assert_matches(df, sf001, "SELECT * FROM road_segment WHERE congestion_fact > 2.0")
    with pytest.raises(KeyError):
        saved.run_saved_query(spark, sf001, "no_such_report")
    users = FleetTables(spark, sf001).users
    got = saved.run_sql(spark, "SELECT COUNT(*) AS n FROM {u} WHERE card_balance < :low", {"low": 0}, u=users)
    assert got.first()["n"] == users.where("card_balance < 0").count()


def test_alert_store_is_rerunnable(spark, odd):
    raw = FleetTables(spark, odd).vehicle_alerts
    work = tempfile.mkdtemp(prefix="alerts-")
    for _ in range(2):
        good, held = ingest.store_alerts(raw, work + "/ok", work + "/bad", "today")
        ok, bad = good.read(), held.read()
        assert ok.count() + bad.count() == raw.count()
        assert set(ok.columns) == set(raw.columns) | {"day"}
    assert_matches(ok.select(*raw.columns), odd, "SELECT * FROM vehicle_alerts WHERE vehicle_id IS NOT NULL "
                   "AND ts IS NOT NULL AND alert_type IN ('OVER_SPEED', 'HIGH_TEMP', 'HARSH_BRAKE', 'BATTERY_LOW') "
                   "AND severity IN ('LOW', 'MEDIUM', 'HIGH')")


def test_ticket_load_reports_removed_repeats(spark, odd):
    tickets = FleetTables(spark, odd).ticket
    path = tempfile.mkdtemp(prefix="tickets-") + "/ticket"
    removed = quality.store_tickets(tickets, path)
    _, rows = run_sql(odd, "SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ticket)) FROM ticket")
    assert removed == rows[0][0] and removed > 0
    assert_matches(spark.read.parquet(path), odd, quality.TICKET_LOAD_SQL)
