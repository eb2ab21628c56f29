import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetdeck.streaming import alerts, jobs
from fleetdeck.streaming.sources import stream_table
from tests.sqlcheck import assert_matches, rows_of, run_sql

CASES = {
    "telemetry_stream_ingest": (jobs.telemetry_stream_ingest_job, jobs.TELEMETRY_STREAM_INGEST_SQL),
    "telemetry_window_stats_stream": (jobs.telemetry_window_stats_stream_job, jobs.TELEMETRY_WINDOW_STATS_STREAM_SQL),
    "congestion_alert_stream": (alerts.congestion_alert_stream_job, jobs.CONGESTION_ALERT_STREAM_SQL),
    "alert_counts_stream": (jobs.alert_counts_stream_job, jobs.ALERT_COUNTS_STREAM_SQL),
    "sensor_latest_state_stream": (jobs.sensor_latest_state_stream_job, jobs.SENSOR_LATEST_STATE_STREAM_SQL),
    "door_open_alarm_stream": (alerts.door_open_alarm_stream_job, jobs.DOOR_OPEN_ALARM_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_result_equals_batch(spark, odd, name):
    job, sql = CASES[name]
    assert_matches(job(spark, odd), odd, sql)


def _split_table(src: str, dest: str, name: str, parts: int) -> list[str]:
    """Cut one table file into ``parts`` files, in reverse order so late rows come first."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(table.num_rows - (i + 1) * step if i < parts - 1 else 0,
                            step if i < parts - 1 else table.num_rows - (parts - 1) * step)
        files.append(os.path.join(dest, f"{name}-{i:03d}.parquet"))
        pq.write_table(chunk, files[-1])
    return files


def test_window_stats_survive_stop_and_restart(spark, sf001):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    files = _split_table(os.path.join(sf001, "vehicle_telemetry.parquet"), staging + "/all", "t", 6)
    live = staging + "/vehicle_telemetry.parquet"
    os.makedirs(live)
    # First run sees half of the files, then stops.
    for f in files[:3]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    q = jobs.start_partials(stream_table(spark, staging, "vehicle_telemetry", 1), jobs.telemetry_window_partial,
                            work + "/out", work + "/cp")
    q.awaitTermination()
    # The rest arrives; a restarted query with the same checkpoint picks up only the new files.
    for f in files[3:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    q = jobs.start_partials(stream_table(spark, staging, "vehicle_telemetry", 1), jobs.telemetry_window_partial,
                            work + "/out", work + "/cp")
    q.awaitTermination()
    # A third run with nothing new changes nothing.
    q = jobs.start_partials(stream_table(spark, staging, "vehicle_telemetry", 1), jobs.telemetry_window_partial,
                            work + "/out", work + "/cp")
    q.awaitTermination()
    assert_matches(jobs.telemetry_window_stats(spark, work + "/out"), sf001, jobs.TELEMETRY_WINDOW_STATS_STREAM_SQL)


def test_ingest_stream_is_exactly_once_across_restarts(spark, sf001):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    files = _split_table(os.path.join(sf001, "vehicle_telemetry.parquet"), staging + "/all", "t", 4)
    live = staging + "/vehicle_telemetry.parquet"
    os.makedirs(live)
    for batch in (files[:1], files[1:3], [], files[3:]):
        for f in batch:
            os.link(f, os.path.join(live, os.path.basename(f)))
        jobs.start_telemetry_ingest(stream_table(spark, staging, "vehicle_telemetry", 1),
                                    work + "/ok", work + "/bad", work + "/cp").awaitTermination()
    assert_matches(jobs.ingested_telemetry(spark, work + "/ok"), sf001, jobs.TELEMETRY_STREAM_INGEST_SQL)
    bad = spark.read.parquet(work + "/bad")
    total = spark.read.parquet(os.path.join(sf001, "vehicle_telemetry.parquet")).count()
    assert bad.count() + jobs.ingested_telemetry(spark, work + "/ok").count() == total
    assert all(len(r.violations) > 0 for r in bad.select("violations").collect())


def test_late_sensor_reading_never_replaces_newer(spark):
    # Readings made up for the test: the newer one comes in the first batch,
    # an older one for the same sensor arrives later.
    staging = tempfile.mkdtemp(prefix="state-src-")
    work = tempfile.mkdtemp(prefix="state-")
    live = staging + "/sensor_reading.parquet"
    os.makedirs(live)
    schema = pa.schema([("_id", pa.string()), ("sensor_id", pa.int64()), ("ts", pa.timestamp("us")),
                        ("value", pa.float64())])

    def drop(name, rows):
        cols = list(zip(*[(i, k, dt.datetime.fromisoformat(t), v) for i, k, t, v in rows]))
        pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(live, name))

    def run():
        jobs.start_sensor_state(stream_table(spark, staging, "sensor_reading", 1), work + "/state",
                                work + "/cp").awaitTermination()

    drop("a.parquet", [("a", 1, "2026-04-30 11:00:00", 7.0), ("x", 2, "2026-04-30 09:00:00", 1.0)])
    run()
    drop("b.parquet", [("b", 1, "2026-04-30 10:00:00", 5.0), ("y", 2, "2026-04-30 10:00:00", 2.0)])
    run()
    got = sorted(rows_of(jobs.sensor_latest_state(spark, work + "/state")))
    assert got == [(1, 7.0, "2026-04-30T11:00:00"), (2, 2.0, "2026-04-30T10:00:00")]


def test_decided_congestion_alerts_leave_out_recent_windows(spark, odd):
    work = tempfile.mkdtemp(prefix="congestion-")
    jobs.start_partials(stream_table(spark, odd, "road_congestion_ts"), jobs.congestion_window_partial,
                        work + "/p", work + "/cp").awaitTermination()
    every = {(r[0], r[1]) for r in rows_of(jobs.congestion_alerts(spark, work + "/p"))}
    decided = {(r[0], r[1]) for r in rows_of(jobs.congestion_alerts(spark, work + "/p", decided_after_minutes=60))}
    _, newest = run_sql(odd, "SELECT MAX(ts) FROM road_congestion_ts WHERE segment_id IS NOT NULL "
                             "AND congestion_fact IS NOT NULL")
    limit = (newest[0][0] - dt.timedelta(minutes=65)).isoformat()
    assert decided == {k for k in every if k[1] <= limit} and decided < every


@pytest.mark.parametrize("table, start, book, sql", [
    ("road_congestion_ts", alerts.start_congestion_alerts, alerts.congestion_alert_book, jobs.CONGESTION_ALERT_STREAM_SQL),
    ("door_status", alerts.start_door_alarms, alerts.door_alarm_book, jobs.DOOR_OPEN_ALARM_STREAM_SQL),
])
def test_alerts_are_corrected_and_none_is_lost_or_repeated(spark, odd, tmp_path, monkeypatch, table, start, book, sql):
    monkeypatch.setattr(alerts, "BATCHES_KEPT", 2)
    files = _split_table(os.path.join(odd, f"{table}.parquet"), str(tmp_path / "all"), "t", 4)
    live, work = tmp_path / f"{table}.parquet", str(tmp_path / "work")
    live.mkdir()
    stands = {}
    for batch, file in enumerate(files):  # the newest rows come first, and the query stops after each file
        os.link(file, live / os.path.basename(file))
        start(stream_table(spark, str(tmp_path), table, 1), work, work + "/checkpoint").awaitTermination()
        alert_book = book(spark, work)
        for row in alert_book.changes(batch).collect():
            key = tuple(row[k] for k in alert_book.keys)
            assert (row.change == "raised") == (key not in stands)  # neither given twice nor changed unseen
            stands[key] = tuple(row[v] for v in alert_book.values)
            if row.change == "withdrawn":
                del stands[key]
        assert {tuple(r)[: len(alert_book.keys)] for r in alert_book.standing().collect()} == set(stands)
    assert stands
    assert_matches(alert_book.standing(), odd, sql)


def test_an_open_door_raises_its_alarm_when_time_has_passed(spark, tmp_path):
    # Door records made up for the test.
    live, work = tmp_path / "door_status.parquet", str(tmp_path / "work")
    live.mkdir()
    start = dt.datetime(2026, 4, 30, 12)
    for k, (vehicle, status, seconds, expected) in enumerate([
        (1, "OPEN", 0, {}), (2, "CLOSED", 600, {}), (2, "CLOSED", 601, {1: "raised"}), (1, "CLOSED", 700, {1: "corrected"}), (1, "closed ", 30, {1: "withdrawn"}),
    ]):
        rows = {"_id": [f"{k}"], "vehicle_id": [vehicle], "door": ["FRONT"], "status": [status], "ts": [start + dt.timedelta(seconds=seconds)]}
        pq.write_table(pa.table(rows), live / f"{k}.parquet")
        alerts.start_door_alarms(stream_table(spark, str(tmp_path), "door_status", 1), work, work + "/checkpoint").awaitTermination()
        assert {r.vehicle_id: r.change for r in alerts.door_alarm_book(spark, work).changes(k).collect()} == expected
