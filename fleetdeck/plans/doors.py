"""Vehicle doors: current state, open sessions and openings while moving.

Door and status labels arrive with stray case and white space (``'open'``,
``'Front '``), so they are compared trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import job_as_of, ts_literal
from fleetdeck.functions.text import normalized
from fleetdeck.functions.time import seconds_between
from fleetdeck.operators.asof import asof_join
from fleetdeck.operators.latest import latest_per_key
from fleetdeck.operators.sequence import count_before
from fleetdeck.plans.telemetry import VALID_TELEMETRY_SQL, valid_telemetry
from fleetdeck.sources.tables import FleetTables


def door_events(door_status: DataFrame) -> DataFrame:
    """Door records with vehicle, door, status and time present and a status of
    OPEN or CLOSED after normalising; ``door`` and ``status`` normalised."""
    return (
        door_status.where(
            F.col("vehicle_id").isNotNull() & F.col("door").isNotNull() & F.col("status").isNotNull()
            & F.col("ts").isNotNull()
        )
        .select("_id", "vehicle_id", normalized("door").alias("door"), normalized("status").alias("status"), "ts")
        .where(F.col("status").isin("OPEN", "CLOSED"))
    )


def door_current_state(door_status: DataFrame, as_of=None) -> DataFrame:
    """Newest OPEN/CLOSED record of every vehicle door at or before ``as_of``."""
    events = door_events(door_status).where(F.col("ts") <= ts_literal(as_of))
    latest = latest_per_key(events, ["vehicle_id", "door"], "ts", ["_id"], ["status"])
    return latest.select("vehicle_id", "door", "status", F.col("ts").alias("since"), "_id")


def door_open_sessions(door_status: DataFrame) -> DataFrame:
    """Open sessions per vehicle door: from an OPEN record not preceded by an
    OPEN to the first CLOSED record after it (NULL if none).

    Records are numbered by how many CLOSED records precede them (by ts, then
    ``_id``); each number's records are some OPENs ended by at most one
    CLOSED, so a session is a group of that number.  The prefix count runs in
    parallel over time buckets, and the sessions are a hash aggregate.
    """
    return sessions_of_events(door_events(door_status))


def sessions_of_events(events: DataFrame) -> DataFrame:
    """As :func:`door_open_sessions`, from records that :func:`door_events` prepared."""
    counted = count_before(
        events, ["vehicle_id", "door"], ["ts", "_id"], "ts", F.col("status") == "CLOSED", "_closed_before"
    )
    sessions = (
        counted.groupBy("vehicle_id", "door", "_closed_before")
        .agg(
            F.min(F.when(F.col("status") == "OPEN", F.col("ts"))).alias("opened_at"),
            F.max(F.when(F.col("status") == "CLOSED", F.col("ts"))).alias("closed_at"),
        )
        .where(F.col("opened_at").isNotNull())
    )
    return sessions.select(
        "vehicle_id", "door", "opened_at", "closed_at", seconds_between("opened_at", "closed_at").alias("open_seconds")
    )


def door_open_while_moving(door_status: DataFrame, telemetry: DataFrame, within_seconds: float = 60,
                           moving_speed: float = 5) -> DataFrame:
    """Door openings whose vehicle's latest valid reading in the preceding
    ``within_seconds`` shows a speed above ``moving_speed``."""
    openings = door_status.where(
        F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull() & (normalized("status") == "OPEN")
    ).select("_id", "vehicle_id", "door", "ts")
    matched = asof_join(
        openings, valid_telemetry(telemetry), "vehicle_id", "ts", "ts", within_seconds, "_id", ["speed"],
        prefix="reading_",
    )
    return matched.where(F.col("reading_speed") > F.lit(moving_speed)).select(
        "_id", "vehicle_id", "door", "ts", F.col("reading_speed").alias("speed"), "reading_ts"
    )


# ---------------------------------------------------------------- saved runs

def door_current_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return door_current_state(FleetTables(spark, tables_dir).door_status, as_of=job_as_of(spark))


def door_open_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return door_open_sessions(FleetTables(spark, tables_dir).door_status)


def door_open_while_moving_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return door_open_while_moving(t.door_status, t.vehicle_telemetry)


# ------------------------------------------------ reference SQL (DuckDB dialect)

_NORM = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

DOOR_EVENTS_SQL = f"""
SELECT _id, vehicle_id, {_NORM.format(c='door')} AS door, {_NORM.format(c='status')} AS status, ts
FROM door_status
WHERE vehicle_id IS NOT NULL AND door IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL
  AND {_NORM.format(c='status')} IN ('OPEN', 'CLOSED')
"""

DOOR_CURRENT_STATE_SQL = f"""
WITH e AS ({DOOR_EVENTS_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, door ORDER BY ts DESC, _id DESC) AS rn
  FROM e WHERE ts <= TIMESTAMP '2026-04-30 12:00:00'
)
SELECT vehicle_id, door, status, ts AS since, _id FROM r WHERE rn = 1
"""

DOOR_OPEN_SESSIONS_SQL = f"""
WITH e AS ({DOOR_EVENTS_SQL}), o AS (
  SELECT *, lag(status) OVER (PARTITION BY vehicle_id, door ORDER BY ts, _id) AS prev FROM e
), s AS (
  SELECT o.vehicle_id, o.door, o.ts AS opened_at,
         (SELECT MIN(c.ts) FROM e c WHERE c.vehicle_id = o.vehicle_id AND c.door = o.door AND c.status = 'CLOSED'
            AND (c.ts > o.ts OR (c.ts = o.ts AND c._id > o._id))) AS closed_at
  FROM o WHERE o.status = 'OPEN' AND (o.prev IS NULL OR o.prev <> 'OPEN')
)
SELECT vehicle_id, door, opened_at, closed_at, epoch_us(closed_at - opened_at) / 1e6 AS open_seconds FROM s
"""

DOOR_OPEN_WHILE_MOVING_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), o AS (
  SELECT _id, vehicle_id, door, ts FROM door_status
  WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND {_NORM.format(c='status')} = 'OPEN'
), m AS (
  SELECT o._id, o.vehicle_id, o.door, o.ts, v.speed, v.ts AS reading_ts,
         row_number() OVER (PARTITION BY o._id ORDER BY v.ts DESC, v._id DESC) AS rn
  FROM o JOIN v ON v.vehicle_id = o.vehicle_id AND v.ts BETWEEN o.ts - INTERVAL 60 SECOND AND o.ts
)
SELECT _id, vehicle_id, door, ts, speed, reading_ts FROM m WHERE rn = 1 AND speed > 5
"""
