"""The dispatchers' live board: every vehicle's newest reading, open doors and recent alerts.

Each of the three sources is a stream of its own, with its own state and checkpoint, so
one that falls behind or stops holds up none of the others.  A batch renews only the
vehicles it has rows of; the board is put together when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdeck.functions.clock import cutoff, job_as_of, ts_literal
from fleetdeck.operators.latest import latest_per_key
from fleetdeck.plans.alerts import valid_alerts
from fleetdeck.plans.doors import DOOR_CURRENT_STATE_SQL, door_current_state
from fleetdeck.plans.telemetry import LATEST_TELEMETRY_PER_VEHICLE_SQL, latest_telemetry_per_vehicle
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.streaming.alerts import KeyedLog
from fleetdeck.streaming.jobs import finish, trigger
from fleetdeck.streaming.sources import stream_table


class LiveBoard:
    """The board kept under ``path``.

    ``as_of`` is its present; None stands for the current time, taken anew for every
    batch and every look.  Rows stamped later than that are taken for faulty and left
    out.  Alerts count for ``hours``.
    """

    def __init__(self, spark: SparkSession, path: str, as_of=None, hours: float = 24):
        self.path, self.as_of, self.hours = path, as_of, hours
        self.readings = KeyedLog(
            spark, f"{path}/readings", "vehicle_id BIGINT", "ts TIMESTAMP_NTZ, _id STRING, lon DOUBLE, lat DOUBLE, speed DOUBLE, battery DOUBLE"
        )
        self.doors = KeyedLog(spark, f"{path}/doors", "vehicle_id BIGINT, door STRING", "since TIMESTAMP_NTZ, _id STRING, status STRING")
        self.alerts = KeyedLog(spark, f"{path}/alerts", "vehicle_id BIGINT, ts TIMESTAMP_NTZ", "alerts BIGINT")

    # ------------------------------------------------------------- writing

    def add_readings(self, batch: DataFrame, number: int) -> None:
        self._renew(self.readings, latest_telemetry_per_vehicle(batch, self.as_of), "ts", number)

    def add_doors(self, batch: DataFrame, number: int) -> None:
        self._renew(self.doors, door_current_state(batch, self.as_of), "since", number)

    def add_alerts(self, batch: DataFrame, number: int) -> None:
        counts = self._recent(valid_alerts(batch)).groupBy("vehicle_id", "ts").agg(F.count("*").alias("alerts"))
        together = self._with_known(self.alerts, counts, number)
        self.alerts.add(together.groupBy("vehicle_id", "ts").agg(F.sum("alerts").alias("alerts")), number)

    def _renew(self, log: KeyedLog, rows: DataFrame, time_col: str, number: int) -> None:
        """Keep the newer of what is known and what arrived."""
        log.add(latest_per_key(self._with_known(log, rows, number), log.keys, time_col, ["_id"]), number)

    @staticmethod
    def _with_known(log: KeyedLog, rows: DataFrame, number: int) -> DataFrame:
        """``rows`` and what earlier batches left for their keys.  This batch's own rows,
        if it is repeated after a failure, are not read, so nothing counts twice."""
        columns = [c for c in log.table.schema.names if c != "batch"]
        known = log.newest(before=number).select(*columns)
        return known.join(rows.select(*log.keys).distinct(), log.keys, "left_semi").select(*columns).unionByName(rows.select(*columns))

    def _recent(self, alerts: DataFrame) -> DataFrame:
        return alerts.where((F.col("ts") >= cutoff(self.as_of, hours=self.hours)) & (F.col("ts") <= ts_literal(self.as_of)))

    def start(self, telemetry: DataFrame, door_status: DataFrame, alerts: DataFrame, available_now: bool = True,
              interval: str = "10 seconds") -> list[StreamingQuery]:
        """Start one query per stream.  Started again on the same path, they go on where they stopped."""
        parts = {"readings": (telemetry, self.add_readings), "doors": (door_status, self.add_doors), "alerts": (alerts, self.add_alerts)}
        return [
            trigger(
                stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{self.path}/checkpoints/{name}"), available_now, interval
            ).start()
            for name, (stream, add) in parts.items()
        ]

    # ------------------------------------------------------------- reading

    def read(self) -> DataFrame:
        """One row per vehicle with a reading, a door record or a recent alert."""
        shown = ["lon", "lat", "speed", "battery"]
        parts = [
            self.readings.newest().select("vehicle_id", F.struct("ts", *shown).alias("seen")),
            self.doors.newest().select("vehicle_id", (F.col("status") == "OPEN").cast("bigint").alias("open")),
            self._recent(self.alerts.newest()).select("vehicle_id", "alerts"),
        ]
        rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        board = rows.groupBy("vehicle_id").agg(
            F.max("seen").alias("seen"), F.coalesce(F.sum("open"), F.lit(0)).alias("open_doors"), F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts")
        )
        return board.select("vehicle_id", F.col("seen.ts").alias("last_seen"), *[f"seen.{c}" for c in shown], "open_doors", "alerts")


def live_fleet_board_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all readings, door records and alerts onto a new board and return it."""
    board = LiveBoard(spark, scratch_dir(spark, "live-board"), job_as_of(spark))
    for query in board.start(*[stream_table(spark, tables_dir, name) for name in ("vehicle_telemetry", "door_status", "vehicle_alerts")]):
        finish(query)
    return board.read()


# ------------------------------------------------ reference SQL (DuckDB dialect)

LIVE_FLEET_BOARD_SQL = f"""
WITH seen AS ({LATEST_TELEMETRY_PER_VEHICLE_SQL}), doors AS ({DOOR_CURRENT_STATE_SQL}), opened AS (
  SELECT vehicle_id, COUNT(*) FILTER (status = 'OPEN') AS n FROM doors GROUP BY vehicle_id
), recent AS (
  SELECT vehicle_id, COUNT(*) AS n FROM vehicle_alerts
  WHERE vehicle_id IS NOT NULL AND alert_type IN ('OVER_SPEED', 'HIGH_TEMP', 'HARSH_BRAKE', 'BATTERY_LOW') AND severity IN ('LOW', 'MEDIUM', 'HIGH')
    AND ts BETWEEN TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2026-04-30 12:00:00'
  GROUP BY vehicle_id
), v AS (SELECT vehicle_id FROM seen UNION SELECT vehicle_id FROM opened UNION SELECT vehicle_id FROM recent)
SELECT v.vehicle_id, seen.ts AS last_seen, lon, lat, speed, battery, COALESCE(opened.n, 0) AS open_doors, COALESCE(recent.n, 0) AS alerts
FROM v LEFT JOIN seen USING (vehicle_id) LEFT JOIN opened USING (vehicle_id) LEFT JOIN recent USING (vehicle_id)
"""
