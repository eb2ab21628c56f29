"""Alerts that a stream raises, corrects and withdraws while data arrives.

Every micro-batch looks only at the windows or doors that its rows concern, compares
what it finds with the alerts that stand, and writes the differences.  A batch that is
repeated after a failure writes the same differences in place of the first ones, so no
alert is lost or given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdeck.plans.doors import door_events, sessions_of_events
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.streaming.jobs import finish, trigger
from fleetdeck.streaming.sources import stream_table

# After so many batches a log keeps only its newest row per key.
BATCHES_KEPT = 50


class KeyedLog:
    """A stored table to which batches add rows; the newest batch's row of a key counts."""

    def __init__(self, spark: SparkSession, path: str, keys: str, values: str):
        self.keys = [field.split()[0] for field in keys.split(", ")]
        self.table = StoredTable(spark, path, f"{keys}, {values}, batch BIGINT")

    def newest(self, before: int | None = None) -> DataFrame:
        """The row that counts of each key, if only batches ``before`` a number are read."""
        rows = self.table.read()
        rows = rows if before is None else rows.where(F.col("batch") < before)
        others = [c for c in self.table.schema.names if c not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "batch").alias("row")).select(*self.keys, "row.*")

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write a batch's rows; the same batch again takes their place."""
        if len(self.table.loads()) >= BATCHES_KEPT:  # earlier batches are complete and never repeated
            self.table.replace(self.newest(before=batch), f"before batch {batch}")
        self.table.load(rows.withColumn("batch", F.lit(batch)), f"batch {batch}")


class AlertBook(KeyedLog):
    """The log of alerts: each row says whether an alert was ``raised``, ``corrected`` or ``withdrawn``."""

    def __init__(self, spark: SparkSession, path: str, keys: str, values: str):
        super().__init__(spark, path, keys, f"{values}, change STRING")
        self.values = [field.split()[0] for field in values.split(", ")]

    def standing(self, before: int | None = None) -> DataFrame:
        """The alerts that stand, with their newest values."""
        return self.newest(before).where("change <> 'withdrawn'").select(*self.keys, *self.values)

    def changes(self, batch: int) -> DataFrame:
        """What a batch raised, corrected and withdrew."""
        return self.table.read().where(F.col("batch") == batch).drop("batch")

    def update(self, found: DataFrame, batch: int) -> None:
        """Compare ``found`` (keys, values and whether each is an ``alert``) with the alerts
        that stood before this batch and write what changed.  Keys not found stay as they are."""
        stood = self.standing(before=batch).select(*self.keys, F.struct(*self.values).alias("stood"))
        change = (
            F.when(F.col("alert") & F.col("stood").isNull(), "raised")
            .when(F.col("alert") & ~F.struct(*self.values).eqNullSafe(F.col("stood")), "corrected")
            .when(~F.col("alert") & F.col("stood").isNotNull(), "withdrawn")
        )
        changed = found.join(stood, self.keys, "left").withColumn("change", change).where("change IS NOT NULL")
        self.add(changed.select(*self.keys, *self.values, "change"), batch)


# --------------------------------------------------------------- congestion

def congestion_alert_book(spark: SparkSession, path: str) -> AlertBook:
    return AlertBook(spark, path, "segment_id BIGINT, window_start TIMESTAMP_NTZ", "avgCF DOUBLE, samples BIGINT")


def start_congestion_alerts(stream: DataFrame, path: str, checkpoint: str, threshold: float = 1.8,
                            available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep alerts for road segments whose mean factor in a 5-minute UTC window is above ``threshold``.

    Spark's state store holds the running mean of every window, as rows count however
    late they are, and hands on the windows that a batch changed.
    """
    book = congestion_alert_book(stream.sparkSession, path)
    known = stream.where(F.col("segment_id").isNotNull() & F.col("congestion_fact").isNotNull() & F.col("ts").isNotNull())
    windows = known.groupBy("segment_id", F.window("ts", "5 minutes").start.alias("window_start")).agg(
        F.avg("congestion_fact").alias("avgCF"), F.count("*").alias("samples")
    )

    def write(changed: DataFrame, batch: int) -> None:
        book.update(changed.withColumn("alert", F.col("avgCF") > threshold), batch)

    writer = windows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


# --------------------------------------------------------------------- doors

_DOOR = "vehicle_id BIGINT, door STRING"


def door_alarm_book(spark: SparkSession, path: str) -> AlertBook:
    return AlertBook(spark, f"{path}/alarms", f"{_DOOR}, opened_at TIMESTAMP_NTZ", "closed_at TIMESTAMP_NTZ")


def start_door_alarms(stream: DataFrame, path: str, checkpoint: str, limit_seconds: float = 600,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep alarms for doors that stay open longer than ``limit_seconds``.

    A door that is not closed raises its alarm as soon as any record is more than the
    limit newer than its opening.  The state of a door is its records and, derived from
    them, its long and unfinished openings; a batch reads and renews only those of the
    doors that it has records of.
    """
    spark = stream.sparkSession
    records = StoredTable(spark, f"{path}/records", f"_id STRING, {_DOOR}, status STRING, ts TIMESTAMP_NTZ", cluster_by=["vehicle_id"])
    clock = KeyedLog(spark, f"{path}/clock", "name STRING", "newest TIMESTAMP_NTZ")
    openings = KeyedLog(spark, f"{path}/openings", _DOOR, "sessions ARRAY<STRUCT<opened_at: TIMESTAMP_NTZ, closed_at: TIMESTAMP_NTZ>>")
    book = door_alarm_book(spark, path)
    limit = F.make_dt_interval(secs=F.lit(float(limit_seconds)))

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            events = door_events(batch)
            records.load(events, f"batch {number}")
            newest = clock.newest(before=number).select("newest").unionByName(batch.select(F.col("ts").alias("newest")))
            clock.add(newest.agg(F.max("newest").alias("newest")).select(F.lit("newest record").alias("name"), "newest"), number)
            doors = events.select("vehicle_id", "door").distinct()
            sessions = sessions_of_events(records.read().join(doors, ["vehicle_id", "door"], "left_semi"))
            lasting = sessions.where(F.col("closed_at").isNull() | (F.col("opened_at") + limit < F.col("closed_at")))
            listed = lasting.groupBy("vehicle_id", "door").agg(F.collect_list(F.struct("opened_at", "closed_at")).alias("sessions"))
            openings.add(doors.join(listed, ["vehicle_id", "door"], "left"), number)
        finally:
            batch.unpersist()
        now = clock.newest().select("newest").first()
        known = openings.newest().select("vehicle_id", "door", F.inline("sessions"))
        late = F.col("closed_at").isNotNull() | (F.col("opened_at") + limit < F.lit(now and now.newest))
        alarms = known.where(late).withColumn("alert", F.lit(True))
        gone = book.standing(before=number).join(alarms, book.keys, "left_anti").withColumn("alert", F.lit(False))
        book.update(alarms.unionByName(gone), number)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


# ---------------------------------------------------------------- saved runs

def congestion_alert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all congestion measurements and return the alerts that stand."""
    work = scratch_dir(spark, "congestion-alerts")
    finish(start_congestion_alerts(stream_table(spark, tables_dir, "road_congestion_ts"), f"{work}/alerts", f"{work}/checkpoint"))
    return congestion_alert_book(spark, f"{work}/alerts").standing()


def door_open_alarm_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all door records and return the alarms that stand."""
    work = scratch_dir(spark, "door-alarms")
    finish(start_door_alarms(stream_table(spark, tables_dir, "door_status"), work, f"{work}/checkpoint"))
    return door_alarm_book(spark, work).standing()
