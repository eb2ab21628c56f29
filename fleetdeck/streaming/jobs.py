"""Streaming jobs: ingest, windowed statistics and latest state.

Each ``start_*`` function starts a query from a streaming DataFrame and
returns the ``StreamingQuery``; a trigger of ``available_now`` processes what
is there and stops, otherwise the query runs continuously.  The matching
result function reads what the query has written so far.  The ``*_job``
functions run a query to the end over a table folder in a fresh working
folder under the checkpoint root and return its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdeck.functions.time import day_of
from fleetdeck.operators.latest import latest_per_key
from fleetdeck.operators.validation import alert_rules, split_valid, telemetry_rules, accepted_rows
from fleetdeck.plans.telemetry import TELEMETRY_COLUMNS
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.tables import TABLE_SCHEMAS
from fleetdeck.streaming.sources import stream_table


def trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to ``out_path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


def read_partials(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All committed partials under ``out_path`` (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(out_path).select(*[c.split()[0] for c in schema.split(", ")])
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------- telemetry ingest

def start_telemetry_ingest(stream: DataFrame, accepted_path: str, quarantine_path: str, checkpoint: str,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append valid readings to a table partitioned by ``day`` (and the
    micro-batch that delivered them) and rejected readings, with their
    violations, to a quarantine table partitioned by micro-batch.

    One query reads the stream once: each micro-batch is persisted for its two
    writes.  Writes replace only the partitions of their own batch (dynamic
    partition overwrite), so a batch replayed after a failure lands exactly
    once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted, rejected = split_valid(batch, telemetry_rules())
            (
                accepted.withColumn("day", day_of("ts"))
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch_id")
                .parquet(accepted_path)
            )
            (
                rejected.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine_path)
            )
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


def ingested_telemetry(spark: SparkSession, accepted_path: str) -> DataFrame:
    """The accepted telemetry the stream has committed."""
    schema = TABLE_SCHEMAS["vehicle_telemetry"] + ", day DATE, batch_id BIGINT"
    return read_partials(spark, accepted_path, schema).select(*TELEMETRY_COLUMNS)


# ------------------------------------------------------ windowed statistics

TELEMETRY_WINDOW_PARTIAL = "vehicle_id BIGINT, window_start TIMESTAMP_NTZ, n BIGINT, speed_sum DOUBLE, " \
    "speed_n BIGINT, temp_max DOUBLE"


def telemetry_window_partial(batch: DataFrame) -> DataFrame:
    return (
        accepted_rows(batch, telemetry_rules())
        .groupBy("vehicle_id", F.window("ts", "5 minutes").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("speed").alias("speed_sum"),
            F.count("speed").alias("speed_n"),
            F.max("temp").alias("temp_max"),
        )
    )


def telemetry_window_stats(spark: SparkSession, out_path: str) -> DataFrame:
    """Per vehicle and 5-minute UTC window: readings, mean speed, highest temperature."""
    return (
        read_partials(spark, out_path, TELEMETRY_WINDOW_PARTIAL)
        .groupBy("vehicle_id", "window_start")
        .agg(
            F.sum("n").cast("bigint").alias("readings"),
            (F.sum("speed_sum") / F.sum("speed_n")).alias("avg_speed"),
            F.max("temp_max").alias("max_temp"),
        )
    )


CONGESTION_WINDOW_PARTIAL = "segment_id BIGINT, window_start TIMESTAMP_NTZ, cf_sum DOUBLE, n BIGINT, max_ts TIMESTAMP_NTZ"


def congestion_window_partial(batch: DataFrame) -> DataFrame:
    return (
        batch.where(F.col("segment_id").isNotNull() & F.col("congestion_fact").isNotNull() & F.col("ts").isNotNull())
        .groupBy("segment_id", F.window("ts", "5 minutes").start.alias("window_start"))
        .agg(F.sum("congestion_fact").alias("cf_sum"), F.count(F.lit(1)).alias("n"), F.max("ts").alias("max_ts"))
    )


def congestion_alerts(spark: SparkSession, out_path: str, threshold: float = 1.8,
                      decided_after_minutes: float | None = None) -> DataFrame:
    """Segments and 5-minute windows whose mean factor is above ``threshold``.

    By default every window counts every row received so far, however late.
    With ``decided_after_minutes``, only windows that ended at least that long
    before the newest measurement seen are returned: the alerts a dispatcher
    can act on as decided, while later rows still update the full view.
    """
    partials = read_partials(spark, out_path, CONGESTION_WINDOW_PARTIAL)
    alerts = (
        partials.groupBy("segment_id", "window_start")
        .agg((F.sum("cf_sum") / F.sum("n")).alias("avgCF"), F.sum("n").cast("bigint").alias("samples"))
        .where(F.col("avgCF") > F.lit(threshold))
    )
    if decided_after_minutes is None:
        return alerts
    newest = partials.agg(F.max("max_ts")).scalar()
    decided = F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= newest - F.make_dt_interval(
        secs=F.lit(float(decided_after_minutes) * 60.0)
    )
    return alerts.where(decided)


ALERT_HOUR_PARTIAL = "window_start TIMESTAMP_NTZ, alert_type STRING, n BIGINT"


def alert_hour_partial(batch: DataFrame) -> DataFrame:
    return (
        accepted_rows(batch, alert_rules())
        .groupBy(F.window("ts", "1 hour").start.alias("window_start"), "alert_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def alert_hour_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Valid alerts per UTC hour and type."""
    return (
        read_partials(spark, out_path, ALERT_HOUR_PARTIAL)
        .groupBy("window_start", "alert_type")
        .agg(F.sum("n").cast("bigint").alias("cnt"))
    )


# -------------------------------------------------------------- latest state

SENSOR_STATE_PARTIAL = "sensor_id BIGINT, ts TIMESTAMP_NTZ, _id STRING, value DOUBLE"


def sensor_state_partial(batch: DataFrame) -> DataFrame:
    return latest_per_key(batch, ["sensor_id"], "ts", ["_id"], ["value"])


def _state_version(spark: SparkSession, state_path: str, version: int) -> DataFrame:
    """State as of a batch; before the first batch it is empty.  Raises when a
    version that must exist is missing, rather than starting again from nothing."""
    if version < 0:
        return spark.createDataFrame([], SENSOR_STATE_PARTIAL)
    if not _exists(spark, f"{state_path}/version={version}/_SUCCESS"):
        raise RuntimeError(f"{state_path} holds no complete version {version}; restore it before going on")
    return spark.read.schema(SENSOR_STATE_PARTIAL).parquet(f"{state_path}/version={version}")


def _versions(spark: SparkSession, state_path: str) -> list[int]:
    """Completely written state versions, from the folder names (no data is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names
                  if n.startswith("version=") and _exists(spark, f"{state_path}/{n}/_SUCCESS"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def start_sensor_state(stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep the latest reading per sensor as a table upserted by micro-batch.

    Batch ``n`` merges its newest reading per sensor into state version
    ``n - 1`` (a newer time wins; an older late reading never replaces the
    state) and writes the whole state, one row per sensor, as version ``n``.
    A replayed batch rewrites the same version from the same inputs.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = _state_version(spark, state_path, batch_id - 1)
        merged = latest_per_key(previous.unionByName(sensor_state_partial(batch)), ["sensor_id"], "ts", ["_id"],
                                ["value"])
        merged.write.mode("overwrite").parquet(f"{state_path}/version={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


def sensor_latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest committed state version: latest reading per sensor."""
    versions = _versions(spark, state_path)
    state = _state_version(spark, state_path, versions[-1] if versions else -1)
    return state.select("sensor_id", F.col("value").alias("lastValue"), F.col("ts").alias("lastTime"))


# ---------------------------------------------------------------- saved runs

def _run_partials(spark: SparkSession, tables_dir: str, table: str, purpose: str,
                  partial: Callable[[DataFrame], DataFrame]) -> str:
    work = scratch_dir(spark, purpose)
    finish(start_partials(stream_table(spark, tables_dir, table), partial, f"{work}/partials", f"{work}/checkpoint"))
    return f"{work}/partials"


def telemetry_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw telemetry through validation into a day-partitioned table
    (rejects to quarantine) and return the accepted rows it stored, each once."""
    work = scratch_dir(spark, "telemetry-stream-ingest")
    finish(start_telemetry_ingest(stream_table(spark, tables_dir, "vehicle_telemetry"), f"{work}/telemetry",
                                   f"{work}/quarantine", f"{work}/checkpoint"))
    return ingested_telemetry(spark, f"{work}/telemetry")


def telemetry_window_stats_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and 5-minute UTC window: readings, mean speed and highest
    temperature of valid telemetry, maintained from the telemetry stream."""
    out = _run_partials(spark, tables_dir, "vehicle_telemetry", "telemetry-window-stats", telemetry_window_partial)
    return telemetry_window_stats(spark, out)


def alert_counts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of valid vehicle alerts by type, maintained from the alert stream."""
    out = _run_partials(spark, tables_dir, "vehicle_alerts", "alert-counts", alert_hour_partial)
    return alert_hour_counts(spark, out)


def sensor_latest_state_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of every sensor, maintained from readings arriving in any order."""
    work = scratch_dir(spark, "sensor-latest-state")
    finish(start_sensor_state(stream_table(spark, tables_dir, "sensor_reading"), f"{work}/state",
                               f"{work}/checkpoint"))
    return sensor_latest_state(spark, f"{work}/state")


# ------------------------------------------------ reference SQL (DuckDB dialect)
# Once the whole table has streamed through, each job's result equals these
# batch queries.

_VALID_TELEMETRY = """
SELECT * FROM vehicle_telemetry
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
  AND speed IS NOT NULL AND NOT isnan(speed) AND speed BETWEEN 0 AND 120
  AND temp IS NOT NULL AND NOT isnan(temp) AND temp >= -20
  AND battery IS NOT NULL AND NOT isnan(battery) AND battery BETWEEN 0 AND 100
  AND lon IS NOT NULL AND NOT isnan(lon) AND lon BETWEEN -180 AND 180
  AND lat IS NOT NULL AND NOT isnan(lat) AND lat BETWEEN -90 AND 90
"""

TELEMETRY_STREAM_INGEST_SQL = f"""
SELECT _id, vehicle_id, ts, speed, temp, battery, lon, lat FROM ({_VALID_TELEMETRY})
"""

TELEMETRY_WINDOW_STATS_STREAM_SQL = f"""
SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, COUNT(*) AS readings,
       AVG(speed) AS avg_speed, MAX(temp) AS max_temp
FROM ({_VALID_TELEMETRY}) GROUP BY 1, 2
"""

CONGESTION_ALERT_STREAM_SQL = """
SELECT segment_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, AVG(congestion_fact) AS "avgCF",
       COUNT(*) AS samples
FROM road_congestion_ts WHERE segment_id IS NOT NULL AND congestion_fact IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING AVG(congestion_fact) > 1.8
"""

ALERT_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', ts) AS window_start, alert_type, COUNT(*) AS cnt FROM vehicle_alerts
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
  AND alert_type IN ('OVER_SPEED', 'HIGH_TEMP', 'HARSH_BRAKE', 'BATTERY_LOW')
  AND severity IN ('LOW', 'MEDIUM', 'HIGH')
GROUP BY 1, 2
"""

SENSOR_LATEST_STATE_STREAM_SQL = """
SELECT sensor_id, value AS "lastValue", ts AS "lastTime" FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC NULLS LAST, _id DESC NULLS LAST) AS rn
  FROM sensor_reading
) WHERE rn = 1
"""

DOOR_OPEN_ALARM_STREAM_SQL = """
WITH e AS (
  SELECT _id, vehicle_id, upper(regexp_replace(door, '^\\s+|\\s+$', '', 'g')) AS door,
         upper(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status, ts
  FROM door_status
  WHERE vehicle_id IS NOT NULL AND door IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL
), f AS (SELECT * FROM e WHERE status IN ('OPEN', 'CLOSED')),
o AS (SELECT *, lag(status) OVER (PARTITION BY vehicle_id, door ORDER BY ts, _id) AS prev FROM f),
s AS (
  SELECT o.vehicle_id, o.door, o.ts AS opened_at,
         (SELECT MIN(c.ts) FROM f c WHERE c.vehicle_id = o.vehicle_id AND c.door = o.door AND c.status = 'CLOSED'
            AND (c.ts > o.ts OR (c.ts = o.ts AND c._id > o._id))) AS closed_at
  FROM o WHERE o.status = 'OPEN' AND (o.prev IS NULL OR o.prev <> 'OPEN')
)
SELECT vehicle_id, door, opened_at, closed_at FROM s
WHERE epoch_us(closed_at - opened_at) / 1e6 > 600
   OR (closed_at IS NULL AND opened_at < (SELECT MAX(ts) FROM door_status) - INTERVAL 600 SECOND)
"""
