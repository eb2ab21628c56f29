"""Vehicle telemetry: per-vehicle views, rollups, clean-up, episodes and sketches.

"Valid telemetry" is always the rows the telemetry ingest rules accept (see
``fleetdeck.operators.validation.telemetry_rules``), applied as a filter so
the rules reach the scan as far as Parquet can take them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetdeck.functions.clock import as_of_value, cutoff, job_as_of, ts_literal
from fleetdeck.functions.text import normalized
from fleetdeck.functions.time import day_of, epoch_micros, minute_of, seconds_between, time_bucket, utc_hour
from fleetdeck.operators.filters import filter_since
from fleetdeck.operators.latest import latest_per_key
from fleetdeck.operators.reshape import pivot_mean
from fleetdeck.operators.sequence import count_before
from fleetdeck.operators.skew import join_facts
from fleetdeck.operators.topk import nan_low
from fleetdeck.operators.validation import accepted_rows, telemetry_rules
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables

TELEMETRY_COLUMNS = ["_id", "vehicle_id", "ts", "speed", "temp", "battery", "lon", "lat"]
NAN = float("nan")


def valid_telemetry(telemetry: DataFrame) -> DataFrame:
    """Telemetry rows that pass every declared rule, columns as stored."""
    return accepted_rows(telemetry, telemetry_rules())


# ------------------------------------------------------ per-vehicle look-backs

def max_temp_per_vehicle(telemetry: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Hottest reading per vehicle since ``as_of - hours`` (rows as stored).
    NaN ranks below every number, as in the document store: it is the answer
    only when a vehicle sent nothing else."""
    numbers = F.max(F.when(~F.isnan("temp"), F.col("temp")))
    return (
        filter_since(telemetry, "ts", as_of, hours=hours)
        .groupBy("vehicle_id")
        .agg(F.coalesce(numbers, F.max("temp")).alias("max_temp"))
        .orderBy(nan_low("max_temp").desc_nulls_last())
    )


def min_battery_per_vehicle(telemetry: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Emptiest battery reading per vehicle since ``as_of - hours`` (rows as
    stored); NaN ranks below every number, so it wins when present."""
    return (
        filter_since(telemetry, "ts", as_of, hours=hours)
        .groupBy("vehicle_id")
        .agg(
            F.when(F.bool_or(F.isnan("battery")), F.lit(NAN)).otherwise(F.min("battery")).alias("min_battery")
        )
        .orderBy(nan_low("min_battery").asc_nulls_first())
    )


def avg_speed_per_vehicle(telemetry: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Plain mean speed per vehicle since ``as_of - hours``, fastest first."""
    return (
        filter_since(telemetry, "ts", as_of, hours=hours)
        .groupBy("vehicle_id")
        .agg(F.avg("speed").alias("avg_speed"))
        .orderBy(F.col("avg_speed").desc_nulls_last())
    )


# ------------------------------------------------------------- latest state

def latest_telemetry_per_vehicle(telemetry: DataFrame, as_of=None) -> DataFrame:
    """Newest valid reading of every vehicle at or before ``as_of`` (ties to the
    greater ``_id``), all columns as stored."""
    candidates = valid_telemetry(telemetry).where(F.col("ts") <= ts_literal(as_of))
    latest = latest_per_key(candidates, ["vehicle_id"], "ts", ["_id"])
    return latest.select(*TELEMETRY_COLUMNS)


def stale_vehicles(vehicle: DataFrame, telemetry: DataFrame, minutes: float = 30, as_of=None) -> DataFrame:
    """Vehicles whose last valid reading (at or before ``as_of``) is older than
    ``as_of - minutes``, or that never sent one."""
    seen = (
        valid_telemetry(telemetry)
        .where(F.col("ts") <= ts_literal(as_of))
        .groupBy("vehicle_id")
        .agg(F.max("ts").alias("last_seen"))
    )
    return (
        vehicle.select("vehicle_id", "plate")
        .join(seen, "vehicle_id", "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff(as_of, minutes=minutes)))
    )


def vehicle_position_merge(vehicle: DataFrame, telemetry: DataFrame, as_of=None) -> DataFrame:
    """The vehicle table with position and update time advanced to each
    vehicle's newest valid reading at or before ``as_of``, when that reading is
    newer than what is stored.  One row per vehicle row."""
    latest = latest_telemetry_per_vehicle(telemetry, as_of).select(
        "vehicle_id", F.col("ts").alias("_r_ts"), F.col("lon").alias("_r_lon"), F.col("lat").alias("_r_lat")
    )
    newer = F.col("_r_ts").isNotNull() & (F.col("updated_at").isNull() | (F.col("_r_ts") > F.col("updated_at")))
    return vehicle.join(latest, "vehicle_id", "left").select(
        "vehicle_id",
        "plate",
        "model",
        "max_capacity",
        "current_load",
        F.when(newer, F.col("_r_lon")).otherwise(F.col("lon")).alias("lon"),
        F.when(newer, F.col("_r_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(newer, F.col("_r_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def merge_vehicle_positions(vehicles: StoredTable, telemetry: DataFrame, as_of=None) -> DataFrame:
    """Advance the stored vehicle table to the newest valid positions and return it.
    Readers see the old rows until all new ones are written; a rerun with the same
    inputs gives the same rows."""
    vehicles.replace(vehicle_position_merge(vehicles.read(), telemetry, as_of), f"positions at {as_of_value(as_of)}")
    return vehicles.read()


# ------------------------------------------------------------------ rollups

def telemetry_minute_rollup(telemetry: DataFrame) -> DataFrame:
    """Valid telemetry downsampled to one row per vehicle and UTC minute."""
    return (
        valid_telemetry(telemetry)
        .groupBy("vehicle_id", minute_of("ts").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.max("temp").alias("max_temp"),
            F.min("battery").alias("min_battery"),
        )
    )


def vehicle_daily_summary(telemetry: DataFrame, alerts: DataFrame, doors: DataFrame) -> DataFrame:
    """Daily health sheet per vehicle from valid telemetry, alerts and door records.

    Each source is reduced to one row per (vehicle, day) first; the three are
    then stacked and combined in a single aggregation - an outer join of the
    three without three shuffles of full-size data.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("double")
    tel = (
        valid_telemetry(telemetry)
        .groupBy("vehicle_id", day_of("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.max("temp").alias("max_temp"),
            F.min("battery").alias("min_battery"),
        )
        .select("vehicle_id", "day", "readings", "avg_speed", "max_temp", "min_battery",
                zero.alias("alerts"), zero.alias("door_opens"))
    )
    alr = (
        alerts.where(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("vehicle_id", day_of("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select("vehicle_id", "day", zero.alias("readings"), none.alias("avg_speed"), none.alias("max_temp"),
                none.alias("min_battery"), "alerts", zero.alias("door_opens"))
    )
    dor = (
        doors.where(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("vehicle_id", day_of("ts").alias("day"))
        .agg(F.count_if(normalized("status") == "OPEN").alias("door_opens"))
        .select("vehicle_id", "day", zero.alias("readings"), none.alias("avg_speed"), none.alias("max_temp"),
                none.alias("min_battery"), zero.alias("alerts"), "door_opens")
    )
    return (
        tel.unionByName(alr)
        .unionByName(dor)
        .groupBy("vehicle_id", "day")
        .agg(
            F.sum("readings").cast("bigint").alias("readings"),
            F.max("avg_speed").alias("avg_speed"),
            F.max("max_temp").alias("max_temp"),
            F.min("min_battery").alias("min_battery"),
            F.sum("alerts").cast("bigint").alias("alerts"),
            F.sum("door_opens").cast("bigint").alias("door_opens"),
        )
    )


def speed_heatmap(telemetry: DataFrame, days: float = 7, as_of=None) -> DataFrame:
    """Mean valid speed per vehicle and UTC hour of day since ``as_of - days``,
    one column ``h00``..``h23`` per hour.  The 24 hours are given to ``pivot``,
    so no extra pass discovers them."""
    hours = list(range(24))
    recent = filter_since(valid_telemetry(telemetry), "ts", as_of, days=days).withColumn("hour", utc_hour("ts"))
    wide = pivot_mean(recent, "vehicle_id", "hour", "speed", hours)
    return wide.select("vehicle_id", *[F.col(str(h)).alias(f"h{h:02d}") for h in hours])


def telemetry_clock_faults(telemetry: DataFrame, as_of=None, past_days: float = 365, future_hours: float = 24
                           ) -> DataFrame:
    """Per vehicle, readings whose device clock is implausible: stamped more
    than ``past_days`` before ``as_of`` (a clock reset to 1970, say) or more
    than ``future_hours`` after it.  Such readings fall out of every look-back
    window or land in the wrong day, so devices that send them need service.
    Vehicles without faulty readings are absent."""
    moment = as_of_value(as_of)
    too_old = F.col("ts") < cutoff(moment, days=past_days)
    too_new = F.col("ts") > ts_literal(moment + dt.timedelta(hours=future_hours))
    return (
        telemetry.where(F.col("vehicle_id").isNotNull() & (too_old | too_new))
        .groupBy("vehicle_id")
        .agg(
            F.count_if(too_old).alias("too_old"),
            F.count_if(too_new).alias("too_new"),
            F.min("ts").alias("earliest_ts"),
            F.max("ts").alias("latest_ts"),
        )
    )


# ------------------------------------------------------------- clean-up

def telemetry_dedup(telemetry: DataFrame) -> DataFrame:
    """Drop readings resent under a new ``_id``: rows equal in every other
    column (NULL equal to NULL, NaN to NaN) keep the copy with the smallest
    ``_id``, all columns as stored.

    A ``row_number() == 1`` per group of copies: Spark plans it with a group
    limit before the shuffle, groups of copies are a few rows each however
    skewed the vehicles are, and the kept row is the stored row itself.
    """
    body = ["vehicle_id", "ts", "speed", "temp", "battery", "lon", "lat"]
    first = F.row_number().over(Window.partitionBy(*body).orderBy(F.col("_id").asc_nulls_last()))
    return telemetry.withColumn("_copy", first).where(F.col("_copy") == 1).select(*TELEMETRY_COLUMNS)


# --------------------------------------------------------- sequences in time

def telemetry_gaps(telemetry: DataFrame, gap_minutes: float = 10) -> DataFrame:
    """Silent periods: consecutive distinct valid reading times of a vehicle
    more than ``gap_minutes`` apart, over the whole history.

    Two times in one bucket as wide as the limit are never further apart than
    the limit, so only the first and last time of each vehicle and bucket
    matter: readings are reduced to those before the shuffle, and each bucket
    is compared with the vehicle's bucket before it.
    """
    ends = (
        valid_telemetry(telemetry)
        .groupBy("vehicle_id", time_bucket("ts", max(gap_minutes, 0) * 60.0).alias("_bucket"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("_last"))
    )
    before = F.lag("_last").over(Window.partitionBy("vehicle_id").orderBy("_bucket"))
    gap = seconds_between("gap_start", "gap_end")
    return (
        ends.withColumn("gap_start", before)
        .where(gap > F.lit(gap_minutes * 60.0))
        .select("vehicle_id", "gap_start", "gap_end", gap.alias("gap_seconds"))
    )


def derived_overspeed_events(telemetry: DataFrame, speed_limit: float) -> DataFrame:
    """Over-speed episodes: maximal runs of consecutive valid readings (by ts,
    then ``_id``) with speed above ``speed_limit``.

    Readings that share the count of at-or-below-limit readings before them
    form one run, so episodes fall out of a parallel prefix count and a hash
    aggregate; no vehicle's history is sorted in one task.
    """
    valid = valid_telemetry(telemetry).select("_id", "vehicle_id", "ts", "speed")
    counted = count_before(valid, ["vehicle_id"], ["ts", "_id"], "ts", F.col("speed") <= F.lit(speed_limit), "_run")
    return (
        counted.where(F.col("speed") > F.lit(speed_limit))
        .groupBy("vehicle_id", "_run")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count(F.lit(1)).alias("readings"),
            F.max("speed").alias("max_speed"),
        )
        .drop("_run")
    )


def battery_drain_rate(telemetry: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Least-squares line of battery against time per vehicle over valid
    readings in ``[as_of - hours, as_of]``: slope in percent per hour and the
    fitted level at ``as_of``.  Vehicles with fewer than two distinct times are
    left out.  Uses Spark's numerically stable co-moment aggregates."""
    moment = as_of_value(as_of)
    t = (epoch_micros("ts") - epoch_micros(ts_literal(moment))) / F.lit(3_600_000_000.0)
    fitted = (
        filter_since(valid_telemetry(telemetry), "ts", moment, hours=hours)
        .where(F.col("ts") <= ts_literal(moment))
        .withColumn("t", t)
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.covar_pop("t", "battery") / F.var_pop("t")).alias("slope_per_hour"),
            F.avg("t").alias("_mt"),
            F.avg("battery").alias("_mb"),
            (F.min("ts") < F.max("ts")).alias("_spread"),
        )
    )
    return fitted.where("_spread").select(
        "vehicle_id",
        "readings",
        "slope_per_hour",
        (F.col("_mb") - F.col("slope_per_hour") * F.col("_mt")).alias("battery_at_as_of"),
    )


# ------------------------------------------------------ sampling and sketches

def telemetry_sample(telemetry: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each valid reading independently with probability ``fraction``.

    The coin is a 64-bit hash of ``_id`` and ``seed``, so the same inputs and
    seed give the same sample however the data is partitioned or re-run.
    """
    u = (F.xxhash64(F.col("_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return valid_telemetry(telemetry).where(u < F.lit(fraction)).select(*TELEMETRY_COLUMNS)


def speed_quantiles_approx(telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle: exact reading count and approximate p50, p90 and p99 speed
    (Greenwald-Khanna summaries merged across tasks; rank error at most
    ``readings / accuracy``)."""
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (
        valid_telemetry(telemetry)
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("vehicle_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def distinct_vehicles_per_day_approx(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per UTC day (HyperLogLog++ sketches)."""
    return (
        telemetry.where(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(day_of("ts").alias("day"))
        .agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles_estimate"))
    )


def heavy_hitter_vehicles(telemetry: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles sending at least ``share`` of all telemetry rows.

    Counts are exact: a per-vehicle count is a hash aggregate whose partial
    step shrinks each task to one row per vehicle, which is as cheap as a
    sketch here.  The total is a scalar subquery, so no row crosses to the
    driver.
    """
    counts = telemetry.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    total = counts.agg(F.sum("rows_estimate")).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)


def telemetry_anomaly_scores(telemetry: DataFrame) -> DataFrame:
    """Score every reading by how far it lies from its vehicle's normal.

    Normal is the median of the vehicle's valid history, and the unit is its
    quartile distance divided by 1.349 (one standard deviation of a normal
    distribution), so faulty readings do not widen what counts as normal.
    Readings without a vehicle, and vehicles without valid history or without any
    spread, are measured against the whole fleet; a vehicle's unit is at least a
    tenth of the fleet's, as a few equal readings prove little.  ``anomaly_score`` is the largest
    distance among speed, temperature and battery.  A missing or NaN value has no
    distance; a reading with no value at all scores NULL.
    """
    measures = ["speed", "temp", "battery"]
    valid = valid_telemetry(telemetry)
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"_{m}") for m in measures]
    facts = valid.groupBy("vehicle_id").agg(*quartiles)
    scored = join_facts(telemetry, facts, "vehicle_id", "_id", "left").withColumn(
        "_fleet", valid.agg(F.struct(*quartiles)).scalar()
    )
    distances = []
    for m in measures:
        own, fleet = F.col(f"_{m}"), F.col(f"_fleet._{m}")
        varies = own[2] > own[0]
        wide = F.greatest(own[2] - own[0], (fleet[2] - fleet[0]) / 10)
        spread = F.when(varies, wide).otherwise(fleet[2] - fleet[0]) / F.lit(1.349)
        distance = (F.col(m) - F.when(varies, own[1]).otherwise(fleet[1])) / spread
        distances.append(F.when((spread > 0) & ~F.isnan(m), distance).alias(f"{m}_z"))
    out = scored.select("_id", "vehicle_id", "ts", *distances)
    return out.withColumn("anomaly_score", F.greatest(*[F.abs(f"{m}_z") for m in measures]))


# ---------------------------------------------------------------- saved runs

def max_temp_per_vehicle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temp_per_vehicle(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def min_battery_per_vehicle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_battery_per_vehicle(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def avg_speed_per_vehicle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_speed_per_vehicle(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def latest_telemetry_per_vehicle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_telemetry_per_vehicle(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def stale_vehicles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return stale_vehicles(t.vehicle, t.vehicle_telemetry, as_of=job_as_of(spark))


def vehicle_position_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest positions into a fresh copy of the vehicle table and return it as stored."""
    t = FleetTables(spark, tables_dir)
    stored = StoredTable(spark, scratch_dir(spark, "vehicle-positions"), t.vehicle.schema)
    stored.load(t.vehicle, "vehicle table")
    return merge_vehicle_positions(stored, t.vehicle_telemetry, as_of=job_as_of(spark))


def telemetry_minute_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_minute_rollup(FleetTables(spark, tables_dir).vehicle_telemetry)


def vehicle_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return vehicle_daily_summary(t.vehicle_telemetry, t.vehicle_alerts, t.door_status)


def speed_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_heatmap(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def telemetry_clock_faults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_clock_faults(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def telemetry_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_dedup(FleetTables(spark, tables_dir).vehicle_telemetry)


def telemetry_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_gaps(FleetTables(spark, tables_dir).vehicle_telemetry)


# Speed limit of the saved over-speed report, km/h.
SAVED_SPEED_LIMIT = 90.0


def derived_overspeed_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derived_overspeed_events(FleetTables(spark, tables_dir).vehicle_telemetry, SAVED_SPEED_LIMIT)


def battery_drain_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery_drain_rate(FleetTables(spark, tables_dir).vehicle_telemetry, as_of=job_as_of(spark))


def telemetry_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_sample(FleetTables(spark, tables_dir).vehicle_telemetry)


def speed_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_quantiles_approx(FleetTables(spark, tables_dir).vehicle_telemetry)


def distinct_vehicles_per_day_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_vehicles_per_day_approx(FleetTables(spark, tables_dir).vehicle_telemetry)


def heavy_hitter_vehicles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_vehicles(FleetTables(spark, tables_dir).vehicle_telemetry)


def telemetry_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_anomaly_scores(FleetTables(spark, tables_dir).vehicle_telemetry)


# ------------------------------------------------ reference SQL (DuckDB dialect)

# Rows the telemetry rules accept.
VALID_TELEMETRY_SQL = """
SELECT * FROM vehicle_telemetry
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
  AND speed IS NOT NULL AND NOT isnan(speed) AND speed BETWEEN 0 AND 120
  AND temp IS NOT NULL AND NOT isnan(temp) AND temp >= -20
  AND battery IS NOT NULL AND NOT isnan(battery) AND battery BETWEEN 0 AND 100
  AND lon IS NOT NULL AND NOT isnan(lon) AND lon BETWEEN -180 AND 180
  AND lat IS NOT NULL AND NOT isnan(lat) AND lat BETWEEN -90 AND 90
"""

MAX_TEMP_PER_VEHICLE_SQL = """
SELECT vehicle_id, COALESCE(MAX(temp) FILTER (WHERE NOT isnan(temp)), MAX(temp)) AS max_temp
FROM vehicle_telemetry WHERE ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR
GROUP BY vehicle_id
"""

MIN_BATTERY_PER_VEHICLE_SQL = """
SELECT vehicle_id, CASE WHEN bool_or(isnan(battery)) THEN CAST('NaN' AS DOUBLE) ELSE MIN(battery) END AS min_battery
FROM vehicle_telemetry WHERE ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR
GROUP BY vehicle_id
"""

AVG_SPEED_PER_VEHICLE_SQL = """
SELECT vehicle_id, AVG(speed) AS avg_speed
FROM vehicle_telemetry WHERE ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR
GROUP BY vehicle_id
"""

LATEST_TELEMETRY_PER_VEHICLE_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), c AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, _id DESC) AS rn
  FROM v WHERE ts <= TIMESTAMP '2026-04-30 12:00:00'
)
SELECT _id, vehicle_id, ts, speed, temp, battery, lon, lat FROM c WHERE rn = 1
"""

STALE_VEHICLES_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), s AS (
  SELECT vehicle_id, MAX(ts) AS last_seen FROM v WHERE ts <= TIMESTAMP '2026-04-30 12:00:00' GROUP BY vehicle_id
)
SELECT x.vehicle_id, x.plate, s.last_seen FROM vehicle x LEFT JOIN s ON s.vehicle_id = x.vehicle_id
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 MINUTE
"""

VEHICLE_POSITION_MERGE_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), c AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, _id DESC) AS rn
  FROM v WHERE ts <= TIMESTAMP '2026-04-30 12:00:00'
), l AS (SELECT vehicle_id, ts, lon, lat FROM c WHERE rn = 1)
SELECT x.vehicle_id, x.plate, x.model, x.max_capacity, x.current_load,
       CASE WHEN l.ts IS NOT NULL AND (x.updated_at IS NULL OR l.ts > x.updated_at) THEN l.lon ELSE x.lon END AS lon,
       CASE WHEN l.ts IS NOT NULL AND (x.updated_at IS NULL OR l.ts > x.updated_at) THEN l.lat ELSE x.lat END AS lat,
       CASE WHEN l.ts IS NOT NULL AND (x.updated_at IS NULL OR l.ts > x.updated_at) THEN l.ts ELSE x.updated_at END
         AS updated_at
FROM vehicle x LEFT JOIN l ON l.vehicle_id = x.vehicle_id
"""

TELEMETRY_MINUTE_ROLLUP_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL})
SELECT vehicle_id, date_trunc('minute', ts) AS minute, COUNT(*) AS readings, AVG(speed) AS avg_speed,
       MAX(temp) AS max_temp, MIN(battery) AS min_battery
FROM v GROUP BY vehicle_id, date_trunc('minute', ts)
"""

VEHICLE_DAILY_SUMMARY_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}),
t AS (SELECT vehicle_id, CAST(ts AS DATE) AS day, COUNT(*) AS readings, AVG(speed) AS avg_speed,
             MAX(temp) AS max_temp, MIN(battery) AS min_battery FROM v GROUP BY 1, 2),
a AS (SELECT vehicle_id, CAST(ts AS DATE) AS day, COUNT(*) AS alerts FROM vehicle_alerts
      WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
d AS (SELECT vehicle_id, CAST(ts AS DATE) AS day,
             COUNT(*) FILTER (WHERE upper(trim(status, ' ' || chr(9) || chr(10) || chr(13))) = 'OPEN') AS door_opens
      FROM door_status WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
k AS (SELECT vehicle_id, day FROM t UNION SELECT vehicle_id, day FROM a UNION SELECT vehicle_id, day FROM d)
SELECT k.vehicle_id, k.day, CAST(COALESCE(t.readings, 0) AS BIGINT) AS readings, t.avg_speed, t.max_temp,
       t.min_battery, CAST(COALESCE(a.alerts, 0) AS BIGINT) AS alerts,
       CAST(COALESCE(d.door_opens, 0) AS BIGINT) AS door_opens
FROM k LEFT JOIN t USING (vehicle_id, day) LEFT JOIN a USING (vehicle_id, day) LEFT JOIN d USING (vehicle_id, day)
"""

SPEED_HEATMAP_SQL = (
    f"WITH v AS ({VALID_TELEMETRY_SQL}) SELECT vehicle_id, "
    + ", ".join(f"AVG(speed) FILTER (WHERE hour(ts) = {h}) AS h{h:02d}" for h in range(24))
    + " FROM v WHERE ts >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 7 DAY GROUP BY vehicle_id"
)

TELEMETRY_DEDUP_SQL = """
SELECT _id, vehicle_id, ts, speed, temp, battery, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, ts, speed, temp, battery, lon, lat ORDER BY _id) AS rn
  FROM vehicle_telemetry
) WHERE rn = 1
"""

TELEMETRY_GAPS_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), d AS (SELECT DISTINCT vehicle_id, ts FROM v),
l AS (SELECT vehicle_id, lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT vehicle_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1e6 AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 10 MINUTE
"""

DERIVED_OVERSPEED_EVENTS_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), r AS (
  SELECT *, SUM(CASE WHEN speed <= 90 THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY ts, _id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM v
)
SELECT vehicle_id, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS readings, MAX(speed) AS max_speed
FROM r WHERE speed > 90 GROUP BY vehicle_id, run
"""

BATTERY_DRAIN_RATE_SQL = f"""
WITH v AS ({VALID_TELEMETRY_SQL}), w AS (
  SELECT vehicle_id, ts, battery,
         epoch_us(ts - TIMESTAMP '2026-04-30 12:00:00') / 3600e6 AS t
  FROM v WHERE ts BETWEEN TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2026-04-30 12:00:00'
)
SELECT vehicle_id, COUNT(*) AS readings, regr_slope(battery, t) AS slope_per_hour,
       regr_intercept(battery, t) AS battery_at_as_of
FROM w GROUP BY vehicle_id HAVING MIN(ts) < MAX(ts)
"""

HEAVY_HITTER_VEHICLES_SQL = """
WITH c AS (SELECT vehicle_id, COUNT(*) AS n FROM vehicle_telemetry WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
SELECT vehicle_id, n AS rows_estimate FROM c WHERE n >= 0.01 * (SELECT SUM(n) FROM c)
"""

TELEMETRY_CLOCK_FAULTS_SQL = """
SELECT vehicle_id,
       COUNT(*) FILTER (WHERE ts < TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 365 DAY) AS too_old,
       COUNT(*) FILTER (WHERE ts > TIMESTAMP '2026-04-30 12:00:00' + INTERVAL 24 HOUR) AS too_new,
       MIN(ts) AS earliest_ts, MAX(ts) AS latest_ts
FROM vehicle_telemetry
WHERE vehicle_id IS NOT NULL
  AND (ts < TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 365 DAY OR ts > TIMESTAMP '2026-04-30 12:00:00' + INTERVAL 24 HOUR)
GROUP BY vehicle_id
"""
