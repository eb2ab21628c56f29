"""How trips really ran: delays, telemetry on the way and vehicles booked twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import job_as_of, ts_literal
from fleetdeck.functions.time import epoch_micros, seconds_between, utc_hour
from fleetdeck.operators.sequence import count_before, sum_before
from fleetdeck.operators.validation import accepted_rows, telemetry_rules
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables

# ------------------------------------------------------------------ punctuality

def trip_delays(trip_run: DataFrame, trip: DataFrame) -> DataFrame:
    """Seconds between each trip's scheduled and real departure, negative if it left early."""
    known = trip.where(F.col("sched_start").isNotNull()).select("trip_id", "route_id", "sched_start")
    return trip_run.where(F.col("departed_at").isNotNull()).join(known, "trip_id").select(
        "trip_id", "route_id", "sched_start", "departed_at", seconds_between("sched_start", "departed_at").alias("delay_seconds")
    )


def trip_punctuality(delays: DataFrame) -> DataFrame:
    """Delays per route and UTC hour of the schedule; trips without a route are a group of their own."""
    return delays.groupBy("route_id", utc_hour("sched_start").alias("hour_of_day")).agg(
        F.count("*").alias("trips"), F.avg("delay_seconds").alias("avg_delay_seconds"),
        F.median("delay_seconds").alias("median_delay_seconds"), F.max("delay_seconds").alias("max_delay_seconds"),
    )


# ------------------------------------------------------- telemetry of each trip

# Readings are summed up between the departures and arrivals of their vehicle, and these sums in blocks of 16, 256 and so on.
BLOCKS, LEVELS = 16, 6


def _of_level(blocks: Column, level: Column) -> Column:
    return F.transform(blocks, lambda block: F.struct(level.alias("level"), block.alias("block")))


def _whole_blocks(first: Column, end: Column) -> Column:
    """(level, block) of the fewest blocks that hold the stretches from ``first``
    up to, but without, ``end``: at most 30 of each length, however many these are."""

    def numbers(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    parts = []
    for level in range(LEVELS):
        low, high = F.ceil(first / BLOCKS**level), F.floor(end / BLOCKS**level)
        up, down = F.ceil(first / BLOCKS ** (level + 1)) * BLOCKS, F.floor(end / BLOCKS ** (level + 1)) * BLOCKS
        covered = (up < down) & F.lit(level < LEVELS - 1)  # by longer blocks
        own = F.concat(numbers(low, F.when(covered, up).otherwise(high)), numbers(F.when(covered, down).otherwise(high), high))
        parts.append(_of_level(own, F.lit(level)))
    return F.concat(*parts)


def _totals() -> list[Column]:
    return [
        F.sum("readings").alias("readings"), F.sum("speed").alias("speed"), F.max("temp").alias("temp"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    ]


# Order of what happens at one moment: a reading then belongs to the trips that begin or end with it.
DEPARTURE, READING, ARRIVAL = 0, 1, 2


def _stretches(events: DataFrame) -> DataFrame:
    """Number each event's stretch: how many departures and arrivals its vehicle had before."""
    return count_before(events, ["vehicle_id"], ["at", "kind"], "at", F.col("kind") != READING, "stretch")


def trip_telemetry_summary(trip_run: DataFrame, trip: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Valid readings that each trip's vehicle sent between departure and arrival: their
    number, mean speed, highest temperature and the battery used.  Trips without
    readings stay.

    Departures and arrivals cut a vehicle's time into stretches, whose readings are summed
    up once.  A trip takes these sums, and ready ones of whole blocks of stretches where
    many other trips of its vehicle begin or end on the way.  So trips are never paired
    with single readings, however many of both a vehicle has.
    """
    key, times = ["trip_id", "route_id", "vehicle_id"], ["departed_at", "arrived_at"]
    runs = trip_run.where(F.col("departed_at") <= F.col("arrived_at")).join(
        trip.where(F.col("vehicle_id").isNotNull()).select("trip_id", "route_id", "vehicle_id"), "trip_id"
    ).select(*key, *times)
    ends = F.array(*[F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind")) for at, kind in zip(times, (DEPARTURE, ARRIVAL), strict=True)])
    marks = runs.select(*key, *times, F.inline(ends))
    moment = F.struct(F.col("ts").alias("at"), "_id", "battery")
    readings = accepted_rows(telemetry, telemetry_rules()).select(
        "vehicle_id", F.col("ts").alias("at"), F.lit(READING).alias("kind"), "speed", "temp", moment.alias("moment")
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    sent = _stretches(readings.unionByName(marks.select("vehicle_id", "at", "kind"), allowMissingColumns=True)).where(F.col("kind") == READING)
    sums = sent.groupBy("vehicle_id", "stretch").agg(
        F.count("*").alias("readings"), F.sum("speed").alias("speed"), F.max("temp").alias("temp"),
        F.min("moment").alias("first"), F.max("moment").alias("last"),
    ).withColumn("level", levels).withColumn("block", F.floor(F.col("stretch") / F.pow(F.lit(BLOCKS), "level"))).groupBy(
        "vehicle_id", "level", "block"
    ).agg(*_totals())

    # A run that is listed twice counts its readings twice.
    departed = F.col("kind") == DEPARTURE
    numbered = _stretches(marks).groupBy(*key, *times).agg(
        F.max(F.when(departed, F.col("stretch"))).alias("before"), F.max(F.when(~departed, F.col("stretch"))).alias("until"),
        F.count_if(departed).alias("copies"),
    )
    blocks = F.inline_outer(_whole_blocks(F.col("before") + 1, F.col("until") + 1))
    found = numbered.select(*key, "copies", blocks).join(sums, ["vehicle_id", "level", "block"], "left").withColumns(
        {c: F.col(c) * F.col("copies") for c in ("readings", "speed")}
    )
    return found.groupBy(*key).agg(*_totals()).select(
        *key, F.coalesce("readings", F.lit(0)).alias("readings"), F.try_divide("speed", "readings").alias("avg_speed"),
        F.col("temp").alias("max_temp"), (F.col("first.battery") - F.col("last.battery")).alias("battery_used"),
    )


# -------------------------------------------------------------- double bookings

def ride_times(trip_run: DataFrame, trip: DataFrame) -> DataFrame:
    """Median microseconds from departure to arrival per route."""
    took = epoch_micros("arrived_at") - epoch_micros("departed_at")
    routes = trip.where(F.col("route_id").isNotNull()).select("trip_id", "route_id")
    return trip_run.where(F.col("departed_at") < F.col("arrived_at")).join(routes, "trip_id").groupBy("route_id").agg(F.median(took).alias("ride"))


def open_trips(trip: DataFrame, trip_run: DataFrame) -> DataFrame:
    """Trips that are planned or under way, with the time ``until`` which each is due to
    need its vehicle (not included)."""
    waiting = trip.where(F.col("status").isin("PLANNED", "IN_PROGRESS") & F.col("sched_start").isNotNull() & F.col("vehicle_id").isNotNull())
    # Starts are whole microseconds, so rounding an end up to one changes no comparison.
    seconds = (F.ceil("ride") / F.lit(1_000_000)).cast("decimal(18,6)")
    return waiting.join(ride_times(trip_run, trip), "route_id").withColumn("until", F.col("sched_start") + F.make_dt_interval(secs=seconds)).drop("ride")


def vehicle_double_bookings(trip: DataFrame, trip_run: DataFrame, as_of=None) -> DataFrame:
    """Planned trips after ``as_of`` that start while other open trips still need the
    same vehicle, with the number of those.

    The trips that need a vehicle at some time are those that began by then, less those
    that ended: a running sum over its starts and ends, so no trips are paired.
    """
    trips = open_trips(trip, trip_run)
    starts = trips.select("vehicle_id", F.col("sched_start").alias("at"), F.lit(1).alias("change"))
    ends = trips.select("vehicle_id", F.col("until").alias("at"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy("vehicle_id", "at").agg(F.sum("change").alias("change"))
    busy = sum_before(changes, ["vehicle_id"], ["at"], "at", F.col("change"), "before", bucket_seconds=86_400)
    upcoming = trips.where((F.col("status") == "PLANNED") & (F.col("sched_start") > ts_literal(as_of)))
    others = busy.select("vehicle_id", F.col("at").alias("sched_start"), (F.col("before") + F.col("change") - 1).alias("overlaps"))
    return upcoming.join(others, ["vehicle_id", "sched_start"]).where("overlaps > 0").select("trip_id", "vehicle_id", "sched_start", "overlaps")


# ------------------------------------------------------------------ saved runs

def trip_punctuality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the delay of every trip in a fresh table; return the summary."""
    t = FleetTables(spark, tables_dir)
    delays = trip_delays(t.trip_run, t.trip)
    stored = StoredTable(spark, scratch_dir(spark, "trip-delays"), delays.schema, time_col="sched_start", cluster_by=["route_id"])
    stored.load(delays, "whole table")
    return trip_punctuality(stored.read())


def trip_telemetry_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return trip_telemetry_summary(t.trip_run, t.trip, t.vehicle_telemetry)


def vehicle_double_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return vehicle_double_bookings(t.trip, t.trip_run, job_as_of(spark))


# ------------------------------------------------ reference SQL (DuckDB dialect)

TRIP_PUNCTUALITY_SQL = """
WITH d AS (
  SELECT route_id, CAST(hour(sched_start) AS INT) AS hour_of_day, (epoch_us(departed_at) - epoch_us(sched_start)) / 1e6 AS delay
  FROM trip_run JOIN trip USING (trip_id) WHERE departed_at IS NOT NULL AND sched_start IS NOT NULL
)
SELECT route_id, hour_of_day, COUNT(*) AS trips, AVG(delay) AS avg_delay_seconds, MEDIAN(delay) AS median_delay_seconds,
       MAX(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""

TRIP_TELEMETRY_SUMMARY_SQL = """
WITH valid AS (
  SELECT * FROM vehicle_telemetry
  WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 120 AND temp >= -20 AND NOT isnan(temp)
    AND battery BETWEEN 0 AND 100 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)
SELECT r.trip_id, t.route_id, t.vehicle_id, COUNT(v._id) AS readings, AVG(v.speed) AS avg_speed, MAX(v.temp) AS max_temp,
       arg_min(v.battery, (v.ts, v._id)) - arg_max(v.battery, (v.ts, v._id)) AS battery_used
FROM trip_run r JOIN trip t ON t.trip_id = r.trip_id AND t.vehicle_id IS NOT NULL
LEFT JOIN valid v ON v.vehicle_id = t.vehicle_id AND v.ts BETWEEN r.departed_at AND r.arrived_at
WHERE r.departed_at <= r.arrived_at
GROUP BY ALL
"""

VEHICLE_DOUBLE_BOOKINGS_SQL = """
WITH ride AS (
  SELECT route_id, MEDIAN(epoch_us(arrived_at) - epoch_us(departed_at)) AS us
  FROM trip_run JOIN trip USING (trip_id) WHERE departed_at < arrived_at AND route_id IS NOT NULL GROUP BY 1
), o AS (
  SELECT trip_id, vehicle_id, status, sched_start, epoch_us(sched_start) AS a, epoch_us(sched_start) + us AS b
  FROM trip JOIN ride USING (route_id)
  WHERE status IN ('PLANNED', 'IN_PROGRESS') AND sched_start IS NOT NULL AND vehicle_id IS NOT NULL
)
SELECT x.trip_id, x.vehicle_id, x.sched_start, COUNT(*) AS overlaps
FROM o x JOIN o y ON y.vehicle_id = x.vehicle_id AND y.trip_id <> x.trip_id AND y.a <= x.a AND x.a < y.b
WHERE x.status = 'PLANNED' AND x.sched_start > TIMESTAMP '2026-04-30 12:00:00'
GROUP BY 1, 2, 3
"""
