"""Planning and revenue: per-route revenue, load factors, the revenue
hierarchy for treemaps, rider reach and a ridership forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import as_of_value, job_as_of, ts_literal
from fleetdeck.functions.time import day_of, epoch_micros, seconds_between
from fleetdeck.operators.reshape import hierarchy_totals
from fleetdeck.sources.tables import FleetTables


def _paid(ticket: DataFrame) -> DataFrame:
    return ticket.where(F.col("status").isNotNull() & (F.col("status") != "REFUNDED"))


def route_daily_revenue(ticket: DataFrame, trip: DataFrame) -> DataFrame:
    """Tickets sold and revenue per route and UTC purchase day, refunds left
    out.  Tickets are reduced per (trip, day) before meeting the trip table."""
    per_trip = (
        _paid(ticket)
        .where(F.col("purchase_time").isNotNull())
        .groupBy("trip_id", day_of("purchase_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_rev"))
    )
    return (
        per_trip.join(trip.select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id", "day")
        .agg(F.sum("_n").cast("bigint").alias("tickets"), F.sum("_rev").cast("decimal(22,2)").alias("revenue"))
    )


def route_load_factor_daily(trip: DataFrame, vehicle: DataFrame, ticket: DataFrame) -> DataFrame:
    """Per route and service day: trips run (not CANCELLED, known vehicle),
    seats offered, passengers ticketed (VALID or USED) and their ratio."""
    trips = (
        trip.where(F.col("sched_start").isNotNull() & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False)))
        .select("trip_id", "route_id", "vehicle_id", day_of("sched_start").alias("day"))
        .join(vehicle.select("vehicle_id", "max_capacity"), "vehicle_id")
    )
    riders = (
        ticket.where(F.col("status").isin("VALID", "USED"))
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    return (
        trips.join(riders, "trip_id", "left")
        .groupBy("route_id", "day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("max_capacity").cast("bigint").alias("capacity"),
            F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("passengers"),
        )
        .withColumn(
            "load_factor",
            F.when(F.col("capacity") > 0, F.col("passengers") / F.col("capacity")),
        )
    )


def revenue_hierarchy_totals(ticket: DataFrame, trip: DataFrame, route: DataFrame) -> DataFrame:
    """Revenue and tickets for route, route/direction and
    route/direction/status, for a treemap; no grand total.

    Tickets are summed per (trip, status) first, so the joins and the rollup
    see one row per trip and status instead of one per ticket.
    """
    per_trip = _paid(ticket).groupBy("trip_id", "status").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("tickets")
    )
    rows = per_trip.join(trip.select("trip_id", "route_id", "direction"), "trip_id").join(
        route.select("route_id", "route_name"), "route_id"
    )
    return hierarchy_totals(rows, ["route_name", "direction", "status"], {"revenue": "sum", "tickets": "sum"}).select(
        "level",
        "route_name",
        "direction",
        "status",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("tickets").cast("bigint").alias("tickets"),
    )


def ticket_lead_times(ticket: DataFrame, trip: DataFrame) -> DataFrame:
    """How far ahead riders buy, per route: paid tickets with a purchase time
    on trips with a start time, and the mean, shortest and longest time from
    purchase to scheduled start in hours (negative when bought after the
    start).  Tickets are reduced per trip before meeting the trips."""
    per_trip = (
        _paid(ticket)
        .where(F.col("purchase_time").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            # Exact decimal sums: epoch microseconds summed over many tickets exceed 64 bits.
            F.sum(epoch_micros("purchase_time").cast("decimal(38,0)")).alias("_sum_bought"),
            F.min("purchase_time").alias("_first"),
            F.max("purchase_time").alias("_last"),
        )
    )
    hours = F.lit(3_600_000_000.0)
    return (
        per_trip.join(trip.where(F.col("sched_start").isNotNull()).select("trip_id", "route_id", "sched_start"),
                      "trip_id")
        .groupBy("route_id")
        .agg(
            F.sum("_n").cast("bigint").alias("tickets"),
            (
                (F.sum(epoch_micros("sched_start").cast("decimal(38,0)") * F.col("_n")) - F.sum("_sum_bought"))
                / F.sum("_n")
            ).cast("double").alias("_avg_lead_us"),
            F.min(seconds_between("_last", "sched_start") / F.lit(3600.0)).alias("min_lead_hours"),
            F.max(seconds_between("_first", "sched_start") / F.lit(3600.0)).alias("max_lead_hours"),
        )
        .select("route_id", "tickets", (F.col("_avg_lead_us") / hours).alias("avg_lead_hours"), "min_lead_hours",
                "max_lead_hours")
    )


def distinct_riders_per_route_approx(ticket: DataFrame, trip: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct riders per route over all tickets (HyperLogLog++).
    Sketches absorb repeated riders, so tickets go straight into the join and
    each task merges its rows into one small sketch per route."""
    return (
        ticket.select("trip_id", "user_id")
        .join(trip.select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("riders_estimate"))
    )


def ridership_forecast(ticket: DataFrame, trip: DataFrame, horizon_days: int = 7,
                       prior_days: float = 4, as_of=None) -> DataFrame:
    """Forecast tickets sold per route for each of the next ``horizon_days``
    UTC days after ``as_of``.

    History is all tickets (not refunded) bought before the day of ``as_of``.
    A route is observed from its first sale, and every day since counts, days without sales as 0.
    The forecast for a day is the route's mean on that weekday, pulled toward
    its mean over all observed days with the weight of ``prior_days`` days:
    ``(weekday_sum + prior * daily_mean) / (weekday_days + prior)``.  ``days``
    is the number of observed days of that weekday behind the value.
    """
    today = as_of_value(as_of).date()
    daily = (
        _paid(ticket)
        .where(F.col("purchase_time") < ts_literal(today))
        .groupBy("trip_id", day_of("purchase_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(trip.select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id", "day")
        .agg(F.sum("_n").alias("_n"))
    )
    observed = (
        daily.groupBy("route_id")
        .agg(F.min("day").alias("_start"))
        .select("route_id", F.explode(F.sequence("_start", F.lit(today - dt.timedelta(days=1)))).alias("day"))
        .join(daily, ["route_id", "day"], "left")
        .withColumn("weekday", F.dayofweek("day"))
    )
    by_weekday = observed.groupBy("route_id", "weekday").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_sum"), F.count(F.lit(1)).alias("_days")
    )
    level = by_weekday.groupBy("route_id").agg((F.sum("_sum") / F.sum("_days")).alias("_mean"))
    horizon = level.withColumn(
        "day",
        F.explode(F.sequence(F.lit(today + dt.timedelta(days=1)), F.lit(today + dt.timedelta(days=horizon_days)))),
    ).withColumn("weekday", F.dayofweek("day"))
    prior = F.lit(float(prior_days))
    wsum = F.coalesce("_sum", F.lit(0))
    wdays = F.coalesce("_days", F.lit(0))
    return horizon.join(by_weekday, ["route_id", "weekday"], "left").select(
        "route_id",
        "day",
        F.when(wdays + prior > 0, (wsum + prior * F.col("_mean")) / (wdays + prior))
        .otherwise(F.col("_mean"))
        .alias("forecast_tickets"),
        wdays.cast("bigint").alias("days"),
    )


# ---------------------------------------------------------------- saved runs

def route_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return route_daily_revenue(t.ticket, t.trip)


def route_load_factor_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return route_load_factor_daily(t.trip, t.vehicle, t.ticket)


def revenue_hierarchy_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return revenue_hierarchy_totals(t.ticket, t.trip, t.route)


def ticket_lead_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return ticket_lead_times(t.ticket, t.trip)


def distinct_riders_per_route_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return distinct_riders_per_route_approx(t.ticket, t.trip)


def ridership_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return ridership_forecast(t.ticket, t.trip, as_of=job_as_of(spark))


# ------------------------------------------------ reference SQL (DuckDB dialect)

ROUTE_DAILY_REVENUE_SQL = """
SELECT t.route_id, CAST(k.purchase_time AS DATE) AS day, COUNT(*) AS tickets,
       CAST(SUM(k.price) AS DECIMAL(22,2)) AS revenue
FROM ticket k JOIN trip t ON t.trip_id = k.trip_id
WHERE k.status IS NOT NULL AND k.status <> 'REFUNDED' AND k.purchase_time IS NOT NULL
GROUP BY 1, 2
"""

ROUTE_LOAD_FACTOR_DAILY_SQL = """
WITH t AS (
  SELECT t.trip_id, t.route_id, CAST(t.sched_start AS DATE) AS day, v.max_capacity
  FROM trip t JOIN vehicle v ON v.vehicle_id = t.vehicle_id
  WHERE t.sched_start IS NOT NULL AND (t.status IS NULL OR t.status <> 'CANCELLED')
), p AS (SELECT trip_id, COUNT(*) AS n FROM ticket WHERE status IN ('VALID', 'USED') GROUP BY trip_id),
g AS (
  SELECT route_id, day, COUNT(*) AS trips, CAST(SUM(max_capacity) AS BIGINT) AS capacity,
         CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS passengers
  FROM t LEFT JOIN p ON p.trip_id = t.trip_id GROUP BY route_id, day
)
SELECT route_id, day, trips, capacity, passengers,
       CASE WHEN capacity > 0 THEN passengers / capacity END AS load_factor
FROM g
"""

REVENUE_HIERARCHY_TOTALS_SQL = """
WITH b AS (
  SELECT r.route_name, t.direction, k.status, k.price
  FROM ticket k JOIN trip t ON t.trip_id = k.trip_id JOIN route r ON r.route_id = t.route_id
  WHERE k.status IS NOT NULL AND k.status <> 'REFUNDED'
)
SELECT 1 AS level, route_name, CAST(NULL AS VARCHAR) AS direction, CAST(NULL AS VARCHAR) AS status,
       CAST(SUM(price) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS tickets FROM b GROUP BY route_name
UNION ALL
SELECT 2, route_name, direction, NULL, CAST(SUM(price) AS DECIMAL(22,2)), COUNT(*) FROM b GROUP BY route_name, direction
UNION ALL
SELECT 3, route_name, direction, status, CAST(SUM(price) AS DECIMAL(22,2)), COUNT(*) FROM b
GROUP BY route_name, direction, status
"""

TICKET_LEAD_TIMES_SQL = """
SELECT t.route_id, COUNT(*) AS tickets,
       AVG(epoch_us(t.sched_start - k.purchase_time)) / 3600e6 AS avg_lead_hours,
       MIN(epoch_us(t.sched_start - k.purchase_time)) / 3600e6 AS min_lead_hours,
       MAX(epoch_us(t.sched_start - k.purchase_time)) / 3600e6 AS max_lead_hours
FROM ticket k JOIN trip t ON t.trip_id = k.trip_id
WHERE k.status IS NOT NULL AND k.status <> 'REFUNDED' AND k.purchase_time IS NOT NULL AND t.sched_start IS NOT NULL
GROUP BY t.route_id
"""
