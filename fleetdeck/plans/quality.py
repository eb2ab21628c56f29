"""Data quality and clean loads of the relational tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.sources.lake import scratch_dir, write_table
from fleetdeck.sources.tables import FleetTables

logger = logging.getLogger(__name__)


def _dangling(check: str, child: DataFrame, ref: str, parent: DataFrame, key: str) -> DataFrame:
    counts = child.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    keys = parent.select(F.col(key).alias("missing_id"))
    return counts.join(keys, "missing_id", "left_anti").select(
        F.lit(check).alias("check_name"), "missing_id", "row_count"
    )


def relational_integrity_report(ticket: DataFrame, trip: DataFrame, users: DataFrame, vehicle: DataFrame,
                                route: DataFrame, route_stop: DataFrame) -> DataFrame:
    """Dangling references per check and missing id, with the number of child
    rows carrying it.  Each child is first reduced to one row per referenced
    id, then anti-joined with the parent keys."""
    return (
        _dangling("ticket_trip", ticket, "trip_id", trip, "trip_id")
        .unionByName(_dangling("ticket_user", ticket, "user_id", users, "user_id"))
        .unionByName(_dangling("trip_vehicle", trip, "vehicle_id", vehicle, "vehicle_id"))
        .unionByName(_dangling("trip_route", trip, "route_id", route, "route_id"))
        .unionByName(_dangling("route_stop_route", route_stop, "route_id", route, "route_id"))
    )


def seat_conflicts(ticket: DataFrame) -> DataFrame:
    """Seats on a trip held by two or more VALID tickets (exact repeats too)."""
    return (
        ticket.where((F.col("status") == "VALID") & F.col("seat_no").isNotNull())
        .groupBy("trip_id", "seat_no")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct("user_id").alias("distinct_users"))
        .where(F.col("tickets") >= 2)
    )


def overbooked_trips(trip: DataFrame, vehicle: DataFrame, ticket: DataFrame) -> DataFrame:
    """Trips whose valid seated tickets outnumber the vehicle's seats, with
    the excess: the trips where riders will be left standing or turned away.
    Tickets are counted per trip before meeting trips and vehicles."""
    seated = (
        ticket.where((F.col("status") == "VALID") & F.col("seat_no").isNotNull())
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("valid_seats"))
    )
    return (
        trip.select("trip_id", "route_id", "vehicle_id", "sched_start")
        .join(vehicle.select("vehicle_id", "max_capacity"), "vehicle_id")
        .join(seated, "trip_id")
        .where(F.col("valid_seats") > F.col("max_capacity"))
        .select("trip_id", "route_id", "vehicle_id", "sched_start", "max_capacity", "valid_seats",
                (F.col("valid_seats") - F.col("max_capacity")).cast("bigint").alias("excess"))
    )


def ticket_load(ticket: DataFrame) -> DataFrame:
    """Each distinct ticket row once (NULL equal to NULL), values unchanged."""
    return ticket.distinct()


def store_tickets(ticket: DataFrame, path: str) -> int:
    """Write the de-duplicated tickets to ``path`` and return how many
    repeated rows were removed.  Both counts run on the cluster."""
    clean = ticket_load(ticket)
    write_table(clean, path)
    stored = ticket.sparkSession.read.parquet(path).count()
    return ticket.count() - stored


# ---------------------------------------------------------------- saved runs

def relational_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return relational_integrity_report(t.ticket, t.trip, t.users, t.vehicle, t.route, t.route_stop)


def seat_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seat_conflicts(FleetTables(spark, tables_dir).ticket)


def overbooked_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return overbooked_trips(t.trip, t.vehicle, t.ticket)


def ticket_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the tickets into a fresh folder, log how many repeats went, return the stored table."""
    ticket, path = FleetTables(spark, tables_dir).ticket, scratch_dir(spark, "ticket-load") + "/ticket"
    logger.info("ticket load removed %d repeated rows", store_tickets(ticket, path))
    return spark.read.schema(ticket.schema).parquet(path)


# ------------------------------------------------ reference SQL (DuckDB dialect)

RELATIONAL_INTEGRITY_REPORT_SQL = """
SELECT 'ticket_trip' AS check_name, trip_id AS missing_id, COUNT(*) AS row_count FROM ticket
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trip WHERE trip_id IS NOT NULL) GROUP BY trip_id
UNION ALL
SELECT 'ticket_user', user_id, COUNT(*) FROM ticket
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'trip_vehicle', vehicle_id, COUNT(*) FROM trip
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id
UNION ALL
SELECT 'trip_route', route_id, COUNT(*) FROM trip
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM route WHERE route_id IS NOT NULL) GROUP BY route_id
UNION ALL
SELECT 'route_stop_route', route_id, COUNT(*) FROM route_stop
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM route WHERE route_id IS NOT NULL) GROUP BY route_id
"""

SEAT_CONFLICTS_SQL = """
SELECT trip_id, seat_no, COUNT(*) AS tickets, COUNT(DISTINCT user_id) AS distinct_users FROM ticket
WHERE status = 'VALID' AND seat_no IS NOT NULL GROUP BY trip_id, seat_no HAVING COUNT(*) >= 2
"""

TICKET_LOAD_SQL = """
SELECT DISTINCT trip_id, user_id, seat_no, status, price, purchase_time FROM ticket
"""

OVERBOOKED_TRIPS_SQL = """
WITH s AS (SELECT trip_id, COUNT(*) AS n FROM ticket WHERE status = 'VALID' AND seat_no IS NOT NULL GROUP BY trip_id)
SELECT t.trip_id, t.route_id, t.vehicle_id, t.sched_start, v.max_capacity, s.n AS valid_seats,
       CAST(s.n - v.max_capacity AS BIGINT) AS excess
FROM trip t JOIN vehicle v ON v.vehicle_id = t.vehicle_id JOIN s ON s.trip_id = t.trip_id
WHERE s.n > v.max_capacity
"""
