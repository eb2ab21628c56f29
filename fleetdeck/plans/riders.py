"""Rider reports: seats left, spending and trips between two stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import cutoff, job_as_of, ts_literal
from fleetdeck.sources.tables import FleetTables


def _valid_seated(ticket: DataFrame) -> DataFrame:
    return ticket.where((F.col("status") == "VALID") & F.col("seat_no").isNotNull())


def _seat_counts(ticket: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """Valid seated tickets per trip (repeats and shared seats each count).

    With ``trips``, tickets are first semi-joined to those trips so only their
    tickets are shuffled for the count.
    """
    t = _valid_seated(ticket)
    if trips is not None:
        t = t.join(trips.select("trip_id"), "trip_id", "left_semi")
    return t.groupBy("trip_id").agg(F.count(F.lit(1)).alias("valid_seats"))


def remaining_seats(trip: DataFrame, vehicle: DataFrame, ticket: DataFrame, trip_id: int = 1) -> DataFrame:
    """Seats left on one trip: capacity minus valid tickets holding a seat.
    No row when the trip or its vehicle is unknown; may be negative."""
    one = trip.where(F.col("trip_id") == F.lit(trip_id)).select("trip_id", "vehicle_id")
    seats = _seat_counts(ticket.where(F.col("trip_id") == F.lit(trip_id)))
    return (
        one.join(vehicle.select("vehicle_id", "max_capacity"), "vehicle_id")
        .join(seats, "trip_id", "left")
        .select(
            (F.col("max_capacity") - F.coalesce("valid_seats", F.lit(0))).cast("bigint").alias("remaining_seats")
        )
    )


def trip_remaining_seats_all(trip: DataFrame, vehicle: DataFrame, ticket: DataFrame) -> DataFrame:
    """Seats left on every trip whose vehicle is known."""
    return (
        trip.select("trip_id", "vehicle_id")
        .join(vehicle.select("vehicle_id", "max_capacity"), "vehicle_id")
        .join(_seat_counts(ticket), "trip_id", "left")
        .select(
            "trip_id",
            "max_capacity",
            F.coalesce("valid_seats", F.lit(0)).cast("bigint").alias("valid_seats"),
            (F.col("max_capacity") - F.coalesce("valid_seats", F.lit(0))).cast("bigint").alias("remaining_seats"),
        )
    )


def _qualifying_spend(ticket: DataFrame, days: float, as_of) -> DataFrame:
    return ticket.where(
        (F.col("purchase_time") >= cutoff(as_of, days=days))
        & F.col("status").isNotNull()
        & (F.col("status") != "REFUNDED")
    )


def user_spend(ticket: DataFrame, user_id: int = 1, days: float = 30, as_of=None) -> DataFrame:
    """One row: what ``user_id`` spent since ``as_of - days`` (no upper bound),
    refunded and unknown-status tickets left out; NULL when nothing qualifies."""
    mine = _qualifying_spend(ticket.where(F.col("user_id") == F.lit(user_id)), days, as_of)
    return mine.agg(F.sum("price").cast("decimal(22,2)").alias("total_spent"))


def user_spend_all(users: DataFrame, ticket: DataFrame, days: float = 30, as_of=None) -> DataFrame:
    """Every user's qualifying ticket count and spend; 0 and NULL when none."""
    per_user = (
        _qualifying_spend(ticket, days, as_of)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("total_spent"))
    )
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.col("total_spent").cast("decimal(22,2)").alias("total_spent"),
    )


def stop_pairs(route_stop: DataFrame, from_stop: int | None = None, to_stop: int | None = None) -> DataFrame:
    """Per route and (from_stop, to_stop): ``pairs``, how many stop rows of the
    origin come before a stop row of the destination on that route.  A loop
    route that visits the stops twice yields more than one pair."""
    a = route_stop.select("route_id", F.col("stop_id").alias("from_stop"), F.col("seq_in_route").alias("a_seq"))
    b = route_stop.select("route_id", F.col("stop_id").alias("to_stop"), F.col("seq_in_route").alias("b_seq"))
    if from_stop is not None:
        a = a.where(F.col("from_stop") == F.lit(from_stop))
    else:
        a = a.where(F.col("from_stop").isNotNull())
    if to_stop is not None:
        b = b.where(F.col("to_stop") == F.lit(to_stop))
    else:
        b = b.where(F.col("to_stop").isNotNull())
    return (
        a.join(b, (a["route_id"] == b["route_id"]) & (F.col("a_seq") < F.col("b_seq")))
        .groupBy(a["route_id"], "from_stop", "to_stop")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def _upcoming_trips(trip: DataFrame, route: DataFrame, vehicle: DataFrame, ticket: DataFrame, as_of) -> DataFrame:
    """PLANNED trips starting after ``as_of`` with a known route and vehicle,
    with their capacity and valid seated ticket count."""
    planned = trip.where((F.col("status") == "PLANNED") & (F.col("sched_start") > ts_literal(as_of))).select(
        "trip_id", "route_id", "vehicle_id", "sched_start"
    )
    known = planned.join(route.select("route_id", "route_name"), "route_id").join(
        vehicle.select("vehicle_id", "plate", "max_capacity"), "vehicle_id"
    )
    return known.join(_seat_counts(ticket, planned), "trip_id", "left").withColumn(
        "valid_seats", F.coalesce("valid_seats", F.lit(0))
    )


def _seats_left(count_seats_once: bool = False) -> F.Column:
    # By default each valid ticket is counted once per qualifying stop pair, as
    # the saved query does; on a loop route that over-counts, so callers may
    # count every ticket once instead.
    taken = F.col("valid_seats") if count_seats_once else F.col("pairs") * F.col("valid_seats")
    return (F.col("max_capacity") - taken).cast("bigint")


def available_trips(
    trip: DataFrame,
    route: DataFrame,
    vehicle: DataFrame,
    route_stop: DataFrame,
    ticket: DataFrame,
    from_stop: int = 1,
    to_stop: int | None = None,
    as_of=None,
    count_seats_once: bool = False,
) -> DataFrame:
    """Upcoming PLANNED trips whose route visits ``from_stop`` before
    ``to_stop`` (default ``from_stop + 2``) and that still have seats.

    Seats are per trip, not per leg.  A trip whose route passes the stop pair
    P times counts each valid ticket P times unless ``count_seats_once``."""
    to_stop = from_stop + 2 if to_stop is None else to_stop
    pairs = stop_pairs(route_stop, from_stop, to_stop).select("route_id", "pairs")
    return (
        _upcoming_trips(trip, route, vehicle, ticket, as_of)
        .join(pairs, "route_id")
        .withColumn("available_seats", _seats_left(count_seats_once))
        .where(F.col("available_seats") > 0)
        .select("trip_id", "route_name", "sched_start", "plate", "available_seats")
    )


def stop_pair_availability(
    trip: DataFrame, route: DataFrame, vehicle: DataFrame, route_stop: DataFrame, ticket: DataFrame, as_of=None,
    count_seats_once: bool = False,
) -> DataFrame:
    """For every ordered pair of different stops: upcoming trips that would be
    offered between them and their seats left in total.

    The pair table comes from the fixed route layout (stops per route squared),
    so it does not grow with trips or tickets, and trips meet it as counts
    per (route, capacity, seated tickets).
    """
    pairs = stop_pairs(route_stop).where(F.col("from_stop") != F.col("to_stop"))
    # Trips differ here only by route, capacity and seated tickets, so they
    # are counted per such combination before meeting the stop pairs.
    kinds = (
        _upcoming_trips(trip, route, vehicle, ticket, as_of)
        .groupBy("route_id", "max_capacity", "valid_seats")
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    return (
        kinds.join(pairs, "route_id")
        .withColumn("available_seats", _seats_left(count_seats_once))
        .where(F.col("available_seats") > 0)
        .groupBy("from_stop", "to_stop")
        .agg(
            F.sum("_trips").cast("bigint").alias("trips"),
            F.sum(F.col("_trips") * F.col("available_seats")).cast("bigint").alias("seats"),
        )
    )


# ---------------------------------------------------------------- saved runs

def remaining_seats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return remaining_seats(t.trip, t.vehicle, t.ticket)


def trip_remaining_seats_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return trip_remaining_seats_all(t.trip, t.vehicle, t.ticket)


def user_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_spend(FleetTables(spark, tables_dir).ticket, as_of=job_as_of(spark))


def user_spend_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return user_spend_all(t.users, t.ticket, as_of=job_as_of(spark))


def available_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return available_trips(t.trip, t.route, t.vehicle, t.route_stop, t.ticket, as_of=job_as_of(spark))


def stop_pair_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return stop_pair_availability(t.trip, t.route, t.vehicle, t.route_stop, t.ticket, as_of=job_as_of(spark))


# ------------------------------------------------ reference SQL (DuckDB dialect)

REMAINING_SEATS_SQL = """
SELECT CAST(v.max_capacity - (SELECT COUNT(*) FROM ticket k
                              WHERE k.trip_id = t.trip_id AND k.status = 'VALID' AND k.seat_no IS NOT NULL)
            AS BIGINT) AS remaining_seats
FROM trip t JOIN vehicle v ON v.vehicle_id = t.vehicle_id
WHERE t.trip_id = 1
"""

TRIP_REMAINING_SEATS_ALL_SQL = """
WITH s AS (SELECT trip_id, COUNT(*) AS n FROM ticket WHERE status = 'VALID' AND seat_no IS NOT NULL GROUP BY trip_id)
SELECT t.trip_id, v.max_capacity, CAST(COALESCE(s.n, 0) AS BIGINT) AS valid_seats,
       CAST(v.max_capacity - COALESCE(s.n, 0) AS BIGINT) AS remaining_seats
FROM trip t JOIN vehicle v ON v.vehicle_id = t.vehicle_id LEFT JOIN s ON s.trip_id = t.trip_id
"""

USER_SPEND_SQL = """
SELECT CAST(SUM(price) AS DECIMAL(22,2)) AS total_spent FROM ticket
WHERE user_id = 1 AND purchase_time >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 DAY
  AND status IS NOT NULL AND status <> 'REFUNDED'
"""

USER_SPEND_ALL_SQL = """
WITH q AS (
  SELECT user_id, COUNT(*) AS n, SUM(price) AS s FROM ticket
  WHERE purchase_time >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 DAY
    AND status IS NOT NULL AND status <> 'REFUNDED'
  GROUP BY user_id
)
SELECT u.user_id, CAST(COALESCE(q.n, 0) AS BIGINT) AS tickets, CAST(q.s AS DECIMAL(22,2)) AS total_spent
FROM users u LEFT JOIN q ON q.user_id = u.user_id
"""

AVAILABLE_TRIPS_SQL = """
WITH p AS (
  SELECT a.route_id, COUNT(*) AS pairs FROM route_stop a JOIN route_stop b
    ON a.route_id = b.route_id AND a.seq_in_route < b.seq_in_route
  WHERE a.stop_id = 1 AND b.stop_id = 3 GROUP BY a.route_id
), s AS (SELECT trip_id, COUNT(*) AS n FROM ticket WHERE status = 'VALID' AND seat_no IS NOT NULL GROUP BY trip_id)
SELECT t.trip_id, r.route_name, t.sched_start, v.plate,
       CAST(v.max_capacity - p.pairs * COALESCE(s.n, 0) AS BIGINT) AS available_seats
FROM trip t JOIN route r ON r.route_id = t.route_id JOIN vehicle v ON v.vehicle_id = t.vehicle_id
JOIN p ON p.route_id = t.route_id LEFT JOIN s ON s.trip_id = t.trip_id
WHERE t.status = 'PLANNED' AND t.sched_start > TIMESTAMP '2026-04-30 12:00:00'
  AND v.max_capacity - p.pairs * COALESCE(s.n, 0) > 0
"""

STOP_PAIR_AVAILABILITY_SQL = """
WITH p AS (
  SELECT a.route_id, a.stop_id AS from_stop, b.stop_id AS to_stop, COUNT(*) AS pairs
  FROM route_stop a JOIN route_stop b ON a.route_id = b.route_id AND a.seq_in_route < b.seq_in_route
  WHERE a.stop_id IS NOT NULL AND b.stop_id IS NOT NULL AND a.stop_id <> b.stop_id
  GROUP BY a.route_id, a.stop_id, b.stop_id
), s AS (SELECT trip_id, COUNT(*) AS n FROM ticket WHERE status = 'VALID' AND seat_no IS NOT NULL GROUP BY trip_id),
c AS (
  SELECT p.from_stop, p.to_stop, v.max_capacity - p.pairs * COALESCE(s.n, 0) AS seats_left
  FROM trip t JOIN route r ON r.route_id = t.route_id JOIN vehicle v ON v.vehicle_id = t.vehicle_id
  JOIN p ON p.route_id = t.route_id LEFT JOIN s ON s.trip_id = t.trip_id
  WHERE t.status = 'PLANNED' AND t.sched_start > TIMESTAMP '2026-04-30 12:00:00'
)
SELECT from_stop, to_stop, COUNT(*) AS trips, CAST(SUM(seats_left) AS BIGINT) AS seats
FROM c WHERE seats_left > 0 GROUP BY from_stop, to_stop
"""
