"""Administrator reports: card balances and fleet utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import cutoff, job_as_of
from fleetdeck.sources.tables import FleetTables


def negative_balance_users(users: DataFrame) -> DataFrame:
    """Users whose card balance is below zero (zero and NULL left out)."""
    return users.where(F.col("card_balance") < 0).select("user_id", "full_name", "card_balance")


def balance_stats_by_role(users: DataFrame, low: float = 10) -> DataFrame:
    """Per role: user count, exact mean balance to 2 places and low-balance count.

    The mean is ``sum / count`` on decimals rounded once, half away from zero;
    Spark's ``avg`` on decimals would round to 6 places first and could turn
    0.0049998 into 0.01.  Highest mean first, NULL means first.
    """
    exact_mean = F.sum("card_balance") / F.count("card_balance")
    return (
        users.groupBy(F.col("role").alias("role_name"))
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.round(exact_mean, 2).cast("decimal(12,2)").alias("avg_balance"),
            F.count_if(F.col("card_balance") < F.lit(low)).alias("low_balance_count"),
        )
        .orderBy(F.col("avg_balance").desc_nulls_first())
    )


def vehicle_utilization(vehicle: DataFrame, trip: DataFrame, days: float = 7, as_of=None) -> DataFrame:
    """Every vehicle with its trips since ``as_of - days`` (future ones too),
    how many are COMPLETED, and current load as a percent of capacity.

    Trips are counted per vehicle before the join (one row per vehicle leaves
    the aggregate), so the join never sees the trip table's skew.  A zero
    capacity with a load raises, as ANSI division by zero does.
    """
    counts = (
        trip.where(F.col("sched_start") >= cutoff(as_of, days=days))
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(F.col("status") == "COMPLETED").alias("completed_trips"),
        )
    )
    percent = F.col("current_load").cast("decimal(20,0)") * F.lit(100) / F.col("max_capacity").cast("decimal(10,0)")
    return (
        vehicle.join(counts, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "plate",
            "model",
            "max_capacity",
            F.coalesce("total_trips", F.lit(0)).cast("bigint").alias("total_trips"),
            F.coalesce("completed_trips", F.lit(0)).cast("bigint").alias("completed_trips"),
            F.round(percent, 2).cast("decimal(12,2)").alias("avg_utilization_percent"),
        )
        .orderBy(F.col("avg_utilization_percent").desc_nulls_last())
    )


def negative_balance_active_riders(users: DataFrame, ticket: DataFrame, days: float = 30, as_of=None) -> DataFrame:
    """Users with a negative balance who bought VALID tickets since ``as_of - days``."""
    recent = (
        ticket.where((F.col("status") == "VALID") & (F.col("purchase_time") >= cutoff(as_of, days=days)))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recent_tickets"))
    )
    return (
        users.where(F.col("card_balance") < 0)
        .join(recent, "user_id", "inner")
        .select("user_id", "full_name", "card_balance", "recent_tickets")
    )


def rider_activity_by_role(users: DataFrame, ticket: DataFrame, days: float = 30, as_of=None) -> DataFrame:
    """Per role: users, users who rode since ``as_of - days``, their tickets
    (not refunded) and spend.  Tickets are reduced to one row per user before
    the join, so a rider who buys far more than others costs nothing extra."""
    per_user = (
        ticket.where(
            (F.col("purchase_time") >= cutoff(as_of, days=days))
            & F.col("status").isNotNull()
            & (F.col("status") != "REFUNDED")
        )
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    )
    return (
        users.join(per_user, "user_id", "left")
        .groupBy("role")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("n").alias("active_riders"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tickets"),
            F.sum("spent").cast("decimal(22,2)").alias("spend"),
        )
    )


# ---------------------------------------------------------------- saved runs

def negative_balance_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_balance_users(FleetTables(spark, tables_dir).users)


def balance_stats_by_role_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_stats_by_role(FleetTables(spark, tables_dir).users)


def vehicle_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return vehicle_utilization(t.vehicle, t.trip, as_of=job_as_of(spark))


def negative_balance_active_riders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return negative_balance_active_riders(t.users, t.ticket, as_of=job_as_of(spark))


def rider_activity_by_role_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return rider_activity_by_role(t.users, t.ticket, as_of=job_as_of(spark))


# ------------------------------------------------ reference SQL (DuckDB dialect)

NEGATIVE_BALANCE_USERS_SQL = """
SELECT user_id, full_name, card_balance FROM users WHERE card_balance < 0
"""

# Mean to 2 places, half away from zero, in integer cents so no engine rounding interferes.
BALANCE_STATS_BY_ROLE_SQL = """
WITH g AS (
  SELECT role AS role_name, COUNT(*) AS user_count,
         SUM(CAST(card_balance * 100 AS HUGEINT)) AS cents, COUNT(card_balance) AS n,
         COUNT(*) FILTER (WHERE card_balance < 10) AS low_balance_count
  FROM users GROUP BY role
)
SELECT role_name, user_count,
       CAST(CASE WHEN n = 0 THEN NULL
                 WHEN cents >= 0 THEN (2 * cents + n) // (2 * n)
                 ELSE -((2 * (-cents) + n) // (2 * n)) END AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
         AS avg_balance,
       low_balance_count
FROM g
"""

VEHICLE_UTILIZATION_SQL = """
WITH t AS (
  SELECT vehicle_id, COUNT(*) AS total_trips, COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_trips
  FROM trip WHERE sched_start >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 7 DAY
  GROUP BY vehicle_id
), v AS (
  SELECT *, CAST(current_load AS HUGEINT) * 10000 AS num, CAST(max_capacity AS HUGEINT) AS cap FROM vehicle
)
SELECT v.vehicle_id, v.plate, v.model, v.max_capacity,
       CAST(COALESCE(t.total_trips, 0) AS BIGINT) AS total_trips,
       CAST(COALESCE(t.completed_trips, 0) AS BIGINT) AS completed_trips,
       CAST(CASE WHEN num >= 0 THEN (2 * num + cap) // (2 * cap)
                 ELSE -((2 * (-num) + cap) // (2 * cap)) END AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
         AS avg_utilization_percent
FROM v LEFT JOIN t ON v.vehicle_id = t.vehicle_id
"""

NEGATIVE_BALANCE_ACTIVE_RIDERS_SQL = """
SELECT u.user_id, u.full_name, u.card_balance, COUNT(*) AS recent_tickets
FROM users u JOIN ticket k ON k.user_id = u.user_id
WHERE u.card_balance < 0 AND k.status = 'VALID'
  AND k.purchase_time >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 DAY
GROUP BY u.user_id, u.full_name, u.card_balance
"""

RIDER_ACTIVITY_BY_ROLE_SQL = """
WITH q AS (
  SELECT user_id, COUNT(*) AS n, SUM(price) AS spent FROM ticket
  WHERE purchase_time >= TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 30 DAY
    AND status IS NOT NULL AND status <> 'REFUNDED'
  GROUP BY user_id
)
SELECT u.role, COUNT(*) AS users, COUNT(q.n) AS active_riders,
       CAST(COALESCE(SUM(q.n), 0) AS BIGINT) AS tickets, CAST(SUM(q.spent) AS DECIMAL(22,2)) AS spend
FROM users u LEFT JOIN q ON q.user_id = u.user_id
GROUP BY u.role
"""
