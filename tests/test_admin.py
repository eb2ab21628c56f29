"""Administrator reports against reference SQL and hand-made edge cases (rows made up for the tests)."""

from decimal import Decimal

import pytest

from fleetdeck.plans import admin
from tests.sqlcheck import assert_matches, rows_of

AS_OF = "2026-04-30 12:00:00"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_admin_reports_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(admin.negative_balance_users_job(spark, d), d, admin.NEGATIVE_BALANCE_USERS_SQL)
    assert_matches(admin.balance_stats_by_role_job(spark, d), d, admin.BALANCE_STATS_BY_ROLE_SQL)
    assert_matches(admin.vehicle_utilization_job(spark, d), d, admin.VEHICLE_UTILIZATION_SQL)
    assert_matches(admin.negative_balance_active_riders_job(spark, d), d, admin.NEGATIVE_BALANCE_ACTIVE_RIDERS_SQL)
    assert_matches(admin.rider_activity_by_role_job(spark, d), d, admin.RIDER_ACTIVITY_BY_ROLE_SQL)


def test_balance_stats_edges(spark):
    users = spark.createDataFrame(
        [(1, "a", "A", Decimal("9.99")), (2, "b", "A", Decimal("10.00")), (3, "c", "A", None), (4, "d", "B", None)],
        "user_id bigint, full_name string, role string, card_balance decimal(12,2)",
    )
    rows = rows_of(admin.balance_stats_by_role(users))
    assert rows == [("B", 1, None, 0), ("A", 3, "10", 1)]


def test_balance_mean_rounds_once(spark):
    data = [(i, "x", "R", Decimal("0.01")) for i in range(15000)] + [
        (15000 + i, "x", "R", Decimal("0.00")) for i in range(15001)
    ]
    users = spark.createDataFrame(data, "user_id bigint, full_name string, role string, card_balance decimal(12,2)")
    (row,) = admin.balance_stats_by_role(users).collect()
    assert row.avg_balance == Decimal("0.00")


def test_vehicle_utilization_edges(spark):
    vehicle = spark.createDataFrame(
        [(1, "P1", "M", 3, 1), (2, "P2", "M", 3, None)],
        "vehicle_id bigint, plate string, model string, max_capacity int, current_load int",
    )
    trip = spark.createDataFrame([], "trip_id bigint, vehicle_id bigint, status string, sched_start timestamp_ntz")
    rows = rows_of(admin.vehicle_utilization(vehicle, trip, as_of=AS_OF))
    assert rows == [(1, "P1", "M", 3, 0, 0, "33.33"), (2, "P2", "M", 3, 0, 0, None)]


def test_vehicle_utilization_zero_capacity_fails(spark):
    vehicle = spark.createDataFrame(
        [(1, "P1", "M", 0, 1)], "vehicle_id bigint, plate string, model string, max_capacity int, current_load int"
    )
    trip = spark.createDataFrame([], "trip_id bigint, vehicle_id bigint, status string, sched_start timestamp_ntz")
    with pytest.raises(Exception):
        admin.vehicle_utilization(vehicle, trip, as_of=AS_OF).collect()
