"""Refreshing all results of the dashboard in one run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetdeck.functions.clock import as_of_value, job_as_of
from fleetdeck.plans.saved import SAVED_QUERIES, Saved
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables

LOG = logging.getLogger(__name__)

# The saved queries that the dashboard shows.
DASHBOARD = (
    "remaining_seats", "user_spend", "available_trips", "vehicles_in_progress_today", "congested_segments",
    "live_vehicle_load", "negative_balance_users", "balance_stats_by_role", "vehicle_utilization", "max_temp_per_vehicle",
    "min_battery_per_vehicle", "avg_speed_per_vehicle", "sensor_drift", "latest_sensor_readings", "latest_co2_reading",
    "top_congested_segments", "active_vehicle_locations", "open_doors", "battery_daily_average", "total_mileage",
    "alert_counts_by_type",
)
# Most saved queries are small; so many run side by side.
AT_ONCE = 4


def refresh_dashboard(tables: FleetTables, path: str, as_of=None, queries: Mapping[str, Saved] | None = None) -> DataFrame:
    """Run ``queries`` (default: all of the dashboard) for one point in time and store
    each result as the table ``path``/<query>.

    A result takes the place of the previous one once it is complete.  A query that
    fails leaves its previous table as it is and does not stop the others.  Returns
    query, row_count (null if it failed) and error (null if it did not).
    """
    spark, moment = tables.spark, as_of_value(as_of)
    queries = {name: SAVED_QUERIES[name] for name in DASHBOARD} if queries is None else queries

    def refresh(name: str) -> tuple[str, int | None, str | None]:
        try:
            result = queries[name](tables, moment)
            stored = StoredTable(spark, f"{path}/{name}", result.schema)
            stored.replace(result, str(moment))
            return name, stored.read().count(), None
        except Exception as error:  # whatever is wrong with one query, the others go on
            LOG.exception("saved query %s failed", name)
            return name, None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(AT_ONCE) as pool:
        outcomes = list(pool.map(inheritable_thread_target(spark)(refresh), queries))
    return spark.createDataFrame(outcomes, "query string, row_count bigint, error string")


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard's results in a fresh folder; return their row counts."""
    outcomes = refresh_dashboard(FleetTables(spark, tables_dir), scratch_dir(spark, "dashboard"), job_as_of(spark))
    return outcomes.select("query", "row_count")
