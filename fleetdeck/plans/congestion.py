"""Road congestion: profiles, daily rankings, the current-factor refresh and a
short-term forecast, from the per-segment congestion time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import as_of_value, job_as_of, ts_literal
from fleetdeck.functions.time import day_of, utc_hour
from fleetdeck.operators.filters import filter_since
from fleetdeck.operators.topk import top_k_per_group
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables


def _measured(road_congestion_ts: DataFrame) -> DataFrame:
    return road_congestion_ts.where(F.col("segment_id").isNotNull() & F.col("congestion_fact").isNotNull())


def congestion_hourly_profile(road_congestion_ts: DataFrame) -> DataFrame:
    """Samples and mean factor per segment and UTC hour of day, whole history."""
    return (
        _measured(road_congestion_ts)
        .groupBy("segment_id", utc_hour("ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("samples"), F.avg("congestion_fact").alias("avg_cf"))
    )


def daily_top_congested_segments(road_congestion_ts: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` segments with the highest mean factor, ranked
    1..k (ties to the lower segment id)."""
    daily = (
        _measured(road_congestion_ts)
        .groupBy(day_of("ts").alias("day"), "segment_id")
        .agg(F.avg("congestion_fact").alias("avg_cf"))
    )
    ranked = top_k_per_group(daily, ["day"], k, [F.col("avg_cf").desc(), F.col("segment_id").asc()])
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "segment_id", "avg_cf")


def segment_congestion_refresh(road_segment: DataFrame, road_congestion_ts: DataFrame, minutes: float = 5,
                               as_of=None) -> DataFrame:
    """The segment table with each factor replaced by the mean of the
    segment's measurements in ``[as_of - minutes, as_of]``; segments without
    recent measurements keep their stored factor."""
    recent = (
        filter_since(road_congestion_ts, "ts", as_of, minutes=minutes)
        .where(F.col("congestion_fact").isNotNull() & (F.col("ts") <= ts_literal(as_of)))
        .groupBy("segment_id")
        .agg(F.avg("congestion_fact").alias("_recent"))
    )
    return road_segment.join(recent, "segment_id", "left").select(
        "segment_id",
        "from_stop_id",
        "to_stop_id",
        F.coalesce("_recent", "congestion_fact").alias("congestion_fact"),
        "distance_m",
    )


def refresh_segment_table(segments: StoredTable, road_congestion_ts: DataFrame, minutes: float = 5, as_of=None) -> DataFrame:
    """Refresh the stored segment table from recent measurements and return it.
    Readers see the old rows until all new ones are written."""
    refreshed = segment_congestion_refresh(segments.read(), road_congestion_ts, minutes, as_of)
    segments.replace(refreshed, f"congestion at {as_of_value(as_of)}")
    return segments.read()


def congestion_forecast(road_congestion_ts: DataFrame, horizon_hours: int = 6,
                        prior_samples: float = 30, as_of=None) -> DataFrame:
    """Forecast each segment's factor for the next ``horizon_hours`` whole
    hours after ``as_of`` from its daily pattern.

    The model is a shrunk seasonal mean over all measurements up to ``as_of``
    but the negative factors that faulty sensors send: the segment's mean in the same UTC hour of
    day, pulled toward the segment's overall mean with the weight of
    ``prior_samples`` measurements, ``(hour_sum + prior * mean) / (hour_n +
    prior)``.  An hour seen rarely thus falls back to the overall level, one
    seen often follows its own pattern.  ``samples`` is the number of
    measurements in that hour.  Every step is a grouped aggregate and an
    equi-join on the segment.
    """
    moment = as_of_value(as_of)
    start = moment.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    history = _measured(road_congestion_ts).where(
        (F.col("ts") <= ts_literal(moment)) & (F.col("congestion_fact") >= 0)
    )
    hourly = history.groupBy("segment_id", utc_hour("ts").alias("hour_of_day")).agg(
        F.sum("congestion_fact").alias("_hour_sum"), F.count(F.lit(1)).alias("_hour_n")
    )
    # The segment's overall mean comes from its hourly sums: one pass over history.
    overall = hourly.groupBy("segment_id").agg((F.sum("_hour_sum") / F.sum("_hour_n")).alias("_mean"))
    steps = overall.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1)))).withColumn(
        "forecast_ts", ts_literal(start) + F.make_dt_interval(F.lit(0), F.col("_step"))
    ).withColumn("hour_of_day", utc_hour("forecast_ts"))
    prior = F.lit(float(prior_samples))
    hour_sum = F.coalesce("_hour_sum", F.lit(0.0))
    hour_n = F.coalesce("_hour_n", F.lit(0))
    return steps.join(hourly, ["segment_id", "hour_of_day"], "left").select(
        "segment_id",
        "forecast_ts",
        "hour_of_day",
        F.when(hour_n + prior > 0, (hour_sum + prior * F.col("_mean")) / (hour_n + prior))
        .otherwise(F.col("_mean"))
        .alias("forecast_cf"),
        hour_n.cast("bigint").alias("samples"),
    )


# ---------------------------------------------------------------- saved runs

def congestion_hourly_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return congestion_hourly_profile(FleetTables(spark, tables_dir).road_congestion_ts)


def daily_top_congested_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top_congested_segments(FleetTables(spark, tables_dir).road_congestion_ts)


def segment_congestion_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a fresh copy of the segment table in place and return it as stored."""
    t = FleetTables(spark, tables_dir)
    stored = StoredTable(spark, scratch_dir(spark, "segment-refresh"), t.road_segment.schema)
    stored.load(t.road_segment, "segment table")
    return refresh_segment_table(stored, t.road_congestion_ts, as_of=job_as_of(spark))


def congestion_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return congestion_forecast(FleetTables(spark, tables_dir).road_congestion_ts, as_of=job_as_of(spark))


# ------------------------------------------------ reference SQL (DuckDB dialect)

CONGESTION_HOURLY_PROFILE_SQL = """
SELECT segment_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, COUNT(*) AS samples, AVG(congestion_fact) AS avg_cf
FROM road_congestion_ts WHERE segment_id IS NOT NULL AND congestion_fact IS NOT NULL
GROUP BY 1, 2
"""

DAILY_TOP_CONGESTED_SEGMENTS_SQL = """
WITH d AS (
  SELECT CAST(ts AS DATE) AS day, segment_id, AVG(congestion_fact) AS avg_cf FROM road_congestion_ts
  WHERE segment_id IS NOT NULL AND congestion_fact IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_cf DESC, segment_id ASC) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, segment_id, avg_cf FROM r WHERE rank <= 5
"""

SEGMENT_CONGESTION_REFRESH_SQL = """
WITH r AS (
  SELECT segment_id, AVG(congestion_fact) AS m FROM road_congestion_ts
  WHERE congestion_fact IS NOT NULL
    AND ts BETWEEN TIMESTAMP '2026-04-30 12:00:00' - INTERVAL 5 MINUTE AND TIMESTAMP '2026-04-30 12:00:00'
  GROUP BY segment_id
)
SELECT s.segment_id, s.from_stop_id, s.to_stop_id, COALESCE(r.m, s.congestion_fact) AS congestion_fact, s.distance_m
FROM road_segment s LEFT JOIN r ON r.segment_id = s.segment_id
"""
