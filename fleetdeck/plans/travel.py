"""Travel times on road segments, from the tracks of vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.time import seconds_between, utc_hour
from fleetdeck.operators.nearest import nearest_place
from fleetdeck.operators.sequence import previous_row
from fleetdeck.sources.tables import FleetTables


def segment_travel_times(
    vehicle_track: DataFrame, stop: DataFrame, road_segment: DataFrame, radius_m: float = 50, max_minutes: float = 60
) -> DataFrame:
    """Number and median length of the rides over each road segment, by UTC hour.

    A vehicle's positions within ``radius_m`` of a stop are at that stop.  Two such
    positions in a row, at different stops and at most ``max_minutes`` apart, are a ride
    over every segment from the one stop to the other, in the hour when it began.
    """
    seen = vehicle_track.where(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())
    at_stops = nearest_place(seen, stop, "stop_id", radius_m).select("vehicle_id", "ts", "point_id", "stop_id")
    steps = previous_row(at_stops, ["vehicle_id"], ["ts", "point_id"], "ts", ["stop_id"])
    took = seconds_between("prev_ts", "ts")
    rides = steps.where(F.col("prev_exists") & (F.col("prev_stop_id") != F.col("stop_id")) & (took <= max_minutes * 60))
    # All segments between two stops share their rides, so these are summed up before segments come in.
    between = rides.groupBy(
        F.col("prev_stop_id").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"), utc_hour("prev_ts").alias("hour_of_day")
    ).agg(F.count("*").alias("passages"), F.median(took).alias("median_seconds"))
    return road_segment.select("segment_id", "from_stop_id", "to_stop_id").join(between, ["from_stop_id", "to_stop_id"]).select(
        "segment_id", "hour_of_day", "passages", "median_seconds"
    )


def segment_travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return segment_travel_times(t.vehicle_track, t.stop, t.road_segment)


SEGMENT_TRAVEL_TIMES_SQL = """
WITH near AS (
  SELECT vehicle_id, ts, point_id, stop_id, 2 * 6371000 * asin(sqrt(least(1,
           sin(radians(s.lat - p.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2))) AS m
  FROM vehicle_track p, stop s
  WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90
    AND s.lon BETWEEN -180 AND 180 AND s.lat BETWEEN -90 AND 90
), at_stop AS (
  SELECT vehicle_id, ts, point_id, arg_min(stop_id, (m, stop_id)) AS stop_id FROM near GROUP BY 1, 2, 3 HAVING MIN(m) <= 50
), steps AS (
  SELECT *, lag(stop_id) OVER w AS a, lag(ts) OVER w AS t FROM at_stop WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, point_id)
)
SELECT segment_id, CAST(hour(t) AS INT) AS hour_of_day, COUNT(*) AS passages, MEDIAN((epoch_us(ts) - epoch_us(t)) / 1e6) AS median_seconds
FROM steps JOIN road_segment ON from_stop_id = a AND to_stop_id = stop_id
WHERE a <> stop_id AND epoch_us(ts) - epoch_us(t) <= 3600000000
GROUP BY 1, 2
"""
