"""The road network: stops joined by directed road segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.operators.graph import connected_components, shortest_distances, shortest_ways
from fleetdeck.sources.tables import FleetTables


def stop_shortest_distance(road_segment: DataFrame, source_stop: int = 1) -> DataFrame:
    """Least road distance from ``source_stop`` to every stop reachable over
    directed segments (non-negative lengths); the source itself at 0."""
    edges = road_segment.where(
        F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull() & (F.col("distance_m") >= 0)
    ).select(F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"),
             F.col("distance_m").cast("bigint").alias("weight"))
    return shortest_distances(edges, source_stop).select(
        F.col("node").alias("stop_id"), F.col("distance").alias("distance_m")
    )


def stop_connected_components(road_segment: DataFrame, route_stop: DataFrame) -> DataFrame:
    """Every stop (from routes or segment ends) with the smallest stop id of
    the network of segments it belongs to, ignoring direction."""
    ends = road_segment.where(F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull()).select(
        F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst")
    )
    nodes = (
        route_stop.select(F.col("stop_id").alias("node"))
        .unionByName(road_segment.select(F.col("from_stop_id").alias("node")))
        .unionByName(road_segment.select(F.col("to_stop_id").alias("node")))
        .where(F.col("node").isNotNull())
    )
    return connected_components(nodes, ends).select(
        F.col("node").alias("stop_id"), F.col("component").alias("component_id")
    )


def congestion_detours(road_segment: DataFrame, threshold: float = 1.8) -> DataFrame:
    """For every congested segment, the shortest way around it.

    A segment is congested above ``threshold``; a detour uses only segments that are
    not, in their direction, with known ends and lengths of at least 0.  ``detour`` lists
    them in driving order and ``detour_m`` is their length; both are null if there is no
    way.  Segments without two different ends are left out.
    """
    congested = F.coalesce(F.col("congestion_fact") > threshold, F.lit(False))
    joined = road_segment.where(F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull())
    blocked = joined.where(congested & (F.col("from_stop_id") != F.col("to_stop_id")))
    free = joined.where(~congested & (F.col("distance_m") >= 0)).select(
        F.col("segment_id").alias("edge"), F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"), F.col("distance_m").alias("weight")
    )
    ways = shortest_ways(free, blocked.select(F.col("from_stop_id").alias("source")))
    return blocked.join(
        ways, (F.col("from_stop_id") == F.col("source")) & (F.col("to_stop_id") == F.col("node")), "left"
    ).select("segment_id", "distance_m", F.col("distance").alias("detour_m"), F.col("way").alias("detour"))


def stop_shortest_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_shortest_distance(FleetTables(spark, tables_dir).road_segment)


def congestion_detours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return congestion_detours(FleetTables(spark, tables_dir).road_segment)


def stop_connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FleetTables(spark, tables_dir)
    return stop_connected_components(t.road_segment, t.route_stop)


# ------------------------------------------------ reference SQL (DuckDB dialect)

STOP_SHORTEST_DISTANCE_SQL = """
WITH RECURSIVE e AS (
  SELECT from_stop_id AS src, to_stop_id AS dst, MIN(distance_m) AS w FROM road_segment
  WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL AND distance_m >= 0 GROUP BY 1, 2
), walk(node, d) USING KEY (node) AS (
  SELECT CAST(1 AS BIGINT), CAST(0 AS BIGINT)
  UNION
  SELECT e.dst, MIN(walk.d + e.w) FROM walk JOIN e ON e.src = walk.node
  LEFT JOIN recurring.walk AS known ON known.node = e.dst
  GROUP BY e.dst HAVING MIN(walk.d + e.w) < COALESCE(MIN(known.d), 9223372036854775807)
)
SELECT node AS stop_id, d AS distance_m FROM walk
"""

STOP_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE n AS (
  SELECT stop_id AS node FROM route_stop WHERE stop_id IS NOT NULL
  UNION SELECT from_stop_id FROM road_segment WHERE from_stop_id IS NOT NULL
  UNION SELECT to_stop_id FROM road_segment WHERE to_stop_id IS NOT NULL
), e AS (
  SELECT from_stop_id AS a, to_stop_id AS b FROM road_segment WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
  UNION SELECT to_stop_id, from_stop_id FROM road_segment WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
), lab(node, comp) USING KEY (node) AS (
  SELECT node, node FROM n
  UNION
  SELECT e.b, MIN(lab.comp) FROM lab JOIN e ON e.a = lab.node
  LEFT JOIN recurring.lab AS known ON known.node = e.b
  GROUP BY e.b HAVING MIN(lab.comp) < MIN(known.comp)
)
SELECT node AS stop_id, comp AS component_id FROM lab
"""
