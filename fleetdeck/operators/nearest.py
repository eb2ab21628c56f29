"""Nearest place on a sphere within a radius, as an equality join."""

from __future__ import annotations

from math import radians, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres along the surface between two points given in degrees."""
    dlat, dlon = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    half = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def on_earth(df: DataFrame) -> DataFrame:
    """Rows with a longitude within 180 and a latitude within 90 degrees."""
    return df.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))


def _cell(width: float) -> list[Column]:
    """The cube of a spatial grid that a point on the unit sphere lies in."""
    lon, lat = F.radians("lon"), F.radians("lat")
    return [F.floor(x / width).cast("int") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_place(points: DataFrame, places: DataFrame, place_key: str, radius_m: float) -> DataFrame:
    """``points`` with the ``place_key`` of the nearest place, if it is at most ``radius_m``
    away (of equally near ones the lowest); other points are left out.

    Both tables have lon and lat.  The globe is cut into cubes of a spatial grid, which
    has no date line and no poles.  A point is compared with the places of its own cube
    and those around it.  For each cube a place is listed, once; points are not repeated
    or moved unless the list of places is too long to send around.
    """
    # A cube is as wide as the straight line between points that far apart, and a hair more.
    width = max(2 * sin(min(radius_m / EARTH_RADIUS_M / 2, radians(90))), 1e-9) * (1 + 1e-6)
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    listed = on_earth(places).select(F.col(place_key), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), *[
        cell.alias(name) for name, cell in zip(("_x", "_y", "_z"), _cell(width), strict=True)
    ])
    for axis in ("_x", "_y", "_z"):
        listed = listed.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    place = F.struct("_lon", "_lat", place_key)
    listed = listed.groupBy("_x", "_y", "_z").agg(F.collect_list(place).alias("_places"))

    placed = on_earth(points).withColumns(dict(zip(("_x", "_y", "_z"), _cell(width), strict=True)))
    near = F.transform("_places", lambda x: F.struct(
        distance_m(F.col("lon"), F.col("lat"), x["_lon"], x["_lat"]).alias("m"), x[place_key].alias("key")
    ))
    found = placed.join(listed, ["_x", "_y", "_z"]).withColumn("_near", F.array_min(near))
    return found.where(F.col("_near.m") <= radius_m).select(*points.columns, F.col("_near.key").alias(place_key))
