"""Schemas of the fleet tables and how to load them.

Every table is read with an explicit schema: scans never infer, a device that
sends a missing field yields NULL, and a mistyped file fails loudly instead of
silently changing a report.  Tables live as ``<dir>/<name>.parquet`` (a file or
a folder of files), so the same code reads local test data and a lake prefix.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Relational tables of the operator and document/time-series collections of
# the vehicles, as Spark DDL.  Ids are 64-bit; timestamps hold UTC wall time.
TABLE_SCHEMAS: dict[str, str] = {
    "route": "route_id BIGINT, route_name STRING",
    "route_stop": "route_id BIGINT, stop_id BIGINT, seq_in_route INT",
    "users": "user_id BIGINT, full_name STRING, role STRING, card_balance DECIMAL(12,2)",
    "vehicle": (
        "vehicle_id BIGINT, plate STRING, model STRING, max_capacity INT, current_load INT, "
        "lon DOUBLE, lat DOUBLE, updated_at TIMESTAMP_NTZ"
    ),
    "trip": (
        "trip_id BIGINT, route_id BIGINT, vehicle_id BIGINT, status STRING, direction STRING, "
        "sched_start TIMESTAMP_NTZ"
    ),
    "ticket": (
        "trip_id BIGINT, user_id BIGINT, seat_no INT, status STRING, price DECIMAL(12,2), "
        "purchase_time TIMESTAMP_NTZ"
    ),
    "road_segment": (
        "segment_id BIGINT, from_stop_id BIGINT, to_stop_id BIGINT, congestion_fact DOUBLE, distance_m INT"
    ),
    "vehicle_telemetry": (
        "_id STRING, vehicle_id BIGINT, ts TIMESTAMP_NTZ, speed DOUBLE, temp DOUBLE, battery DOUBLE, "
        "lon DOUBLE, lat DOUBLE"
    ),
    "vehicle_alerts": "_id STRING, vehicle_id BIGINT, alert_type STRING, ts TIMESTAMP_NTZ, severity STRING",
    "sensor_reading": "_id STRING, sensor_id BIGINT, ts TIMESTAMP_NTZ, value DOUBLE",
    "road_congestion_ts": "segment_id BIGINT, ts TIMESTAMP_NTZ, congestion_fact DOUBLE",
    "door_status": "_id STRING, vehicle_id BIGINT, door STRING, status STRING, ts TIMESTAMP_NTZ",
    "stop": "stop_id BIGINT, stop_name STRING, lon DOUBLE, lat DOUBLE",
    "trip_run": "trip_id BIGINT, departed_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
    "vehicle_track": "point_id BIGINT, vehicle_id BIGINT, ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE",
    "raw_document": "doc_id BIGINT, collection STRING, body STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one fleet table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table from a live database in ``num_partitions``
    parallel range queries on ``partition_column`` (an integer key), and cast
    it to the declared schema of fleet table ``name``.

    Filters and projections applied afterwards are pushed into the database
    queries by Spark's JDBC source.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_documents(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a document collection stored as JSON Lines (or Parquet by extension).

    Documents may lack fields; with a schema those read as NULL.  Without one
    Spark samples the files to infer it, which is only sensible for exploration.
    """
    if path.endswith(".parquet"):
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


class FleetTables:
    """Lazy accessors for the fleet tables under one folder or prefix."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def route(self) -> DataFrame:
        return self.table("route")

    @cached_property
    def route_stop(self) -> DataFrame:
        return self.table("route_stop")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def vehicle(self) -> DataFrame:
        return self.table("vehicle")

    @cached_property
    def trip(self) -> DataFrame:
        return self.table("trip")

    @cached_property
    def ticket(self) -> DataFrame:
        return self.table("ticket")

    @cached_property
    def road_segment(self) -> DataFrame:
        return self.table("road_segment")

    @cached_property
    def vehicle_telemetry(self) -> DataFrame:
        return self.table("vehicle_telemetry")

    @cached_property
    def vehicle_alerts(self) -> DataFrame:
        return self.table("vehicle_alerts")

    @cached_property
    def sensor_reading(self) -> DataFrame:
        return self.table("sensor_reading")

    @cached_property
    def road_congestion_ts(self) -> DataFrame:
        return self.table("road_congestion_ts")

    @cached_property
    def door_status(self) -> DataFrame:
        return self.table("door_status")

    @cached_property
    def stop(self) -> DataFrame:
        return self.table("stop")

    @cached_property
    def trip_run(self) -> DataFrame:
        return self.table("trip_run")

    @cached_property
    def vehicle_track(self) -> DataFrame:
        return self.table("vehicle_track")

    @cached_property
    def raw_document(self) -> DataFrame:
        return self.table("raw_document")
