"""Day-partitioned time series: store measurements per series and read a
series and time range back cheaply.

Layout: one folder per UTC ``day``; inside a day, rows are range-partitioned
and sorted by (series, time), so Parquet row-group statistics on the series key
and time let a range read skip most of each day's files.  A range read filters
on ``day`` (partition pruning - a filter on the time column alone prunes no
folders) and on series and time (pushed to the Parquet reader).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.functions.clock import as_of_value, ts_literal
from fleetdeck.functions.time import day_of
from fleetdeck.sources.stored import StoredTable


def series_layout(df: DataFrame, series_key: str, time_col: str, values: list[str]) -> DataFrame:
    """The columns of the stored series: key, time, values and ``day``."""
    return df.select(series_key, time_col, *values, day_of(time_col).alias("day"))


def stored_series(spark: SparkSession, path: str, schema: str, series_key: str, time_col: str = "ts") -> StoredTable:
    """The stored series at ``path``.  Rows are split over files by (day, key, time), so
    a series that holds most of a day's rows is still written by several tasks."""
    return StoredTable(spark, path, schema, time_col=time_col, cluster_by=[series_key, time_col])


def read_range(series: StoredTable, series_key: str, key_value, t0, t1, time_col: str = "ts") -> DataFrame:
    """Rows of one series with ``t0 <= time < t1`` (half-open)."""
    start, end = as_of_value(t0), as_of_value(t1)
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return series.read().where(
        (F.col("day") >= F.lit(start.date()))
        & (F.col("day") <= F.lit(last_day))
        & (F.col(series_key) == F.lit(key_value))
        & (F.col(time_col) >= ts_literal(start))
        & (F.col(time_col) < ts_literal(end))
    )
