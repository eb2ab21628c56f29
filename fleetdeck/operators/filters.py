"""Row selection helpers shared by the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdeck.functions.clock import as_of_value, ts_literal



def filter_since(df: DataFrame, col: str, as_of=None, inclusive: bool = True, **duration) -> DataFrame:
    """Rows whose ``col`` is at or after (or, not ``inclusive``, strictly
    after) ``as_of`` minus ``duration`` (``days=``, ``hours=``, ``minutes=``,
    ``seconds=``).  There is no upper bound: later rows are kept.

    The cutoff is a literal, so the filter reaches the Parquet scan.  For a
    table partitioned by day, see ``days_since``.
    """
    edge = ts_literal(as_of_value(as_of) - dt.timedelta(**duration))
    return df.where(F.col(col) >= edge if inclusive else F.col(col) > edge)


def days_since(df: DataFrame, day_col: str, as_of=None, **duration) -> DataFrame:
    """A day-partitioned table cut to the days that a look-back of ``duration``
    before ``as_of`` touches; ``day_col`` names the partition column, the UTC date
    of the rows' time.  Give the result to a look-back report: day folders before
    its cutoff are then never read."""
    return df.where(F.col(day_col) >= F.lit((as_of_value(as_of) - dt.timedelta(**duration)).date()))


def filter_on_date(df: DataFrame, col: str, as_of=None) -> DataFrame:
    """Rows whose ``col`` falls on the UTC calendar date of ``as_of``, as a
    half-open timestamp range that the scan can use."""
    day = as_of_value(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return df.where((F.col(col) >= ts_literal(day)) & (F.col(col) < ts_literal(day + dt.timedelta(days=1))))


def find_rows(df: DataFrame, predicate: Column | None = None, columns: Sequence[str] | None = None,
              order: Sequence[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Filter, optional sort and limit, then projection - a document find.
    A ``limit`` of 0 or ``None`` means no limit (Spark's ``limit(0)`` would
    return nothing)."""
    out = df if predicate is None else df.where(predicate)
    if order:
        out = out.orderBy(*order)
    if limit:
        out = out.limit(limit)
    return out if columns is None else out.select(*columns)


def global_sum(df: DataFrame, col: str, alias: str, rows_required: bool = False) -> DataFrame:
    """Sum of ``col`` over all rows.

    SQL convention (default): always one row, NULL when nothing is summed.
    Document-store convention (``rows_required=True``): no row for empty
    input, and 0 when every value is NULL.
    """
    if not rows_required:
        return df.agg(F.sum(col).alias(alias))
    return (
        df.agg(F.count(F.lit(1)).alias("_n"), F.sum(col).alias("_s"))
        .where(F.col("_n") > 0)
        .select(F.coalesce("_s", F.lit(0).cast(df.schema[col].dataType)).alias(alias))
    )
