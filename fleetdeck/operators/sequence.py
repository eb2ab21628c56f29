"""Ordered scans per key that stay parallel when one key is huge.

Questions such as "the previous reading of this vehicle" or "how many CLOSED
records came before this one" are scans over each key's rows in time order.
A window partitioned by the key alone sends all of a key's rows to one task;
when one vehicle sends a third of all telemetry that task is a third of the
job.  Here every key's timeline is cut into fixed time buckets:

1. the scan runs as a window over ``(key, bucket)``, which hashes a hot key's
   rows across many tasks;
2. a per-``(key, bucket)`` summary (one row per bucket) carries what crosses a
   bucket boundary - the last row of the bucket, or its flag count - and a
   small window over the summaries turns it into each bucket's carry-in;
3. the carry-in is joined back on ``(key, bucket)``.

The result equals a scan over the whole key, for any bucket width.  Keys must
be non-NULL; the time column must be non-NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetdeck.functions.time import time_bucket

_BUCKET = "_seq_bucket"
DEFAULT_BUCKET_SECONDS = 3600.0


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    values: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``order`` and ``values``: the
    previous row of the same key in ``order`` (``order`` must start with
    ``time_col``), NULL for a key's first row.  Also adds ``prefix + 'exists'``.
    """
    keys, order, values = list(keys), list(order), list(values)
    carried = order + [v for v in values if v not in order]
    row = F.struct(*[F.col(c) for c in carried])
    # The window shuffles full rows by (key, bucket) once; the per-bucket
    # summary is a partial aggregate, so only one row per bucket and task
    # crosses its shuffle.
    b = df.withColumn(_BUCKET, time_bucket(time_col, bucket_seconds))

    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    scanned = b.withColumn("_prev_in", F.lag(row).over(w_in))

    last = b.groupBy(*keys, _BUCKET).agg(F.max(row).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BUCKET))
    ).select(*keys, _BUCKET, "_carry")

    joined = scanned.join(carry, [*keys, _BUCKET], "inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_carry"))
    out = joined.withColumn(prefix + "exists", prev.isNotNull())
    for c in carried:
        out = out.withColumn(prefix + c, prev[c])
    return out.drop("_prev_in", "_carry", _BUCKET)


def count_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    flag: Column,
    out_col: str,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out_col``: how many earlier rows of the same key (in ``order``,
    which must start with ``time_col``) have ``flag`` true.

    Rows sharing a count form the islands of a gaps-and-islands problem: for
    example the readings between two below-limit readings.
    """
    return sum_before(df, keys, order, time_col, F.when(flag, F.lit(1)).otherwise(F.lit(0)), out_col, bucket_seconds)


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    value: Column,
    out_col: str,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out_col``: the sum of the whole number ``value`` over earlier rows of the same
    key (in ``order``, which must start with ``time_col``), 0 for a key's first row."""
    keys, order = list(keys), list(order)
    b = df.withColumn(_BUCKET, time_bucket(time_col, bucket_seconds)).withColumn("_flag", value.cast("bigint"))

    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = b.withColumn("_within", F.coalesce(F.sum("_flag").over(w_in), F.lit(0)))

    per_bucket = b.groupBy(*keys, _BUCKET).agg(F.sum("_flag").alias("_n"))
    w_carry = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(w_carry), F.lit(0))).select(
        *keys, _BUCKET, "_offset"
    )

    joined = scanned.join(carry, [*keys, _BUCKET], "inner")
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_within")).cast("bigint")).drop(
        "_flag", "_within", "_offset", _BUCKET
    )
