"""Bounded as-of join: match each left row to the newest right row of the same
key within a look-back interval.

Spark has no as-of join.  Here both sides are laid in one order of time, and a
left row takes the last right row before it.  Each key's timeline is cut into
spans longer than the interval, so that a hot key's rows are spread over many
tasks.  A right row whose interval reaches into the next span is put there as
well, so every span holds all that its left rows can match.

No left row is paired with more than one right row: the work grows with the
number of rows on both sides, however closely those of one key follow each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdeck.functions.time import epoch_micros

# Length of a span in look-back intervals: one right row in so many is put into two spans.
SPAN = 10


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    within_seconds: float,
    right_tiebreak: str,
    right_payload: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """For each left row, the right row with the same ``by`` value and the
    greatest ``(right_time, right_tiebreak)`` such that
    ``left_time - within_seconds <= right_time <= left_time``.

    Returns every left column plus ``prefix + c`` for ``c`` in
    ``[right_time, *right_payload]``, NULL when nothing matches.
    """
    within = int(round(within_seconds * 1_000_000))
    interval = F.expr(f"INTERVAL {within} MICROSECONDS")
    width = F.lit(max(within, 1) * SPAN)

    # Left rows without a key or time match nothing; they are dealt out by their values.
    placed = F.col(by).isNotNull() & F.col(left_time).isNotNull()
    rows = left.select(
        F.col(by).alias("_by"), F.col(left_time).alias("_time"),
        F.when(placed, F.floor(epoch_micros(left_time) / width)).otherwise(F.xxhash64(*left.columns)).alias("_span"),
        F.struct(*left.columns).alias("_left"),
    )
    carried = list(dict.fromkeys([right_time, right_tiebreak, *right_payload]))
    micros = epoch_micros(right_time)
    spans = F.array_distinct(F.array(F.floor(micros / width), F.floor((micros + F.lit(within)) / width)))
    candidates = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(right_time).alias("_time"), F.explode(spans).alias("_span"), F.struct(*carried).alias("_right")
    )
    # At one time, left rows come after all right rows.
    so_far = Window.partitionBy("_by", "_span").orderBy("_time", F.col("_right").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    newest = candidates.unionByName(rows, allowMissingColumns=True).withColumn("_match", F.last("_right", ignorenulls=True).over(so_far))
    near = F.col(f"_match.{right_time}") >= F.col("_time") - interval
    return newest.where(F.col("_left").isNotNull()).select(
        "_left.*", *[F.when(near, F.col(f"_match.{c}")).alias(prefix + c) for c in dict.fromkeys([right_time, *right_payload])]
    )
