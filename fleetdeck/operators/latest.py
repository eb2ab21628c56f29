"""Newest row per key.

Implemented as an aggregate of ``max(struct(time, tiebreak, payload...))``: the
struct orders by time first (NULL lowest) and then by the tie-breaker, so the
greatest struct is the newest row.  The aggregate runs with map-side partial
aggregation (sort-based, since the buffer is a struct, and spilling), so a key
that holds a third of all rows is reduced to one row inside every task before
the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str] = (),
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL its own group): the row with the
    greatest ``time_col`` (NULL lowest), ties to the greatest ``tiebreak``.

    Returns the key columns followed by ``time_col``, the tie-breakers and the
    payload columns (default: every other column) of the winning row.
    """
    keys = list(keys)
    order = [time_col, *tiebreak]
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    carried = order + [c for c in payload if c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in carried])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in carried])
