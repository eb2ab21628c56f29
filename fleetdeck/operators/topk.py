"""Sorting, top-k and ranked top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as ``TakeOrderedAndProject``
    (a bounded heap per task), so the input is never sorted as a whole."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k in ``order`` within each group.

    Spark plans the ``rank <= k`` filter as a ``WindowGroupLimit`` below the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def nan_low(c: str) -> Column:
    """Sort key that ranks NaN below every number (as the document store does)."""
    return F.when(F.isnan(F.col(c)), F.lit(float("-inf"))).otherwise(F.col(c))
