"""Joining rows to per-key facts when one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner",
               salts: int = 32) -> DataFrame:
    """Join ``rows`` to ``facts`` (one row per ``key``) with each key's rows dealt
    over ``salts`` tasks by a hash of their ``spread_by`` value.

    Spark does not split a skewed key when one side is already grouped by it, so
    every fact is repeated per salt and the join is on (key, salt).  Rows keep their
    columns; a small ``facts`` table is still broadcast.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    repeated = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [key, "_salt"], how).drop("_salt")
