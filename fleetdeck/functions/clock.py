"""The report clock.

Every look-back window ("the last 24 hours") is measured from one explicit
``as_of`` instant instead of the wall clock, so a report can be rerun and give
the same answer.  Timestamps in the fleet tables are ``timestamp_ntz`` values
holding UTC wall time, so the clock is a naive UTC ``datetime`` and cutoffs are
``timestamp_ntz`` literals that Catalyst folds and pushes into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark setting that fixes the clock of saved runs (see job_as_of).
AS_OF_CONF = "fleetdeck.as_of"
# Clock of saved runs when the setting is absent: the present of the fleet's
# sample data set, so saved reports are reproducible.
SAVED_RUN_AS_OF = "2026-04-30 12:00:00"


def as_of_value(as_of: str | dt.datetime | dt.date | None = None) -> dt.datetime:
    """Return ``as_of`` as a naive UTC datetime; ``None`` means now."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.strip())
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    raise TypeError(f"as_of must be a string, datetime or date, not {type(as_of).__name__}")


def ts_literal(value: str | dt.datetime | dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal for ``value`` (folded to a constant by Catalyst)."""
    moment = as_of_value(value)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def cutoff(as_of=None, *, days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0) -> Column:
    """``as_of`` minus a duration, as a ``timestamp_ntz`` literal."""
    moment = as_of_value(as_of) - dt.timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)
    return ts_literal(moment)


def job_as_of(spark: SparkSession) -> str:
    """Clock for saved runs: the ``fleetdeck.as_of`` setting, else ``SAVED_RUN_AS_OF``."""
    value = spark.conf.get(AS_OF_CONF, None)
    return value if value else SAVED_RUN_AS_OF
