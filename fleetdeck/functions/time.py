"""Time arithmetic on ``timestamp_ntz`` columns that holds in any session time zone.

A ``timestamp_ntz`` is a wall-clock reading (here: UTC wall time).  Its fields
- date, hour, minute, second with fraction - do not depend on the session
zone, so epoch arithmetic is built from them rather than from a cast to a
zoned timestamp, which would shift around daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Session time-zone names under which a zoned timestamp equals UTC wall time.
UTC_ZONES = {"UTC", "ETC/UTC", "GMT", "ETC/GMT", "UCT", "ETC/UCT", "Z", "ZULU", "UNIVERSAL", "GMT0", "+00:00"}



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone", "").strip().upper() in UTC_ZONES


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-time ``timestamp_ntz``.

    In a UTC session the value is read straight from a cast to a zoned
    timestamp (no arithmetic); in any other session zone it is built from the
    wall-clock fields, which no zone rule can shift.
    """
    ts = _col(c)
    if _session_is_utc():
        return F.unix_micros(ts.cast("timestamp"))
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6): seconds with microseconds
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, with microsecond fractions, as a double."""
    return (epoch_micros(_col(end)) - epoch_micros(_col(start))) / F.lit(1_000_000.0)


def time_bucket(c, width_seconds: float) -> Column:
    """Index of the ``width_seconds``-wide bucket (aligned to the epoch) holding ``c``."""
    width = max(int(round(width_seconds * 1_000_000)), 1)
    return F.floor(epoch_micros(_col(c)) / F.lit(width)).cast("bigint")


def day_of(c) -> Column:
    """UTC calendar date of a ``timestamp_ntz`` holding UTC wall time."""
    return F.to_date(_col(c))


def utc_hour(c) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.hour(_col(c)).cast("int")


def minute_of(c) -> Column:
    """``c`` truncated to the start of its minute, as ``timestamp_ntz``: the
    seconds within the minute are subtracted as an interval, with no time-zone
    conversion."""
    ts = _col(c)
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts))
