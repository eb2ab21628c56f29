"""Column-level helpers: the report clock, time arithmetic and text normalisation."""

from fleetdeck.functions.clock import as_of_value, cutoff, ts_literal, job_as_of
from fleetdeck.functions.time import day_of, epoch_micros, minute_of, seconds_between, time_bucket, utc_hour
from fleetdeck.functions.text import normalized

__all__ = [
    "as_of_value",
    "cutoff",
    "ts_literal",
    "job_as_of",
    "day_of",
    "epoch_micros",
    "minute_of",
    "seconds_between",
    "time_bucket",
    "utc_hour",
    "normalized",
]
