"""Rule-based validation of raw documents.

A rule is a name and a boolean column.  A row fails a rule when the column is
false *or NULL*, so a missing field never slips through.  Every row gets a
``violations`` array listing failed rule names in declaration order (empty,
never NULL, when the row is valid), computed in one projection inside
whole-stage codegen with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def _present(name: str) -> Column:
    return F.col(name).isNotNull()


def _finite(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(F.col(name))


def _in_range(name: str, low: float | None, high: float | None) -> Column:
    cond = _finite(name)
    if low is not None:
        cond = cond & (F.col(name) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(name) <= F.lit(high))
    return cond


def _one_of(name: str, allowed: Sequence[str]) -> Column:
    return F.col(name).isNotNull() & F.col(name).isin(*allowed)


# Declared enumerations of the alert and sensor collections.
ALERT_TYPES = ("OVER_SPEED", "HIGH_TEMP", "HARSH_BRAKE", "BATTERY_LOW")
ALERT_SEVERITIES = ("LOW", "MEDIUM", "HIGH")
SENSOR_TYPES = ("SPEED", "TEMP", "BATTERY")


def telemetry_rules() -> list[Rule]:
    """Declared telemetry rules: ids and time present, readings finite and in range (inclusive)."""
    return [
        ("vehicle_id", _present("vehicle_id")),
        ("ts", _present("ts")),
        ("speed", _in_range("speed", 0.0, 120.0)),
        ("temp", _in_range("temp", -20.0, None)),
        ("battery", _in_range("battery", 0.0, 100.0)),
        ("lon", _in_range("lon", -180.0, 180.0)),
        ("lat", _in_range("lat", -90.0, 90.0)),
    ]


def alert_rules() -> list[Rule]:
    """Declared alert rules; enumerations match case-sensitively, white space counts."""
    return [
        ("vehicle_id", _present("vehicle_id")),
        ("alert_type", _one_of("alert_type", ALERT_TYPES)),
        ("ts", _present("ts")),
        ("severity", _one_of("severity", ALERT_SEVERITIES)),
    ]


def sensor_rules() -> list[Rule]:
    """Declared sensor-registry rules: integer ids, a unit text and a known type."""
    return [
        ("sensor_id", _present("sensor_id")),
        ("type", _one_of("type", SENSOR_TYPES)),
        ("unit", _present("unit")),
        ("vehicle_id", _present("vehicle_id")),
    ]


def passes(rules: Sequence[Rule]) -> Column:
    """Filter condition that keeps a row exactly when every rule holds.

    A plain conjunction: as a filter a NULL result drops the row like false,
    and unlike a ``coalesce`` per rule it lets Catalyst push the range and
    equality parts of the rules into the Parquet scan.
    """
    cond = None
    for _, rule in rules:
        cond = rule if cond is None else cond & rule
    return F.lit(True) if cond is None else cond


def violations(rules: Sequence[Rule]) -> Column:
    """Names of failed rules, in rule order; an empty array when all hold.

    Built as a ``concat`` of one-element or empty arrays, which stays inside
    generated code (a lambda-based filter such as ``array_compact`` would not).
    """
    none = F.array().cast("array<string>")
    parts = [F.when(F.coalesce(rule, F.lit(False)), none).otherwise(F.array(F.lit(name))) for name, rule in rules]
    return F.concat(*parts)


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``violations`` and ``accepted`` columns to ``df``."""
    return df.withColumn("violations", violations(rules)).withColumn(
        "accepted", F.size("violations") == 0
    )


def validation_report(df: DataFrame, rules: Sequence[Rule], key: str = "_id") -> DataFrame:
    """One row per input row: its key, whether it is accepted, and why not."""
    return with_violations(df, rules).select(key, "accepted", "violations")


def accepted_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The input rows that pass every rule, columns unchanged."""
    return df.where(passes(rules))


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows as stored, rejected rows with their ``violations``)."""
    checked = with_violations(df, rules)
    accepted = checked.where("accepted").drop("violations", "accepted")
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    return accepted, rejected
