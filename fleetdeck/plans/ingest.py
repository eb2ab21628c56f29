"""Validated ingest of raw device documents.

Raw telemetry and alert documents are checked against the fleet's declared
rules; accepted rows go to a day-partitioned table and rejected rows, with the
names of the rules they broke, to a quarantine table.  Runs overwrite their
targets from their input, so a rerun on the same input leaves both unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from fleetdeck.operators.validation import (
    Rule,
    alert_rules,
    sensor_rules,
    split_valid,
    telemetry_rules,
    validation_report,
)
from fleetdeck.sources.lake import scratch_dir
from fleetdeck.sources.stored import StoredTable
from fleetdeck.sources.tables import FleetTables


class RejectedRowsError(ValueError):
    """Raised by strict ingest before anything is written."""


def telemetry_ingest(telemetry: DataFrame) -> DataFrame:
    """Per raw telemetry document: ``_id``, ``accepted`` and the failed rules."""
    return validation_report(telemetry, telemetry_rules())


def alert_ingest(alerts: DataFrame) -> DataFrame:
    """Per raw alert document: ``_id``, ``accepted`` and the failed rules."""
    return validation_report(alerts, alert_rules())


def sensor_registry_ingest(sensors: DataFrame) -> DataFrame:
    """Per sensor registry document: ``sensor_id``, ``accepted`` and the failed rules."""
    return validation_report(sensors, sensor_rules(), key="sensor_id")


def stored_measurements(spark: SparkSession, path: str, schema: str | StructType, key: str = "vehicle_id") -> StoredTable:
    """A table of accepted rows, laid out by the UTC day of ``ts``, then by ``key``."""
    return StoredTable(spark, path, schema, time_col="ts", cluster_by=[key, "ts"])


def stored_quarantine(spark: SparkSession, path: str, schema: str | StructType) -> StoredTable:
    """A table of rejected rows with the names of the rules they broke."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
    return StoredTable(spark, path, fields.add("violations", ArrayType(StringType())))


def store_validated(
    raw: DataFrame, rules: Sequence[Rule], accepted_path: str, quarantine_path: str, load: str, strict: bool = False
) -> tuple[StoredTable, StoredTable]:
    """Add accepted rows to the table at ``accepted_path`` and rejected rows, with
    ``violations``, to the one at ``quarantine_path``; returns both.

    ``load`` names this delivery.  Loads with other names stay, late rows for earlier
    days are added, and a rerun of the same load changes nothing.  With ``strict=True``
    any rejected row raises ``RejectedRowsError`` before anything is written.
    """
    accepted, rejected = split_valid(raw, rules)
    if strict:
        bad = rejected.count()
        if bad:
            raise RejectedRowsError(f"{bad} rows break the declared rules; nothing was written")
    good = stored_measurements(raw.sparkSession, accepted_path, raw.schema)
    held = stored_quarantine(raw.sparkSession, quarantine_path, raw.schema)
    held.load(rejected, load)
    good.load(accepted, load)
    return good, held


def store_telemetry(raw: DataFrame, accepted_path: str, quarantine_path: str, load: str, strict: bool = False) -> tuple[StoredTable, StoredTable]:
    return store_validated(raw, telemetry_rules(), accepted_path, quarantine_path, load, strict)


def store_alerts(raw: DataFrame, accepted_path: str, quarantine_path: str, load: str, strict: bool = False) -> tuple[StoredTable, StoredTable]:
    return store_validated(raw, alert_rules(), accepted_path, quarantine_path, load, strict)


def stored_report(accepted: StoredTable, quarantine: StoredTable) -> DataFrame:
    """The verdict on every stored document, read from the two tables: the rules are
    not evaluated again."""
    none = F.array().cast("array<string>")
    return accepted.read().select("_id", F.lit(True).alias("accepted"), none.alias("violations")).unionByName(
        quarantine.read().select("_id", F.lit(False).alias("accepted"), "violations")
    )


# ---------------------------------------------------------------- saved runs

def telemetry_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accepted and quarantined readings in a fresh folder; return the report."""
    raw, work = FleetTables(spark, tables_dir).vehicle_telemetry, scratch_dir(spark, "telemetry-ingest")
    return stored_report(*store_telemetry(raw, f"{work}/accepted", f"{work}/quarantine", "whole table"))


def alert_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accepted and quarantined alerts in a fresh folder; return the report."""
    raw, work = FleetTables(spark, tables_dir).vehicle_alerts, scratch_dir(spark, "alert-ingest")
    return stored_report(*store_alerts(raw, f"{work}/accepted", f"{work}/quarantine", "whole table"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

def _violations_sql(rules: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN COALESCE({cond}, FALSE) THEN NULL ELSE '{name}' END" for name, cond in rules)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def _range(c: str, low: str | None, high: str | None) -> str:
    cond = f"{c} IS NOT NULL AND NOT isnan({c})"
    if low is not None:
        cond += f" AND {c} >= {low}"
    if high is not None:
        cond += f" AND {c} <= {high}"
    return f"({cond})"


_TELEMETRY_CHECKS = [
    ("vehicle_id", "vehicle_id IS NOT NULL"),
    ("ts", "ts IS NOT NULL"),
    ("speed", _range("speed", "0", "120")),
    ("temp", _range("temp", "-20", None)),
    ("battery", _range("battery", "0", "100")),
    ("lon", _range("lon", "-180", "180")),
    ("lat", _range("lat", "-90", "90")),
]

_ALERT_CHECKS = [
    ("vehicle_id", "vehicle_id IS NOT NULL"),
    ("alert_type", "alert_type IN ('OVER_SPEED', 'HIGH_TEMP', 'HARSH_BRAKE', 'BATTERY_LOW')"),
    ("ts", "ts IS NOT NULL"),
    ("severity", "severity IN ('LOW', 'MEDIUM', 'HIGH')"),
]

TELEMETRY_INGEST_SQL = f"""
SELECT _id, len(v) = 0 AS accepted, v AS violations
FROM (SELECT _id, {_violations_sql(_TELEMETRY_CHECKS)} AS v FROM vehicle_telemetry)
"""

ALERT_INGEST_SQL = f"""
SELECT _id, len(v) = 0 AS accepted, v AS violations
FROM (SELECT _id, {_violations_sql(_ALERT_CHECKS)} AS v FROM vehicle_alerts)
"""
