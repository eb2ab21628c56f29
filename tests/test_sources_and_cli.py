import os
import tempfile

from fleetdeck.__main__ import main
from fleetdeck.plans import admin
from fleetdeck.sources.tables import TABLE_SCHEMAS, FleetTables, scan_documents
from tests.sqlcheck import assert_matches


def test_documents_round_trip_through_json_lines(spark, odd):
    telemetry = FleetTables(spark, odd).vehicle_telemetry
    path = tempfile.mkdtemp(prefix="docs-") + "/telemetry"
    # Devices leave fields out: drop NULL fields from the JSON text.
    telemetry.write.option("ignoreNullFields", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    back = scan_documents(spark, path, TABLE_SCHEMAS["vehicle_telemetry"])
    assert back.schema == telemetry.schema
    assert back.count() == telemetry.count()
    assert back.exceptAll(telemetry).count() == 0


def test_command_line_runs_a_saved_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "utilization")
    main(["vehicle_utilization", "--tables", sf001, "--out", out, "--as-of", "2026-04-30 12:00:00",
          "--param", "days=7"])
    assert_matches(spark.read.parquet(out), sf001, admin.VEHICLE_UTILIZATION_SQL)
