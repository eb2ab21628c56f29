"""Run a saved report from the command line and write its result.

    spark-submit --py-files fleetdeck.zip fleetdeck/__main__.py vehicle_utilization \\
        --tables s3://bucket/fleet/tables --out s3://bucket/fleet/results/utilization --as-of "2026-04-30 12:00:00" --param days=7

``--param name=value`` binds a report parameter (numbers are parsed); the
clock defaults to the ``fleetdeck.as_of`` setting, else the saved-run clock.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from fleetdeck.functions.clock import job_as_of
from fleetdeck.plans.saved import SAVED_QUERIES, run_saved_query


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetdeck", description="Run a saved fleet report.")
    parser.add_argument("report", choices=sorted(SAVED_QUERIES))
    parser.add_argument("--tables", required=True, help="folder or prefix holding <table>.parquet")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--as-of", default=None, help="report clock, UTC, e.g. '2026-04-30 12:00:00'")
    parser.add_argument("--param", action="append", default=[], help="report parameter as name=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"fleetdeck-{args.report}").getOrCreate()
    as_of = args.as_of or job_as_of(spark)
    run_saved_query(spark, args.tables, args.report, {k: _value(v) for k, v in params.items()}, as_of, args.out)


if __name__ == "__main__":
    main()
