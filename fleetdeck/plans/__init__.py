"""Reports and jobs of the fleet, grouped by who asks: riders, dispatchers,
administrators, telemetry and sensor checks, doors, congestion, planning,
ingest and data quality.

Each report is a function from DataFrames (and parameters) to a DataFrame.
Each has a companion ``*_job(spark, tables_dir)`` that loads the fleet tables
from a folder and runs the report with its default parameters on the clock of
saved runs.  Where plain SQL can state what a report returns, the module holds
that SQL as a constant named after the report, for cross-checking.
"""
