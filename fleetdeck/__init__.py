"""Transit-fleet analytics on Spark DataFrames.

Rider, dispatcher and administrator reports, vehicle telemetry analysis,
validated ingest, day-partitioned time series and chart-ready reshaping, all
written as functions from DataFrames to DataFrames so Catalyst plans them and
the work scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
