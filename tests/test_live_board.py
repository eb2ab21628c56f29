"""The live board equals the batch result, whatever the order of arrival."""

import os

import pyarrow.parquet as pq
import pytest

from fleetdeck.streaming.board import LIVE_FLEET_BOARD_SQL, LiveBoard, live_fleet_board_stream_job
from fleetdeck.streaming.sources import stream_table
from tests.sqlcheck import assert_matches

TABLES = ("vehicle_telemetry", "door_status", "vehicle_alerts")
AS_OF = "2026-04-30 12:00:00"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_board_equals_sql(spark, odd, folder):
    tables = f"{odd}/../{folder}"
    assert_matches(live_fleet_board_stream_job(spark, tables), tables, LIVE_FLEET_BOARD_SQL)


def test_board_after_restarts_and_a_repeated_batch(spark, odd, tmp_path):
    board = LiveBoard(spark, str(tmp_path / "board"), AS_OF)
    halves = {name: pq.read_table(os.path.join(odd, f"{name}.parquet")) for name in TABLES}
    for name in TABLES:
        os.makedirs(tmp_path / f"{name}.parquet")
    for run in (1, 0):  # later rows first, and alerts a run behind the others
        for name, rows in halves.items():
            middle = rows.num_rows // 2
            part = rows.slice(middle) if run else rows.slice(0, middle)
            if name != "vehicle_alerts" or not run:
                pq.write_table(part if name != "vehicle_alerts" else rows, tmp_path / f"{name}.parquet" / f"{run}.parquet")
        for query in board.start(*[stream_table(spark, str(tmp_path), name, 1) for name in TABLES]):
            query.awaitTermination()
    assert_matches(board.read(), odd, LIVE_FLEET_BOARD_SQL)
    board.add_alerts(spark.read.parquet(f"{odd}/vehicle_alerts.parquet"), 0)  # as after a failure before the batch was noted
    assert_matches(board.read(), odd, LIVE_FLEET_BOARD_SQL)
