"""Ways around congested segments against a plain search."""

import heapq
import random

import pytest

from fleetdeck.plans.network import congestion_detours
from fleetdeck.sources.tables import FleetTables

ROAD = "segment_id long, from_stop_id long, to_stop_id long, congestion_fact double, distance_m int"


def distances(roads, source):
    """Least distance from ``source`` to every stop over free segments."""
    best, queue = {}, [(0, source)]
    while queue:
        far, at = heapq.heappop(queue)
        if at in best:
            continue
        best[at] = far
        for _, start, end, fact, length in roads:
            if start == at and end is not None and not (fact or 0) > 1.8 and length is not None and length >= 0:
                heapq.heappush(queue, (far + length, end))
    return best


def check(spark, roads):
    by_id = {road[0]: road for road in roads}
    rows = congestion_detours(spark.createDataFrame(roads, ROAD)).collect()
    blocked = [r for r in roads if (r[3] or 0) > 1.8 and None not in r[1:3] and r[1] != r[2]]
    assert sorted((r.segment_id, r.distance_m or -1) for r in rows) == sorted((r[0], r[4] or -1) for r in blocked)
    for row in rows:
        _, start, end, _, _ = by_id[row.segment_id]
        assert row.detour_m == distances(roads, start).get(end)
        if row.detour_m is None:
            assert row.detour is None
            continue
        way = [by_id[k] for k in row.detour]
        assert [w[1] for w in way] == [start, *(w[2] for w in way[:-1])] and way[-1][2] == end
        assert sum(w[4] for w in way) == row.detour_m and not any((w[3] or 0) > 1.8 for w in way)
    return rows


def test_detours_equal_a_plain_search(spark):
    rng = random.Random(5)
    stops = [*range(1, 14), None]
    roads = [
        (k, rng.choice(stops), rng.choice(stops), rng.choice([1.0, 1.2, 1.8, 1.9, 3.0, None]), rng.choice([None, -5, 0, 0, 3, 10, 10, 40]))
        for k in range(70)
    ]
    assert {r.detour_m is None for r in check(spark, roads)} == {True, False}


def test_long_chains_parallel_segments_and_no_way(spark):
    chain = [(k, k, k + 1, 1.0, 0) for k in range(1, 21)]
    odd = [(100, 1, 21, 2.0, 5), (101, 3, 4, 2.0, 9), (102, 21, 1, 2.0, None), (103, 5, 5, 9.0, 1), (104, None, 2, 9.0, 1)]
    rows = {r.segment_id: r.detour for r in check(spark, chain + odd)}
    assert rows == {100: list(range(1, 21)), 101: [3], 102: None}
    assert congestion_detours(spark.createDataFrame([], ROAD)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_detours_of_the_road_table(spark, sf001, scale):
    roads = FleetTables(spark, f"{sf001}/../{scale}").road_segment
    check(spark, [tuple(r) for r in roads.select(*[c.split()[0] for c in ROAD.split(", ")]).collect()])
