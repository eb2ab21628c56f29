"""The skew-safe operators equal plain per-key computations, for any bucket width.

The random events are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from fleetdeck.operators.asof import asof_join
from fleetdeck.operators.latest import latest_per_key
from fleetdeck.operators.sequence import count_before, previous_row


def _events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([1, 1, 1, 2, 3])  # key 1 is hot
        second = rnd.randint(0, 20_000)
        rows.append((f"{i:05d}", key, f"2026-04-30 {second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}",
                     rnd.random() < 0.4))
    df = spark.createDataFrame(rows, "_id string, k bigint, ts string, flag boolean")
    return rows, df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


@pytest.mark.parametrize("bucket", [1.0, 600.0, 10_000_000.0])
def test_count_before_and_previous_row(spark, bucket):
    rows, df = _events(spark)
    counted = count_before(df, ["k"], ["ts", "_id"], "ts", F.col("flag"), "n", bucket_seconds=bucket)
    scanned = previous_row(df, ["k"], ["ts", "_id"], "ts", ["flag"], bucket_seconds=bucket)
    got_n = {r["_id"]: r["n"] for r in counted.collect()}
    got_prev = {r["_id"]: r["prev__id"] for r in scanned.collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for seq in by_key.values():
        seq.sort(key=lambda r: (r[2], r[0]))
        seen, prev = 0, None
        for r in seq:
            assert got_n[r[0]] == seen
            assert got_prev[r[0]] == prev
            seen += r[3]
            prev = r[0]


def test_asof_join_picks_newest_within_interval(spark):
    rnd = random.Random(5)
    right = [(f"r{i:04d}", rnd.choice([1, 2]), rnd.randint(0, 3000)) for i in range(300)]
    left = [(f"l{i:04d}", rnd.choice([1, 2, 3]), rnd.randint(0, 3000)) for i in range(100)]

    rdf = spark.createDataFrame(right, "_id string, v bigint, s int").withColumn(
        "ts", F.expr("TIMESTAMP_NTZ'2026-04-30 00:00:00' + make_dt_interval(0, 0, 0, s)")).withColumn(
        "x", F.col("s") * 2)
    ldf = spark.createDataFrame(left, "_id string, v bigint, s int").withColumn(
        "ts", F.expr("TIMESTAMP_NTZ'2026-04-30 00:00:00' + make_dt_interval(0, 0, 0, s)"))
    out = asof_join(ldf.select("_id", "v", "ts", "s"), rdf, "v", "ts", "ts", 60, "_id", ["x", "s"], prefix="r_")
    got = {r["_id"]: r["r_s"] for r in out.collect()}
    assert len(got) == len(left)
    for lid, v, s in left:
        cands = [(rs, rid) for rid, rv, rs in right if rv == v and s - 60 <= rs <= s]
        want = max(cands)[0] if cands else None
        assert got[lid] == want


def test_latest_per_key_ranks_null_time_lowest(spark):
    df = spark.createDataFrame([(1, None, "z", 1.0), (1, "2026-01-01", "a", 2.0), (2, None, "b", 3.0),
                                (2, None, "c", 4.0)], "k bigint, ts string, _id string, v double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    got = {r["k"]: (r["_id"], r["v"]) for r in latest_per_key(df, ["k"], "ts", ["_id"]).collect()}
    assert got == {1: ("a", 2.0), 2: ("c", 4.0)}


def test_ordered_scan_spreads_a_hot_key_over_time_buckets(spark):
    rows, df = _events(spark, n=200)
    counted = count_before(df, ["k"], ["ts", "_id"], "ts", F.col("flag"), "n", bucket_seconds=600)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k#" in plan and "_seq_bucket" in plan.split("hashpartitioning(k#", 1)[1].split(")")[0]
    # Most of the hot key's rows sit in different buckets, so different tasks scan them.
    buckets = counted.where("k = 1").select(F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / 600)).distinct()
    assert buckets.count() > 10
