"""Connected components on a long path whose ids do not follow its order."""

from pyspark.sql import functions as F

from fleetdeck.operators import graph


def test_long_path_needs_few_rounds(spark, monkeypatch):
    steps, lowest = [], graph._lowest
    monkeypatch.setattr(graph, "_lowest", lambda links: steps.append(1) or lowest(links))
    path = [*range(2, 2001), 1]
    edges = spark.createDataFrame(list(zip(path, path[1:], strict=False)), "src long, dst long")
    out = graph.connected_components(spark.range(1, 2002).select(F.col("id").alias("node")), edges)
    assert {tuple(r) for r in out.groupBy("component").count().collect()} == {(1, 2000), (2001, 1)}
    assert len(steps) <= 2 * 25
