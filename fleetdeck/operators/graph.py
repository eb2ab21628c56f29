"""Graph algorithms on edge DataFrames, as iterated joins and aggregates.

Each round is an ordinary distributed join and aggregate over the edges; the
driver only decides whether another round is needed (one small action per
round).  Round results are written to the shared checkpoint folder so the
lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdeck.sources.lake import checkpoint_root, discard, staged


def shortest_distances(edges: DataFrame, source) -> DataFrame:
    """Least total weight from ``source`` to every reachable node.

    ``edges`` has ``src``, ``dst`` and a non-negative ``weight``.  Frontier
    relaxation (Bellman-Ford limited to nodes that improved in the last round):
    at most one round per edge of the longest shortest path.  Returns ``node``
    and ``distance``; the source is included with 0.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    best = edges.groupBy("src", "dst").agg(F.min("weight").alias("weight")).where(F.col("src") != F.col("dst"))
    best = best.checkpoint(eager=True)
    dist = spark.createDataFrame([(source, 0)], "node bigint, distance bigint")
    frontier = dist
    while True:
        reached = (
            frontier.join(best, frontier["node"] == best["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(F.col("distance") + F.col("weight")).alias("distance"))
        )
        improved = (
            reached.join(dist.withColumnRenamed("distance", "_old"), "node", "left")
            .where(F.col("_old").isNull() | (F.col("distance") < F.col("_old")))
            .select("node", F.col("distance").cast("bigint").alias("distance"))
            .checkpoint(eager=True)
        )
        if improved.isEmpty():
            break
        dist = (
            dist.unionByName(improved)
            .groupBy("node")
            .agg(F.min("distance").alias("distance"))
            .checkpoint(eager=True)
        )
        frontier = improved
    return dist


def shortest_ways(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """A shortest way from every source to every node it reaches.

    ``edges`` has ``edge``, ``src``, ``dst`` and a non-negative ``weight``; ``sources``
    has ``source``.  Returns ``source``, ``node``, ``distance`` and ``way``, the edges in
    order; the source itself is reached by an empty way.  All sources advance together,
    one edge a round, from the nodes that the last round brought nearer.
    """
    hops = staged(
        edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst")
        .agg(F.min(F.struct(F.col("weight").cast("bigint").alias("weight"), "edge")).alias("hop")),
        "way-hops",
    )
    best = F.min(F.struct("distance", "fresh", "way"))  # a way found earlier wins a tie
    no_edges = F.array().cast(f"array<{edges.schema['edge'].dataType.simpleString()}>")
    ways = staged(
        sources.select("source").distinct().select(
            "source", F.col("source").alias("node"), F.lit(0).cast("bigint").alias("distance"), F.lit(True).alias("fresh"), no_edges.alias("way")
        ),
        "ways",
    )
    while not ways.where("fresh").isEmpty():
        further = ways.where("fresh").join(hops, F.col("node") == F.col("src")).select(
            "source", F.col("dst").alias("node"), (F.col("distance") + F.col("hop.weight")).alias("distance"), F.lit(True).alias("fresh"),
            F.array_append("way", F.col("hop.edge")).alias("way"),
        )
        known = ways.withColumn("fresh", F.lit(False))
        before, ways = ways, staged(
            known.unionByName(further).groupBy("source", "node").agg(best.alias("best")).select("source", "node", "best.*"), "ways"
        )
        discard(before)
    discard(hops)
    return ways.drop("fresh")


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour below each node that has one."""
    return links.groupBy(F.col("node").alias("_at")).agg(F.min("near").alias("_lowest"))


def component_links(edges: DataFrame) -> DataFrame:
    """Link every node that is not the smallest of its connected component to
    the smallest one.

    ``edges`` has ``src`` and ``dst``; direction, loops, repeats and nulls do not
    matter.  Returns ``node`` and ``near``, where ``near`` is the component.

    Alternates two steps until nothing changes.  The first links each node to
    the lowest neighbour of its neighbour; the second gathers all lower
    neighbours of a node around the lowest of them.  The number of rounds grows
    with the logarithm of the longest path, long chains included.  Every step is
    an aggregate and a join whose sides are staged tables, so a node with very
    many neighbours is split over tasks.
    """
    links = staged(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
        .distinct(),
        "component-links",
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return links
        seen = mark
        below = staged(_lowest(links), "component-lowest")
        hopped = staged(
            links.join(below, F.col("near") == F.col("_at"), "left")
            .select("node", F.coalesce("_lowest", "near").alias("near"))
            .distinct(),
            "component-links",
        )
        discard(links, below)
        below = staged(_lowest(hopped), "component-lowest")
        joined = hopped.join(below, F.col("node") == F.col("_at"))
        links = staged(
            joined.where(F.col("near") != F.col("_lowest"))
            .select(F.col("near").alias("node"), F.col("_lowest").alias("near"))
            .unionByName(below.select(F.col("_at").alias("node"), F.col("_lowest").alias("near")))
            .distinct(),
            "component-links",
        )
        discard(hopped, below)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component,
    ignoring edge direction.

    ``nodes`` has ``node``; ``edges`` has ``src`` and ``dst``.  Returns ``node``
    and ``component``.
    """
    links = component_links(edges).select(F.col("node").alias("_linked"), F.col("near").alias("_component"))
    return (
        nodes.select("node").distinct()
        .join(links, F.col("node") == F.col("_linked"), "left")
        .select("node", F.coalesce("_component", "node").alias("component"))
    )
