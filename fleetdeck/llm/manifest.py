"""Merkle manifests: proving that the rows of a data set are those that were recorded.

Every row is hashed to a leaf.  Runs of up to 16 leaves of one source are hashed to a
node, runs of nodes to the next level, up to one subroot per source; the subroots
lead to the root in the same way.  The levels are stored as node rows that name their
parent.  To check rows against a recorded root, a recursive query climbs from every
leaf to the root, gathers the siblings on the way and folds the hash of the row as it
is found now.  Nothing but the root and the siblings is needed to repeat the proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetdeck.sources.lake import staged

FANOUT, DIGEST = 16, 32  # nodes in a run, bytes of a digest
# From this level on many leaves pass the same node, so its row is repeated for so many tasks.
SHARED_LEVEL, SALTS = 3, 16

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def row_hash(*fields: Column) -> Column:
    """SHA-256 in lower-case hex of a row's fields: ``-`` for null, else the number of
    UTF-8 bytes, a colon and the value, so no two different rows give the same text."""

    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _hash(digests: Column) -> Column:
    """The hash over digests that are written as hex text one after another."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _siblings(run: Column, place: Column) -> tuple[Column, Column]:
    """What stands before and after one digest of a run."""
    return F.substring(run, F.lit(1), place * DIGEST), F.substring(run, place * DIGEST + DIGEST + 1, F.lit(FANOUT * DIGEST))


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``tree`` (a number for their group, ascending with it), ``number``
    (from 0 by ``order`` within the group) and ``width`` (rows of the group).

    The rows are sorted over all tasks; only the row counts of each task are added up,
    so a group of any size is numbered without gathering it.
    """
    keys = [F.col(name).asc_nulls_first() for name in (group, *order)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    ordered = staged(ordered, "manifest-rows").withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy(F.col(group).alias("of"), F.col("part").alias("in_part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    facts = parts.withColumns({
        "before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)), "width": F.sum("rows").over(whole), "tree": F.min("first").over(whole),
    })
    joined = ordered.join(facts, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("of")))
    return joined.withColumn("number", F.col("before") + F.col("at") - F.col("first")).select(*rows.columns, "tree", "number", "width")


def _runs(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The nodes of one level in their runs: ``node`` (the parent), its ``digest`` (hex),
    ``members`` and ``run``, their digests in a row.  A lone node is taken up as it is."""
    member = F.struct((F.col("number") % FANOUT).cast("int").alias("place"), "digest", *carried)
    runs = nodes.groupBy("tree", F.floor(F.col("number") / FANOUT).alias("number")).agg(
        F.first("width").alias("members_width"), F.sort_array(F.collect_list(member)).alias("members")
    )
    hashed = F.col("members_width") > 1
    run = F.array_join("members.digest", "")
    return staged(
        runs.select(
            "tree", "number", F.ceil(F.col("members_width") / FANOUT).alias("width"), hashed.alias("hashed"), "members",
            F.concat_ws("/", F.lit(level), "tree", "number").alias("node"), F.unhex(run).alias("run"),
            F.when(hashed, F.sha2(run, 256)).otherwise(run).alias("digest"),
        ),
        "manifest-level",
    )


def _levels(nodes: DataFrame, level: int) -> list[DataFrame]:
    """The runs of all levels above ``nodes``, at least one, up to one node per tree."""
    levels, width = [], nodes.agg(F.max("width")).first()[0]
    while width > 1 or not levels:
        levels.append(_runs(levels[-1] if levels else nodes, level + len(levels), "node"))
        width = -(-width // FANOUT)
    return levels


def _links(runs: DataFrame, level: int) -> DataFrame:
    """A row per node of ``level``: its parent and the siblings on both sides."""
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1)) if level >= SHARED_LEVEL else F.array(F.lit(0))
    before, after = _siblings(F.col("run"), F.col("member.place"))
    return runs.withColumn("member", F.explode("members")).select(
        F.col("member.node").alias("node"), F.col("node").alias("parent"), "hashed", F.unhex("member.digest").alias("digest"),
        before.alias("before"), after.alias("after"),
        F.explode(salts).alias("salt"),
    )


_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT node AS run, salt, node, 1 AS level, folded, X'' AS siblings, X'' AS subroot FROM {leaves}
  UNION ALL
  SELECT run, climb.salt, up.parent, level + 1,
         transform(folded, x -> if(hashed, unhex(sha2(lower(hex(concat(before, x, after))), 256)), x)),
         concat(siblings, before, after),
         if(level = {height}, digest, subroot)
  FROM climb JOIN {links} up ON up.node = climb.node AND up.salt = if(level >= {shared}, climb.salt, 0)
)
SELECT run, folded, siblings, subroot FROM climb WHERE level = {top}
"""


def verify(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and check every row against its root.

    ``leaves`` has doc_id, source, ``leaf`` (the recorded hash, hex) and ``found`` (the
    hash of the row as it is now; null if it is gone); other columns are ignored.
    Within a source, leaves ascend by doc_id (null first, equal ones by their hash);
    sources ascend bytewise, null first.

    Returns per row: doc_id, leaf, subroot, root, proof_sha256 (hash over the siblings
    from the leaf's run to the root), folded_root (computed from ``found`` and the
    siblings) and verified (whether it is the root).  An empty table gives no rows.
    The leaves of a run share all siblings above it and climb in one row.
    """
    spark = leaves.sparkSession
    rows = _numbered(
        leaves.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                      F.col("leaf").alias("digest"), "found"),
        "source", "doc_id", "digest",
    )
    first = _runs(rows, 1, "doc_id", "found")
    if first.isEmpty():
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    below = _levels(first, 2)
    subroots = _numbered(below[-1].select("node", "digest", F.col("tree").alias("source_tree"), F.lit(0).alias("all")), "all", "source_tree")
    height = 1 + len(below)
    above = _levels(subroots.withColumn("tree", F.lit(-1)), height + 1)
    levels = [*below, *above]
    links = staged(reduce(DataFrame.unionByName, [_links(runs, k + 1) for k, runs in enumerate(levels)]), "manifest-nodes")

    def folded(member: Column) -> Column:
        before, after = _siblings(F.col("run"), member["place"])
        return F.when(F.col("hashed"), _hash(F.concat(before, F.unhex(member["found"]), after))).otherwise(F.unhex(member["found"]))

    salt = F.pmod(F.hash("node"), F.lit(SALTS))
    start = first.select("node", salt.alias("salt"), F.transform("members", folded).alias("folded"))
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the climb has as many rows as the data
    try:
        text = _CLIMB.replace("{height}", str(height)).replace("{shared}", str(SHARED_LEVEL)).replace("{top}", str(1 + len(levels)))
        climbed = staged(spark.sql(text, leaves=start, links=links), "manifest-proofs")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)

    root = F.lit(above[-1].first()["digest"])
    rows = first.join(climbed.withColumnRenamed("run", "of"), F.col("node") == F.col("of")).select(
        "run", "siblings", "subroot", F.explode(F.arrays_zip("members", "folded")).alias("row")
    )
    found = F.lower(F.hex("row.folded"))
    return rows.select(
        F.col("row.members.doc_id").alias("doc_id"), F.col("row.members.digest").alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"),
        F.sha2(F.lower(F.hex(F.concat(*_siblings(F.col("run"), F.col("row.members.place")), "siblings"))), 256).alias("proof_sha256"),
        found.alias("folded_root"), F.coalesce(found == root, F.lit(False)).alias("verified"),
    )
