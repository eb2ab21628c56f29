"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link if few of their 64 bits differ.  With up to two differing
bits, one of two 32-bit segments differs by one bit at most, so both documents
share that segment with one bit deleted.  Each fingerprint is indexed under all
one-bit deletions of its segments, an equality join finds the candidates, and
counting the differing bits verifies them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import documents, map_texts, utf8
from fleetdeck.operators.graph import component_links
from fleetdeck.sources.lake import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
# Fingerprints under one signature that are compared pair by pair; families of
# near copies that exceed it are linked through common neighbours instead.
PAIRED = 48


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed long.

    Words lie between ASCII white space, A-Z as a-z.  A text with fewer words is
    one shingle; one without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(line[a:b], 42) for a, b in zip(starts, ends, strict=True)], np.uint64, len(starts))
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column(0), "fingerprint": [fingerprint(x, shingle_words) for x in utf8(batch.column(1))]}

    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], "doc_id long, fingerprint long", work)


def _near(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def fingerprint_links(known: DataFrame) -> DataFrame:
    """Links (src, dst) between the ``node`` values of different fingerprints.

    ``known`` has each ``fingerprint`` once, with a ``node`` that stands for its
    documents.  Fingerprints that differ in ``MAX_BITS`` bits or fewer end up
    connected, and no others: directly, or for large families through the
    smallest of the fingerprints within one bit of a common neighbour value.
    """
    # Signature: segment, deleted bit (together 0 to 63), and the segment without that bit.
    signature = F.expr(
        "shiftleft(deleted, 32) | (shiftrightunsigned(fingerprint, CAST(32 * (deleted DIV 32) AS INT)) & 4294967295L"
        " & ~shiftleft(1L, CAST(deleted % 32 AS INT)))"
    )
    indexed = known.select("fingerprint", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))).alias("deleted"))
    shared = staged(
        indexed.select("fingerprint", "node", signature.alias("signature"))
        .withColumn("members", F.count("*").over(Window.partitionBy("signature")))
        .where("members > 1"),
        "shared-signatures",
    )
    few = shared.where(F.col("members") <= PAIRED)
    other = few.select("signature", F.col("fingerprint").alias("near"), F.col("node").alias("dst"))
    pairs = (
        few.join(other, "signature")
        .where((F.col("fingerprint") < F.col("near")) & _near("fingerprint", "near"))
        .select(F.col("node").alias("src"), "dst")
    )
    # Two values within two bits of each other have a value within one bit of both.
    many = shared.where(F.col("members") > PAIRED).select("fingerprint", "node").distinct()
    around = many.select(
        "node",
        F.explode(F.expr("transform(sequence(0, 64), i -> IF(i = 64, fingerprint, fingerprint ^ shiftleft(1L, i)))")).alias("value"),
    )
    met = around.groupBy("value").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    stars = met.select(F.explode("nodes").alias("src"), F.array_min("nodes").alias("dst")).where("src != dst")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it is in.

    Returns doc_id, ``fingerprint`` (a long) and ``component_id``, the smallest
    doc_id reachable over links, one row per input row.  Documents without words
    share fingerprint 0.  Rows without doc_id join the group of their fingerprint.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    known = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = component_links(fingerprint_links(known.where("node IS NOT NULL"))).select(
        F.col("node").alias("linked"), F.col("near").alias("root")
    )
    groups = staged(
        known.join(roots, F.col("node") == F.col("linked"), "left").select(
            F.col("fingerprint").alias("of"), F.coalesce("root", "node").alias("component_id")
        ),
        "fingerprint-groups",
    )
    # One fingerprint may hold a third of all documents: both sides are staged tables,
    # so Spark shuffles both and splits that key.
    return prints.join(groups, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
