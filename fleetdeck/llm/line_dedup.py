"""Removing lines that many documents share.

Every different line is counted over all documents once.  The counts are held by
shards: a minimal perfect hash numbers the line hashes of a shard, and plain
arrays under those numbers keep a fingerprint, the count of documents and the
first document.  Documents then probe the arrays with their lines' hashes; no
line text is ever shuffled for comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetdeck.llm.corpus import code_points, documents, map_texts, partitions, utf8
from fleetdeck.llm.perfect_hash import PerfectHash
from fleetdeck.sources.lake import staged

MIN_CHARS = 10
# Different lines, and probes, that one task holds at a time at most, on average.
SHARD_LINES = 1_000_000


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no outer ASCII white space, A-Z as a-z."""
    return line.strip().lower()


def _counts(key: bytes, min_chars: int) -> bool:
    return len(key) >= 4 * min_chars or len(key) >= min_chars and code_points(key) >= min_chars


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each document's different line keys of ``min_chars`` or more characters, as
    two independent 64-bit halves of a hash."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        owners, digests = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            keys = {key for key in map(line_key, text.split(b"\n")) if _counts(key, min_chars)}
            owners += [doc_id] * len(keys)
            digests += map(xxhash.xxh3_128_digest, keys)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        return {"doc_id": owners, "line": halves[:, 0].copy(), "fingerprint": halves[:, 1].copy()}

    columns = [F.col("doc_id").cast("long"), F.col("text")]
    return map_texts(docs.where(F.col("doc_id").isNotNull()), columns, "doc_id long, line long, fingerprint long", work)


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash over its line hashes, and under each
    line's number its fingerprint, count of documents and smallest doc_id.
    ``probes`` is how many document lines fall into the shard."""
    counted = lines.groupBy("line", "fingerprint").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        # Two lines with the same half hash cannot share a number; the second half tells them apart.
        shard = shard.sort_values(["line", "fingerprint"])
        again = shard["line"].duplicated(keep=False)
        single = shard[~again]
        keys = single["line"].to_numpy().view(np.uint64)
        index = PerfectHash.over(keys)
        order = np.argsort(index.numbers(keys))
        single = pd.concat([single.iloc[order], shard[again]])
        documents_of = np.where(single["first"] < single["last"], single["n"], 1)
        return pd.DataFrame({
            "shard": [shard["shard"].iloc[0]], "probes": [int(shard["n"].sum())], "indexed": [len(keys)],
            "sizes": [index.sizes], "bits": [index.bits], "lines": [shard["line"][again].to_numpy().tobytes()],
            "fingerprints": [single["fingerprint"].to_numpy().tobytes()],
            "counts": [np.minimum(documents_of, 2**32 - 1).astype(np.uint32).tobytes()],
            "first": [single["first"].to_numpy().tobytes()],
        })

    schema = (
        "shard int, probes long, indexed long, sizes array<long>, bits binary, lines binary, fingerprints binary, "
        "counts binary, first binary"
    )
    return counted.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build, schema)


def _shard(shards: int):
    return F.pmod(F.col("line"), F.lit(shards)).cast("int")


def _repeated(key: tuple, probes: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The probing lines that another, smaller doc_id holds too."""
    if not len(probes) or not len(index):
        return probes[["doc_id", "line"]].iloc[:0]
    shard = index.iloc[0]
    fingerprints, first = np.frombuffer(shard["fingerprints"], np.int64), np.frombuffer(shard["first"], np.int64)
    counts, line = np.frombuffer(shard["counts"], np.uint32), probes["line"].to_numpy()
    at = PerfectHash(list(shard["sizes"]), shard["bits"]).numbers(line.view(np.uint64))
    for k, twin in enumerate(np.frombuffer(shard["lines"], np.int64), int(shard["indexed"])):
        at[(line == twin) & (probes["fingerprint"].to_numpy() == fingerprints[k])] = k
    found = (at >= 0) & (fingerprints[at] == probes["fingerprint"].to_numpy())
    return probes.loc[found & (counts[at] >= 2) & (first[at] != probes["doc_id"].to_numpy()), ["doc_id", "line"]]


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line) for every line, by half its hash, that a document loses."""
    spark = docs.sparkSession
    lines = staged(document_lines(docs, min_chars), "document-lines")
    total = lines.count()
    shards = max(4 * partitions(spark), total // SHARD_LINES + 1)
    index = staged(line_index(lines, shards), "line-index")
    # A line that very many documents share makes its shard hot: such a shard's
    # arrays go to several tasks, and each takes a slice of the documents.
    slices = F.ceil(F.col("probes") * shards / F.lit(2.0 * max(total, 1))).cast("int")
    sliced = index.withColumn("slices", slices)
    probes = (
        lines.withColumn("shard", _shard(shards))
        .join(F.broadcast(sliced.select("shard", "slices")), "shard")
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int"))
        .select("shard", "slice", "doc_id", "line", "fingerprint")
    )
    arrays = sliced.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    return (
        probes.groupBy("shard", "slice").cogroup(arrays.groupBy("shard", "slice"))
        .applyInPandas(_repeated, "doc_id long, line long")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every document without the lines that a smaller doc_id holds too.

    Returns one row per input row: ``document`` (a struct of the input columns,
    with the new text in ``text``), ``n_lines`` before dropping and ``n_dropped``.
    A null or empty text is one empty line.  Lines under ``min_chars`` characters
    stay.  Rows with the same doc_id count as one document; rows without doc_id
    neither lose lines nor make others lose them.
    """
    lost = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_list("line").alias("lost"))
    joined = (
        docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
        .join(
            lost.select(F.col("doc_id").alias("losing"), "lost"),
            F.col("document.doc_id").cast("long") == F.col("losing"),
            "left",
        )
    )

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        kept, total, dropped = [], [], []
        for text, lost in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            lines = text.split(b"\n")
            total.append(len(lines))
            if lost:
                gone = set(lost)
                lines = [x for x in lines if not (_counts(key := line_key(x), min_chars) and _half(key) in gone)]
            kept.append(b"\n".join(lines))
            dropped.append(total[-1] - len(lines))
        return {
            "document": batch.column(0), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_lines": total, "n_dropped": dropped,
        }

    others = StructType([field for field in docs.schema if field.name != "text"])
    rest = F.struct(*[F.col("document")[c].alias(c) for c in others.names]).alias("document")
    schema = StructType([
        StructField("document", others), StructField("kept", StringType()),
        StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
    ])
    done = map_texts(joined, [rest, F.col("document.text").alias("text"), F.col("lost")], schema, work)
    return done.select(
        F.struct(*[(F.col("kept") if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns]).alias("document"),
        "n_lines", "n_dropped",
    )


def _half(key: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what stays of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("document.text").cast("binary"), 256).alias("kept_sha256")
    )
