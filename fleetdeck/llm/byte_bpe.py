"""Encoding texts into byte-level BPE ids, and decoding them.

Text is split by a pattern into pieces, and each piece is encoded on its own.  A
very long text is cut into overlapping chunks that many tasks split at once.  A
chunk may start inside a piece, so its first boundaries can be wrong; where the
boundaries of two neighbours coincide in their overlap, both run alike from there
on, and the text is stitched at that place.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import documents, map_texts
from fleetdeck.sources.lake import staged

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents, without special tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's contents; by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def safe_boundaries(text: str) -> list[int]:
    """Where pieces start, but for those after white space: how a run of white
    space is split depends on what follows it."""
    return [m.start() for m in regex.finditer(PATTERN, text) if m.start() and not text[m.start() - 1].isspace()]


def _chunks(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Each text cut every ``chunk`` characters, with ``overlap`` more at the end."""

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        out = {name: [] for name in ("row", "doc_id", "number", "chars")}
        for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for number, start in enumerate(range(0, len(text), chunk)):
                for name, value in zip(out, (row, doc_id, number, text[start : start + chunk + overlap]), strict=True):
                    out[name].append(value)
        return out

    columns = [F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text")]
    return map_texts(docs, columns, "row long, doc_id long, number long, chars string", cut)


def stitched_pieces(docs: DataFrame, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Long texts as consecutive stretches that begin and end between pieces:
    row, doc_id, number, chars.  Encoding them one by one gives the ids of the whole
    text.  ``row`` tells apart texts with the same doc_id."""
    cut = staged(_chunks(docs, chunk, overlap), "text-chunks")

    def split(batch: pa.RecordBatch) -> dict[str, object]:
        heads, tails = [], []
        for text in batch.column(2).to_pylist():
            starts = safe_boundaries(text)
            heads.append([at for at in starts if at < overlap])
            tails.append([at - chunk for at in starts if at >= chunk])
        return {"row": batch.column(0), "number": batch.column(1), "head": heads, "tail": tails}

    columns = [F.col("row"), F.col("number"), F.col("chars")]
    edges = map_texts(cut, columns, "row long, number long, head array<long>, tail array<long>", split)
    order = Window.partitionBy("row").orderBy("number")
    # Without a common boundary the chunk belongs to the stretch before it.
    meeting = F.array_min(F.array_intersect(F.lag("tail").over(order), F.col("head")))
    stitches = (
        edges.withColumn("start", F.when(F.col("number") == 0, 0).otherwise(meeting))
        .withColumn("stretch", F.count("start").over(order))
        .select("row", "number", "start", "stretch")
    )
    stretches = (
        cut.join(stitches, ["row", "number"])
        .groupBy("row", "doc_id", "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("number", "chars"))).alias("parts"), F.max("start").alias("start"))
        .withColumn("next", F.lead("start").over(Window.partitionBy("row").orderBy("stretch")))
    )

    def join(batch: pa.RecordBatch) -> dict[str, object]:
        texts = []
        for parts, start, end in zip(*(c.to_pylist() for c in batch.columns[3:]), strict=True):
            if end is None:
                whole = "".join(p["chars"][:chunk] for p in parts[:-1]) + parts[-1]["chars"]
            else:
                whole = "".join(p["chars"][:chunk] for p in parts) + parts[-1]["chars"][chunk : chunk + end]
            texts.append(whole[start:])
        return {"row": batch.column(0), "doc_id": batch.column(1), "number": batch.column(2), "chars": texts}

    columns = [F.col(c) for c in ("row", "doc_id", "stretch", "parts", "start", "next")]
    return map_texts(stretches, columns, "row long, doc_id long, number long, chars string", join)


def encode(docs: DataFrame, ranks: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id and ``ids``, the token ids as little-endian unsigned 32-bit integers,
    one row per input row.  A null text counts as empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(column: int):
        def encode_batch(batch: pa.RecordBatch) -> dict[str, object]:
            own = encoding(shared.value)
            ids = [np.asarray(own.encode_ordinary(text or ""), "<u4").tobytes() for text in batch.column(column).to_pylist()]
            return {name: batch.column(k) for k, name in enumerate(batch.schema.names[:column])} | {"ids": ids}

        return encode_batch

    long_text = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~long_text)
    whole = map_texts(short, [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")], "doc_id long, ids binary", work(1))
    stretches = stitched_pieces(docs.where(long_text), chunk, overlap)
    columns = [F.col(c) for c in ("row", "doc_id", "number", "chars")]
    parts = map_texts(stretches, columns, "row long, doc_id long, number long, ids binary", work(3))
    gathered = parts.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return whole.unionByName(gathered.select("doc_id", joined.alias("ids")))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids and ``decoded``: the tokens' bytes, one after the other."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        own = encoding(shared.value)
        texts = [own.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "ids": batch.column(1), "decoded": texts}

    return map_texts(encoded, [F.col("doc_id"), F.col("ids")], "doc_id long, ids binary, decoded binary", work)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Count and digests of every document's ids and of the bytes they decode to."""

    def digest(batch: pa.RecordBatch) -> dict[str, object]:
        numbers = [np.frombuffer(ids, "<u4").tolist() for ids in batch.column(1).to_pylist()]
        return {
            "doc_id": batch.column(0),
            "n_tokens": [len(ids) for ids in numbers],
            "ids_sha256": [hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in numbers],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in batch.column(2).to_pylist()],
        }

    columns: list[Column] = [F.col("doc_id"), F.col("ids"), F.col("decoded")]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(decode(encode(docs, ranks), ranks), columns, schema, digest)


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(documents(spark, tables_dir), read_ranks())
