"""Packing tokenised documents into training sequences of one length.

Documents are dealt to batches of bounded size.  In each, Karmarkar-Karp differencing
spreads them over windows: the two partial partitions with the greatest imbalance are
merged so that the fullest windows of one meet the emptiest of the other.  The windows
come out nearly equal, so few of them suffice; while one is too full, there are more.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import documents, map_texts
from fleetdeck.llm.token_files import END_ID, WordEncoder, read_tokenizer
from fleetdeck.sources.lake import staged

CAPACITY = 4096
BATCH_TOKENS = 4_000_000
# What a document weighs in a batch beside its tokens, so that many tiny ones are spread too.
DOCUMENT_WEIGHT = 64
# In each window about so many documents lose an end of fewer tokens than ``CRUMB``, with
# which the differencing evens out the windows at last.
ENDS, CRUMB = 2, 64
# More padding than this makes it cut long documents into smaller pieces.
PADDING = 0.01


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def token_ids(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, width) of every row: little-endian unsigned ids of ``width`` bytes with
    ``end_id`` as the last; a null text has only that one."""

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = _encoder(definition)
        end = np.asarray([end_id], f"<u{encoder.width}").tobytes()
        ids = [x + end for x in encoder.ids(batch.column(1))]
        return {"doc_id": batch.column(0), "ids": ids, "width": np.full(len(ids), encoder.width)}

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")]
    # The encoder itself takes a bounded part of the texts at a time and encodes its different words once.
    return map_texts(docs, columns, "doc_id long, ids binary, width int", encode, rows_at_once=10_000)


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each item, by the largest differencing method."""
    # A partial partition: its windows' sums in descending order, less the least, and an item of each.
    parts = {k: (np.array([size]), np.array([k])) for k, size in enumerate(sizes)}
    heap = [(-int(size), k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    together = []
    for name in range(len(sizes), 2 * len(sizes) - 1):
        (sums, items), (others, their) = (parts.pop(heapq.heappop(heap)[1]) for _ in range(2))
        shared = max(0, len(sums) + len(others) - windows)
        alone = len(sums) - shared
        together.append((items[alone:], their[::-1][:shared]))
        merged = np.concatenate([sums, others[::-1][shared:]])
        merged[alone : len(sums)] += others[::-1][:shared]
        items = np.concatenate([items, their[::-1][shared:]])
        if len(merged) == windows:
            merged -= merged.min()
        order = np.argsort(-merged, kind="stable")
        parts[name] = merged[order], items[order]
        heapq.heappush(heap, (-int(merged[order[0]]), name))
    window = np.zeros(len(sizes), np.int64)
    for _, items in parts.values():
        window[items] = np.arange(len(items))
    for items, their in reversed(together):
        window[their] = window[items]
    return window


def cut(lengths: np.ndarray, longest: int, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, length) of the pieces in order: full ones of ``longest`` tokens and the
    rest, whose last few tokens are a piece of their own in the first ``ends`` documents."""
    full, rest = np.divmod(lengths, longest)
    crumb = np.where(np.arange(len(lengths)) < ends, rest % CRUMB, 0)
    last = np.column_stack([rest - crumb, crumb])
    of = np.repeat(np.arange(len(lengths)), full + 2)
    sizes = np.full(len(of), longest)
    stop = np.cumsum(full + 2)
    sizes[stop - 2], sizes[stop - 1] = last[:, 0], last[:, 1]
    return of[sizes > 0], sizes[sizes > 0]


def windows(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, length, window) of the pieces of documents of these lengths, none
    empty, so that no window holds more than ``capacity`` tokens."""
    total, longest = int(lengths.sum()), capacity
    while True:
        of, sizes = cut(lengths, longest, ENDS * -(-total // capacity))
        whole = sizes == capacity
        window, small = np.cumsum(whole) - 1, sizes[~whole]
        if not len(small):
            return of, sizes, window
        count = -(-int(small.sum()) // capacity)
        most = count * (1 + PADDING) + 1
        while count <= most:
            found = differencing(small, count)
            if np.bincount(found, small).max() <= capacity:
                window[~whole] = found + whole.sum()
                return of, sizes, window
            count += max(1, count // 500)
        longest //= 2


def pack(encoded: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack the ids of all rows, as ``token_ids`` gives them, into sequences.

    Returns the pieces: doc_id, ``start`` (ids of the document before the piece), length,
    ids (little-endian, unsigned, 32 bits), doc_tokens, sequence_id and ``offset`` in it.  Every id is in one piece, and no
    sequence has more than ``capacity`` ids or a gap.  Rows that share a doc_id, or have
    none, are packed like any others.  Most documents stay whole if they fit.
    """
    rows = staged(encoded.select("doc_id", "ids", "width", F.monotonically_increasing_id().alias("row")), "token-ids")
    tokens = F.octet_length("ids") / F.col("width")
    batches = max(1, int(rows.agg(F.sum(tokens + DOCUMENT_WEIGHT)).first()[0] or 0) // BATCH_TOKENS)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")  # a repeated run packs alike
        width, batch = table["width"][0].as_py(), table["batch"][0].as_py()
        ids = [np.frombuffer(x, f"<u{width}") for x in table["ids"].to_pylist()]
        lengths = np.array([len(x) for x in ids])
        of, length, window = windows(lengths, capacity)
        before = np.cumsum(length) - length
        start = before - (np.cumsum(lengths) - lengths)[of]
        order = np.argsort(window, kind="stable")
        offset = np.empty(len(of), np.int64)
        filled = np.cumsum(length[order]) - length[order]
        offset[order] = filled - filled[np.searchsorted(window[order], window[order])]
        pieces = [ids[k][a : a + n].astype("<u4").tobytes() for k, a, n in zip(of.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(of)), "start": start, "length": length, "ids": pa.array(pieces, pa.binary()),
            "doc_tokens": lengths[of], "sequence_id": (batch << 32) + window, "offset": offset,
        })

    dealt = rows.withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(batches)))
    return dealt.groupBy("batch").applyInArrow(place, schema)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents; the ids of each piece are given by their checksum."""
    pieces = pack(token_ids(documents(spark, tables_dir), read_tokenizer()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
