"""Finding documents that hold passages of a benchmark.

Documents and benchmark items that share a run of five words become candidate
pairs, but for runs so common that a document must share a rarer one too.  Greedy
string tiling then covers each item with the longest runs of words
that the document has too, wherever they stand, so passages in another order are
found as well.  A document is contaminated by an item if the tiles cover enough of
the item.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import documents, map_texts, read_text_table
from fleetdeck.sources.lake import staged

SEED_WORDS = 5
COVERAGE = 0.8
# The filter over the benchmark's seeds: bits per seed, and the largest size that is sent to the tasks.
BITS_PER_SEED = 2048
MAX_FILTER_BITS = 1 << 28

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _numbers(tokens: list[str]) -> np.ndarray:
    """A 64-bit value per word, well spread, from its 32-bit checksum."""
    sums = np.fromiter(map(crc32, map(str.encode, tokens)), np.uint64, len(tokens))
    return (sums + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class RollingHash:
    """Karp-Rabin hashes of all runs of a given length, from prefix sums."""

    def __init__(self, tokens: np.ndarray):
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * _powers(_BASE, len(tokens)), dtype=np.uint64)])
        self.shift = _powers(_INVERSE, len(tokens))

    def runs(self, length: int) -> np.ndarray:
        n = max(0, len(self.shift) - length + 1)
        return (self.prefix[length : length + n] - self.prefix[:n]) * self.shift[:n]


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_length: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Cover ``item`` with runs of ``document``: (start in item, start in document,
    length), longest first, none overlapping in either, none under ``min_length``."""
    sides = [(RollingHash(item), np.zeros(len(item) + 1, np.int64)), (RollingHash(document), np.zeros(len(document) + 1, np.int64))]
    tiles: list[tuple[int, int, int]] = []

    def common(length: int) -> tuple[int, int] | None:
        """Where both have the same run of unmarked words."""
        found = []
        for hashes, marks in sides:
            runs, total = hashes.runs(length), np.concatenate([[0], np.cumsum(marks[:-1])])
            free = np.flatnonzero(total[length:] == total[: len(runs)]) if len(runs) else np.zeros(0, np.int64)
            found.append((free, runs[free]))
        (at, mine), (there, theirs) = found
        hit = np.flatnonzero(np.isin(mine, theirs))
        if not len(hit):
            return None
        return int(at[hit[0]]), int(there[np.flatnonzero(theirs == mine[hit[0]])[0]])

    longest = min(len(item), len(document))
    while longest >= min_length and (best := common(min_length)):
        length, low, high = min_length, min_length, longest
        while low < high:  # a common run holds common runs of every smaller length
            middle = (low + high + 1) // 2
            if match := common(middle):
                best, length, low = match, middle, middle
            else:
                high = middle - 1
        tiles.append((*best, length))
        sides[0][1][best[0] : best[0] + length] = 1
        sides[1][1][best[1] : best[1] + length] = 1
        longest = length
    return tiles


def _seeds(tokens: list[str]) -> np.ndarray:
    return RollingHash(_numbers(tokens)).runs(SEED_WORDS).view(np.int64)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """(item, size, seed, places): the runs of five words, by hash, of each different
    item (by text hash), with its length in words and how often it has the run."""

    def work(batch: pa.RecordBatch) -> dict[str, list]:
        out = {name: [] for name in ("item", "size", "seed", "places")}
        for text in batch.column(0).to_pylist():
            tokens = words(text)
            seeds, places = np.unique(_seeds(tokens), return_counts=True)
            out["item"] += [_text_hash(tokens)] * len(seeds)
            out["size"] += [len(tokens)] * len(seeds)
            out["seed"] += seeds.tolist()
            out["places"] += places.tolist()
        return out

    return map_texts(benchmark, [F.col("text")], "item long, size long, seed long, places long", work).distinct()


def _text_hash(tokens: list[str]) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(" ".join(tokens))).astype(np.int64))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Two bits per hashed seed, as bytes.  Its size follows the number of seeds up to
    ``MAX_FILTER_BITS``; beyond, more documents pass it and the join sorts them out."""
    wanted = BITS_PER_SEED * max(seeds.count(), 1024)
    bits = min(MAX_FILTER_BITS, 1 << int(wanted - 1).bit_length())
    part = 1 << 16
    places = [half.bitwiseAND(F.lit(bits - 1)) for half in (F.col("seed"), F.shiftright("seed", 32))]

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(part, bool)
        marked[rows["place"].to_numpy() % part] = True
        return pd.DataFrame({"part": [rows["place"].iloc[0] // part], "bits": [np.packbits(marked).tobytes()]})

    placed = seeds.select(F.explode(F.array(*places)).alias("place")).distinct()
    out = np.zeros(max(bits, part) // 8, np.uint8)
    for row in placed.groupBy(F.floor(F.col("place") / part).alias("part")).applyInPandas(fill, "part long, bits binary").collect():
        out[row.part * part // 8 : (row.part + 1) * part // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def candidates(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Documents with at least one seed of the benchmark: doc_id, ``document`` (text
    hash), the words, and the seeds that passed the filter."""
    known = docs.sparkSession.sparkContext.broadcast(seed_filter(seeds))

    def work(batch: pa.RecordBatch) -> dict[str, list]:
        bits = known.value
        out = {name: [] for name in ("doc_id", "document", "words", "seeds")}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            tokens = words(text)
            found = _seeds(tokens)
            for shift in (0, 32):
                at = (found >> shift) & (8 * len(bits) - 1)
                found = found[(bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
            if len(found):
                out["doc_id"].append(doc_id)
                out["document"].append(_text_hash(tokens))
                out["words"].append(" ".join(tokens))
                out["seeds"].append(np.unique(found))
        return out

    schema = "doc_id long, document long, words string, seeds array<long>"
    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], schema, work)


def likely_pairs(found: DataFrame, seeds: DataFrame, coverage: float) -> DataFrame:
    """(document, item) of different texts that share enough runs for ``coverage``.

    Tiles have five words or more, so covering a share of an item takes at least a
    fifth as many runs in common.  An item that must share n runs is therefore found
    by any but its n - 1 commonest, and only those are joined: a phrase that many
    items and documents open with doesn't pair them all.
    """
    needed = F.ceil(F.lit(coverage) * F.col("size") / SEED_WORDS - 1e-9)
    held = found.select("document", F.explode("seeds").alias("seed")).distinct()
    spread = held.groupBy("seed").agg(F.count("*").alias("documents"))
    commonest = Window.partitionBy("item").orderBy(F.desc("documents"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    rare = seeds.join(spread, "seed").withColumn("so_far", F.sum("places").over(commonest)).where(F.col("so_far") >= needed)
    items = seeds.groupBy("item").agg(
        F.collect_list("seed").alias("item_seeds"), F.max("size").alias("size"), (F.sum("places") - F.count("*")).alias("repeats")
    )
    return (
        held.join(rare.select("seed", "item"), "seed").select("document", "item").distinct()
        .join(found.select("document", "seeds").dropDuplicates(["document"]), "document")
        .join(items, "item")
        .where(F.size(F.array_intersect("seeds", "item_seeds")) + F.col("repeats") >= needed)
        .select("document", "item")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it holds.

    Returns doc_id, item_id, ``coverage`` (share of the item's words under tiles)
    and ``tiles``, for a coverage of at least ``coverage``; one row per pair, the
    best if ids repeat.  Words are runs of letters, digits and underscores in
    lower case.  Null and empty texts, and items under five words, match nothing.
    Copies of a text are tiled once.
    """
    seeds = staged(benchmark_seeds(benchmark), "benchmark-seeds")
    found = staged(candidates(docs, seeds), "benchmark-candidates")
    pairs = staged(likely_pairs(found, seeds, coverage), "benchmark-pairs")
    items = staged(map_texts(
        benchmark, [F.col("item_id").cast("long"), F.col("text")], "item_id long, item long, item_words string",
        lambda batch: {
            "item_id": batch.column(0),
            "item": [_text_hash(words(x)) for x in batch.column(1).to_pylist()],
            "item_words": [" ".join(words(x)) for x in batch.column(1).to_pylist()],
        },
    ), "benchmark-items")
    both = (
        found.join(pairs.select("document").distinct(), "document", "left_semi").select("document", "words").dropDuplicates(["document"])
        .join(pairs, "document")
        .join(items.select("item", "item_words").dropDuplicates(["item"]), "item")
    )

    def tile(batch: pa.RecordBatch) -> dict[str, object]:
        covered, tiles = [], []
        for text, item in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            target = item.split(" ")
            cover = greedy_tiles(_numbers(target), _numbers(text.split(" ")))
            covered.append(sum(length for _, _, length in cover) / len(target))
            tiles.append(len(cover))
        return {"document": batch.column(0), "item": batch.column(1), "coverage": covered, "tiles": tiles}

    columns = [F.col(c) for c in ("document", "item", "words", "item_words")]
    tiled = map_texts(both, columns, "document long, item long, coverage double, tiles long", tile)
    matches = staged(tiled.where(F.col("coverage") >= coverage), "benchmark-matches")
    return (
        matches.join(found.select("doc_id", "document"), "document").join(items.select("item_id", "item"), "item")
        .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.min("tiles").alias("tiles"))
    )


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return contaminated(documents(spark, tables_dir), read_text_table(spark, tables_dir, "benchmark"))
