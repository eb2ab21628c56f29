"""Writing token ids of a corpus to compact files that serve single documents.

A file holds blocks of documents in ascending doc_id order.  Each document's ids
are compressed on their own with a dictionary trained once for the corpus, so a
short document costs little and is read without its neighbours: its offset in the
block leads to its frame.  Every block names the dictionary by its hash.

The files are Parquet tables, so they can lie in any store that Spark writes to:

* ``blocks``: part, block (their order is the documents' order), ``before`` (ids of
  the part before this block), ``dictionary`` (SHA-256 or null), ``width`` (bytes per
  id), and as binary arrays doc_ids (int64), missing (uint8, 1 for a null doc_id),
  counts (int64), offsets (int64, one more than documents) and frames;
* ``dictionary``: hash and contents, no row if the corpus was too small to train one.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from fleetdeck.llm.corpus import documents, map_texts, sampled
from fleetdeck.sources.lake import scratch_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

BLOCK_BYTES = 4 << 20
# The dictionary is trained on about so many documents, of each so many bytes of ids at most.
DICTIONARY_DOCUMENTS = 2_000
DICTIONARY_SAMPLE_BYTES = 8_192
DICTIONARY_BYTES = 65_536
LEVEL = 3

# Each group of texts of about so many bytes has its different words encoded once.
TEXT_BYTES = 16 << 20
WORDS_AT_ONCE = 200_000

_BLOCKS = (
    "part int, block int, before long, tokens long, dictionary string, width int, doc_ids binary, missing binary, "
    "counts binary, offsets binary, frames binary"
)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's contents; by default the word BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


# Byte-level vocabularies write a byte that has a visible Latin-1 character as that one, and the others, in
# order, as the characters from 256 on.
_UNSEEN = [byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173]
_BYTE_SYMBOLS = {byte: 256 + k for k, byte in enumerate(_UNSEEN) if byte != 32}


# Punctuation that the tokenizer always splits off the letters before it.  The apostrophe starts
# endings such as 's, and the other three may belong to a special token's name.
_ENDING = re.escape("".join(c for c in string.punctuation if c not in "'<|>"))
# U+0130 is left out: in lower case it ends in a combining dot, which stays with the punctuation.
_LETTER_AND_ENDING = rf"([^\PL\x{{130}}])([{_ENDING}]+)$"


def _gather(source: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of items, and where each starts (with the end as one more).
    ``source`` holds the ids of the different items in a row, ``index`` says which come."""
    firsts = np.cumsum(lengths) - lengths
    stops = np.concatenate([[0], np.cumsum(lengths[index])])
    ids = np.empty(stops[-1], source.dtype)
    for a in range(0, len(index), WORDS_AT_ONCE):
        part = index[a : a + WORDS_AT_ONCE]
        first, last = stops[a], stops[a + len(part)]
        ids[first:last] = source[np.repeat(firsts[part] - stops[a : a + len(part)], lengths[part]) + np.arange(first, last)]
    return ids, stops


class WordEncoder:
    """Encodes the different words of a group of texts once.

    The tokenizer lowers case, drops white space and never joins what it separates,
    nor a letter and the punctuation after it, so a text's ids are those of its
    words in a row, and a word's are those of its letters and its ending.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # The merges alone, for words that the other steps would not change.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Split(" ", "removed")
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.asarray([(self.tokenizer.id_to_token(k) or "").endswith(suffix) for k in range(size)])

    def _pieces(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has.  Plain letters, in lower case, go
        straight to the tokenizer's merges, which takes a fraction of the time."""
        lower = pc.utf8_lower(pieces)
        # This letter alone becomes two characters in lower case.
        plain = pc.and_not(pc.utf8_is_alpha(lower), pc.match_substring(pieces, "\u0130")).to_numpy(zero_copy_only=False)
        letters = lower.filter(pa.array(plain)).to_pylist()
        lines = [" ".join(letters[k : k + 100]) for k in range(0, len(letters), 100)]
        written = [x if x.isascii() else x.encode().decode("latin-1").translate(_BYTE_SYMBOLS) for x in lines]
        found = self.merges.encode_batch_fast(written, add_special_tokens=False)
        merged = np.asarray([k for x in found for k in x.ids], f"<u{self.width}")
        others = self.tokenizer.encode_batch_fast(pieces.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)

        lengths = np.zeros(len(pieces), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self.ends_word[merged]), prepend=-1)
        lengths[~plain] = [len(x.ids) for x in others]
        ids = np.empty(lengths.sum(), merged.dtype)
        of_plain = np.repeat(plain, lengths)
        ids[of_plain] = merged
        ids[~of_plain] = [k for x in others for k in x.ids]
        return ids, lengths

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        composed = pa.array(normalize("NFC", "\n".join(words.to_pylist())).split("\n"))
        spaced = pc.replace_substring_regex(composed, _LETTER_AND_ENDING, r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        pieces = split.flatten().dictionary_encode()
        ids, stops = _gather(*self._pieces(pieces.dictionary), pieces.indices.to_numpy())
        return ids, np.diff(stops[np.cumsum([0, *pc.list_value_length(split).to_pylist()])])

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned integers of ``width`` bytes; a null
        text counts as empty."""
        texts = texts.fill_null("")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]):
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(start, end - start)))
            words = split.flatten().dictionary_encode()
            ids, stops = _gather(*self._words(words.dictionary), words.indices.to_numpy())
            bounds = np.cumsum([0, *pc.list_value_length(split).to_pylist()])
            for first, last in pairwise(stops[bounds].tolist()):
                yield ids[first:last].tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def train_dictionary(docs: DataFrame, definition: str) -> bytes | None:
    """A compression dictionary from serialized ids of a bounded sample of documents."""
    share = DICTIONARY_DOCUMENTS / max(docs.count(), 1)

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        return {"ids": [x[:DICTIONARY_SAMPLE_BYTES] for x in _encoder(definition).ids(batch.column(0))]}

    chosen = docs.where(sampled(F.col("doc_id"), share))
    rows = map_texts(chosen, [F.col("text")], "ids binary", encode).limit(2 * DICTIONARY_DOCUMENTS).collect()
    samples = [bytes(row.ids) for row in rows if len(row.ids) >= 8]
    if len(samples) < 100:
        return None
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes() if size >= 1024 else None


def _zstd(dictionary: bytes | None) -> dict[str, object]:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode all documents, add ``end_id`` to each, and write them under ``path``.

    A null text counts as empty.  Rows without doc_id come first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, definition)
    name = dictionary and hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)] if dictionary else [], "hash string, contents binary").coalesce(1).write.parquet(f"{path}/dictionary")
    target = pa.schema(_arrow_schema())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.asarray([end_id], f"<u{encoder.width}").tobytes()
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True, **_zstd(dictionary))
        part, block, before = TaskContext.get().partitionId(), 0, 0
        ids_of, frames, counts = [], [], []

        def finished() -> pa.RecordBatch:
            row = {
                "part": part, "block": block, "before": before, "tokens": sum(counts), "dictionary": name,
                "width": encoder.width, "doc_ids": np.asarray([x or 0 for x in ids_of], "<i8").tobytes(),
                "missing": bytes(x is None for x in ids_of), "counts": np.asarray(counts, "<i8").tobytes(),
                "offsets": np.cumsum([0, *map(len, frames)]).astype("<i8").tobytes(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=target)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1)), strict=True):
                ids_of.append(doc_id)
                frames.append(compressor.compress(ids + end))
                counts.append(len(ids) // encoder.width + 1)
                size += len(frames[-1]) + 8
                if size >= BLOCK_BYTES:
                    yield finished()
                    block, before, size = block + 1, before + sum(counts), 0
                    ids_of, frames, counts = [], [], []
        if ids_of:
            yield finished()

    ordered = docs.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    ordered.mapInArrow(write, _BLOCKS).write.parquet(f"{path}/blocks")


def _arrow_schema() -> list[tuple[str, pa.DataType]]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return [(name, kinds[kind]) for name, kind in (field.split() for field in _BLOCKS.split(", "))]


def read_document(block: dict, number: int, dictionary: bytes | None) -> np.ndarray:
    """The ids of one document of a block, without touching the others."""
    if block["dictionary"] != (dictionary and hashlib.sha256(dictionary).hexdigest()):
        raise ValueError("the block was written with another dictionary")
    start, end = np.frombuffer(block["offsets"], "<i8")[number : number + 2]
    data = zstandard.ZstdDecompressor(**_zstd(dictionary)).decompress(block["frames"][start:end])
    return np.frombuffer(data, f"<u{block['width']}")


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document doc_id, ``start`` (ids of all documents
    before it), n_tokens, and ids_crc32 over its ids as unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    row = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(row.contents) if row else None
    # One row per written part; their running total says where each part starts.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    starts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("part_start"))

    def read(batch: pa.RecordBatch) -> dict[str, object]:
        if any(x != (dictionary and hashlib.sha256(dictionary).hexdigest()) for x in batch.column(1).to_pylist()):
            raise ValueError("a block was written with another dictionary")
        decompressor = zstandard.ZstdDecompressor(**_zstd(dictionary))
        out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
        for start, _, width, doc_ids, missing, counts, offsets, frames in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts, offsets = np.frombuffer(counts, "<i8"), np.frombuffer(offsets, "<i8").tolist()
            ids = (np.frombuffer(decompressor.decompress(frames[a:b]), f"<u{width}") for a, b in zip(offsets, offsets[1:], strict=False))
            out["ids_crc32"] += [crc32(x.astype("<u4").tobytes()) for x in ids]
            out["doc_id"] += [None if gone else x for x, gone in zip(np.frombuffer(doc_ids, "<i8").tolist(), missing, strict=True)]
            out["n_tokens"] += counts.tolist()
            out["start"] += (start + np.cumsum(counts) - counts).tolist()
        return out

    columns = ["dictionary", "width", "doc_ids", "missing", "counts", "offsets", "frames"]
    placed = blocks.join(F.broadcast(starts), "part")
    return map_texts(
        placed, [(F.col("part_start") + F.col("before")).alias("start"), *map(F.col, columns)],
        "doc_id long, start long, n_tokens long, ids_crc32 long", read,
    )


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents and summarise them as read back."""
    path = scratch_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), read_tokenizer(), path)
    return token_summary(spark, path)
