"""Finding secrets in texts: known forms, and strings that look random.

Three patterns find assignments, access keys and long hexadecimal runs.  Other long
strings are judged by a battery of randomness tests over the alphabet of the
encoding they seem to be in.  How random a string must look depends on its encoding
and length: all ordinary text of the corpus, cut to that length and written in the
same alphabet, is put to the same tests.  The cuts are set so that such text would
make up no more than a set share of the findings; a single random string is enough.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import documents, map_texts
from fleetdeck.sources.lake import staged

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

MIN_RANDOM = 20
FALSE_SHARE = 0.05
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_NAMES = ("passw", "secret", "token", "api")

# Encodings a string may be in, the narrowest first, with their symbols in order.
ENCODINGS = {
    "decimal": "0123456789",
    "hexadecimal": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
# Turns the bytes of a text into "x" for symbols of long strings and spaces for all others.
_OUTLINE = bytes(ord("x" if chr(c) in ENCODINGS["base64"] else " ") for c in range(256))
_SETS = [frozenset(symbols) for symbols in ENCODINGS.values()]
_SIZES = np.array([len(symbols) for symbols in ENCODINGS.values()])
# For each encoding and ASCII character: the symbol's place in the alphabet, and its distance
# from the middle of the alphabet in standard deviations of a random symbol.
_PLACE = np.array([[symbols.find(chr(c)) for c in range(128)] for symbols in ENCODINGS.values()])
_LEVEL = (_PLACE - (_SIZES[:, None] - 1) / 2) / np.sqrt((_SIZES[:, None] ** 2 - 1) / 12)
_OTHERS = [bytes(c for c in range(128) if chr(c) not in symbols) for symbols in ENCODINGS.values()]

# The battery's statistic is sorted into bins of this width for the cuts.
BIN, BINS = 0.5, 400
# Random strings stay far below this value of the statistic.
NOT_RANDOM = 60
# Characters of ordinary text tested at a time; their arrays of numbers then fit a processor's cache.
TESTED_AT_ONCE = 50_000


def has_long_string(text: str) -> bool:
    """Whether ``_STRING`` is anywhere in ``text``, found out much faster than by a search for it."""
    return b"x" * MIN_RANDOM in text.encode().translate(_OUTLINE)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three known forms, in order of place, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES) or not text.isascii():
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def encoding_of(string: str) -> int:
    symbols = set(string)
    return next(k for k, known in enumerate(_SETS) if symbols <= known)


def randomness(text: bytes, lengths: np.ndarray, encodings: np.ndarray) -> np.ndarray:
    """How far each string is from random symbols of its encoding: the sum of the
    squared deviates of three tests (about 3 for random strings).

    ``text`` holds the strings one after another; ``lengths`` are all over 1.  The tests
    are chi-squared for equal use of all symbols (only overuse counts), the number of runs
    above and below the middle of the alphabet, and the serial correlation of neighbours.
    """
    if not len(lengths):
        return np.zeros(0)
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    character = np.repeat(encodings * 128, lengths) + np.frombuffer(text, np.uint8)
    size = _SIZES[encodings]
    most = size.max()
    used = np.bincount(owner * most + _PLACE.ravel()[character], minlength=most * len(lengths)).reshape(-1, most)
    squares = np.einsum("ij,ij->i", used, used).astype(float)
    free = size - 1
    uniform = (squares * size / lengths - lengths - free) / np.sqrt(2.0 * free)

    # A string's first symbol has no neighbour before it.
    level = _LEVEL.ravel()[character]
    product = np.append(0.0, level[1:] * level[:-1])
    product[first] = 0
    serial = np.bincount(owner, weights=product) / np.sqrt(lengths - 1)
    high = level > 0
    turn = np.append(False, high[1:] != high[:-1])
    turn[first] = False
    above = np.add.reduceat(high, first, dtype=np.int64)
    below = lengths - above
    turns = 1 + np.add.reduceat(turn, first, dtype=np.int64)
    mean = 2 * above * below / lengths + 1
    spread = np.sqrt(np.maximum((mean - 1) * (mean - 2) / (lengths - 1), 1e-9))
    runs = np.where((above > 0) & (below > 0), (turns - mean) / np.maximum(spread, 1e-3), 10.0)
    return np.maximum(uniform, 0) ** 2 + np.clip(runs, -10, 10) ** 2 + np.clip(serial, -10, 10) ** 2


def _bins(text: bytes, lengths: np.ndarray, encodings: np.ndarray) -> np.ndarray:
    return np.minimum(randomness(text, lengths, encodings) / BIN, BINS).astype(np.int64)


def _stratum(lengths: np.ndarray, encodings: np.ndarray) -> np.ndarray:
    """Encoding and length together; lengths are equal within a factor of 1.4."""
    return encodings * 100 + np.minimum(2 * np.log2(lengths), 99).astype(np.int64)


def scan(docs: DataFrame) -> DataFrame:
    """Known secrets of each document, and its other long strings with their test bins."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        found, texts = [], [text or "" for text in batch.column(1).to_pylist()]
        strings, places, owners = [], [], []
        for number, text in enumerate(texts):
            long_string = has_long_string(text)
            known = known_secrets(text) if long_string or ":" in text or "=" in text else []
            found.append(known)
            for m in _STRING.finditer(text) if long_string else ():
                if not any(start < m.end() and m.start() < end for start, _, end in known):
                    strings.append(m[0])
                    places.append((m.start(), m.end()))
                    owners.append(number)
        kinds = np.array([encoding_of(string) for string in strings], np.int64)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        strata, bins = _stratum(lengths, kinds), _bins("".join(strings).encode(), lengths, kinds)
        out = [[] for _ in texts]
        for number, stratum, at, (start, end) in zip(owners, strata.tolist(), bins.tolist(), places, strict=True):
            out[number].append({"stratum": stratum, "bin": at, "start": start, "end": end})
        return {
            "doc_id": batch.column(0),
            "known": [[{"start": a, "kind": kind, "end": b} for a, kind, b in spans] for spans in found],
            "strings": out,
        }

    schema = (
        "doc_id long, known array<struct<start: long, kind: int, end: long>>, "
        "strings array<struct<stratum: int, bin: int, start: long, end: long>>"
    )
    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], schema, work)


def ordinary_text(docs: DataFrame, strata: list[int]) -> DataFrame:
    """(stratum, bin, windows): the test bins of all ordinary text, without its long
    strings, cut into windows of each stratum's alphabet and shortest length."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [text or "" for text in batch.column(0).to_pylist()]
        prose = "\n".join(_STRING.sub("", text) if has_long_string(text) else text for text in texts).encode("ascii", "ignore")
        lines = {kind: (prose if kind in (2, 5) else prose.lower()).translate(None, _OTHERS[kind]) for kind in {x // 100 for x in strata}}
        out = {"stratum": [], "bin": [], "windows": []}
        for stratum in strata:
            kind, length = stratum // 100, max(MIN_RANDOM, math.ceil(2 ** (stratum % 100 / 2)))
            line, most, counts = lines[kind], max(1, TESTED_AT_ONCE // length), np.zeros(BINS + 1, np.int64)
            for start in range(0, len(line), most * length):
                windows = min(most, (len(line) - start) // length)
                tested = line[start : start + windows * length]
                counts += np.bincount(_bins(tested, np.full(windows, length), np.full(windows, kind)), minlength=BINS + 1)
            bins = np.flatnonzero(counts)
            out["stratum"] += [stratum] * len(bins)
            out["bin"] += bins.tolist()
            out["windows"] += counts[bins].tolist()
        return out

    counted = map_texts(docs, [F.col("text")], "stratum int, bin int, windows long", work)
    return counted.groupBy("stratum", "bin").agg(F.sum("windows").alias("windows"))


def choose_cuts(
    strings: list[tuple[int, int, int]], ordinary: list[tuple[int, int, int]], false_share: float = FALSE_SHARE
) -> dict[int, int]:
    """Per stratum the last bin that counts as random, from (stratum, bin, count) of the
    strings and of ordinary text.

    A string's p-value is the share of its stratum's ordinary windows that look at least
    as random.  The Benjamini-Hochberg rule over all strings keeps the expected share of
    ordinary ones among those reported at ``false_share``.
    """
    windows: dict[int, np.ndarray] = {}
    for stratum, at, count in ordinary:
        windows.setdefault(stratum, np.zeros(BINS + 1))[at] += count
    below = {stratum: np.cumsum(table) for stratum, table in windows.items()}
    judged = sorted(
        ((1 + below[stratum][at]) / (1 + below[stratum][-1]) if stratum in below else 1.0, stratum, at, count)
        for stratum, at, count in strings
    )
    total, seen, limit = sum(count for *_, count in judged), 0, 0.0
    for p, _, _, count in judged:
        seen += count
        if p * total <= false_share * seen:
            limit = p
    cuts: dict[int, int] = {}
    for p, stratum, at, _ in judged:
        if p <= limit:
            cuts[stratum] = max(at, cuts.get(stratum, 0))
    return cuts


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """All secrets of every document: doc_id and ``spans``, an array of (start, kind,
    end) by place and kind, where ``kind`` indexes ``KINDS`` and places count
    characters.  One row per input row; a null text counts as empty."""
    scanned = staged(scan(docs), "secret-scan")
    strings = scanned.select(F.explode("strings").alias("s")).groupBy("s.stratum", "s.bin").count()
    counted = [tuple(row) for row in strings.collect()]  # a few thousand rows at most
    # Only strata with a string that may be random need ordinary text to compare with.
    strata = sorted({stratum for stratum, at, _ in counted if at <= NOT_RANDOM / BIN})
    ordinary = [tuple(row) for row in ordinary_text(docs, strata).collect()] if strata else []
    cuts = choose_cuts(counted, ordinary, false_share)
    cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else F.lit(None).cast("map<int,int>")
    random = F.transform(
        F.filter("strings", lambda s: F.coalesce(s["bin"] <= cut[s["stratum"]], F.lit(False))),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")),
    )
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each known form, a digest of their places, and all spans as text."""

    def write(batch: pa.RecordBatch) -> dict[str, object]:
        out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
        for spans in batch.column(1).to_pylist():
            named = [f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in spans]
            known = [text for text in named if not text.startswith("random")]
            for kind in KINDS[:3]:
                out[f"n_{kind}"].append(sum(text.startswith(kind) for text in known))
            out["base_sha256"].append(hashlib.sha256(",".join(known).encode()).hexdigest())
            out["spans"].append(",".join(named))
        return out | {"doc_id": batch.column(0)}

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(find_secrets(documents(spark, tables_dir)), [F.col("doc_id"), F.col("spans")], schema, write)
