"""Finding stretches of text that repeat themselves over and over.

A run is a stretch of words with a period: words that far apart are identical.  The
words of a group of texts are compressed by Re-Pair: neighbouring symbols are replaced
by a new one, frequent pairs first, until each text is one symbol.  Every run lies
across the middle of some replaced pair, so runs are looked for once per new symbol,
however often it occurs, and then copied to all its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import map_texts, utf8

# A run has at least so many periods and words.
PERIODS, WORDS = 4, 6


class _Places:
    """Finds where the two words around a place stand next."""

    def __init__(self, words: np.ndarray):
        self.words = words
        pairs = np.zeros(len(words), np.int64)
        pairs[1:] = words[:-1] * (words.max(initial=0) + 1) + words[1:]
        self.kind = np.unique(pairs, return_inverse=True)[1]
        self.known = np.sort(self.kind * len(words) + np.arange(len(words)))

    def after(self, place: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from ``least`` on between the same two words, or a far one."""
        n = len(self.words)
        at = np.searchsorted(self.known, self.kind[place] * n + least)
        found = self.known[np.minimum(at, n - 1)]
        return np.where((at < n) & (found // n == self.kind[place]), found % n, 3 * n)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first items are equal."""
    at, step = 0, 64
    while at < len(a):
        other = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 4 * step
    return len(a)


def _runs_after(places: _Places, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(which, first, end, period) of the runs between ``low`` and ``high`` that lie
    across ``middle`` and have two periods after it."""
    words, found = places.words, []
    which, least = np.arange(len(middle)), middle + 1
    while len(which):
        period = places.after(middle[which], least) - middle[which]
        fits = (2 * period <= (high - middle)[which]) & (PERIODS * period <= (high - low)[which])
        which, period = which[fits], period[fits]
        at = middle[which]
        least = at + period + 1
        alike = np.ones(len(which), bool)
        for quarter in range(1, 5):  # a few words tell most that are no repetition
            k = at + (quarter * period - 1) // 4
            alike &= words[k] == words[k + period]
        for k in np.flatnonzero(alike).tolist():
            n, p, a, b = int(which[k]), int(period[k]), int(low[which[k]]), int(high[which[k]])
            m = int(at[k])
            end = m + p + _agreeing(words[m : b - p], words[m + p : b])
            first = m - _agreeing(words[a:m][::-1], words[a + p : m + p][::-1])
            if end - first >= max(WORDS, PERIODS * p):
                found.append((n, first, end, p))
            # Up to here, other distances are multiples of the period and give the same run.
            least[k] = max(least[k], end - p + 1)
    return found


def _translated(found: np.ndarray, symbol: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Runs (symbol, first, end, period), counted from the symbol's start, at all places
    where their symbols start."""
    order = np.argsort(symbol, kind="stable")
    begin, stop = (np.searchsorted(symbol[order], found[:, 0], side) for side in ("left", "right"))
    times = stop - begin
    run = np.repeat(np.arange(len(found)), times)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    at = start[order[begin[run] + nth]]
    return np.column_stack([at + found[run, 1], at + found[run, 2], found[run, 3]])


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(first, end, period) of all runs, by place, then period.

    ``words`` holds the word numbers of several texts in a row, ``text`` the number of
    each word's text.  A run cannot be longer on either side, its period is the
    smallest, and it has ``WORDS`` words and ``PERIODS`` periods or more.
    """
    n = len(words)
    forward, backward = _Places(words), _Places(words[::-1])
    symbol, start, size = words.astype(np.int64), np.arange(n), np.ones(n, np.int64)
    symbols = int(words.max(initial=0)) + 1
    everywhere = [np.zeros((0, 3), np.int64)]
    while (text[1:] == text[:-1]).any():
        pair = np.where(text[1:] == text[:-1], symbol[:-1] * symbols + symbol[1:], -1)
        kinds, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
        # Frequent pairs come first; a hash decides among the others, so that all parts of a text shrink together.
        mixed = (kinds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)).astype(np.int64)
        rank = np.where(kinds < 0, -1, (np.log2(count).astype(np.int64) << 40) + mixed)[kind]
        # A pair is replaced where neither neighbour goes before it; of equal ones in a row, every other one is.
        place = np.arange(len(rank))
        row_start = np.maximum.accumulate(np.where(np.diff(rank, prepend=-2) != 0, place, 0))
        chosen = (rank >= 0) & ((place - row_start) % 2 == 0)
        chosen[1:] &= rank[1:] >= rank[:-1]
        chosen[:-1] &= rank[:-1] >= rank[1:]
        at = np.flatnonzero(chosen)
        _, example, new = np.unique(kind[at], return_index=True, return_inverse=True)

        low, middle = start[at[example]], start[at[example] + 1]
        high = middle + size[at[example] + 1]
        long = np.flatnonzero(high - low >= WORDS)
        low, middle, high = low[long], middle[long], high[long]
        found = _runs_after(forward, low, middle, high)
        found += [(k, n - end, n - first, p) for k, first, end, p in _runs_after(backward, n - high, n - middle, n - low)]
        if found:
            runs = np.array(found)
            runs = runs[np.lexsort(runs.T[::-1])]  # the smallest period of a stretch comes first
            runs = runs[np.append(True, (np.diff(runs[:, :3], axis=0) != 0).any(axis=1))]
            runs[:, 1:3] -= low[runs[:, :1]]
            runs[:, 0] = long[runs[:, 0]]
            everywhere.append(_translated(runs, new, start[at]))

        symbol[at], size[at] = symbols + new, size[at] + size[at + 1]
        symbols += len(example)
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        symbol, start, size, text = symbol[stays], start[stays], size[stays], text[stays]

    runs = np.concatenate(everywhere)
    # What a symbol's borders cut off is part of a longer run with the same period.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] * (n + 1) + runs[:, 1])
    runs = runs[np.diff(reach, prepend=-1) > 0]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists (start, length, period) in words from 0; ``collapsed`` is the text
    with each run cut to its first period and the words joined by single spaces.  Words
    are separated by ASCII white space.  A null or empty text has no runs and an empty
    ``collapsed``; rows that share a doc_id are told apart by nothing and stay separate.
    """

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [text.split() for text in utf8(batch.column(1))]
        lengths = np.array([len(x) for x in texts])
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(word, len(numbers)) for x in texts for word in x], np.int64)
        begin = np.cumsum(lengths) - lengths
        found = find_runs(words, np.repeat(np.arange(len(texts)), lengths))
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, found[:, 0] + found[:, 2], 1)
        np.add.at(inside, found[:, 1], -1)
        stays = np.cumsum(inside)[:-1] == 0
        owner = np.searchsorted(begin, found[:, 0], "right") - 1
        runs: list[list[dict[str, int]]] = [[] for _ in texts]
        for k, first, end, period in np.column_stack([owner, found]).tolist():
            runs[k].append({"start": first - int(begin[k]), "length": end - first, "period": period})
        collapsed = [
            b" ".join(x if not found_here else [word for word, stay in zip(x, stays[a : a + len(x)], strict=True) if stay]).decode()
            for x, found_here, a in zip(texts, runs, begin.tolist(), strict=True)
        ]
        return {"doc_id": batch.column(0), "runs": runs, "collapsed": collapsed}

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(docs, [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")], schema, work)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the strongest one (most periods; of equal ones the
    first, then the shorter period), and hashes of the list of runs and of the text that
    is left when each run is cut to one period."""
    # Different ratios of numbers below 2**26 are different doubles, and equal ones the same.
    strength = F.transform("runs", lambda x: F.struct((-x["length"] / x["period"]).alias("order"), x["start"], x["period"], x["length"]))
    best = F.array_min(strength)
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), F.col("best.length").alias("length"),
        F.col("best.period").alias("period"), F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
