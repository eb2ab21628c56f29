"""Quality rules: rule statistics per document, judged by an isolation forest.

Two plain rules reject a document outright: too few words, or too much repeated
text.  The rest are judged by how unusual their statistics are.  An isolation
forest of random splits isolates an unusual document after few splits, so short
paths mean an anomaly.  The forest is grown on a sample of all documents; where
to cut the scores is read from the quality labels of all labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import (
    ASCII_SPACE,
    code_points,
    documents,
    map_texts,
    read_text_table,
    sampled,
    utf8,
)
from fleetdeck.sources.lake import staged

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

TREES = 128
TREE_SAMPLE = 256
DEPTH = 8
# Share of documents labelled good that the forest may reject.
MAX_GOOD_LOST = 0.005
SCORE_BINS = 1000

_SYMBOLS = b"[#*$%&|<>]"[1:-1]
_UPPER = bytes(range(ord("A"), ord("Z") + 1))

STATISTICS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_upper long"
)


def _without(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    codes, size = ids[:n], len(number)
    for k in range(1, window):
        if size > (1 << 62) // len(number):
            codes = np.unique(codes, return_inverse=True)[1]
            size = n
        codes = codes * len(number) + ids[k : k + n]
        size *= len(number)
    order = np.sort(codes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(codes, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The columns of ``STATISTICS`` after doc_id for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        code_points(text) - _without(text, ASCII_SPACE),
        _without(text, _SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        _without(text, _UPPER),
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """One row of ``STATISTICS`` per document; a null text counts as empty."""
    names = [part.split()[0] for part in STATISTICS.split(", ")]

    def work(batch: pa.RecordBatch) -> dict[str, list]:
        rows = [text_statistics(text) for text in utf8(batch.column(1))]
        columns = zip(*rows, strict=True) if rows else [[] for _ in names[1:]]
        return dict(zip(names, [batch.column(0), *map(list, columns)], strict=True))

    return map_texts(docs, [F.col("doc_id").cast("long"), F.col("text")], STATISTICS, work)


_FEATURE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_upper"]
# A text's means per word are drawn towards the corpus's as by so many more words.
PRIOR_WORDS = 40


def features(stats: dict[str, np.ndarray], usual: np.ndarray) -> np.ndarray:
    """What the forest sees of a document: characters, symbols and capitals per
    word.  ``usual`` has the corpus's means; they steady those of short texts.
    Repetition is left to the plain rule: good documents with a header line that
    returns as footer would look unusual."""
    sums = np.column_stack([stats[c] for c in _FEATURE_COLUMNS[1:]]).astype(np.float64)
    return (sums + PRIOR_WORDS * usual) / (stats["n_words"][:, None] + PRIOR_WORDS)


def _expected_path(n: np.ndarray | int) -> np.ndarray | float:
    """Mean depth at which a random tree over ``n`` rows isolates one."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


def grow_forest(sample: np.ndarray, trees: int = TREES, size: int = TREE_SAMPLE, seed: int = 7) -> dict[str, np.ndarray]:
    """Random trees over ``sample``, as arrays in heap order (children of node
    ``i`` at ``2i+1`` and ``2i+2``).  A leaf above the last level sends every row
    left, down to a last-level node that holds its path length."""
    rng = np.random.default_rng(seed)
    inner = (1 << DEPTH) - 1
    feature = np.zeros((trees, inner), np.int8)
    cut = np.full((trees, inner), np.inf)
    path = np.zeros((trees, inner + 1))
    for t in range(trees):
        rows = sample[rng.permutation(len(sample))[:size]]
        todo = [(0, 0, rows)]
        while todo:
            node, depth, part = todo.pop()
            spread = np.flatnonzero(part.max(0) > part.min(0)) if len(part) > 1 else []
            if depth == DEPTH or not len(spread):
                for _ in range(DEPTH - depth):
                    node = 2 * node + 1
                path[t, node - inner] = depth + _expected_path(len(part))
                continue
            f = rng.choice(spread)
            at = rng.uniform(part[:, f].min(), part[:, f].max())
            right = part[:, f] > at
            feature[t, node], cut[t, node] = f, at
            todo += [(2 * node + 1, depth + 1, part[~right]), (2 * node + 2, depth + 1, part[right])]
    return {"feature": feature, "cut": cut, "path": path, "scale": _expected_path(min(size, len(sample)))}


def anomaly_scores(forest: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Between 0 and 1; the higher, the sooner random splits isolate the row."""
    total, at = np.zeros(len(rows)), np.arange(len(rows))
    for feature, cut, path in zip(forest["feature"], forest["cut"], forest["path"], strict=True):
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
        total += path[node - len(cut)]
    return 2.0 ** (-total / len(forest["path"]) / max(float(forest["scale"]), 1e-9))


def choose_cut(bins: list[tuple[int, int, int]], max_good_lost: float = MAX_GOOD_LOST) -> float:
    """The lowest score from which documents are rejected, from counts of
    (score bin, quality label, documents).  At most ``max_good_lost`` of the good
    ones may score higher.  Without labels of both kinds nothing is rejected."""
    good, bad = np.zeros(SCORE_BINS + 2), np.zeros(SCORE_BINS + 2)
    for at, quality, n in bins:
        (good if quality == 1 else bad)[at] += n
    if not good.sum() or not bad.sum():
        return float("inf")
    lost = np.cumsum(good[::-1])[::-1] / good.sum()
    return int(np.argmax(lost <= max_good_lost)) / SCORE_BINS


def judge(docs: DataFrame, labels: DataFrame, max_good_lost: float = MAX_GOOD_LOST) -> DataFrame:
    """Rule statistics of every document and whether to keep it.

    Returns ``STATISTICS`` and ``base_failed``, ``score`` and ``kept``, one row per
    input row.  An empty or null text has no words and fails.  ``labels`` has
    doc_id and quality (1 good, 0 bad; others are ignored); it only places the
    cut.  The forest grows on about ``TREES * TREE_SAMPLE`` documents that pass
    the plain rules, drawn by a hash over all of them.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = staged(rule_statistics(docs).withColumn("base_failed", failed), "rule-statistics")
    passing = stats.where(~F.col("base_failed"))
    wanted = TREES * TREE_SAMPLE
    share = wanted / max(passing.count(), 1)
    sample = (
        passing.where(sampled(F.struct("doc_id", *_FEATURE_COLUMNS), share)).select(*_FEATURE_COLUMNS)
        .limit(2 * wanted).toPandas()
    )
    if not len(sample):
        return stats.withColumns({"score": F.lit(0.0), "kept": ~F.col("base_failed")})
    drawn = {c: sample[c].to_numpy() for c in sample}
    usual = np.array([np.mean(drawn[c] / np.maximum(drawn["n_words"], 1)) for c in _FEATURE_COLUMNS[1:]])
    forest = spark.sparkContext.broadcast(grow_forest(features(drawn, usual)))

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        table = dict(zip(batch.schema.names, batch.columns, strict=True))
        rows = features({c: table[c].to_numpy() for c in _FEATURE_COLUMNS}, usual)
        return {**table, "score": anomaly_scores(forest.value, rows)}

    scored = map_texts(stats, [F.col(c) for c in stats.columns], f"{STATISTICS}, base_failed boolean, score double", work)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    bins = (
        scored.where(~F.col("base_failed")).join(known.where(F.col("quality").isin(0, 1)), "doc_id")
        .groupBy(F.ceil(F.col("score") * SCORE_BINS).cast("int").alias("bin"), "quality").count().collect()
    )
    cut = choose_cut([tuple(row) for row in bins], max_good_lost)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.ceil(F.col("score") * SCORE_BINS) < F.lit(cut * SCORE_BINS)))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(documents(spark, tables_dir), read_text_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
