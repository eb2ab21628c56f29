"""Scoring documents for toxicity with two language models.

One character model is learned from toxic documents and one from ordinary ones.
Both smooth with Kneser-Ney discounting towards shorter runs of characters, and in the
end towards the same counts, so an expression that is rare in either says little.  A document's evidence is the mean
difference of its log-likelihoods under the two, per character; a logistic curve
fitted on other labelled documents turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetdeck.llm.corpus import documents, map_texts, read_text_table
from fleetdeck.sources.lake import staged

ORDER = 5
DISCOUNT = 0.75
# Log ratios that a worker holds at a time, 16 to 20 bytes each.
TABLE_GRAMS = 1 << 22
THRESHOLD = 0.3
# A text's mean evidence per character is steadied by so many characters without any.
PRIOR_CHARS = 200

_SYMBOL_BITS = 12
# Keys of runs shorter than ORDER and of contexts: a mark above the bits of a gram, and
# the length of the run, above the bits of the characters.
_MARKED, _IS_CONTEXT, _LENGTH_AT = 1 << 61, 1 << 56, 50
_EVIDENCE_BINS = 4_000
_EVIDENCE_RANGE = 2.0


def _mask(n: int) -> int:
    return (1 << _SYMBOL_BITS * n) - 1


def _mark(n: int, context: bool = False) -> int:
    """What turns a run of ``n`` characters, or the context of one, into its key."""
    return 0 if n == ORDER and not context else _MARKED | n << _LENGTH_AT | context * _IS_CONTEXT


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 3; fold 2 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


HELD_OUT, CALIBRATION = 2, 3


def grams(text: str) -> np.ndarray:
    """All runs of ``ORDER`` characters as integers: lower case, one space between
    words and around the text, 12 bits a character."""
    line = f" {' '.join(text.lower().split())} "
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.int64) & ((1 << _SYMBOL_BITS) - 1)
    n = len(codes) - ORDER + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    out = codes[:n]
    for k in range(1, ORDER):
        out = (out << _SYMBOL_BITS) | codes[k : k + n]
    return out


def _mixed(gram: np.ndarray) -> np.ndarray:
    """A hash that differs between any two grams."""
    return gram.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(gram, toxic, ordinary): how often documents of each class have a gram."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        parts = {0: [np.zeros(0, np.int64)], 1: [np.zeros(0, np.int64)]}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            parts[toxic].append(grams(text or ""))
        (ordinary, n_ordinary), (toxic, n_toxic) = (np.unique(np.concatenate(parts[k]), return_counts=True) for k in (0, 1))
        return {
            "gram": np.concatenate([ordinary, toxic]),
            "toxic": np.concatenate([np.zeros_like(n_ordinary), n_toxic]),
            "ordinary": np.concatenate([n_ordinary, np.zeros_like(n_toxic)]),
        }

    counted = map_texts(labelled, [F.col("text"), F.col("toxic")], "gram long, toxic long, ordinary long", work, rows_at_once=5_000)
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _last(gram: str, n: int) -> Column:
    """The last ``n`` characters of a gram."""
    return F.col(gram).bitwiseAND(F.lit(_mask(n)))


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log P(last character | those before) of the toxic model less
    that of the ordinary one, for runs of two to ``ORDER`` characters.

    Each model discounts its counts and hands the rest to its next shorter runs,
    counted the Kneser-Ney way: not how often they occur, but after how many different
    characters.  Single characters are counted over both classes together.  For a run
    that neither class has, a model takes what its context hands over times what the
    shorter run gets; the ratio of the former stands once per context.
    """
    levels = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = levels[n + 1].groupBy(_last("gram", n).alias("gram")).agg(
            F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count("*").alias("kinds")
        )
    share = F.col("kinds") / F.sum("kinds").over(Window.partitionBy())  # one row per character
    shorter = levels[1].select(F.col("gram").alias("tail"), share.alias("toxic_tail"), share.alias("ordinary_tail"))
    ratios = []
    for n in range(2, ORDER + 1):
        keyed = levels[n].withColumn("context", F.shiftright("gram", _SYMBOL_BITS))
        contexts = keyed.groupBy(F.col("context").alias("before")).agg(*[
            value for kind in ("toxic", "ordinary")
            for value in (F.sum(kind).alias(f"{kind}_total"), F.count_if(F.col(kind) > 0).alias(f"{kind}_seen"))
        ])
        handed = {
            kind: F.when(F.col(f"{kind}_total") > 0, DISCOUNT * F.col(f"{kind}_seen") / F.col(f"{kind}_total")).otherwise(F.lit(1.0))
            for kind in ("toxic", "ordinary")
        }
        likelihood = {
            kind: F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(f"{kind}_total", F.lit(1)) + over * F.col(f"{kind}_tail")
            for kind, over in handed.items()
        }
        shorter = (
            keyed.join(contexts, F.col("context") == F.col("before")).join(shorter, _last("gram", n - 1) == F.col("tail"))
            .select(F.col("gram").alias("tail"), *[value.alias(f"{kind}_tail") for kind, value in likelihood.items()])
        )
        ratios += [
            shorter.select(F.col("tail").bitwiseOR(F.lit(_mark(n))).alias("gram"), F.log(F.col("toxic_tail") / F.col("ordinary_tail")).alias("ratio")),
            contexts.select(
                F.col("before").bitwiseOR(F.lit(_mark(n, True))).alias("gram"), F.log(handed["toxic"] / handed["ordinary"]).alias("ratio")
            ),
        ]
    return reduce(DataFrame.unionByName, ratios)


@dataclass
class RatioTable:
    """Log ratios by gram: hashes in order, with the place where each range of them starts."""

    hashes: np.ndarray
    ratios: np.ndarray
    starts: np.ndarray

    @classmethod
    def over(cls, known: np.ndarray, ratios: np.ndarray) -> RatioTable:
        """Build from different grams."""
        hashes = _mixed(known)
        order = np.argsort(hashes)
        bits = max(1, len(known).bit_length())
        sizes = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        end = np.array([np.iinfo(np.uint64).max], np.uint64)
        return cls(
            np.concatenate([hashes[order], end]), np.append(ratios[order], np.float32(0)), (np.cumsum(sizes) - sizes).astype(np.int32)
        )

    def of(self, found: np.ndarray) -> np.ndarray:
        """The log ratio of each gram: its own, or what its contexts hand over down to
        the longest run at its end that is known."""
        ratios, left = np.zeros(len(found), np.float32), np.arange(len(found))
        for n in range(ORDER, 1, -1):
            own, known = self._look_up((found[left] & _mask(n)) | _mark(n))
            ratios[left] += own
            left = left[~known]
            ratios[left] += self._look_up((found[left] >> _SYMBOL_BITS & _mask(n - 1)) | _mark(n, True))[0]
        return ratios

    def _look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each key, 0 for those not in the table, and which are in it."""
        hashes = _mixed(found)
        at = self.starts[(hashes >> np.uint64(65 - len(self.starts).bit_length())).astype(np.int64)]
        left = np.flatnonzero(self.hashes[at] < hashes)
        while len(left):
            at[left] += 1
            left = left[self.hashes[at[left]] < hashes[left]]
        known = self.hashes[at] == hashes
        return np.where(known, self.ratios[at], np.float32(0)), known


def ratio_table(ratios: DataFrame) -> RatioTable:
    """The log ratios of (gram, ratio) rows, each under its own gram."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"grams": [rows["gram"].to_numpy(np.int64).tobytes()], "ratios": [rows["ratio"].to_numpy(np.float32).tobytes()]})

    packed = ratios.select("gram", "ratio").groupBy(F.pmod(F.xxhash64("gram"), F.lit(64))).applyInPandas(pack, "grams binary, ratios binary").collect()
    return RatioTable.over(
        np.frombuffer(b"".join(row.grams for row in packed), np.int64), np.frombuffer(b"".join(row.ratios for row in packed), np.float32)
    )


def text_evidence(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """(doc_id, evidence) for every row of ``texts``.

    The ratios are held in memory ``TABLE_GRAMS`` at a time; when there are more, the
    texts are read once for each part, and the parts of a row's evidence are added up.
    A gram belongs to a part by the two characters before its last one, which all runs
    and contexts that it may need share; those too short for that are in every part.
    """
    spark = texts.sparkSession
    parts = max(1, -(-ratios.count() // TABLE_GRAMS))
    marked, is_context = F.col("gram") >= _MARKED, F.col("gram").bitwiseAND(F.lit(_IS_CONTEXT)) > 0
    short = marked & (F.shiftright("gram", _LENGTH_AT).bitwiseAND(F.lit(7)) == 2)
    pair = F.when(marked & is_context, F.col("gram")).otherwise(F.shiftright("gram", _SYMBOL_BITS)).bitwiseAND(F.lit(_mask(2)))
    read = []
    for part in range(parts):
        table = spark.sparkContext.broadcast(ratio_table(ratios.where(short | (pair % parts == part))))

        def evidence(batch: pa.RecordBatch, table: Broadcast = table, part: int = part) -> dict[str, object]:
            out = []
            for text in batch.column(1).to_pylist():
                found = grams(text or "")
                here = found[(found >> _SYMBOL_BITS & _mask(2)) % parts == part] if parts > 1 else found
                out.append(float(table.value.of(here).sum(dtype=np.float64)) / (len(found) + PRIOR_CHARS))
            return {"doc_id": batch.column(0), "evidence": out, "digest": batch.column(2)}

        columns = [F.col("doc_id"), F.col("text"), F.md5(F.coalesce("text", F.lit(""))).alias("digest")]
        read.append(staged(map_texts(texts, columns, "doc_id long, evidence double, digest string", evidence), "toxicity-evidence"))
        table.unpersist()
    if parts == 1:
        return read[0].drop("digest")
    # Rows with one doc_id and text have the same evidence; each of them is in every part.
    rows = (F.count("*") / parts).cast("int")
    added = reduce(DataFrame.unionByName, read).groupBy("doc_id", "digest").agg((F.sum("evidence") / rows).alias("evidence"), rows.alias("rows"))
    return added.select("doc_id", "evidence", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("col")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve by Newton's method with a weak prior."""
    scale = max(float(np.sqrt(np.average(evidence**2, weights=counts))), 1e-9) if len(counts) else 1.0
    x = np.column_stack([evidence / scale, np.ones(len(evidence))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (toxic - p)) - 1e-3 * w
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0] / scale), float(w[1])


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of 0.3 or more) for every
    document, one row per input row.

    Only texts are scored; ``labels`` (doc_id, toxic 0 or 1, others ignored) teach the
    models, but for those of held-out documents.  A null or empty text has no
    evidence and gets what the curve says for none.  Without labels all score 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != HELD_OUT)).select(
        F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic")
    ).dropDuplicates(["labelled"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Only texts of the folds that are learned from are shuffled; hashing the labels spares sorting them.
    taught = texts.where(~fold(F.col("doc_id")).isin(HELD_OUT, CALIBRATION))
    lesson = known.where(fold(F.col("labelled")) != CALIBRATION).hint("shuffle_hash")
    counts = staged(gram_counts(taught.join(lesson, F.col("doc_id") == F.col("labelled"))), "toxicity-counts")
    judged = text_evidence(texts, staged(log_ratios(counts), "toxicity-ratios"))
    width = 2 * _EVIDENCE_RANGE / _EVIDENCE_BINS
    place = F.round(F.least(F.greatest("evidence", F.lit(-_EVIDENCE_RANGE)), F.lit(_EVIDENCE_RANGE)) / width).cast("int")
    bins = (
        judged.join(known.where(fold(F.col("labelled")) == CALIBRATION), F.col("doc_id") == F.col("labelled"))
        .groupBy(place.alias("place"), "toxic").count().collect()
    )
    at, toxic, n = np.array([tuple(row) for row in bins], float).reshape(-1, 3).T
    slope, intercept = fit_curve(at * width, toxic, n) if len(n) else (0.0, -30.0)
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + intercept)))
    return judged.select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity(documents(spark, tables_dir), read_text_table(spark, tables_dir, "labels"))
