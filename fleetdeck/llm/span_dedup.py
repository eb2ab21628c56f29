"""Removing passages that repeat across documents, sentence by sentence.

From every sentence on, and back from every sentence, the run of consecutive
sentences that reaches a number of words is hashed.  Runs with equal hashes are
joined over the whole corpus.  The first of them stays; sentences under any other
are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetdeck.llm.corpus import documents, map_texts
from fleetdeck.sources.lake import staged

RUN_WORDS = 25

# Scripts written without spaces: each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")

# A sentence with the white space after it: up to closing punctuation before white space, or the end of the line.
_SENTENCE = re.compile(r"(?:[^\n.!?。！？]|[.!?](?![\s\"'”’)\]]))*(?:[.!?。！？]+[\"'”’)\]]*|\n|\Z)\s*")


def sentences(text: str) -> list[str]:
    """The text cut into sentences; joined, they give the text again."""
    return [part for part in _SENTENCE.findall(text) if part]


def runs(parts: list[str], run_words: int = RUN_WORDS) -> set[tuple[int, int, int]]:
    """(first, last, hash) of the shortest runs of consecutive sentences that hold
    ``run_words`` words, from each sentence on and back from each.

    So a repeated passage of whole sentences with twice as many words is covered to
    its last sentence.  Case and white space do not count.
    """
    unspaced = any(map(_HAS_UNSPACED.search, parts))
    words = [_WORD.findall(part.lower()) if unspaced else part.lower().split() for part in parts]
    total = np.concatenate([[0], np.cumsum([len(x) for x in words])])
    last = np.searchsorted(total, total[:-1] + run_words) - 1  # from each sentence on
    first = np.searchsorted(total, total[1:] - run_words, side="right") - 1  # back from each
    spans = {(i, j) for i, j in enumerate(last.tolist()) if j < len(parts) and words[i]}
    spans |= {(i, j) for j, i in enumerate(first.tolist()) if i >= 0 and words[j]}
    lines = [" ".join(x) for x in words]
    return {(i, j, xxhash.xxh3_64_intdigest(" ".join(filter(None, lines[i : j + 1])))) for i, j in spans}


def _row(doc_id: Column, text: Column) -> Column:
    """What tells rows apart: their doc_id and, in case others have it too, their text."""
    return F.struct(doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def document_runs(docs: DataFrame, run_words: int) -> DataFrame:
    """All runs of all documents: row, first, last, run."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        owners, rows = [], []
        for k, text in enumerate(batch.column(1).to_pylist()):
            found = runs(sentences(text or ""), run_words)
            owners += [k] * len(found)
            rows += found
        first, last, run = zip(*rows, strict=True) if rows else ((), (), ())
        owner = batch.column(0).take(pa.array(owners, pa.int64()))
        return {"row": owner, "first": first, "last": last, "run": np.array(run, np.uint64).view(np.int64)}

    columns = [_row(F.col("doc_id"), F.col("text")).alias("row"), F.col("text")]
    return map_texts(docs, columns, "row struct<doc_id: long, text_hash: long>, first int, last int, run long", work)


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """row, first, last of every run that has the same words as an earlier one, by
    doc_id and place."""
    known = staged(document_runs(docs, run_words), "sentence-runs")
    # Both sides of the join are staged tables, so Spark can split a passage that very many documents share.
    earliest = staged(
        known.groupBy(F.col("run").alias("of"))
        .agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("original"))
        .where("n > 1").drop("n"),
        "repeated-runs",
    )
    return (
        known.join(earliest, F.col("run") == F.col("of"))
        .where(~F.struct("row", "first").eqNullSafe(F.col("original")))
        .select("row", "first", "last")
    )


def drop_repeated_passages(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Every document without the sentences that lie in a repeated run.

    Returns one row per input row: ``document`` (a struct of the input columns with
    the new text; a null text stays null), ``n_sentences`` before and ``n_removed``.
    Repeats within a document count too.  Different texts with one doc_id, or without
    any, are different documents; rows with the same doc_id and text are one and keep
    the same sentences.
    """
    gone = repeated_runs(docs, run_words).groupBy(F.col("row").alias("losing")).agg(F.collect_set(F.struct("first", "last")).alias("gone"))
    whole_rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    joined = whole_rows.join(gone, _row(F.col("document.doc_id"), F.col("document.text")).eqNullSafe(F.col("losing")), "left")
    others = StructType([field for field in docs.schema if field.name != "text"])

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        kept, total, removed = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            parts = sentences(text or "")
            stays = np.ones(len(parts), bool)
            for span in spans or []:
                stays[span["first"] : span["last"] + 1] = False
            kept.append(text and "".join(part for part, stay in zip(parts, stays, strict=True) if stay))
            total.append(len(parts))
            removed.append(len(parts) - int(stays.sum()))
        return {"document": batch.column(0), "kept": kept, "n_sentences": total, "n_removed": removed}

    rest = F.struct(*[F.col("document")[c].alias(c) for c in others.names]).alias("document")
    schema = StructType([
        StructField("document", others), StructField("kept", StringType()),
        StructField("n_sentences", LongType()), StructField("n_removed", LongType()),
    ])
    done = map_texts(joined, [rest, F.col("document.text").alias("text"), F.col("gone")], schema, work)
    whole = F.struct(*[(F.col("kept") if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
    return done.select(whole.alias("document"), "n_sentences", "n_removed")


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages."""
    return drop_repeated_passages(documents(spark, tables_dir).select("doc_id", "text")).select(
        "document.doc_id", "document.text", "n_sentences", "n_removed"
    )
