"""Prepares a corpus for training: a chain of stages over a table of documents.

Each stage takes what the one before it kept, as read from Parquet, and returns the
documents it keeps, with the same columns.  The last one returns token ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.llm import byte_bpe, decontaminate, line_dedup, quality_forest, simhash
from fleetdeck.llm.corpus import documents, read_text_table
from fleetdeck.sources.lake import discard, settled, staged


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row (as ``document``) with a number of its own, so that rows are judged one by
    one even if they share a doc_id or have none.  The number comes from the row's place in
    its Parquet file, so it is the same whenever the files are read."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), place.alias("number"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, under their numbers."""
    return rows.select(F.col("number").alias("doc_id"), F.col("document.text").alias("text"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of numbered rows but for those whose number was rejected.

    Rejected rows grow with the corpus, so they are never broadcast: both sides are shuffled.
    """
    gone = staged(rejected.select(F.col("doc_id").alias("rejected")).distinct(), "rejected-documents")
    return rows.join(gone.hint("merge"), F.col("number") == F.col("rejected"), "left_anti").select("document.*")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    rows = _numbered(docs)
    labels = read_text_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("labelled"), "quality")
    ids = rows.select("number", F.col("document.doc_id").alias("doc_id"))  # the texts are not moved for this
    known = ids.join(labels, F.col("doc_id") == F.col("labelled")).select(F.col("number").alias("doc_id"), "quality")
    return _without(rows, quality_forest.judge(_texts(rows), known).where(~F.col("kept")))


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that an earlier document has too; every document stays."""
    cleaned = line_dedup.drop_repeated_lines(docs).select("document.*")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the first, of each near-duplicate group."""
    rows = _numbered(docs)
    return _without(rows, simhash.near_duplicates(_texts(rows)).where(F.col("doc_id") != F.col("component_id")))


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    rows = _numbered(docs)
    return _without(rows, decontaminate.contaminated(_texts(rows), read_text_table(spark, tables_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts; the ids decode to the same bytes."""
    return byte_bpe.round_trip(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        before, docs = docs, settled(partial(stage, spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
        discard(before)
    return docs
