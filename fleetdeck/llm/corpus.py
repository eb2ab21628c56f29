"""Reading text tables and helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# What the word and line rules call white space: the ASCII space, tab, line
# feed, vertical tab, form feed and carriage return.  bytes.split() and
# bytes.strip() without arguments use the same six characters.
ASCII_SPACE = b" \t\n\x0b\x0c\r"


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_text_table(spark, tables_dir, "documents")


def map_texts(
    rows: DataFrame,
    columns: list[Column],
    schema: str | StructType,
    work: Callable[[pa.RecordBatch], dict[str, object]],
    rows_at_once: int = 500,
) -> DataFrame:
    """Run ``work`` on the chosen columns, ``rows_at_once`` rows at a time.

    ``work`` gets an Arrow batch and returns the output columns as lists or arrays.
    Small batches keep few texts in a Python worker's memory at a time.
    """
    target = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                out = work(batch.slice(start, rows_at_once))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], type=field.type) for field in target], schema=target
                )
        pa.default_memory_pool().release_unused()  # workers serve later tasks too

    return rows.select(*columns).mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null reads as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def code_points(text: bytes) -> int:
    """How many characters UTF-8 ``text`` holds: all bytes but continuations."""
    return len(text.translate(None, _CONTINUATION))


_CONTINUATION = bytes(range(0x80, 0xC0))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sampled(key: Column, share: float) -> Column:
    """True for about ``share`` of the rows, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
