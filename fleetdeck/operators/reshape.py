"""Chart-ready reshaping of results, done as distributed operators.

Flattening nested documents, detecting date columns, pivoting for heat-maps,
shares for pies and hierarchical totals for treemaps all return DataFrames,
so results of any size stay on the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _flat_columns(schema: StructType, path: list[str], sep: str):
    for field in schema.fields:
        here = path + [field.name]
        if isinstance(field.dataType, StructType) and field.dataType.fields:
            yield from _flat_columns(field.dataType, here, sep)
        else:
            col = F.col(here[0])
            for name in here[1:]:
                col = col.getField(name)
            yield col.alias(sep.join(here))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named ``a.b``; arrays and
    maps stay whole.  One projection, planned from the schema alone."""
    return df.select(*_flat_columns(df.schema, [], sep))


_WALL_TIME = r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
_ZONE = r"(?:[Zz]|([+-])(\d{2}):?(\d{2})?)"


def _wall_time(text: Column) -> Column:
    """A date, with or without a time."""
    return F.when(text.rlike(f"^{_WALL_TIME}$"), text.try_cast("timestamp_ntz"))


def _zoned_time(text: Column) -> Column:
    """A date and time with a zone, as UTC; no session setting changes it."""
    form = rf"^({_WALL_TIME})\s?{_ZONE}$"

    def part(k: int) -> Column:
        return F.regexp_extract(text, form, k)

    def number(k: int) -> Column:
        return F.coalesce(part(k).try_cast("int"), F.lit(0))

    ahead = F.when(part(2) == "-", -1).otherwise(1)
    offset = F.make_dt_interval(hours=ahead * number(3), mins=ahead * number(4))
    return F.when(text.rlike(form) & text.contains(":") & (number(3) < 24) & (number(4) < 60), part(1).try_cast("timestamp_ntz") - offset)


# How a text column may write dates; one of these must fit all its values.
_DATE_FORMS = (_wall_time, _zoned_time)


def infer_timestamps(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert text columns to ``timestamp_ntz`` (UTC) when every non-NULL value is an
    ISO date or date-time of one form - all with a zone suffix or all without - and at
    least one value is present; leave other columns alone.

    One aggregate counts, for all candidate columns at once, the values that are present
    and those that each form can read; this small action decides the schema, and a
    single projection converts the chosen columns.
    """
    candidates = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and (columns is None or f.name in columns)]
    if not candidates:
        return df
    texts = {c: F.trim(F.col(f"`{c.replace('`', '``')}`")) for c in candidates}
    counts = df.agg(*[
        F.struct(F.count(text), *[F.count(form(text)) for form in _DATE_FORMS]) for text in texts.values()
    ]).first()
    readers = {
        c: form for c, (present, *read) in zip(candidates, counts, strict=True)
        for form, n in zip(_DATE_FORMS, read, strict=True) if n == present > 0
    }
    return df.select(*[
        readers[c](texts[c]).alias(c) if c in readers else F.col(f"`{c.replace('`', '``')}`") for c in df.columns
    ])


def pivot_mean(df: DataFrame, rows: str, cols: str, values: str, col_values: Sequence | None = None) -> DataFrame:
    """Mean of ``values`` per (``rows``, ``cols``) cell, one column per
    ``cols`` value.  Rows with a NULL key or value are dropped first.  Pass
    ``col_values`` to skip the extra pass that discovers the columns."""
    clean = df.dropna(subset=[rows, cols, values])
    grouped = clean.groupBy(rows)
    pivoted = grouped.pivot(cols, list(col_values)) if col_values is not None else grouped.pivot(cols)
    return pivoted.agg(F.avg(values))


def category_share(df: DataFrame, names: str, values: str | None = None) -> DataFrame:
    """Total and share of the grand total per label (a pie); with no
    ``values`` column, rows are counted.  The grand total is a scalar
    subquery over the per-label totals."""
    measure = F.count(F.lit(1)) if values is None else F.sum(values)
    totals = df.groupBy(names).agg(measure.alias("total"))
    grand = totals.agg(F.sum("total")).scalar()
    return totals.withColumn("share", F.try_divide(F.col("total"), grand))


def hierarchy_totals(df: DataFrame, path: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Totals for every prefix of ``path`` (a treemap), without the grand total.

    ``level`` is the prefix length; columns below the level are NULL, while a
    NULL value inside the prefix is a group of its own (told apart with
    ``grouping_id``).  ``measures`` maps a column to an aggregate name.
    """
    path = list(path)
    aggs = [getattr(F, fn)(c).alias(c) for c, fn in measures.items()]
    rolled = df.rollup(*path).agg(*aggs, F.grouping_id().alias("_gid"))
    n = len(path)
    # Bit i of grouping_id is set when path[n-1-i] is rolled up.
    level = F.lit(n)
    for i in range(n):
        level = level - F.col("_gid").bitwiseAND(F.lit(1 << i)).cast("boolean").cast("int")
    return rolled.withColumn("level", level.cast("int")).where(F.col("level") > 0).select(
        "level", *path, *measures.keys()
    )
