"""Row-wise operators: projections, one-to-many expansion and filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.text import is_non_blank


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One row in, one row out: attach, derive or rebuild columns."""
    return df.select(*exprs)


def swap_pair(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exchange a key column and a value column, value first."""
    return df.select(value, key)


def map_values(df: DataFrame, value: str, expr: Column) -> DataFrame:
    """Replace the value column by ``expr`` and keep every other column."""
    return df.withColumn(value, expr)


def sum_array(arr: Column | str) -> Column:
    """Sum of an integer array, 0 for an empty one, computed in the JVM."""
    return F.aggregate(_col(arr), F.lit(0).cast("long"), lambda acc, x: acc + x)


def flat_map(
    df: DataFrame,
    values: Column,
    name: str,
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """One row per element of an array expression, carrying ``keep`` columns.

    With ``position`` the 0-based element index is added under that name.
    """
    if position is None:
        return df.select(*keep, F.explode(values).alias(name))
    return df.select(*keep, F.posexplode(values).alias(position, name))


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: T.StructType | str,
) -> DataFrame:
    """Transform each partition as a stream of Arrow batches, set-up paid once."""
    return df.mapInArrow(fn, schema)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, decided where the rows are.

    A filter is pushed below the projections under it with their column
    definitions inlined, so a condition on derived columns would recompute them
    inside the scan, once per mention. Here a generator emits one marker row
    for a row that meets the condition and none otherwise; generators are
    evaluated where they stand, so the condition reads the derived columns as
    they are. The row's own columns pass through the generator, so later
    projections still prune the ones nobody reads.
    """
    marker = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", marker.alias("_kept")).drop("_kept")


def filter_non_blank(df: DataFrame, c: Column | str = "line") -> DataFrame:
    """Drop NULL lines and lines made only of white space in Java's sense."""
    return df.where(is_non_blank(c))


def drop_tokens(df: DataFrame, c: Column | str, tokens: Iterable[str]) -> DataFrame:
    """Drop rows whose value equals one of the listed tokens exactly."""
    return df.where(~_col(c).isin(list(tokens)))


def filter_by_lookup(
    df: DataFrame,
    c: str,
    lookup: DataFrame | Iterable[str],
    lookup_col: str | None = None,
    keep_matches: bool = False,
) -> DataFrame:
    """Drop (or, with ``keep_matches``, keep only) rows whose value is in a lookup.

    A literal list becomes an ``IN`` set inside the plan. A lookup table is
    joined; the optimizer picks the join from its size.
    """
    how = "left_semi" if keep_matches else "left_anti"
    if not isinstance(lookup, DataFrame):
        values = list(lookup)
        cond = F.col(c).isin(values)
        return df.where(cond if keep_matches else ~F.coalesce(cond, F.lit(False)))
    lookup_col = lookup_col or c
    keys = lookup.select(F.col(lookup_col).alias("_lookup_key")).distinct()
    return df.join(keys, F.col(c) == F.col("_lookup_key"), how)
