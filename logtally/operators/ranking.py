"""Sorting, limits and top-k.

Ties are always broken by the remaining key columns in ascending order, so a
ranking never depends on partitioning or task timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def _cols(order: Order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sort_by(df: DataFrame, value: Column, ascending: bool = True, tie_break: Order = ()) -> DataFrame:
    """Total order on a derived value, ties broken by ``tie_break`` ascending."""
    first = value.asc() if ascending else value.desc()
    return df.orderBy(first, *_cols(tie_break))


def sort_by_key(df: DataFrame, key: str, ascending: bool = True, tie_break: Order = ()) -> DataFrame:
    """Total order on a key column."""
    return sort_by(df, F.col(key), ascending, tie_break)


def take_first(ordered: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of an ordered table, still lazy."""
    return ordered.limit(n)


def top_k(df: DataFrame, k: int, order: Order, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` first rows under ``order``, with a 1-based rank column in front.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps only
    its own k best rows and the final merge sees at most k rows per task, so no
    full sort or single-partition shuffle of the input happens. The rank is
    numbered over those k rows only.
    """
    order = _cols(order)
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Order, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` first rows of every group under ``order``, ranked from 1.

    A ``row_number() <= k`` filter lets Spark insert a WindowGroupLimit before the
    shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    ranked = ranked.where(F.col(rank_col) <= k)
    rest = [c for c in df.columns if c not in group]
    return ranked.select(*group, rank_col, *rest)
