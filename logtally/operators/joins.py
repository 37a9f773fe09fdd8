"""Equi-joins on one key, and finding ids that one table lacks.

Rows are bags: a key repeated on both sides yields every matching combination,
and a NULL key matches nothing. The physical join (broadcast hash, shuffled hash
or sort-merge) is left to Catalyst and adaptive execution, which broadcast a side
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Rows whose key is present on both sides."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Every left row; right columns are NULL where the key has no match."""
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Every right row with its key; left columns are NULL where unmatched."""
    return left.join(right, on, "right")


def find_missing_ids(expected: DataFrame, observed: DataFrame, col: str = "id") -> DataFrame:
    """Ids in ``expected`` that ``observed`` lacks, by an anti join."""
    return expected.select(col).join(observed.select(col), col, "left_anti")


def find_missing_id_xor(expected: DataFrame, observed: DataFrame, col: str = "id") -> DataFrame:
    """The single id missing from ``observed``, as the XOR of both id lists.

    Valid only when exactly one id is missing and none is extra or repeated;
    otherwise use ``find_missing_ids``. Runs as one partial aggregate with no
    join, so it needs a single pass over each table.
    """
    both = expected.select(col).unionByName(observed.select(col))
    return both.agg(F.bit_xor(col).alias(col))
