"""Global and keyed aggregation.

Every operator has a native path: a Catalyst aggregate, planned as a partial
aggregate in each task, a shuffle of the partial states only, and a final merge.
A hot key therefore never sends its raw rows through one task.

For combiners Catalyst has no expression for, ``aggregate_by_key_custom`` keeps
the same shape in Python: each task folds its rows into one state per key with
``seq_op``; only those states are shuffled and merged with ``comb_op``. The zero
must be neutral and ``comb_op`` associative and commutative, so the answer does
not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.deploy import ship_package

# A task flushes its partial states after this many distinct keys.
MAX_PARTIAL_KEYS = 100_000


def sum_all(df: DataFrame, c: str) -> DataFrame:
    """Global sum as a double; 0.0 on an empty table. Column ``total``."""
    return df.agg(F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias("total"))


def reduce_all(df: DataFrame, agg_expr: Column, name: str) -> DataFrame:
    """Global reduction without a zero; NULL on an empty table."""
    return df.agg(agg_expr.alias(name))


def fold_all(df: DataFrame, agg_expr: Column, zero: Any, name: str) -> DataFrame:
    """Global reduction with a zero, returned on an empty table."""
    return df.agg(F.coalesce(agg_expr, F.lit(zero)).alias(name))


def aggregate_all(df: DataFrame, *exprs: Column) -> DataFrame:
    """Global aggregation of several partial results merged at the end."""
    return df.agg(*exprs)


def group_values(
    df: DataFrame, keys: Sequence[str], value: str, name: str, sort: bool = True
) -> DataFrame:
    """All values of each key gathered into an array (ascending when ``sort``).

    Values are first counted per (key, value), which map-side combines repeated
    values, so a hot key ships one row per distinct value instead of one row per
    input row. The array is then rebuilt with each value repeated by its count.
    NULL values are left out, as collect_list does.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    pairs = F.collect_list(F.struct(F.col(value).alias("v"), F.col("_copies").alias("c")))
    grouped = counted.groupBy(*keys).agg(pairs.alias("_pairs"))
    ordered = F.array_sort("_pairs") if sort else F.col("_pairs")
    expanded = F.flatten(F.transform(ordered, lambda p: F.array_repeat(p["v"], p["c"].cast("int"))))
    return grouped.select(*keys, expanded.alias(name))


def reduce_by_key(df: DataFrame, keys: Sequence[str], agg_expr: Column, name: str) -> DataFrame:
    """Per-key reduction on simple or composite keys."""
    return df.groupBy(*keys).agg(agg_expr.alias(name))


def fold_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column, zero: Any, name: str
) -> DataFrame:
    """Per-key reduction with a zero for keys whose values are all NULL."""
    return df.groupBy(*keys).agg(F.coalesce(agg_expr, F.lit(zero)).alias(name))


def aggregate_by_key(df: DataFrame, keys: Sequence[str], *exprs: Column) -> DataFrame:
    """Per-key aggregation of several partial results."""
    return df.groupBy(*keys).agg(*exprs)


def count_matching(df: DataFrame, name: str, cond: Column) -> tuple[DataFrame, Observation]:
    """Count rows meeting ``cond`` in the same pass as the query over ``df``.

    The count is read from the returned Observation after an action on the
    returned DataFrame. Place it below an aggregate: a limit or a global sort
    above it can stop or repeat the pass and distort the count.
    """
    obs = Observation(name)
    return df.observe(obs, F.count_if(cond).alias(name)), obs


def aggregate_by_key_custom(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    zero: Any,
    seq_op: Callable[[Any, Any], Any],
    comb_op: Callable[[Any, Any], Any],
    state_type: T.DataType,
    name: str = "state",
) -> DataFrame:
    """Per-key aggregation with Python combiners, shuffling partial states only.

    With no ``keys`` the result is one global row, the zero on an empty table.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    state_schema = T.StructType(key_fields + [T.StructField(name, state_type)])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}

        def flush():
            rows = [(*k, s) for k, s in states.items()]
            states.clear()
            return pd.DataFrame(rows, columns=keys + [name])

        for pdf in batches:
            key_rows = zip(*(pdf[k] for k in keys)) if keys else ((),) * len(pdf)
            for k, v in zip(key_rows, pdf[value]):
                if v is None or (isinstance(v, float) and pd.isna(v)):
                    continue
                k = tuple(k)
                states[k] = seq_op(states.get(k, zero), v)
            if len(states) >= MAX_PARTIAL_KEYS:
                yield flush()
        if states:
            yield flush()

    partial = df.select(*keys, value).mapInPandas(partials, state_schema)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        state = zero
        for s in pdf[name]:
            state = comb_op(state, s)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row[name] = [state]
        return pd.DataFrame(row, columns=keys + [name])

    if keys:
        return partial.groupBy(*keys).applyInPandas(merge, state_schema)
    # A global fold: one partial per task, merged in one small group. Adding a
    # zero row keeps the answer defined for an empty table.
    zero_row = df.sparkSession.createDataFrame([(zero,)], state_schema)
    merged = partial.unionByName(zero_row).groupBy().applyInPandas(merge, state_schema)
    return merged
