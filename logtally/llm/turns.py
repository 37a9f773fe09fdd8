"""Turns of conversations in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers, or rows, of one conversation that a window handles in one task.
STRETCH = 4096


def with_earlier(
    rows: DataFrame, stretch: Column, order: list[Column], aggregate: Callable[[Column], Column],
    join: Callable[[Column, Column], Column], values: dict[str, Column],
) -> DataFrame:
    """``rows`` with each of ``values`` aggregated over all earlier rows of the conversation.

    A window runs over each stretch of a conversation, and another one over the totals of
    the stretches, so that a very long conversation is spread over many tasks. ``join``
    puts two aggregates together and ``stretch`` must rise with ``order``.
    """
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_stretch", stretch)
    totals = rows.groupBy("conv_id", "_stretch").agg(*[aggregate(v).alias(f"_all_{name}") for name, v in values.items()])
    before = totals.select(
        "conv_id", "_stretch",
        *[aggregate(F.col(f"_all_{name}")).over(earlier("conv_id").orderBy("_stretch")).alias(f"_before_{name}") for name in values],
    )
    near = earlier("conv_id", "_stretch").orderBy(*order)
    zero = F.lit(0).cast("long")
    return (
        rows.select("*", *[aggregate(v).over(near).alias(f"_near_{name}") for name, v in values.items()])
        .join(before, ["conv_id", "_stretch"])
        .select(
            *[c for c in rows.columns if c != "_stretch"],
            *[join(F.coalesce(f"_before_{name}", zero), F.coalesce(f"_near_{name}", zero)).alias(name) for name in values],
        )
    )


def placed_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, at (the place in its conversation, from 0), turn, role and text.

    Rows are ordered by turn, those without one first, and at ties by role and text. A
    missing role or text is empty. Rows without a conv_id belong to no conversation and
    are left out.
    """
    missing = F.lit("")
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", missing).alias("role"), F.coalesce("text", missing).alias("text")
    )
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62)))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    placed = with_earlier(rows, stretch, order, F.sum, lambda a, b: a + b, {"at": F.lit(1).cast("long")})
    return placed.select("conv_id", "at", "turn", "role", "text")
