"""Column helpers shared by the operators that work inside one text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pieces_of(text: Column, separator: str) -> Column:
    """The non-empty strings between matches of ``separator``; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def total(values: Column, kind: str = "double") -> Column:
    """Sum of an array of numbers, 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)


def running(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str, block: int = 256) -> Column:
    """One value for each item, made by ``step(state, item)`` -> (next state, value).

    Adding to an array copies it, so values are gathered in blocks and the blocks are
    put together at the end. That keeps very long arrays affordable. ``kind`` is the type of a value.
    """

    def own(k: Column, before: Column, all_: Column) -> Column:
        def add(acc: Column, item: Column) -> Column:
            after, value = step(acc["state"], item)
            return F.struct(after.alias("state"), F.array_append(acc["out"], value).alias("out"))

        start = F.struct(before.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(F.slice(all_, k * block + 1, F.lit(block)), start, add)

    def whole(all_: Column) -> Column:
        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        blocks = F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / block).cast("int"))
        add = lambda acc, k: once(
            own(k, acc["state"], all_), lambda part: F.struct(part["state"].alias("state"), F.array_append(acc["out"], part["out"]).alias("out"))
        )
        return F.when(F.size(all_) == 0, F.array().cast(f"array<{kind}>")).otherwise(F.flatten(F.aggregate(blocks, start, add)["out"]))

    return once(items, whole)


#: Characters of a chunk.
CHUNK = 1024


def chunks_of(text: Column) -> Column:
    """``text`` in chunks of equal length, so that ``part`` need not count from its beginning."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def part(chunks: Column, start: Column, n: Column) -> Column:
    """The ``n`` characters of a text from ``start``, counted from 0."""
    first, within = F.floor(start / CHUNK).cast("int"), start % CHUNK
    own = F.slice(chunks, first + 1, F.floor((within + n) / CHUNK).cast("int") + 1)
    return F.substring(F.array_join(own, ""), within.cast("int") + 1, n.cast("int"))
