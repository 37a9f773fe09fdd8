"""Side effects run on the executors, per row or per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Row


def for_each_row(df: DataFrame, fn: Callable[[Row], None]) -> None:
    """Call ``fn`` once per row on the executors.

    A retried task calls ``fn`` again for its rows, so ``fn`` should be
    idempotent (for example keyed on the row's identity).
    """
    df.foreach(fn)


def for_each_partition(
    df: DataFrame,
    open_resource: Callable[[], AbstractContextManager],
    write_batch: Callable[[object, list[Row]], None],
    batch_size: int = 1000,
) -> None:
    """Open one resource per non-empty partition and write its rows in batches.

    ``open_resource()`` returns a context manager; it is entered before the first
    row of a partition and exited after the last, also on failure.
    """

    def run(rows: Iterator[Row]) -> None:
        first = next(rows, None)
        if first is None:
            return
        with open_resource() as resource:
            batch = [first]
            for row in rows:
                batch.append(row)
                if len(batch) >= batch_size:
                    write_batch(resource, batch)
                    batch = []
            if batch:
                write_batch(resource, batch)

    df.foreachPartition(run)
