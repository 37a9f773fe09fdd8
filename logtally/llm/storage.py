"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    The plan restarts at the written files: a lost executor repeats no earlier
    work, and the planner knows the real size when it picks a join.
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
