"""Reading a database table by an inclusive key range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lo: int,
    hi: int,
    partitions: int,
    columns: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows with ``lo <= key <= hi``, read over ``partitions`` parallel queries.

    The reader's bounds only set the stride of the partition queries, so the
    range itself is applied as a filter, which Spark pushes into each query's
    WHERE clause.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=partitions,
        properties=properties or {},
    )
    df = df.where(F.col(key).between(lo, hi))
    return df.select(*columns) if columns else df
