"""Partition control and reuse of tables.

These operators leave the rows unchanged; they change how the rows are spread
over partitions or how often they are computed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import ensure_checkpoint_dir


def num_partitions(df: DataFrame) -> int:
    """Partition count of the planned table (planning only, no job runs)."""
    return df.rdd.getNumPartitions()


def repartition_table(df: DataFrame, n: int) -> DataFrame:
    """Shuffle rows round-robin into exactly ``n`` partitions."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.repartition(n)


def coalesce_table(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle.

    Asking for more partitions than exist changes nothing.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.coalesce(n)


def with_min_partitions(df: DataFrame, m: int) -> DataFrame:
    """Guarantee at least ``m`` partitions, shuffling only when the scan has fewer."""
    if m < 1:
        raise ValueError("m must be at least 1")
    return df if num_partitions(df) >= m else df.repartition(m)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer tasks than the cluster has cores.

    A small Parquet file with a single row group is read by one task; CPU-heavy
    steps after it (parsing, segmentation) would then run on one core. Large
    inputs already have many partitions and are returned untouched, so this
    costs a shuffle only when the input is small.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return with_min_partitions(df, parallelism)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition, one row per partition index, empty partitions included.

    Columns: partition (int), rows (bigint).
    """
    spark = df.sparkSession
    total = num_partitions(df)
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    indexes = spark.range(total).select(F.col("id").cast("int").alias("partition"))
    return indexes.join(counts, "partition", "left").select(
        "partition", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep a table computed for the queries run inside the block, then release it."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save a table to the shared checkpoint folder and cut its lineage.

    Later work reads the saved files, so the loss of an executor does not force
    recomputation of everything before the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
