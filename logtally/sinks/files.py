"""Text, typed-record and SequenceFile outputs.

Every writer fails when the output folder exists, so a rerun never mixes its
files with an earlier run's. ``single_file=True`` gathers all rows into one
writer task; it is meant for small results such as counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_file(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def pair_text(key: Column | str, value: Column | str) -> Column:
    """A pair rendered as ``(key,value)``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), k.cast("string"), F.lit(","), v.cast("string"), F.lit(")"))


def write_text(df: DataFrame, path: str, line: Column, single_file: bool = False) -> None:
    """One text line per row."""
    _one_file(df.select(line.alias("value")), single_file).write.mode("error").text(path)


def write_pairs_text(
    df: DataFrame, path: str, key: str, value: str, single_file: bool = False
) -> None:
    """One ``(key,value)`` line per row."""
    write_text(df, path, pair_text(key, value), single_file)


def write_records(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Typed records that reload with the same schema (Parquet)."""
    _one_file(df, single_file).write.mode("error").parquet(path)


TEXT_WRITABLE = "org.apache.hadoop.io.Text"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
SEQUENCE_FILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def write_sequence_file(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    value_class: str = INT_WRITABLE,
    single_file: bool = False,
) -> None:
    """Pairs as a Hadoop SequenceFile of Text keys and integer values.

    The Writable classes are named explicitly, so an empty table still writes a
    valid file. With IntWritable values are cast to int, which fails on overflow
    instead of wrapping.
    """
    cast = "int" if value_class == INT_WRITABLE else "long"
    pairs = _one_file(
        df.select(F.col(key).cast("string").alias("k"), F.col(value).cast(cast).alias("v")),
        single_file,
    )
    pairs.rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
        path, SEQUENCE_FILE_FORMAT, keyClass=TEXT_WRITABLE, valueClass=value_class
    )
