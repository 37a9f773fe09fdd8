"""Partition control and export jobs over the raw tables.

Exports write through ``pyarrow.fs``, so the same code reaches a local, HDFS or
object-store folder. Every task attempt writes files of its own, and only those of
finished attempts are read back: a retried task neither adds rows nor leaves half ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import batched, chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.operators import layout
from logtally.operators.transforms import map_partitions
from logtally.plans import search_log as sl
from logtally.session import new_run_dir
from logtally.sinks.side_effects import for_each_partition
from logtally.sources.tables import read_table

#: Arrow batches that share one Parquet row group.
ROW_GROUP_BATCHES = 20


def export_per_partition(df: DataFrame, folder: str) -> list[str]:
    """Write each non-empty partition to one Parquet file; the names of the finished files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        first = next(filled, None)
        if first is None:
            return
        filesystem, root = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.parquet"
        with filesystem.open_output_stream(f"{root}/{name}") as out, pq.ParquetWriter(out, first.schema) as writer:
            for group in batched(chain([first], filled), ROW_GROUP_BATCHES):
                writer.write_table(pa.Table.from_batches(group))
        yield pa.RecordBatch.from_arrays([pa.array([name])], names=["file"])

    ship_package(df.sparkSession)
    return [r["file"] for r in map_partitions(df, write, "file string").collect()]


def run_export_per_partition(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Export text_lines partition by partition and return the rows read back."""
    folder = folder or new_run_dir(spark, "export_per_partition")
    lines = layout.spread(read_table(spark, tables, "text_lines").select("path", "line_no", "line"))
    files = export_per_partition(lines, folder)
    if not files:
        return spark.createDataFrame([], lines.schema)
    return spark.read.schema(lines.schema).parquet(*[f"{folder}/{name}" for name in files])


class JsonLineSender:
    """Sends rows as JSON lines to one file per task, named when the task has sent all.

    Spark ignores names that start with an underscore, so unfinished files are not read.
    """

    def __init__(self, folder: str):
        self.filesystem, self.root = pafs.FileSystem.from_uri(folder)
        self.name = f"rows-{TaskContext.get().partitionId():05d}.jsonl"
        self.unfinished = f"{self.root}/_{uuid.uuid4().hex}-{self.name}"

    def __enter__(self) -> JsonLineSender:
        self.out = self.filesystem.open_output_stream(self.unfinished)
        return self

    def send(self, row: Row) -> None:
        self.out.write((json.dumps(row.asDict(), default=str, ensure_ascii=False) + "\n").encode("utf-8"))

    def __exit__(self, kind, error, trace) -> None:
        self.out.close()
        if kind is None:
            self.filesystem.move(self.unfinished, f"{self.root}/{self.name}")


def export_rows_each(rows: DataFrame, open_sender: Callable[[], AbstractContextManager]) -> None:
    """Send every row on its own through ``send(row)`` of a sender opened once per task."""

    def send_all(sender: JsonLineSender, batch: list[Row]) -> None:
        for row in batch:
            sender.send(row)

    ship_package(rows.sparkSession)
    for_each_partition(rows, open_sender, send_all)


def run_export_rows_each(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Send every parsed click as a JSON line and return what arrived."""
    folder = folder or new_run_dir(spark, "export_rows_each")
    clicks = sl.valid_clicks(layout.spread(read_table(spark, tables, "query_log")))
    filesystem, root = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(root, recursive=True)
    export_rows_each(clicks.withColumn("log_day", F.col("log_day").cast("string")), lambda: JsonLineSender(folder))
    schema = (
        "log_file string, line_no bigint, log_day date, query_time string, user_id string, "
        "query string, result_rank int, click_rank int, click_url string"
    )
    return spark.read.schema(schema).json(folder)


def run_repartition_table(spark: SparkSession, tables: str, n: int = 9) -> DataFrame:
    """Shuffle rows round-robin into exactly ``n`` partitions."""
    return layout.repartition_table(read_table(spark, tables, "query_log"), n)


def run_coalesce_table(spark: SparkSession, tables: str, n: int = 7) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle."""
    return layout.coalesce_table(read_table(spark, tables, "query_log"), n)


def run_partition_profile(spark: SparkSession, tables: str, min_partitions: int = 3) -> DataFrame:
    """Rows per partition, one row per partition index, empty partitions included."""
    lines = layout.with_min_partitions(read_table(spark, tables, "text_lines"), min_partitions)
    return layout.partition_profile(lines)


# --- The same results stated in DuckDB SQL, for the tests ------------------------

RAW_LOG_ROWS_SQL = "SELECT log_file, line_no, line, landed_at FROM query_log"

TEXT_LINE_ROWS_SQL = "SELECT path, line_no, line FROM text_lines"
