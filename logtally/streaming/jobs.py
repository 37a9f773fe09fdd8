"""Incremental versions of the jobs, on Structured Streaming.

Input arrives as files in a landing folder; the file source reads them oldest
first and records which files each micro-batch took in its checkpoint, so a
restarted query resumes after the last committed batch.

Outputs are written so that replaying a batch changes nothing:

* appended rows (the click table) use Spark's file sink, whose commit log makes
  every batch visible exactly once;
* running aggregates are kept as state in the checkpoint and each batch's
  updated rows are written to a new folder per batch attempt. Running counts
  only grow, so a reader takes the largest value of every key over all
  folders, and a replayed batch's second copy changes nothing;
* the current-rating table stores each batch's current rows the same way and a
  reader merges them with the same associative "latest rating wins" rule.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtally import schemas
from logtally.functions import text as tx
from logtally.operators.ranking import top_k
from logtally.operators.transforms import keep_rows
from logtally.plans import ratings as rt
from logtally.plans import search_log as sl
from logtally.plans import words as wd
from logtally.session import child_folders

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_landing(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (subfolders included).

    ``bytes_per_batch`` takes the place of ``files_per_batch``: a micro-batch then holds as many
    files as fit, at least one. Every batch has a fixed cost, so where many small files land,
    a number of files would make the stream slow.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        # Late files may keep old timestamps; without this they would be skipped.
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


@dataclass
class BatchFolders:
    """Per-batch outputs below ``folder``: ``batch=<id>`` holds one batch's rows."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Every attempt writes a new folder; a replayed batch adds a copy of the
        # same rows, which the readers' merges (largest count, latest rating)
        # absorb, so nothing written earlier is ever removed.
        attempt = uuid.uuid4().hex
        batch.write.mode("error").parquet(f"{self.folder}/batch={batch_id:09d}/attempt={attempt}")

    def _batch_ids(self) -> list[int]:
        names = [name for name, _ in child_folders(self.spark, self.folder)]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch="))

    def _compactions(self) -> list[int]:
        entries = child_folders(self.spark, self.folder)
        return sorted(int(n.split("=")[1]) for n, complete in entries if n.startswith("compacted=") and complete)

    def read(self) -> DataFrame:
        """All rows written: the newest compaction plus the batches after it."""
        compacted = self._compactions()
        upto = compacted[-1] if compacted else -1
        paths = [f"{self.folder}/batch={b:09d}/attempt=*" for b in self._batch_ids() if b > upto]
        if compacted:
            paths.append(f"{self.folder}/compacted={upto:09d}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def compact(self, merge) -> None:
        """Write ``merge`` of everything read so far as one new folder.

        ``merge`` must be the readers' own merge (largest count, latest rating),
        so reading the compaction plus later batches gives the same result.
        Earlier folders are left in place and simply no longer read.
        """
        batches = self._batch_ids()
        if batches and batches[-1] not in self._compactions():
            merge(self.read()).write.mode("error").parquet(f"{self.folder}/compacted={batches[-1]:09d}")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(stream: DataFrame, checkpoint: str, mode: str, sink) -> StreamingQuery:
    """Start a stream that shuffles into at most one partition per core.

    Every micro-batch writes a state file and an output file per partition, however few rows it
    holds, so more partitions than cores only add files. A stream takes the setting when it
    starts; one that resumes keeps the number of its checkpoint.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return writer.foreachBatch(sink).trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


# --- Click-log ingestion ------------------------------------------------------------


def log_ingest(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving raw log rows into one table of clicks and rejected lines.

    The file sink partitions by ``status`` (clicks or rejected); its commit log
    makes each batch's files visible once, also after a restart.
    """
    rows = sl.stored_rows(sl.parse_lines(stream))
    query = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


INGESTED_SCHEMA = T.StructType(
    schemas.CLICKS.fields
    + [
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def ingested_clicks(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(table)
    return rows.where(F.col("status") == "clicks").select(*sl.CLICK_COLUMNS)


def ingested_rejected(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(table)
    return rows.where(F.col("status") == "rejected").select("log_file", "line_no", "log_day", "line", "reason")


# --- Running counts ------------------------------------------------------------------


def running_counts(
    stream: DataFrame, keys: list[Column], folder: str, checkpoint: str, schema: str
) -> BatchFolders:
    """Keep a running count per key; each batch writes the keys it changed."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = BatchFolders(stream.sparkSession, folder, schema)
    _run(_start(counts, checkpoint, "update", out.write))
    return out


def latest_counts(out: BatchFolders, keys: list[str]) -> DataFrame:
    """The current count of every key: the largest running count written for it."""
    return out.read().groupBy(*keys).agg(F.max("n").alias("n"))


def hot_terms(
    stream: DataFrame, pattern: str, folder: str, checkpoint: str, k: int = 10
) -> DataFrame:
    """Running term counts over arriving raw log rows; returns the current top k."""
    terms = sl.counted_terms(sl.valid_clicks(stream), pattern, [])
    out = running_counts(terms, [F.col("term")], folder, checkpoint, "term string, n bigint")
    return top_k(latest_counts(out, ["term"]), k, [F.col("n").desc(), F.col("term")])


def word_count(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Running word counts over arriving text lines."""
    words = wd.non_blank_lines(stream).select(F.explode(tx.split_on_space("line")).alias("word"))
    out = running_counts(words, [F.col("word")], folder, checkpoint, "word string, n bigint")
    return latest_counts(out, ["word"])


def minutes_of_lines(raw: DataFrame) -> DataFrame:
    """The log day and HH:MM of every valid line that has a log day."""
    # A filter or a time window here would split every line again inside the scan.
    dated = keep_rows(sl.valid_clicks(raw), F.col("log_day").isNotNull())
    return dated.select("log_day", tx.minute_of_day("query_time").alias("minute"))


def minute_counts(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Valid lines per calendar minute (log day plus HH:MM), late files included.

    Every minute stays open, however late a file lands: a log day is 1,440 small counts.
    Lines of files without a day in their path belong to no minute.
    """
    counts = minutes_of_lines(stream).groupBy("log_day", "minute").agg(F.count(F.lit(1)).alias("n"))
    out = BatchFolders(stream.sparkSession, folder, "log_day date, minute string, n bigint")
    _run(_start(counts, checkpoint, "update", out.write))
    return latest_counts(out, ["log_day", "minute"]).withColumnRenamed("n", "lines")


# --- Current ratings -----------------------------------------------------------------


def current_ratings(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Upsert arriving ratings; returns the current-rating table.

    Each batch stores its own current rows; the table is their merge under the
    latest-rating rule, which gives the same result for any batch split or replay.
    """
    out = BatchFolders(stream.sparkSession, folder, rt.CurrentRatingStore.SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out.write(rt.current_ratings(batch), batch_id)

    _run(_start(stream, checkpoint, "append", upsert))
    return rt.current_ratings(out.read())
