"""Partition control, reuse, and the file outputs."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from logtally.operators import layout
from logtally.plans import exports, words
from logtally.sinks import files as sinks
from logtally.sources.tables import read_table


def test_repartition_gives_exactly_n(spark, small_tables):
    raw = read_table(spark, small_tables, "query_log")
    for n in (1, 7, 9):
        out = layout.repartition_table(raw, n)
        assert out.rdd.getNumPartitions() == n
        assert out.count() == raw.count()


def test_partition_profile_lists_empty_partitions(spark):
    df = spark.range(3).repartition(9)
    profile = {r.partition: r.rows for r in layout.partition_profile(df).collect()}
    assert sorted(profile) == list(range(9))
    assert sum(profile.values()) == 3


def test_partition_profile_of_text_lines(spark, small_tables):
    prof = exports.run_partition_profile(spark, small_tables, 5).collect()
    assert len(prof) >= 5
    assert sum(r.rows for r in prof) == read_table(spark, small_tables, "text_lines").count()


def test_cached_releases_and_checkpoint_keeps_rows(spark):
    df = spark.range(100)
    with layout.cached(df) as kept:
        assert kept.storageLevel == StorageLevel.MEMORY_AND_DISK
        assert kept.count() == 100
    assert not df.storageLevel.useMemory
    saved = layout.checkpointed(df.where(F.col("id") % 2 == 0))
    assert saved.count() == 50


def test_count_sinks_write_one_file_each(spark, small_tables):
    out = tempfile.mkdtemp(prefix="run-") + "/sinks"
    counts = words.run_count_sinks_job(spark, small_tables, out)
    expected = {(r.word, r.n) for r in words.word_count(read_table(spark, small_tables, "text_lines")).collect()}
    assert {(r.word, r.n) for r in counts.collect()} == expected
    for sub in ("text", "records", "sequence"):
        parts = [p for p in glob.glob(f"{out}/{sub}/part-*") if not p.endswith(".crc")]
        assert len(parts) == 1, sub
    text = spark.read.text(f"{out}/text").collect()
    assert len(text) == len(expected)
    assert all(r.value.startswith("(") and r.value.endswith(")") for r in text)
    seq = spark.sparkContext.sequenceFile(f"{out}/sequence").collect()
    assert set(seq) == expected
    with pytest.raises(Exception):
        words.run_count_sinks_job(spark, small_tables, out)


def test_sinks_write_valid_empty_outputs(spark):
    out = tempfile.mkdtemp(prefix="run-")
    empty = spark.createDataFrame([], "word string, n bigint")
    sinks.write_pairs_text(empty, f"{out}/text", "word", "n", single_file=True)
    sinks.write_records(empty, f"{out}/records", single_file=True)
    sinks.write_sequence_file(empty, f"{out}/sequence", "word", "n", single_file=True)
    assert spark.read.schema("word string, n bigint").parquet(f"{out}/records").count() == 0
    assert spark.read.text(f"{out}/text").count() == 0
    assert spark.sparkContext.sequenceFile(f"{out}/sequence").count() == 0


def test_exports_return_each_row_once(spark, small_tables):
    back = exports.run_export_per_partition(spark, small_tables)
    lines = read_table(spark, small_tables, "text_lines")
    assert back.count() == lines.count()
    assert back.select("path", "line_no").distinct().count() == lines.count()


def test_exports_of_empty_tables(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("text_lines", "query_log"):
        read_table(spark, small_tables, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert exports.run_export_per_partition(spark, folder).count() == 0
    assert exports.run_export_rows_each(spark, folder).count() == 0


def test_exports_ignore_files_of_unfinished_tasks(spark, tiny_tables):
    # Truncated files made up for the test, as a task leaves them when it dies while writing.
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/part-00000-dead.parquet", "w") as out:
        out.write("PAR1")
    lines = read_table(spark, tiny_tables, "text_lines").count()
    assert exports.run_export_per_partition(spark, tiny_tables, folder).count() == lines
    folder_of_rows = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder_of_rows}/_dead-rows-00000.jsonl", "w") as out:
        out.write('{"log_file": "quer')
    sent = exports.run_export_rows_each(spark, tiny_tables, folder_of_rows)
    assert sent.count() > 0 and sent.where("log_file is null").count() == 0
