"""Reports kept up to date equal reports over the whole log."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import normalized
from pyspark.sql import functions as F

from logtally.functions import segment as seg
from logtally.plans import daily_reports
from logtally.sources.tables import read_table

COLUMNS = ["report", "rank", "user_id", "term", "minute", "n"]


def state(store):
    return normalized(store.history().collect())


def test_a_refresh_that_stopped_halfway_is_taken_again(spark, tiny_tables):
    folder = tempfile.mkdtemp(prefix="run-")
    raw = read_table(spark, tiny_tables, "query_log")
    pattern = seg.segmenter(read_table(spark, tiny_tables, "term_dictionary"))
    whole, store = (daily_reports.ReportStore(spark, f"{folder}/{name}") for name in ("whole", "stopped"))
    day = dt.date(2026, 12, 1)
    whole.refresh(raw, pattern, day)
    # Its counts were written, its reports were not.
    daily_reports.report_counts(raw, pattern).write.parquet(f"{store.folder}/counts/000001_{day}")
    assert store.runs() == []
    store.refresh(raw, pattern, day)
    assert state(store) == state(whole) and store.runs() == [f"000002_{day}"]


def test_files_without_valid_lines_repeat_the_reports(spark, tiny_tables):
    raw = read_table(spark, tiny_tables, "query_log")
    store = daily_reports.ReportStore(spark, tempfile.mkdtemp(prefix="run-") + "/store")
    store.refresh(raw, seg.segment_pattern([]), dt.date(2026, 12, 1))
    # A made-up file of broken lines.
    broken = raw.limit(3).withColumn("log_file", F.lit("querylog/2026-12-02/x.log")).withColumn("line", F.lit("broken"))
    store.refresh(broken, seg.segment_pattern([]), dt.date(2026, 12, 2))
    first, second = (normalized(store.history().where(F.col("run_date") == f"2026-12-0{d}").select(*COLUMNS).collect()) for d in (1, 2))
    assert first == second and first


def test_only_keys_that_can_rank_are_added_up(spark):
    store = daily_reports.ReportStore(spark, tempfile.mkdtemp(prefix="run-") + "/store")
    pattern = seg.segment_pattern([])
    # Made-up searches: "slow" never leads on a day and wins in the end.
    for day, terms in enumerate([{"fast": 9, "slow": 5, "rare": 1}, {"slow": 5, "other": 6, "rare": 1}, {"slow": 5, "rare": 1}], 1):
        lines = [f"10:00:00\tu{i}\t[{t}]\t1 1\texample.com" for t, n in terms.items() for i in range(n)]
        raw = spark.createDataFrame([(f"querylog/2026-12-0{day}/a.log", i, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")
        store.refresh(raw, pattern, dt.date(2026, 12, day), k=1)
    won = store.history().where("report = 'terms'").orderBy("run_date").select("term", "n").collect()
    assert [tuple(r) for r in won] == [("fast", 9), ("slow", 10), ("slow", 15)]
    keys = {r.term for r in store.contenders(store.runs(), 1).where("report = 'terms'").collect()}
    assert keys == {"fast", "slow", "other"}
