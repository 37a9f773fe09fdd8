"""The search-log reports kept up to date while log files arrive.

The counts of every refresh are stored, and the reports are added up from all stored counts,
so a log file is read once, however long the log gets. One pass over the new files counts their
terms, (user, term) pairs, minutes and rejected lines, and notes which files they were. Only keys
that can reach the reports are added up; nearly all (user, term) pairs are too rare for that.

Each refresh writes new folders for its counts and its reports, and counts once both are complete.
One that stopped halfway is never read, and its files are taken again by the next refresh.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import segment as seg
from logtally.functions import text as tx
from logtally.operators import layout
from logtally.operators.ranking import top_k_per_group
from logtally.plans import search_log as sl
from logtally.session import child_folders

REPORTS = ["terms", "user_terms", "minutes"]
KEY = ["report", "user_id", "term", "minute"]
COUNTS_SCHEMA = "report string, user_id string, term string, minute string, n bigint"
REPORTS_SCHEMA = "run_date date, report string, rank int, user_id string, term string, minute string, n bigint"


def _entry(report: str, **values: Column) -> Column:
    """One thing to count; ``values`` are the key columns that the report uses."""
    unused = F.lit(None).cast("string")
    return F.struct(F.lit(report).alias("report"), *[values.get(c, unused).alias(c) for c in KEY[1:]])


def report_counts(raw: DataFrame, pattern: str) -> DataFrame:
    """Everything that the reports need from raw log lines, counted in one pass.

    Next to the three reports there are counts of rejected lines (report ``rejected``, with the
    reason as term) and of the lines of each file (report ``files``, with its name as term).
    """
    terms = F.filter(seg.segment(sl.query_text("query"), pattern), lambda t: ~t.isin(sl.EXCLUDED_TERMS))
    counted = F.flatten(F.transform(terms, lambda t: F.array(_entry("terms", term=t), _entry("user_terms", user_id=F.col("user_id"), term=t))))
    click = F.concat(counted, F.array(_entry("minutes", minute=tx.minute_of_day("query_time"))))
    fault = F.array(_entry("rejected", term=F.col("reason")))
    entries = F.concat(F.when(F.col("reason").isNull(), click).otherwise(fault), F.array(_entry("files", term=F.col("log_file"))))
    return sl.parse_lines(raw).select(F.inline(entries)).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))


@dataclass
class ReportStore:
    """The counts and reports of all refreshes below one folder. One refresh runs at a time."""

    spark: SparkSession
    folder: str

    def runs(self) -> list[str]:
        """Folder names of the complete refreshes in their order, each a number and a date."""
        counts, reports = ({name for name, complete in child_folders(self.spark, f"{self.folder}/{part}") if complete} for part in ("counts", "reports"))
        return sorted(counts & reports)

    def counts(self, runs: list[str] | None = None) -> DataFrame:
        """Stored counts, to be added up per key."""
        runs = self.runs() if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(*[f"{self.folder}/counts/{run}" for run in runs])

    def contenders(self, runs: list[str], k: int) -> DataFrame:
        """Keys that can rank among the first ``k`` after the last of ``runs``, some of them repeatedly.

        Totals only grow. So a key needs at least the total that had rank ``k`` one refresh before,
        and in one of the runs at least that total divided by their number.
        """
        before = self.spark.read.schema(REPORTS_SCHEMA).parquet(f"{self.folder}/reports/{runs[-2]}")
        least = {r.report: r.n for r in before.where(F.col("rank") == k).collect()}
        enough = [(F.col("report") == report) & (F.col("n") >= -(-least.get(report, 0) // len(runs))) for report in REPORTS]
        return self.counts(runs).where(functools.reduce(operator.or_, enough)).select(*KEY)

    def _write_reports(self, counts: DataFrame, run: str, run_date: dt.date, k: int) -> None:
        totals = counts.groupBy(*KEY).agg(F.sum("n").alias("n"))
        ranked = top_k_per_group(totals, k, ["report"], [F.col("n").desc(), *KEY[1:]])
        ranked.withColumn("run_date", F.lit(run_date)).coalesce(1).write.mode("error").parquet(f"{self.folder}/reports/{run}")

    def refresh(self, raw: DataFrame, pattern: str, run_date: dt.date, k: int = 10) -> None:
        """Take in the log files of ``raw`` that no earlier refresh has seen, and write the reports.

        Files are taken whole: lines added later to a known file are not read. Without a new
        file nothing changes. ``pattern`` comes from ``segment.segmenter``.
        """
        runs = self.runs()
        if runs:
            known = self.counts(runs).where(F.col("report") == "files").select(F.col("term").alias("log_file"))
            raw = raw.join(known, "log_file", "left_anti")
        if raw.isEmpty():
            return
        # Refreshes that stopped halfway keep their numbers.
        number = len(child_folders(self.spark, f"{self.folder}/counts")) + 1
        run = f"{number:06d}_{run_date}"
        # In this order readers skip the pages of other reports and of small counts.
        new = report_counts(layout.spread(raw), pattern).sortWithinPartitions("report", F.col("n").desc())
        new.write.mode("error").parquet(f"{self.folder}/counts/{run}")
        counts = self.counts([*runs, run]).where(F.col("report").isin(REPORTS))
        if not runs:
            self._write_reports(counts, run, run_date, k)
            return
        with layout.cached(self.contenders([*runs, run], k).toDF(*[f"_{c}" for c in KEY])) as keys:
            # Once they are counted, Spark knows their size, and the other counts need no shuffle to meet a few keys.
            keys.count()
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
            self._write_reports(counts.join(keys, same, "left_semi"), run, run_date, k)

    def history(self) -> DataFrame:
        """The reports as they stood at the end of each date with a refresh.

        run_date, report, rank, user_id, term, minute and n.
        """
        last = {run.split("_")[1]: run for run in self.runs()}
        if not last:
            return self.spark.createDataFrame([], REPORTS_SCHEMA)
        return self.spark.read.schema(REPORTS_SCHEMA).parquet(*[f"{self.folder}/reports/{run}" for run in last.values()])
