"""The command-line runner."""

from __future__ import annotations

import tempfile

from logtally import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("hot_terms", "word_count_job", "join_inner", "query_clusters", "rating_prediction"):
        assert name in out


def test_runs_a_job_into_a_new_folder(spark, small_tables):
    out = tempfile.mkdtemp(prefix="run-") + "/minutes"
    assert cli.main(["busiest_minutes", small_tables, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 10 and [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, 11))
