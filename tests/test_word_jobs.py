"""Word jobs on small inline texts and on the text_lines table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logtally.plans import words
from logtally.sources.tables import read_table

FOUR_LINES = ["fig plum fig", "", "plum fig kiwi", "fig plum"]
SYMBOL_LINES = ["oak # elm oak", " ", "oak ! ash! $", "elm"]


def lines_df(spark, texts):
    return spark.createDataFrame(
        [("f.txt", i + 1, t) for i, t in enumerate(texts)], "path string, line_no long, line string"
    )


def test_word_count_and_top_three(spark):
    counts = dict((r.word, r.n) for r in words.word_count(lines_df(spark, FOUR_LINES)).collect())
    assert counts == {"fig": 4, "plum": 3, "kiwi": 1}


def test_symbol_tally(spark):
    got = {(r.kind, r.word): r.n for r in words.symbol_tally_word_count(lines_df(spark, SYMBOL_LINES)).collect()}
    assert got == {("word", "oak"): 3, ("word", "elm"): 2, ("word", "ash!"): 1, ("symbols", None): 3}
    none = {(r.kind, r.word): r.n for r in words.symbol_tally_word_count(lines_df(spark, ["a b"])).collect()}
    assert none[("symbols", None)] == 0


def test_tally_plus_words_equal_all_tokens(spark, small_tables):
    lines = read_table(spark, small_tables, "text_lines")
    tally = words.symbol_tally_word_count(lines)
    total = tally.agg(F.sum("n")).first()[0]
    kept = lines.where(words.tx.is_non_blank("line"))
    tokens = kept.select(F.size(words.tx.split_on_whitespace("line")).alias("s")).agg(F.sum("s")).first()[0]
    assert total == tokens


def test_line_tokens_law(spark, small_tables):
    lines = read_table(spark, small_tables, "text_lines")
    toks = words.line_tokens(lines)
    rebuilt = toks.groupBy("path", "line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda s: s["token"]), " ").alias("r")
    )
    joined = rebuilt.join(lines, ["path", "line_no"])
    assert joined.where(F.col("r") != F.regexp_replace("line", " +$", "")).count() == 0


def test_top_words_per_file_with_the_empty_word(spark):
    df = lines_df(spark, ["a  a", " b"])
    got = sorted(tuple(r) for r in words.top_words_per_file(df).collect())
    assert got == [("f.txt", 1, "", 2), ("f.txt", 2, "a", 2), ("f.txt", 3, "b", 1)]


def test_word_counts_are_independent_of_partitioning(spark, small_tables):
    lines = read_table(spark, small_tables, "text_lines")
    one = Counter({r.word: r.n for r in words.word_count(lines.coalesce(1)).collect()})
    many = Counter({r.word: r.n for r in words.word_count(lines.repartition(13)).collect()})
    assert one == many


def test_word_count_job_writes_text_lines_once(spark, small_tables):
    import tempfile

    import pytest

    out = tempfile.mkdtemp(prefix="run-") + "/wc"
    counts = {r.word: r.n for r in words.run_word_count_job(spark, small_tables, out).collect()}
    text = [r.value for r in spark.read.text(f"{out}/text").collect()]
    assert len(text) == len(counts)
    assert all(line.startswith("(") and line.endswith(")") for line in text)
    assert sorted(text) == sorted(f"({w},{n})" for w, n in counts.items())
    with pytest.raises(Exception):
        words.run_word_count_job(spark, small_tables, out)
