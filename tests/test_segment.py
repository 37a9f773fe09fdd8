"""Dictionary segmentation: known cuts, the Python twin, and the text law."""

from __future__ import annotations

import random

import pytest
from conftest import python_cutter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions import segment as seg

# A small dictionary chosen so that longest match and the fallbacks all show.
SMALL_DICTIONARY = ["安全卫士", "安全", "入门", "案例"]


def cut_with_spark(spark, texts, words):
    pattern = seg.segment_pattern(words)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, q string")
    rows = df.select("i", seg.segment(F.col("q"), pattern).alias("t")).collect()
    return [list(r.t) if r.t is not None else None for r in sorted(rows, key=lambda r: r.i)]


@pytest.mark.parametrize(
    "text,terms",
    [
        ("[HanLP入门案例]", ["[", "HanLP", "入门", "案例", "]"]),
        ("HanLP入门案例", ["HanLP", "入门", "案例"]),
        ("360安全卫士", ["360", "安全卫士"]),
        ("安全网", ["安全", "网"]),
        ("安全卫", ["安全", "卫"]),
        ("a b　c", ["a", "b", "c"]),
        ("", []),
        ("+.", ["+", "."]),
        ("Ünïcode123", ["Ünïcode", "123"]),
    ],
)
def test_known_cuts(spark, text, terms):
    assert cut_with_spark(spark, [text], SMALL_DICTIONARY) == [terms]


def test_dictionary_is_cleaned_before_use(spark):
    # Entries with blanks around them, repeats and Latin-only words.
    rows = [(" 安全 ", "n", 3), ("安全", "v", 5), ("　入门\t", None, 1), ("abc", "nx", 9)]
    dictionary = spark.createDataFrame(rows, "term string, nature string, freq bigint")
    words = sorted(r.term for r in seg.dictionary_words(dictionary).collect())
    assert words == ["入门", "安全"]
    norm = {r.term: (r.n_chars, r.entries, r.freq) for r in seg.normalize_dictionary(dictionary).collect()}
    assert norm == {"安全": (2, 2, 5), "入门": (2, 1, 1)}


def test_size_guard_refuses_oversized_dictionary(spark):
    dictionary = spark.createDataFrame([(f"词{i}",) for i in range(20)], "term string")
    with pytest.raises(ValueError):
        seg.segmenter(dictionary, limit=10)


ALPHABET = "安全卫士入门案例网abcXYZé0129 　.+[]"


@settings(max_examples=25, deadline=None)
@given(
    words=st.lists(st.text(alphabet="安全卫士入门案例网", min_size=1, max_size=4), max_size=8),
    texts=st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=10),
)
def test_regex_cutter_matches_python_cutter(spark, words, texts):
    cut = python_cutter(set(words))
    assert cut_with_spark(spark, texts, words) == [cut(t) for t in texts]


def test_terms_rebuild_the_query_without_white_space(spark, small_tables):
    from logtally.plans import search_log as sl
    from logtally.sources.tables import read_table

    raw, pattern = sl.load(spark, small_tables)
    clicks = sl.valid_clicks(raw)
    rebuilt = clicks.select(
        F.array_join(seg.segment(sl.query_text("query"), pattern), "").alias("joined"),
        F.regexp_replace(sl.query_text("query"), r"[\p{IsWhite_Space}\x{1C}-\x{1F}]", "").alias("plain"),
    )
    assert rebuilt.where(F.col("joined") != F.col("plain")).count() == 0
    assert read_table(spark, small_tables, "term_dictionary").count() > 0


def test_random_text_against_python_on_real_dictionary(spark, small_tables):
    from logtally.sources.tables import read_table

    words = [r.term for r in seg.dictionary_words(read_table(spark, small_tables, "term_dictionary")).collect()]
    rng = random.Random(7)
    chars = "".join(sorted(set("".join(words))))[:300] + "abcXY019 　"
    texts = ["".join(rng.choice(chars) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    cut = python_cutter(set(words))
    assert cut_with_spark(spark, texts, words) == [cut(t) for t in texts]


def test_many_words_are_cut_alike(spark):
    rng = random.Random(5)
    han = [chr(0x4E00 + i) for i in range(4000)]
    words = {"".join(rng.choices(han, k=rng.randint(1, 4))) for _ in range(30_000)}
    texts = ["".join(rng.choices(han, k=30)) for _ in range(200)]
    assert cut_with_spark(spark, texts, words) == [python_cutter(words)(t) for t in texts]
