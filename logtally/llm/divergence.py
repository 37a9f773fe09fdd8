"""Quality rules from distribution divergence.

Natural text of a language uses character classes and common words in stable
proportions. A reference per language holds both distributions, counted over all
its documents. A document is rejected when the Jensen-Shannon distance between its
own distribution and the reference of its language is too large. Short documents,
and languages with little text, give no reliable distribution and are not judged.

Simple counts that need no reference (symbols, repeated lines, repeated word
sequences) are returned next to the verdict and reject the plainest junk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.expressions import once, pieces_of, total
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Character classes besides "anything else", which is mostly small letters and blanks.
CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "sentence": r"[.,;:!?'()-]",
    "symbol": r"[\p{S}\p{P}&&[^.,;:!?'()-]]",
}
COMMON_WORDS = 20
#: Words a document must have, and words behind a reference, before either is used.
JUDGED_WORDS = 50
REFERENCE_WORDS = 2_000
#: Largest accepted distances, from 0 (the same distribution) to 1 (nothing shared).
MAX_CHARACTER_DISTANCE = 0.26
MAX_WORD_DISTANCE = 0.38


def class_counts(text: Column) -> Column:
    """Characters of each class in ``text``, the rest last."""
    counts = F.array(*[F.regexp_count(text, F.lit(p)).cast("double") for p in CHARACTER_CLASSES.values()])
    return once(counts, lambda c: F.array_append(c, F.char_length(text) - total(c)))


def shares(counts: Column) -> Column:
    return once(counts, lambda c: once(total(c), lambda n: F.transform(c, lambda x: x / F.greatest(n, F.lit(1.0)))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two distributions over the same bins."""

    def to_mean(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: to_mean(x, (x + y) / 2) + to_mean(y, (x + y) / 2))
    return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))


def language_of(lang: Column) -> Column:
    """The language code; anything that is not a code of two or three letters is ''."""
    return F.when(lang.rlike("^[a-z]{2,3}$"), lang).otherwise(F.lit(""))


def language_references(documents: DataFrame) -> DataFrame:
    """Per language: class_shares, and its most common words with word_shares.

    The last word share is that of all other words. There are at most 27**3 codes,
    so the table is small whatever the number of documents.
    """
    texts = documents.select(language_of(F.col("lang")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    n = len(CHARACTER_CLASSES) + 1
    classes = (
        texts.select("lang", class_counts(F.col("text")).alias("c"))
        .groupBy("lang")
        .agg(F.array(*[F.sum(F.get("c", F.lit(i))) for i in range(n)]).alias("c"))
        .select("lang", shares(F.col("c")).alias("class_shares"))
    )
    counts = (
        texts.select("lang", F.explode(pieces_of(F.lower("text"), BLANKS)).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (
        counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    )
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n_words"))
    known = F.transform("top", lambda t: t["n"] / F.col("n_words"))
    return (
        common.join(sizes, "lang").join(classes, "lang")
        .select("lang", "n_words", "class_shares", F.col("top.word").alias("words"),
                F.array_append(known, 1 - total(known)).alias("word_shares"))
    )


def repeated_words(words: Column) -> Column:
    """Words inside a sequence of WINDOW_WORDS words that occurs again in the array."""

    def with_next(hashes: Column, step: int) -> Column:
        """One hash of each value and the one ``step`` places on."""
        ahead = F.slice(hashes, step + 1, F.size(hashes))
        return F.zip_with(hashes, ahead, lambda a, b: F.xxhash64(a, b))

    def of(hashes: Column) -> Column:
        # Hashes of 2, 4 and then 8 words in a row; the last 7 lack words.
        eight = once(with_next(hashes, 1), lambda h: once(with_next(h, 2), lambda h: with_next(h, 4)))
        windows = F.slice(eight, 1, F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0)))
        return once(windows, lambda w: F.when(F.size(w) == F.size(F.array_distinct(w)), F.lit(0)).otherwise(covered(w)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        # Each window covers the words up to the next one, at most all of its own.
        return once(once(placed, again), lambda at: total(
            F.transform(at, lambda a, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - a, F.lit(WINDOW_WORDS)))), "int"
        ))

    return once(F.transform(words, lambda w: F.xxhash64(w)), of)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def judged_documents(documents: DataFrame, references: DataFrame) -> DataFrame:
    """Counts and verdict per document.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, character_distance, word_distance. A missing text has no words and fails.
    The distances are null where the document or its reference is too short; such
    a document is kept unless its counts failed. Repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", language_of(F.col("lang")).alias("lang"), text.alias("text")).withColumn(
        "words", pieces_of(F.col("text"), BLANKS)
    )
    counted = words.select(
        "doc_id", "lang", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    known = references.filter(F.col("n_words") >= REFERENCE_WORDS).drop("n_words")
    found = once(pieces_of(F.lower("text"), BLANKS), lambda w: F.transform("common", lambda c: (F.size(w) - F.size(F.array_remove(w, c))).cast("double")))
    own_words = once(found, lambda c: shares(F.array_append(c, F.col("n_words") - total(c))))
    long_enough = (F.col("n_words") >= JUDGED_WORDS) & F.col("class_shares").isNotNull()
    joined = counted.join(F.broadcast(known.withColumnRenamed("words", "common")), "lang", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(long_enough, js_distance(shares(class_counts(F.col("text"))), F.col("class_shares"))).alias("character_distance"),
        F.when(long_enough, js_distance(own_words, F.col("word_shares"))).alias("word_distance"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (
            ~F.col("base_failed")
            & (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
        ).alias("kept"),
        "character_distance", "word_distance",
    )


def run_judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of a folder, judged against references counted over them."""
    documents = read_table(spark, tables, "documents")
    references = stored(language_references(documents), new_run_dir(spark, "language_references"))
    return judged_documents(documents, references)
