"""License scans by an exact set-similarity join.

Fixed phrases are found where their words stand consecutively. Besides, every block of
consecutive words, across line breaks, is compared with templates of license notices.
A block is ``BLOCK_LENGTH`` times as long as the template and matches when it holds at
least ``CONTAINMENT`` of the template's distinct words. The join finds all such blocks
without comparing each block with each template:

* words are ordered by how many documents hold them, rarest first. A block that matches
  must share a word with the template's prefix, its first few words in that order, so
  only the surroundings of prefix words become candidates;
* surroundings with fewer template words than the match needs are dropped (length
  filter);
* only words from the prefix word on count for that, because the rarest shared word
  finds the block as well (positional filter).

The templates are an argument of fixed size, so their index is broadcast. Texts travel
only as the surroundings of prefix words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.expressions import once, pieces_of
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

#: Everything that is no word: ASCII characters other than digits and letters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wordings of license notices, lower case, by label.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc0-1.0", "to the extent possible under law the author has waived all copyright to this work"),
    ("gpl", "licensed under the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9
#: Words of a block for each word of the template: others may stand in between.
BLOCK_LENGTH = 2


def words_of(text: Column) -> Column:
    return pieces_of(F.translate(text, CAPITALS, SMALL), NO_WORD)


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Array of (start, label) for each place where a phrase's words stand in a row."""

    def places(w: Column, phrase: str, label: str) -> Column:
        first, *rest = phrase.split(" ")
        found = F.filter(
            F.transform(w, lambda x, i: F.when(x == first, i)),
            lambda i: i.isNotNull() & _all([F.get(w, i + k) == word for k, word in enumerate(rest, 1)]),
        )
        return F.transform(found, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    return once(words, lambda w: F.concat(*[
        F.when(F.array_contains(w, p.split(" ")[0]), places(w, p, label)).otherwise(
            F.array().cast("array<struct<start:bigint,label:string>>")
        )
        for p, label in phrases.items()
    ]))


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & F.coalesce(c, F.lit(False))
    return out


def words_by_rarity(documents: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """The distinct words of the templates, those in the fewest documents first."""
    known = sorted({w for _, text in templates for w in text.split(" ")})
    held = F.array_intersect(F.array(*map(F.lit, known)), words_of(F.col("text")))
    counts = dict(documents.select(F.explode(held).alias("w")).groupBy("w").count().collect())
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def matching_blocks(documents: DataFrame, templates: list[tuple[str, str]], threshold: float = CONTAINMENT) -> DataFrame:
    """Blocks at or above the threshold: doc_id, label, containment.

    One row per template and prefix word in a matching block, with the best block
    around that word.
    """
    order = words_by_rarity(documents, templates)
    index = []
    for label, text in templates:
        ranked = sorted(set(text.split(" ")), key=order.index)
        need = math.ceil(threshold * len(ranked) - 1e-9)
        for place in range(len(ranked) - need + 1):
            index.append((ranked[place], label, BLOCK_LENGTH * len(text.split(" ")), ranked, ranked[place:], need))
    prefixes = documents.sparkSession.createDataFrame(
        index, "word string, label string, length int, template_words array<string>, later_words array<string>, need int"
    )
    starts = sorted({i[0] for i in index})
    longest = max(i[2] for i in index)
    texts = documents.select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("words")).filter(
        F.arrays_overlap("words", F.array(*map(F.lit, starts)))
    )
    first = F.greatest(F.col("at") - longest + 1, F.lit(0))
    near = texts.select("doc_id", "words", F.posexplode("words").alias("at", "word")).filter(F.col("word").isin(starts)).select(
        "doc_id", "word", (F.col("at") - first).alias("at"), F.slice("words", first + 1, F.col("at") - first + longest).alias("near")
    )

    def shared(start: Column, length: Column, words: str) -> Column:
        return F.size(F.array_intersect(F.slice("near", start + 1, length), F.col(words)))

    # The blocks that hold the prefix word start from here up to the word itself.
    start = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0))
    best = F.array_max(F.transform(F.sequence(start, F.col("at")), lambda s: shared(s, F.col("length"), "template_words")))
    return (
        near.join(F.broadcast(prefixes), "word")
        .filter(shared(start, F.col("at") - start + F.col("length"), "later_words") >= F.col("need"))
        .select("doc_id", "label", "need", "template_words", F.explode(F.array(best)).alias("overlap"))
        .filter(F.col("overlap") >= F.col("need"))
        .select("doc_id", "label", (F.col("overlap") / F.size("template_words")).alias("containment"))
    )


def scanned_documents(documents: DataFrame, folder: str, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License phrases and notices per document.

    doc_id, n_words, n_base (places of phrases), first_word and last_word (their least
    and greatest start, null without any), base_labels, labels (with those of
    notices; both distinct, sorted, comma-joined) and score: 1 with a phrase, else the
    greatest containment of a notice, 0 without any. A missing text counts as empty.
    Rows that share an id share the labels of their notices. ``folder`` receives the
    notices found.
    """
    texts = documents.select("doc_id", "text")
    notices = stored(
        matching_blocks(texts, templates).groupBy("doc_id")
        .agg(F.collect_set("label").alias("notices"), F.max("containment").alias("containment")),
        f"{folder}/notices",
    ).withColumnRenamed("doc_id", "found_id")
    based = texts.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), phrase_places(F.col("words"), PHRASES).alias("places")
    )
    labels = F.array_sort(F.array_distinct("places.label"))
    none = F.array().cast("array<string>")
    return based.join(notices, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("notices", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def run_scanned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in all documents of a folder."""
    return scanned_documents(read_table(spark, tables, "documents"), new_run_dir(spark, "licenses"))
