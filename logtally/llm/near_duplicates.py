"""Near-duplicate documents by order MinHash.

A text is its sequence of word pairs, each labelled with its occurrence number. A sketch
draws the few pairs with the smallest hashes and keeps them in text order; texts that
agree on a sketch are candidates. Two texts are near-duplicates when the words that both
have in the same order are at least ``SIMILARITY`` of all their different words, which
allows every ninth word to be replaced, wherever it stands. So the test notices edits
and moved text alike.

The words in common are found by a banded alignment: the longest run of common
three-word shingles in the same order, near the diagonal, and between these the longest
common subsequence of the few words there.

Large groups of copies never become all their pairs:

* texts of equal words are one class, compared once;
* a text is first compared with one leader, the text with the most company of all in its
  buckets, so that most of a group is linked by one pair each;
* only then are the pairs compared that are still in different components, and only
  those whose numbers of each word allow the similarity.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.components import components
from logtally.llm.encoding import text_slices
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

#: Shorter shingles in sketches, because an edit destroys as many as they have words.
SKETCH_WORDS, ANCHOR_WORDS = 2, 3
SIMILARITY = 0.8
#: Two texts that share a part s of their word pairs agree on a sketch with probability
#: s**DRAWN. With every ninth word replaced s is 0.65, and one such pair in 650 is missed.
SKETCHES, DRAWN = 20, 3
#: Kinds of words that are counted before two texts are aligned.
WORD_KINDS = 128
#: Texts of a bucket that one task compares with as many others.
TILE_TEXTS = 1024

_SEEDS = np.random.default_rng(20).integers(1, 2**63, (SKETCHES, 2), dtype=np.uint64) | np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The words of each text as 64-bit hashes."""
    words = pc.split_pattern_regex(texts, r"\s+")
    coded = words.flatten().dictionary_encode()
    if not len(coded):
        return [np.zeros(0, np.uint64) for _ in range(len(texts))]
    distinct = coded.dictionary.to_pandas().to_numpy(object)
    hashes = pd.util.hash_array(distinct, categorize=False)
    which, offsets = coded.indices.to_numpy(), words.offsets.to_numpy()
    offsets = offsets - offsets[0]
    present = np.array([w != "" for w in distinct])
    return [hashes[w[present[w]]] for w in (which[a:b] for a, b in zip(offsets[:-1], offsets[1:]))]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Occurrence-labelled hashes of ``size`` words each in text order; a short text is one shingle."""
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(min(size, len(words))):
            out = _scramble(out + words[k : k + n] * np.uint64(2 * k + 3))
        order = np.argsort(out, kind="stable")
        ranked = out[order]
        new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        if len(new) < n:
            occurrence = np.arange(n) - np.repeat(new, np.diff(np.append(new, n)))
            out[order] = _scramble(ranked + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return out


def sketches(labelled: np.ndarray) -> np.ndarray:
    """One hash per sketch of the smallest shingles in text order."""
    drawn = np.zeros((SKETCHES, DRAWN), np.uint64)
    at_once = max(1, 200_000 // max(len(labelled), 1))
    with np.errstate(over="ignore"):
        for i in range(0, SKETCHES, at_once):
            seeds = _SEEDS[i : i + at_once]
            ranks = _scramble(labelled * seeds[:, :1] + seeds[:, 1:])
            if len(labelled) > DRAWN:
                least = np.sort(np.argpartition(ranks, DRAWN, axis=1)[:, :DRAWN], axis=1)
                drawn[i : i + at_once] = labelled[least]
            else:
                drawn[i : i + at_once, : len(labelled)] = labelled
        out = np.arange(SKETCHES, dtype=np.uint64)
        for k in range(DRAWN):
            out = _scramble(out * np.uint64(31) + drawn[:, k])
    return out


def rising(values: np.ndarray) -> np.ndarray:
    """Places of a longest increasing subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    ends: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, x in enumerate(values.tolist()):
        k = bisect_left(ends, x)
        ends[k : k + 1] = [x]
        at[k : k + 1] = [i]
        before[i] = at[k - 1] if k else -1
    out = [at[-1]]
    while before[out[-1]] >= 0:
        out.append(before[out[-1]])
    return np.array(out[::-1])


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    open_ = every
    for x in b.tolist():
        if hit := open_ & places.get(x, 0):
            open_ = (open_ + hit | open_ - hit) & every
    return len(a) - open_.bit_count()


def least_common(n: int | np.ndarray, m: int | np.ndarray) -> float | np.ndarray:
    """Words that texts of n and m words must share to be similar."""
    return SIMILARITY / (1 + SIMILARITY) * (n + m) - 1e-6


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether a banded alignment of two texts' words reaches the similarity."""
    need = least_common(len(a), len(b))
    if min(len(a), len(b)) < need:
        return False
    _, at_a, at_b = np.intersect1d(shingles(a, ANCHOR_WORDS), shingles(b, ANCHOR_WORDS), assume_unique=True, return_indices=True)
    # An alignment that keeps enough words never leaves this band.
    inside = np.abs(at_a - at_b) <= max(len(a), len(b)) - need
    order = np.argsort(at_a[inside])
    at_a, at_b = at_a[inside][order], at_b[inside][order]
    if len(at_a):
        chain = rising(at_b)
        at_a, at_b = at_a[chain], at_b[chain]
    # Each anchor keeps its first word; the words between two anchors are aligned.
    starts_a, starts_b = np.append(-1, at_a) + 1, np.append(-1, at_b) + 1
    ends_a, ends_b = np.append(at_a, len(a)), np.append(at_b, len(b))
    common, left = len(at_a), np.minimum(ends_a - starts_a, ends_b - starts_b)
    possible = common + int(left.sum())
    for k in np.flatnonzero(left):
        if possible < need:
            return False
        own = common_subsequence(a[starts_a[k] : ends_a[k]], b[starts_b[k] : ends_b[k]])
        common, possible = common + own, possible - int(left[k]) + own
    return common >= need


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _sketched(documents: DataFrame) -> DataFrame:
    """doc_id, n (words), words (a hash of all in order) and sketch (one hash each)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                words = word_hashes(texts)
                with np.errstate(over="ignore"):
                    placed = [_scramble(w + np.arange(len(w), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) for w in words]
                whole = np.array([np.bitwise_xor.reduce(w) if len(w) else 0 for w in placed], np.uint64)
                all_sketches = np.concatenate([sketches(shingles(w, SKETCH_WORDS)) for w in words])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(w) for w in words], pa.int64()), _signed(whole),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * SKETCHES), _signed(all_sketches))],
                    names=["doc_id", "n", "words", "sketch"],
                )

    return documents.mapInArrow(sketch, "doc_id bigint, n bigint, words bigint, sketch array<bigint>")


def _worded(documents: DataFrame) -> DataFrame:
    """doc_id and hashes of its words in order."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                words = word_hashes(texts)
                ends = np.cumsum([0, *map(len, words)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(words)))],
                    names=["doc_id", "text_words"],
                )

    return documents.mapInArrow(split, "doc_id bigint, text_words array<bigint>")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose alignment reaches the similarity."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            good = [similar(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64)) for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    own, other = (texts.select(F.col("doc_id").alias(c), F.col("text_words").alias(f"{c}_words")) for c in "ab")
    joined = pairs.join(own, "a").join(other, "b").select("a", "b", "a_words", "b_words")
    return joined.mapInArrow(align, "a bigint, b bigint")


def _similar_in_buckets(members: DataFrame) -> DataFrame:
    """The similar pairs (a, b) of each bucket that are in different components.

    A bucket is dealt out to tiles of bounded size, and every two tiles are compared in
    one task, so that a very large bucket becomes many tasks and only similar pairs
    leave them.
    """

    def compare(rows: pa.Table) -> list[tuple[int, int]]:
        ids, n, part = (rows[c].to_numpy() for c in ("doc_id", "n", "part"))
        sketch = rows["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
        texts = [x.values.to_numpy().view(np.uint64) for x in rows["text_words"]]
        kinds = np.stack([np.bincount((t % np.uint64(WORD_KINDS)).astype(np.int64), minlength=WORD_KINDS) for t in texts])
        own, same, i = rows["is_low"].to_numpy(), rows["low"][0] == rows["high"][0], rows["i"][0].as_py()
        others = np.flatnonzero(own if same else ~own)
        found = []
        for x in np.flatnonzero(own):
            y = others[others > x] if same else others
            y = y[part[y] != part[x]]
            y = y[np.minimum(kinds[x], kinds[y]).sum(axis=1) >= least_common(n[x], n[y])]
            # Each pair once: in the first bucket that both are in.
            y = y[(sketch[y] == sketch[x]).argmax(axis=1) == i]
            found += [(int(ids[x]), int(ids[k])) for k in y if similar(texts[x], texts[k])]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([batch]) if batch else None
            if held is not None:
                table = pa.concat_tables([held, table]) if table else held
            if table is None or not len(table):
                continue
            keys = np.stack([table[c].to_numpy() for c in group])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])).tolist()
            # The last group may go on in the next batch.
            ends = [*starts[1:], len(table)] if batch is None else starts[1:]
            found = [p for a, b in zip(starts, ends) if b - a > 1 for p in compare(table.slice(a, b - a))]
            held = table.slice(starts[-1]) if batch else None
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    group = ["i", "key", "low", "high"]
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return (
        dealt.select("i", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") <= F.col("other")).alias("is_low"), "doc_id", "n", "part", "sketch", "text_words")
        .repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """The near-duplicate class of every document.

    doc_id, class_id (the smallest doc_id reachable by similar texts) and kept (whether it
    is its own class's smallest). Empty texts form one class; a missing text, and a row
    without an id, is a class of its own. ``folder`` receives the intermediate tables.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    sketched = stored(_sketched(texts), f"{folder}/sketches")
    # Texts of equal words, by the smallest id.
    classes = stored(sketched.groupBy("words", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), f"{folder}/classes")
    rows = classes.filter("n > 0").select("doc_id", "n", F.posexplode("sketch").alias("i", "key"))
    shared = rows.groupBy("i", "key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(rows.join(stored(shared, f"{folder}/shared"), ["i", "key"]), f"{folder}/buckets")

    candidates = stored(buckets.groupBy("doc_id").agg(F.sum("members").alias("company"), F.first("n").alias("n")), f"{folder}/candidates")
    worded = stored(_worded(texts.join(candidates.select("doc_id"), "doc_id", "left_semi")), f"{folder}/words")
    members = stored(buckets.select("i", "key", "doc_id").join(candidates, "doc_id"), f"{folder}/members")

    leaders = members.groupBy("i", "key").agg(
        F.max(F.struct("company", (-F.col("doc_id")).alias("a"))).alias("leader"), F.count(F.lit(1)).alias("members")
    ).filter("members > 1")
    # Of the leaders of all its buckets, a text is compared with the one of most company.
    to_leader = (
        members.join(stored(leaders.select("i", "key", "leader"), f"{folder}/leaders"), ["i", "key"])
        .groupBy(F.col("doc_id").alias("b")).agg((-F.max("leader")["a"]).alias("a")).filter("a != b").select("a", "b")
    )
    first_links = stored(_similar(to_leader, worded), f"{folder}/first_links")
    first = components(first_links, f"{folder}/first_components")

    # What is left: pairs of one bucket in different components.
    labelled = members.join(first.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component_id", "doc_id"))
    split = labelled.groupBy("i", "key").agg(
        F.min("part").alias("least"), F.max("part").alias("most"), F.ceil(F.count(F.lit(1)) / TILE_TEXTS).alias("tiles")
    ).filter("least < most")
    open_ = labelled.join(stored(split.select("i", "key", "tiles"), f"{folder}/split"), ["i", "key"])
    open_ = open_.join(worded, "doc_id").join(classes.select("doc_id", "sketch"), "doc_id")
    links = first_links.union(stored(_similar_in_buckets(open_), f"{folder}/more_links").distinct())
    parts = components(links, f"{folder}/components").withColumnRenamed("id", "first_id")

    of_words = classes.select("words", "n", F.col("doc_id").alias("first_id")).join(parts, "first_id", "left").select(
        "words", "n", F.coalesce("component_id", "first_id").alias("class_id")
    )
    known = stored(
        sketched.select("doc_id", "words", "n").distinct().join(stored(of_words, f"{folder}/word_classes"), ["words", "n"])
        .groupBy("doc_id").agg(F.min("class_id").alias("class_id")),
        f"{folder}/documents",
    )
    return (
        documents.select("doc_id").join(known, "doc_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
        .withColumn("kept", F.col("class_id").eqNullSafe(F.col("doc_id")))
    )


def without_near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with one document of each class, that of the smallest id.

    Rows that repeat the id of a kept document are kept with it.
    """
    dropped = stored(near_duplicates(documents, folder).filter(~F.col("kept")).select("doc_id").distinct(), f"{folder}/dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents of a folder."""
    return near_duplicates(read_table(spark, tables, "documents"), new_run_dir(spark, "near_duplicates"))
