"""Benchmark passages in training texts.

A benchmark item is the set of its windows of ten consecutive words, lower-cased and
without punctuation. All windows of the benchmark are sent to every task as a table of
hashes. Documents are scanned window by window; where a hash agrees, the words themselves
are compared, so no document is blamed for a chance agreement.

A benchmark that is too large for one table is cut into parts of bounded size, and the
documents are scanned once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.encoding import text_slices
from logtally.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text, in characters, whose windows one task holds at a time.
PART_CHARACTERS = 8_000_000
#: A document with a larger share of hit words is removed, not cut.
MAX_HIT_SHARE = 0.5

#: Text bytes scanned at once, and those hashed at once.
SLICE_BYTES = 1 << 20
CHUNK = 1 << 16

#: A run of words, the first and the last, and the bytes they take up in their text.
HIT = "struct<first:bigint,last:bigint,start:bigint,end:bigint>"


def _byte_table() -> np.ndarray:
    """Lower-cased word bytes; 0 for all others. Bytes of characters beyond ASCII are word bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        table[first : last + 1] = 0
    return table


_WORD_BYTES = _byte_table()
_FACTOR = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[0] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_FACTOR, CHUNK)
_DOWN = _powers(pow(_FACTOR, -1, 2**64), CHUNK)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """The words of many texts in a row."""

    data: np.ndarray
    """All bytes as ``_WORD_BYTES`` gives them, with a 0 after each text."""
    ends_of_texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        parts = texts.cast(pa.large_binary()).to_pylist()
        ends_of_texts = np.cumsum([len(p) + 1 for p in parts])
        data = _WORD_BYTES[np.frombuffer(b"\n".join([*parts, b""]), np.uint8)]
        edges = np.flatnonzero(np.diff(data != 0, prepend=False))
        # Sums up to each edge of letter * factor ** place; their differences, moved
        # back to place 0, are the hashes. Long texts are summed in chunks.
        sums = np.zeros(len(edges), np.uint64)
        back = np.zeros(len(edges), np.uint64)
        total, up, down = np.uint64(0), np.uint64(1), np.uint64(1)
        with np.errstate(over="ignore"):
            for at in range(0, len(data), CHUNK):
                part = data[at : at + CHUNK]
                running = np.cumsum(_LETTERS[part] * _UP[: len(part)])
                lo, hi = np.searchsorted(edges, [at, at + len(part)])
                place = edges[lo:hi] - at
                # Nothing counts before the first byte of the chunk.
                sums[lo:hi] = total + up * np.where(place > 0, running[place - 1], np.uint64(0))
                back[lo:hi] = down * _DOWN[place]
                total = total + up * running[-1]
                up, down = up * _UP[-1] * _UP[1], down * _DOWN[-1] * _DOWN[1]
            hashes = _mixed((sums[1::2] - sums[0::2]) * back[0::2])
        return cls(data, ends_of_texts, edges[0::2], edges[1::2], hashes)

    def first_words(self) -> np.ndarray:
        """The number of words before each text, and that of all."""
        return np.searchsorted(self.starts, np.concatenate([[0], self.ends_of_texts]))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``length`` words inside one text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        out = np.full(n, length, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(length):
                out = _mixed(out * np.uint64(31) + self.hashes[k : k + n])
        text = np.searchsorted(self.ends_of_texts, self.starts, side="right")
        inside = np.flatnonzero(text[:n] == text[length - 1 :])
        return inside, out[inside]

    def span(self, text: int, first: int, length: int, before: int) -> dict:
        """A window as a HIT in its text, which has ``before`` words before it."""
        begin = self.ends_of_texts[text - 1] if text else 0
        bytes_ = self.starts[first] - begin, self.ends[first + length - 1] - begin
        return dict(zip(("first", "last", "start", "end"), map(int, (first - before, first - before + length - 1, *bytes_))))

    def text(self, first: int, length: int) -> bytes:
        """The words of a window, with one 0 between them."""
        part = self.data[self.starts[first] : self.ends[first + length - 1]]
        return part[(part != 0) | np.append(part[1:] != 0, True)].tobytes()


class BenchmarkWindows:
    """The windows of some benchmark items by hash."""

    def __init__(self, texts: pa.Array, ids: list[str]):
        self.ids, self.words = ids, Words.of(texts)
        counts = np.diff(self.words.first_words())
        self.item_of = np.repeat(np.arange(len(counts)), counts)
        #: Per length a table of hashes that may occur, the hashes and their first words.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
            at, hashes = self.words.windows(length)
            # A window of fewer words is a whole item.
            own = (counts[self.item_of[at]] == length) | (length == WINDOW_WORDS)
            at, hashes = at[own], hashes[own]
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes & np.uint64(len(maybe) - 1)] = True
            self.by_length[length] = maybe, hashes[order], at[order]

    def items_with(self, window: bytes, hash_: np.uint64, length: int) -> set[str]:
        """The items that hold exactly the words of ``window``."""
        _, hashes, at = self.by_length[length]
        same = at[np.searchsorted(hashes, hash_) : np.searchsorted(hashes, hash_, side="right")]
        return {self.ids[self.item_of[i]] for i in same.tolist() if self.words.text(i, length) == window}

    def found_in(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window that occurs in ``words``."""
        for length, (maybe, _, _) in self.by_length.items():
            at, hashes = words.windows(length)
            near = np.flatnonzero(maybe[hashes & np.uint64(len(maybe) - 1)])
            known: dict[bytes, set[str]] = {}
            for i, hash_ in zip(at[near].tolist(), hashes[near]):
                window = words.text(i, length)
                if window not in known:
                    known[window] = self.items_with(window, hash_, length)
                if known[window]:
                    yield i, length, known[window]


def _scan(documents: DataFrame, part: BenchmarkWindows) -> DataFrame:
    """``documents`` with the hits in ``part`` added to those there are."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            whole, old_hits, old_items = (batch.column(c) for c in ("document", "hits", "items"))
            for at, texts in text_slices(whole.field("text"), SLICE_BYTES):
                words = Words.of(texts)
                first = words.first_words()
                hits = old_hits.slice(at, len(texts)).to_pylist()
                items = [set(i) for i in old_items.slice(at, len(texts)).to_pylist()]
                for i, length, of in windows.found_in(words):
                    k = int(np.searchsorted(first, i, side="right")) - 1
                    hits[k].append(words.span(k, i, length, int(first[k])))
                    items[k] |= of
                yield pa.RecordBatch.from_arrays(
                    [whole.slice(at, len(texts)), pa.array(np.diff(first)), pa.array(map(_joined, hits), old_hits.type), pa.array(map(sorted, items), old_items.type)],
                    names=["document", "n_words", "hits", "items"],
                )

    shared = documents.sparkSession.sparkContext.broadcast(part)
    return documents.mapInArrow(scan, documents.schema)


def _joined(hits: list[dict]) -> list[dict]:
    """Overlapping and adjoining runs of words as one each."""
    out: list[dict] = []
    for hit in sorted(hits, key=lambda h: h["first"]):
        if out and hit["first"] <= out[-1]["last"] + 1:
            if hit["last"] > out[-1]["last"]:
                out[-1] = out[-1] | {"last": hit["last"], "end": hit["end"]}
        else:
            out.append(hit)
    return out


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """``documents`` as ``document`` (a struct) with the benchmark passages in their texts.

    n_words; hits, runs of words that stand in windows of the benchmark (first and last word
    from 0, and the bytes they take up in the text); and items, the item_ids with such windows.

    An item of fewer than ten words is one window, an item without words has none, and one
    without an item_id is left out. Items that share an id count as one. A missing text has no words.
    """
    ship_package(documents.sparkSession)
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("id"), "text")
    parts = max(1, -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // part_characters))
    found = documents.select(
        F.struct(*documents.columns).alias("document"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{HIT}>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(parts):
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).toArrow()
        found = _scan(found, BenchmarkWindows(own["text"].combine_chunks(), own["id"].to_pylist()))
    return found


def n_hit_words() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def decontaminated_documents(documents: DataFrame, benchmark: DataFrame, max_share: float = MAX_HIT_SHARE) -> DataFrame:
    """``documents`` without benchmark passages; n_chars follows where there is one.

    Documents with more than ``max_share`` of their words in such passages are removed,
    from others the passages are cut out. Clean documents stay as they are.
    """
    found = benchmark_hits(documents, benchmark)
    data = F.col("document.text").cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("text"))

    def keep(state, hit):
        before = F.substring(data, (state["at"] + 1).cast("int"), (hit["start"] - state["at"]).cast("int"))
        return F.struct(hit["end"].alias("at"), F.concat(state["text"], before).alias("text"))

    rest = lambda s: F.concat(s["text"], F.substring(data, (s["at"] + 1).cast("int"), F.octet_length(data)))
    text = F.when(F.size("hits") == 0, F.col("document.text")).otherwise(F.aggregate("hits", start, keep, rest).cast("string"))
    clean = found.filter(n_hit_words() <= max_share * F.col("n_words")).select("document", text.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How far each document is contaminated.

    doc_id, n_words, n_hit (words inside benchmark windows), n_items, items_sha256 (of the
    items' ids, sorted as strings and comma-joined) and contaminated.
    """
    return benchmark_hits(documents.select("doc_id", "text"), benchmark).select(
        "document.doc_id", "n_words", n_hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def run_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents of a folder."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
