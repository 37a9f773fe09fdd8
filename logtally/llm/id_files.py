"""Token-id files with a minimal perfect hash index for access by document key.

``write_ids`` encodes documents and writes their ids in ascending key order. A
shard is the output of one task; it holds blocks of raw little-endian ids, and every
block carries its own index:

* a minimal perfect hash over the keys of the block, built in levels: each level is
  a bit array in which a key that lands alone sets its bit, and keys that collide
  go on to the next level. The number of bits set before a key's bit is its slot;
* per slot a fingerprint of the key, the offset of its ids in the block and their
  number. A key the block does not hold is recognised by its fingerprint.

So a keyed read finds the block by its key range, the slot by a few hashes and the
ids by one slice, whatever the number of documents. Blocks also list the keys
and sizes of their documents in order, for reading everything in sequence.

The files are written by Spark's Parquet writer, with its commit protocol, to any
storage Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.encoding import Encoder, default_tokenizer_file, text_slices
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

END_ID = 1
#: A block ends with the document that reaches so many ids, or so many documents.
BLOCK_IDS = 1 << 20
BLOCK_DOCUMENTS = 50_000

BLOCKS = (
    "shard int, block int, shard_start bigint, n_tokens bigint, first_key bigint, last_key bigint, "
    "keys array<bigint>, sizes array<bigint>, id_bytes int, ids binary, level_bits array<int>, bits binary, "
    "fingerprints binary, offsets binary, lengths binary"
)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scramble of 64-bit keys, another for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 10_000) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1."""

    def __init__(self, level_bits: list[int], bits: bytes):
        self.level_bits, self.bits = level_bits, bits
        self.flags = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        self.before = np.cumsum(self.flags) - self.flags

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct; about 1.5 bits a key are left at the first level."""
        level_bits, flags = [], []
        while len(keys):
            size = -(-(len(keys) * 3 // 2 + 1) // 8) * 8
            at = (mixed(keys, len(level_bits)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            level_bits.append(size)
            flags.append(alone)
            keys = keys[~alone[at]]
        return cls(level_bits, np.packbits(np.concatenate(flags)).tobytes() if flags else b"")

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or the slot of another key, for unknown keys."""
        out, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.level_bits):
            at = (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
            hit = self.flags[at]
            out[open_[hit]] = self.before[at[hit]]
            open_, base = open_[~hit], base + size
        return out


def _indexed(keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> dict:
    """The index columns of a block for its distinct keys."""
    table = PerfectHash.build(keys)
    order = np.empty(len(keys), np.int64)
    order[table.slots(keys)] = np.arange(len(keys))
    return {
        "level_bits": table.level_bits,
        "bits": table.bits,
        "fingerprints": fingerprint(keys[order]).tobytes(),
        "offsets": offsets[order].astype("<i8").tobytes(),
        "lengths": lengths[order].astype("<i8").tobytes(),
    }


class Block:
    """One block as read from the files."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        self.table = PerfectHash(row["level_bits"], row["bits"])
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.offsets, self.lengths = (np.frombuffer(row[c], "<i8") for c in ("offsets", "lengths"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and number of ids of each key; -1 and 0 for keys not in the block."""
        if not len(self.offsets):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        slots = self.table.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == fingerprint(keys))
        return np.where(known, self.offsets[slots], -1), np.where(known, self.lengths[slots], 0)


def write_ids(documents: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Write the ids of all documents, an end id after each, below ``path``.

    Returns the table of blocks. A missing or empty text is stored as the end id
    alone. Documents that share a key stand side by side, and a keyed read gives the ids
    of all of them in a block; documents without a key come first and are reached in sequence only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        shard, block, written = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal block, written, held
            missing = sum(k is None for k in keys)
            sizes = np.array(lengths, np.int64)
            known = np.array(keys[missing:], np.int64)
            distinct, first = np.unique(known, return_index=True)
            starts = np.cumsum(sizes) - sizes
            per_key = np.add.reduceat(sizes[missing:], first) if len(first) else np.zeros(0, np.int64)
            row = {
                "shard": shard, "block": block, "shard_start": written, "n_tokens": held,
                "first_key": int(known[0]) if len(known) else None,
                "last_key": int(known[-1]) if len(known) else None,
                "keys": list(keys), "sizes": list(lengths), "id_bytes": width,
                "ids": np.concatenate(parts).astype(f"<u{width}").tobytes(),
            } | _indexed(distinct, starts[missing:][first], per_key)
            block, written, held = block + 1, written + held, 0
            keys.clear(), lengths.clear(), parts.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            own = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                counts, ids = encoder.encode(texts)
                at = 0
                for key, n in zip(own[first : first + len(texts)], counts.tolist()):
                    if held >= BLOCK_IDS or len(keys) >= BLOCK_DOCUMENTS:
                        yield flush()
                    keys.append(key)
                    lengths.append(n + 1)
                    parts += [ids[at : at + n], end]
                    at += n
                    held += n + 1
        if keys:
            yield flush()

    end = np.array([END_ID], np.uint32)
    binary = {c: pa.binary() for c in ("ids", "bits", "fingerprints", "offsets", "lengths")}
    lists = {"keys": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "level_bits": pa.list_(pa.int32())}
    plain = {"int": pa.int32(), "bigint": pa.int64()}
    fields = [f.split(" ") for f in BLOCKS.split(", ")]
    schema = pa.schema([(n, binary.get(n) or lists.get(n) or plain[t]) for n, t in fields])

    ship_package(documents.sparkSession)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(encode, BLOCKS), path)


def read_documents(blocks: DataFrame) -> DataFrame:
    """Per document, read from the files through the index of its block.

    doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (of its ids as little-endian 32-bit integers). A key's ids are found by
    the index; documents that share the key follow each other there.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                sizes = np.array(row["sizes"], np.int64)
                offsets = np.cumsum(sizes) - sizes
                missing = sum(k is None for k in row["keys"])
                keys, first, which = np.unique(
                    np.array(row["keys"][missing:], np.int64), return_index=True, return_inverse=True
                )
                behind_first = offsets[missing:] - offsets[missing:][first][which]
                offsets[missing:] = block.find(keys)[0][which] + behind_first
                sums = [zlib.crc32(block.ids[o : o + n].astype("<u4").tobytes()) for o, n in zip(offsets, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["keys"], pa.int64()),
                        pa.array(offsets + (row["before"] + row["shard_start"])),
                        pa.array(sizes),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, that is per task that wrote.
    shards = (
        blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    ship_package(blocks.sparkSession)
    return blocks.join(F.broadcast(shards), "shard").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def fetch_ids(blocks: DataFrame, keys: list[int]) -> DataFrame:
    """The ids of a few documents by key: doc_id, ids. Unknown keys give no row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                hits = [(k, o, n) for k, o, n in zip(keys, *block.find(np.array(keys, np.int64))) if o >= 0]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k for k, _, _ in hits], pa.int64()),
                        pa.array([block.ids[o : o + n].tolist() for _, o, n in hits], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "ids"],
                )

    ship_package(blocks.sparkSession)
    wanted = reduce(lambda a, b: a | b, [F.lit(k).between(F.col("first_key"), F.col("last_key")) for k in keys], F.lit(False))
    return blocks.filter(wanted).drop("keys", "sizes").mapInArrow(find, "doc_id bigint, ids array<bigint>")


def run_id_files(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents of a folder and read every document back."""
    documents = read_table(spark, tables, "documents")
    path = new_run_dir(spark, "token_ids")
    return read_documents(write_ids(documents, path, tokenizer_file or default_tokenizer_file()))
