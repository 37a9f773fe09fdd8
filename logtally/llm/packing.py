"""Best-two-fit packing of tokenised documents into fixed-length sequences.

A document is its token ids followed by an end id. Documents longer than a
sequence are cut into full sequences and a rest; everything else stays whole.
A sequence is filled greedily with the longest piece that still fits. Then its
smallest piece is taken out again if two unpacked pieces fill the widened gap
more tightly.

Packing needs lengths only. Each document is tokenised once, the small table of
pieces is stored, dealt out evenly (whatever its keys) to groups of bounded size,
and every group is packed on its own; only the last sequence of a group can stay
half empty.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from logtally.deploy import ship_package
from logtally.llm.encoding import Encoder, default_tokenizer_file, text_slices
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

END_ID = 1
SEQUENCE_TOKENS = 4096
#: Pieces that one task packs.
GROUP_PIECES = 200_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32.

    ``with_ids`` adds the token ids themselves and a number of each piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                counts, ids = encoder.encode(texts)
                rows, parts, at = [], [], 0
                for key, n in zip(keys[first : first + len(texts)], counts.tolist()):
                    own = np.append(ids[at : at + n], END_ID).astype("<u4")
                    at += n
                    for k, start in enumerate(range(0, n + 1, size)):
                        part = own[start : start + size]
                        rows.append((key, k, start, len(part), zlib.crc32(part.tobytes())))
                        if with_ids:
                            parts.append(part)
                columns = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(pa.array, zip(*rows))))
                columns["doc_id"], columns["piece"] = columns["doc_id"].cast(pa.int64()), columns["piece"].cast(pa.int32())
                if with_ids:
                    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(parts).astype(np.int32))
                    columns["number"] = pa.array(number + np.arange(len(rows)))
                    number += len(rows)
                yield pa.RecordBatch.from_pydict(columns)

    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>, number bigint" * with_ids)


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by best-two-fit.

    Equal lengths are taken in the order given, so the result does not depend on
    anything but the lengths.
    """
    left = np.bincount(lengths, minlength=size + 1)
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting[int(lengths[i])].append(i)
    # Lengths that still have pieces, ascending; rebuilt only when one runs out.
    there = np.flatnonzero(left)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0

    def take(n: int) -> None:
        nonlocal there
        left[n] -= 1
        if not left[n]:
            there = there[there != n]

    while len(there):
        chosen, gap = [], size
        while gap and len(there) and there[0] <= gap:
            n = int(there[np.searchsorted(there, gap, side="right") - 1])
            take(n)
            chosen.append(n)
            gap -= n
        if gap and len(there) and len(chosen) > 1:
            smallest = min(chosen)
            room = gap + smallest
            firsts = there[: np.searchsorted(there, room - there[0], side="right")]
            if len(firsts):
                seconds = there[np.searchsorted(there, room - firsts, side="right") - 1]
                sums = np.where((seconds == firsts) & (left[firsts] < 2), 0, firsts + seconds)
                best = int(np.argmax(sums))
                if sums[best] > smallest:
                    chosen.remove(smallest)
                    left[smallest] += 1
                    if left[smallest] == 1:
                        there = np.insert(there, np.searchsorted(there, smallest), smallest)
                    pair = int(firsts[best]), int(seconds[best])
                    for n in pair:
                        take(n)
                    chosen += pair
        at = 0
        for n in chosen:
            i = waiting[n].pop()
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def pack(rows: DataFrame, folder: str, size: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset added.

    ``folder`` receives the table of pieces. Sequence ids are unique but not
    consecutive. Ids take no part in packing; they are joined to their places afterwards.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            table = pa.Table.from_batches(own).sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
            sequence, offset = pack_lengths(table["length"].to_numpy(), size)
            base = TaskContext.get().partitionId() << 32
            table = table.append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))
            yield from table.to_batches(max_chunksize=10_000)

    kept = stored(rows, f"{folder}/pieces")
    groups = max(1, -(-kept.count() // group))
    slim = kept.drop("ids")
    numbered = ", number bigint" * ("number" in kept.columns)
    placed = slim.repartition(groups).mapInArrow(fill, f"{PIECES}{numbered}, sequence_id bigint, offset bigint")
    if not numbered:
        return placed
    return stored(placed, f"{folder}/placed").join(kept.select("number", "ids"), "number").drop("number")


def packed_documents(documents: DataFrame, folder: str, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    A missing or empty text is a piece of one token, the end id. Rows that share
    an id, or have none, are packed each on its own. No documents give no rows.
    """
    return pack(pieces(documents, tokenizer_file, size), folder, size)


def training_sequences(documents: DataFrame, folder: str, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``packed_documents`` with the token ids of every piece, sequence by sequence.

    The pieces of a sequence stand together and by offset, so their ids in a row are the sequence.
    """
    placed = pack(pieces(documents, tokenizer_file, size, with_ids=True), folder, size)
    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


def run_packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents of a folder packed into sequences of 4096 tokens."""
    documents = read_table(spark, tables, "documents")
    return packed_documents(documents, new_run_dir(spark, "packing"), tokenizer_file or default_tokenizer_file())
