"""Token counts of a unigram tokenizer, without building the tokens.

A unigram tokenizer cuts a text into vocabulary pieces of the greatest total score.
To count them, an Aho-Corasick automaton lists every vocabulary piece that ends at a
position, and dynamic programming keeps only the best score and its number of pieces
there. Ties go to the longest last piece, as in the tokenizer. A character that is no
piece scores ten less than the worst piece and counts as its UTF-8 bytes.

Pieces never span a blank, so a text's count is the sum over its blank-separated words
and every distinct word is searched once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from logtally.deploy import ship_package
from logtally.llm.encoding import REMEMBERED_WORDS, default_tokenizer_file, text_slices
from logtally.sources.tables import read_table

WORD_START = "▁"


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - 10
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        scores, counts = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        done = 0  # positions up to here are settled
        single = False  # whether the character before ``done`` is a piece of its own

        def settle(end: int) -> None:
            """Let unknown characters carry the path from ``done`` to ``end``."""
            nonlocal done
            while done < end:
                score = scores[done] + self.unknown
                if counts[done + 1] == 0 or score > scores[done + 1]:
                    scores[done + 1] = score
                    counts[done + 1] = counts[done] + len(word[done].encode())
                done += 1

        # Pieces come by their end, the longest first.
        for last, (length, piece_score) in self.automaton.iter(word):
            end = last + 1
            if end > done + 1:
                if single:
                    done += 1
                settle(end - 1)
                single = False
            score = scores[end - length] + piece_score
            if counts[end] == 0 or score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
            single = single or length == 1
        if single:
            done += 1
        settle(len(word))
        return counts[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of pieces of each text."""
        # One blank at the start stands for the start of the first word.
        empty = pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0
        texts = pc.replace_substring_regex(pc.replace_substring(texts, WORD_START, " "), "^ ", "")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        distinct = coded.dictionary.to_pylist()
        for w in distinct:
            if w not in self.known:
                self.known[w] = self.count_word(WORD_START + w)
        own = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        ends = np.concatenate([[0], np.cumsum(own[coded.indices.to_numpy()])]) if len(coded) else np.zeros(1, np.int64)
        offsets = words.offsets.to_numpy()
        counts = np.diff(ends[offsets - offsets[0]])
        return np.where(empty, 0, counts)


def token_counts(documents: DataFrame, pieces_file: str) -> DataFrame:
    """doc_id and n_tokens of every document; a missing or empty text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_pieces(pieces_file))
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                keys = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([keys, pa.array(counter.count(texts))], names=["doc_id", "n_tokens"])

    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def run_token_counts(spark: SparkSession, tables: str, pieces_file: str | None = None) -> DataFrame:
    """Unigram token counts of all documents of a folder."""
    documents = read_table(spark, tables, "documents")
    return token_counts(documents, pieces_file or default_tokenizer_file("piece_bpe_32k.model"))
