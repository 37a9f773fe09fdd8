"""Token ids of many texts at once, with the ``tokenizers`` library.

The word-level vocabularies used here drop white space, so no token spans a blank
or a line break and the ids of a text are the ids of its blank-separated words
in a row. Every distinct word is encoded once and its ids are copied to all places
where it stands.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once by one task, and distinct words whose ids it remembers.
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 500_000


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of texts, each of about ``size`` bytes or one longer text.

    Yields (index of the first text, texts); missing texts are empty. After the last one,
    memory that Arrow no longer uses goes back to the system: Python workers outlive
    their tasks, and what they hold on to would add to the needs of all later stages.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield at, texts.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()


class Encoder:
    """Encodes texts to ids; made once per task from a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word: their number, and all of them in a row."""
        encs = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return np.array([len(e) for e in encs], np.int64), np.array([i for e in encs for i in e.ids], np.uint32)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only.

        Each is one word to the tokenizer, and its last token ends a word, so many
        words are encoded as one text and cut apart at those tokens.
        """
        texts = [" ".join(words[i : i + 200]) for i in range(0, len(words), 200)]
        encs = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array([i for e in encs for i in e.ids], np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words) or ends[-1] != len(ids):
            return self._encode_words(words)
        return np.diff(ends, prepend=0), ids

    def _learn(self, words: list[str]) -> None:
        for kind, encode in ((True, self._encode_letters), (False, self._encode_words)):
            group = [w for w in words if w.isalpha() is kind]
            for at in range(0, len(group), 20_000):
                part = group[at : at + 20_000]
                sizes, ids = encode(part)
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
                self.sizes = np.concatenate([self.sizes, sizes])
                self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per text, and the ids of all texts in a row."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            # The tokenizer lower-cases and cuts a sign off the word before it, so
            # doing both first leaves fewer distinct words. Special tokens are
            # matched before lower-casing; texts that may hold one stay as they are.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        offsets = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(len(texts), np.int64), np.zeros(0, np.uint32)
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        number = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(self.sizes)]), self.ids)
        taken = lists.take(pa.array(number)).take(coded.indices)
        ends = taken.offsets.to_numpy()
        return np.diff(ends[offsets - offsets[0]]), taken.flatten().to_numpy()


def default_tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
