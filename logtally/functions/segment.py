"""Dictionary segmentation of unspaced Chinese/Latin queries.

Queries are cut from left to right. At each position the cutter takes the longest
dictionary word starting there; else the longest run of Latin-script letters;
else the longest run of digits 0-9; else it skips one white-space character;
else it takes the single character.

The dictionary is compiled into one regular expression shaped like a trie
(``安(?:全(?:卫士)?)?``): every word end inside the trie is an optional, greedy
group, so the Java regex engine tries the longest continuation first and backs
off one word end at a time. The regex is a literal inside a Catalyst
``regexp_extract_all`` expression, so segmentation runs in the JVM, inside
whole-stage code generation, with no Python worker.

Where a word may start or go on with many different characters, the pattern first
looks which range of characters the next one falls in, and then which part of that
range. So the time for a position grows with the logarithm of the dictionary's size,
and one method serves dictionaries of all sizes, in batch jobs and in streams.

The dictionary travels inside the query plan. It does not grow with the log; a table too
large to be one (``MAX_TERMS``) is refused.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import ANY_WS

MAX_TERMS = 2_000_000
# Alternatives that are tried one after another.
MAX_BRANCHES = 6

# Fallbacks after a dictionary miss: a Latin-script run, a digit run, then any
# single character that is not white space.
FALLBACK_PATTERN = r"\p{IsLatin}+|[0-9]+|[^\p{IsWhite_Space}\x{1C}-\x{1F}]"

_TRIM_PATTERN = r"^" + ANY_WS + r"+|" + ANY_WS + r"+\z"


def clean_term(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, U+3000 included."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def has_han(c: Column) -> Column:
    return c.rlike(r"\p{IsHan}")


def normalize_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per distinct cleaned word that contains a Han character.

    Columns: term, n_chars (code points), entries (input rows giving the word),
    freq (the largest freq among them).
    """
    cleaned = dictionary.select(clean_term(F.col("term")).alias("term"), "freq").where(
        has_han(F.col("term"))
    )
    return cleaned.groupBy("term").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("freq").alias("freq"),
    ).select("term", F.char_length("term").cast("int").alias("n_chars"), "entries", "freq")


def dictionary_words(dictionary: DataFrame) -> DataFrame:
    """Distinct cleaned dictionary words, one column ``term``."""
    return (
        dictionary.select(clean_term(F.col("term")).alias("term"))
        .where(has_han(F.col("term")))
        .distinct()
    )


def _escape(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    if not ch.isascii() and ch.isalpha():
        return ch
    return "\\x{%x}" % ord(ch)


_END = ""


def _trie(words: Iterable[str]) -> dict:
    root: dict = {}
    for word in words:
        node = root
        for ch in word:
            node = node.setdefault(ch, {})
        node[_END] = {}
    return root


def _one_of(branches: list[tuple[str, str]]) -> str:
    """Alternatives given as (first character, regex), in order of the characters."""
    if len(branches) <= MAX_BRANCHES:
        return "|".join(regex for _, regex in branches)
    size = -(-len(branches) // MAX_BRANCHES)
    ranges = [branches[i : i + size] for i in range(0, len(branches), size)]
    return "|".join(f"(?=[{_escape(r[0][0])}-{_escape(r[-1][0])}])(?:{_one_of(r)})" for r in ranges)


def _node_regex(node: dict) -> str | None:
    """Regex for the continuations below a trie node, longest first."""
    branches = []
    for ch in sorted(k for k in node if k != _END):
        child = node[ch]
        rest = _node_regex(child)
        if rest is None:
            branches.append((ch, _escape(ch)))
        elif _END in child:
            branches.append((ch, _escape(ch) + "(?:" + rest + ")?"))
        else:
            branches.append((ch, _escape(ch) + rest))
    if not branches:
        return None
    if len(branches) == 1:
        return branches[0][1]
    return "(?:" + _one_of(branches) + ")"


def segment_pattern(words: Iterable[str]) -> str:
    """The full segmentation regex for a dictionary: trie first, then fallbacks."""
    words = sorted({w for w in words if w})
    trie_re = _node_regex(_trie(words))
    if trie_re is None:
        return FALLBACK_PATTERN
    return trie_re + "|" + FALLBACK_PATTERN


def segment(c: Column, pattern: str) -> Column:
    """Array of terms of text column ``c`` under a pattern from ``segment_pattern``."""
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def segmenter(dictionary: DataFrame, limit: int = MAX_TERMS) -> str:
    """The segmentation regex for a dictionary table, after checking its size."""
    # At most limit + 1 rows are taken, so the check itself is bounded.
    rows = dictionary_words(dictionary).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the dictionary has more than {limit} distinct words")
    return segment_pattern(r.term for r in rows)
