"""Corrections, completions, likely cuts and new words against brute force.

The queries of the log, and some made up for the tests.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
import regex

from logtally.plans import search_log, suggestions
from logtally.sources.tables import read_table

MADE_UP = {
    "weather": 50, "wether": 3, "weathrr": 5, "Weather": 6, "weather ": 1, "eather": 5, "w": 9, "we": 2, "": 4, "天气": 30, "天气预报": 40,
    "天气预抱": 2, "天汽预报": 4, "a" * 300: 1, "a" * 299 + "b": 20, "😀ab": 12, "😁ab": 1, "abc": 10, "abd": 100, "abe": 100,
}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def searched(spark, tiny_tables) -> dict[str, int]:
    clicks = search_log.valid_clicks(read_table(spark, tiny_tables, "query_log"))
    users = defaultdict(set)
    for r in clicks.collect():
        users[r.query.translate({91: None, 93: None})].add(r.user_id)
    counts = {q: len(u) for q, u in users.items()}
    assert counts == {r.query_text: r.users for r in suggestions.query_users(clicks).collect()}
    return counts | MADE_UP


def test_corrections(spark, searched):
    table = spark.createDataFrame(list(searched.items()), "query_text string, users bigint")
    got = {r.query_text: tuple(r)[1:] for r in suggestions.spelling_suggestions(table).collect()}
    long = {q: n for q, n in searched.items() if len(q) >= 3}
    popular = [q for q, n in long.items() if n >= 10]
    want = {}
    for q, n in long.items():
        near = [(-long[p], p.encode(), p) for p in popular if long[p] >= 10 * n and one_edit(p, q)]
        if near:
            want[q] = (min(near)[2], n, -min(near)[0])
    assert got == want and got["wether"] == ("weather", 3, 50) and "天气预抱" in got


def test_completions(spark, searched):
    table = spark.createDataFrame(list(searched.items()), "query_text string, users bigint")
    got = sorted(map(tuple, suggestions.query_completions(table).collect()))
    under = defaultdict(list)
    for q, n in searched.items():
        for i in range(1, len(q) + 1):
            under[q[:i]].append((-n, q.encode(), q))
    want = [
        (p, rank, q, -n) for p, own in under.items() if len(p) == 1 or len(under[p[:-1]]) > 1
        for rank, (n, _, q) in enumerate(sorted(own)[:5], 1)
    ]
    assert got == sorted(want)


def every_cut(text: str, words: dict[str, int]) -> tuple[list[str], float]:
    """The best of all cuts of a short text."""
    total, found = 1 + sum(words.values()), []

    def go(rest: str, pieces: list[str], score: float) -> None:
        if not rest:
            found.append((score, pieces))
        for n in range(1, len(rest) + 1):
            piece = rest[:n]
            if piece in words or n == 1 or regex.fullmatch(r"\p{Latin}+|[0-9]+", piece):
                go(rest[n:], [*pieces, piece], score + math.log(words.get(piece, 1) / total))

    pieces, score = [], 0.0
    for part in text.split():
        found.clear()
        go(part, [], 0.0)
        top = max(s for s, _ in found)
        best = max((p for s, p in found if s > top - 1e-9), key=lambda p: [len(x) for x in p])
        pieces, score = pieces + best, score + top
    return pieces, score
