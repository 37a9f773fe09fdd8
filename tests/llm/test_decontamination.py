"""Benchmark passages in documents against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from logtally.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {small: capital for capital, small in LOWER.items()}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def by_hand(documents, benchmark) -> list[tuple]:
    windows = defaultdict(set)
    for item, text in benchmark:
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w and item is not None else 0):
            windows[tuple(w[k : k + n])].add(str(item))
    out = []
    for doc_id, text in documents:
        w, hit, items = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        out.append((doc_id, len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("aeinrstÉß日", k=rng.randint(1, 7))) for _ in range(n))
    items = [prose(40) for _ in range(12)]
    benchmark = [*enumerate(items), (3, items[3]), (50, items[0] + " " + items[1]), (51, "Three short words"), (52, "..."), (53, None), (None, prose(20))]
    documents = [
        (0, prose(30) + ", " + items[2].translate(UPPER) + "! " + prose(30)), (1, items[0].replace(" ", "\n-- ")), (2, None), (3, ""), (4, "?!"),
        (5, "three. SHORT words and three short"), (6, items[4] + items[5]), (7, prose(20_000) + " " + items[6] + " " + prose(20_000)),
        (8, " ".join(items[7].split()[:9])), (9, " ".join(items[7].split()[5:15])), (9, prose(50)), (None, items[8]), (10, "x" * 200_000 + " " + items[9]),
        *[(100 + i, prose(100)) for i in range(50)],
    ]
    return documents, benchmark


def test_hits_equal_brute_force(spark, texts):
    documents, benchmark = texts
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in documents], "doc_id bigint, text string, n_words int, items string")
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    got = sorted((tuple(r) for r in decontamination.contamination(docs, items).collect()), key=str)
    assert got == by_hand(documents, benchmark)
    # The same in several parts.
    parts = decontamination.benchmark_hits(docs, items, part_characters=300)
    whole = decontamination.benchmark_hits(docs, items)
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def test_passages_are_cut_out_and_clean_texts_stay(spark, texts):
    documents, benchmark = texts
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in documents], "doc_id bigint, text string, n_words int, items string")
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    dirty = {r.doc_id for r in decontamination.contamination(docs, items).filter("contaminated").collect()}
    clean = decontamination.decontaminated_documents(docs, items)
    assert clean.columns == docs.columns
    assert not decontamination.contamination(clean, items).filter("contaminated").count()
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert all(kept[i] == t for i, t in documents if i not in dirty and i != 9)
    first = documents[0][1]
    assert kept[0] == first[: first.index(",") + 2] + first[first.index("!") :]
    assert 1 not in kept


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contamination(*none).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert decontamination.contamination(some, none[1]).first().contaminated is False
