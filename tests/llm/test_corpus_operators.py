"""The corpus operators against brute force, the tokenizer library and exact round trips.

All texts are made up for the tests; personal data in them belongs to nobody.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import (
    disclosure,
    divergence,
    embeddings,
    id_files,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_counts,
)
from logtally.llm.encoding import default_tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words int, label string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "a"]
    rare = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(4, 9)))
    return " ".join(rng.choice(common) if rng.random() < 0.4 else rare() for _ in range(n)) + "."


def rows() -> list[tuple]:
    base = prose(1, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [
        base, base, " ".join(edited), prose(2, 200), "a line\nof text\na line\n \n", None, "", "", " \n\t ",
        "x" * 50_000, prose(3, 6000), "Released under the MIT License.\nCC BY, all rights reserved",
        "THIS IS!! LOUD!! " * 30, "write to anna.b@mail.example or +49 30 1234567 from 10.0.0.1, 4111 1111 1111 1111",
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 é😀 q@x.org", "<|endoftext|> it's İ ſ   日本 語",
    ]
    return [(i, t, "en" if i % 3 else None, "made", None if t is None else len(t), 7, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "run")


@pytest.fixture(scope="module")
def coded():
    """The ids of every text by the library itself, with the end id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows()}


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_divergence_counts_and_verdicts(docs):
    got = {r.doc_id: r for r in divergence.judged_documents(docs, divergence.language_references(docs)).collect()}
    for key, text, *_ in rows():
        assert tuple(got[key])[1:7] == plain_counts(text)
    assert got[0].kept and got[3].kept and not got[12].kept and not got[5].kept


def test_divergence_rejects_junk_that_passes_the_counts(spark):
    natural = [(i, prose(i, 150), "en") for i in range(60)]
    junk = [(100, " ".join(w + "***" for w in prose(100, 150).split()), "en"), (101, " | ".join(prose(5, 900).replace("the", "").split()[:200]), "en")]
    docs = spark.createDataFrame(natural + junk, "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.kept for r in divergence.judged_documents(docs, divergence.language_references(docs)).collect()}
    assert all(kept[i] for i in range(60)) and not kept[100]


def test_js_distance(spark):
    from pyspark.sql import functions as F

    array = lambda *v: F.array(*map(F.lit, v))
    one, same = spark.range(1).select(
        divergence.js_distance(array(1.0, 0.0), array(0.0, 1.0)), divergence.js_distance(array(0.5, 0.5), array(0.5, 0.5))
    ).first()
    assert one == pytest.approx(1) and same == 0


def test_license_scan_equals_all_comparisons(spark, folder):
    rng = random.Random(4)
    vocabulary = sorted({w for _, t in licenses.TEMPLATES for w in t.split()}) + ["other", "Words"]
    made = ["\n".join(" ".join(rng.sample(rng.choice(licenses.TEMPLATES)[1].split() + vocabulary[:3], k=rng.randint(2, 8))) for _ in range(4)) for _ in range(80)]
    texts = [*enumerate([*made, *[t.upper() for _, t in licenses.TEMPLATES], None, "", "All rights  reserved; cc-by CC.BY"])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    for r in licenses.scanned_documents(docs, folder).collect():
        text = (texts[r.doc_id][1] or "").lower()
        words, labels, score = split(text), set(), 0.0
        for label, template in licenses.TEMPLATES:
            t, length = set(template.split()), 2 * len(template.split())
            best = max(len(t & set(words[i : i + length])) for i in range(max(len(words), 1)))
            if best >= math.ceil(licenses.CONTAINMENT * len(t) - 1e-9):
                labels.add(label)
                score = max(score, best / len(t))
        at = [(i, v) for p, v in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        base = {v for _, v in at}
        starts = [i for i, _ in at]
        assert tuple(r)[1:] == (
            len(words), len(at), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if at else score,
        )


def test_license_notices_run_across_lines(spark, folder):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not",
    }
    scattered = " ".join(f"{w} {prose(i, 40)}" for i, w in enumerate("this is free and software released into the public domain".split()))
    texts = [*[f"{prose(i, 50)}\n{t}\n{prose(i + 9, 50)}" for i, t in enumerate(notices.values())], scattered]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scanned_documents(docs, folder).collect()}
    assert [got[i] for i in range(5)] == [*notices, ""]


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_plain_patterns(docs, folder):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    got = {r.doc_id: r for r in disclosure.personal_data(docs.filter("length(text) < 40000 or text is null"), folder).collect()}
    for key, row in got.items():
        found = []
        for k, pattern in enumerate(patterns):
            for m in re.finditer(pattern, rows()[key][1] or ""):
                digits = re.sub("[^0-9]", "", m[0])
                good = (True, k == 1 and max(map(int, m[0].split("."))) < 256, 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)[k]
                if good:
                    found.append((m.start(), k, m.end()))
        text = ",".join(f"{disclosure.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
        assert tuple(row)[1:5] == tuple(sum(f[1] == k for f in found) for k in range(4))
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest() and row.spans == text


def test_terms_that_disclose_a_value_are_hidden(spark, folder):
    texts = [f"{prose(i, 12)} Captain Zorblax ask z@q.example {prose(i + 50, 12)}" for i in range(6)]
    texts += [f"{prose(i, 30)} captain of the ship" for i in range(100, 140)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in disclosure.sanitised_documents(docs, folder).collect()}
    assert "Zorblax" not in out[0] and "[EMAIL]" in out[0] and "[NAME]" in out[0]
    assert out[20] == texts[20]


def test_a_value_repeated_in_one_document_is_no_evidence(spark, folder):
    long = " ".join(f"{prose(i, 15)} Zorblax z@q.example {prose(i + 50, 15)}" for i in range(5))
    texts = [long, f"{prose(90, 30)} Zorblax", *[prose(i, 30) for i in range(100, 140)]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in disclosure.sanitised_documents(docs, folder).collect()}
    assert out == dict(enumerate([long.replace("z@q.example", "[EMAIL]"), *texts[1:]]))


def test_terms_far_from_a_value_are_hidden(spark, folder):
    footer = "Questions about this report and all others before it are answered by the office at z@q.example on every day of the week but Sunday, as ever."
    passage = f"{prose(800, 20)} Quuxly {prose(801, 20)} q@q.example {prose(802, 40)}"
    texts = [f"Report by Zorblax\n{prose(i, 60)}\n{footer}" for i in range(6)]
    texts += [f"{prose(i, 30)} {passage} {prose(i + 50, 30)}" for i in range(200, 206)]
    texts += [f"{prose(i, 30)} report by {footer.replace('z@q.example', 'night')}" for i in range(300, 340)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in disclosure.sanitised_documents(docs, folder).collect()}
    assert all(out[i] == texts[i].replace("Zorblax", "[NAME]").replace("z@q.example", "[EMAIL]") for i in range(6))
    # Copies of one passage are no evidence.
    assert all(out[i] == texts[i].replace("q@q.example", "[EMAIL]") for i in range(6, len(texts)))


def test_terms_near_a_value_only_sometimes_are_hidden(spark, folder):
    texts = [f"Zorblax {prose(i, 1 if i < 3 else 60)} z@q.example {prose(i + 50, 20)}" for i in range(23)]
    docs = spark.createDataFrame([*enumerate([*texts, *[prose(i, 9) for i in range(100, 900)]])], "doc_id bigint, text string")
    out = disclosure.sanitised_documents(docs, folder).filter("doc_id < 23").collect()
    assert all(r.text.startswith("[NAME] ") for r in out)


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = random.Random(3)
    for _ in range(60):
        vocabulary = {"<unk>": 0.0} | {f"<0x{i:02X}>": -50.0 for i in range(256)} | {"▁": -float(rng.randint(1, 3))}
        vocabulary |= {rng.choice("ab▁") + "".join(rng.choices("ab", k=rng.randint(0, 3))): -float(rng.randint(1, 4)) for _ in range(8)}
        library = Tokenizer(models.Unigram([*vocabulary.items()], 0, True))
        library.pre_tokenizer = pre_tokenizers.Metaspace()
        texts = ["", " ", *["".join(rng.choices("abc é\n", k=rng.randint(0, 12))) for _ in range(30)]]
        got = token_counts.PieceCounter([*vocabulary.items()]).count(pa.array(texts, pa.large_string()))
        assert got.tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_documents(docs):
    file = default_tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, file).collect()}
    assert got[5] == got[6] == 0 and got[0] == got[1] > 0 and len(got) == len(rows())


def test_id_files_round_trip(docs, folder, coded):
    blocks = id_files.write_ids(docs, folder, default_tokenizer_file())
    start, expected = 0, []
    for key in sorted(coded):
        expected.append((key, start, len(coded[key]), zlib.crc32(coded[key].tobytes())))
        start += len(coded[key])
    assert sorted(tuple(r) for r in id_files.read_documents(blocks).collect()) == expected
    found = {r.doc_id: r.ids for r in id_files.fetch_ids(blocks, [0, 5, 10, 999]).collect()}
    assert found == {k: coded[k].tolist() for k in (0, 5, 10)}


def test_id_files_with_repeated_and_missing_keys(spark, folder):
    docs = spark.createDataFrame([(4, "one"), (4, "two words"), (None, "none"), (9, None)], "doc_id bigint, text string")
    got = id_files.read_documents(id_files.write_ids(docs, folder, default_tokenizer_file())).collect()
    assert Counter(r.doc_id for r in got) == {4: 2, None: 1, 9: 1}
    assert sorted((r.start, r.n_tokens) for r in got) == [(0, 2), (2, 2), (4, 3), (7, 1)]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    assert sorted(id_files.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_packing_is_gapless_and_whole(docs, folder, coded):
    sequences: dict[int, list] = {}
    whole: dict[int, list] = {}
    for r in packing.packed_documents(docs, folder, default_tokenizer_file()).collect():
        assert r.ids_crc32 == zlib.crc32(coded[r.doc_id][r.start : r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in (*map(sorted, sequences.values()), *[[p[1:] for p in sorted(w)] for w in whole.values()]):
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 4096
    assert {k: sum(n for *_, n in w) for k, w in whole.items()} == {k: len(v) for k, v in coded.items()}


def test_two_smaller_pieces_replace_one():
    # Greedy alone fills 6 + 3 of 10; taking 3 out again makes room for 2 + 2.
    sequence, _ = packing.pack_lengths(np.array([6, 3, 2, 2]), 10)
    assert max(np.bincount(sequence, [6, 3, 2, 2])) == 10


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, by the textbook table."""
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for k, y in enumerate(b):
            row.append(above[k] + 1 if x == y else max(row[k], above[k + 1]))
        above = row
    return above[-1]


def edited_texts() -> list[str | None]:
    """Copies with ever more scattered edits, moved or missing passages, and unrelated texts."""
    rng = random.Random(7)
    base = prose(9, 120).split(" ")
    texts = [None, "", "", "too short", "too short", " ".join(base)]
    for _ in range(45):
        copy = list(base)
        for _ in range(rng.randint(0, 20)):
            copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=6))
        if rng.random() < 0.2:
            at, size = rng.randrange(60), rng.randint(5, 30)
            passage, copy = copy[at : at + size], copy[:at] + copy[at + size :]
            copy += passage if rng.random() < 0.5 else []
        texts.append(" ".join(copy))
    return texts + [prose(i, 80) for i in range(200, 220)]


def test_near_duplicates_equal_exact_components(spark, folder):
    texts = edited_texts()
    words = [(t or "").split() for t in texts]
    near = {(i, i) for i in range(len(texts))}
    for i, a in enumerate(words):
        for j, b in enumerate(words[:i]):
            common = common_words(a, b) if a and b else 0
            if texts[i] is not None and texts[i] == texts[j] or common and common >= 0.8 * (len(a) + len(b) - common):
                near |= {(i, j), (j, i)}
    assert len(near) > 500
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in near:
            label[i] = min(label[i], label[j])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs, folder).collect()}
    assert [got[i] for i in range(len(texts))] == label


def test_aligned_words_find_nearly_all_similar_pairs():
    texts = [t for t in edited_texts() if t]
    hashes = near_duplicates.word_hashes(pa.array(texts))
    found = wanted = agree = 0
    for i, a in enumerate(texts):
        for j in range(i):
            common = common_words(a.split(), texts[j].split())
            near = common >= 0.8 * (len(a.split()) + len(texts[j].split()) - common)
            got = near_duplicates.similar(hashes[i], hashes[j])
            assert near or not got
            wanted, found = wanted + near, found + got
            one, other = (near_duplicates.sketches(near_duplicates.shingles(hashes[k], near_duplicates.SKETCH_WORDS)) for k in (i, j))
            agree += near and bool((one == other).any())
    assert wanted > 200 and found >= 0.99 * wanted and agree >= 0.95 * wanted


def test_embedding_links_equal_all_products(spark, folder):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    vectors = [(centres[i % 12] + rng.normal(size=24) * rng.choice([0.05, 0.2, 0.3])).astype(np.float32).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, vectors[0][:5]]
    rows_ = [*enumerate(vectors + odd + [vectors[0]])]
    docs = spark.createDataFrame(rows_, "vec_id bigint, embedding array<float>")
    usable = [*range(300), 307]
    m = np.array([rows_[i][1] for i in usable], float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= 0.95
    label = np.array(usable)
    for _ in usable:
        label = np.where(near, label, 999).min(axis=1)
    expected = {i: (0, i) for i in range(308)} | {i: (int(near[k].sum()) - 1, int(label[k])) for k, i in enumerate(usable)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_vectors(docs, folder, tile=50).collect()}
    assert got == expected


def test_quality_is_learned(spark):
    texts = [(i, prose(i, 60) if i % 3 else " ".join(w + "%%" for w in prose(i, 60).split())) for i in range(600)]
    docs = spark.createDataFrame([*texts, (9999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id bigint, quality int")
    scored = quality.scored_documents(docs, quality.learn_quality(docs, labels)).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.98 * len(held) and len(held) > 100
    assert all(0 <= r.score <= 1 for r in scored)
    none = quality.scored_documents(docs, quality.learn_quality(docs, labels.limit(0)))
    assert {r.score for r in none.collect()} == {0.5}


def test_mixing_meets_its_targets(spark, folder):
    # Insults made up for the test mark one domain.
    texts = [(i, prose(i, 80) + (" idiot moron" if i % 5 == 0 else "")) for i in range(500)]
    docs = spark.createDataFrame([*texts, (700, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int")
    file, targets = default_tokenizer_file(), {"plain": 0.9, "toxic": 0.1}
    got = mixing.mixing_rates(docs, labels, folder, file, targets).collect()
    total = sum(r.n_tokens for r in got)
    for name, share in targets.items():
        assert sum(r.rate * r.n_tokens * r[f"p_{name}"] for r in got) == pytest.approx(share * total, rel=0.01)
    kept = {r.doc_id for r in mixing.thinned_documents(docs, labels, folder + "2", file).collect()}
    assert kept >= {i for i in range(500) if i % 5} and len(kept) < 480


@pytest.mark.parametrize("name", ["odd", "none"])
def test_every_operator_runs_on_odd_and_empty_tables(spark, name, odd_tables, tmp_path):
    docs = spark.read.parquet(os.path.join(odd_tables, "documents.parquet")).limit(200)
    labels = spark.read.parquet(os.path.join(odd_tables, "labels.parquet"))
    vectors = spark.read.parquet(os.path.join(odd_tables, "embeddings.parquet"))
    if name == "none":
        docs, labels, vectors = docs.limit(0), labels.limit(0), vectors.limit(0)
    file, at = default_tokenizer_file(), iter(range(99))
    folder = lambda: str(tmp_path / str(next(at)))
    n = docs.count()
    per_document = [
        divergence.judged_documents(docs, divergence.language_references(docs)), licenses.scanned_documents(docs, folder()),
        disclosure.personal_data(docs, folder()), token_counts.token_counts(docs, default_tokenizer_file("piece_bpe_32k.model")),
        mixing.mixing_rates(docs, labels, folder(), file), id_files.read_documents(id_files.write_ids(docs, folder(), file)),
        near_duplicates.near_duplicates(docs, folder()), quality.scored_documents(docs, quality.learn_quality(docs, labels)),
    ]
    assert [df.count() for df in per_document] == [n] * len(per_document)
    assert packing.packed_documents(docs, folder(), file).count() >= n
    assert embeddings.linked_vectors(vectors, folder()).count() == vectors.count()


def test_disclosing_terms_equal_brute_force(spark, folder):
    rng = random.Random(11)
    people = [(f"user{k}@mail.example", f"Secretname{k}") for k in range(6)]
    texts = []
    for i in range(120):
        mail, name = people[i % 6]
        words = prose(500 + i, 40).split(" ")
        if i % 3 == 0:
            words.insert(rng.randrange(40), mail.upper() if i % 2 else mail)
            words.insert(rng.randrange(40), name)
        elif rng.random() < 0.1:
            words.insert(3, people[3][1])
        texts.append(" ".join(words))
    n, term, mail = len(texts), re.compile(r"[^\W_]{3,}"), re.compile(r"[a-z0-9]+@mail\.example")
    held = [set(term.findall(t.lower())) for t in texts]
    values = [set(mail.findall(t.lower())) for t in texts]
    want = set()
    for v in set().union(*values):
        with_value = [i for i in range(n) if v in values[i]]
        for t in set().union(*(held[i] for i in with_value)) if len(with_value) >= 3 else ():
            together = sum(t in held[i] for i in with_value)
            with_term = sum(t in h for h in held)
            if together >= 3 and math.log(together * n / len(with_value) / with_term) / math.log(n / len(with_value)) >= 0.9:
                want.add(t)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = docs.withColumn("spans", disclosure.value_spans(docs.text))
    got = {r.term for r in disclosure.disclosing_terms(found, folder, 0.9, 3).select("term").distinct().collect()}
    assert got == want and any(t.startswith("secretname") for t in want)


def test_personal_data_in_very_long_texts(spark, folder):
    numbers = " x ".join(map(str, range(10, 50_000)))
    addresses = " ".join(f"10.0.{i // 250}.{i % 250} seen" for i in range(1_500))
    cards = ", ".join(["4111 1111 1111 1111"] * 1_500)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([numbers, *[addresses] * 4, cards])], "doc_id bigint, text string")
    docs.write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    got = {r.doc_id: (r.n_ip, r.n_card) for r in disclosure.personal_data(docs, f"{folder}/a").collect()}
    assert got == {0: (0, 0), **dict.fromkeys(range(1, 5), (1500, 0)), 5: (0, 1500)}
    clean = {r.doc_id: r.text for r in disclosure.sanitised_documents(docs, f"{folder}/b").collect()}
    assert clean[0] == numbers and clean[5] == ", ".join(["[CARD]"] * 1_500)
    assert clean[1].startswith("[IP] ") and "10.0" not in clean[1]


def test_training_sequences_hold_the_tokenizers_ids(spark, docs, coded, folder):
    got = packing.training_sequences(docs, folder, default_tokenizer_file()).collect()
    pieces, sequences = {}, {}
    for r in got:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, {})[r.start] = r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    whole = {i: [x for _, part in sorted(p.items()) for x in part] for i, p in pieces.items()}
    assert whole == {i: ids.tolist() for i, ids in coded.items()}
    for own in sequences.values():
        ends = np.cumsum([0, *[n for _, n in sorted(own)]])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= packing.SEQUENCE_TOKENS
