"""The prefix trie and the repair of conversations against brute force.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from logtally.llm import turn_repair
from logtally.llm.prefix_trie import prefix_trie
from logtally.llm.turns import STRETCH
from logtally.session import new_run_dir

SCHEMA = "conv_id bigint, turn bigint, role string, text string, x int, members string"


def table(spark, conversations: dict[int, list[tuple]]):
    rows = [(c, t, r, x, 1, "clash") for c, turns in conversations.items() for t, r, x in turns]
    return spark.createDataFrame(rows, SCHEMA)


def ordered(turns: list[tuple]) -> list[tuple[str, str]]:
    return [(r or "", x or "") for t, r, x in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))]


def digest(parts, separator=",") -> str:
    return hashlib.sha256(separator.join(map(str, parts)).encode()).hexdigest()


def trie_by_hand(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = tuple(ordered(conversations[c]))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (own[0], len(n), members[n[:-1]][0] if n else None, len(own), len(children[n]), leaves[n], saved[n], digest(ends[n]))
        for n, own in members.items()
    )


def branching(seed: int) -> dict[int, list[tuple]]:
    """Conversations that share beginnings of all lengths, with copies and missing values."""
    rng, out = random.Random(seed), {}
    for c in range(60):
        base = out[rng.randrange(c)] if c and rng.random() < 0.8 else []
        keep = base[: rng.randint(0, len(base) + 3)]
        new = [(len(keep) + i, rng.choice(["user", "assistant", None]), rng.choice(["é", "", None, f"text {rng.random()}"])) for i in range(rng.choice([0, 0, 1, 5, 20]))]
        out[c] = keep + new
    out[7] = out[7] + [(None, "user", "without a number"), (3, "user", "twice"), (3, "user", "twice")]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_brute_force(spark, seed):
    conversations = branching(seed)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (3,)], "conv_id bigint")
    got = prefix_trie(table(spark, conversations), new_run_dir(spark, "trie"), ids).collect()
    assert sorted(map(tuple, got)) == trie_by_hand(conversations)


def test_trie_of_a_very_long_conversation(spark):
    long = [(t, "user", str(t % 7)) for t in range(2 * STRETCH + 5)]
    conversations = {1: long, 2: long[:-1] + [(len(long), "user", "other")], 3: long[:3]}
    got = prefix_trie(table(spark, conversations), new_run_dir(spark, "trie")).collect()
    n = len(long)
    by_depth = {(r.conv_id, r.depth): r for r in got}
    assert len(got) == n + 2
    assert by_depth[1, n].parent_conv_id == by_depth[2, n].parent_conv_id == 1
    assert by_depth[1, 3].n_convs == 3 and by_depth[1, 3].n_leaves == 2 and by_depth[1, 3].ends_sha256 == digest([3])
    assert by_depth[1, 0].saved_tokens == 3 + n - 1


def test_empty_tables(spark):
    none = table(spark, {}).select("conv_id", "turn", "role", "text")
    assert prefix_trie(none, new_run_dir(spark, "trie")).count() == 0
    assert turn_repair.repaired_conversations(none, new_run_dir(spark, "repair")).count() == 0


def repair_by_hand(turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, edits and repaired turns, by the best (cost, edits) for each last role."""
    following = {"": ("user", "u"), "s": ("user", "u"), "u": ("assistant", "a"), "a": ("user", "u")}

    def inserted(layer):
        heap, done = [(c, e, last, out) for last, (c, e, out) in layer.items()], {}
        heapq.heapify(heap)
        while heap:
            c, e, last, out = heapq.heappop(heap)
            if last not in done:
                done[last] = (c, e, out)
                role, to = following[last]
                heapq.heappush(heap, (c + 2, e + "I", to, (*out, f"{role}:")))
        return done

    layer, seen, faults = inserted({"": (0, "", ())}), set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        options = defaultdict(list)
        for last, (c, e, out) in layer.items():
            options[last].append((c + 3, e + "D", out))
            if fault in (None, "truncated"):
                extra, (new, to) = fault is not None, following[last]
                options[to].append((c + 2 + extra, e + "R", (*out, f"{new}:{text}")))
                if role[:1] == to:
                    options[to].append((c + extra, e + "K", (*out, f"{role}:{text}")))
                if role[:1] == "s" and not last:
                    options["s"].append((c + extra, e + "K", (*out, f"{role}:{text}")))
        layer = inserted({last: min(o) for last, o in options.items()})
    cost, edits, out = min(layer[last] for last in ("", "a") if last in layer)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return (*faults.values(), illegal, cost, edits, digest(out, "\n"))


def test_repairs_equal_brute_force(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "cut off", "", None, " \t", "ends with é", "Fine?  \n"]
    conversations = {c: [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for t in range(rng.randint(0, 12))] for c in range(150)}
    conversations[200] = [(None, "user", "Hi."), (5, "assistant", "Ho."), (5, "assistant", "Ho."), (9, "user", "x")]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = turn_repair.repaired_conversations(table(spark, conversations), new_run_dir(spark, "repair"), ids).collect()
    gaps = {c: max(n) - min(n) + 1 - len(n) if (n := {t for t, _, _ in turns if t is not None}) else 0 for c, turns in conversations.items()}
    want = [(c, gaps[c], *repair_by_hand(ordered(turns))) for c, turns in conversations.items()]
    assert sorted(map(tuple, got)) == sorted(want)


def test_repaired_turns_are_those_of_the_report(spark):
    rng = random.Random(4)
    conversations = {c: [(t, rng.choice(["user", "assistant", "system"]), f"{rng.random()}") for t in range(6)] for c in range(20)}
    edited = turn_repair.edited_turns(table(spark, conversations), new_run_dir(spark, "repair"))
    turns = defaultdict(list)
    for r in sorted(turn_repair.repaired_turns(edited).collect()):
        turns[r.conv_id].append(f"{r.role}:{r.text}")
    for r in turn_repair.repair_report(edited).collect():
        assert r.repaired_sha256 == digest(turns[r.conv_id], "\n")


def test_prices_stay_exact_in_a_long_conversation():
    initials = "ua" * 3000 + "s" + "au" * 3000
    never = np.zeros(len(initials), bool)
    cost, edits = turn_repair.cheapest_edits(initials, never, never)
    # The system turn in the middle becomes a user's, and an assistant's turn is added at the end.
    assert cost == 4
    assert "".join(e for e, _ in edits) == "K" * 6000 + "R" + "K" * 6000 + "I"
