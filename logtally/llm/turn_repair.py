"""Repair of conversations so that user and assistant take turns.

A repaired conversation has no turn, or an optional system turn and then one or more pairs
of a user's and an assistant's turn. Turns can be kept, given another role, deleted or
inserted, each at a cost, and the cheapest such edits are wanted.

The edits of a conversation form a lattice: a node is a number of turns read and the role
that has to follow, an arc is an edit with its whole cost. The auction algorithm finds the
cheapest way to the end. A path starts at a node and looks at the best arc that leaves its
last node, counting the price of the node it leads to. If the last node's price is lower
than that, it rises to it and the path gives the node up; else the path goes on along
the arc, until it meets a node whose price is final. Started from every node, the last
ones first, this leaves at each node the cost of its cheapest way to the end. Then the
cheapest edits are just the arcs whose cost is the difference of the prices at their ends,
and of those the alphabetically first is followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.storage import stored
from logtally.llm.turns import placed_turns

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Keeping a turn that breaks off costs so much more.
TRUNCATED = 1

#: What came last: nothing, the system, a user or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, and what has come last then.
NEXT = [("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER)]
ROLES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\x0b\f\r"


def lattice_arcs(initials: str, unfit: np.ndarray, truncated: np.ndarray) -> list[list[tuple[str, str, int, int]]]:
    """The arcs (edit, initial of the turn it leaves, cost, next node) from each node.

    Node ``4 * i + last`` has read i turns; the node after all these is the end. The arcs
    of a node are in alphabetical order of their edits.
    """
    n = len(initials)
    arcs: list[list[tuple[str, str, int, int]]] = []
    for i in range(n + 1):
        for last in range(4):
            role, after = NEXT[last]
            own = [(INSERT, role, COSTS[INSERT], 4 * i + after)]
            if i < n:
                own.insert(0, (DELETE, "-", COSTS[DELETE], 4 * i + 4 + last))
                if not unfit[i]:
                    extra = TRUNCATED * int(truncated[i])
                    if initials[i] == role:
                        own.append((KEEP, role, COSTS[KEEP] + extra, 4 * i + 4 + after))
                    elif initials[i] == "s" and last == NOTHING:
                        own.append((KEEP, "s", COSTS[KEEP] + extra, 4 * i + 4 + SYSTEM))
                    own.append((REROLE, role, COSTS[REROLE] + extra, 4 * i + 4 + after))
            elif last in (NOTHING, ASSISTANT):
                own.insert(0, ("", "", 0, 4 * n + 4))
            arcs.append(own)
    arcs.append([])
    return arcs


def auction_prices(arcs: list[list[tuple[str, str, int, int]]]) -> list[int]:
    """The cost of the cheapest way from each node to the last one."""
    price = [0] * len(arcs)
    final = [False] * len(arcs)
    final[-1] = True
    for start in range(len(arcs) - 2, -1, -1):
        path = [start]
        while not final[path[-1]]:
            node = path[-1]
            best, ahead = min((cost + price[to], to) for _, _, cost, to in arcs[node])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(ahead)
        for node in path:
            final[node] = True
    return price


def cheapest_edits(initials: str, unfit: np.ndarray, truncated: np.ndarray) -> tuple[int, list[tuple[str, str]]]:
    """The least cost, and for each turn its edits and the initials of the turns they leave.

    Insertions belong to the turn that follows them, those at the end to the last turn.
    """
    arcs = lattice_arcs(initials, unfit, truncated)
    price = auction_prices(arcs)
    node, edits = 0, [["", ""]]
    while arcs[node]:
        edit, role, _, to = next(a for a in arcs[node] if price[node] == a[2] + price[a[3]])
        edits[-1][0] += edit
        edits[-1][1] += role
        if to // 4 > node // 4:
            edits.append(["", ""])
        node = to
    rest = edits[len(initials)]
    edits[len(initials) - 1][0] += rest[0]
    edits[len(initials) - 1][1] += rest[1]
    return price[0], [(e, r) for e, r in edits[: len(initials)]]


def _edits(turns: DataFrame) -> DataFrame:
    """conv_id, at, duplicate, edits, speakers and cost (with the first turn, else 0) of every turn.

    A conversation is solved in one task from a few bytes for each turn; texts stay out.
    """

    def solve(rows: pa.Table) -> pa.Table:
        said = rows["said"].to_numpy()
        _, first = np.unique(said, return_index=True)
        duplicate = np.ones(len(said), bool)
        duplicate[first] = False
        blank, truncated = (rows[c].to_numpy() for c in ("blank", "truncated"))
        # A role without any letter can't be kept.
        initials = "".join(r or "-" for r in rows["initial"].to_pylist())
        cost, edits = cheapest_edits(initials, blank | duplicate, truncated)
        columns = [duplicate, [e for e, _ in edits], [r for _, r in edits], [cost] + [0] * (len(edits) - 1)]
        return pa.Table.from_arrays([rows["conv_id"], rows["at"], *map(pa.array, columns)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            ends = [*(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            for start, end in zip([0, *ends], ends):
                if held and end > start and held[-1].column(0)[0] != batch.column(0)[start]:
                    yield from solve(pa.Table.from_batches(held)).to_batches()
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from solve(pa.Table.from_batches(held)).to_batches()

    schema = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("duplicate", pa.bool_()), ("edits", pa.string()), ("speakers", pa.string()), ("cost", pa.int64())])
    slim = turns.select("conv_id", "at", F.xxhash64("role", "text").alias("said"), "blank", "truncated", F.substring("role", 1, 1).alias("initial"))
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        run, "conv_id bigint, at bigint, duplicate boolean, edits string, speakers string, cost bigint"
    )


def edited_turns(conversations: DataFrame, folder: str) -> DataFrame:
    """All turns in order with their faults and the cheapest edits that repair the whole.

    conv_id, at, turn, role, text, fault, edits (D, I, K, R; one letter each), speakers (the
    initial of the turn that each edit leaves) and cost (of the conversation, at its first
    turn). A turn's fault is the first of: blank; duplicate, the conversation has a turn of
    equal role and text before it; truncated, its last character but for blanks ends no sentence.

    Turns are ordered as by ``placed_turns``. ``folder`` receives the intermediate tables.
    """
    ship_package(conversations.sparkSession)
    bare = F.rtrim("text", F.lit(BLANKS))
    turns = stored(
        placed_turns(conversations).withColumns({"blank": bare == "", "truncated": (bare != "") & ~F.right(bare, F.lit(1)).isin(*".!?")}),
        f"{folder}/turns",
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("duplicate"), "duplicate").when(F.col("truncated"), "truncated")
    return turns.join(stored(_edits(turns), f"{folder}/edits"), ["conv_id", "at"]).select(
        "conv_id", "at", "turn", "role", "text", fault.alias("fault"), "edits", "speakers", "cost"
    )


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text; inserted texts are empty."""
    each = edited.select("conv_id", "at", "role", "text", "speakers", F.posexplode(F.split("edits", "")).alias("k", "edit")).filter("edit NOT IN ('', 'D')")
    speaker = F.substring("speakers", F.col("k") + 1, F.lit(1))
    role = F.when(F.col("edit") == KEEP, F.col("role")).when(speaker == "u", "user").otherwise("assistant")
    order = Window.partitionBy("conv_id").orderBy("at", "k")
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
    return each.select("conv_id", (F.row_number().over(order) - 1).alias("turn"), role.alias("role"), text.alias("text"))


def repair_report(edited: DataFrame) -> DataFrame:
    """What was found and done in each conversation of ``edited_turns``.

    conv_id, blank, duplicate, truncated (turns with that fault), illegal (neighbouring turns
    whose roles may not follow each other), cost, audit (all edits in order) and
    repaired_sha256 (of the repaired turns, written as role:text, one on a line).
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, previous, sha, audit = {}, "", None, []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != now.get("conv_id"):
                    if now:
                        done.append(now | {"audit": "".join(audit), "repaired_sha256": sha.hexdigest()})
                    now = dict.fromkeys(schema.names, 0) | {"conv_id": row["conv_id"]}
                    previous, sha, audit, parted = None, hashlib.sha256(), [], ""
                if row["fault"]:
                    now[row["fault"]] += 1
                initial = row["role"][:1]
                now["illegal"] += previous is not None and previous + initial not in ("su", "ua", "au")
                previous = initial
                now["cost"] += row["cost"]
                audit.append(row["edits"])
                for edit, speaker in zip(row["edits"], row["speakers"]):
                    if edit != DELETE:
                        role = row["role"] if edit == KEEP else ROLES[speaker]
                        text = "" if edit == INSERT else row["text"]
                        sha.update(f"{parted}{role}:{text}".encode())
                        parted = "\n"
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([now | {"audit": "".join(audit), "repaired_sha256": sha.hexdigest()}], schema=schema)

    numbers = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([*[(c, pa.int64()) for c in numbers], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    ordered = edited.select("conv_id", "at", "role", "text", "fault", "edits", "speakers", "cost").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return ordered.mapInArrow(report, ", ".join([*[f"{c} bigint" for c in numbers], "audit string", "repaired_sha256 string"]))


def turn_gaps(conversations: DataFrame) -> DataFrame:
    """conv_id and gaps: turn numbers that are missing between the first and the last of it."""
    each = conversations.select("conv_id", "turn").distinct()
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return each.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def repaired_conversations(conversations: DataFrame, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """``repair_report`` with ``turn_gaps`` for all conversations (conv_id, turn, role, text).

    ``ids`` may name further conversations; they have no turns, so nothing is found in them.
    A missing role or text is empty, and a turn with an empty role is never kept as it is.
    """
    report = repair_report(edited_turns(conversations, folder)).join(turn_gaps(conversations), "conv_id")
    if ids is not None:
        report = ids.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(report, "conv_id", "left")
    zero = F.lit(0).cast("long")
    return report.select(
        "conv_id", *[F.coalesce(c, zero).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
