"""The trie of all beginnings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. Training or serving such conversations together needs each shared
beginning only once.

Conversations are first compared in blocks of ``BLOCK_TURNS`` turns. Conversations that
agree on all blocks up to some point form one strand there, which is one row however many
copies it stands for. Single turns are compared only inside blocks where strands with the
same beginning part ways, and there each strand once.

A beginning is known by a fingerprint: the exclusive or of one 128-bit hash for each turn
and its place. So the fingerprint of a long conversation is put together from stretches.

Totals over subtrees need no walk up the trie. Each node belongs to its member with the
smallest id, so the nodes of one conversation are the lower end of its path, its branch. Below
a node lie the branches of all its members, less what its own conversation has above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.storage import stored
from logtally.llm.turns import STRETCH, placed_turns, with_earlier

BLOCK_TURNS = 8

#: What tells a node from others.
NODE = ["depth", "x", "y"]


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there.

    Ids pass through in order and are never held together, so a node where very many
    copies end takes time but no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        done: list[tuple] = []
        for batch in batches:
            for *key, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if key == node:
                    sha.update(b",%d" % conv_id)
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)
            done.clear()
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, sha.hexdigest())))], schema=schema)

    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digest, "depth bigint, x bigint, y bigint, ends_sha256 string")


def prefix_trie(conversations: DataFrame, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over conversations (conv_id, turn, role, text).

    conv_id (the smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, the node included), saved_tokens (over the
    subtree, the bytes of each node's last text for every member but one) and ends_sha256
    (of the comma-joined ids of the members that end there). The root stands for no turn.

    ``ids`` may name further conversations, which have no turns and end in the root.
    Turns are ordered as by ``placed_turns``; repeated rows are turns of their own. Without
    any conversation there is no node. ``folder`` receives the intermediate tables.
    """
    ship_package(conversations.sparkSession)
    turn_hash = [F.xxhash64("at", "role", "text").alias("x"), F.xxhash64("text", "role", F.col("at") + F.lit(1 << 40)).alias("y")]
    turns = stored(
        placed_turns(conversations).select(
            "conv_id", "at", F.floor(F.col("at") / BLOCK_TURNS).alias("block"), *turn_hash, F.octet_length("text").cast("long").alias("bytes")
        ),
        f"{folder}/turns",
    )
    own = turns.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    begun = with_earlier(own, F.floor(F.col("block") / STRETCH), [F.col("block")], F.bit_xor, _xor, {"start_x": F.col("x"), "start_y": F.col("y")})
    strand = ["block", "start_x", "start_y", "x", "y"]
    blocks = stored(begun, f"{folder}/blocks")
    strands = stored(blocks.groupBy(*strand).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("members")), f"{folder}/strands")

    # The turns of each strand, read from one conversation.
    parting = strands.groupBy("block", "start_x", "start_y").agg((F.count(F.lit(1)) > 1).alias("parts"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("at")
    before, after = so_far.rowsBetween(Window.unboundedPreceding, -1), so_far.rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    steps = stored(
        turns.withColumnsRenamed({"x": "own_x", "y": "own_y"})
        .join(strands.withColumnsRenamed({"x": "strand_x", "y": "strand_y"}), ["conv_id", "block"])
        .join(parting, ["block", "start_x", "start_y"])
        .select(
            "conv_id", "members", "parts", "bytes", "block", "start_x", "start_y", "strand_x", "strand_y",
            (F.col("at") + 1).alias("depth"),
            *[_xor(F.col(f"start_{c}"), F.bit_xor(f"own_{c}").over(after)).alias(c) for c in "xy"],
            *[_xor(F.col(f"start_{c}"), F.coalesce(F.bit_xor(f"own_{c}").over(before), zero)).alias(f"parent_{c}") for c in "xy"],
        ),
        f"{folder}/steps",
    )
    columns = [*NODE, "parent_x", "parent_y", "bytes", "conv_id", "members"]
    grouped = steps.filter("parts").groupBy(*columns[:6]).agg(F.min("conv_id").alias("conv_id"), F.sum("members").alias("members"))
    known = turns.select("conv_id").union(ids.select("conv_id").filter("conv_id IS NOT NULL")) if ids is not None else turns.select("conv_id")
    known = stored(known.distinct(), f"{folder}/conversations")
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("members")).filter("members > 0").select(
        *[zero.alias(c) for c in NODE], *[F.lit(None).cast("long").alias(c) for c in ("parent_x", "parent_y")], zero.alias("bytes"), "conv_id", "members"
    )
    nodes = stored(steps.filter("NOT parts").select(*columns).union(grouped).union(root), f"{folder}/nodes")

    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y")]
    children = nodes.filter("depth > 0").select(*parent).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    family = stored(
        nodes.join(children, NODE, "left").join(parents, ["depth", "parent_x", "parent_y"], "left").select(
            *NODE, "conv_id", "parent_conv_id", F.col("members").alias("n_convs"), F.coalesce("n_children", zero).alias("n_children"),
            ((F.col("members") - 1) * F.col("bytes")).alias("saved"),
        ),
        f"{folder}/family",
    )

    branches = stored(
        family.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves")), f"{folder}/branches"
    )
    sums = [F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves")]
    by_strand = blocks.join(branches, "conv_id").groupBy(*strand).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    below = (
        steps.select(*NODE, "block", "start_x", "start_y", "strand_x", "strand_y")
        .join(by_strand.withColumnsRenamed({"x": "strand_x", "y": "strand_y"}), ["block", "start_x", "start_y", "strand_x", "strand_y"])
        .groupBy(*NODE).agg(*sums)
        .union(branches.agg(*sums).select(*[zero.alias(c) for c in NODE], "saved_below", "n_leaves"))
    )
    ends = (
        turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
        .join(known, "conv_id", "right").select("conv_id", *[F.coalesce(c, zero).alias(c) for c in NODE])
    )
    placed = with_earlier(family, F.floor(F.col("depth") / STRETCH), [F.col("depth")], F.sum, lambda a, b: a + b, {"saved_above": F.col("saved")})
    return (
        placed.join(below, NODE).join(stored(_end_digests(ends), f"{folder}/ends"), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
