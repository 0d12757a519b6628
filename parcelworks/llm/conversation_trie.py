"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are dealt into shards of few ids. Each shard keeps its turns as
vertical bitmaps: for every position and turn, the set of conversations that have
it there. A depth-first search intersects a node's conversations with the next
position's bitmaps, which yields its children, their sizes, and who ends there.
The nodes of all shards are then added up by path.

A path is named by the exclusive or of a 128-bit hash per position and turn.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.scratch import Scratch

SHARD_CONVERSATIONS = 4_096  # ids per shard, which is also the length of its bitmaps
SHARD_DEPTH = 256            # positions per shard: a longer conversation goes on in another one
PATH = ["a", "b"]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, the path up to each turn, the hash of the turn alone, its ``words`` and whether it's the ``last``.

    Turns follow ``turn``, null first; equal ones are ordered by a hash of their content.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(F.lit(0), role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
                          F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = hashed.select("conv_id", "words", "turn", "x", "y", F.row_number().over(order).alias("depth"), F.lead("x").over(order).isNull().alias("last"))
    own = placed.select("*", F.xxhash64("depth", "x", "y").alias("turn_a"), F.xxhash64("y", "depth", "x").alias("turn_b"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return own.select("conv_id", "depth", *(F.bit_xor(f"turn_{c}").over(so_far).alias(c) for c in PATH), "turn_a", "turn_b", "words", "last")


def _search_shard(rows: pa.Table) -> pa.Table:
    """The trie nodes of one shard: path, parent's path, size, smallest conversation, and those that end there."""
    depths, words, last = (rows[c].to_pylist() for c in ("depth", "words", "last"))
    paths, turns = (list(zip(rows[a].to_pylist(), rows[b].to_pylist())) for a, b in (("a", "b"), ("turn_a", "turn_b")))
    ids, bits = np.unique(rows["conv_id"].to_numpy(), return_inverse=True)
    ids, bits = ids.tolist(), bits.tolist()
    first = min(depths)
    bitmaps: dict[tuple, int] = defaultdict(int)            # (depth, turn) -> conversations
    turn_of: dict[int, dict[int, int]] = defaultdict(dict)  # depth -> conversation -> row
    ended: dict[int, int] = defaultdict(int)                # depth -> conversations that end there
    tops: dict[tuple, int] = defaultdict(int)               # path before the shard's first position -> conversations
    for row, (depth, bit) in enumerate(zip(depths, bits)):
        bitmaps[depth, turns[row]] |= 1 << bit
        turn_of[depth][bit] = row
        if last[row]:
            ended[depth] |= 1 << bit
        if depth == first:
            tops[paths[row][0] ^ turns[row][0], paths[row][1] ^ turns[row][1]] |= 1 << bit
    out = []
    stack = [(first, path, members) for path, members in tops.items()]
    while stack:
        depth, parent, left = stack.pop()
        at = turn_of[depth]
        while left:
            smallest = (left & -left).bit_length() - 1
            row = at[smallest]
            members = left & bitmaps[depth, turns[row]]
            left &= ~members
            here = members & ended[depth]
            out.append((depth, *paths[row], *parent, words[row], members.bit_count(), ids[smallest], [ids[i] for i in _members(here)]))
            if members != here and depth + 1 in turn_of:
                stack.append((depth + 1, paths[row], members & ~here))
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), NODE.types)], schema=NODE)


NODE = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("parent_a", pa.int64()), ("parent_b", pa.int64()),
                  ("words", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.list_(pa.int64()))])


def _members(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each path, whose lists arrive in order; only a running digest is kept."""
    path = digest = None
    for batch in batches:
        done = []
        for a, b, ends in zip(*(batch[c].to_pylist() for c in ("a", "b", "ends"))):
            text = ",".join(map(str, ends)).encode()
            if path == (a, b):
                digest.update(b"," + text)
                continue
            if path:
                done.append((*path, digest.hexdigest()))
            path, digest = (a, b), hashlib.sha256(text)
        yield _digest_rows(done)
    if path:
        yield _digest_rows([(*path, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest of the ``n_convs`` conversations with the opening,
    ``depth`` its number of turns, ``parent_conv_id`` the ``conv_id`` of the opening
    one turn shorter. ``n_children`` counts the openings one turn longer,
    ``n_leaves`` those in the subtree that nothing continues. ``saved_tokens`` is how
    many words the subtree needn't repeat if each opening is stored once.
    ``ends_sha256`` is the digest of the comma-joined ids, in ascending order, of the
    conversations that end here.

    The root is the empty opening. ``conversations`` may list further ``conv_id``
    without any turn. Rows without ``conv_id`` are ignored, a null role or text is
    empty, other columns don't matter. Without conversations there are no rows.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    placed = scratch.write(conversation_paths(turns.where("conv_id IS NOT NULL")), "paths")
    spoken = placed.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    starts = spoken
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(spoken, "conv_id", "left_anti")
        starts = spoken.unionByName(silent.select("conv_id", F.lit(True).alias("last")))
    zero = [F.lit(0).cast("long").alias(c) for c in ("a", "b", "turn_a", "turn_b", "words")]
    rows = placed.unionByName(starts.select("conv_id", F.lit(0).alias("depth"), *zero, "last"))
    shard = F.floor(F.col("conv_id") / SHARD_CONVERSATIONS)
    parts = scratch.write(rows.groupBy(shard.alias("shard"), F.floor(F.col("depth") / SHARD_DEPTH).alias("block"))
                          .applyInArrow(_search_shard, "depth int, a long, b long, parent_a long, parent_b long, words long, n_convs long, conv_id long, ends array<long>"), "shard-nodes")
    nodes = parts.groupBy("depth", *PATH).agg(F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.max("words").alias("words"),
                                              F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    # Ids grow with the shards, so the lists of a path follow each other in the order of their first ids.
    ends = (parts.where("size(ends) > 0").select(*PATH, "ends").repartition(*PATH).sortWithinPartitions(*PATH, F.col("ends")[0])
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))
    parents = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = scratch.write(nodes.join(parents, PATH, "left").join(ends, PATH, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "nodes")
    # Each node is charged to one conversation, the smallest with its path. What a conversation is charged from a
    # depth on lies in the subtree of its node at that depth, so subtrees add up over their conversations.
    charges = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    subtrees = (rows.select("conv_id", "depth", *PATH).join(charges, ["conv_id", "depth"], "left")
                .select(*PATH, F.sum("saved").over(deeper).alias("saved"), F.sum("leaf").over(deeper).alias("leaves"))
                .groupBy(*PATH).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))
    above = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    parent = reduce(lambda x, y: x & y, (F.when(nodes.depth > 0, nodes[c]) == above[c] for c in ("parent_a", "parent_b")))
    return (nodes.join(subtrees, PATH).join(above, parent, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
