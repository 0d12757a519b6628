"""Best-fit packing of token sequences, certified by lower bounds.

Documents are dealt at random into groups, and each group is packed by
best-fit decreasing. Dual-feasible functions bound from below how many
sequences any packing of the group needs. Where the packing meets the bound,
it's proven the best one and stays, but for its emptiest sequence. A group with
a gap gives up its emptiest sequences. What the groups gave up is dealt anew
and packed again, in ever fewer groups, until one group holds the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize
from parcelworks.llm.tokens import with_token_ids

ID_BYTES = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's token ids, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Only documents
    longer than ``capacity`` are cut, and only their first piece may be shorter.
    A null or empty text is one piece that holds just the end id.
    """
    n = F.octet_length("ids") / ID_BYTES
    first = F.pmod(F.col("n") - 1, F.lit(capacity)) + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * F.lit(capacity).cast("long"))
    return (with_token_ids(docs, tokenizer, end_id)
            .withColumn("n", n.cast("long"))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / capacity).cast("int") - 1)))
            .withColumn("start", start.cast("long"))
            .withColumn("length", F.when(F.col("piece") == 0, first).otherwise(F.lit(capacity)).cast("long"))
            .selectExpr("doc_id", "piece", "start", "length",
                        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids"))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs at least.

    The best of three kinds of dual-feasible functions: the plain sum; the one
    that raises items over ``capacity - t`` to a whole sequence and drops those
    under ``t``, for every ``t``; and rounding to multiples of ``1 / k``.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    items, mass = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    raised = capacity * (items[-1] - items[capacity - t]) + mass[capacity - t] - mass[t - 1]
    bounds = [-(-int(mass[-1]) // capacity), -(-int(raised.max(initial=0)) // capacity)]
    for k in range(1, 33):
        steps, rest = np.divmod((k + 1) * size, capacity)
        value = np.where(rest == 0, size * k, steps * capacity)  # in units of 1 / (capacity * k)
        bounds.append(-(-int((count * value).sum()) // (capacity * k)))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each item, and how full each sequence is."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    has_room = bytearray(capacity + 1)
    used: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = has_room.find(1, length)
        if room < 0:
            room, to = capacity, len(used)
            used.append(0)
        else:
            to = by_room[room].pop()
            if not by_room[room]:
                has_room[room] = 0
        place[i], offset[i] = to, capacity - room
        used[to] += length
        if room > length:
            by_room[room - length].append(to)
            has_room[room - length] = 1
    return place, offset, np.array(used, np.int64)


def _group_packer(columns: list[str], capacity: int, given_up: float, turn: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one group; ``open`` marks the rows of sequences that it gives up (none if ``given_up`` is 0)."""
    def pack_group(rows: pa.Table) -> pa.Table:
        group = rows["pack_group"][0].as_py()
        lengths = rows["length"].to_numpy().astype(np.int64)
        place, offset, used = best_fit_decreasing(lengths, capacity)
        gap = len(used) - lower_bound(lengths, capacity)
        share = max(1, int(given_up * len(used))) if gap else 1
        is_open = np.zeros(len(used), bool)
        if given_up:
            is_open[np.argsort(used, kind="stable")[:share]] = True
        return (rows.select(columns)
                .append_column("sequence_id", pa.array(place + (group << 24) + (turn << 56)))
                .append_column("offset", pa.array(offset))
                .append_column("open", pa.array(is_open[place])))

    return pack_group


def pack(pieces: DataFrame, capacity: int, group_rows: int = 20_000, given_up: float = 0.25) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Rows of one sequence have its id, any whole number, and lie without gaps
    from offset 0. ``group_rows`` is the size of a group; a group with a gap to
    its lower bound gives up the share ``given_up`` of its sequences. Repeated
    rows are packed one by one; columns called ``sequence_id`` or ``offset`` are
    replaced. An empty input gives an empty result.
    """
    todo = materialize(pieces.drop("sequence_id", "offset"), "pack-pieces")
    columns = todo.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in todo.schema),
                        "sequence_id long", "offset long", "open boolean"])
    groups = max(1, ceil(todo.count() / group_rows))
    done, before, turn = [], None, 0

    while True:
        dealt = todo.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups)))
        packed = materialize(dealt.groupBy("pack_group").applyInArrow(_group_packer(columns, capacity, given_up if groups > 1 else 0, turn), schema), "packed")
        if before is not None and packed.select("sequence_id").distinct().count() >= before.select("sequence_id").distinct().count():
            done.append(before)  # dealing anew has saved nothing
            break
        done.append(packed.where(~F.col("open")))
        before = packed.where("open")
        rows = 0 if groups == 1 else before.count()
        if not rows:
            break
        groups, turn = min(groups - 1, ceil(rows / group_rows)), turn + 1
        todo = before.select(columns)

    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("open")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack the token ids of all ``docs`` into sequences; one row per piece, with its ids.

    Only ``doc_id`` and ``text`` are read. See ``token_pieces`` for the pieces
    and ``pack`` for the places. The ids stay behind while places are sought;
    written piece numbers bring both together.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity).withColumn("piece_no", F.monotonically_increasing_id()), "token-pieces")
    places = pack(pieces.select("piece_no", "length"), capacity).select("piece_no", "sequence_id", "offset")
    return pieces.join(places, "piece_no").drop("piece_no")
