"""Near duplicates by Jaccard similarity of word shingles, with vertical partitioning.

All shingles have one global order, rare ones first. It's cut into fragments, and
so is every document's set. The overlap of two documents is counted in each
fragment on its own and summed per pair.

Two sets can only be similar if they share a shingle among the first few of
each in the global order. Documents that share such a shingle form a bucket.
First, each document is compared with one other only, the likeliest partner among
a few members of its buckets. A few such turns join most groups of copies. In the
end all pairs whose members are still in different groups are compared.
Links within a group couldn't change it, so none that matters is missed.

Whole sets are large, so two documents first compare parities: each set has a row of
one or two bits a shingle, and every shingle flips one bit. Two sets differ in at
least as many shingles as their rows do in bits. Only texts whose pair passes are read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize
from parcelworks.llm.components import connected_components
from parcelworks.llm.scratch import Scratch
from parcelworks.llm.tokens import slices

SLOT_BITS = 20  # the frequency sketch has a million counters, whatever the corpus
PIECES = 64
FRAGMENTS = 4
TEXT_SLOTS = 1 << 22  # bounds what is sent to all tasks to find texts again
REPRESENTATIVES = 4  # members of a bucket that the rest may choose a partner from
BLOCK_BYTES = 1 << 20


_BASE, _MIX = 0x2545F4914F6CDD1D, np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_WEIGHTS = np.array([xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)  # A-Z weigh as a-z
_WEIGHTS[_SPACE] = 0


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``data``: the sum of its bytes' weights, each times a power of its place in the word."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    ends = np.append(starts[1:], len(data))
    while i < len(starts):  # blocks of words bound the memory that long texts take
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        size = max(BLOCK_BYTES, 1 << int(ends[j - 1] - begin - 1).bit_length())
        places = starts[i:j] - begin
        weights = _WEIGHTS[data[begin:ends[j - 1]]]
        weights *= _powers(_BASE, size)[:len(weights)]
        hashes[i:j] = np.add.reduceat(weights, places) * _powers(pow(_BASE, -1, 1 << 64), size)[places]
        i = j
    return hashes


def _mixed(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words."""
    n = len(hashes) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed ^= hashes[i:i + n]
        mixed *= _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Only A-Z are lower-cased, and only ASCII white space parts words. A text
    with fewer words than ``width`` is one shingle; a null has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]]
    places = places - places[0]
    blank = _SPACE[data]
    after_blank = np.concatenate([[True], blank])
    after_blank[places] = True
    starts = np.flatnonzero(after_blank[:-1] & ~blank)
    words = _word_hashes(data, starts)
    shingles = _mixed(words, width) if len(words) >= width else words[:0]
    rows = np.searchsorted(starts, places).tolist()
    for first, end in zip(rows, rows[1:]):
        if end - first >= width:
            found = np.sort(shingles[first:end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield _mixed(words[first:end], end - first) if end > first else words[:0]


def frequency_sketch(docs: DataFrame, width: int, scratch: Scratch) -> np.ndarray:
    """How many shingles of all documents fall on each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for found in shingle_sets(part["text"], width):
                    np.add.at(counts, found >> np.uint64(64 - SLOT_BITS), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES)), pa.array([x.tobytes() for x in np.split(counts, PIECES)])], ["piece", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in rows["counts"])
        return pa.table({"piece": rows["piece"][:1], "counts": [total.tobytes()]})

    rows = scratch.write(docs.select("text").mapInArrow(count, "piece long, counts binary")
                         .groupBy("piece").applyInArrow(add, "piece long, counts binary"), "frequencies").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)]) if rows else np.zeros(1 << SLOT_BITS, np.int64)


def set_number(found: np.ndarray) -> int:
    """A 64-bit number that equal sets share."""
    return int.from_bytes(hashlib.md5(found.tobytes()).digest()[:8], "little", signed=True)


class GlobalOrder:
    """The order of all shingles, rare ones first, and where it's cut into fragments."""

    def __init__(self, docs: DataFrame, width: int, scratch: Scratch):
        sketch = frequency_sketch(docs, width, scratch)
        ordered = np.sort(sketch)
        mass = np.cumsum(ordered)
        pivots = ordered[np.minimum(np.searchsorted(mass, mass[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS), len(ordered) - 1)]
        self.width, self.shared = width, docs.sparkSession.sparkContext.broadcast((sketch, pivots))

    def sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """Each text's shingles in order, how often their counters were hit, and the set's number."""
        counts, _ = self.shared.value
        for found in shingle_sets(texts, self.width):
            often = counts[found >> np.uint64(64 - SLOT_BITS)]
            order = np.argsort(often, kind="stable")
            yield found[order].view(np.int64), often[order], set_number(found) if len(found) else None


def parity_row(found: np.ndarray) -> np.ndarray:
    """One or two bits a shingle, as 64-bit numbers: whether an odd number of shingles falls on each bit.

    The number of bits is a power of two, so a longer row folds to the length of a shorter one.
    """
    bits = max(64, 1 << max(len(found) - 1, 0).bit_length())
    return np.packbits(np.bincount(found & (bits - 1), minlength=bits).astype(np.uint8) & 1).view(np.int64)


def set_prefixes(docs: DataFrame, key: str, order: GlobalOrder, percent: int) -> DataFrame:
    """``key``, ``n`` (shingles), ``set_id``, ``text_hash``, ``prefix`` and ``parity`` of each document.

    The prefix holds the first shingles, of which two similar sets must share one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, ids, prefixes, parities = [], [], [], []
                for found, _, set_id in order.sets(part["text"]):
                    n = len(found)
                    sizes.append(n)
                    ids.append(set_id)
                    prefixes.append(found[:n - (n * percent + 99) // 100 + 1])
                    parities.append(parity_row(found))
                ends = np.cumsum([0, *map(len, prefixes)])
                prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))
                parity = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parities)]), pa.int32()), pa.array(np.concatenate(parities)))
                yield pa.RecordBatch.from_arrays([part["key"], part["text_hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), prefix, parity],
                                                 ["key", "text_hash", "n", "set_id", "prefix", "parity"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(cut, f"key {kind}, text_hash long, n long, set_id long, prefix array<long>, parity array<long>"))


def set_segments(texts: DataFrame, order: GlobalOrder) -> DataFrame:
    """``set_id``, ``fragment`` and ``shingles``: every text's whole set, cut into fragments of the global order.

    Equal sets come once from each task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, pivots), done = order.shared.value, set()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, fragments, shingles = [], [], []
                for found, often, set_id in order.sets(part["text"]):
                    if set_id in done:
                        continue
                    done.add(set_id)
                    for i, piece in enumerate(np.split(found, np.searchsorted(often, pivots, "left"))):
                        if len(piece):
                            ids.append(set_id)
                            fragments.append(i)
                            shingles.append(piece)
                if ids:
                    ends = np.cumsum([0, *map(len, shingles)])
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(fragments, pa.int32()),
                                                      pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(shingles)))],
                                                     ["set_id", "fragment", "shingles"])

    return texts.select("text").mapInArrow(cut, "set_id long, fragment int, shingles array<long>")


def _close_pairs(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs that can still reach ``percent`` by the parities of their sets, with the hashes ``ta`` and ``tb`` of their texts."""
    both = (pairs.join(profiles.toDF("a", "ta", "parity_a"), "a").join(profiles.toDF("b", "tb", "parity_b"), "b")
            .withColumn("width", F.least(F.size("parity_a"), F.size("parity_b"))))
    folded = ("aggregate(sequence(1, size({0}), width), array_repeat(0L, width), (sum, at) -> zip_with(sum, slice({0}, at, width), (x, y) -> x ^ y))")
    both = both.withColumn("apart", F.expr(f"aggregate(zip_with({folded.format('parity_a')}, {folded.format('parity_b')}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"))
    return both.where(f"100 * (na + nb - apart) >= {percent} * (na + nb + apart)").select("a", "b", "na", "nb", "ta", "tb")


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of all members of ``pairs``, and a few others.

    The slots of their hashes are sent to the texts, which therefore aren't
    shuffled. Another text in one of the slots only adds a set that nothing asks for.
    """
    slot = F.pmod("text_hash", F.lit(TEXT_SLOTS)).alias("slot")
    slots = pairs.select(F.explode(F.array("ta", "tb")).alias("text_hash")).select(slot).distinct()
    return docs.select("text", F.xxhash64("text").alias("text_hash")).select("text", slot).join(F.broadcast(slots), "slot", "left_semi")


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` (with sizes ``na``, ``nb``) that reach ``percent``; overlaps are counted per fragment, then summed.

    Pairs go to the segments first, so that only segments of paired sets are
    shuffled where the pairs are few.
    """
    wanted = pairs.withColumn("set_id", F.explode(F.array("a", "b")))
    return (wanted.join(segments, "set_id").repartition("a", "b").groupBy("a", "b", "na", "nb", "fragment")
            .agg(F.collect_list("shingles").alias("both")).where("size(both) = 2")
            .groupBy("a", "b", "na", "nb").agg(F.sum(F.expr("size(array_intersect(both[0], both[1]))")).alias("common"))
            .where(f"100 * common >= {percent} * (na + nb - common)").select("a", "b"))


def _likeliest_partners(met: DataFrame) -> DataFrame:
    """For each ``a`` the ``b`` that it meets in most buckets, so there are no more pairs than sets."""
    partner = F.max(F.struct(F.col("met"), "b", "nb")).alias("partner")
    return (met.select("a", "na", "b", "nb").repartition("a").groupBy("a", "na", "b", "nb").agg(F.count("*").alias("met"))
            .groupBy("a", "na").agg(partner).select("a", F.col("partner.b").alias("b"), "na", F.col("partner.nb").alias("nb")))


def _one_way(pairs: DataFrame) -> DataFrame:
    """Pairs of ``_close_pairs``, once where two sets have chosen each other."""
    swap = F.col("a") > F.col("b")
    return pairs.select(*(F.when(swap, F.col(y)).otherwise(F.col(x)).alias(x) for x, y in (("a", "b"), ("b", "a"), ("na", "nb"), ("nb", "na"), ("ta", "tb"), ("tb", "ta")))).distinct()


def _possible_pairs(met: DataFrame, percent: int) -> DataFrame:
    """The pairs that can still reach ``percent``, given all buckets where they meet.

    Up to the last shingle that both prefixes share, the two sets have only the
    shared ones in common; after it, at most what is left of the smaller rest.
    """
    pairs = met.groupBy("a", "b", "na", "nb").agg(F.count("*").alias("met"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
    most = F.col("met") + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) - 1
    return pairs.where(100 * most >= percent * (F.col("na") + F.col("nb") - most)).select("a", "b", "na", "nb")


def _pairs_left(placed: DataFrame) -> int:
    """How many pairs of members of different components all buckets hold."""
    parts = placed.groupBy("shingle", "component").agg(F.count("*").cast("decimal(19,0)").alias("n"))
    whole = parts.groupBy("shingle").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("within"))
    return int(whole.agg(F.sum(F.expr("(all * all - within) / 2"))).first()[0] or 0)


def similar_groups(docs: DataFrame, key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Rows link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent``; the component is the smallest ``key``
    reachable by links. A shorter text is one shingle. A text without words has
    an empty set and links with nothing.
    """
    scratch = Scratch(docs.sparkSession, "similar-groups")
    order = GlobalOrder(docs, width, scratch)
    sets = scratch.write(set_prefixes(docs, key, order, percent), "prefixes")
    distinct = sets.where("n > 0").groupBy("set_id").agg(F.any_value("n").alias("n"), F.any_value("prefix").alias("prefix"))
    # In a bucket sorted by size, a set has a possible partner if one of its neighbours is close enough in size.
    by_size = Window.partitionBy("shingle").orderBy("n", "set_id")
    close = F.coalesce(100 * F.lag("n").over(by_size) >= percent * F.col("n"), F.lit(False)) | F.coalesce(100 * F.col("n") >= percent * F.lead("n").over(by_size), F.lit(False))
    members = scratch.write(distinct.select("set_id", "n", F.posexplode("prefix").alias("at", "shingle"))
                            .withColumn("close", close).where("close").drop("close"), "shared-shingles")
    # A row per set takes its component in each turn; its shingles follow as a list no longer than its prefix.
    shared = members.groupBy("set_id").agg(F.any_value("n").alias("n"), F.collect_list(F.struct("at", "shingle")).alias("shared"))
    profiles = sets.where("n > 0").groupBy("set_id").agg(F.min("text_hash").alias("text_hash"), F.any_value("parity").alias("parity"))
    partnered = scratch.write(shared.join(profiles, "set_id"), "partnered-sets")
    profiles = partnered.select("set_id", "text_hash", "parity")
    # Sizes must be close, and what follows the first shared shingle must suffice.
    possible = (f"100 * least(na, nb) >= {percent} * greatest(na, nb) AND "
                f"100 * least(na - pa, nb - pb) >= {percent} * (na + nb - least(na - pa, nb - pb))")
    groups, placed, turn = None, members.withColumn("component", F.col("set_id")), 0
    before, left = None, _pairs_left(placed)
    while left:
        a = placed.select("shingle", F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("at").alias("pa"), F.col("component").alias("ca"))
        # Turns with one partner go on while they pay. Pairs are small until their texts are read.
        compare_all = left <= 2 * members.count() or before is not None and 2 * left > before
        if compare_all:
            pairs = _possible_pairs(a.join(a.toDF("shingle", "b", "nb", "pb", "cb"), "shingle").where("ca < cb").where(possible), percent)
        else:
            draw = F.xxhash64(F.lit(turn), "set_id")
            # The earlier the shared shingle stands in a set, the more of the set can still be shared.
            member, slot = F.struct("at", draw.alias("draw"), F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb")), F.pmod(draw, F.lit(REPRESENTATIVES))
            b = (placed.groupBy("shingle").agg(F.array_compact(F.array(*(F.min(F.when(slot == i, member)) for i in range(REPRESENTATIVES)))).alias("some"))
                 .select("shingle", F.inline("some")).select("shingle", "b", "nb", F.col("at").alias("pb"), "cb"))
            pairs = _likeliest_partners(a.join(b, "shingle").where("ca != cb").where(possible))
        pairs = _close_pairs(pairs, profiles, percent)
        pairs = scratch.write(pairs if compare_all else _one_way(pairs), "pairs")
        segments = set_segments(_texts_of(pairs, docs), order).repartition("set_id").dropDuplicates(["set_id", "fragment"])
        found = scratch.write(_similar(pairs, segments, percent), "similar")
        scratch.drop(pairs)
        links = found if groups is None else found.unionByName(groups.toDF("a", "b"))
        groups = connected_components(links)
        if compare_all:
            break
        placed = (partnered.join(groups, F.col("set_id") == F.col("node"), "left")
                  .select("set_id", "n", F.coalesce("component", "set_id").alias("component"), F.inline("shared")))
        split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
        placed = scratch.write(placed.join(split, "shingle"), "split-buckets")
        before, left, turn = left, _pairs_left(placed), turn + 1
    if groups is None:
        groups = members.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)
    group = F.coalesce("component", "set_id")
    placed = scratch.write(sets.select("key", "n", "set_id").join(groups, F.col("set_id") == F.col("node"), "left").select("key", "n", group.alias("member_of")), "placed")
    scratch.drop(sets)
    smallest = placed.where("member_of IS NOT NULL").groupBy(F.col("member_of").alias("of")).agg(F.min("key").alias("smallest"), F.count("*").alias("size")).where("size > 1")
    return (placed.join(smallest, F.col("member_of") == F.col("of"), "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id")))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the first row of each group stays, and rows without words stay.

    The numbered rows are written once, as numbers given anew by another read
    could differ.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    numbered = materialize(docs.select(row, F.monotonically_increasing_id().alias("row_no")), "numbered-rows")
    groups = similar_groups(numbered.select("row_no", "row.text"), "row_no", width, percent)
    extra = materialize(groups.where("row_no != component_id").select("row_no"), "near-duplicates")
    return numbered.join(extra, "row_no", "left_anti").select("row.*")
