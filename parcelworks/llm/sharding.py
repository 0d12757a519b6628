"""Shards that each hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash. A row's fractional rank,
its place over its source's size, spreads every source evenly from 0 to 1, so
the order by fractional rank interleaves the sources in proportion, and any
equal cut of it has the mixture of the whole.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize

MAX_SLICES = 100_000


def _number(rows: DataFrame, group: list[str], slice_of: Column, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by slice, then ``order``) and ``total`` within each group.

    Slices keep one large group from being sorted by a single task: only the
    slices' counts are summed up in order.
    """
    sliced = rows.withColumn("slice", slice_of)
    counts = sliced.groupBy(*group, "slice").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*(F.col(g).alias(f"{g}_of") for g in group), F.col("slice").alias("slice_of"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    same = F.col("slice") == F.col("slice_of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"{g}_of"))
    within = Window.partitionBy(*group, "slice").orderBy(*order)
    return (sliced.withColumn("place", F.row_number().over(within) - 1).join(counts, same)
            .withColumn("place", F.col("place") + F.col("before"))
            .drop("slice", "slice_of", "before", *(f"{g}_of" for g in group)))


def interleaved_shards(docs: DataFrame, shards: int, identity: list[str], source: str = "source", seed: int = 0,
                       slice_rows: int = 1_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in it, from 0) to every row of ``docs``.

    Shard sizes differ by one row at most. ``identity`` names the columns that
    tell rows apart; rows equal in them are interchangeable. A null source is a
    source of its own. Columns called ``shard`` or ``slot`` are replaced.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")))
    key = F.xxhash64(F.lit(seed), *identity)
    rows = materialize(docs.select(kept.alias("row"), F.col(source).alias("source"), key.alias("key"),
                                   F.struct(*identity).alias("identity")), "shard-rows")
    n = rows.count()
    slices = min(MAX_SLICES, ceil(n / slice_rows) or 1)
    ranked = _number(rows, ["source"], F.pmod("key", F.lit(slices)), ["key", "identity"])
    ranked = materialize(ranked.withColumn("fraction", (2 * F.col("place") + 1) / (2 * F.col("total"))).drop("place", "total"), "shard-ranks")
    placed = _number(ranked, [], F.floor(F.col("fraction") * slices), ["fraction", "source", "key", "identity"])
    shard = F.expr(f"place * {shards} div {max(n, 1)}")
    first = F.expr(f"(shard * {max(n, 1)} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; rows lie in order of their slots within each file."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
