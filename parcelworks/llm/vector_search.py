"""Exact top-k search by inner product, a block of vectors at a time.

Vectors lie in blocks of neighbouring rows. For each dimension a block knows its
largest and smallest value, so the sum of a query's best case per dimension
bounds every score in the block. A query visits blocks from the highest bound
down, and stops once a bound falls below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize

BLOCK_ROWS = 256
EXACT_DOUBLE = 2.0 ** 53


def quantized(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Turn each component x of ``vector`` into floor(scale * x), in a column ``codes``.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return (vectors.where(F.col(vector).isNotNull() & finite)
            .withColumn("codes", F.transform(vector, lambda x: F.floor(x.cast("double") * scale))))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(i, BLOCK_ROWS)
            codes = part["codes"]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                part["row_no"].to_numpy().astype("<i8").tobytes(), part["vec_id"].to_numpy().astype("<i8").tobytes(),
                codes.value_lengths().to_numpy().astype("<i8").tobytes(), codes.flatten().to_numpy().astype("<i8").tobytes())],
                ["row_nos", "vec_ids", "sizes", "codes"])


def _blocks(table: pa.Table, width: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, ids and matrix of each block; shorter vectors end in zeros."""
    out = []
    for row_nos, vec_ids, sizes, codes in zip(*(table[c].to_pylist() for c in ("row_nos", "vec_ids", "sizes", "codes"))):
        sizes = np.frombuffer(sizes, "<i8")
        matrix = np.zeros((len(sizes), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = np.frombuffer(codes, "<i8")
        out.append((np.frombuffer(row_nos, "<i8"), np.frombuffer(vec_ids, "<i8"), matrix))
    return out


def _searcher(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = ["query_row", "query_id", "vec_id", "row_no", "score"]
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and candidates.num_rows:
            width = max(int(np.frombuffer(x, "<i8").max(initial=0)) for t in (queries, candidates) for x in t["sizes"].to_pylist())
            blocks = _blocks(candidates, width)
            q_rows, q_ids, q = map(np.concatenate, zip(*_blocks(queries, width)))
            high, low = np.array([b[2].max(0) for b in blocks]), np.array([b[2].min(0) for b in blocks])
            largest = float(np.abs(q).max(initial=0)) * float(max(np.abs(high).max(initial=0), np.abs(low).max(initial=0))) * width
            if largest < EXACT_DOUBLE:  # doubles hold every sum exactly, and multiply faster
                q, high, low = q.astype(float), high.astype(float), low.astype(float)
                blocks = [(a, b, m.astype(float)) for a, b, m in blocks]
            bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
            order = np.argsort(-bounds, axis=1, kind="stable")
            best: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3] * len(q)
            active = np.arange(len(q))
            for turn in range(len(blocks)):
                kth = np.array([best[i][0][-1] if len(best[i][0]) == k else -np.inf for i in active])
                active = active[bounds[active, order[active, turn]] >= kth]
                if not len(active):
                    break
                at = order[active, turn]
                for b in np.unique(at):
                    rows, ids, matrix = blocks[b]
                    members = active[at == b]
                    for i, scores in zip(members, q[members] @ matrix.T):
                        others = np.flatnonzero(rows != q_rows[i])
                        s, v, r = (np.concatenate(x) for x in zip(best[i], (scores[others].astype(np.int64), ids[others], rows[others])))
                        top = np.lexsort((r, v, -s))[:k]
                        best[i] = s[top], v[top], r[top]
            found = [(np.full(len(s), q_rows[i]), np.full(len(s), q_ids[i]), v, r, s) for i, (s, v, r) in enumerate(best)]
        return pa.table([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (zip(*found) if found else [()] * 5)], columns)

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, queries_per_task: int = 2_048, vectors_per_task: int = 16_384) -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row.

    ``vectors`` has ``vec_id`` and whole numbers ``codes``; a row without an id
    takes no part. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id. Rows that repeat an id are rows of
    their own. Queries and vectors meet in blocks, each a bounded task.
    """
    rows = materialize(vectors.where("vec_id IS NOT NULL")
                       .select("vec_id", "codes", F.monotonically_increasing_id().alias("row_no"), is_query.alias("is_query")), "search-rows")
    n_vectors, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    vector_groups, query_groups = ceil(n_vectors / vectors_per_task) or 1, ceil(n_queries / queries_per_task) or 1
    blocks = "row_nos binary, vec_ids binary, sizes binary, codes binary"

    def dealt(df: DataFrame, own: str, groups: int, other: str, other_groups: int) -> DataFrame:
        packed = df.select("row_no", "vec_id", "codes").mapInArrow(_pack, blocks)
        return (packed.withColumn(own, F.pmod(F.xxhash64("row_nos"), F.lit(groups)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_groups - 1).cast("long")))))

    queries = dealt(rows.where("is_query"), "query_group", query_groups, "vector_group", vector_groups)
    candidates = dealt(rows, "vector_group", vector_groups, "query_group", query_groups)
    keys = ["query_group", "vector_group"]
    found = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
             .applyInArrow(_searcher(k), "query_row long, query_id long, vec_id long, row_no long, score long"))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row_no")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
