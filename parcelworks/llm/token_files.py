"""Token ids in files of directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that have one, and so on. A
bitmap per level marks the ids that go on, and a directory counts the marks
before every 512th position. So any token is read on its own: its chunk on level
0, then by rank its place on level 1, without decoding a block.

A file holds whole documents: their ids and starts, then the levels. Files are
written with Spark's text writer, one value per file, as it passes raw bytes
through to any file system; it ends a file with a line feed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize
from parcelworks.llm.scratch import setting
from parcelworks.llm.tokens import encode_batches

MAGIC = b"DACTOKEN"
HEADER = struct.Struct("<8sQQQ")  # magic, documents, ids, levels
RANK_STEP = 512
TOKENS_PER_FILE = 4_000_000
# Texts go to a Python worker in batches of rows; this bounds what a batch takes, there and in the JVM.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def write_codes(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One file's bytes; ``ids`` has each document's ids as little-endian unsigned 32-bit numbers."""
    values = np.frombuffer(b"".join(ids), "<u4")
    levels, rest = [], values
    while True:
        more = rest > 255
        ranks = np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype="<u8")) if len(more) else np.zeros(0, "<u8")
        levels += [struct.pack("<Q", len(rest)), rest.astype("u1").tobytes(), np.packbits(more, bitorder="little").tobytes(),
                   np.concatenate([[0], ranks]).astype("<u8").tobytes()]
        if not more.any():
            break
        rest = rest[more]
        rest >>= 8
    starts = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("<u8")
    known = np.array([x is not None for x in doc_ids], "u1")
    return b"".join([HEADER.pack(MAGIC, len(ids), len(values), len(levels) // 4), known.tobytes(),
                     np.array([x or 0 for x in doc_ids], "<i8").tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Reads a file's bytes, which may be a memory map; nothing is decoded until it's asked for."""

    def __init__(self, data: bytes | memoryview):
        self.data, self.at = data, HEADER.size
        magic, n_docs, self.n_tokens, n_levels = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        known, ids = self._take("u1", n_docs), self._take("<i8", n_docs)
        self.doc_ids = [int(x) if k else None for k, x in zip(known, ids)]
        self.starts = self._take("<u8", n_docs + 1).astype(np.int64)
        self.levels = []
        for _ in range(n_levels):
            n = int(self._take("<u8", 1)[0])
            self.levels.append((self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u8", -(-n // RANK_STEP) + 1)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.data, kind, n, self.at)
        self.at += out.nbytes
        return out

    def __getitem__(self, i: int) -> int:
        """The id at position ``i`` of the file, from one byte per level."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not marks[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(marks, ranks, i)
        return value

    @staticmethod
    def _rank(marks: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """How many marks stand before position ``i``."""
        begin = i // RANK_STEP
        bits = int.from_bytes(marks[begin * RANK_STEP // 8:(i >> 3) + 1].tobytes(), "little")
        return int(ranks[begin]) + (bits & (1 << i - begin * RANK_STEP) - 1).bit_count()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        out = np.zeros(stop - start, "<u4")
        where = slice(None)
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            if start == stop:
                break
            out[where] |= chunks[start:stop].astype("<u4") << 8 * level
            more = np.unpackbits(marks[start >> 3:(stop + 7) >> 3], bitorder="little")[start & 7:][:stop - start].astype(bool)
            where = np.flatnonzero(more) if level == 0 else where[more]
            start = self._rank(marks, ranks, start)
            stop = start + len(where)
        return out


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, tokens_per_file: int = TOKENS_PER_FILE) -> None:
    """Write the token ids of all ``docs`` to files in ``path``, in ascending order of ``doc_id``.

    A null text counts as empty; each document ends with ``end_id``. A null
    ``doc_id`` comes first; repeated ones stay side by side. A file has about
    ``tokens_per_file`` ids, or one longer document. Texts are encoded and packed
    in one pass, so a task needs one Python worker and holds the ids of one file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a few MB, whatever the corpus

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, size = [], [], 0
        for batch in encode_batches(batches, shared.value, end_id):
            for doc_id, x in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if ids and size + len(x) > 4 * tokens_per_file:
                    yield pa.RecordBatch.from_arrays([pa.array([write_codes(doc_ids, ids)], pa.binary())], ["data"])
                    doc_ids, ids, size = [], [], 0
                doc_ids.append(doc_id)
                ids.append(x)
                size += len(x)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([write_codes(doc_ids, ids)], pa.binary())], ["data"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with setting(docs.sparkSession, BATCH_LIMIT, str(BATCH_BYTES)):
        (ordered.select(F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(files, "data binary")
         .select(F.col("data").cast("string"))
         .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files of ``path``: ``file``, ``doc_id``, ``start`` within the file, ``n_tokens`` and ``ids``."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["file"], batch["content"]):
                file = TokenFile(data.as_buffer())
                spans = list(zip(file.starts[:-1].tolist(), file.starts[1:].tolist()))
                for i in range(0, len(spans), 1000):
                    part = spans[i:i + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(part)), pa.array(file.doc_ids[i:i + 1000], pa.int64()), pa.array([a for a, _ in part]),
                         pa.array([b - a for a, b in part]), pa.array([file.read(a, b).tobytes() for a, b in part], pa.binary())],
                        ["file", "doc_id", "start", "n_tokens", "ids"])

    return (spark.read.format("binaryFile").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
            .mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, ids binary"))


def document_starts(tokens: DataFrame) -> DataFrame:
    """Turn starts within a file into starts within the whole corpus.

    ``tokens`` has rows of ``read_token_files``; the files' totals, one row per
    file, are summed up in the order in which the files were written.
    """
    part, number = (F.regexp_extract("file", p, 1).cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\.[^-]*$"))
    before = Window.orderBy(part, number).rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return tokens.join(files, "file").withColumn("start", F.col("start") + F.col("before")).drop("before", "file")


def token_file_digest(docs: DataFrame, tokenizer: str, path: str) -> DataFrame:
    """Write ``docs`` to token files in ``path``, read them back, and return each document's place and checksum."""
    write_token_files(docs, tokenizer, path)
    read = read_token_files(docs.sparkSession, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return document_starts(materialize(read, "token-digest")).select("doc_id", "start", "n_tokens", "ids_crc32")
