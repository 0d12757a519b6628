"""SentencePiece encoding and decoding of whole texts.

A word is a lattice: its substrings that are pieces of the model. A fold over
the lattice joins neighbours, the best-scored piece first, which is the rule of a
byte-pair model. The vocabulary is small and goes to every task, so texts are
encoded where they are read, and a worker folds a word once however often it
occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.tokens import slices

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MAX_WORDS = 800_000  # words a Python worker remembers before it starts afresh: about 150 bytes each
LONG_WORD = 100


def piece_table(spark: SparkSession, path: str | None = None, name: str = "piece_bpe_32k.model") -> DataFrame:
    """``piece``, ``id``, ``score`` and ``bytes`` of a model; ``path`` defaults to ``name`` in ``$TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((piece, i, None, bytearray([int(piece[3:5], 16)])))
        elif not model.is_control(i) and not model.is_unknown(i):
            rows.append((piece, i, float(model.get_score(i)), bytearray(piece.replace(SPACE, " ").encode())))
    return spark.createDataFrame(rows, "piece string, id int, score double, bytes binary")


class PieceEncoder:
    """Encodes words with the pieces of one model and remembers the ids of those it has met.

    ``costs`` are the pieces' scores with the sign turned, ``ids`` their little-endian 32-bit numbers.
    """

    def __init__(self, costs: dict[str, float], ids: dict[str, bytes], byte_ids: dict[int, bytes], max_words: int = MAX_WORDS):
        self.costs, self.ids, self.byte_ids, self.max_words = costs, ids, byte_ids, max_words
        self.words: dict[str, bytes] = {}

    def parts(self, word: str) -> list[str]:
        """Join neighbours that form a piece, the best-scored first and the leftmost of equals, until none do."""
        if len(word) > LONG_WORD:
            return self._parts_of_long(word)
        cost, parts = self.costs.get, list(word)
        costs = [cost(a + b, inf) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) < inf:
            i = costs.index(best)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], inf)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], inf)
        return parts

    def _parts_of_long(self, word: str) -> list[str]:
        """The same with a heap of possible joins, as searching all neighbours each time would take the square of the length."""
        parts, n = list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        joins = [(self.costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.costs]
        heapify(joins)
        while joins:
            _, i, joined = heappop(joins)
            j = after[i]
            if not parts[i] or j == n or parts[i] + parts[j] != joined:
                continue  # one of the two has been joined with another neighbour
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := parts[left] + parts[right]) in self.costs:
                    heappush(joins, (self.costs[pair], left, pair))
        return [part for part in parts if part]

    def _encode_word(self, word: str) -> bytes:
        parts = self.parts(word)
        try:
            return b"".join(map(self.ids.__getitem__, parts))
        except KeyError:  # a character that is no piece is written as its bytes
            return b"".join(self.ids[part] if part in self.ids else b"".join(map(self.byte_ids.__getitem__, part.encode())) for part in parts)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if len(self.words) > self.max_words:
            self.words = {}
        for word in set(words).difference(self.words):
            self.words[word] = self._encode_word(word)
        return b"".join(map(self.words.__getitem__, words))


def encode(docs: DataFrame, pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the piece ``ids`` of each whole ``text``; a null or empty text has none. Repeated keys stay apart."""
    rows = [(r["piece"], r["score"], r["id"].to_bytes(4, "little"), bytes(r["bytes"])) for r in pieces.collect()]  # one model's vocabulary
    encoder = PieceEncoder({piece: -score for piece, score, _, _ in rows if score is not None},
                           {piece: i for piece, score, i, _ in rows if score is not None},
                           {data[0]: i for _, score, i, data in rows if score is None})
    shared = docs.sparkSession.sparkContext.broadcast(encoder)  # a Python worker keeps it, and the words it knows, from task to task

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(map(encoder.encode, part["text"].to_pylist()))
                ends = np.cumsum([0, *(len(x) // 4 for x in found)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part["key"], lists], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(ids, f"`{key}` {kind}, ids array<int>")


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``text``, the text that ``ids`` stand for."""
    size = pieces.agg(F.max("id")).first()[0] + 1
    by_id = {r["id"]: bytes(r["bytes"]).hex() for r in pieces.select("id", "bytes").collect()}  # one model's vocabulary
    table = F.split(F.lit(",".join(by_id.get(i, "") for i in range(size))), ",")
    return (encoded.withColumn("piece_bytes", table)
            .withColumn("text", F.expr("substring(decode(unhex(array_join(transform(ids, i -> piece_bytes[i]), '')), 'UTF-8'), 2)")).drop("piece_bytes"))
