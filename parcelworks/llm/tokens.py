"""Token ids of whole texts with a byte-level BPE tokenizer.

Tokenizing is the costliest step of every job that needs ids, and most words of
a corpus repeat. The encoder therefore splits a text at single spaces, where a
byte-level BPE never merges across, and remembers the ids of each word. Words
it hasn't met are encoded in long strings; the byte lengths of the tokens tell
where each word ends. Those strings go through ``tiktoken``, which applies the
same merges in less than half the time; all else goes through ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words a Python worker remembers before it starts afresh: about 200 bytes each.
MAX_WORDS = 800_000
WORDS_PER_STRING = 2_000
# How a byte-level BPE cuts text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The bytes and id of every token of a byte-level BPE tokenizer, whose JSON text writes each byte as one character."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in json.loads(definition)["model"]["vocab"].items() if byte_of.keys() >= set(token)}


class TokenEncoder:
    """Turns texts into token ids, as bytes of little-endian unsigned 32-bit numbers.

    ``definition`` is the JSON text of a byte-level BPE tokenizer without a
    normalizer and without a prefix space, whose ids follow the order of its
    merges. Special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        ranks = merge_ranks(definition)
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.word_encoding = Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.max_words = max_words
        self.words: dict[str, bytes | None] = {}  # the word after a space; None: its spaces don't stand alone

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        alone = []
        for word in words:
            if word and word == word.strip():
                alone.append(word)
            else:
                self.words[word] = None
        for i in range(0, len(alone), WORDS_PER_STRING):
            part = alone[i:i + WORDS_PER_STRING]
            joined = " " + " ".join(part)
            ids = self.word_encoding.encode_to_numpy(joined, disallowed_special=()).astype("<u4").tobytes()
            token_ends = np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")])
            word_ends = np.flatnonzero(np.frombuffer((joined + " ").encode(), np.uint8) == ord(" "))[1:]
            cuts = (4 * (np.searchsorted(token_ends, word_ends) + 1)).tolist()
            self.words.update(zip(part, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, texts: list[str]) -> list[bytes]:
        first, rest = [], []
        for text in texts:
            head, *tail = text.split(" ")
            first.append(head)
            rest.append(tail)
        unseen = set().union(*rest).difference(self.words)
        if len(self.words) + len(unseen) > self.max_words:
            self.words = {}
            unseen = set().union(*rest)
        self._learn(list(unseen))
        heads = self._encode_whole(first)
        whole = [i for i, (head, tail) in enumerate(zip(first, rest)) if tail and (not head or head[-1].isspace())]
        out = []
        for i, tail in enumerate(rest):
            try:
                out.append(heads[i] + b"".join(map(self.words.__getitem__, tail)))
            except TypeError:  # a None: runs of white space need their neighbours
                out.append(b"")
                whole.append(i)
        for i, ids in zip(whole, self._encode_whole([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TokenEncoder:
    """One encoder for all tasks of a Python worker."""
    return TokenEncoder(definition)


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's JSON text; ``path`` defaults to ``name`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the values of ``column`` in each part take about ``max_bytes`` at most."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def encode_batches(batches: Iterator[pa.RecordBatch], definition: str, end_id: int | None = 0) -> Iterator[pa.RecordBatch]:
    """``key`` and ``ids`` for batches of ``key`` and ``text``, a few texts at a time; for use inside a task."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    encoder = _encoder(definition)
    for batch in batches:
        for part in slices(batch, "text"):
            ids = [x + end for x in encoder.encode(part["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(ids, pa.binary())], ["key", "ids"])


def with_token_ids(docs: DataFrame, tokenizer: str, end_id: int | None = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of each row: its whole text's token ids as little-endian unsigned 32-bit numbers.

    A null text counts as empty; ``end_id`` follows each text. Other columns are
    dropped. Rows keep their order and partitions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a few MB, whatever the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in encode_batches(batches, shared.value, end_id):
            yield part.rename_columns([key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(encode, f"`{key}` {kind}, ids binary"))
