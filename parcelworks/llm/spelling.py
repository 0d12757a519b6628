"""Spelling variants: words one edit apart, grouped under the spelling that is used most.

Words are arranged in a trie of letter counts: the length comes first, then how
many letters of each group in ``LETTER_GROUPS`` the word has. One edit adds at
most one letter to one count and takes at most one from another, so a depth-first
search for all neighbours of a word may spend a surplus and a deficit of one
each. Words at the leaves it reaches are compared letter by letter.

The top levels of the trie cut it into parts of bounded size, and every word
visits the parts that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.scratch import Scratch

# Letters counted together, the frequent ones on their own; all others share the level that the length leaves over.
LETTER_GROUPS = ["e", "n", "i", "a", "t", "r", "o", "s", "h", "l", "dc", "ug", "bm", "pv", "wfk"]
PART_WORDS = 20_000   # a part of the trie is cut further while it holds more words
PAIRS_AT_ONCE = 200_000


def word_occurrences(docs: DataFrame, keep: list[str], letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """One row per run of ``letters`` in each whole ``text``: the columns of ``keep``, and ``word`` with A to Z in lower case.

    A null or empty text has no words.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*(F.col(f"`{c}`") for c in keep), F.explode(F.regexp_extract_all(lower, F.lit(f"([{letters}]+)"))).alias("word"))


def letter_counts(word: Column) -> Column:
    """The word's length, then its letters of each group."""
    return F.array(F.char_length(word), *(F.char_length(word) - F.char_length(F.translate(word, group, "")) for group in LETTER_GROUPS))


def within_budget(levels: int) -> list[list[int]]:
    """How the first counts of two words one edit apart may differ: the length, then ``levels`` groups."""
    steps = [[0] * levels] + [[int(i == j) for j in range(levels)] for i in range(levels)]
    longer = [[1, *s] for s in steps]
    shorter = [[-x for x in s] for s in longer]
    moved = [[0, *(x - y for x, y in zip(a, b))] for a, b in permutations(steps, 2)]
    return [[0] * (levels + 1), *moved, *longer, *shorter]


def one_edit_apart(left: np.ndarray, right: np.ndarray, size: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` and ``j`` differ by exactly one inserted, deleted or replaced letter.

    ``left`` and ``right`` hold the words' code points from either end, padded with
    zeros. What two words share at both ends must cover all but one letter.
    """
    def shared(letters: np.ndarray) -> np.ndarray:
        differ = letters[i] != letters[j]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), letters.shape[1])

    longest = np.maximum(size[i], size[j])
    ahead = shared(left)
    return (ahead < longest) & (ahead + shared(right) >= longest - 1)


def near_words(words: np.ndarray, counts: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions (any word, own word) one edit apart, by depth-first search of the trie of the own words.

    ``counts`` holds each word's length and letter counts.
    """
    size = counts[:, 0]
    width = int(size.max())
    left = words.astype(f"<U{width}").view("<u4").reshape(len(words), width)
    right = np.array([w[::-1] for w in words.tolist()], f"<U{width}").view("<u4").reshape(len(words), width)
    trie = np.flatnonzero(own)
    trie = trie[np.lexsort(counts[trie].T[::-1])]
    sorted_counts = counts[trie]
    waiting, held = [], 0
    everyone = np.arange(len(words))
    # The length uses no budget: a surplus or a deficit alone shows in the groups or in the letters outside them.
    stack = [(0, 0, len(trie), everyone, np.zeros(len(words), np.int8), np.zeros(len(words), np.int8))]
    while stack:
        level, start, stop, seekers, surplus, deficit = stack.pop()
        if level == counts.shape[1]:
            found = np.repeat(seekers, stop - start), np.tile(trie[start:stop], len(seekers))
            waiting.append(found)
            held += len(found[0])
            if held >= PAIRS_AT_ONCE:
                yield from _verified(waiting, left, right, size)
                waiting, held = [], 0
            continue
        column = sorted_counts[start:stop, level]
        cuts = np.flatnonzero(np.diff(column)) + 1
        wanted = counts[seekers, level]
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
            change = wanted - column[a]
            if level == 0:
                fits = np.abs(change) <= 1
                stack.append((1, start + a, start + b, seekers[fits], surplus[fits], deficit[fits]))
                continue
            more, less = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
            fits = (more <= 1) & (less <= 1)
            if fits.any():
                stack.append((level + 1, start + a, start + b, seekers[fits], more[fits], less[fits]))
    yield from _verified(waiting, left, right, size)


def _verified(waiting: list, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not waiting:
        return
    i, j = (np.concatenate(side) for side in zip(*waiting))
    for at in range(0, len(i), PAIRS_AT_ONCE):
        a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
        near = one_edit_apart(left, right, size, a, b)
        yield a[near], b[near]


def _search_part(part: pa.Table) -> pa.Table:
    """For every word that visits this part of the trie: how many near words it has here, and the most used of them."""
    words = np.array(part["word"].to_pylist(), object).astype(str)
    n = part["n"].to_numpy()
    counts = np.array(part["counts"].to_pylist(), np.int32)
    own = part["own"].to_numpy(zero_copy_only=False)
    if not own.any():
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "low": pa.array([], pa.int64()), "best": pa.array([], pa.string())})
    rank = np.empty(len(words), np.int64)  # most used first, then in code-point order
    order = np.lexsort((words, -n))
    rank[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for i, j in near_words(words, counts, own):
        np.add.at(near, i, 1)
        np.minimum.at(best, i, rank[j])
    found = np.flatnonzero(near)
    chosen = order[best[found]]
    return pa.table({"word": pa.array(words[found].tolist(), pa.string()), "n_near": near[found], "low": -n[chosen], "best": pa.array(words[chosen].tolist(), pa.string())})


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every distinct ``word`` that is long and frequent enough.

    ``n`` is how often it occurs and ``n_near`` how many such words are exactly one
    edit away. ``form`` is the most used of those (ties: the smaller in code-point
    order) if it occurs at least ``dominance`` times as often, else null, and
    ``form_n`` its count. ``root`` is where the forms lead in the end. Null words
    and other columns are ignored; without words the result is empty.
    """
    scratch = Scratch(occurrences.sparkSession, "spelling")
    words = scratch.write(occurrences.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min_count).withColumn("counts", letter_counts(F.col("word"))), "words")
    depths = F.explode(F.sequence(F.lit(1), F.lit(len(LETTER_GROUPS) + 1))).alias("depth")
    sizes = (words.select("counts", depths).groupBy("depth", F.expr("slice(counts, 1, depth)")).count()
             .groupBy("depth").agg(F.max("count").alias("largest")).collect())  # a row per level
    depth = min((r["depth"] for r in sizes if r["largest"] <= PART_WORDS), default=len(LETTER_GROUPS) + 1)
    moves = F.array(*(F.array(*map(F.lit, move)) for move in within_budget(depth - 1)))
    visits = (words.select("word", "n", "counts", F.explode(moves).alias("move"))
              .select("word", "n", "counts", F.expr("zip_with(slice(counts, 1, size(move)), move, (x, y) -> x + y)").alias("at"),
                      F.expr("forall(move, x -> x = 0)").alias("own")).where("forall(at, x -> x >= 0)"))
    found = (visits.groupBy(F.array_join(F.expr("transform(at, x -> string(x))"), " ").alias("part"))
             .applyInArrow(_search_part, "word string, n_near long, low long, best string")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("low", "best")).alias("top")))
    form = F.when(-F.col("top.low") >= dominance * F.col("n"), F.struct(F.col("top.best").alias("form"), (-F.col("top.low")).alias("form_n")))
    judged = scratch.write(words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("to"))
                           .select("word", "n", "n_near", "to.form", "to.form_n"), "forms")
    # Each turn doubles how far a word looks along its chain of forms; chains are short, as counts grow along them.
    roots, moving = scratch.write(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots"), True
    while moving:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = scratch.write(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        moving = bool(longer.where("further IS NOT NULL").take(1))
        roots = longer.drop("further")
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
