"""Spelling variants against a comparison of all pairs of words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from parcelworks.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(n: Counter) -> set[tuple]:
    words = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= 5 * words[w]}
    rows = set()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, words[w], len(near[w]), words.get(form.get(w))))
    return rows


def made_up_words(seed: int) -> Counter:
    draw, n = random.Random(seed), Counter()
    for _ in range(40):
        word = "".join(draw.choices("eenrtsàxz", k=draw.randint(5, 9)))
        n[word] += draw.choice([4, 5, 60, 700, 700])
        for _ in range(8):  # chains of ever rarer misspellings, with ties
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "e", "q", "à", word[at] * 2]) + word[at + 1:]
            n[word] += draw.choice([5, 5, 12, 25, 140])
    n["a" * 3_000] += 5
    n["a" * 3_001] += 30
    return n


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    n = made_up_words(0)
    words = spark.createDataFrame(list(n.items()), "word string, k int").selectExpr("word", "explode(sequence(1, k)) AS n")
    found = {tuple(r) for r in spelling.spelling_variants(words).collect()}
    assert found == expected(n)
    monkeypatch.setattr(spelling, "PART_WORDS", 5)  # cuts the trie at deep levels
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == found


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger ÄRGER x2y"), (2, None), (3, ""), (4, "12 ,;")], "id int, text string")
    assert sorted(tuple(r) for r in spelling.word_occurrences(docs, ["id"]).collect()) == [(1, "x"), (1, "y"), (1, "Ärger"), (1, "Ärger".replace("rger", "") + "rger")]


def test_no_words(spark):
    words = spark.createDataFrame([(None,), ("short",)], "word string")
    assert spelling.spelling_variants(words).collect() == []
