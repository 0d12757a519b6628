"""The prefix trie against one built in plain Python. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from parcelworks.llm import conversation_trie


def expected(talks: dict[int, list[tuple[str, str]]]) -> Counter:
    members, rows = defaultdict(list), Counter()
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        words = len(k[-1][1].split()) if k else 0
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * words
    for k, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(k))
        parent = min(members[k[:-1]]) if k else None
        rows[min(m), len(k), parent, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def test_trie_equals_plain_python(spark, monkeypatch):
    draw = random.Random(0)
    talks = {c: [(draw.choice(["user", ""]), draw.choice(["", "hi", "hi there", "two\nlines "])) for _ in range(draw.randint(0, 4))]
             for c in draw.sample(range(30_000), 300)}
    talks[7] = [("user", "again and again")] * 700  # much longer than the others
    talks[8] = talks[7][:600]
    rows = [(c, i - 1 if i else None, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "nobody's turn", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    found = conversation_trie.prefix_trie(turns, ids)
    assert Counter(map(tuple, found.collect())) == expected(talks)
    monkeypatch.setattr(conversation_trie, "SHARD_DEPTH", 3)
    assert Counter(map(tuple, conversation_trie.prefix_trie(turns, ids).collect())) == expected(talks)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(turns).collect() == []
    only, = conversation_trie.prefix_trie(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert (only["conv_id"], only["depth"], only["n_convs"], only["n_leaves"]) == (5, 0, 1, 1)
