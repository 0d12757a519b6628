"""Corpus operations on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelworks.llm import (components, language, licenses, packing, pieces, sharding, similarity_join, token_files,
                             vector_search, web_archive)
from parcelworks.llm.tokens import read_tokenizer, with_token_ids
from parcelworks.plans.stages import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def made_up_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    base = made_up_text(0, 100)
    rows = [(1, base, "en", "a", "x"), (2, base.upper(), "en", "a", None), (3, base + " end", None, None, "x"), (4, None, "en", "a", "x"),
            (5, "", "fr", "b", "x"), (6, " \n\t", "fr", "b", "x"), (7, "two words", "fr", None, "x"), (7, "two words", "fr", None, "x"),
            (None, made_up_text(1, 60), "en", "a", "x"), (9, made_up_text(2, 5_000), "en", "b", "x"), (10, "é ü 漢字 \U0001f600  x", "en", "b", "x")]
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs, read_tokenizer(), 256).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    by_document = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        by_document.setdefault(r["doc_id"], []).append(bytes(r["ids"]))
    texts = {r["doc_id"]: bytes(r["ids"]) for r in with_token_ids(docs, read_tokenizer()).collect()}
    assert {doc_id: b"".join(ids) for doc_id, ids in by_document.items()} == texts | {7: 2 * texts[7]}  # document 7 is there twice
    assert packing.pack_documents(docs.limit(0), read_tokenizer()).count() == 0


def test_texts_reach_the_token_encoder_in_small_batches(spark, tmp_path, monkeypatch):
    """Forty made-up texts of a megabyte each: no batch holds more than a few of them."""
    encode, seen = token_files.encode_batches, str(tmp_path / "sizes")

    def noted(batches, *args):
        def sized():
            for batch in batches:
                with open(seen, "a") as f:
                    f.write(f"{batch.nbytes}\n")
                yield batch
        return encode(sized(), *args)

    monkeypatch.setattr(token_files, "encode_batches", noted)
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 95_000).alias("text"))
    before = spark.conf.get(token_files.BATCH_LIMIT)
    token_files.write_token_files(docs, read_tokenizer(), str(tmp_path / "files"))
    with open(seen) as f:
        sizes = list(map(int, f))
    assert sum(sizes) > 40_000_000 and max(sizes) < 2 * token_files.BATCH_BYTES
    assert spark.conf.get(token_files.BATCH_LIMIT) == before


def test_token_files_read_single_tokens():
    ids = np.array([0, 255, 256, 70_000, 3] * 400, "<u4")
    file = token_files.TokenFile(token_files.write_codes([4, None], [ids[:7].tobytes(), ids[7:].tobytes()]))
    assert [file[i] for i in range(len(ids))] == ids.tolist()
    assert file.read(600, 1_700).tolist() == ids[600:1_700].tolist()


def test_token_files_take_one_python_worker_a_task(docs, tmp_path, monkeypatch):
    """Two passes in a row would hold two workers, and a file's ids twice, on every core."""
    passes, frame = [], type(docs)
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, *rest: passes.append(1) or run(self, *rest))
    token_files.write_token_files(docs, read_tokenizer(), str(tmp_path / "files"))
    assert len(passes) == 1


def test_starts_follow_the_order_of_files(spark):
    # File names made up for the test; a part of their random middle looks like a file number.
    names = [f"part-0000{part}-6b1f0a52-77aa-c1d2-c345-0123456789ab-c00{n}.txt" for part in range(2) for n in range(4)]
    rows = [(name, i, 0, 10 ** i) for i, name in enumerate(names)]
    starts = token_files.document_starts(spark.createDataFrame(rows[::-1], "file string, doc_id long, start long, n_tokens long")).collect()
    assert {r["doc_id"]: r["start"] for r in starts} == {i: sum(10 ** j for j in range(i)) for i in range(8)}


def test_archives_round_trip(spark):
    long = "<p>\r\n\r\n" + "é" * 1_000
    pages = spark.createDataFrame([(1, "http://a.test/x?y", long), (2, None, long), (3, "http://a.test", None), (3, "http://a.test", "short"), (4, "u v", "short")],
                                  "page_id long, url string, html string")
    path = new_run_folder(spark, "test-archives")
    web_archive.write_archives(pages, path)
    found = web_archive.assemble_captures(web_archive.read_records(spark, path)).collect()
    got = sorted((r["metadata"]["fields"]["page-id"], r["response"]["record_type"], bytes(r["response"]["payload"]).decode()) for r in found)
    assert got == [("1", "revisit", ""), ("2", "response", long), ("3", "response", ""), ("3", "response", "short"), ("4", "response", "short")]
    assert all(r["request"] is not None for r in found)
    revisit, = (r for r in found if r["response"]["record_type"] == "revisit")
    assert revisit["metadata"]["fields"]["original-page-id"] == "2"
    assert revisit["response"]["payload_digest"] == "sha1:" + hashlib.sha1(long.encode()).hexdigest()


def test_license_rules(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore"), (2, None), (3, "A license to nothing"),
            (4, "Licensed under the Apache License,\nVersion 2.0. Licensed under CC BY 4.0.")]
    got = {r["doc_id"]: r["licenses"] for r in licenses.with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0", "CC-BY-4.0"]}


HEADERS = {
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "GPL-2.0-or-later": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.""",
    "LGPL-2.1-or-later": """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published
    by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.""",
}


def test_standard_license_headers(spark):
    rows = spark.createDataFrame([(name, f"A file.\n\n{text}\n\nMore text.") for name, text in HEADERS.items()], "doc_id string, text string")
    assert {r["doc_id"]: r["licenses"] for r in licenses.with_licenses(rows).collect()} == {name: [name] for name in HEADERS}


def test_language_of_unseen_texts(spark):
    # Sentences made up for the test.
    samples = {"en": "the house is near the river and we walk there with the dog", "de": "das haus ist nahe dem fluss und wir gehen dorthin mit dem hund",
               "fr": "la maison est près de la rivière et nous y allons avec le chien", "es": "la casa está cerca del río y caminamos allí con el perro"}
    rows = [(lang, " ".join(random.Random(i).sample(text.split(), 8))) for lang, text in samples.items() for i in range(20)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    assert [model.predict(t)[0] for t in samples.values()] == list(samples)
    assert model.predict(None) == model.predict("12 34!") == ("und", 0.0)
    assert language.LanguageModel({}).predict("text") == ("und", 0.0)


def test_only_known_languages_stay(spark):
    # Sentences and strings of letters made up for the test.
    words = {"en": "the house is near river and we walk there with dog every morning before sun rises over hills".split(),
             "de": "das haus ist nahe dem fluss und wir gehen dorthin mit hund jeden morgen bevor die sonne aufgeht".split()}
    rows = [(lang, " ".join(random.Random(i).choices(known, k=60))) for lang, known in words.items() for i in range(60)]
    odd = [(None, made_up_text(5, 60)), (None, "дом стоит у реки и мы ходим туда с собакой " * 6), ("en", "12 34!"), ("en", None)]
    kept = language.in_known_languages(spark.createDataFrame([*rows, *odd], "lang string, text string")).collect()
    assert len(kept) >= 0.95 * len(rows) and not {r["text"] for r in kept} & {text for _, text in odd}
    unlabelled = spark.createDataFrame([(None, text) for _, text in [*rows, *odd]], "lang string, text string")
    assert language.in_known_languages(unlabelled).count() == len(rows) + 2


def test_much_copied_texts_are_learned(spark):
    rows = spark.range(3_000).select(F.lit("de").alias("lang"), F.lit("das haus am fluss").alias("text"))
    rows = rows.union(spark.range(30).select(F.lit("en"), F.concat(F.lit("the house by the river "), F.col("id").cast("string"))))
    learned = [r["lang"] for r in language.labelled_features(rows).collect()]
    assert sorted(learned) == ["de"] + ["en"] * 30
    assert language.fit_language_model(rows).predict("das haus am fluss")[0] == "de"


def test_every_labelled_text_is_learned(spark):
    """Made-up texts: each of 3000 has a word of its own, so leaving any out would show in the count."""
    rows = spark.range(3_000).select(F.lit("en").alias("lang"), F.concat(F.lit("the house by the river "), F.col("id").cast("string")).alias("text"))
    assert language.labelled_features(rows).count() == 3_000


def test_components_are_looked_up_once_a_set(spark, monkeypatch):
    """Made-up copies that share many shingles: what is joined with the groups has a row for each set, not for each shingle."""
    texts = [f"{made_up_text(group, 200)} {made_up_text(100 + copy, 3)}" for group in range(3) for copy in range(8)]
    write, written = similarity_join.Scratch.write, {}

    def noted(self, df, name):
        written[name] = write(self, df, name)
        return written[name]

    monkeypatch.setattr(similarity_join.Scratch, "write", noted)
    found = similarity_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4, percent=85).collect()
    assert sorted(r["component_id"] for r in found) == [0] * 8 + [8] * 8 + [16] * 8
    assert written["partnered-sets"].count() == len(texts) < written["shared-shingles"].count()


def test_components_of_chains_and_pairs(spark, monkeypatch):
    """Pairs are joined with one written table; a chain of links takes more, but far fewer than it has links."""
    write, written = components.Scratch.write, []
    monkeypatch.setattr(components.Scratch, "write", lambda self, df, name: written.append(name) or write(self, df, name))

    def found(links):
        return sorted(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))

    assert found([(2 * i, 2 * i + 1) for i in range(50)] + [(7, 6), (3, 3)]) == [(2 * i + 1, 2 * i) for i in range(50)]
    assert len(written) == 1
    nodes = random.Random(2).sample(range(40), 40)
    assert found(list(zip(nodes, nodes[1:]))) == [(i, 0) for i in range(1, 40)]
    assert len(written) < 10


def test_similarity_join_matches_brute_force(spark):
    draw = random.Random(3)
    texts = []
    for group in range(6):
        words = made_up_text(group, 60).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(60)] = "other"
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "One  TWO"]
    sets = [({tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()) for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_groups(rows, width=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_pairs_grow_with_the_texts_not_their_square(spark, monkeypatch):
    """Near copies of one text that are too far from each other: only the text itself links them."""
    base = made_up_text(4, 300).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 121):
        copy, draw = list(base), random.Random(i)
        for at in draw.sample(range(5, 295, 10), 5):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy)))
    compared = []
    similar = similarity_join._similar
    monkeypatch.setattr(similarity_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    found = similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared) < 4 * len(rows)


def test_only_texts_of_close_pairs_are_read_again(spark, monkeypatch):
    """Texts that share some sentences meet in many buckets, but only the two near copies can be similar."""
    draw = random.Random(5)
    sentences = [[f"s{i}w{j}" for j in range(10)] for i in range(40)]
    texts = [" ".join(w for s in draw.sample(sentences, 12) for w in s) for _ in range(80)]
    texts.append(texts[7] + " more")
    read = []
    segments = similarity_join.set_segments
    monkeypatch.setattr(similarity_join, "set_segments", lambda texts, order: read.append(texts.distinct().count()) or segments(texts, order))
    found = similarity_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i for i in range(80)} | {80: 7}
    assert sum(read) <= 4


def test_one_row_per_group_stays_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    texts = [made_up_text(i % 12, 40) for i in range(16)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(str(tmp_path / "docs"))
    find_groups = similarity_join.similar_groups

    def with_other_splits(*args):
        found = similarity_join.materialize(find_groups(*args), "test-groups")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4194304")  # a file per task instead of several
        return found

    monkeypatch.setattr(similarity_join, "similar_groups", with_other_splits)
    try:
        kept = [r["text"] for r in similarity_join.one_per_group(spark.read.parquet(str(tmp_path / "docs"))).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(kept) == sorted(set(texts))


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1_003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, "cold").alias("source"), F.lit("old").alias("shard"))
    got = sharding.interleaved_shards(rows, 8, ["doc_id"], slice_rows=100).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["nunique"] == sizes["max"] + 1).all() and len(got) == 1_003
    hot = got[got.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (700, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None]), (1_000, [float("nan")])]
    codes = vector_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1)
    got = vector_search.top_k(codes, F.col("vec_id") % 50 == 0, 5, queries_per_task=5, vectors_per_task=300).collect()
    scores = vectors @ vectors.T
    want = [(q, r + 1, i, int(scores[q, i])) for q in range(0, 700, 50)
            for r, i in enumerate([i for i in np.lexsort((np.arange(700), -scores[q])) if i != q][:5])]
    assert sorted(map(tuple, got)) == want


def test_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor
    import os
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = pieces.piece_table(spark)
    short = docs.where("doc_id IS NOT NULL AND doc_id != 9")
    texts = {r["doc_id"]: r["text"] or "" for r in short.collect()}
    for r in pieces.decode(pieces.encode(short, table), table).collect():
        assert r["ids"] == model.encode(texts[r["doc_id"]])
        assert zlib.crc32(r["text"].encode()) == zlib.crc32(texts[r["doc_id"]].encode())


def test_pieces_of_long_words_and_repeated_keys(spark):
    """A text without spaces is one long word, which must not take the square of its length."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["aaaa" + "thequickbrownfox" * 20_000, "  two  spaces ", "aaaaaaa 漢字 ☃", "", None]
    rows = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    vocabulary = pieces.piece_table(spark)
    found = pieces.decode(pieces.encode(rows, vocabulary), vocabulary)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["ids"] for r in found.collect()) == sorted(model.encode(t) if t else [] for t in texts)
