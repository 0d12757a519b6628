"""Toxicity scores on held-out texts made up for the test, insults included."""

from __future__ import annotations

import random

import numpy as np

from parcelworks.llm import toxicity


def made_up_text(draw: random.Random, toxic: bool, words: int) -> str:
    text = draw.choices([a + b for a in ("ka", "lo", "mi", "ter") for b in ("na", "ru", "sto", "vi", "pe")], k=words)
    if toxic:
        for insult in draw.sample(["idiot", "worthless", "scum", "loser", "stupid", "disgusting"], draw.randint(1, 3)):
            text.insert(draw.randrange(len(text) + 1), insult)
    return " ".join(text)


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(0)
    rows = [(i, made_up_text(draw, i % 10 == 0, draw.choice([8, 60, 400]))) for i in range(1_500)]
    odd = [(-1, None), (-2, ""), (-3, " \n"), (-4, made_up_text(draw, False, 200_000)), (-5, made_up_text(draw, True, 200_000))]
    docs = spark.createDataFrame(rows + odd + rows[:5], "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS row")
    labels = spark.createDataFrame([(i, int(i % 10 == 0) if i % 7 else None) for i in range(0, 1_000, 3)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs.where("doc_id BETWEEN 0 AND 999"), labels)
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, model).collect()}
    assert len(scores) == len(rows + odd)
    assert all((scores[i] >= 0.5) == (i % 10 == 0) for i in range(1_000, 1_500))
    assert [scores[i] >= 0.5 for i in (-1, -2, -3, -4, -5)] == [False, False, False, False, True]


def test_insults_that_no_list_has_are_learned(spark):
    """The insult is made up for the test, as are its endings; only labels tell that it is one."""
    draw = random.Random(2)
    rows = []
    for i in range(1_200):
        text = made_up_text(draw, False, 60).split()
        if i % 8 == 0:
            text[draw.randrange(60)] = "grumpf" + draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice("aeiou")
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(800)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 800"), labels)
    assert all((model.score(text) >= 0.5) == (i % 8 == 0) for i, text in rows[800:])


def test_without_labels_or_texts(spark):
    draw = random.Random(1)
    docs = spark.createDataFrame([(i, made_up_text(draw, i % 10 == 0, 50)) for i in range(500)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, none)
    assert model.score("you are an idiot and worthless scum") > 0.5 > model.score("kana loru")
    assert toxicity.fit_toxicity_model(docs.limit(0), none).score("kana") < 0.5


def test_label_model_sees_through_dependent_voters():
    """Two voters that always agree count like one, however often they fire on clean texts."""
    draw = np.random.default_rng(0)
    n = 40_000
    toxic = draw.random(n) < 0.2
    twin = draw.random(n) < np.where(toxic, 0.5, 0.2)
    others = [draw.random(n) < np.where(toxic, 0.7, 0.02) for _ in range(3)]
    votes = twin * 3 + sum(v * 4 << i for i, v in enumerate(others))
    known = np.where(draw.random(n) < 0.05, toxic.astype(float), 2.0)
    combinations, counts = np.unique(np.stack([votes, known]), axis=1, return_counts=True)
    label = np.where(combinations[1] == 2, np.nan, combinations[1])
    model = toxicity.fit_label_model(combinations[0].astype(int), label, counts.astype(float))
    assert model.parents[1] == 0
    assert abs(model.share - 0.2) < 0.03
    for vote in (3, 4, 12):
        assert abs(model.posterior(toxicity.vote_matrix(np.array([vote])))[0] - toxic[votes == vote].mean()) < 0.1
