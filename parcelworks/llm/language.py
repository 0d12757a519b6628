"""Language identification in two steps: the family first, then the language within it.

Texts become counts of hashed byte pairs and triples. Linear support vector
machines tell each family from the others; within the chosen family, one machine
per pair of languages votes. They learn from every labelled text: all machines take
their steps together, and each step sums the losses' slopes over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize
from parcelworks.llm.tokens import slices

DIMENSIONS = 4_096
STEPS = 30  # each reads all features once; held-out accuracy no longer changes after 20
BLOCK = 128  # texts whose features fit a core's cache
CHUNK = 1 << 20
UNKNOWN = "und"
# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}


def text_features(text: str) -> np.ndarray:
    """Unit vector of the whole text's hashed byte pairs and triples, in lower case."""
    counts = np.zeros(DIMENSIONS)
    for i in range(0, len(text), CHUNK):
        b = np.frombuffer(f" {text[i:i + CHUNK].lower()} ".encode("utf-8", "replace"), "u1").astype(np.uint32)
        pairs = b[:-1] * np.uint32(2_654_435_761) + b[1:] * np.uint32(2_246_822_519)
        triples = pairs[:-1] + b[2:] * np.uint32(3_266_489_917)
        for grams in (pairs, triples * np.uint32(668_265_263)):
            counts += np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    counts = np.sqrt(counts)
    return (counts / (np.linalg.norm(counts) or 1)).astype("<f4")


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    family_machines: dict[str, np.ndarray] = field(default_factory=dict)
    pair_machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def classify(self, features: np.ndarray) -> tuple[str, float]:
        """The language of a text with these features, and the margin of the most doubtful step."""
        x = np.append(features, 1.0)
        margins = {f: float(w @ x) for f, w in self.family_machines.items()}
        family = max(margins, key=margins.__getitem__) if margins else next(iter(self.families))
        languages = self.families[family]
        votes, sums = dict.fromkeys(languages, 0), dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            margin = float(self.pair_machines[a, b] @ x)
            votes[a if margin > 0 else b] += 1
            sums[a] += margin
            sums[b] -= margin
        best = max(languages, key=lambda a: (votes[a], sums[a]))
        doubts = [margins[family]] if margins else []
        if len(languages) > 1:
            doubts.append(sums[best] / (len(languages) - 1))
        return best, min(doubts, default=np.inf)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` for a text without letters."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        best, margin = self.classify(text_features(text))
        return best, margin_score(margin)


def margin_score(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * margin)))


def labelled_features(labelled: DataFrame) -> DataFrame:
    """``lang``, ``text_hash`` and ``x`` of every distinct text of each ``lang``; copies of a text count once.

    Rows without text or language are left out. ``x`` holds the text's features in
    steps of 1/255 of the largest, which takes a quarter of the space.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                vectors = [np.rint(x * (255 / (x.max() or 1))).astype("u1").tobytes() for x in map(text_features, part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["lang"], part["text_hash"], pa.array(vectors, pa.binary())], ["lang", "text_hash", "x"])

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.xxhash64("text").alias("text_hash"), "text")
    return materialize(rows.mapInArrow(features, "lang string, text_hash long, x binary")
                       .groupBy("lang", "text_hash").agg(F.any_value("x").alias("x")), "labelled-features")


def _feature_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time with their stored features, and what makes unit vectors of these."""
    for batch in batches:
        for i in range(0, len(batch), BLOCK):
            part = batch.slice(i, BLOCK)
            x = np.frombuffer(b"".join(part["x"].to_pylist()), "u1").reshape(len(part), DIMENSIONS).astype("f4")
            yield part, x, 1 / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1)[:, None]


def fit_machines(rows: DataFrame, sides: np.ndarray, penalty: float = 1e-3, steps: int = STEPS) -> np.ndarray:
    """Weights and bias of linear support vector machines with squared hinge loss, a column each, by accelerated gradient steps.

    ``sides`` says for each ``kind`` of rows and each machine (column) how much a
    text weighs and, by its sign, on which side it belongs. Each core sums the
    slopes of its share of ``rows``, so only a few small sums are sent in each step.
    """
    context = rows.sparkSession.sparkContext
    rows, sides = rows.select("kind", "x").coalesce(context.defaultParallelism), sides.astype("f4")

    def slope(ahead: np.ndarray) -> np.ndarray:
        shared = context.broadcast(ahead.astype("f4"))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w, total = shared.value, np.zeros(ahead.shape)
            for part, x, scale in _feature_blocks(batches):
                side = sides[part["kind"].to_numpy()]
                pull = np.maximum(0, 1 - np.sign(side) * ((x @ w[:-1]) * scale + w[-1])) * side
                total[:-1] += x.T @ (pull * scale)
                total[-1] += pull.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

        sums = rows.mapInArrow(add, "total binary").collect()
        shared.destroy()
        return sum((np.frombuffer(r["total"]).reshape(ahead.shape) for r in sums), np.zeros(ahead.shape))

    w = ahead = np.zeros((DIMENSIONS + 1, sides.shape[1]))
    for step in range(steps):
        new = ahead - (penalty * ahead - 2 * slope(ahead)) / (4 + penalty)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def held_out() -> Column:
    """Whether a text is in the fifth, chosen by hash, that a model's scores are measured on."""
    return F.pmod("text_hash", F.lit(5)) == 0


def fit_features(rows: DataFrame) -> tuple[LanguageModel, LanguageModel]:
    """The machines learned from all ``rows`` of ``labelled_features``, and those learned without the held-out fifth."""
    sizes: dict[str, list[int]] = {}
    for r in rows.groupBy("lang", held_out().alias("out")).count().orderBy("lang").collect():
        sizes.setdefault(r["lang"], [0, 0])[r["out"]] = r["count"]
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families: dict[str, list[str]] = {}
    for one in sizes:
        families.setdefault(family_of.get(one, one), []).append(one)
    names = list(families) if len(families) > 1 else []
    pairs = [pair for members in families.values() for pair in combinations(members, 2)]
    tasks = [(families[f], [x for x in sizes if x not in families[f]]) for f in names] + [([a], [b]) for a, b in pairs]
    if not tasks:
        return LanguageModel(families), LanguageModel(families)

    def weight(lang: str, out: int, side: list[str], parts: slice) -> float:
        """Both sides of a machine weigh the same, however many texts they have."""
        return 0.5 / max(sum(sum(sizes[x][parts]) for x in side), 1) if lang in side and out in range(2)[parts] else 0.0

    sides = np.array([[weight(lang, out, yes, parts) - weight(lang, out, no, parts) for parts in (slice(0, 2), slice(0, 1)) for yes, no in tasks]
                      for lang in sizes for out in (0, 1)])
    kinds = F.create_map(*(F.lit(v) for i, lang in enumerate(sizes) for v in (lang, 2 * i)))
    machines = list(fit_machines(rows.withColumn("kind", kinds[F.col("lang")] + held_out().cast("int")), sides).T)
    return tuple(LanguageModel(families, dict(zip(names, found)), dict(zip(pairs, found[len(names):])))
                 for found in (machines[:len(tasks)], machines[len(tasks):]))


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all distinct texts of each ``lang``."""
    return fit_features(labelled_features(labelled))[0]


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``keep``, default all), ``lang_pred`` and ``score``, from each whole ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a machine per family and per pair within it
    row = F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))).alias("row")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "read_text"):
                langs, scores = zip(*map(shared.value.predict, part["read_text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    kind = docs.select(row).schema["row"].dataType.simpleString()
    return docs.select(row, F.col("text").alias("read_text")).mapInArrow(predict, f"row {kind}, lang_pred string, score double")


def least_scores(rows: DataFrame, model: LanguageModel, share: float = 0.01) -> dict[str, float]:
    """The score that all but ``share`` of each language's held-out texts reach, in steps of 1/10000.

    ``model`` has learned from the other ``rows``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, scale in _feature_blocks(batches):
            found = [(lang, int(10_000 * margin_score(margin))) for lang, features in zip(part["lang"].to_pylist(), x * scale)
                     for best, margin in [shared.value.classify(features)] if best == lang]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.int64())], ["lang", "score"])

    counts: dict[str, list[tuple[int, int]]] = {}
    for r in rows.where(held_out()).mapInArrow(score, "lang string, score long").groupBy("lang", "score").count().orderBy("lang", "score").collect():
        counts.setdefault(r["lang"], []).append((r["score"], r["count"]))
    least = {}
    for lang, found in counts.items():
        scores, n = np.array(found).T
        least[lang] = float(scores[np.searchsorted(np.cumsum(n), share * n.sum(), "right")] / 10_000)
    return least


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is recognizably in one of the languages that ``lang`` names.

    A text must score as high as held-out texts of its language do, which texts
    in other languages and strings of random letters don't. A language with too
    few texts to hold any out has the lowest limit of the others. With fewer than
    two languages there is nothing to tell apart, and all texts with letters stay.
    """
    rows = labelled_features(docs)
    model, without_held_out = fit_features(rows)
    languages = [one for members in model.families.values() for one in members]
    if len(languages) < 2:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = least_scores(rows, without_held_out)
    lowest = min(least.values(), default=0.0)
    limits = F.create_map(*(F.lit(v) for one in languages for v in (one, least.get(one, lowest))))
    return with_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= limits[F.col("lang_pred")])).select("row.*")
