"""Toxic texts by weak supervision: many crude voters, a label model, then a linear classifier.

Each voter is a word list or a pattern that fires or stays silent. The label model
explains how often each combination of votes occurs by a hidden label, with an
accuracy per voter and a tree of dependences among them, as voters that fire
together for other reasons shouldn't count twice. Known labels, and those it finds
where none are known, train a logistic regression on words, word beginnings and
votes, which then scores every text. So insults that no list has are learned too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.scratch import Scratch
from parcelworks.llm.tokens import slices

# Insults by theme, in English, German, French and Spanish. A voter fires if a text has one of its words.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid stupidity imbecile imbeciles dumb dumbass dimwit halfwit brainless fool cretin "
                 "dummkopf trottel idioten schwachkopf vollidiot imbécile crétin crétins débile abruti idiota idiotas imbécil tonto estúpido estúpida",
    "contempt": "loser losers clown clowns pathetic worthless useless laughable coward weakling "
                "versager verlierer erbärmlich wertlos minable pathétique bouffon perdedor patético inútil payaso",
    "disgust": "scum trash garbage vermin filth filthy disgusting disgusted vile repulsive maggot parasite parasites pig pigs "
               "abschaum dreckig widerlich ungeziefer ekelhaft ordure dégoûtant vermine ordures basura asqueroso escoria repugnante",
    "profanity": "fuck fucking fucked fucker shit shitty bullshit asshole assholes bastard bastards bitch bitches crap damn prick douchebag motherfucker "
                 "scheiße arschloch wichser hurensohn merde putain connard connards salaud salope mierda puta puto cabrón gilipollas pendejo",
    "hostility": "hate hates despise loathe kys subhuman subhumans "
                 "verrecke untermensch déteste haine crève odio muérete",
}
# Each is searched only in texts that have one of the words before it.
PATTERNS = {
    "dismissal": ("shut lost hell dead screw klappe maul gueule foutre cállate infierno",
                  r"\b(?:shut (?:the \w+ )?up|get lost|go to hell|drop dead|screw you|halt die klappe|halt's maul|ta gueule|va te faire foutre|cállate|vete al infierno)\b"),
    "threat": ("kill die suffer bring mourir matar",
               r"\b(?:kill (?:yourself|you|them all)|(?:deserves?|ought) to (?:die|suffer)|hope you die|bring dich um|va mourir|te voy a matar)\b"),
    "address": ("you",
                r"\byou(?:'re|’re| are)? (?:all )?(?:such |just |nothing but )?(?:an? )?(?:complete |total |little |bunch of )?"
                r"(?:idiots?|morons?|stupid|losers?|clowns?|pathetic|worthless|scum|trash|garbage|disgusting|fools?|pigs?|cowards?)\b"),
}
NAMES = [*LEXICONS, *PATTERNS]
REFUTED = 0.3       # a listed word is dropped if fewer of its labelled texts are toxic (one of each label added)
SAMPLE = 3_000      # texts of each label that train the classifier
VOCABULARY = 1_000  # words and word beginnings it weighs
BEGINNINGS = (4, 5, 6)  # letters
WORD = re.compile(r"[^\W\d_]+")
_PATTERNS = [(frozenset(words.split()), re.compile(p)) for words, p in PATTERNS.values()]
VOTERS_OF = {word: i for i, words in enumerate(LEXICONS.values()) for word in words.split()}


def read_text(text: str | None) -> tuple[set[str], int]:
    """The distinct words of a whole text in lower case, and the patterns that fire as bits in the order of ``NAMES``."""
    text = (text or "").lower()
    words = set(WORD.findall(text))
    fires = 0
    for i, (needed, pattern) in enumerate(_PATTERNS, len(LEXICONS)):
        fires |= (not needed.isdisjoint(words) and pattern.search(text) is not None) << i
    return words, fires


def word_features(words: set[str]) -> set[str]:
    """The words and their beginnings, which the forms of an inflected or compound word share."""
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in BEGINNINGS))


def lexicon_votes(words: set[str], voters: dict[str, int]) -> int:
    votes = 0
    for word in words & voters.keys():
        votes |= 1 << voters[word]
    return votes


def vote_matrix(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(len(NAMES)) & 1).astype(int)


@dataclass
class LabelModel:
    """The chance of each vote given the hidden label and the vote of one other voter, its parent."""

    share: float           # of toxic texts
    parents: list[int]     # -1: none
    chances: np.ndarray    # label, voter, parent's vote -> chance to fire

    def posterior(self, fires: np.ndarray) -> np.ndarray:
        """The chance that texts with these votes are toxic."""
        logs = np.log([1 - self.share, self.share]) + np.zeros((len(fires), 1))
        for i, parent in enumerate(self.parents):
            above = fires[:, parent] if parent >= 0 else np.zeros(len(fires), int)
            for label in (0, 1):
                p = self.chances[label, i, above]
                logs[:, label] += np.log(np.where(fires[:, i] == 1, p, 1 - p))
        return 1 / (1 + np.exp(logs[:, 0] - logs[:, 1]))


def dependence_tree(fires: np.ndarray, weights: np.ndarray) -> list[int]:
    """Each voter's parent in the spanning tree of the strongest dependences that remain once the label is known.

    ``weights`` has a column per label.
    """
    size = fires.shape[1]
    gain = np.zeros((size, size))
    for w in weights.T:
        total = w.sum() + 4
        sides = [1 - fires, fires]
        joint = np.array([[(a * w[:, None]).T @ b + 1 for b in sides] for a in sides]) / total
        left, right = joint.sum(axis=1, keepdims=True), joint.sum(axis=0, keepdims=True)
        gain += w.sum() * (joint * np.log(joint / (left * right))).sum(axis=(0, 1))
    parents, best, source = [-1] * size, gain[0].copy(), np.zeros(size, int)
    left = set(range(1, size))
    while left:
        new = max(left, key=lambda i: best[i])
        parents[new] = int(source[new])
        left.remove(new)
        closer = gain[new] > best
        best[closer], source[closer] = gain[new][closer], new
    return parents


def fit_label_model(votes: np.ndarray, label: np.ndarray, n: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation maximization over ``n`` texts of each combination of ``votes`` and ``label`` (0, 1, or NaN if unknown).

    Known labels stay as they are. Without any, a text that a voter fires at starts out as toxic.
    """
    fires = vote_matrix(votes)
    known = ~np.isnan(label)
    toxic = np.where(known, np.nan_to_num(label), np.where(votes > 0, 0.9, 0.02))
    for turn in range(rounds):
        weights = n[:, None] * np.stack([1 - toxic, toxic], axis=1)
        if turn < 10:  # then the tree has settled
            parents = dependence_tree(fires, weights)
        chances = np.zeros((2, len(parents), 2))
        for i, parent in enumerate(parents):
            above = fires[:, parent] if parent >= 0 else np.zeros(len(fires), int)
            for side in (0, 1):
                at = weights * (above == side)[:, None]
                chances[:, i, side] = ((at * fires[:, [i]]).sum(axis=0) + [0.01, 0.5]) / (at.sum(axis=0) + 1)
        model = LabelModel(float((weights[:, 1].sum() + 0.5) / (n.sum() + 1)), parents, chances)
        toxic = np.where(known, toxic, model.posterior(fires))
    return model


def fit_regression(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-5, steps: int = 300) -> np.ndarray:
    """Weights and bias of a logistic regression on soft labels ``y``, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y, weight = y.astype(x.dtype), (weight / weight.sum()).astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(30):  # power iteration for the steepest curvature
        v = x.T @ (weight * (x @ (v / np.linalg.norm(v))))
    step_size = np.float32(1 / (0.3 * np.linalg.norm(v) + penalty))
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead))) - y
        new = ahead - step_size * (x.T @ (weight * error) + np.float32(penalty) * ahead)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w.astype(float)


@dataclass
class ToxicityModel:
    label_model: LabelModel
    voters: dict[str, int]               # listed word -> voter
    words: dict[str, tuple[int, float]]  # word -> feature and its value
    weights: np.ndarray                  # of words, then voters, then the bias

    def score(self, text: str | None) -> float:
        words, fires = read_text(text)
        votes = fires | lexicon_votes(words, self.voters)
        total = self.weights[-1] + vote_matrix(np.array([votes]))[0] @ self.weights[len(self.words):-1]
        total += sum(self.weights[i] * value for i, value in map(self.words.__getitem__, word_features(words) & self.words.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, vocabulary: int = VOCABULARY) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and the ``labels`` (``doc_id``, ``toxic``) that some of them have.

    A listed word that is mostly found in texts labelled clean, such as one that
    means something else in another language, loses its vote. The label model counts
    the votes on all documents. The classifier is fitted on
    at most ``sample`` distinct texts of each label, chosen by a hash of the text, so
    the work of one machine stays small whatever the corpus. Labelled texts go first;
    texts that only the label model judges fill the places that are left.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                listed, fires = [], []
                for words, fired in map(read_text, part["text"].to_pylist()):
                    listed.append(sorted(words & VOTERS_OF.keys()))
                    fires.append(fired)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["draw"], pa.array(listed, pa.list_(pa.string())), pa.array(fires, pa.int32())], ["doc_id", "draw", "listed", "fires"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("draw"), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = scratch.write(texts.mapInArrow(vote, f"doc_id {kind}, draw long, listed array<string>, fires int")
                         .join(labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")), "doc_id", "left"), "read")
    refuted = {r["word"] for r in read.where("toxic IS NOT NULL").select(F.explode("listed").alias("word"), "toxic")
               .groupBy("word").agg(((F.sum("toxic") + 1) / (F.count("*") + 2)).alias("share")).where(f"share < {REFUTED}").collect()}  # of a fixed list
    voters = {word: i for word, i in VOTERS_OF.items() if word not in refuted}
    lists = [F.array(*(F.lit(w) for w, of in voters.items() if of == i)) for i in range(len(LEXICONS))]
    bits = [F.arrays_overlap("listed", words).cast("int") * (1 << i) for i, words in enumerate(lists)]
    voted = scratch.write(read.select("draw", "toxic", reduce(Column.__add__, bits, F.col("fires")).alias("votes")), "votes")
    counts = voted.groupBy("votes", "toxic").count().collect()  # at most three rows for each combination of eight voters
    votes, n = np.array([r["votes"] for r in counts], int), np.array([r["count"] for r in counts], float)
    label_model = fit_label_model(votes, np.array([np.nan if r["toxic"] is None else r["toxic"] for r in counts], float), n)
    combinations = np.arange(1 << len(NAMES))
    posterior = label_model.posterior(vote_matrix(combinations))
    population = np.bincount([int((posterior[r["votes"]] if r["toxic"] is None else r["toxic"]) >= 0.5) for r in counts], n, minlength=2)

    toxic_votes = combinations[posterior >= 0.5].tolist()
    distinct = (voted.groupBy("draw").agg(F.min("votes").alias("votes"), F.avg("toxic").alias("label"))
                .withColumn("toxic", F.coalesce(F.col("label") >= 0.5, F.col("votes").isin(toxic_votes))).withColumn("guessed", F.col("label").isNull()))
    sizes = {(r["toxic"], r["guessed"]): r["count"] for r in distinct.groupBy("toxic", "guessed").count().collect()}
    # A first cut at random leaves about twice the wanted texts, so no task has to sort all of them.
    cut = F.lit(0.0)
    for (toxic, guessed), size in sizes.items():
        wanted = max(sample - sizes.get((toxic, False), 0), 0) if guessed else sample
        cut = F.when((F.col("toxic") == toxic) & (F.col("guessed") == guessed), 2 * wanted / size).otherwise(cut)
    drawn = (distinct.where(F.pmod("draw", F.lit(1_000_000_007)) < cut * 1_000_000_007)
             .withColumn("place", F.row_number().over(Window.partitionBy("toxic").orderBy("guessed", "draw"))).where(F.col("place") <= sample).drop("place", "guessed"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [sorted(word_features(read_text(t)[0])) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["draw"], part["votes"], part["label"], part["toxic"], pa.array(found, pa.list_(pa.string()))],
                                                 ["draw", "votes", "label", "toxic", "words"])

    chosen = scratch.write(texts.join(F.broadcast(drawn), "draw").groupBy("draw", "votes", "label", "toxic").agg(F.min("text").alias("text"))
                           .select("draw", "votes", "label", "toxic", "text").mapInArrow(words, "draw long, votes int, label double, toxic boolean, words array<string>"), "sample")
    drawn_of = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    high, low = (F.count_if("toxic") + 0.5) / (drawn_of.get(True, 0) + 1), (F.count_if(~F.col("toxic")) + 0.5) / (drawn_of.get(False, 0) + 1)
    weighed = (chosen.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.log(high / low).alias("ratio"), F.count("*").alias("n"))
               .where("n >= 5").orderBy(F.desc(F.abs("ratio") * F.sqrt("n")), "word").limit(vocabulary).collect())
    index = {r["word"]: (i, r["ratio"]) for i, r in enumerate(weighed)}
    known = docs.sparkSession.sparkContext.broadcast(index)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[known.value[w][0] for w in row if w in known.value] for row in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["votes"], batch["label"], pa.array(found, pa.list_(pa.int32()))], ["votes", "label", "found"])

    rows = chosen.orderBy("draw").select("votes", "label", "words").mapInArrow(features, "votes int, label double, found array<int>").collect()
    votes = np.array([r["votes"] for r in rows], int)
    x = np.zeros((len(rows), len(index) + len(NAMES)), "<f4")
    ratios = np.array([ratio for _, ratio in index.values()], "<f4")
    for row, r in zip(x, rows):
        row[r["found"]] = ratios[r["found"]]
    x[:, len(index):] = vote_matrix(votes)
    y = np.array([posterior[r["votes"]] if r["label"] is None else r["label"] for r in rows], float)
    side = (y >= 0.5).astype(int)
    weight = (population / np.maximum(np.bincount(side, minlength=2), 1))[side]
    scratch.drop(read, voted, chosen)
    return ToxicityModel(label_model, voters, index, fit_regression(x, y, weight) if len(rows) else np.append(np.zeros(len(NAMES)), -5.0))


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``keep``, default all) and ``score``, from 0 to 1, of each whole ``text``.

    A null text counts as empty and gets the low score of a text without any known word.
    An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand weights
    row = F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))).alias("row")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "read_text"):
                scores = list(map(shared.value.score, part["read_text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(scores, pa.float64())], ["row", "score"])

    kind = docs.select(row).schema["row"].dataType.simpleString()
    return docs.select(row, F.col("text").alias("read_text")).mapInArrow(score, f"row {kind}, score double")
