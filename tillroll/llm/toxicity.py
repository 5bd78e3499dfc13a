"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of the rows that three hashes pick from one
table: two of the whole word and one of its first letters, which inflected
forms share. Filters of several widths slide over the words, each filter keeps
its highest answer anywhere in the text, and a logistic layer weighs those.
The network starts from a bounded number of texts on the driver and then learns from
every labelled text, each task from its own; the tasks' weights are put together.
Whole texts are scored. Because classes differ in how sharply they separate
from one language to the next, each language has its own threshold; the language
is recognised from the text, and scores are stretched so that every threshold
lies at 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.language_id import Profiles, fit_profiles, fold, identify, sampled_share
from tillroll.llm.letters import encode, pieces, with_results
from tillroll.sources.tables import table_path

BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
STEM = 4
# A filter's answer in a text that is shorter than the filter.
NOTHING = -1.0
EPOCHS = 8
RATE = 0.1
# Labelled texts per class that the network starts from, before it learns from all.
TEXTS_PER_CLASS = 1400
# Every so many of ten labelled texts are kept for the thresholds.
FOR_THRESHOLDS = 3
# Thresholds are found among this many steps from 0 to 1.
STEPS = 10_000
# A text's words are looked at in portions, so that a long text needs little memory.
WORDS_AT_ONCE = 20_000
# The weights travel in this many parts.
PARTS = 64
# Words that the first texts have together at most, and one of them alone, so that the driver's memory is bounded.
WORDS_PER_CLASS = 1_000_000
WORDS_PER_TEXT = 50_000
# A word travels as three table rows of four bytes.
BYTES_PER_WORD = 12

_FACTORS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _spread(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def hashed_words(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word (three columns) and the string each word stands in."""
    codes, owner = encode(strings)
    is_letter = codes != 0
    begins = np.flatnonzero(is_letter & ~np.r_[False, is_letter[:-1]])
    if not len(begins):
        return np.zeros((0, 3), dtype=np.int32), np.zeros(0, dtype=np.int32)
    word = np.cumsum(np.bincount(begins, minlength=len(codes))) - 1
    place = np.arange(len(codes)) - begins[np.maximum(word, 0)]
    terms = _spread(codes.astype(np.uint64)) * _FACTORS[place & 255]
    stems = np.where(place < STEM, terms, np.uint64(0))
    whole = _spread(np.add.reduceat(terms, begins))
    stem = _spread(np.add.reduceat(stems, begins) + np.uint64(1))
    mask = np.uint64(BUCKETS - 1)
    rows = np.stack([whole & mask, (whole >> np.uint64(32)) & mask, stem & mask], axis=1)
    return rows.astype(np.int32), owner[begins]


def hashed_texts(texts: list[str | None]) -> list[np.ndarray]:
    """Table rows of every word, text by text."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for numbers, strings in pieces(texts):
        rows, owner = hashed_words(strings)
        for number, own in zip(numbers, np.split(rows, np.searchsorted(owner, np.arange(1, len(strings))))):
            found[number].append(own)
    return [np.concatenate(f) for f in found]


@dataclass
class Network:
    """Weights; ``filters[w]`` has shape (w * SIZE, FILTERS)."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    constant: float

    @classmethod
    def start(cls, seed: int = 1) -> Network:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32),
                   {w: random.normal(0, 0.5, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
                   random.uniform(0.2, 0.6, FILTERS * len(WIDTHS)).astype(np.float32), -1.0)

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([self.table.ravel(), *(self.filters[w].ravel() for w in WIDTHS), self.weights,
                               [self.constant]]).astype(np.float32)

    @classmethod
    def of_flat(cls, row: np.ndarray) -> Network:
        sizes = [BUCKETS * SIZE, *(w * SIZE * FILTERS for w in WIDTHS), FILTERS * len(WIDTHS)]
        table, *filters, weights, constant = np.split(row.astype(np.float32), np.cumsum(sizes))
        return cls(table.reshape(BUCKETS, SIZE), {w: f.reshape(-1, FILTERS) for w, f in zip(WIDTHS, filters)},
                   weights, float(constant[0]))

    def answers(self, rows: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        """Each filter's highest answer in each of ``count`` texts, NOTHING where it never fits."""
        best = np.full((count, FILTERS * len(WIDTHS)), NOTHING, dtype=np.float32)
        words = self.table[rows].sum(axis=1)
        for k, width in enumerate(WIDTHS):
            if len(words) < width:
                continue
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            last = len(words) - width + 1
            answer = sum(words[j:j + last] @ self.filters[width][j * SIZE:(j + 1) * SIZE]
                         for j in range(width))
            inside = np.flatnonzero(owner[:last] == owner[width - 1:])
            if not len(inside):
                continue
            text = owner[inside]
            first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            best[text[first], part] = np.maximum.reduceat(answer[inside], first, axis=0)
        return best

    def probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(best @ self.weights + self.constant, -30, 30)))


@dataclass
class Learner:
    """A network in training and, in the same form, each weight's sum of squared gradients (Adagrad)."""

    network: Network
    seen: Network

    @classmethod
    def start(cls, seed: int = 1) -> Learner:
        network = Network.start(seed)
        return cls(network, Network.of_flat(np.full(len(network.flat()), 1e-2)))

    def learn(self, rows: np.ndarray, label: int, weight: float) -> None:
        """One step on one text. Only the places where a filter answers highest receive a gradient."""
        net, seen = self.network, self.seen
        found: dict[int, list[np.ndarray]] = {}
        for start in range(0, len(rows), WORDS_AT_ONCE):
            own = rows[start:start + WORDS_AT_ONCE + max(WIDTHS) - 1]
            words = net.table[own].sum(axis=1)
            for width in WIDTHS:
                if len(own) < width:
                    continue
                last = len(own) - width + 1
                answer = sum(words[j:j + last] @ net.filters[width][j * SIZE:(j + 1) * SIZE] for j in range(width))
                at = answer.argmax(axis=0)
                places = at[:, None] + np.arange(width)
                here = [answer[at, np.arange(FILTERS)], words[places], own[places]]
                if width in found:
                    higher = here[0] > found[width][0]
                    for kept, new in zip(found[width], here):
                        kept[higher] = new[higher]
                else:
                    found[width] = here
        best = np.full(FILTERS * len(WIDTHS), NOTHING, dtype=np.float32)
        part = {width: slice(k * FILTERS, (k + 1) * FILTERS) for k, width in enumerate(WIDTHS)}
        for width, (answer, _, _) in found.items():
            best[part[width]] = answer
        error = (float(net.probability(best[None])[0]) - label) * weight
        back = (error * net.weights).astype(np.float32)
        step = error * best
        seen.weights += step ** 2
        net.weights -= RATE * step / np.sqrt(seen.weights)
        seen.constant += error ** 2
        net.constant -= RATE * error / np.sqrt(seen.constant)
        for width, (_, windows, hashed) in found.items():
            to_filter = (windows.reshape(FILTERS, -1) * back[part[width], None]).T
            to_words = (net.filters[width] * back[part[width]]).T.reshape(-1, SIZE)
            seen.filters[width] += to_filter ** 2
            net.filters[width] -= RATE * to_filter / np.sqrt(seen.filters[width])
            touched, place = np.unique(hashed.reshape(-1), return_inverse=True)
            change = np.zeros((len(touched), SIZE), dtype=np.float32)
            np.add.at(change, place, np.repeat(to_words, 3, axis=0))
            seen.table[touched] += change ** 2
            net.table[touched] -= RATE * change / np.sqrt(seen.table[touched])


def train(texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> Learner:
    """Learn from hashed texts in random order, several times over; ``weights`` has one for each class."""
    learner = Learner.start(seed)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            learner.learn(texts[i], labels[i], weights[labels[i]])
    return learner


def train_on_all(rows: DataFrame, learner: Learner, weights: np.ndarray) -> Network:
    """Go on learning from every row of ``rows`` (``toxic, text``), each task from its own.

    A weight of the result is the mean over the tasks that changed it, each counting by the squared
    gradients it added, so a word that few tasks have seen is learned from these.
    """
    shared = rows.sparkSession.sparkContext.broadcast(learner)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random = deepcopy(shared.value), np.random.default_rng(1)
        for batch in batches:
            labels, texts = batch.column(0).to_pylist(), batch.column(1)
            for i in random.permutation(len(labels)):
                own.learn(hashed_texts([texts[int(i)].as_py()])[0], labels[i], weights[labels[i]])
        gain = own.seen.flat() - shared.value.seen.flat()
        if gain.any():
            sent = [pa.array([part.tobytes() for part in np.array_split(row, PARTS)], pa.binary())
                    for row in (gain, gain * own.network.flat())]
            yield pa.record_batch([pa.array(range(PARTS), pa.int32()), *sent], names=["part", "gain", "moved"])

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": parts["part"].iloc[:1], **{
            name: [sum(np.frombuffer(p, dtype=np.float32) for p in parts[name]).tobytes()] for name in ("gain", "moved")}})

    schema = "part int, gain binary, moved binary"
    found = sorted(rows.select("toxic", "text").mapInArrow(learn, schema).groupBy("part").applyInPandas(total, schema).collect())
    if not found:
        return learner.network
    gain, moved = (np.concatenate([np.frombuffer(r[name], dtype=np.float32) for r in found]) for name in ("gain", "moved"))
    return Network.of_flat(np.divide(moved, gain, out=learner.network.flat(), where=gain > 0))


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The threshold with the highest F1 for label 1, in the middle of the gap where it lies.

    ``counts`` says how many texts have each score and label.
    """
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum((labels * counts)[order])
    f1 = 2 * hits / (np.cumsum(counts[order]) + hits[-1])
    f1[:-1][ranked[:-1] == ranked[1:]] = -1
    at = int(f1.argmax())
    below = ranked[at + 1] if at + 1 < len(ranked) else 0.0
    return float(np.clip((ranked[at] + below) / 2, 0.02, 0.98))


@dataclass
class Model:
    """A network, language profiles and a threshold per language; the last is for all others."""

    network: Network
    profiles: Profiles
    thresholds: np.ndarray

    def raw(self, texts: list[str | None]) -> np.ndarray:
        """The network's own answers, before any threshold."""
        best = np.full((len(texts), FILTERS * len(WIDTHS)), NOTHING, dtype=np.float32)
        for numbers, strings in pieces(texts):
            rows, owner = hashed_words(strings)
            np.maximum.at(best, numbers, self.network.answers(rows, owner, len(strings)))
        return self.network.probability(best)

    def score(self, texts: list[str | None]) -> np.ndarray:
        raw = self.raw(texts)
        limit = self.thresholds[identify(texts, self.profiles)[0]]
        return np.where(raw < limit, raw / (2 * limit), 0.5 + (raw - limit) / (2 * (1 - limit)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> Model:
    """Learn from all rows of ``labels`` (``doc_id, toxic``) whose document is in ``docs``.

    The network starts from up to about ``per_class`` whole texts of each class, as long as they
    have at most WORDS_PER_CLASS words together and WORDS_PER_TEXT each, then learns from every text
    but those kept for the thresholds, and these are all counted. Null labels are left out. Without
    texts of both classes, every score is below 0.5.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    number = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    profiles = fit_profiles(docs, math.inf)
    untrained = Model(Network.start(), profiles, np.full(len(profiles.languages) + 1, 0.98))
    if len(number) < 2:
        return untrained
    weights = np.array([0.5 * (number[0] + number[1]) / number[label] for label in (0, 1)])
    kept = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(10)) < FOR_THRESHOLDS
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    first = _first_texts(texts.where(~kept), known, {label: per_class * 10 / (10 - FOR_THRESHOLDS) / n for label, n in number.items()})
    truth = np.array([r.toxic for r in first], dtype=np.int64)
    if len(set(truth)) < 2:
        return untrained
    learner = train([np.frombuffer(r.words, dtype=np.int32).reshape(-1, 3) for r in first], truth,
                    0.5 * len(truth) / np.bincount(truth))
    del first
    # Labels grow with the texts, so they are never sent whole to every task.
    labelled = known.hint("merge")
    network = train_on_all(texts.where(~kept).join(labelled, "doc_id"), learner, weights)
    model = Model(network, profiles, untrained.thresholds)
    found = _scores(texts.where(kept).join(labelled, "doc_id"), model)
    if not len(found):
        return untrained
    language, step, toxic, count = found.T
    raw = (step + 0.5) / STEPS
    thresholds = np.full(len(profiles.languages) + 1, best_threshold(raw, toxic, count))
    for i in range(len(profiles.languages)):
        own = language == i
        if (toxic * count)[own].sum() >= 20 and ((1 - toxic) * count)[own].sum() >= 20:
            thresholds[i] = best_threshold(raw[own], toxic[own], count[own])
    return Model(network, profiles, thresholds)


def _first_texts(texts: DataFrame, known: DataFrame, share: dict[int, float]) -> list:
    """``doc_id, toxic, words`` of a bounded number of texts, picked by doc_id."""
    chosen = known.where(sampled_share(F.col("doc_id")) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(
                [rows.tobytes() for rows in hashed_texts(batch.column(2).to_pylist())], pa.binary())],
                names=["doc_id", "toxic", "words"])

    # Their number is bounded, so the texts need no shuffle.
    size = F.length("words")
    so_far = Window.partitionBy("toxic").orderBy(sampled_share(F.col("doc_id")), "doc_id", "words")
    return sorted(texts.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "toxic", "text")
                  .mapInArrow(words, "doc_id long, toxic int, words binary")
                  .where(size <= WORDS_PER_TEXT * BYTES_PER_WORD)
                  .withColumn("total", F.sum(size).over(so_far))
                  .where(F.col("total") <= WORDS_PER_CLASS * BYTES_PER_WORD).drop("total").collect())


def _scores(rows: DataFrame, model: Model) -> np.ndarray:
    """How many texts of ``rows`` have each language, step of the raw score and label; one row for each."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            step = np.minimum(shared.value.raw(texts) * STEPS, STEPS - 1).astype(np.int32)
            language = identify(texts, shared.value.profiles)[0].astype(np.int32)
            yield pa.record_batch([pa.array(language), pa.array(step), batch.column(0)], names=["language", "step", "toxic"])
    counts = rows.select("toxic", "text").mapInArrow(judge, "language int, step int, toxic int") \
        .groupBy("language", "step", "toxic").count().collect()
    return np.array(sorted(map(tuple, counts)), dtype=np.int64)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, from ``text`` alone; from 0.5 on a text counts as toxic.

    Null, empty and wordless texts get the score of a text in which no filter answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_results(docs, {"score": T.DoubleType()}, lambda texts: [pa.array(shared.value.score(texts))])


def fit_outside_fold(spark: SparkSession, folder: str, docs: DataFrame) -> Model:
    """A model learned from all labelled documents but fold 0 of 5."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    learned = fold(F.col("doc_id"), 5) != 0
    return fit(docs.where(learned), labels.where(learned))


def document_toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out of the training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score_toxicity(docs.select("doc_id", "text"), fit_outside_fold(spark, folder, docs)).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
