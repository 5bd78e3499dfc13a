"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Rotating the vectors by their
place in an n-gram and multiplying them binds the letters to one n-gram
vector; adding up a text's n-gram vectors bundles them to a text vector.
A language's prototype is the sum of its training texts' unit vectors, and a
text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.letters import encode, pieces, with_results
from tillroll.session import scratch_dir
from tillroll.sources.tables import table_path

DIMENSIONS = 512
UNKNOWN = "und"
# Training texts per language: enough for a stable prototype at any corpus size.
TEXTS_PER_LANGUAGE = 2000
# A text with fewer letters says too little to tell a language that was never learned.
LETTERS_TO_JUDGE = 200
# Three-letter codes below this bound are counted in a table, others are sorted.
TABLE_SIZE = 1 << 24


@dataclass(frozen=True)
class Profiles:
    """Language names and their prototypes, one unit vector per row."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@cache
def letter_vector(code: int) -> np.ndarray:
    """The letter's random vector, equal in every process; 0 stands for a word's edge."""
    return np.random.default_rng([code, DIMENSIONS]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _grams(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of each distinct trigram; then, for every place, its trigram and its string."""
    codes, owner = encode(strings)
    alphabet = np.flatnonzero(np.bincount(codes))
    size = len(alphabet)
    place = np.zeros(alphabet[-1] + 1, dtype=np.int64)
    place[alphabet] = np.arange(size)
    rank = place[codes]
    inside = owner[2:] == owner[:-2]
    grams = ((rank[:-2] * size + rank[1:-1]) * size + rank[2:])[inside]
    if size ** 3 <= TABLE_SIZE:
        seen = np.zeros(size ** 3, dtype=bool)
        seen[grams] = True
        distinct = np.flatnonzero(seen)
        number = np.zeros(size ** 3, dtype=np.int64)
        number[distinct] = np.arange(len(distinct))
        number = number[grams]
    else:
        distinct, number = np.unique(grams, return_inverse=True)
    letters = np.stack([distinct // (size * size), distinct // size % size, distinct % size], axis=1)
    return alphabet[letters], number, owner[2:][inside]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One row per text; a row of zeros where a text has no letters."""
    vectors = np.zeros((len(texts), DIMENSIONS), dtype=np.float64)
    for numbers, strings in pieces(texts):
        letters, gram, owner = _grams(strings)
        if not len(letters):
            continue
        alphabet = np.unique(letters)
        table = np.stack([letter_vector(int(c)) for c in alphabet])
        first, second, third = np.searchsorted(alphabet, letters).T
        bound = (np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second]
                 * table[third]).astype(np.float32)
        # Strings are few thousand characters on average: go on in groups that keep the counts small.
        step = max(1, TABLE_SIZE // 4 // len(letters))
        bounds = np.searchsorted(owner, np.arange(0, len(strings) + step, step))
        for i, start in enumerate(range(0, len(strings), step)):
            rows = min(step, len(strings) - start)
            here = slice(bounds[i], bounds[i + 1])
            counts = np.bincount((owner[here] - start) * np.int64(len(letters)) + gram[here],
                                 minlength=rows * len(letters)).reshape(rows, -1)
            np.add.at(vectors, numbers[start:start + rows], counts.astype(np.float32) @ bound)
    return vectors


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def identify(texts: list[str | None], profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Position of each text's language in the profiles (-1: unknown) and its cosine, at least 0."""
    vectors = _unit(text_vectors(texts))
    if not profiles.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    cosines = vectors @ profiles.prototypes.T
    best = cosines.argmax(axis=1)
    score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
    return np.where(vectors.any(axis=1), best, -1), np.where(vectors.any(axis=1), score, 0.0)


def sampled_share(column: Column) -> Column:
    """A number from 0 to 1 that depends on the column's value alone, to sample rows repeatably."""
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1_000_003)) / 1_000_003


def fit_profiles(docs: DataFrame, per_language: float = TEXTS_PER_LANGUAGE) -> Profiles:
    """Learn a prototype for each non-null ``lang`` of ``docs`` from up to about
    ``per_language`` of its whole texts, sampled by ``doc_id``; infinity takes all."""
    known = docs.where(F.col("lang").isNotNull())
    share = {r["lang"]: per_language / r["count"] for r in known.groupBy("lang").count().collect()}
    if not share:
        return Profiles((), np.zeros((0, DIMENSIONS)))
    limits = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            vectors = _unit(text_vectors(batch.column(1).to_pylist()))
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        for lang, vector in total.items():
            yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)),
                                   pa.array(vector)], names=["lang", "dimension", "value"])

    sums = known.where(sampled_share(F.col("doc_id")) < limits[F.col("lang")]) \
        .select(F.col("lang").cast("string"), F.col("text").cast("string")) \
        .mapInArrow(bundles, "lang string, dimension long, value double") \
        .groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect()
    languages = tuple(sorted({r.lang for r in sums}))
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in sums:
        prototypes[languages.index(r.lang), r.dimension] = r.value
    return Profiles(languages, _unit(prototypes))


def predict_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from ``text`` alone.

    ``lang_pred`` is ``und`` and the score 0 where the text is null or has no letters.
    """
    names = [*profiles.languages, UNKNOWN]

    def predict(texts: list[str | None]) -> list[pa.Array]:
        best, score = identify(texts, profiles)
        return [pa.array([names[i] for i in best], pa.string()), pa.array(score)]
    return with_results(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()}, predict)


def in_learned_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``predict_languages`` without the texts that are in none of the learned languages.

    These are texts without letters, and longer ones whose cosine is less than a third of what 99 % of the
    documents labelled with the predicted language reach; a single word repeated stays above that.
    A language without labelled documents has no such bound.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "languages")
    # Written once: the bounds come from all scores, so the texts would otherwise be scored twice.
    predict_languages(docs, profiles).write.parquet(path)
    judged = spark.read.parquet(path)
    reached = judged.where((F.col("lang") == F.col("lang_pred")) & (F.length("text") >= LETTERS_TO_JUDGE)) \
        .groupBy("lang_pred").agg(F.percentile_approx("score", 0.01).alias("score")).collect()
    floors = F.create_map(*(F.lit(x) for r in reached for x in (r.lang_pred, r.score / 3)), F.lit(UNKNOWN), F.lit(0.0))
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    return judged.where(
        (F.col("lang_pred") != UNKNOWN)
        & ((F.col("score") >= F.coalesce(floors[F.col("lang_pred")], F.lit(0.0))) | (letters < LETTERS_TO_JUDGE)))


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out of the training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    profiles = fit_profiles(docs.where(fold(F.col("doc_id"), 4) != 2))
    return predict_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
