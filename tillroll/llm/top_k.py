"""Exact search for the rows with the highest inner products, by columnar branch and bound.

Vectors are compared as integers. Candidates lie in memory by dimension, and scores
are added up block by block of dimensions. What the dimensions still to come can add is at
most the product of the two vectors' remaining lengths; a candidate that cannot
reach the query's best scores with it is dropped, and only the survivors are carried on.

Queries are sent to the candidates in parts of bounded size, so candidates are never shuffled.
A first search among a sample gives every query a score that its results have to reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.language_id import sampled_share
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

K = 10
SCALE = 1024
# Numbers in the queries that are sent to all executors at once (8 bytes each).
NUMBERS_AT_ONCE = 2_000_000
# Candidates in the sample that gives the first bounds.
SAMPLE = 5_000
# Dimensions added up between two tests, and pairs of a query and a candidate in memory at once.
BLOCK = 16
PAIRS_AT_ONCE = 2_000_000
# When fewer candidates than this share survive, they are carried on one by one.
SPARSE = 0.1


def whole_numbers(embedding: Column) -> Column:
    """``floor(SCALE * x)`` of each component, or null for a vector that takes no part."""
    numbers = F.transform(embedding.cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    length = F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x)
    # A null or non-finite component makes the length null, infinite or not a number.
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")))
    return F.when(finite & (F.size(embedding) > 0) & (length < 2.0 ** 62), numbers)


def _rest(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector's part from every block on, rounded up; a row per block."""
    squares = vectors.astype(np.float64) ** 2
    return np.stack([np.sqrt(squares[start:].sum(axis=0)) * (1 + 1e-9)
                     for start in range(0, len(vectors), BLOCK)] + [np.zeros(vectors.shape[1])])


def survivors(queries: np.ndarray, candidates: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of all pairs whose inner product is at least the query's bound, and the products.

    Both tables have a row per dimension and a column per vector.
    """
    mass_q, mass_c = _rest(queries), _rest(candidates)
    # Integers beyond 2^53 lose up to so much when they are compared with a mass.
    slack = 0 if queries.dtype == np.float64 else 2 ** 11
    scores = np.zeros((queries.shape[1], candidates.shape[1]), dtype=queries.dtype)
    q = c = None
    for block, start in enumerate(range(0, len(queries), BLOCK), 1):
        part = slice(start, start + BLOCK)
        if q is None:
            scores += queries[part].T @ candidates[part]
            alive = scores + np.outer(mass_q[block], mass_c[block]) + slack >= bounds[:, None]
            if start + BLOCK >= len(queries) or np.count_nonzero(alive) < SPARSE * alive.size:
                q, c = np.nonzero(alive)
                scores = scores[q, c]
        else:
            for row_q, row_c in zip(queries[part], candidates[part]):
                scores += row_q[q] * row_c[c]
            alive = scores + mass_q[block][q] * mass_c[block][c] + slack >= bounds[q]
            q, c, scores = q[alive], c[alive], scores[alive]
    return q, c, scores


class Best:
    """The highest scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int):
        # Dimensions with the queries' largest components first: then little mass remains early.
        self.order = np.argsort(-(queries.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.ids, self.k, self.bounds = ids, k, bounds.copy()
        self.queries = np.ascontiguousarray(queries.T[self.order])
        self.found = [np.zeros(0, dtype=np.int64) for _ in range(3)]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        candidates = np.ascontiguousarray(vectors.T[self.order])
        # Sums of products stay below the product of the lengths; up to 2^53 doubles are exact and faster.
        kind = np.float64 if _rest(candidates)[0].max() * _rest(self.queries)[0].max() < 2 ** 53 else np.int64
        candidates, queries = candidates.astype(kind), self.queries.astype(kind)
        step = max(1, PAIRS_AT_ONCE // len(ids))
        found = []
        for start in range(0, len(self.ids), step):
            q, c, scores = survivors(queries[:, start:start + step], candidates, self.bounds[start:start + step])
            q = q + start
            other = self.ids[q] != ids[c]
            before = slice(*np.searchsorted(self.found[0], [start, start + step]))
            found.append(self._best(*(np.concatenate([old[before], new]) for old, new in zip(
                self.found, (q[other], ids[c[other]], scores[other].astype(np.int64))))))
        self.found = [np.concatenate(parts) for parts in zip(*found)]

    def _best(self, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        order = np.lexsort((ids, -scores, q))
        q, ids, scores = q[order], ids[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == self.k - 1
        self.bounds[q[last]] = np.maximum(self.bounds[q[last]], scores[last])
        return [x[rank < self.k] for x in (q, ids, scores)]


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` selects the queries among its rows.
    Components count as ``floor(SCALE * x)``. Ties go to the smaller ``vec_id``. Vectors that are
    null, empty or hold null or non-finite components take no part, nor do rows without an id and
    vectors so long that scores would not fit into 64 bits. Only vectors of equal length are compared.
    A repeated row is a candidate as often as it occurs. Rows with a query's own id are not its candidates, and
    an id with several vectors queries with the smallest.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.withColumn("chosen", F.coalesce(is_query, F.lit(False))) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("numbers"), "chosen") \
        .where(F.col("vec_id").isNotNull() & F.col("numbers").isNotNull()).checkpoint()
    queries = rows.where("chosen").groupBy("vec_id").agg(F.min("numbers").alias("numbers"))
    # Parts are written as they are found, so a lost executor repeats one part at most.
    results = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for length, count in sorted(map(tuple, queries.groupBy(F.size("numbers")).count().collect())):
        same = rows.where(F.size("numbers") == length).select("vec_id", "numbers")
        sample = same.where(sampled_share(F.col("vec_id")) < SAMPLE / max(1, same.count())).toArrow()
        parts = -(-count * length // NUMBERS_AT_ONCE)
        for part in range(parts):
            own = queries.where((F.size("numbers") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)).toArrow()
            if own.num_rows:
                results = results.unionByName(_search(same, own, sample, length, k).checkpoint())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, queries: pa.Table, sample: pa.Table, length: int, k: int) -> DataFrame:
    """Each partition's best candidates for the queries."""
    ids = queries["vec_id"].to_numpy()
    numbers = _matrix(queries["numbers"].combine_chunks(), length)
    first = Best(ids, numbers, np.full(len(ids), -2 ** 62), k)
    # A few rows give the bounds with which most others are dropped early.
    for rows_now in (sample.slice(0, 5 * k), sample.slice(5 * k)):
        if rows_now.num_rows:
            first.add(rows_now["vec_id"].to_numpy(), _matrix(rows_now["numbers"].combine_chunks(), length))
    shared = rows.sparkSession.sparkContext.broadcast((ids, numbers, first.bounds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*shared.value, k)
        for batch in batches:
            if batch.num_rows:
                best.add(batch.column(0).to_numpy(), _matrix(batch.column(1), length))
        q, found, scores = best.found
        yield pa.record_batch([pa.array(best.ids[q]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])
    return rows.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings``."""
    return top_k(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 100 == 0)
