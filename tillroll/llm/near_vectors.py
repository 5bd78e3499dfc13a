"""Near-duplicate embeddings by an inverted multi-index.

The two halves of a vector are quantised with a codebook each; a pair of codes
is a cell of the product grid. A query visits cells in the order of their distance,
merging the two sorted lists of half distances, until the share of close
vectors stated as target recall lies in the visited cells. What is found there is
verified by cosine. Vectors of different labels never meet.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import Forest, meet_in_blocks
from tillroll.llm.language_id import sampled_share
from tillroll.operators.graph import connected_components
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

# Distinct vectors that the codebooks and the number of visited cells are fitted on.
SAMPLE = 10_000
TARGET_RECALL = 0.98
# Vectors per grid cell on average, over all labels, and rows of a cell compared in one task.
CELL_ROWS = 1000
BLOCK_ROWS = 2000
# Rows of a block compared with all others at once, so that the matrix of cosines stays small.
STRIP_ROWS = 250


def codebook(points: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Centres of a k-means clustering."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), size, replace=False)]
    for _ in range(10):
        nearest = half_distances(points, centres).argmin(axis=1)
        for i in range(size):
            if (nearest == i).any():
                centres[i] = points[nearest == i].mean(axis=0)
    return centres


def half_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)).clip(0)


def nearest_cells(first: np.ndarray, second: np.ndarray, most: int) -> list[int]:
    """Multi-sequence traversal: cell numbers by the sum of the two halves' distances."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, pushed, cells = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while heap and len(cells) < most:
        _, i, j = heapq.heappop(heap)
        cells.append(int(a[i]) * len(second) + int(b[j]))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in pushed:
                pushed.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of cells that a query visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def cells(self, units: np.ndarray, most: int | None = None) -> list[list[int]]:
        half = self.first.shape[1]
        one, two = half_distances(units[:, :half], self.first), half_distances(units[:, half:], self.second)
        return [nearest_cells(a, b, most or self.visits) for a, b in zip(one, two)]


def fit(sample: np.ndarray, rows: int, threshold: float, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks for ``rows`` vectors, and how many cells reach the target recall.

    The recall is measured with neighbours placed in a random direction exactly at
    the threshold, the farthest that still have to be found.
    """
    half = sample.shape[1] // 2
    size = int(np.clip(round((rows / CELL_ROWS) ** 0.5), 1, len(sample)))
    index = MultiIndex(codebook(sample[:, :half], size, 1), codebook(sample[:, half:], size, 2), size * size)
    random = np.random.default_rng(3)
    queries = sample[random.choice(len(sample), min(500, len(sample)), replace=False)]
    aside = random.normal(size=queries.shape)
    aside -= (aside * queries).sum(axis=1, keepdims=True) * queries
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = threshold * queries + (1 - threshold ** 2) ** 0.5 * aside
    one, two = half_distances(queries[:, :half], index.first), half_distances(queries[:, half:], index.second)
    ranks = []
    for a, b, (home,) in zip(one, two, index.cells(near, 1)):
        limit = a[home // size] + b[home % size]
        # Cells nearer than the neighbour's, counted by half instead of visited.
        ranks.append(np.searchsorted(np.sort(b), limit - a).sum())
    index.visits = int(np.quantile(ranks, recall, method="higher")) + 1
    return index


def _unit(values: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very small or large components keep their digits.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_py(), dtype=np.float64) for v in column])


def near_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Rows link when their labels
    are equal and their cosine is at least ``threshold``. Null ids and labels, and vectors that are
    null, zero, or hold null or non-finite values, link with nothing. Vectors of different
    lengths never link. Equal vectors are compared once and counted as often as they occur.
    """
    checkpoint_dir(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for values in batch.column(2).to_pylist():
                usable = values and None not in values and np.isfinite(values).all() and any(values)
                packed.append(np.array(values, dtype=np.float64).tobytes() if usable else None)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                  names=["vec_id", "label", "vector"])
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")) \
        .mapInArrow(pack, "vec_id long, label string, vector binary").checkpoint()
    alone = F.col("vec_id").isNull() | F.col("label").isNull() | F.col("vector").isNull()
    classes = rows.where(~alone).groupBy("label", "vector") \
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    found = None
    for length, count in classes.groupBy(F.length("vector")).count().collect():
        part = _compare(classes.where(F.length("vector") == length), count, threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = found.checkpoint()
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    edges = found.where(F.col("first") != F.col("root")).select(F.col("first").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    # Written first: then both sides of the last join are plain shuffles, and a vector that
    # very many rows share is split over tasks.
    named = classes.join(links, "first", "left").join(groups, classes["first"] == groups["node"], "left").select(
        F.col("label").alias("own_label"), F.col("vector").alias("own_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component")).checkpoint()
    return rows.join(named, F.col("vec_id").isNotNull() & (F.col("label") == F.col("own_label"))
                     & (F.col("vector") == F.col("own_vector")), "left") \
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compare(classes: DataFrame, count: int, threshold: float) -> DataFrame:
    """``first, links, root``: per block, a class's linked rows and its tree in the spanning forest."""
    sample = classes.where(sampled_share(F.col("first")) < SAMPLE / count).orderBy("first").select("vector").collect()
    if not sample:
        sample = classes.orderBy("first").limit(1).select("vector").collect()
    index = fit(_unit(np.stack([np.frombuffer(r.vector, dtype=np.float64) for r in sample])), count, threshold)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(_unit(_vectors(batch.column(1))))
                yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                      names=["label", "vector", "first", "copies", "cells"])

    def links(table: pa.Table) -> pa.Table:
        units = _unit(_vectors(table["vector"]))
        home_cell, own, copies, first = (table[c].to_numpy() for c in ("home_cell", "own", "copies", "first"))
        home = home_cell == table["cell"][0].as_py()
        across = table["low"][0].as_py() != table["high"][0].as_py()
        # A visitor counts the rows at home here. They count it too, unless they visit its cell and count it there.
        cells, at = np.unique(home_cell, return_inverse=True)
        unseen = np.zeros((len(units), len(cells)), dtype=bool)
        if home.any():
            visits = np.stack(table["visits"].filter(pa.array(home)).to_pylist())
            for i, cell in enumerate(cells):
                unseen[home, i] = ~(visits == cell).any(axis=1)
        forest = Forest(len(units))
        counts = np.zeros(len(units), dtype=np.int64)
        for begin in range(0, len(units), STRIP_ROWS):
            strip = np.arange(begin, min(begin + STRIP_ROWS, len(units)))
            close = (units[strip] @ units.T >= threshold) & (home | unseen[strip][:, at])
            close[strip - begin, strip] = False
            if across:
                close &= own[strip, None] != own
            counts[strip] = close @ copies
            one, two = np.nonzero(close)
            forest.link(strip[one], two)
        found = np.flatnonzero(counts)
        return pa.table({"first": first[found], "links": counts[found], "root": first[forest.root][found]})

    visited = classes.mapInArrow(
        visit, "label string, vector binary, first long, copies long, cells array<int>") \
        .select("label", "vector", "first", "copies", "cells", F.posexplode("cells").alias("place", "cell")) \
        .withColumn("home_cell", F.col("cells")[0]) \
        .withColumn("visits", F.when(F.col("place") == 0, F.col("cells"))).drop("place", "cells")
    blocks = meet_in_blocks(visited, ["label", "cell"], "first", BLOCK_ROWS)
    return blocks.groupBy("label", "cell", "low", "high").applyInArrow(links, "first long, links long, root long")


def near_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the ``embeddings`` table at a cosine of 0.93."""
    return near_vectors(spark.read.parquet(table_path(folder, "embeddings")), 0.93)
