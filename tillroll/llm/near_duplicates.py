"""Near-duplicate documents by SimHash and a binary trie self-join.

A document's fingerprint has a bit set where more than half of its word
shingles' XXH64 hashes have it set. Two documents are near duplicates when
their fingerprints differ in a few bits, and a group is everything reachable
over such links.

Fingerprints that differ in at most k bits agree in at least one of k + 1
equal parts. So each distinct fingerprint is placed in k + 1 tries, each with
another part at the top, and only fingerprints below the same top node meet.
There, pairs of trie nodes are traversed together: differing bits add up on
the way down and a pair of nodes is dropped once they exceed the limit. The
search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import Forest, meet_in_blocks
from tillroll.operators.graph import connected_components
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

SEED = 42
BITS = 64
# Fingerprints below one top node that a task compares at once.
BLOCK_ROWS = 50_000
# Node pairs held at once while traversing.
FRONTIER = 1_000_000
# Shingles whose bits are counted at once, so that a very long text needs little memory.
SHINGLES_AT_ONCE = 50_000


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of one text; without words it is zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII case and space only
    if not words:
        return 0
    if len(words) < shingle:
        parts, total = iter([b" ".join(words)]), 1
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    hashes = map(xxhash.xxh64_intdigest, parts, repeat(SEED))
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        some = np.fromiter(hashes, dtype="<u8", count=min(SHINGLES_AT_ONCE, total - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` for every document; ``bits`` is the fingerprint as a signed long."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))],
                                  names=["doc_id", "bits"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(prints, "doc_id long, bits long")


def _first_set(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """In each sorted range [low, high) the first position whose ``bit`` is set."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) >> 1
        is_set = (keys[middle] >> np.uint64(bit)) & np.uint64(1) == 1
        high[open_[is_set]] = middle[is_set]
        low[open_[~is_set]] = middle[~is_set] + 1
    return low


def close_pairs(keys: np.ndarray, pairs: np.ndarray, top: int, max_bits: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints within ``max_bits``, from pairs of trie nodes.

    A node is a range of the sorted ``keys`` that agree above bit ``top``. A row
    of ``pairs`` holds start and end of two nodes and the bits in which they differ.
    """
    stack = [(pairs, top)]
    while stack:
        pairs, bit = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(half, bit) for half in np.array_split(pairs, 2)]
            continue
        a0, a1, b0, b1, _ = pairs.T
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1) if bit >= 0 else np.ones(len(pairs), dtype=bool)
        one, two = a0[leaf], b0[leaf]
        near = (one != two) & (np.bitwise_count(keys[one] ^ keys[two]) <= max_bits)
        if near.any():
            yield one[near], two[near]
        pairs = pairs[~leaf]
        if not len(pairs):
            continue
        a0, a1, b0, b1, differ = pairs.T
        a, b = _first_set(keys, a0, a1, bit), _first_set(keys, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        apart = ~same
        children = np.concatenate([
            np.stack([a0, a, b0, b, differ], axis=1),
            np.stack([a, a1, b, b1, differ], axis=1),
            np.stack([a0, a, b, b1, differ + 1], axis=1),
            np.stack([a, a1, b0, b, differ + 1], axis=1)[apart]])
        a0, a1, b0, b1, differ = children.T
        stack.append((children[(a0 < a1) & (b0 < b1) & (differ <= max_bits)], bit - 1))


def _links_below(max_bits: int, width: int):
    """For a partition of blocks: a spanning forest of the close fingerprints in it."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        part, low, high, own, turned, first = (c.to_numpy() for c in table.columns)
        keys = turned.view(np.uint64)
        top = keys >> np.uint64(BITS - width)
        order = np.lexsort((keys, own, high, low, top, part))
        part, low, high, own, top, keys, first = (
            x[order] for x in (part, low, high, own, top, keys, first))
        node = np.flatnonzero(np.r_[True, (np.diff(part) != 0) | (np.diff(top) != 0) | (np.diff(low) != 0)
                                    | (np.diff(high) != 0) | (np.diff(own) != 0)])
        end = np.r_[node[1:], len(keys)]
        alone = np.flatnonzero(low[node] == high[node])
        left = np.flatnonzero((own[node] == low[node]) & (low[node] != high[node]))
        left = left[left + 1 < len(node)]
        left = left[(own[node[left + 1]] == high[node[left]]) & (low[node[left + 1]] == low[node[left]])
                    & (top[node[left + 1]] == top[node[left]]) & (part[node[left + 1]] == part[node[left]])]
        one, two = np.r_[alone, left], np.r_[alone, left + 1]
        pairs = np.stack([node[one], end[one], node[two], end[two], np.zeros_like(one)], axis=1)
        forest = Forest(len(keys))
        for a, b in close_pairs(keys, pairs, BITS - width - 1, max_bits):
            forest.link(a, b)
        child, root = forest.edges()
        yield pa.record_batch([pa.array(first[child]), pa.array(first[root])], names=["src", "dst"])
    return links


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reachable over links. Null, empty and wordless texts have the
    fingerprint zero and are linked like any other. Repeated rows come back as
    often as they came. A null doc_id keeps its row and never names a group.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    # Exact copies collapse before the shuffle; from here on each fingerprint is one row.
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first")) \
        .where(F.col("first").isNotNull()).checkpoint()
    parts = max_bits + 1
    width = BITS // parts
    turned = [F.when(F.lit(p > 0), F.shiftleft("bits", p * width).bitwiseOR(
        F.shiftrightunsigned("bits", BITS - p * width))).otherwise(F.col("bits")) for p in range(parts)]
    placed = classes.select("first", F.posexplode(F.array(*turned)).alias("part", "turned")) \
        .withColumn("top", F.shiftrightunsigned("turned", BITS - width))
    blocks = meet_in_blocks(placed, ["part", "top"], "first", BLOCK_ROWS)
    edges = blocks.repartition("part", "top", "low", "high") \
        .select("part", "low", "high", "own", "turned", "first") \
        .mapInArrow(_links_below(max_bits, width), "src long, dst long").distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(nodes, edges)
    named = classes.join(groups, classes["first"] == groups["node"], "left") \
        .select("bits", F.coalesce("component", "first").alias("component_id")).checkpoint()
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, three bits."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), 3, 3)
