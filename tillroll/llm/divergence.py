"""How the words of a language's sources differ from each other and from the whole language.

Terms are counted in numpy, in buckets by length: up to 8 bytes fit into one
64-bit word and up to 16 into two, which are radix-sorted by 16-bit digits; longer
terms of each length are sorted as bytes. In sorted order equal terms form runs,
whose lengths are the counts. Spark adds the counts up by term.

Two smoothed term distributions p and q, in parts of a billion, differ at a term by
``(p - q)^2 / (p + q)``. Summed over all terms this measures two sources' distance; the
terms where a source exceeds its language most are those that mark it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.utf8 import runs, slices
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

# A term is kept in a language if so many of its documents have it.
DOCUMENTS_PER_TERM = 10
TOP_TERMS = 10
# Counts (one per source and term) compared in one task, and table entries compared at once.
COUNTS_PER_BLOCK = 200_000
ENTRIES_AT_ONCE = 1_000_000
# Up to this many languages (about 20 bytes each) are sent to all executors.
LANGUAGES_TO_BROADCAST = 100_000
SCALE_STEPS = 3  # probabilities are parts of 1000 ** 3

_BYTES = np.arange(256)
_IN_TERM = (_BYTES >= 0x80) | ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
# Keeps the first n bytes of a word, the lowest in little-endian order.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order by 64-bit words, the last one counting most."""
    order = np.arange(len(words[0]))
    for word in words:
        for digit in word.astype("<u8", copy=False).view("<u2").reshape(-1, 4).T:
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(text: np.ndarray, begin: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per bucket: the terms' places in ``begin`` in sorted order, where a new term starts, and the terms."""
    def load(at: np.ndarray, count: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
        return words[at] & _FIRST_BYTES[count]

    for low, high in ((1, 8), (9, 16)):
        own = np.flatnonzero((size >= low) & (size <= high))
        if len(own):
            words = [load(begin[own], np.minimum(size[own], 8))]
            if low > 8:
                words.append(load(begin[own] + 8, size[own] - 8))
            order = radix_order(words)
            words = np.stack([word[order] for word in words], axis=1)
            yield own[order], (words[1:] != words[:-1]).any(axis=1), words.view(f"S{8 * words.shape[1]}")[:, 0]
    long = np.flatnonzero(size > 16)
    for length in np.unique(size[long]):
        own = long[size[long] == length]
        terms = np.ndarray(len(text) - length + 1, dtype=f"S{length}", buffer=text, strides=(1,))[begin[own]]
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        yield own[order], terms[1:] != terms[:-1], terms


def count_terms(text: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``group, term, occurrences, documents`` of all terms, as arrays per bucket.

    ``text`` and ``offsets`` are as ``utf8.slices`` gives them; ``group`` has a number per text
    and ascends.
    """
    begin, end = runs(_IN_TERM[text], offsets)
    owner = np.searchsorted(offsets, begin, side="right") - 1
    for at, changes, terms in _buckets(_LOWER[text], begin, end - begin):
        doc = owner[at]
        new_run = np.r_[True, changes | (group[doc[1:]] != group[doc[:-1]])]
        new_doc = new_run | np.r_[True, doc[1:] != doc[:-1]]
        first = np.flatnonzero(new_run)
        yield (group[doc[first]], terms[first], np.diff(np.r_[first, len(at)]),
               np.add.reduceat(new_doc.astype(np.int64), first))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: partial counts of each text slice, to be added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # With equal groups side by side, a term's run needs no further sorting by group.
            batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")]))
            for rows, text, offsets in slices(batch, 2):
                lang, source = (rows.column(i).dictionary_encode() for i in (0, 1))
                codes = [c.indices.to_numpy() for c in (lang, source)]
                group = np.cumsum(np.r_[0, (np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)])
                first = np.searchsorted(group, np.arange(group[-1] + 1))
                for own, terms, occurrences, documents in count_terms(text, offsets, group):
                    at = pa.array(first[own])
                    yield pa.record_batch(
                        [rows.column(0).take(at), rows.column(1).take(at),
                         pa.array(terms.tolist(), pa.binary()).view(pa.string()), pa.array(occurrences),
                         pa.array(documents)], names=["lang", "source", "term", "n", "docs"])
    return docs.select("lang", "source", "text") \
        .mapInArrow(count, "lang string, source string, term string, n long, docs long")


def probability(n: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10^9 (n + 2) / (total + 2 terms))`` by long division, so that nothing overflows."""
    whole = total + 2 * terms
    rest = np.asarray(n, dtype=np.int64) + 2
    parts = np.zeros_like(rest)
    for _ in range(SCALE_STEPS):
        parts = parts * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return parts + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare(table: pa.Table) -> pa.Table:
    """Distances and marking terms of one block; see ``source_divergence`` for its rows."""
    groups = table.filter(pc.is_null(table["term"])).sort_by("source").combine_chunks()
    terms = table.filter(pc.is_valid(table["term"])).sort_by("term").combine_chunks()
    names, count = groups["source"], groups.num_rows
    lang_total, kept = groups["lang_total"][0].as_py(), groups["vocabulary"][0].as_py()
    distance = np.zeros((count, count), dtype=np.int64)
    marks = [np.zeros(0, dtype=np.int64)] * 3
    if terms.num_rows:
        totals = groups["n"].to_numpy()
        counts = terms["sources"].combine_chunks()
        sizes = pc.list_value_length(counts).to_numpy()
        row = np.repeat(np.arange(terms.num_rows), sizes)
        own = pc.index_in(counts.flatten().field("source"), names.combine_chunks()).to_numpy()
        p = probability(counts.flatten().field("n").to_numpy(), totals[own], kept)
        absent = probability(np.zeros(count, dtype=np.int64), totals, kept)
        step = max(1, ENTRIES_AT_ONCE // count)
        for start in range(0, terms.num_rows, step):
            here = slice(*np.searchsorted(row, [start, start + step]))
            # One row per source, so that a source's terms lie side by side.
            block = np.repeat(absent[:, None], min(step, terms.num_rows - start), axis=1)
            block[own[here], row[here] - start] = p[here]
            for i in range(count - 1):
                distance[i, i + 1:] += difference(block[i + 1:], block[i]).sum(axis=1)
        q = probability(terms["n"].to_numpy(), lang_total, kept)[row]
        above = np.flatnonzero(p > q)
        value = difference(p[above], q[above])
        order = np.lexsort((row[above], -value, own[above]))
        place = own[above][order]
        top = order[np.arange(len(order)) - np.searchsorted(place, place) < TOP_TERMS]
        marks = [own[above][top], row[above][top], value[top]]
    one, two = np.nonzero(~np.eye(count, dtype=bool))
    parts = [("pair", names.take(pa.array(one)), names.take(pa.array(two)), (distance + distance.T)[one, two]),
             ("term", names.take(pa.array(marks[0])), terms["term"].take(pa.array(marks[1])), marks[2])]
    lang = groups["lang"][0].as_py()
    return pa.concat_tables([pa.table({
        "lang": pa.array([lang] * len(value), pa.string()), "source": source, "part": pa.array([part] * len(value), pa.string()),
        "item": item, "value": pa.array(value, pa.int64())}) for part, source, item, value in parts])


def source_divergence(docs: DataFrame, documents_per_term: int = DOCUMENTS_PER_TERM) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    ``docs`` needs ``text``, ``lang`` and ``source``; null counts as empty. Part ``pair`` has the
    distance to every other source of the language, part ``term`` up to TOP_TERMS terms that are
    more frequent in the source than in its language. Only terms in ``documents_per_term``
    documents of the language count. Terms are runs of letters a to z, of either case, and of all characters
    beyond ASCII. Rank 1 has the highest value; equal values are ranked by item.
    Sources without terms are compared too; a language's only source has no ``pair`` row, and an
    empty table gives no rows. Repeated rows count as often as they occur.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Slices have added up their terms, so few rows share one, and a single shuffle serves both sums.
    terms = term_counts(docs).repartition("lang", "term") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                     F.collect_list(F.struct("source", "n")).alias("sources")) \
        .where(F.col("docs") >= documents_per_term).drop("docs").checkpoint()
    languages = terms.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("vocabulary"),
        F.ceil(F.sum(F.size("sources")) / COUNTS_PER_BLOCK).alias("blocks"))
    totals = terms.select("lang", F.explode("sources").alias("s")) \
        .groupBy("lang", F.col("s.source").alias("source")).agg(F.sum("s.n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left") \
        .join(languages, "lang", "left").fillna(0, ["n", "lang_total", "vocabulary"]).fillna(1, ["blocks"]) \
        .select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                F.lit(None).cast("string").alias("term"), "source", "n",
                F.lit(None).cast("array<struct<source:string,n:bigint>>").alias("sources"), "lang_total", "vocabulary")
    blocks = languages.select("lang", "blocks")
    if languages.count() <= LANGUAGES_TO_BROADCAST:
        blocks = F.broadcast(blocks)
    dealt = terms.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "term",
        F.lit(None).cast("string").alias("source"), "n", "sources",
        F.lit(None).cast("long").alias("lang_total"), F.lit(None).cast("long").alias("vocabulary"))
    found = groups.unionByName(dealt).groupBy("lang", "block") \
        .applyInArrow(compare, "lang string, source string, part string, item string, value long")
    # A term lies in one block and a pair in all blocks of its language.
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")) \
        .withColumn("rank", F.row_number().over(best)) \
        .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_divergence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language of ``documents``, and their marking terms."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))
