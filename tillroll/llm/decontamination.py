"""Benchmark passages inside training documents, found by winnowing.

A text's k-grams of words are hashed, and of every few neighbouring k-grams the
one with the smallest hash becomes a fingerprint. Texts that share a long
enough span share a fingerprint from it, so joining the few fingerprints finds
every shared span. A match is then extended to both sides, and it counts
when it covers a whole window of the benchmark item. Items shorter than a window
match as a whole; for them every n-gram of their length is a fingerprint.

All steps are DataFrame operations. The documents are read in one pass, in which
a text's work is in proportion to its length; only matches leave it, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

WINDOW = 10
GRAM = 5
# Benchmark fingerprints that are sent to all executors at once (about 200 bytes each).
# A larger benchmark is searched for in several passes over the documents.
FINGERPRINTS_AT_ONCE = 200_000
# Long texts are searched in parts of so many words.
WORDS_PER_PART = 2000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; an empty array for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, NO_WORD), "")


def _grams(size: int) -> Column:
    """Hashes of all successive runs of ``size`` words, in order; null for a shorter text."""
    last = F.size("words") - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last),
                                         lambda at: F.xxhash64(*(F.get("words", at + i) for i in range(size)))))


def _smallest(neighbours: int) -> Column:
    """The distinct smallest hashes among every ``neighbours`` successive ``grams``."""
    last = F.size("grams") - neighbours
    return F.array_distinct(F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda at: F.least(*(F.get("grams", at + i) for i in range(neighbours))))))


def _run(matches: list[Column]) -> Column:
    """How many of the conditions hold before the first that doesn't."""
    length = F.lit(len(matches))
    for i in reversed(range(len(matches))):
        length = F.when(~F.coalesce(matches[i], F.lit(False)), i).otherwise(length)
    return length


def _item_prints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """``item_id, print, around, needed``: each fingerprint of an item with the words around it.

    ``around`` has ``window - gram`` words before the print's place and ``window`` from there on.
    ``needed`` successive words have to match, the item's own length if it is shorter than a window.
    """
    reach = window - gram
    items = benchmark.select("item_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    size = F.size("words")
    whole = items.where(size >= window).withColumn("grams", _grams(gram)) \
        .withColumn("print", F.explode(_smallest(reach + 1))) \
        .withColumn("place", F.explode(F.filter(F.sequence(F.lit(0), F.size("grams") - 1),
                                                lambda at: F.get("grams", at) == F.col("print"))))
    short = items.where((size > 0) & (size < window)).withColumn("place", F.lit(0)).withColumn(
        "print", F.coalesce(*(F.when(size == n, F.get(_grams(n), F.lit(0))) for n in range(1, window))))
    around = F.array(*(F.get("words", F.col("place") + i) for i in range(-reach, window)))
    return whole.drop("grams").unionByName(short) \
        .select("item_id", "print", around.alias("around"), F.least(size, F.lit(window)).alias("needed"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct ``doc_id, text_hash, item_id, first, after``: word spans [first, after) found in an item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Null and wordless texts match nothing. ``text_hash`` is ``text_hash(text)`` and tells rows
    apart that have the same id or none.
    """
    checkpoint_dir(docs.sparkSession)
    gram = max(1, min(GRAM, window // 2))
    reach = window - gram
    prints = _item_prints(benchmark, window, gram).checkpoint()
    lengths = sorted(r[0] for r in prints.where(F.col("needed") < window).select("needed").distinct().collect())
    passes = -(-prints.count() // FINGERPRINTS_AT_ONCE)
    # Parts overlap, so every window lies in one of them, and a long text costs no more per word than a short one.
    # explode_outer: for explode, Spark derives a filter that computes the hashes once more.
    hashed = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                         F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("all"))
    parts = hashed.withColumn("start", F.explode_outer(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.size("all") - window), F.lit(WORDS_PER_PART)))) \
        .withColumn("words", F.slice("all", F.col("start") + 1, F.lit(WORDS_PER_PART + window - 1))).drop("all") \
        .withColumn("grams", _grams(gram))
    marks = [F.coalesce(found, F.array().cast("array<bigint>")) for found in (_smallest(reach + 1), *map(_grams, lengths))]
    marked = parts.withColumn("print", F.explode_outer(F.array_distinct(F.concat(*marks)) if lengths else marks[0])).drop("grams")
    same = [F.get("words", F.col("place") + i - reach) == F.get("around", F.lit(i)) for i in range(reach + window)]
    before, onward = _run(same[:reach][::-1]), _run(same[reach:])
    # Two words select the places worth comparing in full.
    one, two = (F.get("around", F.lit(reach + i)) for i in (0, 1))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: (F.get("words", at) == one) & (
        two.isNull() | (F.get("words", at + 1) == two)))
    found = None
    for turn in range(max(1, passes)):
        own = prints if passes <= 1 else prints.where(F.pmod("print", F.lit(passes)) == turn)
        hits = marked.join(F.broadcast(own), "print").withColumn("place", F.explode_outer(places)) \
            .where(before + onward >= F.col("needed")) \
            .select("doc_id", "text_hash", "item_id", (F.col("start") + F.col("place") - before).alias("first"),
                    (F.col("start") + F.col("place") + onward).alias("after"))
        found = hits if found is None else found.unionByName(hits)
    return found.distinct()


def text_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` for every row of ``docs``.

    ``n_hit`` counts the words inside any match and ``items`` lists the matched
    item ids in ascending order. Rows without an id and with a repeated one are judged by their own text.
    """
    spans = benchmark_matches(docs, benchmark, window).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("first", "after"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["after"] - F.greatest(s["first"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], s["after"].cast("long")).alias("upto")),
        lambda done: done["n"])
    hits = spans.select(F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"), covered.alias("n_hit"), "items")
    return docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                       F.size(words(F.col("text"))).cast("long").alias("n_words")) \
        .join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_hash") == F.col("hit_text")), "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
                F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def contaminated_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and items it shares with the ``benchmark`` table."""
    found = contamination(spark.read.parquet(table_path(folder, "documents")),
                          spark.read.parquet(table_path(folder, "benchmark")))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
