"""URL verdicts from rules and, where none fits, from the words in host and path.

Host names are concatenated words. A unigram model splits them with the Viterbi
algorithm; its word counts come from the text of all pages. Multinomial naive
Bayes then weighs the words of host and path. It learns from the pages
whose verdict a rule states, so the filter extends the rules to similar URLs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Host and path prefix, and the verdict for it.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# What each letter of a word that was never seen takes from its log probability.
LETTER_COST = 2.3


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path the URL's path starts with."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


class Segmenter:
    """Splits a name into its likeliest words under a unigram model."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        """``total`` counts all words, if ``counts`` has only those that a name may contain."""
        total = total or sum(counts.values()) or 1
        self.known = {word: math.log(n / total) for word, n in counts.items()}
        self.sizes = sorted({len(word) for word in counts}, reverse=True)
        # A word that was never seen gets rarer with every letter.
        self.unknown = math.log(1 / (total + 1))

    def split(self, name: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        # The start from which an unknown word costs least, whatever its end.
        begun = (0.0, 0)
        for end in range(1, len(name) + 1):
            choice = (begun[0] + self.unknown - LETTER_COST * end, begun[1])
            for size in self.sizes:
                if size <= end and (known := self.known.get(name[end - size:end])) is not None:
                    choice = max(choice, (best[end - size][0] + known, end - size))
            best.append(choice)
            begun = max(begun, (choice[0] + LETTER_COST * end, end))
        words: list[str] = []
        end = len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


def marked_names(host: str, path: str) -> list[str]:
    """Runs of letters, marked ``h:`` in the host and ``p:`` in the path; every number is ``0``."""
    return [f"{mark}:{'0' if part.isdigit() else part}" for mark, text in (("h", host), ("p", path.lower()))
            for part in re.findall(r"[^\W\d_]+|\d+", text)]


def word_counts(texts: Column, rows: DataFrame) -> DataFrame:
    """``word, count`` for every word of a-z in all rows."""
    words = rows.select(F.explode(F.split(F.lower(F.coalesce(texts, F.lit(""))), "[^a-z]+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").count()


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``id, tokens`` for the distinct marked names ``id, name``: their likeliest words, marked alike.

    Each name is joined with the counts of just those words that are a part of it.
    """
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    total, sizes = counts.agg(F.sum("count"), F.collect_set(F.when(F.length("word") <= longest, F.length("word")))).first()
    total = total or 1
    at = F.sequence(F.lit(3), F.length("name"))
    parts = names.select("id", "name", F.explode(F.array(*map(F.lit, sizes or [1]))).alias("size")) \
        .where(F.length("name") >= F.col("size") + 2) \
        .select("id", F.explode(F.array_distinct(F.transform(
            F.slice(at, F.lit(1), F.size(at) - F.col("size") + 1),
            lambda start: F.substr("name", start, F.col("size"))))).alias("word"))
    known = parts.join(counts, "word").groupBy("id").agg(F.collect_list(F.struct("word", "count")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for name, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                segmenter = Segmenter({k["word"]: k["count"] for k in found or []}, total)
                tokens.append([name[:2] + word for word in segmenter.split(name[2:])])
            yield pa.record_batch([batch.column(0), pa.array(tokens, pa.list_(pa.string()))], names=["id", "tokens"])
    return names.select("id", "name").join(known, "id", "left").select("id", "name", "known") \
        .mapInArrow(split, "id long, tokens array<string>")


def summed(scores: Column) -> Column:
    """The group's sum, added up in order of size, so that it is the same in every run."""
    return F.aggregate(F.array_sort(F.collect_list(scores)), F.lit(0.0), lambda total, score: total + score)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``. ``score`` is the log odds of
    ``block``. Where no rule fits, a score above 0 blocks; an empty URL or one without
    known words has the odds of the rules' own verdicts.
    """
    checkpoint_dir(pages.sparkSession)
    counts = word_counts(F.col("html").cast("string"), pages).checkpoint()

    def find_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [marked_names(h.as_py(), p.as_py()) for h, p in zip(batch.column(1), batch.column(2))]
            yield pa.record_batch([*batch.columns, pa.array(names, pa.list_(pa.string()))],
                                  names=[*batch.schema.names, "names"])

    url = F.col("url").cast("string")
    parsed = pages.select(F.col("page_id").cast("long"), host_of(url).alias("host"), path_of(url).alias("path")) \
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)) \
        .mapInArrow(find_names, "page_id long, host string, path string, rule string, names array<string>") \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    block = F.col("rule").isin([r for r, v in rules.items() if v == "block"]).cast("int")
    blocked, n = parsed.where(F.col("rule").isNotNull()).agg(F.sum(block), F.count("*")).first()
    prior = math.log(((blocked or 0) + 1) / (n - (blocked or 0) + 1))

    # How often each name stands in URLs with a rule, and in those that a rule blocks.
    names = parsed.select(F.explode("names").alias("name"), "rule", block.alias("block")).groupBy("name") \
        .agg(F.count("rule").alias("n"), F.coalesce(F.sum("block"), F.lit(0)).alias("block")) \
        .withColumn("id", F.monotonically_increasing_id()).checkpoint()
    tokens = names.join(split_names(names, counts), "id") \
        .select("name", "n", "block", F.explode("tokens").alias("token")).checkpoint()
    seen = tokens.where(F.col("n") > 0).groupBy("token").agg(F.sum("block").alias("block"), F.sum("n").alias("n"))
    in_blocked, in_allowed = seen.agg(F.sum(F.col("block") + 1), F.sum(F.col("n") - F.col("block") + 1)).first()
    odds = seen.select("token", (F.log((F.col("block") + 1) / F.lit(in_blocked or 1))
                                 - F.log((F.col("n") - F.col("block") + 1) / F.lit(in_allowed or 1))).alias("odds"))
    # Written first: then both sides of the next join are plain shuffles, and a name that very many
    # URLs share is split over tasks.
    of_names = tokens.select("name", "token").join(odds, "token").groupBy("name") \
        .agg(summed(F.col("odds")).alias("odds")).checkpoint()
    of_rows = parsed.select("row", F.explode("names").alias("name")).join(of_names, "name") \
        .groupBy("row").agg(summed(F.col("odds")).alias("odds"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return parsed.join(of_rows, "row", "left") \
        .withColumn("score", F.lit(prior) + F.coalesce("odds", F.lit(0.0))) \
        .select("page_id", "host", "path", "rule",
                F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]).otherwise(learned).alias("verdict"), "score")


def judged_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge(spark.read.parquet(table_path(folder, "pages")), RULES)
