"""From crawled documents to a training mix, in five stages.

Each stage takes the documents that the stage before kept and the folder of the
raw tables. It returns a DataFrame, which ``run`` writes as Parquet and reads
again for the next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, mixing, near_duplicates, toxicity
from tillroll.session import scratch_dir
from tillroll.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages, with ``lang`` set to that language."""
    return language_id.in_learned_languages(docs, language_id.fit_profiles(docs)) \
        .withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below its threshold."""
    scores = toxicity.score_toxicity(docs, toxicity.fit_outside_fold(spark, folder, docs))
    return scores.where(F.col("score") < 0.5).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    A row that is repeated with the same id and text stays once. If an id has
    several texts, they go only if none of them represents its group. Rows without an id stay.
    """
    ids = near_duplicates.near_duplicate_groups(docs, shingle=3, max_bits=3).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
    kept = docs.join(ids.where(~F.col("stays")), "doc_id", "left_anti")
    repeated = ids.where(F.col("stays") & (F.col("rows") > 1))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    leaks = decontamination.benchmark_matches(docs, benchmark) \
        .select(F.col("doc_id").alias("leak_doc"), F.col("text_hash").alias("leak_text")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_doc"))
                     & (decontamination.text_hash(F.col("text")) == F.col("leak_text")), "left_anti")


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled to the target weights, with their topic and weight."""
    return mixing.mix(docs).where("sampled").drop("tokens", "sampled")


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", sample_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
