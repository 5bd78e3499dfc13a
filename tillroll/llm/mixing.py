"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts per source, language and topic are raked: each dimension in turn is
scaled to its target shares until all hold at once. The sample gets a stated
share of the corpus' tokens, dealt to the cells by their raked weights. A cell that
would need more tokens than it has is kept whole, and the other cells are raked
again to what is then missing, so a small cell never limits the large ones.

All steps are DataFrame operations. Documents are aggregated to cells first;
the sweeps work on the cells, whose number is the product of the values of
the three dimensions at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

DIMENSIONS = ("source", "lang", "topic")
# Exponent for target shares: 1 keeps the corpus' own shares, 0 makes all values equal.
SMOOTHING = 0.7
TOLERANCE = 1e-4
SWEEPS_PER_CHECK = 6
# Up to this many cells (about 100 bytes each) are raked in one partition and sent to all
# executors; more are raked and joined by shuffles.
CELLS_TO_BROADCAST = 100_000


def tokens(text: Column) -> Column:
    """Number of words in the text, 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"\s+"), "")).cast("long")


def writing_form(text: Column) -> Column:
    """A topic for corpora without subject labels: the form a text is written in."""
    return F.when(text.contains(" | "), "table").when(text.rlike(r"[*#%$&]{3}"), "symbols") \
        .when(F.upper(text) == text, "capitals").otherwise("prose")


def smoothed_targets(cells: DataFrame, dimension: str, smoothing: float = SMOOTHING) -> DataFrame:
    """``dimension, target`` with each value's share of tokens raised to ``smoothing``."""
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(smoothing)).alias("target")) \
        .where(F.col("target") > 0)
    return as_shares(sizes)


def as_shares(targets: DataFrame) -> DataFrame:
    """``targets`` with the ``target`` column scaled to a sum of 1."""
    total = targets.agg(F.sum("target")).first()[0] or 1.0
    return targets.withColumn("target", F.col("target") / total)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``: shares of all tokens that have the target marginals.

    ``cells`` needs the dimensions and ``tokens``; each frame in ``targets`` has a
    dimension's values and ``target`` shares. Values without a target get weight 0.
    If no weights can meet all targets, sweeping ends when they stop coming closer.
    """
    checkpoint_dir(cells.sparkSession)
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, target in targets.items():
        wanted = target.select(F.col(name).alias("value"), F.col("target").alias(f"target_{name}"))
        raked = raked.join(wanted, raked[name].eqNullSafe(wanted["value"]), "left").drop("value") \
            .fillna(0.0, [f"target_{name}"])
    raked = raked.checkpoint()
    # In a single partition no window needs a shuffle, so a check is one small job.
    together = raked.count() <= CELLS_TO_BROADCAST
    held = {name: F.sum("weight").over(Window.partitionBy(name)) for name in targets}
    last = float("inf")
    while True:
        if together:
            raked = raked.coalesce(1)
        for _ in range(SWEEPS_PER_CHECK):
            for name in targets:
                raked = raked.withColumn("weight", F.when(
                    held[name] > 0, F.col("weight") * F.col(f"target_{name}") / held[name]).otherwise(0.0))
        gaps = [F.abs(held[name] - F.col(f"target_{name}")) for name in targets]
        raked = raked.withColumn("gap", F.array_max(F.array(*gaps))).checkpoint()
        gap = raked.agg(F.max("gap")).first()[0] or 0.0
        raked = raked.drop("gap")
        if gap < TOLERANCE or gap > 0.99 * last:
            return raked.drop(*(f"target_{name}" for name in targets))
        last = gap


def sampling_rates(raked: DataFrame, share: float | None = None) -> DataFrame:
    """``raked`` with ``probability``, so that the sample has ``share`` of all tokens in expectation.

    ``raked`` is a result of ``rake``. Without ``share``, the sample gets what the corpus and the
    target mix have in common: all tokens if the corpus has the target shares already, and
    fewer the further it is from them. Cells of weight 0 get probability 0. If the others have
    fewer tokens than the sample should, all of them are kept whole.
    """
    total = raked.agg(F.sum("tokens")).first()[0] or 0
    if share is None:
        common = F.least(F.col("weight"), F.col("tokens") / F.lit(float(total or 1)))
        share = raked.agg(F.sum(common)).first()[0] or 0.0
    room = share * total
    rates = raked.select("*", F.lit(0.0).alias("probability")).where(F.col("weight") <= 0)
    # ``dealt`` is the weight among the cells that are not kept whole yet.
    left = raked.where(F.col("weight") > 0).withColumn("dealt", F.col("weight"))
    while True:
        held = left.agg(F.sum("dealt")).first()[0] or 1.0
        amount = F.col("dealt") * (room / held)
        whole = amount >= F.col("tokens")
        filled = left.where(whole).agg(F.sum("tokens")).first()[0]
        if not filled:
            return rates.unionByName(left.withColumn("probability", amount / F.col("tokens")).drop("dealt"))
        rates = rates.unionByName(left.where(whole).withColumn("probability", F.lit(1.0)).drop("dealt"))
        # What a whole cell lacks is taken from the other cells with the same source, language or topic.
        missing = F.sum(F.when(whole, amount - F.col("tokens")).otherwise(amount)).alias("target")
        targets = {name: as_shares(left.groupBy(name).agg(missing, F.min(whole).alias("full"))
                                   .where(~F.col("full")).drop("full")) for name in DIMENSIONS}
        others = left.where(~whole).drop("dealt").withColumnRenamed("weight", "first_weight")
        left = rake(others, targets).withColumnRenamed("weight", "dealt").withColumnRenamed("first_weight", "weight")
        room -= filled


def drawn(doc_id: Column) -> Column:
    """A number from 0 to 1 that depends on the id alone."""
    return F.xxhash64(doc_id, F.lit("sample")) / 2.0 ** 64 + 0.5


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, share: float | None = None) -> DataFrame:
    """Every row of ``docs`` with ``topic, tokens, weight, probability, sampled``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; a ``topic``
    column is used if there is one. Nulls are a value of their own. ``weight`` is the
    cell's calibrated share per token. The sample has ``share`` of the tokens in expectation
    (see ``sampling_rates``); cells too small for their part of it are kept whole. Counting each sampled document
    ``weight / probability`` times gives the exact target shares.
    The choice depends on ``doc_id`` alone, so it is repeatable.
    Documents without words carry no weight and are not sampled. Repeated rows are
    sampled alike. Columns of ``docs`` with a new column's name are replaced.
    """
    topic = F.col("topic") if "topic" in docs.columns else writing_form(F.coalesce("text", F.lit("")))
    counted = docs.drop("weight", "probability", "sampled") \
        .withColumn("topic", topic).withColumn("tokens", tokens(F.col("text")))
    cells = counted.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    checkpoint_dir(docs.sparkSession)
    cells = cells.checkpoint()
    raked = rake(cells, targets or {name: smoothed_targets(cells, name) for name in DIMENSIONS})
    raked = sampling_rates(raked, share) \
        .select(*(F.col(name).alias(f"cell_{name}") for name in DIMENSIONS), "probability",
                F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("weight")) \
        .checkpoint()
    count = raked.count()
    same = [counted[name].eqNullSafe(raked[f"cell_{name}"]) for name in DIMENSIONS]
    if count <= CELLS_TO_BROADCAST:
        raked = F.broadcast(raked)
    probability = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0)
    return counted.join(raked, same[0] & same[1] & same[2], "left") \
        .select(*(counted[name] for name in counted.columns), "weight", probability.alias("probability"),
                (drawn(counted["doc_id"]) < probability).alias("sampled"))


def mixed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated weight and sampling decision for every document."""
    return mix(spark.read.parquet(table_path(folder, "documents"))) \
        .select("doc_id", *DIMENSIONS, "tokens", "weight", "probability", "sampled")
