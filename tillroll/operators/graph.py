"""Connected components of an undirected graph held as an edge DataFrame.

Every node starts with its own id as label. In each round a node offers the
smallest label among its neighbours to itself and to the node its own label
names, and every node then takes over the label of its label. Passing the
offer on to the label's node lets whole components merge at once, so the
number of rounds grows with the logarithm of the longest chain, not with its
length. Labels only decrease and are ids of the node's own component, so when a
round changes nothing every node carries the smallest id of its component.

The labels are written to the checkpoint folder in each round: the lineage
stays short, a lost executor costs one round at most, and the joins on a label
that most nodes share start from plain shuffles, which adaptive execution can
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def _one_round(both: DataFrame, labels: DataFrame) -> DataFrame:
    offers = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b") \
        .groupBy("a").agg(F.min("offer").alias("offer"))
    offers = offers.join(labels.select(F.col("node").alias("a"), "label"), "a") \
        .where(F.col("offer") < F.col("label"))
    best = offers.select(F.explode(F.array("a", "label")).alias("node"), "offer") \
        .groupBy("node").agg(F.min("offer").alias("offer"))
    lowered = labels.join(best, "node", "left").select(
        "node", F.least("label", F.coalesce("offer", "label")).alias("label")).checkpoint()
    return lowered.join(
        lowered.where(F.col("node") != F.col("label"))
               .select(F.col("node").alias("label"), F.col("label").alias("via")),
        "label", "left").select("node", F.coalesce("via", "label").alias("label")).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where ``component`` is the smallest node id of the component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select(F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                          F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
                        .alias("e")).select("e.a", "e.b") \
        .where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        lowered = _one_round(both, labels)
        changed = lowered.join(labels.select("node", F.col("label").alias("old")), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = lowered
        if not changed:
            return labels.select("node", F.col("label").alias("component"))
