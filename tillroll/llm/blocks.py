"""Comparing the members of a group with each other without gathering the group in one task.

``meet_in_blocks`` cuts groups above a given size into slices and sends each pair
of slices to a block of its own, so every two members still meet in exactly one
place. ``Forest`` keeps what a block found as a spanning forest: at most one
edge per row, however many pairs are linked, with the same components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """Rows with ``own`` (the row's slice) and the block's slices ``low`` <= ``high``.

    Groups of up to ``most`` rows form the single block (0, 0). In a block with
    ``low`` < ``high`` only rows of different slices still have to be compared.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > most) \
        .select(*keys, F.ceil(F.col("count") / most).cast("int").alias("slices"))
    cut = rows.join(large, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64(row_id), F.col("slices")).cast("int")
    return cut.withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")) \
        .drop("slices", "other")


class Forest:
    """Union of links between the positions 0 to n - 1, in numpy."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                up = self.root[self.root]
                if np.array_equal(up, self.root):
                    break
                self.root = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked position with the smallest position of its component."""
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return child, self.root[child]
