"""Looking up keys in tables that are much larger than the number of keys.

A join on ids shuffles both tables whole. Hashes of the keys are short enough to be sent
to every task, so that only rows that may match are left to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many hashes are sent to every task; beyond that, lookups are plain joins.
MOST_HASHES = 4_000_000


class Lookup:
    """Finds rows of other tables by ``columns`` of ``keys``, which is read several times."""

    def __init__(self, keys: DataFrame, columns: Sequence[str]):
        self.keys = keys.select(*columns)
        self.columns = list(columns)
        self.few = self.keys.count() <= MOST_HASHES
        self.hashes = F.broadcast(self.keys.select(F.xxhash64(*columns).alias("__hash")))

    def near(self, df: DataFrame) -> DataFrame:
        """All rows whose key is looked up, and perhaps others."""
        return df.join(self.hashes, F.xxhash64(*self.columns) == F.col("__hash"), "left_semi") if self.few else df

    def far(self, df: DataFrame) -> DataFrame:
        """The rows that :meth:`near` leaves out."""
        return df.join(self.hashes, F.xxhash64(*self.columns) == F.col("__hash"), "left_anti") if self.few else df.limit(0)

    def rows(self, df: DataFrame) -> DataFrame:
        """Exactly the rows whose key is looked up; a NULL in a key matches nothing."""
        return self.near(df).join(self.keys, self.columns, "left_semi").select(*df.columns)
