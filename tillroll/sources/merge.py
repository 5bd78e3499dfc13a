"""Keyed upsert of a batch into a published table.

A published table is a folder of versions. Its rows are dealt to buckets by a hash of
their key, and a version holds only the buckets that changed with it::

    <root>/version-<utc time>-<random>/bucket=<n>/...parquet
    <root>/version-.../_COMPLETE          written last: the version and rows of every bucket

Readers take the newest version with a marker, which names the folders of all
buckets, so a table switches at once however many buckets a merge has written.

Merging a batch: new keys are inserted, keys whose row differs are replaced,
identical rows change nothing. The outcome of every distinct batch row comes
from one left join of the batch with the current version on the key (NULLs
compare equal, so a NULL column counts as unchanged when it stays NULL). Buckets
without an inserted or replaced row keep their files. A merge that changes nothing
writes no version, so replaying a batch is a no-op.

Only rows whose key may be in the batch are shuffled. The others are copied from their
bucket's old files to its new ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lookup import Lookup
from tillroll.sources import fs

MARKER = "_COMPLETE"
PREFIX = "version-"
BUCKET = "bucket"
# Buckets of a new table: enough that a small batch touches little of a large table.
BUCKETS = 64
NEWEST = "newest"


@dataclass
class MergeResult:
    inserted: int
    updated: int
    unchanged: int
    rows_after: int
    version: str | None


@dataclass(frozen=True)
class Version:
    """Number of buckets, and the folder and row count of each that has rows."""

    buckets: int
    parts: dict[int, tuple[str, int]]

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None."""
    for name in reversed([d for d in fs.list_dirs(spark, root) if d.startswith(PREFIX)]):
        folder = os.path.join(root, name)
        if fs.exists(spark, os.path.join(folder, MARKER)):
            return folder
    return None


def read_version(spark: SparkSession, root: str, folder: str | None = NEWEST) -> Version | None:
    """The version in ``folder``, by default the newest one; None has no version."""
    if folder == NEWEST:
        folder = current_version(spark, root)
    if folder is None:
        return None
    stored = json.loads(fs.read_text(spark, os.path.join(folder, MARKER)))
    return Version(stored["buckets"], {int(b): (name, rows) for b, (name, rows) in stored["parts"].items()})


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def publish_parts(spark: SparkSession, df: DataFrame, root: str, bucket: Column, buckets: int,
                  kept: dict[int, tuple[str, int]], in_place: DataFrame | None = None) -> str:
    """Write ``df``, dealt by ``bucket``, as a version that has the buckets ``kept`` besides its own.

    ``in_place`` has more rows to write, read from files of one bucket each, which need no shuffle.
    """
    dealt = df.withColumn(BUCKET, bucket).repartition(BUCKET)
    if in_place is not None:
        dealt = dealt.unionByName(in_place.withColumn(BUCKET, bucket))
    return _publish_dealt(spark, dealt, root, buckets, kept)


def _publish_dealt(spark: SparkSession, dealt: DataFrame, root: str, buckets: int, kept: dict[int, tuple[str, int]]) -> str:
    name = f"{PREFIX}{fs.version_stamp()}-{os.urandom(4).hex()}"
    folder = os.path.join(root, name)
    dealt.write.mode("errorifexists").partitionBy(BUCKET).parquet(folder, compression="zstd")
    own = {}
    if any(d.startswith(f"{BUCKET}=") for d in fs.list_dirs(spark, folder)):
        own = {r[0]: (name, r[1]) for r in spark.read.parquet(folder).groupBy(BUCKET).count().collect()}
    fs.write_text(spark, os.path.join(folder, MARKER), json.dumps({"buckets": buckets, "parts": kept | own}))
    return folder


def publish_version(spark: SparkSession, df: DataFrame, root: str, key: Sequence[str], buckets: int = BUCKETS) -> str:
    """Publish ``df`` as the whole table; ``key`` deals its rows to ``buckets`` buckets."""
    return publish_parts(spark, df, root, bucket_of(key, buckets), buckets, {})


def read_parts(spark: SparkSession, root: str, version: Version | None, schema, only: set[int] | None = None) -> DataFrame:
    """Rows of ``version``, or of its buckets ``only``; no rows where there is no version."""
    folders = [os.path.join(root, name, f"{BUCKET}={b}") for b, (name, _) in (version.parts if version else {}).items()
               if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    return read_parts(spark, root, read_version(spark, root), schema)


def _first_batch(spark: SparkSession, root: str, batch: DataFrame, key: list[str], buckets: int) -> MergeResult:
    """Publish ``batch`` as a new table; its rows are shuffled once, to their buckets, and repeats dropped there."""
    distinct = Observation()
    dealt = batch.withColumn(BUCKET, bucket_of(key, buckets)).repartition(BUCKET).distinct() \
        .observe(distinct, F.count(F.lit(1)).alias("rows")).dropDuplicates([BUCKET, *key])
    folder = _publish_dealt(spark, dealt, root, buckets, {})
    return MergeResult(distinct.get["rows"], 0, 0, rows_after=read_version(spark, root, folder).rows, version=folder)


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, key: list[str], base: str | None = NEWEST,
                buckets: int = BUCKETS, distinct: bool = False) -> MergeResult:
    """Upsert ``batch`` into the table at ``root`` by ``key``.

    ``base`` is the folder of the version to start from, None an empty table. ``buckets`` counts only for a new table.
    ``distinct`` says that no row of ``batch`` is repeated, which spares the search for repeats.
    """
    folder = current_version(spark, root) if base == NEWEST else base
    version = read_version(spark, root, folder)
    if version is None:
        return _first_batch(spark, root, batch, key, buckets)
    buckets = version.buckets
    lookup = Lookup(batch, key)
    incoming = batch if distinct else batch.distinct()
    others = [c for c in batch.columns if c not in key]
    old = lookup.near(read_parts(spark, root, version, batch.schema)).select(
        *key, *(F.col(c).alias(f"__old_{c}") for c in others), F.lit(True).alias("__known"))
    compared = incoming.join(old, key, "left")
    same = reduce(lambda a, b: a & b,
                  (F.col(c).eqNullSafe(F.col(f"__old_{c}")) for c in others), F.lit(True))
    outcome = F.when(F.col("__known").isNull(), "inserted") \
        .when(same, "unchanged").otherwise("updated")
    counts = {"inserted": 0, "updated": 0, "unchanged": 0}
    touched = set()
    for name, bucket, rows in compared.groupBy(outcome.alias("o"), bucket_of(key, buckets).alias("b")).count().collect():
        counts[name] += rows
        if name != "unchanged":
            touched.add(bucket)
    if touched:
        winners = incoming.where(bucket_of(key, buckets).isin(touched)).dropDuplicates(key)
        rewritten = read_parts(spark, root, version, batch.schema, touched)
        stay = lookup.near(rewritten).join(winners.select(*key), key, "left_anti")
        kept = {b: part for b, part in version.parts.items() if b not in touched}
        folder = publish_parts(spark, stay.unionByName(winners), root, bucket_of(key, buckets), buckets, kept,
                               lookup.far(rewritten))
        version = read_version(spark, root, folder)
    return MergeResult(**counts, rows_after=version.rows, version=folder)
