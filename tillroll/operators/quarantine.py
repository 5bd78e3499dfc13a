"""Split dirty raw tables into rows that pass every rule and rows set aside.

Per table, exact repeated rows first collapse to one. A remaining row is set
aside when a required column is NULL, a text exceeds its limit, its key is
held by more than one remaining row (all of them go), or a reference matches
no kept parent row. Parents are settled first (buyers, sellers, products
before purchases; purchases before items, payments and reviews), and each
kept table is written and read back before its children use it, which also
cuts the lineage between tables.

Whole rows are wide, so they are not shuffled to find what is wrong with them. Hashes
and single columns are, and what they find (repeated rows, repeated keys, unknown
references) is few in most tables and then sent to the rows.

Output folder layout, published by a marker written last::

    <out>/kept/<table>.parquet          rows that pass every rule
    <out>/quarantined/<table>.parquet   the rest, with ``failed_rules``
    <out>/_COMPLETE
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import packed
from tillroll.operators.validate import too_long
from tillroll.schemas import REFERENCES, TABLE_NAMES, TABLES
from tillroll.sources import fs
from tillroll.sources.tables import table_path

MARKER = "_COMPLETE"
# Up to so many hashes of repeated rows are sent to every task; beyond that, all rows are shuffled.
FEW_HASHES = 1_000_000
REPORT_SCHEMA = "table_name string, rows_read bigint, repeats bigint, kept bigint, " \
                "quarantined bigint"


def failed_rules(reasons: list[Column]) -> Column:
    """The non-NULL entries of a list of rule-name expressions, as an array."""
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def _sized(df: DataFrame, held: list[DataFrame]) -> DataFrame:
    """``df`` computed and cached, so that joins know how small it is; ``held`` lists what to release later."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(df)
    df.count()
    return df


def collapse_repeats(raw: DataFrame, held: list[DataFrame]) -> DataFrame:
    """The distinct rows of ``raw``; only rows whose hash occurs several times are compared."""
    rows = raw.select("*", F.xxhash64(*raw.columns).alias("__hash")).persist(StorageLevel.MEMORY_AND_DISK)
    several = _sized(rows.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__hash"), held)
    if several.count() > FEW_HASHES:
        distinct = rows.drop("__hash").distinct()
    else:
        several = F.broadcast(several)
        compared = rows.join(several, "__hash", "left_semi").drop("__hash").distinct()
        distinct = rows.join(several, "__hash", "left_anti").drop("__hash").unionByName(compared)
    distinct = _sized(distinct, held)
    rows.unpersist()
    return distinct


def split_table(name: str, rows: DataFrame, kept_parents: Mapping[str, DataFrame], held: list[DataFrame]) -> DataFrame:
    """The distinct ``rows`` of one table with a ``failed_rules`` array (empty = kept)."""
    distinct = rows
    spec = TABLES[name]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    reasons += [F.when(too_long(c, n), F.lit(f"max_length:{c}"))
                for c, n in spec.max_length.items()]
    if spec.key:
        keys = list(spec.key)
        full = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
        # Short hashes find the few keys that can repeat, so that not every key is shuffled.
        hashed = F.xxhash64(*keys).alias("__hash")
        several = _sized(rows.where(full).groupBy(hashed).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1), held)
        repeated = _sized(rows.where(full).select(*keys, hashed).join(several, "__hash", "left_semi")
                          .groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                          .where(F.col("__n") > 1).select(*keys, F.lit(True).alias("__dup")), held)
        rows = rows.join(repeated, keys, "left")
        reasons.append(F.when(F.col("__dup"), F.lit("unique:" + ",".join(keys))))
    for i, ref in enumerate(r for r in REFERENCES if r.child_table == name):
        flag = f"__ref{i}"
        # Each value is looked up once, however many rows refer to it.
        values = distinct.where(F.col(ref.child_column).isNotNull()).select(packed(F.col(ref.child_column)).alias(flag)).distinct()
        parent_keys = kept_parents[ref.parent_table].select(packed(F.col(ref.parent_column)).alias(flag))
        unknown = _sized(values.join(parent_keys, flag, "left_anti"), held)
        rows = rows.join(unknown, packed(rows[ref.child_column]) == unknown[flag], "left")
        reasons.append(F.when(F.col(flag).isNotNull(),
                              F.lit(f"references:{ref.child_column}->"
                                    f"{ref.parent_table}.{ref.parent_column}")))
    return rows.select(*spec.column_names, failed_rules(reasons).alias("failed_rules"))


def quarantine(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write kept and quarantined rows of every table; return per-table counts."""
    kept_tables: dict[str, DataFrame] = {}
    report = []
    for name in TABLE_NAMES:
        raw = tables[name]
        # Both outputs come from one evaluation of the split; a lost cached
        # block is recomputed from its (deterministic) lineage.
        # The distinct rows are kept as well: every search for bad rows reads them.
        held: list[DataFrame] = []
        rows = collapse_repeats(raw, held)
        split = split_table(name, rows, kept_tables, held).persist(StorageLevel.MEMORY_AND_DISK)
        kept_path = table_path(os.path.join(out, "kept"), name)
        bad_path = table_path(os.path.join(out, "quarantined"), name)
        split.where(F.size("failed_rules") == 0).drop("failed_rules") \
            .write.mode("errorifexists").parquet(kept_path, compression="zstd")
        split.where(F.size("failed_rules") > 0).write.mode("errorifexists").parquet(bad_path)
        for df in (split, *held):
            df.unpersist()
        kept_tables[name] = spark.read.parquet(kept_path)
        rows_read = raw.count()
        kept = kept_tables[name].count()
        quarantined = spark.read.parquet(bad_path).count()
        report.append((name, rows_read, rows_read - kept - quarantined, kept, quarantined))
    fs.write_text(spark, os.path.join(out, MARKER), json.dumps(
        {"kept": {r[0]: r[3] for r in report}, "quarantined": {r[0]: r[4] for r in report}}))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def kept_folder(spark: SparkSession, out: str) -> str:
    """Folder of the kept tables, laid out like a raw input folder; fails if it is incomplete."""
    if not fs.exists(spark, os.path.join(out, MARKER)):
        raise FileNotFoundError(f"{out} holds no complete split")
    return os.path.join(out, "kept")
