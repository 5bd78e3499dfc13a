"""Publishing the nine tables as one all-or-nothing snapshot.

Layout of a target folder::

    <target>/snapshot-<utc time>-<random>/<table>.parquet/...   one load
    <target>/snapshot-.../_COMPLETE                               written last

A snapshot counts only once its ``_COMPLETE`` marker exists, and readers take
the newest complete one, so a load stopped part-way is invisible and a
replace switches every table at once. Each load writes a new folder; older
snapshots stay readable. Table folders use the same ``<table>.parquet`` names
as a raw input folder, so every analysis runs on a snapshot unchanged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.validate import row_counts, unique_by_hash, validation_report
from tillroll.schemas import REFERENCES, TABLE_NAMES, TABLES
from tillroll.sources import fs
from tillroll.sources.csv import read_table_csv, unreadable_numbers
from tillroll.sources.tables import read_table, table_path

MARKER = "_COMPLETE"
PREFIX = "snapshot-"


class MissingInputs(FileNotFoundError):
    """Raised before anything is read when input tables are missing."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing input tables: " + ", ".join(missing))


@dataclass
class LoadResult:
    action: str                 # 'loaded', 'replaced', 'skipped' or 'rejected'
    snapshot: str | None        # folder of the visible snapshot after the run
    report: list[tuple]         # (table_name, row_count or None if unread, violations, published)


def input_path(src: str, table: str, fmt: str, files: Mapping[str, str] | None = None) -> str:
    """Where ``table`` lies in ``src``: under its name in ``files``, else under its own."""
    if files and table in files:
        return os.path.join(src, files[table])
    return table_path(src, table) if fmt == "parquet" else os.path.join(src, f"{table}.csv")


def missing_inputs(spark: SparkSession, src: str, fmt: str = "parquet", files: Mapping[str, str] | None = None) -> list[str]:
    return [t for t in TABLE_NAMES if not fs.exists(spark, input_path(src, t, fmt, files))]


def read_inputs(spark: SparkSession, src: str, fmt: str = "parquet",
                files: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Typed read of the nine raw tables; names every missing one first."""
    missing = missing_inputs(spark, src, fmt, files)
    if missing:
        raise MissingInputs(missing)
    if fmt == "parquet":
        return {t: spark.read.schema(TABLES[t].schema).parquet(input_path(src, t, fmt, files)) for t in TABLE_NAMES}
    if fmt == "csv":
        return {t: read_table_csv(spark, input_path(src, t, fmt, files), t) for t in TABLE_NAMES}
    raise ValueError(f"unknown input format {fmt!r}")


def snapshots(spark: SparkSession, target: str) -> list[str]:
    return [d for d in fs.list_dirs(spark, target) if d.startswith(PREFIX)]


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete snapshot, or None."""
    for name in reversed(snapshots(spark, target)):
        folder = os.path.join(target, name)
        if fs.exists(spark, os.path.join(folder, MARKER)):
            return folder
    return None


def snapshot_counts(spark: SparkSession, folder: str) -> dict[str, int]:
    return json.loads(fs.read_text(spark, os.path.join(folder, MARKER)))["row_counts"]


def has_unique_keys(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is a snapshot whose load found every key unique; False for any other folder."""
    marker = os.path.join(folder, MARKER)
    return fs.exists(spark, marker) and json.loads(fs.read_text(spark, marker)).get("unique_keys", False)


def hashed_ids(spark: SparkSession, folder: str) -> list[str]:
    """Id columns of the snapshot ``folder`` whose values all have hashes of their own; none for any other folder."""
    marker = os.path.join(folder, MARKER)
    return json.loads(fs.read_text(spark, marker)).get("hashed_ids", []) if fs.exists(spark, marker) else []


def begin_snapshot(target: str) -> str:
    stamp = fs.version_stamp()
    return os.path.join(target, f"{PREFIX}{stamp}-{os.urandom(4).hex()}")


def write_snapshot_table(df: DataFrame, folder: str, table: str) -> None:
    # Ids take half the room that they take with Spark's default.
    df.write.mode("errorifexists").parquet(table_path(folder, table), compression="zstd")


def complete_snapshot(spark: SparkSession, folder: str, counts: Mapping[str, int],
                      unique_keys: bool = False, hashed: Collection[str] = ()) -> None:
    """Write the marker that makes ``folder`` visible; call it last."""
    fs.write_text(spark, os.path.join(folder, MARKER),
                  json.dumps({"row_counts": dict(counts), "tables": list(counts), "unique_keys": unique_keys,
                              "hashed_ids": sorted(hashed)}))


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, unique_keys: bool = False,
            hashed: Collection[str] = ()) -> str:
    """Write every table into a new snapshot folder, then its marker.

    ``unique_keys`` notes that no key repeats, which spares readers the search for repeated rows.
    ``hashed`` notes id columns whose values all have hashes of their own, which readers can join by.
    """
    folder = begin_snapshot(target)
    counts = {}
    for name in TABLE_NAMES:
        write_snapshot_table(tables[name], folder, name)
        counts[name] = spark.read.parquet(table_path(folder, name)).count()
    complete_snapshot(spark, folder, counts, unique_keys, hashed)
    return folder


def has_purchases(spark: SparkSession, folder: str | None) -> bool:
    return folder is not None and snapshot_counts(spark, folder).get("purchases", 0) > 0


def load(spark: SparkSession, src: str, target: str, mode: str = "skip",
         fmt: str = "parquet", files: Mapping[str, str] | None = None) -> LoadResult:
    """Load the raw tables into ``target`` unless a usable snapshot exists.

    ``files`` maps tables to their file names in ``src``, for exports with names of their own.

    ``mode='skip'`` keeps a complete snapshot whose purchases table has rows;
    ``mode='replace'`` always loads. A load validates every rule and
    publishes only when no rule is violated; otherwise nothing new becomes
    visible and the earlier snapshot stays readable.
    """
    if mode not in ("skip", "replace"):
        raise ValueError("mode must be 'skip' or 'replace'")
    missing = missing_inputs(spark, src, fmt, files)
    if missing:
        raise MissingInputs(missing)
    existing = current_snapshot(spark, target)
    if mode == "skip" and has_purchases(spark, existing):
        counts = snapshot_counts(spark, existing)
        return LoadResult("skipped", existing,
                          [(t, counts.get(t, 0), 0, True) for t in TABLE_NAMES])
    if fmt == "csv":
        # Text where a number belongs would fail every later read, so it is counted first.
        wrong = {t: unreadable_numbers(spark, input_path(src, t, fmt, files), t) for t in TABLE_NAMES}
        if any(wrong.values()):
            return LoadResult("rejected", existing, [(t, None, n, False) for t, n in wrong.items()])
    tables = read_inputs(spark, src, fmt, files)
    unique = unique_by_hash(tables)
    violations = {r[0]: r[1] for r in validation_report(tables, unique).groupBy("table_name")
                  .agg(F.sum("violations")).collect()}
    counts = {r[0]: r[1] for r in row_counts(tables).collect()}
    ok = all(violations.get(t, 0) == 0 for t in TABLE_NAMES)
    report = [(t, counts[t], int(violations.get(t, 0)), ok) for t in TABLE_NAMES]
    if not ok:
        return LoadResult("rejected", existing, report)
    # Every id that refers to one of these tables is known to be in it, so it has a hash of its own as well.
    hashed = {r.parent_column for r in REFERENCES if r.parent_table in unique}
    folder = publish(spark, tables, target, unique_keys=True, hashed=hashed)
    action = "loaded" if not has_purchases(spark, existing) else "replaced"
    return LoadResult(action, folder, report)


REPORT_SCHEMA = "table_name string, row_count bigint, violations bigint, published boolean"


def report_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.createDataFrame(result.report, REPORT_SCHEMA)


def read_snapshot(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    folder = current_snapshot(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot in {target}")
    return {t: read_table(spark, folder, t) for t in TABLES}
