"""Erasing persons from the published tables and reports.

The rows of a person are their buyers rows, the purchases made with those customer ids,
and the items, payments and reviews of those purchases. A new snapshot is published
without them, all tables at once, and the reports are computed again from it. A run
that was stopped in between is finished by the next one, with any list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.reports import REPORTS, current_reports, publish_reports, reported_snapshot
from tillroll.session import checkpoint_dir
from tillroll.sources import fs
from tillroll.sources.snapshot import current_snapshot, publish, read_snapshot, snapshot_counts, snapshots

# Tables with rows of persons, and the column by which their rows are found.
PERSONAL = {"buyers": "customer_unique_id", "purchases": "customer_id", "purchase_items": "order_id",
            "payments": "order_id", "reviews": "order_id"}


def without_persons(tables: dict[str, DataFrame], persons: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the rows of ``persons`` (column ``customer_unique_id``).

    Repeated ids, unknown ids and NULL are no error. Every other row stays as it is, repeated rows included.
    """
    checkpoint_dir(persons.sparkSession)

    def erased(table: str, keys: DataFrame, column: str) -> DataFrame:
        # Written once: several tables are filtered by these ids.
        return tables[table].join(keys, PERSONAL[table], "left_semi").select(column).distinct().checkpoint()
    listed = persons.select("customer_unique_id").distinct().checkpoint()
    customers = erased("buyers", listed, "customer_id")
    orders = erased("purchases", customers, "order_id")
    keys = {"customer_unique_id": listed, "customer_id": customers, "order_id": orders}
    return tables | {t: tables[t].join(keys[column], column, "left_anti").select(*tables[t].columns)
                     for t, column in PERSONAL.items()}


def erase_persons(spark: SparkSession, persons: DataFrame, target: str, out: str) -> DataFrame:
    """Erase ``persons`` from the snapshot in ``target`` and renew the reports in ``out``.

    Returns ``table_name, rows_before, erased, rows_after``. If nobody listed has a row, no new snapshot
    is written. Earlier folders still hold the erased rows: delete those that :func:`earlier_copies` names.
    """
    before = current_snapshot(spark, target)
    tables = read_snapshot(spark, target)
    counts = snapshot_counts(spark, before)
    after, left = before, counts
    if not tables["buyers"].join(persons, "customer_unique_id", "left_semi").isEmpty():
        after = publish(spark, without_persons(tables, persons), target)
        left = snapshot_counts(spark, after)
    if reported_snapshot(spark, out) != after:
        publish_reports(spark, after, out)
    return spark.createDataFrame([(t, counts[t], counts[t] - left[t], left[t]) for t in PERSONAL],
                                 "table_name string, rows_before bigint, erased bigint, rows_after bigint")


def earlier_copies(spark: SparkSession, target: str, out: str) -> list[str]:
    """Folders of all snapshots and reports but the current ones, stopped runs included.

    After an erasure they still hold the erased rows. The library never deletes published folders
    itself: their owner does, once no reader uses them.
    """
    kept = {current_snapshot(spark, target), current_reports(spark, out)}
    found = [os.path.join(target, d) for d in snapshots(spark, target)] \
        + [os.path.join(out, d) for d in fs.list_dirs(spark, out) if d.startswith(REPORTS)]
    return [folder for folder in found if folder not in kept]
