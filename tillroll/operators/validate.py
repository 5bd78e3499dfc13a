"""Validation rules the raw tables must pass before they are published.

Parquet and CSV enforce no keys, NOT NULL or references, so each rule is a
job that counts its violations:

* ``unique`` - key tuples held by more than one row;
* ``not_null`` - NULLs in required columns;
* ``references`` - child values that match no parent key;
* ``max_length`` - text longer than its declared limit.

Per table, the NULL and length checks share one aggregate pass. Uniqueness
and references first aggregate by value with a map-side partial step, so a
value held by a large share of rows is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import packed
from tillroll.schemas import REFERENCES, TABLES, TRAILING_SPACE_INSENSITIVE, TableSpec

def text_length(column: str) -> Column:
    """Length in characters; fixed-width codes ignore trailing spaces."""
    c = F.col(column)
    if column in TRAILING_SPACE_INSENSITIVE:
        c = F.rtrim(c)
    return F.length(c)


def too_long(column: str, limit: int) -> Column:
    return text_length(column) > F.lit(limit)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``violations``: rows with a full key minus distinct full keys."""
    full = df.where(F.lit(True) if not keys else
                    F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    per_key = full.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                       .alias("violations"))


def unique_by_hash(tables: Mapping[str, DataFrame]) -> set[str]:
    """Tables whose full keys all have hashes of their own, so that no key repeats.

    Hashes are much shorter than keys; only the other tables need :func:`check_unique`.
    """
    parts = []
    for name, spec in TABLES.items():
        if spec.key:
            full = tables[name].where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.key)))
            parts.append(full.groupBy(F.xxhash64(*spec.key)).agg(F.count(F.lit(1)).alias("n"))
                         .agg(F.max("n").alias("most")).select(F.lit(name).alias("table_name"), "most"))
    return {name for name, most in _union(parts).collect() if (most or 0) <= 1}


def column_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row with a NULL count per required column and an over-length count
    per limited column, from a single pass over the table."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn::{c}") for c in spec.required]
    aggs += [F.count_if(too_long(c, n)).alias(f"ml::{c}") for c, n in spec.max_length.items()]
    return df.agg(*aggs)


def _unpivot_counts(row: DataFrame, spec: TableSpec) -> DataFrame:
    entries = [F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("target"),
                        F.col(f"`nn::{c}`").cast("bigint").alias("violations"))
               for c in spec.required]
    entries += [F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("target"),
                         F.col(f"`ml::{c}`").cast("bigint").alias("violations"))
                for c in spec.max_length]
    return row.select(F.lit(spec.name).alias("table_name"), F.inline(F.array(*entries)))


def check_reference(child: DataFrame, child_column: str, parent: DataFrame,
                    parent_column: str) -> DataFrame:
    """One row, ``violations``: non-NULL child values matching no parent key.

    Child values are counted per value first, so the anti-join sees each
    value once however many rows carry it.
    """
    values = child.where(F.col(child_column).isNotNull()) \
        .groupBy(packed(F.col(child_column)).alias("__v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(packed(F.col(parent_column)).alias("__v")).where(F.col("__v").isNotNull()) \
        .distinct()
    orphans = values.join(keys, "__v", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, spec in TABLES.items():
        if not spec.key:
            continue
        parts.append(check_unique(tables[name], list(spec.key)).select(
            F.lit(name).alias("table_name"), F.lit("unique").alias("rule"), "violations"))
    return _union(parts)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, spec in TABLES.items():
        if not spec.required:
            continue
        aggs = [F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in spec.required]
        row = tables[name].agg(*aggs)
        parts.append(row.select(F.inline(F.array(*(
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("violations")) for c in spec.required)))))
    return _union(parts)


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for ref in REFERENCES:
        counted = check_reference(tables[ref.child_table], ref.child_column,
                                  tables[ref.parent_table], ref.parent_column)
        parts.append(counted.select(
            F.lit(ref.child_table).alias("child_table"),
            F.lit(ref.child_column).alias("child_column"),
            F.lit(ref.parent_table).alias("parent_table"),
            F.lit(ref.parent_column).alias("parent_column"), "violations"))
    return _union(parts)


def check_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, spec in TABLES.items():
        if not spec.max_length:
            continue
        aggs = [F.count_if(too_long(c, n)).cast("bigint").alias(c)
                for c, n in spec.max_length.items()]
        row = tables[name].agg(*aggs)
        parts.append(row.select(F.inline(F.array(*(
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(n).cast("int").alias("max_length"), F.col(c).alias("violations"))
            for c, n in spec.max_length.items())))))
    return _union(parts)


def validation_report(tables: Mapping[str, DataFrame], unique: Collection[str] = ()) -> DataFrame:
    """Every rule's count in one table: ``table_name, rule, target, violations``.

    NULL and length counts of a table come from one shared pass. Tables in ``unique`` are
    known to hold every key once; their keys are not counted again and have no row.
    """
    parts = []
    for name, spec in TABLES.items():
        if spec.key and name not in unique:
            parts.append(check_unique(tables[name], list(spec.key)).select(
                F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                F.lit(",".join(spec.key)).alias("target"), "violations"))
        if spec.required or spec.max_length:
            parts.append(_unpivot_counts(column_counts(tables[name], spec), spec))
    for ref in REFERENCES:
        counted = check_reference(tables[ref.child_table], ref.child_column,
                                  tables[ref.parent_table], ref.parent_column)
        parts.append(counted.select(
            F.lit(ref.child_table).alias("table_name"), F.lit("references").alias("rule"),
            F.lit(f"{ref.child_column}->{ref.parent_table}.{ref.parent_column}").alias("target"),
            "violations"))
    return _union(parts)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` of every table, repeats included."""
    return _union([tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name in tables])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
