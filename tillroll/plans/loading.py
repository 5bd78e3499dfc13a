"""Load-side jobs: counts, validation, deduplication, quarantine and ingest.

Each job reads the nine raw tables of a folder with their declared types.
Jobs that write (deduplicated tables, quarantine, snapshots, CSV) put their
output in a fresh folder under the session's checkpoint location unless the
caller passes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import validate
from tillroll.operators.quarantine import quarantine
from tillroll.schemas import REFERENCES, TABLE_NAMES, TABLES
from tillroll.session import scratch_dir
from tillroll.sources.snapshot import load, report_frame
from tillroll.sources.tables import read_table, table_path


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in TABLE_NAMES}


def load_row_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.row_counts(raw_tables(spark, folder))


def check_unique_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_unique_keys(raw_tables(spark, folder))


def check_not_null_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_not_null(raw_tables(spark, folder))


def check_references_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_references(raw_tables(spark, folder))


def check_types_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_types(raw_tables(spark, folder))


def validation_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validation_report(raw_tables(spark, folder))


def dedupe_exact_rows(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every table without exact repeats; report rows read and kept."""
    report = []
    for name in TABLE_NAMES:
        path = table_path(out, name)
        tables[name].distinct().write.mode("errorifexists").parquet(path)
        rows = tables[name].count()
        kept = spark.read.parquet(path).count()
        report.append((name, rows, kept, rows - kept))
    return spark.createDataFrame(
        report, "table_name string, rows bigint, distinct_rows bigint, dropped bigint")


def dedupe_exact_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_exact_rows(spark, raw_tables(spark, folder), scratch_dir(spark, "distinct"))


def quarantine_bad_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(spark, raw_tables(spark, folder), scratch_dir(spark, "quarantine"))


def ingest_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw tables and publish them only if every rule holds."""
    result = load(spark, folder, scratch_dir(spark, "snapshots"), mode="replace")
    return report_frame(spark, result)


# ---------------------------------------------------------------- SQL statements

LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in TABLE_NAMES)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'unique' AS rule, CAST(count(*) - count(DISTINCT "
    f"({', '.join(s.key)})) AS BIGINT) AS violations FROM {t} WHERE "
    + " AND ".join(f"{k} IS NOT NULL" for k in s.key)
    for t, s in TABLES.items() if s.key)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t, s in TABLES.items() for c in s.required)

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{r.child_table}' AS child_table, '{r.child_column}' AS child_column, "
    f"'{r.parent_table}' AS parent_table, '{r.parent_column}' AS parent_column, "
    f"CAST(count(*) AS BIGINT) AS violations FROM {r.child_table} c "
    f"WHERE c.{r.child_column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent_table} p "
    f"WHERE p.{r.parent_column} = c.{r.child_column})"
    for r in REFERENCES)


def _length(c: str) -> str:
    return f"length(rtrim({c}))" if c.endswith("_state") else f"length({c})"


CHECK_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"CAST(count(*) FILTER (WHERE {_length(c)} > {n}) AS BIGINT) AS violations FROM {t}"
    for t, s in TABLES.items() for c, n in s.max_length.items())

VALIDATION_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT table_name, rule, '{','.join(TABLES[t].key)}' AS target, violations "
     f"FROM ({CHECK_UNIQUE_KEYS_SQL}) WHERE table_name = '{t}'"
     for t in TABLE_NAMES if TABLES[t].key]
    + [f"SELECT table_name, 'not_null' AS rule, column_name AS target, violations "
       f"FROM ({CHECK_NOT_NULL_SQL})"]
    + [f"SELECT child_table AS table_name, 'references' AS rule, "
       f"child_column || '->' || parent_table || '.' || parent_column AS target, violations "
       f"FROM ({CHECK_REFERENCES_SQL})"]
    + [f"SELECT table_name, 'max_length' AS rule, column_name AS target, violations "
       f"FROM ({CHECK_TYPES_SQL})"])

DEDUPE_EXACT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS BIGINT) AS dropped"
    for t in TABLE_NAMES)
