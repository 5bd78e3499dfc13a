"""CSV source and sink.

Raw exports arrive as UTF-8 CSV with a header line, comma-separated and
quoted with double quotes (inner quotes doubled); a NULL is an empty unquoted
field and the empty string is ``""``. Columns bind by position to the
declared types. Free text may hold commas, quotes, backslashes, line breaks,
emoji and edge spaces, so records may span lines and no field is trimmed.
Only tables with free text are read as records over several lines, which takes one
task per file; the files of all others are split.

Spark reads an empty unquoted field and ``""`` alike unless ``nullValue`` is
set to a value that never occurs; a NUL character serves. Any record with a
wrong field count or an unparsable value fails the whole read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
# Tables whose fields may hold line breaks.
FREE_TEXT = frozenset({"reviews"})
_NEVER = "\u0000"  # stands for NULL on read; never present in the data

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",      # bind by position, not by header name
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NEVER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.NumericType) else f
                         for f in schema])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, multi_line: bool = True) -> DataFrame:
    """Typed scan of a CSV file or folder; fails on any malformed record.

    ``multi_line`` allows line breaks inside quoted fields; without it, files are split over tasks.

    Numbers are read as text and cast strictly: Spark's own CSV parser takes a
    comma for a thousands separator and would read ``"1,5"`` as 15.
    """
    wanted = spark.createDataFrame([], schema).schema
    return spark.read.options(**READ_OPTIONS, multiLine=multi_line).schema(_as_text(wanted)).csv(path).select(*(
        _number(f) if isinstance(f.dataType, T.NumericType) else F.col(f.name) for f in wanted))


def _number(field: T.StructField) -> Column:
    value = F.col(field.name).try_cast(field.dataType)
    problem = F.concat(F.lit(f"{field.name} holds no number: "), F.col(field.name))
    return F.when(F.col(field.name).isNotNull() & value.isNull(), F.raise_error(problem).cast(field.dataType)) \
        .otherwise(value).alias(field.name)


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed scan of one of the nine raw tables."""
    return read_csv(spark, path, TABLES[table].schema, table in FREE_TEXT)


def unreadable_numbers(spark: SparkSession, path: str, table: str) -> int:
    """Fields of a number column that hold text which is no number of its type."""
    schema = TABLES[table].schema
    numbers = [f for f in schema if isinstance(f.dataType, T.NumericType)]
    if not numbers:
        return 0
    rows = spark.read.options(**READ_OPTIONS, multiLine=table in FREE_TEXT).schema(_as_text(schema)).csv(path)
    wrong = (F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()) for f in numbers)
    return sum(rows.agg(*wrong).first())


def write_csv(df: DataFrame, path: str, single_part: bool = False,
              mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a result as CSV with a header line and no index column.

    ``single_part`` writes one file; use it only for results of bounded size
    (report tables), never for a table that grows with the data. Readers
    tell a ``compression`` such as ``gzip`` from the file names.
    """
    out = df.coalesce(1) if single_part else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path, compression=compression)


def read_written_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with the source's types."""
    return read_csv(spark, path, like.schema)
