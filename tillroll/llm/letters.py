"""Texts as numpy arrays of lower-case letters, for operators that score text in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters encoded at once. A longer text is cut into pieces, so memory stays bounded.
PIECE = 1_000_000


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """All texts in order, in lists of about PIECE characters, with each string's text number.

    A long text comes in several strings. It is cut after a character that is
    no letter wherever one is near, so words stay whole.
    """
    numbers: list[int] = []
    strings: list[str] = []
    size = 0
    for number, text in enumerate(texts):
        rest = text or ""
        start = 0
        while True:
            end = start + PIECE
            if end < len(rest):
                while end > start + PIECE // 2 and rest[end - 1].isalpha():
                    end -= 1
            numbers.append(number)
            strings.append(rest[start:end])
            size += len(strings[-1]) + 2
            if size >= PIECE:
                yield np.array(numbers), strings
                numbers, strings, size = [], [], 0
            start = end
            if start >= len(rest):
                break
    if strings:
        yield np.array(numbers), strings


def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all strings, 0 for what is no letter, and each one's string.

    Every string starts and ends with a 0, and runs of other characters are a
    single 0, so words are separated and never run into the next string.
    """
    lowered = [f"\n{s.lower()}\n" for s in strings]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(lowered), dtype=np.int32), [len(s) for s in lowered])
    letter = letter_table()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[np.flatnonzero(np.diff(owner)) + 1] = True
    keep[0] = True
    return np.where(letter, codes, 0)[keep], owner[keep]


def with_results(docs: DataFrame, new: dict[str, T.DataType],
                 compute: Callable[[list[str | None]], list[pa.Array]]) -> DataFrame:
    """``docs`` with further columns that ``compute`` makes from each batch of texts.

    The rows keep their order and place, so nothing is shuffled. Columns of
    ``docs`` with a new column's name are replaced.
    """
    kept = docs.drop(*new).withColumn("text", F.col("text").cast("string"))
    at = kept.columns.index("text")
    names = [*kept.columns, *new]
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, t) for n, t in new.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(batch.column(at).to_pylist())
            yield pa.record_batch([*batch.columns, *found], names=names)
    return kept.mapInArrow(run, schema)
