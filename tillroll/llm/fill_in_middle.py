"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Cuts are counted in tokens or code points, but texts are cut as UTF-8 bytes. An index
holds only the characters of several bytes: their places and the bytes they have in excess
of one. A binary search in it turns a place in characters into one in bytes and back;
for everything between two such characters that is a subtraction.

A document becomes ``<P>prefix<S>suffix<M>middle`` (form psm) or
``<S>suffix<P>prefix<M>middle`` (form spm), or it stays as it is (form plain).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.utf8 import runs, slices
from tillroll.sources.tables import table_path

SEED = 42
# Documents in a hundred that are rearranged, and how many in a hundred of those have form spm.
REARRANGED = 50
SUFFIX_FIRST = 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
RESULTS = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(),
           "output": T.StringType()}

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes beyond the first, by a character's first byte.
_EXCESS = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right").astype(np.int64)


@dataclass
class ExceptionIndex:
    """Where characters of several bytes begin, and the excess bytes up to each."""

    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> ExceptionIndex:
        places = np.flatnonzero(text >= 0xC0)
        return cls(places, np.r_[0, np.cumsum(_EXCESS[text[places]])])

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters before each byte place, which must be the start of a character."""
        return at - self.excess[np.searchsorted(self.places, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte place of each character, given by its number."""
        return at + self.excess[np.searchsorted(self.places - self.excess[:-1], at)]


def token_ends(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte after each token: a word with the white space before it, or white space that ends a text."""
    inside = np.zeros(len(text), dtype=bool)
    inside[:offsets[-1]] = ~_SPACE[text[:offsets[-1]]]
    ends = runs(inside, offsets)[1]
    last = offsets[1:][np.diff(offsets) > 0]
    return np.union1d(ends, last)


def rearrange(text: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str) -> dict[str, list]:
    """The columns of RESULTS for the texts of one slice; ``draws`` has four numbers per text."""
    index = ExceptionIndex.of(text)
    starts, ends = offsets[:-1], offsets[1:]
    if unit == "characters":
        before = index.characters(offsets)
        n = np.diff(before)
    else:
        units = token_ends(text, offsets)
        before = np.searchsorted(units, offsets, side="right")
        n = np.diff(before)
    picks = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    if unit == "characters":
        cuts = index.bytes(before[:-1, None] + picks)
    else:
        # Cut k lies after the k-th token, cut 0 at the start.
        cuts = np.where(picks == 0, starts[:, None], np.r_[units, 0][before[:-1, None] + picks - 1])
    characters = np.diff(index.characters(np.column_stack([starts, cuts])), axis=1)
    raw = text.tobytes()
    found: dict[str, list] = {name: [] for name in RESULTS}
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        own = raw[start:end]
        one, two = (cuts[i] - start).tolist()
        prefix, middle, suffix = own[:one], own[one:two], own[two:]
        if not own or draws[i, 2] % 100 >= REARRANGED or any(mark in own for mark in (PREFIX, SUFFIX, MIDDLE)):
            form, output = "plain", own
        elif draws[i, 3] % 100 < SUFFIX_FIRST:
            form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        else:
            form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
        lengths = (None, None) if form == "plain" else characters[i].tolist()
        for name, value in zip(RESULTS, (int(n[i]), form, *lengths, output)):
            found[name].append(value)
    return found


def fill_in_middle(docs: DataFrame, unit: str = "tokens", seed: int = SEED) -> DataFrame:
    """``docs`` with ``n, form, prefix_chars, middle_chars, output``.

    ``docs`` needs ``doc_id`` and ``text``. ``unit`` is ``tokens`` or ``characters``; ``n`` counts the
    text's units, and the cuts lie between them. ``prefix_chars`` and ``middle_chars`` count code
    points and are null for form plain. Form and cuts depend on ``seed`` and ``doc_id`` alone, so
    rows with the same id are cut alike. Null texts are empty; empty texts and those that hold a mark of the
    format stay plain. A null id draws like an empty one. Columns with a new column's name are replaced.
    """
    if unit not in ("tokens", "characters"):
        raise ValueError(f"unit must be tokens or characters, not {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    kept = docs.drop(*RESULTS).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    names = kept.columns
    drawn = kept.select(*(kept[c] for c in names), F.substring(digest, 1, 32))
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, t) for n, t in RESULTS.items())])
    types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text, offsets in slices(batch, names.index("text")):
                digits = "".join(rows.column(len(names)).to_pylist())
                draws = np.frombuffer(bytes.fromhex(digits), dtype=">u4").reshape(-1, 4).astype(np.int64)
                found = rearrange(text, offsets, draws, unit)
                new = [pa.array(found[name], kind) for name, kind in types.items()]
                yield pa.record_batch([*rows.columns[:-1], *new[:-1], new[-1].view(pa.string())], names=[*names, *RESULTS])
    return drawn.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    # Rearranged texts hold no marks of their own, so the marks cut the output into '' and three parts.
    part = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def rearranged_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of every document made ready for training on missing middles."""
    done = fill_in_middle(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
