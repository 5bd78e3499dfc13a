"""Text columns as UTF-8 bytes in numpy, without a Python string per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once. A single longer text is handled alone.
SLICE_BYTES = 8_000_000


def slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch in runs of whole rows, each with its texts' bytes and the rows' offsets in them.

    The column holds strings without nulls. Eight zero bytes follow the last text.
    """
    texts = batch.column(column)
    if texts.type != pa.string():
        texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        size = int(offsets[stop] - offsets[start])
        padded = np.zeros(size + 8, dtype=np.uint8)
        if size:
            padded[:size] = np.frombuffer(data, dtype=np.uint8, count=size, offset=int(offsets[start]))
        yield batch.slice(start, stop - start), padded, offsets[start:stop + 1] - offsets[start]
        start = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of true bytes; a run never reaches into the next text."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    edge[1:-1] = inside[1:] != inside[:-1]
    # A boundary between two texts inside a run ends it and begins the next.
    seams = np.unique(offsets)
    seams = seams[(seams > 0) & (seams < len(inside))]
    seams = seams[inside[seams] & inside[seams - 1]]
    places = np.flatnonzero(edge)
    if len(seams):
        places = np.sort(np.concatenate([places, seams, seams]), kind="stable")
    return places[::2], places[1::2]
