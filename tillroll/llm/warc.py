"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle is a run
of frames with a seek table in a skippable frame at its end, so any reader
of the seekable format can jump to a frame, and any Zstandard tool can read
the whole. An index maps record identifiers to frame and offset.

Spark writes the bundles as a table with one binary value per bundle: its
commit protocol covers them on every store, and a task that is run again leaves
no half-written archive. Each value is byte for byte a ``.warc.zst`` file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, scratch_dir
from tillroll.sources.tables import table_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 24
# Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
DATE = "1970-01-01T00:00:00Z"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which holds the headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http.encode() + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "" if c.isprintable())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8").split("\r\n")[1:])
    start = end + 4
    after = start + int(headers["Content-Length"])
    return headers, data[start:after], after + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer for frames given as (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frames_of(bundle: bytes) -> list[tuple[int, int]]:
    """Start and length of each compressed frame, from the footer alone."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    sizes = struct.iter_unpack("<II", bundle[-9 - 8 * count:-9])
    found, start = [], 0
    for compressed, _ in sizes:
        found.append((start, compressed))
        start += compressed
    return found


def read_record(bundle: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record; decompresses only its frame."""
    start, length = frames_of(bundle)[frame]
    data = zstandard.ZstdDecompressor().decompress(bundle[start:start + length])
    return parse(data, offset)[:2]


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    frames: list[bytes] = []
    sizes: list[tuple[int, int]] = []
    index: list[tuple[int, int, int]] = []
    open_frame = bytearray()

    def close_frame() -> None:
        if open_frame:
            frames.append(packer.compress(bytes(open_frame)))
            sizes.append((len(frames[-1]), len(open_frame)))
            open_frame.clear()

    def close_bundle() -> pa.RecordBatch:
        close_frame()
        content = b"".join(frames) + seek_table(sizes)
        places = [{"page_id": p, "frame": f, "offset": o} for p, f, o in index]
        name = hashlib.sha1(content).hexdigest()
        frames.clear()
        sizes.clear()
        index.clear()
        kind = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32())]))
        return pa.record_batch([pa.array([f"{name}.warc.zst"]), pa.array([content], pa.binary()),
                                pa.array([places], kind)], names=["bundle", "content", "index"])

    for batch in batches:
        for page_id, url, html, refers_to in zip(*batch.columns):
            index.append((page_id.as_py(), len(frames), len(open_frame)))
            payload = (html.as_py() or "").encode("utf-8", "replace")
            open_frame += record(page_id.as_py(), url.as_py(), payload, refers_to.as_py())
            if len(open_frame) >= FRAME_BYTES:
                close_frame()
                if sum(s[0] for s in sizes) >= BUNDLE_BYTES:
                    yield close_bundle()
    if index:
        yield close_bundle()


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, refers_to``: of equal payloads, the page that holds them.

    ``refers_to`` is null for pages that keep their own payload: all small ones, and
    the largest page_id of each group of equal ones.
    """
    checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    large = pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES) \
        .select("page_id", F.unhex(F.sha1(html.cast("binary"))).alias("digest")).checkpoint()
    # Written first: then both sides of the join are plain shuffles, and a digest that
    # very many pages share is split over tasks.
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")) \
        .where("n > 1").drop("n").checkpoint()
    revisits = large.join(kept, "digest").where(F.col("page_id") != F.col("kept")) \
        .select(F.col("page_id").alias("revisit"), F.col("kept").alias("refers_to")).distinct()
    return pages.join(revisits, F.col("page_id") == F.col("revisit"), "left") \
        .select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                F.col("refers_to").cast("long"))


def write_bundles(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id, url, html``) as bundles with their index to the new folder ``path``.

    Null and empty html is an empty payload; repeated pages are repeated records. A page
    without an id keeps its payload, and its record has an empty identifier.
    """
    with_revisits(pages).mapInArrow(
        _bundles, "bundle string, content binary, index array<struct<page_id: long, frame: int, offset: int>>") \
        .write.option("parquet.block.size", BUNDLE_BYTES).option("compression", "none").parquet(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for content in batch.column(0):
            bundle = content.as_py()
            for start, length in frames_of(bundle):
                data, at, rows = unpacker.decompress(bundle[start:start + length]), 0, []
                while at < len(data):
                    headers, block, at = parse(data, at)
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                    numbers = {name: headers[name].split(":")[-1][:-1] for name in ("WARC-Record-ID", "WARC-Refers-To") if name in headers}
                    number = lambda name: int(numbers[name]) if numbers.get(name) else None
                    rows.append({"page_id": number("WARC-Record-ID"), "payload_bytes": int(http.rsplit(b": ", 1)[1]),
                                 "payload_digest": digest.hex(), "record_type": headers["WARC-Type"],
                                 "refers_to": number("WARC-Refers-To")})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Every record's ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Payloads are checked against their digests; a damaged one fails the read.
    """
    return spark.read.parquet(path).select("content").mapInArrow(
        _records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and read all records back."""
    path = scratch_dir(spark, "warc")
    write_bundles(spark.read.parquet(table_path(folder, "pages")), path)
    return read_bundles(spark, path)
