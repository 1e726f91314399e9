"""WARC archives as seekable Zstandard bundles, and reading them back.

A bundle is one file of whole records. Its records are grouped into frames of about 256 KB,
each compressed by itself, and a table of the frames' sizes ends the file, as the seekable
Zstandard format lays down. Any Zstandard tool unpacks a bundle, and a reader that knows a
record's frame and its offset there unpacks that frame alone.

Spark's own text writer stores the bundles, one in each file, so that they reach any file
system and appear only when a task has committed. It closes a row with a separator; here
these are the last four bytes of the format.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.storage import stored
from climatlas.session import new_work_dir
from climatlas.sources.tables import read_table

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20
LEVEL = 3

_MAGIC = struct.pack("<I", 0x8F92EAB1)
_SKIPPABLE = 0x184D2A5E
_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given.

    The date is fixed, for pages carry none and equal input shall give equal archives.
    """
    http = _HTTP.format(len(payload)).encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.insert(3, "WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def bundle(frames: list[bytes]) -> bytes:
    """Compressed frames with their seek table, but for the closing four bytes."""
    packed = [zstandard.ZstdCompressor(level=LEVEL).compress(f) for f in frames]
    sizes = b"".join(struct.pack("<II", len(p), len(f)) for p, f in zip(packed, frames))
    return b"".join(packed) + struct.pack("<II", _SKIPPABLE, len(sizes) + 9) + sizes + struct.pack("<IB", len(frames), 0)


def frame_places(table: bytes) -> list[tuple[int, int, int]]:
    """Start, packed and unpacked length of each frame, from a bundle or its end."""
    count, _, magic = struct.unpack("<IB4s", table[-9:])
    if magic != _MAGIC:
        raise ValueError("not a seekable bundle")
    start, out = 0, []
    for packed, full in struct.iter_unpack("<II", table[-9 - 8 * count:-9]):
        out.append((start, packed, full))
        start += packed
    return out


def records(frame: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an unpacked frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield at, fields, frame[end + 4:end + 4 + size]
        at = end + 8 + size


def _bundles(batches):
    frames, frame, total = [], bytearray(), 0
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))):
            page, url, payload, digest, refers_to = (v.as_py() for v in row)
            frame += record(page, url, payload, digest, refers_to)
            if len(frame) >= FRAME_BYTES:
                frames.append(bytes(frame))
                total += len(frame)
                frame = bytearray()
            if total >= BUNDLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([bundle(frames)], pa.binary())], ["value"])
                frames, total = [], 0
    if frame:
        frames.append(bytes(frame))
    if frames:
        yield pa.RecordBatch.from_arrays([pa.array([bundle(frames)], pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0) -> None:
    """One record for each page with an id, in bundles under ``path``; null html is empty.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the smallest id is
    archived whole and the others refer to it.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")).where("id IS NOT NULL")
    digests = stored(rows.select("id", F.unhex(F.sha1("payload")).alias("sha1"), F.length("payload").alias("size")), "digests")
    shared = stored(digests.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").drop("last"), "shared")
    revisits = digests.join(shared, "sha1").where("id <> first").select("id", F.col("first").alias("refers_to")).distinct()

    def with_digest(batches):
        for batch in batches:
            sums = [base64.b32encode(hashlib.sha1(p.as_py()).digest()).decode() for p in batch.column("payload")]
            yield batch.append_column("digest", pa.array(sums, pa.string()))

    archived = (rows.join(revisits, "id", "left")
                .mapInArrow(with_digest, "id long, url string, payload binary, refers_to long, digest string")
                .mapInArrow(_bundles, "value binary"))
    (archived.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", _MAGIC.decode("latin-1")).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index and contents of the bundles under ``path``, one row for each record.

    ``bundle``, ``frame`` and ``offset`` say where a record lies. Length and digest of a response
    are those of the payload read; a revisit record has only those of its headers.
    """
    def opened(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                data, out = content.as_py(), []
                for number, (start, packed, full) in enumerate(frame_places(data)):
                    frame = zstandard.ZstdDecompressor().decompress(data[start:start + packed], max_output_size=full)
                    for at, fields, block in records(frame):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        response = fields["WARC-Type"] == "response"
                        refers_to = fields.get("WARC-Refers-To")
                        out.append((
                            int(fields["WARC-Record-ID"][len(_ID) + 1:-1]),
                            len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else fields["WARC-Payload-Digest"][5:],
                            fields["WARC-Type"], int(refers_to[len(_ID) + 1:-1]) if refers_to else None, name.as_py(), number, at))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(opened, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                "refers_to long, bundle string, frame int, offset long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to archives in the shared folder and read back."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
