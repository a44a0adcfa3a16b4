"""Web archives in seekable Zstandard bundles.

Each page becomes a WARC record. Records are grouped into frames that can be
decompressed on their own, and a bundle ends with a seek table that lists every
frame's sizes, in the seekable format of Zstandard: any Zstandard reader can
decompress the whole file, and one that knows the table can jump to a frame. An
index maps each record to its bundle, frame and offset in the frame.

Of pages with the same payload only that with the largest id is stored in full,
as a ``response``; the others are ``revisit`` records that refer to it.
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

from estimark.session import checkpointed, ship_package

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
LEVEL = 3

_SKIPPABLE = 0x184D2A5E
_SEEKABLE = struct.pack("<I", 0x8F92EAB1)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record. Bytes that may not stand in a header are escaped."""
    uri = re.sub(rb"[^\x21-\x7e]", lambda m: b"%%%02X" % ord(m[0]), (url or "").encode()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """(headers, block, where the next record begins)."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(headers["Content-Length"])
    return headers, data[end + 4 : stop], stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of (compressed, plain) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IB", len(frames), 0) + _SEEKABLE
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frame_ranges(tail: bytes) -> list[tuple[int, int]]:
    """(begin, end) of each frame, from a bundle or its last bytes."""
    if tail[-4:] != _SEEKABLE:
        raise ValueError("the bundle does not end with a seek table")
    count = struct.unpack_from("<I", tail, len(tail) - 9)[0]
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", tail[len(tail) - 9 - 8 * count : len(tail) - 9]):
        out.append((at, at + packed))
        at += packed
    return out


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bundle; a bundle is closed once it is large enough."""
    packer = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True)
    done, frames, open_, size = [], [], [], 0

    def close_frame() -> None:
        nonlocal open_, size
        plain = b"".join(open_)
        done.append(packer.compress(plain))
        frames.append((len(done[-1]), len(plain)))
        open_, size = [], 0

    def bundle() -> pa.RecordBatch:
        nonlocal done, frames
        # The writer ends each row with the last bytes of the seek table.
        data = b"".join(done) + seek_table(frames)[: -len(_SEEKABLE)]
        done, frames = [], []
        return pa.record_batch({"bundle": pa.array([data], pa.binary())})

    for batch in batches:
        for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            payload = (html or "").encode()
            open_.append(record(page_id, url, payload, _digest(payload), refers_to))
            size += len(open_[-1])
            if size >= FRAME_BYTES:
                close_frame()
                if sum(f[0] for f in frames) >= BUNDLE_BYTES:
                    yield bundle()
    if open_:
        close_frame()
    if frames:
        yield bundle()


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as bundles into the new folder ``path``.

    A null html is an empty payload. Of pages with equal payloads that with the
    largest id is the response; a page without id is always a response. Each row
    gives one record, also where ids or whole rows repeat.

    Spark's text writer stores the bundles, one row to a file, so they reach any
    file system that Spark does and a failed task leaves no partial file. Its line
    end is set to the last bytes of the seek table.
    """
    ship_package(pages.sparkSession)
    digest = F.sha1(F.coalesce("html", F.lit(""))).alias("digest")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", digest)
    digests = pages.filter("page_id IS NOT NULL").select("page_id", "digest")
    # Written first, so that the join can split a payload that many pages have.
    full = checkpointed(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisits = digests.join(full, "digest").filter("page_id < refers_to").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    (
        rows.mapInArrow(_bundles, "bundle binary")
        .select(F.col("bundle").cast("string"))
        .write.option("lineSep", _SEEKABLE.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("bundle", "frame", "offset", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload")
    number = re.compile(r"\d+|-\d+")
    for batch in batches:
        for path, data in zip(*(batch.column(n) for n in ("path", "content"))):
            data = data.as_py()
            for frame, (begin, end) in enumerate(frame_ranges(data)):
                plain = zstandard.ZstdDecompressor().decompress(data[begin:end])
                rows, at = [], 0
                while at < len(plain):
                    head, block, after = parse_record(plain, at)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    ids = [number.search(head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    page_id, refers_to = (int(m[0]) if m else None for m in ids)
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and (len(payload) != size or _digest(payload) != digest):
                        raise ValueError(f"{path}, frame {frame}, offset {at}: the payload does not match its digest")
                    rows.append((path.as_py(), frame, at, page_id, head["WARC-Target-URI"], kind, size, digest, refers_to, payload))
                    at = after
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=names)


_TYPES = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles in ``path`` with its place (``bundle``,
    ``frame``, ``offset``), which is the index for ``read_record``. Payloads are
    checked against their digests; a revisit has none of its own."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(
        _records,
        "bundle string, frame int, offset long, page_id long, url string, record_type string, "
        "payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def read_record(bundle: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """(headers, block) of one record, decompressing its frame only."""
    begin, end = frame_ranges(bundle)[frame]
    return parse_record(zstandard.ZstdDecompressor().decompress(bundle[begin:end]), offset)[:2]
