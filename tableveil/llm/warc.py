"""Web archives (WARC): a writer that stores equal payloads once, and a reader that survives damage.

``write_archives`` writes one record per page, each a gzip member of its own.
Of all pages with the same payload, the one with the largest id holds it; the
others are revisit records that refer to it.

``read_archives`` takes plain and gzipped archives.  When a record fails a
check (a damaged member, a wrong length, a digest that does not match), it
looks for the next gzip member or version line at which a valid record begins,
goes on from there, and reports the bytes in between as a gap.

Null payloads are empty.  Pages without an id are never referred to, and
repeated rows with the largest id each hold the payload.  Line breaks in
addresses are percent-encoded; a page without an address has an empty one.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableveil.session import pin

VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Keeps a file small enough to be read as one value.
RECORDS_PER_FILE = 2000
_CHUNK = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives state it."""
    return b32encode(sha1(payload).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}') if page is not None else uuid.uuid4()}>"


def build_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page is not None:
        fields["Page-ID"] = str(page)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE, "Refers-To-Page-ID": str(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _without_last_byte(record: bytes) -> bytes:
    """The record as a gzip member that lacks its last byte, which is 0.

    A member ends with its size in four bytes, so the last one is 0 below
    16 MB; larger records are followed by an empty member.
    """
    member = gzip.compress(record, 6, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _members(page: Column, url: Column, html: Column, refers_to: Column, date: str) -> Column:
    @F.arrow_udf("binary")
    def build(pages: pa.Array, urls: pa.Array, bodies: pa.Array, keepers: pa.Array) -> pa.Array:
        rows = zip(pages, urls, bodies, keepers)
        made = (build_record(p.as_py(), u.as_py(), (b.as_py() or "").encode(), k.as_py(), date) for p, u, b, k in rows)
        return pa.array(map(_without_last_byte, made), pa.binary())

    return build(page, url, html, refers_to)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives into the folder ``path``."""
    named = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1")
    )
    # Only payloads that occur more than once need a keeper.  The list is stored before it is joined, so that Spark
    # can split the pages of a frequent payload among tasks.
    keepers = pin(named.groupBy("sha1").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    records = named.join(keepers.drop("n"), "sha1", "left").select(
        _members(F.col("page_id"), F.col("url"), F.col("html"), refers_to, date).cast("string").alias("value")
    )
    # The text writer ends each row with this byte, which completes the member.
    records.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_VERSION_AT_END = re.compile(r"warc/1\.\d$")


@dataclass
class Found:
    """A record, or a gap with the reason why its first byte could not be read."""

    start: int
    end: int
    gap: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0


def _inflate(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    member, parts, at = zlib.decompressobj(31), [], start
    view = memoryview(data)
    while not member.eof:
        if at >= len(data):
            raise ValueError("truncated gzip member")
        parts.append(member.decompress(view[at : at + _CHUNK]))
        at += _CHUNK
    return b"".join(parts), min(at, len(data)) - len(member.unused_data)


def _parse(data: bytes, start: int) -> Found:
    """The uncompressed record at ``start``."""
    if not data.startswith(b"WARC/1.", start):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise ValueError("truncated header")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    named = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)]
    fields = dict(named)
    once = [k for k, _ in named if k in ("warc-type", "warc-record-id", "content-length")]
    if len(once) > len(set(once)) or any(_VERSION_AT_END.search(k) for k, _ in named):
        # The record ends within its header, and the next one's header follows.
        raise ValueError("header cut off")
    if "warc-type" not in fields:
        # A version line within another header's value, or no record at all.
        raise ValueError("no record type")
    size = fields.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    end = head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    payload = block = data[head_end + 4 : end]
    stated = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if found := re.search(rb"(?i)\r\ncontent-length: *(\d+)", http):
            stated = int(found[1])
    if fields.get("warc-type") == "revisit":
        payload = b""
    else:
        stated = len(payload)
        expected = fields.get("warc-payload-digest", "")
        if expected.startswith("sha1:") and expected[5:] != digest(payload):
            raise ValueError("digest does not match")
    return Found(start, end + 4, None, fields, payload, stated or 0)


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive in order, and the gaps between them."""
    at, lost, reason = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, end = _inflate(data, at)
                found = list(salvage(content))
                if found and all(f.gap for f in found):
                    raise ValueError(found[0].gap)
            else:
                found = [_parse(data, at)]
                end = found[0].end
        except (ValueError, zlib.error) as e:
            if lost is None:
                lost, reason = at, str(e)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if found:
            if lost is not None:
                yield Found(lost, at, reason)
                lost = None
            for one in found:
                # What lies in a compressed member can only be found through the whole member.
                one.start, one.end = at, end
                yield one
        at = end
    if lost is not None:
        yield Found(lost, len(data), reason)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in a folder.

    Columns: ``path``, ``start`` and ``end`` (bytes in the file), ``gap`` (why
    those bytes were given up, null for records), ``fields`` (header, names in
    lower case), ``payload`` and ``payload_bytes`` (for a revisit, the size of
    the payload it refers to).
    """
    kind = pa.schema(
        [
            ("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("gap", pa.string()),
            ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for f in salvage(content.as_py()):
                    rows.append((name, f.start, f.end, f.gap, list(f.fields.items()), f.payload, f.payload_bytes))
                    size += len(f.payload)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), kind)], schema=kind)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), kind)], schema=kind)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        read,
        "path string, start long, end long, gap string, fields map<string,string>, payload binary, payload_bytes long",
    )
