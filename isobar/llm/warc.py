"""Writing web archives, and reading damaged ones without giving up on them.

Archives hold one gzip member per record. A page whose payload was archived
before becomes a ``revisit`` of that record. Spark's text writer writes the files,
so a lost executor or a repeated task leaves no half-written archive behind.

The reader checks every record: the member's checksum, the version line, the
declared length and the payload digest. After a failed check it searches for the
next gzip member or version line that passes, goes on from there, and reports the
bytes between as a gap.

Defined results: a NULL payload is empty; a NULL address is left out; equal
payloads, empty ones included, have one response record; an empty table gives an
empty archive. An archive file is read by one task, so it has to fit its memory.
Only the named columns are read; others may have any name.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import read_table
from isobar.operators.lineage import cut_lineage
from isobar.operators.lookup import broadcast_if_small
from isobar.session import scratch_path

RECORDS_PER_FILE = 4_000
# Bytes in one gzip member; the last byte of a member's length field is then zero.
MEMBER_BYTES = (1 << 24) - 1
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_VERSION = re.compile(rb"WARC/1\.\d\r\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: object) -> str:
    return f"<urn:page:{quote('' if page_id is None else str(page_id), safe='')}>"


def format_record(page_id: object, url: str | None, payload: bytes, refers_to: object = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record, uncompressed. A revisit keeps the HTTP head, with the payload's length, but not the payload."""
    revisit = refers_to is not None
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload)) + (b"" if revisit else payload)
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda c: quote(c[0]), url)}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_urn(refers_to)}"]
    return "\r\n".join(["WARC/1.1", *head]).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_record(record: bytes) -> bytes:
    """A gzip member; a record beyond the size of one goes on in the next."""
    members = []
    for i in range(0, len(record), MEMBER_BYTES):
        gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
        members.append(gzip.compress(record[i:i + MEMBER_BYTES]) + gzip.flush())
    return b"".join(members)


@dataclass
class Found:
    """A record, or a gap: bytes that hold no record passing the checks."""
    start: int
    end: int
    kind: str  # the record's type, or "gap"
    record_id: str | None = None
    uri: str | None = None
    refers_to: str | None = None
    digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    reason: str | None = None


class Damaged(ValueError):
    """A check failed."""


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """One gzip member's content, and where it ends."""
    gzip, parts = zlib.decompressobj(31), []
    while not gzip.eof:
        chunk = data[at:at + 65536]
        if not chunk:
            raise Damaged("member is cut off")
        try:
            parts.append(gzip.decompress(chunk))
        except zlib.error as error:
            raise Damaged(f"member is damaged: {error}") from error
        at += len(chunk)
    return b"".join(parts), at - len(gzip.unused_data)


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(data: bytes, start: int) -> Found:
    """The record at ``start``, compressed or not, if it passes all checks."""
    zipped = data.startswith(b"\x1f\x8b\x08", start)
    text, end = _member(data, start) if zipped else (data, start)
    at = 0 if zipped else start
    if not _VERSION.match(text, at):
        raise Damaged("no version line")
    body = text.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise Damaged("no end of headers")
    fields = _headers(text[at:body - 4])
    if not re.fullmatch(r"\d+", fields.get("content-length", "")):
        raise Damaged("no length")
    length = int(fields["content-length"])
    while zipped and len(text) < body + length + 4:  # the line ends that close a record may begin the next member
        more, end = _member(data, end)
        if _VERSION.match(more):
            raise Damaged("record is cut off")
        text += more
    if text[body + length:body + length + 4] != b"\r\n\r\n":
        raise Damaged("length does not match")
    block = text[body:body + length]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, len(payload)
    if fields.get("warc-type") == "revisit":
        size = int(_headers(http).get("content-length", 0))
    elif digest and digest != payload_digest(payload):
        raise Damaged("digest does not match")
    return Found(start, end if zipped else body + length + 4, fields.get("warc-type", ""), fields.get("warc-record-id"),
                 fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest or payload_digest(payload), size, payload)


def read_archive(data: bytes) -> Iterator[Found]:
    """Records and gaps in the order of the file."""
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            found = _record(data, at)
        except Damaged as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at, "gap", reason=reason)
            gap = None
        yield found
        at = found.end
    if gap is not None:
        yield Found(gap, at, "gap", reason=reason)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record per page under ``path``. Of pages with equal payloads, that with the smallest id is the response."""
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    repeated = cut_lineage(pages.groupBy(F.sha1("payload").alias("digest")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", "first"))
    records = (pages.join(broadcast_if_small(repeated), F.sha1("payload") == F.col("digest"), "left")
               .select("id", "url", "payload", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            # The writer ends every row with a separator: here the zero byte that ends each member.
            yield pa.RecordBatch.from_arrays([pa.array([compress_record(format_record(*row))[:-1] for row in rows], pa.binary())],
                                             names=["value"])

    (records.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").option("maxRecordsPerFile", records_per_file).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for every record and every gap in the archives under ``path``, with its place in the file."""
    kinds = {"start": "bigint", "end": "bigint", "kind": "string", "record_id": "string", "uri": "string", "refers_to": "string",
             "digest": "string", "payload_bytes": "bigint", **({"payload": "binary"} if with_payload else {}), "reason": "string"}
    arrow = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = list(read_archive(data.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(found), pa.string()), *[
                    pa.array([getattr(x, name) for x in found], arrow[kind]) for name, kind in kinds.items()]], names=["file", *kinds])

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(run, ", ".join(["file string", *[f"`{name}` {kind}" for name, kind in kinds.items()]])))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what they hold."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    page = lambda c: F.url_decode(F.regexp_extract(c, "<urn:page:(.*)>", 1)).cast("bigint")
    return (read_archives(spark, path, with_payload=False).where("kind != 'gap'")
            .select(page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                    F.col("kind").alias("record_type"), page("refers_to").alias("refers_to")))
