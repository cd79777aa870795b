"""Web archives in the WARC format.

Every record is a gzip member of its own, so a reader can start at any record
and a damaged one costs no other.  Archives are written to the shared folder
and read sequentially in bounded memory: members are decompressed piece by
piece, framed by their declared length and checked against their digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import RunFolder

LEAST_REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 18
MOST_HTTP_HEADER = 1 << 20
"""A longer HTTP header has no end; the whole record then counts as payload."""
CAPTURED = "2020-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "id bigint, record_id string, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)


class BadRecord(ValueError):
    """A record that breaks the format or does not match its digest."""


def record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def page_of(record: str | None) -> int | None:
    """The page that `record_id` named; null for the records of other writers."""
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", record or "")
    return int(found[1]) if found else None


def declared_sha1(value: str | None) -> str | None:
    """A declared SHA-1 in lower-case hex; archives write it in base 32 or in hex.  Null for other digests."""
    kind, _, digest = (value or "").partition(":")
    if kind.lower() != "sha1" or len(digest) not in (32, 40):
        return None
    try:
        return (base64.b32decode(digest.upper()) if len(digest) == 32 else bytes.fromhex(digest)).hex()
    except ValueError:
        return None


def one_line(value: str | None) -> str:
    """A header value without line breaks, which would end the header."""
    return "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in value or "")


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One compressed record.  A revisit keeps the response's headers and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page)}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Target-URI: {one_line(url)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        headers.insert(2, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.insert(4, f"WARC-Refers-To: {record_id(refers_to)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = ("\r\n".join(headers) + "\r\n\r\n").encode()
    return packer.compress(head) + packer.compress(body) + packer.compress(b"\r\n\r\n") + packer.flush()


class _Member:
    """The decompressed bytes of the gzip member at which `source` stands."""

    def __init__(self, source: BinaryIO, left: bytes):
        self.source, self.left = source, left
        self.unpacker, self.ready = zlib.decompressobj(31), b""

    def fill(self) -> bool:
        """Decompress up to one chunk more; false at the end of the member."""
        while not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.left or self.source.read(CHUNK_BYTES)
            self.left = b"" if not self.unpacker.unconsumed_tail else self.left
            if not packed:
                raise BadRecord("the archive ends inside a record")
            more = self.unpacker.decompress(packed, CHUNK_BYTES)
            if more:
                self.ready += more
                return True
        return False

    def header(self) -> dict[str, str]:
        """Lines up to the next empty one by lower-case name, the first under an empty name."""
        while b"\r\n\r\n" not in self.ready:
            if not self.fill():
                raise BadRecord("a header has no end")
        return self._named_lines()[0]

    def http_header(self, length: int) -> tuple[dict[str, str], int]:
        """The HTTP header within the next `length` bytes and its size; without one, nothing is read."""
        most = min(length, MOST_HTTP_HEADER)
        while b"\r\n\r\n" not in self.ready[:most] and len(self.ready) < most:
            if not self.fill():
                raise BadRecord("a record is shorter than its declared length")
        return self._named_lines() if b"\r\n\r\n" in self.ready[:most] else ({}, 0)

    def _named_lines(self) -> tuple[dict[str, str], int]:
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        first, *lines = head.decode(errors="replace").split("\r\n")
        named = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        return {"": first} | named, len(head) + 4

    def take(self, length: int) -> Iterator[bytes]:
        """The next `length` bytes, chunk by chunk."""
        while length:
            if not self.ready and not self.fill():
                raise BadRecord("a record is shorter than its declared length")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part

    def finish(self) -> bytes:
        """Check the record's end; returns what was read of the next member."""
        while self.fill():
            pass
        if self.ready != b"\r\n\r\n":
            raise BadRecord("a record is longer than its declared length")
        return self.unpacker.unused_data + self.left


def read_records(source: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """All records of an archive in order, of whatever type.

    The length that a record declares frames it.  The payload is what follows
    the HTTP header, or the whole block where there is none.  A declared SHA-1
    is checked, except under a transfer encoding, which writers treat
    differently.  `id` and `refers_to` are the pages of records written here.

    Without `with_payload`, memory stays within a few chunks however long the
    records are.
    """
    left = source.read(CHUNK_BYTES)
    while left:
        member = _Member(source, left)
        head = member.header()
        if not head[""].startswith("WARC/"):
            raise BadRecord("not a WARC record")
        if not head.get("content-length", "").isdigit():
            raise BadRecord("a record declares no length")
        length, kind = int(head["content-length"]), head.get("warc-type")
        http, taken = member.http_header(length) if head.get("content-type", "").startswith("application/http") else ({}, 0)
        revisit, size = kind == "revisit", length - taken
        digest, parts = hashlib.sha1(), []
        for part in member.take(length - taken):
            digest.update(part)
            if with_payload:
                parts.append(part)
        declared = declared_sha1(head.get("warc-payload-digest"))
        if not revisit and declared not in (None, digest.hexdigest()) and "transfer-encoding" not in http:
            raise BadRecord(f"the payload of {head.get('warc-record-id')} does not match its digest")
        if revisit and http.get("content-length", "").isdigit():
            size = int(http["content-length"])
        left = member.finish() or source.read(CHUNK_BYTES)
        yield {
            "id": page_of(head.get("warc-record-id")), "record_id": head.get("warc-record-id"), "url": head.get("warc-target-uri"),
            "record_type": kind, "refers_to": page_of(head.get("warc-refers-to")), "payload_bytes": size,
            "payload_digest": declared if revisit else digest.hexdigest(), "payload": b"".join(parts) if with_payload and not revisit else None,
        }


def write_archives(pages: DataFrame, store: RunFolder) -> DataFrame:
    """Write a record per row of `pages` (`id` bigint, `url`, `payload` string) and list the archives.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    greatest id is kept as response and the others become revisits of it; rows
    that share that id are all responses.  A null payload is empty.  Returns
    `path` and `records`; an empty table gives no archives.

    A task writes under a name of its own and renames the finished archive, so
    a task that runs twice leaves one whole archive.
    """
    payload = F.encode(F.coalesce("payload", F.lit("")), "UTF-8")
    pages = pages.select("id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    latest = store(
        pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("id").alias("latest"), F.count("*").alias("copies")).where("copies > 1").select("digest", "latest"),
        "latest",
    )
    marked = pages.join(latest, "digest", "left")
    folder = store.table_path("archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        path = f"{root}/part-{task.partitionId():05d}.warc.gz"
        part, count, out = f"{path}.{task.taskAttemptId()}", 0, None
        for batch in batches:
            for page, url, payload, digest, latest in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "latest"))):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(part, compression=None)
                page, latest = page.as_py(), latest.as_py()
                out.write(record(page, url.as_py(), payload.as_py(), digest.as_py(), latest, latest is not None and page != latest))
                count += 1
        if out is not None:
            out.close()
            system.move(part, path)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return store(marked.mapInArrow(write, "path string, records bigint"), "archive-list").withColumn("folder", F.lit(folder))


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records of the archives listed by `write_archives`, one archive at a time in each task.

    Archives of other writers can be listed likewise, by `path`, the `folder`
    they lie in and `records`, null where the number is unknown.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("id", pa.int64()), ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path, folder, expected in zip(*(batch.column(c).to_pylist() for c in ("path", "folder", "records"))):
                system, _ = fs.FileSystem.from_uri(folder)
                with system.open_input_stream(path, compression=None) as source:
                    rows, size, count = [], 0, 0
                    for row in read_records(source, with_payload):
                        rows.append(row)
                        count += 1
                        size += len(row["payload"] or b"")
                        if len(rows) == 2000 or size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    if expected is not None and count != expected:
                        raise BadRecord(f"{path} holds {count} records instead of {expected}")

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(max(tasks, archives.count()), "path").mapInArrow(read, RECORD_SCHEMA)
