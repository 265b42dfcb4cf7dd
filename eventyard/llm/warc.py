"""Web archives (WARC 1.1): writing pages with revisit records, and reading them back.

Every record is one gzip member. The reader is sequential: it inflates a few
kilobytes at a time, takes the record's length from its Content-Length, and
checks the payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.storage import limit_text_batches, saved
from eventyard.session import scratch_path

CHUNK = 1 << 16
MAX_ARCHIVE_BYTES = 1 << 30
DATE = "2026-01-01T00:00:00Z"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean"
)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One gzip member: a response, or a revisit of page ``original`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # Line breaks would end the header.
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        head += [f"WARC-Refers-To: <{PAGE_URN}{original}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated chunks of each gzip member."""
    pending = stream.read(CHUNK)
    while pending:
        unpacker = zlib.decompressobj(31)

        def chunks() -> Iterator[bytes]:
            nonlocal pending
            while not unpacker.eof:
                if not pending:
                    pending = stream.read(CHUNK)
                    if not pending:
                        raise ValueError("the archive ends inside a record")
                data = unpacker.decompress(pending, CHUNK)
                pending = unpacker.unconsumed_tail or unpacker.unused_data
                yield data

        part = chunks()
        yield part
        for _ in part:
            pass
        pending = pending or stream.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of every record of an archive."""
    for chunks in _members(stream):
        data = bytearray()
        while b"\r\n\r\n" not in data:
            data += next(chunks)
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = bytearray(rest)
        while len(block) < length:
            block += next(chunks)
        http, _, payload = bytes(block[:length]).partition(b"\r\n\r\n")
        yield fields, _fields(http), payload


def _page(urn: str | None) -> int | None:
    text = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(text) if text else None


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each page into archives below ``folder``; returns their paths.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest ``page_id`` is a response and the others revisit it. A null
    ``html`` is an empty payload; pages without an id are responses. Each task
    writes files of its own, and only those of tasks that ended well are listed,
    so a repeated task leaves no double records.
    """
    limit_text_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    first = hashed.groupBy(F.col("sha1").alias("same")).agg(F.min("page_id").alias("original"))
    joined = hashed.join(first, hashed["sha1"] == first["same"])
    revisits = (F.col("page_id") != F.col("original")) & (F.octet_length("html") >= min_revisit_bytes)
    rows = joined.select("page_id", "url", "html", "sha1", F.when(revisits, F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path, out = None, None, None
        for batch in batches:
            for page_id, url, html, sha1, original in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if out is None:
                    target, root = fs.FileSystem.from_uri(folder)
                    target.create_dir(root, recursive=True)
                    path = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = target.open_output_stream(f"{root}/{path}", compression=None)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                out.write(encode_record(page_id, url, html.encode("utf-8", "replace"), digest, original))
                if out.tell() >= MAX_ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"])], ["path"])
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"])], ["path"])

    return saved(rows.mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives in column ``path``, their digests checked in ``intact``.

    A revisit's payload size is the Content-Length of its HTTP header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                target, path = fs.FileSystem.from_uri(uri)
                with target.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for fields, http, payload in read_records(stream):
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        kind = fields["warc-type"]
                        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append((
                            _page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind,
                            _page(fields.get("warc-refers-to")), int(http["content-length"]), digest,
                            kind == "revisit" or own == digest,
                        ))
                        if len(rows) == 10_000:
                            yield _record_batch(rows)
                            rows = []
                    yield _record_batch(rows)

    # The list is tiny, so without a number of partitions adaptive execution would merge it into one task.
    return archives.repartition(max(archives.count(), 1), "path").mapInArrow(read, RECORD)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    names = [part.split()[0] for part in RECORD.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages on shared storage and return the records read back."""
    folder = scratch_path(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder))
