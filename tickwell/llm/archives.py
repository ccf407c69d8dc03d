"""WARC archives of web pages, written and read as Spark tables.

Archives are read as a chunk table: a row per record and chunk number, each with the
digest of the payload up to and including that chunk. A payload of any length is read
and written in pieces of bounded size, never as one block.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.tables import saved
from tickwell.session import new_run_dir
from tickwell.sources.raw import table_path

CHUNK_BYTES = 1 << 20
# Shorter payloads are stored in every record.
LEAST_SHARED_BYTES = 100

CHUNKS = (
    "page_id long, record_type string, refers_to long, url string, payload_bytes long, declared_digest string, "
    "chunk int, data binary, digest string, last boolean"
)


def plan_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, digest, refers_to): pages that repeat an earlier payload name its first page."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (
        rows.filter(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select("digest", "first")
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = [f"{name}: {''.join(c for c in str(value) if c.isprintable())}\r\n" for name, value in fields if value is not None]
    return "".join(lines).encode() + b"\r\n"


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: memoryview, digest: str, refers_to: int | None) -> None:
    """One response or revisit record as a gzip member of its own; the payload is copied chunk by chunk."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    revisit = refers_to is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", "2025-01-01T00:00:00Z"),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + (0 if revisit else len(payload))),
    ]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write(b"WARC/1.1\r\n" + _header(fields) + http)
        for at in range(0, 0 if revisit else len(payload), CHUNK_BYTES):
            member.write(payload[at : at + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write plan_records rows as one archive per task under ``folder``; return the paths of the finished ones.

    Every attempt of a task writes a file of its own, and only finished attempts are
    listed, so a repeated task never leaves half a file or a record twice in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        written = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                page_ids, urls, digests, refers = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
                for i, html in enumerate(batch.column(2)):
                    payload = memoryview(html.as_buffer())
                    write_record(out, page_ids[i], urls[i], payload, digests[i], refers[i])
                written += len(page_ids)
        if written:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([written])], ["path", "records"])

    return saved(records.mapInArrow(write, "path string, records long"), "archives")


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunk rows of an uncompressed archive stream; a record without payload has one empty chunk."""
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        head = bytearray()
        while not head.endswith(b"\r\n\r\n"):
            head += stream.readline()
        left -= len(head)
        size = next(int(line[15:]) for line in bytes(head).split(b"\r\n") if line.lower().startswith(b"content-length:"))
        record = (
            _page(fields["warc-record-id"]),
            fields["warc-type"],
            _page(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"),
            size,
            fields["warc-payload-digest"].removeprefix("sha256:"),
        )
        digest, number = hashlib.sha256(), 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            left -= len(data)
            digest.update(data)
            if left and not data:
                raise EOFError(f"record {record[0]} ends early")
            yield *record, number, data, digest.hexdigest(), left == 0
            number += 1
            if not left:
                break


def read_archives(paths: DataFrame) -> DataFrame:
    """The chunk table of the archives named in the ``path`` column."""
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.string(), pa.bool_()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in read_records(stream):
                        rows.append(row)
                        held += len(row[7])
                        if held >= CHUNK_BYTES or len(rows) >= 1000:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    spread = paths.select("path").repartition(max(1, paths.count()), "path")
    return spread.mapInArrow(read, CHUNKS)


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record with its payload's length and digest.

    A response's digest is the one computed while reading; a revisit, which stores no
    payload, has the one its header declares.
    """
    digest = F.when(F.col("record_type") == "revisit", F.col("declared_digest")).otherwise(F.col("digest"))
    return chunks.filter("last").select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def run_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    folder = new_run_dir(spark, "warc")
    return archived_payloads(read_archives(write_archives(plan_records(pages), folder)))
