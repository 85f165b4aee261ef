"""Web archives (WARC 1.1, one gzip member per record): a sequential reader, and a writer.

The reader streams each file: it inflates one member at a time, takes as many bytes as
the record's Content-Length says, and verifies the digests.  Only one record is in memory.

The writer stores a payload once: pages with equal payloads of at least 100 bytes become
revisits of the one with the smallest id.  Each task writes files of its own; only those
in the returned list count, so a repeated task does no harm.

Files are opened by URI through Arrow's file systems (local or mounted folders, HDFS, S3,
GCS), on the executors.

Cases: a null payload is empty.  Rows that share the smallest id are all responses.  Where
no row with a payload has an id, all are responses.  A damaged record comes out with
``error`` set; what follows it in its file is lost only if the file cannot be inflated.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.sources.tables import Workspace, new_run_dir, read_table

REVISIT_FROM = 100
FILE_BYTES = 1 << 29
CHUNK = 1 << 18
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("path string, type string, record_id string, refers_to string, uri string, date string, "
           "payload_digest string, payload_bytes bigint, payload binary, error string")
FIELDS = ["path", "type", "record_id", "refers_to", "uri", "date", "payload_digest", "payload_bytes", "payload", "error"]


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add digest and original (the id that a page revisits, or null) to (page_id, url, html)."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256))
    first = (pages.where(F.octet_length("html") >= REVISIT_FROM).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(first, "digest", "left").withColumn(
        "original", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) under the URI ``folder``; returns (path, records).

    The result has to be saved before use: each evaluation writes the files anew.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        row = next(rows, None)
        while row is not None:
            name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and out.tell() < FILE_BYTES:
                    out.write(page_record(*row, now))
                    count += 1
                    row = next(rows, None)
            yield pa.record_batch({"path": [f"{folder.rstrip('/')}/{name}"], "records": pa.array([count], pa.int64())})

    return with_revisits(pages).select("page_id", "url", "html", "digest", "original").mapInArrow(
        write, "path string, records bigint")


def page_record(page_id: int | None, url: str | None, html: str, digest: str, original: int | None, date: str) -> bytes:
    """One gzip member with a response, or a revisit if there is an original."""
    body = html.encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = head if original is not None else head + body
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + pack.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated content of each gzip member of a stream, read in chunks."""
    data = stream.read(CHUNK)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise EOFError("the file ends within a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def parse_record(data: bytes) -> dict:
    """The fields of one record, its payload, and what is wrong with it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    named = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = named.get("content-length", "")
    out = {"type": named.get("warc-type"), "record_id": named.get("warc-record-id"), "refers_to": named.get("warc-refers-to"),
           "uri": named.get("warc-target-uri"), "date": named.get("warc-date"),
           "payload_digest": named.get("warc-payload-digest")}
    if not version.startswith("WARC/") or not size.isdigit():
        return {**out, "error": "no record header"}
    block = rest[:int(size)]
    if len(block) < int(size) or rest[int(size):] != b"\r\n\r\n":
        return {**out, "error": "wrong length"}
    payload = block
    if named.get("content-type", "").replace(" ", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
        out["payload_bytes"] = int(length[1]) if length and out["type"] == "revisit" else len(payload)
    else:
        out["payload_bytes"] = len(payload)
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (out["type"] != "revisit")
    wrong = [name for name, content in checks if name in named and not _matches(named[name], content)]
    return {**out, "payload": payload, "error": f"wrong {wrong[0]}" if wrong else None}


def _matches(digest: str, content: bytes) -> bool:
    """Whether a hexadecimal digest fits; digests in other notations are not judged."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("sha256", "sha1", "md5") or not re.fullmatch("[0-9A-Fa-f]+", value):
        return True
    return hashlib.new(kind, content).hexdigest() == value.lower()


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files in ``paths`` (path), one task per file.

    Without ``payloads`` they are still verified, but null in the result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            done, size = [], 0
            for record in _records(path):
                record["path"] = path
                size += len(record.get("payload") or b"") if payloads else 0
                done.append(record if payloads else {**record, "payload": None})
                if len(done) == 1000 or size > 1 << 24:
                    yield _batch(done)
                    done, size = [], 0
            if done:
                yield _batch(done)

    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def _records(path: str) -> Iterator[dict]:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as stream:
        try:
            yield from map(parse_record, members(stream))
        except (EOFError, zlib.error) as error:
            yield {"error": str(error)}


def _batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array([r.get(f) for r in records], kinds.get(f, pa.string())) for f in FIELDS], FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read the archives back."""
    with Workspace(spark, "archived-pages") as work:
        folder = new_run_dir(spark, "archives")
        files = work.save(write_archives(read_table(spark, data_dir, "pages"), folder))
        records = read_archives(files, payloads=False)
        number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("bigint")
        return work.keep(records.select(
            number("record_id").alias("page_id"), "payload_bytes",
            F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
            F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "error"))
