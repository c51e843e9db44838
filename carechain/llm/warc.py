"""Web archives: write crawled pages as WARC 1.1 records and read archives back one record at a time.

Tasks write and read whole files of the shared folder through Arrow's file systems.  Every record is a gzip member of
its own.  Pages with equal payloads are stored once; later ones become ``revisit`` records that name the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)
#: A batch of read records is passed on when its payloads reach this size.
BATCH_BYTES = 8 << 20


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of page ``first`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Profile": None if first is None else PROFILE,
        "WARC-Refers-To": None if first is None else f"<{ID}{first}>",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder``; returns the files written, in column ``path``.

    A null html is an empty payload.  Of equal payloads that with the smallest page_id is the response.  Rows without
    a page_id revisit it too, or are responses if none has one.  Each file's name is new, and the list of files holds
    only those of tasks that ended well, so a task that runs again leaves no record twice.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("same", F.sha1(F.col("html").cast("binary")))
    firsts = pages.groupBy("same").agg(F.min("page_id").alias("first"))
    linked = pages.join(firsts, "same").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = None, ""
        for batch in batches:
            for row in range(len(batch)):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, name = fs.FileSystem.from_uri(path)
                    out = store.open_output_stream(name, compression=None)
                page_id, url, html, first = (c[row].as_py() for c in batch.columns)
                out.write(record(page_id, url, html.encode(), first, date))
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    files = f"{folder}/files"
    linked.mapInArrow(write, "path string").write.parquet(files)
    return pages.sparkSession.read.schema("path string").parquet(files)


def members(stream: Iterable[bytes]) -> Iterator[bytes]:
    """Unzip a stream chunk by chunk and yield the content of one gzip member after the other."""
    unzip, parts = zlib.decompressobj(31), []
    fresh = True
    for chunk in stream:
        while chunk:
            parts.append(unzip.decompress(chunk))
            fresh, chunk = False, b""
            if unzip.eof:
                yield b"".join(parts)
                chunk, unzip, parts, fresh = unzip.unused_data, zlib.decompressobj(31), [], True
    if not fresh:
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> dict:
    """Fields of one record; the length and both digests that its header states must be those of its content."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    name, size = fields.get("warc-record-id", "?"), int(fields["content-length"])
    block = rest[:size]
    if not version.startswith("WARC/") or len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {name} is not framed as its header says")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}" or not revisit and digest != sha1_base32(payload):
        raise ValueError(f"record {name} does not match its digest")
    number = lambda value: int(n) if value and (n := value.strip("<>").removeprefix(ID)) else None
    stated = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {
        "page_id": number(name),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number(fields.get("warc-refers-to")),
        "payload_bytes": stated,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives named in column ``path``: one row per record, with the payload (null for revisits).

    Each file is read from start to end by one task, which holds a small batch of records at a time.  A record whose
    length or digest is wrong stops the read with an error that names it.  The files are dealt out one to a task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as file:
                    for member in members(iter(lambda: file.read(1 << 20), b"")):
                        rows.append(parse(member))
                        held += len(member)
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)

    paths = files.select("path").distinct()
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write pages to archives in ``folder``, read these back and return what each record says about its page."""
    return read_archives(write_archives(pages, folder, date)).drop("payload", "url")
