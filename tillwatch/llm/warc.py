"""Write web pages as WARC archives and read them back.

Pages are sorted by id and cut into shards of a fixed range of ids, so a rerun
gives the same files whatever the cluster looks like. A task writes its shards one
after another, starts a new file when the compressed one is large enough, and
gives a file its name only when it is complete. The manifest, a table that Spark
commits, lists the files that count; what a lost task left is in no manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import in_batches
from tillwatch.sources.workspace import Workspace

#: Page ids in a shard, and compressed bytes from which a file is complete.
SHARD_IDS, FILE_BYTES = 1 << 13, 256 << 20

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``, which may be a plain path or have one slash after its scheme."""
    uri = re.sub(r"^([a-zA-Z][\w+.-]*):/(?!/)", r"\1:///", uri)
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of an earlier page with the same payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += [
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    revisit_from: int = 0,
    shard_ids: int = SHARD_IDS,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write every page to compressed archives in ``folder``; returns their manifest.

    ``pages`` needs page_id, url and html; null html counts as empty. ``date`` goes
    into every record. Of pages with equal payloads of at least ``revisit_from``
    bytes, that with the smallest page_id is stored and the others refer to it.
    Pages without an id are stored in full, as are all rows that repeat the id of
    a stored page. The manifest has file, records and bytes of each archive.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    hashes = pages.select(F.col("page_id").cast("long"), F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size")).where(F.col("size") >= revisit_from)
    first = hashes.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = hashes.join(first, "sha1").where("page_id <> refers_to").distinct()
    # A mark that a page repeats another one travels to the page's task, just ahead of the page.
    marks = again.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to", "sha1")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("sha1"))
    shard = F.coalesce(F.floor(F.col("page_id") / shard_ids), F.lit(-1)).alias("shard")
    rows = rows.unionByName(marks).select(shard, "page_id", F.col("refers_to").isNull().alias("is_page"), "url", "html", "refers_to", "sha1")
    parts = rows.repartitionByRange("shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "html")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        store.create_dir(path, recursive=True)
        out, name, temporary, part, records, current = None, "", "", 0, 0, None
        marked: dict[tuple, int] = {}

        def complete() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            store.move(f"{path}/{temporary}", f"{path}/{name}")
            return pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "records": records, "bytes": size}], schema=MANIFEST)

        for batch in batches:
            for row in zip(*batch.columns):
                shard, page_id, is_page, url, html, refers_to, sha1 = (v.as_py() for v in row)
                if not is_page:
                    marked = {k: v for k, v in marked.items() if k[0] == page_id} | {(page_id, sha1): refers_to}
                    continue
                if out and (shard != current or out.tell() >= file_bytes):
                    yield complete()
                    out, part = None, part + 1 if shard == current else 0
                if out is None:
                    current, records = shard, 0
                    name = f"pages-{shard:010d}-{part:05d}.warc.gz"
                    temporary = f".{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{path}/{temporary}", compression=None)
                payload = (html or "").encode()
                earlier = marked.get((page_id, hashlib.sha1(payload).hexdigest())) if marked else None
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(record(page_id, url, payload, earlier, date)) + packer.flush())
                records += 1
        if out:
            yield complete()

    manifest = parts.mapInArrow(written, "file string, records long, bytes long")
    return Workspace(pages.sparkSession, "warc").keep(manifest, "manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def read_archives(spark: SparkSession, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives that ``manifest`` lists.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to
    and payload (null for revisits, and for all without ``payloads``). Size and
    digest of a response are those of the payload as read; if they aren't what
    its headers say, the job fails. A revisit has them from its headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for file in batch.column(0).to_pylist():
                    store, path = opened(file)
                    with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                        for headers, block in read_records(stream):
                            head, _, payload = block.partition(b"\r\n\r\n")
                            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                            said = headers["warc-payload-digest"].removeprefix("sha1:")
                            kind = headers["warc-type"]
                            if kind == "response" and (len(payload), digest(payload)) != (size, said):
                                raise ValueError(f"damaged record {headers['warc-record-id']} in {file}")
                            ids = [re.search(r":(-?\d*)>$", headers.get(h, ":>"))[1] for h in ("warc-record-id", "warc-refers-to")]
                            page_id, refers_to = (int(i) if i else None for i in ids)
                            url = headers.get("warc-target-uri")
                            url = url and re.sub(r"%([0-7][0-9A-F])", lambda m: chr(int(m[1], 16)), url)
                            yield page_id, url, size, said, kind, refers_to, payload if payloads and kind == "response" else None

        yield from in_batches(rows(), RECORDS)

    files = manifest.select("file")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)
