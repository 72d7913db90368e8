"""Web archives: write pages as WARC records, read them back one record at a time.

Every record is a gzip member of its own. The reader inflates piece by piece,
takes each record by its content length and checks its payload's digest, so
it holds one record at most.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.operators.graph import join_hot
from motorlens.session import new_work_dir

#: Payloads shorter than this are stored each time.
MIN_REVISIT = 100
#: Size at which a new archive file is begun.
ARCHIVE_BYTES = 1 << 28
CHUNK = 1 << 16
DATE = "1970-01-01T00:00:00Z"
EMPTY_SHA = hashlib.sha256(b"").hexdigest()


class Record(NamedTuple):
    """A record's headers, by lower-case name, and its block."""

    headers: dict[str, str]
    block: bytes


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as one gzip member."""
    head = "".join(f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": str(len(block))}.items())
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def _inflated(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Inflated pieces, and whether a member ends with them."""
    inflate, data = zlib.decompressobj(31), b""
    begun = False
    while data or (data := stream.read(CHUNK)):
        piece = inflate.decompress(data, 1 << 20)
        begun = True
        data = inflate.unconsumed_tail
        if inflate.eof:
            data, inflate, begun = inflate.unused_data, zlib.decompressobj(31), False
            yield piece, True
        elif piece:
            yield piece, False
    if begun:
        raise ValueError("the archive ends within a record")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in their order.

    Raises ``ValueError`` where a record is cut short, longer or shorter than
    its content length, or differs from its block digest.
    """
    held = bytearray()
    for piece, ended in _inflated(stream):
        held += piece
        if not ended:
            continue
        head, _, rest = bytes(held).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n" or size < 0:
            raise ValueError(f"record {headers.get('warc-record-id')} does not have its content length")
        block = rest[:size]
        if (told := headers.get("warc-block-digest")) and told != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"record {headers.get('warc-record-id')} differs from its digest")
        held.clear()
        yield Record(headers, block)


def _page_record(row: dict) -> bytes:
    payload = b"" if row["refers_to"] is not None else (row["html"] or "").encode("utf-8", "surrogatepass")
    kind = "response" if row["refers_to"] is None else "revisit"
    url = (row["url"] or "").replace("\r", "").replace("\n", "")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Date": DATE, "WARC-Target-URI": url,
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "X-Payload-Length": str(row["size"]),
    }
    if kind == "revisit":
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    return record_bytes(headers, block)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Pages with the payload's size and digest, and in ``refers_to`` the smallest page of equal payload if another."""
    text = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "html", F.octet_length(text).cast("long").alias("size"), F.sha2(text, 256).alias("digest"))
    firsts = (
        sized.filter(F.col("size") >= MIN_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    return join_hot(sized, firsts, "digest", "page_id", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives into a shared folder; returns their ``path`` and ``records``.

    A file gets its final name once it is complete; a task that is run again
    writes files of its own, and only those of the run that counted are
    returned.
    """
    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, out, done = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    path, n = f"{root}/pages-{part:06d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}.part", compression=None)
                out.write(_page_record(batch.slice(at, 1).to_pylist()[0]))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    done.append(_close(store, out, path, n))
                    out = None
        if out is not None:
            done.append(_close(store, out, path, n))
        yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    frame = with_first_copies(pages).mapInArrow(run, "path string, records bigint")
    listing = f"{folder}-files"
    frame.write.parquet(listing)
    return frame.sparkSession.read.parquet(listing)


def _close(store: fs.FileSystem, out, path: str, n: int) -> dict:
    out.close()
    store.move(f"{path}.part", path)
    return {"path": path, "records": n}


def read_archives(files: DataFrame, folder: str, page_type: str = "bigint") -> DataFrame:
    """One row per record of the listed archives: page, type, payload and its digest.

    A revisit has no payload of its own; its size and digest are those it
    tells of the page it refers to. A response's digest is checked.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = f"page_id {page_type}, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to {page_type}"

    def row_of(record: Record) -> dict:
        head = record.headers
        payload = record.block.partition(b"\r\n\r\n")[2]
        digest, kind = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {head['warc-record-id']} differs from its digest")
        page = lambda name: int(n) if (n := head.get(name, "").removeprefix("<urn:page:").rstrip(">")) not in ("", "None") else None
        return dict(zip(names, (page("warc-record-id"), head["warc-target-uri"], payload if kind == "response" else None,
                                int(head["x-payload-length"]), digest, kind, page("warc-refers-to"))))

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        target = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()))))
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(row_of(record))
                        size += len(record.block)
                        if size > 1 << 23 or len(rows) >= 4096:
                            yield pa.RecordBatch.from_pylist(rows, target)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, target)

    # A stated number of partitions stays; without it Spark would merge the short list of paths into one task.
    return files.select("path").repartition(max(files.count(), 1), "path").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages as archives in the shared folder and read every record back.

    Of pages with equal payloads of ``MIN_REVISIT`` bytes or more, the one with
    the smallest id is a response and the others revisit it. NULL pages have an
    empty payload. Repeated rows give a record each.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(pages, folder), folder)
