"""Web pages in WARC archives, written by all tasks and safe to write again."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = "urn:page:"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """A WARC/1.1 record; with ``first``, a revisit that refers to that page instead of holding the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Refers-To": None if first is None else f"<{_RECORD}{first}>",
        "WARC-Profile": None if first is None else _SAME,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(
    pages: DataFrame, path: str, file_bytes: int = 1 << 28, min_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Writes pages as gzipped WARC files under ``path``, a new folder that all tasks reach.

    Records are range-sorted by page id, and a file is closed once it has
    ``file_bytes`` compressed bytes. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest id holds it and the others
    refer to it. NULL payloads are empty; pages without an id hold their own.
    Rows that repeat an id with another payload are records of their own.

    Headers, digests and compression depend on the rows alone (``date`` is a
    parameter), so a task that runs again writes the same bytes. It writes under
    a temporary name and renames the finished file. Spark commits the list of
    files as a table last; a folder without that manifest is not an archive.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    digests = rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("id").isNotNull()).select("id", F.sha1("payload").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("id != first").select("id", "digest", F.col("first").cast("string").alias("first")).distinct()

    unfinished = f"unfinished-{uuid4().hex}"
    driver_files, driver_folder = FileSystem.from_uri(path)
    driver_files.create_dir(f"{driver_folder}/{unfinished}", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(path)
        part, number, out, temporary, records, size = TaskContext.get().partitionId(), 0, None, "", 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            name = f"part-{part:06d}-{number:04d}.warc.gz"
            files.move(temporary, f"{folder}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size}])

        mark: dict = {}
        for batch in batches:
            for row in (row for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist()):
                if row["payload"] is None:
                    mark = row
                    continue
                first = mark["first"] if mark and (mark["id"], mark["digest"]) == (row["id"], row["digest"]) else None
                if out is None:
                    temporary, records, size = f"{folder}/{unfinished}/{uuid4().hex}", 0, 0
                    out = files.open_output_stream(temporary, compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(_record("" if row["id"] is None else str(row["id"]), row["url"], row["payload"], first, date)) + member.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    # What a page refers to comes as a row without payload just before it, so payloads are shuffled once, not joined first.
    none = F.lit(None)
    marks = revisits.select("id", none.cast("string").alias("url"), none.cast("binary").alias("payload"), "first", "digest")
    both = rows.select("*", none.cast("string").alias("first"), none.cast("string").alias("digest")).unionByName(marks)
    dealt = both.repartitionByRange("id").withColumn("digest", F.coalesce("digest", F.sha1("payload")))
    ordered = dealt.sortWithinPartitions("id", "digest", F.col("payload").isNotNull(), "url", "payload")
    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{path}/manifest")
    driver_files.delete_dir(f"{driver_folder}/{unfinished}")  # with what failed tasks left in it


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive files that the manifest lists, in columns.

    Returns (page_id string, url, record_type, refers_to string, payload_bytes,
    payload_digest, payload). A revisit's payload is NULL; its size and digest
    are those of the page it refers to. A digest that does not fit stops the read.
    """
    names = spark.read.parquet(f"{path}/manifest").select("file")
    schema = pa.schema({
        "page_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
    })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
                    while record := _next_record(data):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size > 1 << 24 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a stated number, or Spark would merge the few names into one task
    return names.repartition(tasks, "file").mapInArrow(
        read, "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    )


def _next_record(data: gzip.GzipFile) -> dict | None:
    if not data.readline():
        return None
    head = _headers(iter(data.readline, b"\r\n"))
    block = data.read(int(head["Content-Length"]))
    data.read(4)
    http, _, payload = block.partition(b"\r\n\r\n")
    first, digest = head.get("WARC-Refers-To"), head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or first is None and digest != _digest(payload):
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    return {
        "page_id": head["WARC-Record-ID"][1 + len(_RECORD) : -1] or None, "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
        "refers_to": first and first[1 + len(_RECORD) : -1], "payload_digest": digest, "payload": payload if first is None else None,
        "payload_bytes": int(_headers(http.split(b"\r\n")[1:])["Content-Length"]),
    }


def _headers(lines) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
