"""Web archives: write pages as WARC records with an index, and read records back by byte range.

Records are gzip members of their own, so each can be read alone.  The index
(file, offset, length, url, digest) is a Parquet table beside the archives and
is written last; archives of lost or repeated tasks are never in it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 0
FILE_BYTES = 256 << 20
#: Selected records this close together are fetched with one read of at most READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
DATE = "2024-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "file string, offset long, length long, url string, digest string"


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit has the HTTP header only and names the record it repeats."""
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": DATE, "WARC-Target-URI": " ".join((url or "").split()),
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block)}
    if revisit:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>", "X-Payload-Length": len(payload)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """Page id, payload length, digest, type and the page a revisit refers to, from the bytes of a record."""
    lines, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        value = head.get(name, "<urn:page:None>")[10:-1]
        return None if value == "None" else int(value)

    if head["WARC-Type"] == "revisit":
        return (page("WARC-Record-ID"), int(head["X-Payload-Length"]), head["WARC-Payload-Digest"][5:], "revisit",
                page("WARC-Refers-To"))
    payload = rest[len(HTTP):int(head["Content-Length"])]
    digest = payload_digest(payload)
    if f"sha1:{digest}" != head["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    return page("WARC-Record-ID"), len(payload), digest, "response", None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` into archives in ``folder``; returns the stored index.

    Of pages with equal payloads (html in UTF-8, null: empty) the smallest id
    is a response and the others revisit it.  Rows that repeat that id too are
    responses, as are null ids.  ``folder`` must be new and open to all workers.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    payload = F.encode("html", "utf-8")
    keyed = pages.where("page_id is not null").select("page_id", F.sha1(payload).alias("digest"),
                                                      F.octet_length("html").alias("n"))
    firsts = keyed.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    repeats = pages.withColumn("digest", F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha1(payload))).join(
        firsts, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None:
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    html = html.encode()
                    digest = payload_digest(html)
                    member = gzip.compress(_record(page_id, url, html, digest, refers_to), 4, mtime=0)
                    out.write(member)
                    index.append((name, offset, len(member), url, digest))
                    offset += len(member)
                    if offset >= FILE_BYTES:
                        out.close()
                        out = None
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*index, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()),
                        strict=True)], names=["file", "offset", "length", "url", "digest"])
        finally:
            if out is not None:
                out.close()

    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    repeats.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` selects: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Records are dealt out by file and region and sorted by offset; neighbours
    are fetched with one read.  Payloads are checked against their digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            found, run = [], []
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True))
            for i, (name, offset, length) in enumerate(rows):
                run.append((offset, length))
                following = rows[i + 1] if i + 1 < len(rows) else None
                if (following and following[0] == name and following[1] - offset - length <= GAP_BYTES
                        and following[1] + following[2] - run[0][0] <= READ_BYTES):
                    continue
                with system.open_input_file(f"{path}/{name}") as file:
                    file.seek(run[0][0])
                    data = file.read(offset + length - run[0][0])
                found += [_parse(gzip.decompress(data[o - run[0][0]:o - run[0][0] + n])) for o, n in run]
                run = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*found, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()),
                    strict=True)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    regions = (index.select("file", "offset", "length")
               .repartition("file", F.floor(F.col("offset") / (16 * READ_BYTES))).sortWithinPartitions("file", "offset"))
    return regions.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long")
