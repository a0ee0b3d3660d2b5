"""Web archives (WARC 1.1) with one gzip member per record.

Of pages with equal content the one with the largest ``page_id`` is stored as a
response; the others are revisit records that refer to it. The reader takes one
file at a time, decompresses it piece by piece, frames records by their content
length and verifies their digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import shared_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 16
#: An empty gzip member. It ends in a zero byte, as every member under 16 MiB does.
NOTHING = gzip.compress(b"", mtime=0)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One compressed record; a revisit of page ``original`` keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url) if url else None,
        "WARC-Refers-To": None if original is None else _name(original),
        "WARC-Profile": None if original is None else PROFILE,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    return member if member.endswith(b"\0") else member + NOTHING


def read_records(archive: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in turn; a damaged record raises an error."""
    at = 0
    while at < len(archive):
        inflate, data = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            piece = archive[at : at + PIECE]
            data += inflate.decompress(piece)
            at += len(piece) - len(inflate.unused_data)
        if not data:
            continue
        end = data.index(b"\r\n\r\n") + 4
        fields = dict(line.split(": ", 1) for line in data[: end - 4].decode().split("\r\n")[1:])
        block = bytes(data[end : end + int(fields["Content-Length"])])
        if data[end + len(block) :] != b"\r\n\r\n" or fields["WARC-Block-Digest"] != "sha1:" + digest(block):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as archives under ``path``.

    A null page is empty. Pages of fewer than ``least_bytes`` are always
    responses. Rows without a ``page_id`` raise an error, since records are
    named after it; other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sum", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    originals = rows.groupBy("sum").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and sum is not null")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = [record(int(r["page_id"]), r["url"], r["payload"], r["original"], date)[:-1] for r in batch.slice(k, 64).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary())], names=["record"])

    marked = rows.join(originals, "sum", "left").select("page_id", "url", "payload", F.expr("nullif(original, page_id)").alias("original"))
    # The writer ends each row with the separator: the zero byte that ends the record.
    marked.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of every record."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name[len("<urn:page:") : -1])
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for fields, block in read_records(memoryview(archive.as_buffer())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, payload_digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (len(payload), digest(payload)) != (size, payload_digest):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    refers_to = fields.get("WARC-Refers-To")
                    rows.append((number(fields["WARC-Record-ID"]), size, payload_digest, fields["WARC-Type"], refers_to and number(refers_to)))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records from the archives."""
    path = shared_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path)
