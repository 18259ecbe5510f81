"""Web archives (WARC 1.1) in which equal payloads are stored once.

A page whose payload equals an earlier page's becomes a ``revisit`` record that
refers to that page's ``response`` record.  Pages meet by the payload's SHA-1:
only ids and digests are shuffled for that, and Spark reduces each digest to its
first page before the shuffle, so many copies of a payload never sit in one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import new_file, open_folder, stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _header_text(value: str | None) -> str:
    return re.sub(r"\s+", "%20", value or "")


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers: a response with the payload, or a revisit without it."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Target-URI: {_header_text(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record must start with its version")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if len(block) != int(head["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is cut short")
        yield head, block


def first_with_payload(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, refers_to`` of the pages that repeat an earlier page's payload of at least ``min_bytes``."""
    heads = stored(pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")), "digests")
    heads = heads.filter(F.col("size") >= min_bytes)
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return heads.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "refers_to")


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    min_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> list[str]:
    """Write every page as a record of a gzip-compressed archive in ``folder``; returns the files' names.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id is written whole and the others refer to it.  Null text counts as
    an empty payload, a null address as an empty one.  Pages need ids; rows
    without one are refused.  Every record is a gzip member of its own.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "utf-8"), F.lit(b""))
    id_value = F.coalesce(F.col(id_col).cast("long"), F.raise_error("a page has no id").cast("long"))
    rows = pages.select(id_value.alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    with_links = rows.join(first_with_payload(rows, min_bytes), "page_id", "left").select("page_id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(folder, name) as out:
            for batch in batches:
                for page_id, url, data, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(gzip.compress(warc_record(page_id, url, data, refers_to, date), 4, mtime=0))
                    n += 1
        yield pa.RecordBatch.from_pylist([{"name": name, "n": n}])

    return sorted(r.name for r in with_links.mapInArrow(write, "name string, n long").collect() if r.n)  # a row per file


def read_archives(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The records of archives: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``.

    ``payload`` is null for revisits; ``with_payloads`` fetches it.  Responses
    are held against their digest.
    """
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    columns = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )
    page = re.compile(r"<urn:page:(-?\d+)>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for index in (i for batch in batches for i in batch.column(0).to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(f"{root}/{names[index]}", compression=None) as raw:
                for head, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16)):
                    http, _, data = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    whole = head["warc-type"] == "response"
                    if whole and (len(data) != size or payload_digest(data) != digest):
                        raise ValueError(f"{head['warc-record-id']} does not match its digest")
                    refers = page.match(head.get("warc-refers-to", ""))
                    rows.append((int(page.match(head["warc-record-id"])[1]), head["warc-target-uri"], head["warc-type"], size,
                                 digest, refers and int(refers[1]), data if whole else None))
                    held += len(block)
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)

    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(read, schema)


def with_payloads(records: DataFrame) -> DataFrame:
    """Archive records with each revisit's payload taken from the response it refers to."""
    originals = records.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload").alias("original"))
    columns = [F.coalesce("payload", "original").alias("payload") if c == "payload" else F.col(c) for c in records.columns]
    return records.join(originals, "refers_to", "left").select(columns)
