"""Writing pages as WARC archives and reading them back, long records cut into segments.

Archives are written by Spark's text writer: a record ends with two line ends,
which serve as its separator.  Pages go into HTTP responses with chunked bodies.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.session import new_work_dir
from centroidal.sources.tables import read_table

END = "\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = "record_id string, origin_id string, number int, total long, type string, page_id long, uri string, digest string, block binary"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: str, characters: int = 8192) -> str:
    """A payload in chunked transfer framing, cut between characters."""
    parts = [payload[k : k + characters] for k in range(0, len(payload), characters)]
    return "".join(f"{len(p.encode()):x}{END}{p}{END}" for p in parts) + f"0{END}{END}"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises ValueError if a frame is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        if len(part) != size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk ends early")
        parts.append(part)
        at = line + 4 + size


def http_payload(block: bytes) -> bytes:
    """The decoded body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def page_records(page_id: int | None, uri: str | None, html: str, digest: str, revisit: bool, segment: int) -> list[str]:
    """The records of one page: one, or a first and its continuations of ``segment`` characters each."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    block = HTTP + END if revisit else f"{HTTP}Transfer-Encoding: chunked{END}{END}{chunked(html)}"
    parts = [block[k : k + segment] for k in range(0, len(block), segment)]
    total = len(block.encode())
    records = []
    for number, part in enumerate(parts, 1):
        kind = "continuation" if number > 1 else "revisit" if revisit else "response"
        head = ["WARC/1.1", f"WARC-Type: {kind}", "WARC-Date: 2026-01-01T00:00:00Z"]
        head.append(f"WARC-Record-ID: {record_id if number == 1 else f'<urn:uuid:{uuid.uuid4()}>'}")
        if number == 1:
            head.append(f"WARC-Payload-Digest: sha1:{digest}")
            head += [f"WARC-Target-URI: {' '.join(uri.split())}"] if uri else []
            head += [f"X-Page-ID: {page_id}"] if page_id is not None else []
            head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []
        if len(parts) > 1:
            head.append(f"WARC-Segment-Number: {number}")
            head += [f"WARC-Segment-Origin-ID: {record_id}"] if number > 1 else []
            head += [f"WARC-Segment-Total-Length: {total}"] if number == len(parts) else []
        head.append(f"Content-Length: {len(part.encode())}")
        records.append(END.join(head) + END + END + part)
    return records


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment: int = 32_768, records: int = 4_000) -> None:
    """Write a record for every row of ``page_id, url, html`` into gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest ``page_id`` is a response and the others are revisits; a null
    ``page_id`` comes last, and rows that repeat the largest are responses too.
    Null ``html`` is an empty payload, a null ``url`` gives a record without
    address.  A file has ``records`` records at most, each of ``segment``
    characters at most.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    repeated = rows.filter(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("last"), F.count("*").alias("n")
    )
    rows = rows.join(save(repeated.filter("n > 1 AND last IS NOT NULL").drop("n"), "repeated-payloads"), "sha1", "left")
    revisit = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                out = []
                for r in batch.slice(start, 500).to_pylist():
                    digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                    out += page_records(r["page_id"], r["url"], r["html"], digest, r["revisit"], segment)
                yield pa.record_batch([pa.array(out, pa.string())], ["value"])

    text = rows.select("page_id", "url", "html", "sha1", revisit.alias("revisit")).mapInArrow(write, "value string")
    writer = text.write.option("lineSep", END + END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records).text(path)


def parse_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of one unpacked archive, as rows of ``RECORD``; raises ValueError if one is cut off.

    The archive is read as a stream, one record at a time.
    """
    while line := archive.readline():
        if line == b"\r\n":  # two of these end a record
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]}")
        head = {}
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError("the last record is cut off")
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        size = int(head["content-length"])
        block = archive.read(size)
        if len(block) != size:
            raise ValueError("the last record is cut off")
        number, total, page = (head.get(k) for k in ("warc-segment-number", "warc-segment-total-length", "x-page-id"))
        yield {
            "record_id": head["warc-record-id"],
            "origin_id": head.get("warc-segment-origin-id", head["warc-record-id"]),
            "number": number and int(number),
            "total": total and int(total),
            "type": head["warc-type"],
            "page_id": page and int(page),
            "uri": head.get("warc-target-uri"),
            "digest": head.get("warc-payload-digest", "").removeprefix("sha1:"),
            "block": block,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records in the gzipped archives of a folder, as columns ``RECORD``."""
    schema = pa.schema([
        ("record_id", pa.string()), ("origin_id", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
        ("type", pa.string()), ("page_id", pa.int64()), ("uri", pa.string()), ("digest", pa.string()), ("block", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    for record in parse_records(io.BufferedReader(archive, 1 << 17)):
                        rows.append(record)
                        size += len(record["block"])
                        if len(rows) == 500 or size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, RECORD)


def joined_segments(table: pa.Table) -> pa.Table:
    """One whole record from its segments; raises ValueError if one is missing or the length is wrong."""
    rows = sorted(table.to_pylist(), key=lambda r: r["number"])
    block = b"".join(r["block"] for r in rows)
    if [r["number"] for r in rows] != list(range(1, len(rows) + 1)) or rows[-1]["total"] != len(block):
        raise ValueError(f"segments of {rows[0]['origin_id']} are missing")
    return pa.Table.from_pylist([rows[0] | {"block": block, "total": len(block)}], table.schema)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in a folder of archives: ``page_id, uri, type, digest, payload``.

    Continuations join the record they continue, in the order of their numbers.
    The payload of a revisit is null: it is that of the response with its digest.
    """
    records = read_records(spark, path)
    cut = records.filter("number IS NOT NULL").groupBy("origin_id").applyInArrow(joined_segments, RECORD)
    whole = records.filter("number IS NULL").unionByName(cut)

    @F.arrow_udf("binary")
    def payload(blocks: pa.Array) -> pa.Array:
        return pa.array([b if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())

    block = F.when(F.col("type") == "response", F.col("block"))
    return whole.select("page_id", "uri", "type", "digest", payload(block).alias("payload"))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write all pages as archives, read them back and describe each record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``,
    one row per input row; length and digest are those of the full payload, and
    ``refers_to`` is the page of the response that a revisit repeats.
    """
    spark = pages.sparkSession
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(pages, path, least_bytes)

    @F.arrow_udf("string")
    def digest(payloads: pa.Array) -> pa.Array:
        return pa.array([p if p is None else payload_digest(p) for p in payloads.to_pylist()], pa.string())

    found = read_pages(spark, path)
    found = save(found.select(
        "page_id", "type", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(digest("payload"), "digest").alias("payload_digest"),
    ), "archived")
    responses = found.filter("type = 'response'").groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("full_bytes")
    )
    revisits = found.filter("type = 'revisit'").join(responses, "payload_digest", "left")
    return found.filter("type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.lit(None).cast("long").alias("refers_to")
    ).unionByName(revisits.select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), "refers_to"
    ))


def archive_pages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    return archive_pages(read_table(spark, sf_dir, "pages"))
