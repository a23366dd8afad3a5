"""Web archives: writing pages as WARC records and reading them back.

Payloads travel in chunked transfer framing.  Records over the segment size
are continued in further records, which may lie anywhere in the archives;
reading brings them together by the identifier of their origin, orders them by
segment number, checks the total length and undoes the framing.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import join_counted, stage, table
from ledgerlake.sources.sinks import scratch_root

SEGMENT = 32 * 1024
CHUNK = 8 * 1024
RECORD = "record_id string, type string, page_id long, refers_to long, digest string, segment int, total long, block binary"


def frame(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframe(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size + 2
        if at > len(body):
            raise ValueError("a chunk is cut short")
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : at - 2])


def bare_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def records_of(page: int | None, url: str | None, payload: bytes, first: int | None, serial: int, segment: int = SEGMENT) -> Iterator[bytes]:
    """The records of one page, each without its last line end.  ``first`` is the
    page with the same payload that a revisit refers to."""
    own = f"<urn:page:{'' if page is None else page}:{serial}"
    common = f"WARC-Payload-Digest: sha1:{bare_digest(payload)}\r\n"
    if url:
        common += "WARC-Target-URI: " + "".join(url.splitlines()) + "\r\n"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Payload-Length: {len(payload)}\r\n"
    if first is None:
        block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + frame(payload)
    else:
        common += f"WARC-Refers-To: <urn:page:{first}>\r\n"
        block = f"{http}\r\n".encode()
    parts = [block[at : at + segment] for at in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        kind = "continuation" if number > 1 else "response" if first is None else "revisit"
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {own}{f'#{number}' if number > 1 else ''}>\r\n{common}"
        if len(parts) > 1:
            head += f"WARC-Segment-Number: {number}\r\n"
        if number > 1:
            head += f"WARC-Segment-Origin-ID: {own}>\r\n"
        if number == len(parts) > 1:
            head += f"WARC-Segment-Total-Length: {len(block)}\r\n"
        yield f"{head}Content-Length: {len(part)}\r\n\r\n".encode() + part + b"\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as compressed archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with
    the smallest page_id is stored as response and the others revisit it.  A
    NULL html is an empty payload, a NULL url is left out, and a page without
    an id is always a response.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    known = stage(pages.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    pages = join_counted(pages, known, ["sha1"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_pydict({"value": [r for row in rows for r in records_of(*row, next(serial))]})

    first = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    records = pages.select("page_id", "url", "html", first).mapInArrow(write, "value binary")
    # The fastest level: stronger compression would take more time than the rest of the job.
    writer = records.select(F.col("value").cast("string")).write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep="\r\n")


def parse(lines: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in the lines (cut at CR LF) of whole archives."""
    headers, body, missing = None, [], 0
    for line in lines:
        if missing > 0:
            body.append(line)
            missing -= len(line) + 2
        elif headers is None:
            if line.startswith(b"WARC/"):
                headers = {}
            continue
        elif line.strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
            continue
        else:
            body, missing = [], int(headers["content-length"])
        if missing <= 0:
            yield headers, b"\r\n".join([*body, b""])[: int(headers["content-length"])]
            headers = None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, parsed as a stream."""

    def page_of(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix("urn:page:").split(":")[0]
        return int(number) if number else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, out, held = [f.split()[0] for f in RECORD.split(", ")], [], 0
        for h, block in parse(line for batch in batches for line in batch.column(0).to_pylist()):
            own = h.get("warc-segment-origin-id", h["warc-record-id"])
            total, digest = h.get("warc-segment-total-length"), h.get("warc-payload-digest", "").removeprefix("sha1:")
            out.append((own, h["warc-type"], page_of(own), page_of(h.get("warc-refers-to")), digest, int(h.get("warc-segment-number", 1)), total and int(total), block))
            held += len(block)
            if held > 8 << 20:
                yield batch_of(out, names)
                out, held = [], 0
        yield batch_of(out, names)

    def batch_of(out: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
        columns = list(zip(*out)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    # Compressed archives are not split, so every task sees whole files in order.
    lines = spark.read.text(path, lineSep="\r\n").select(F.col("value").cast("binary"))
    return lines.mapInArrow(rows, RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: page_id, record_type, refers_to, digest, and the payload
    with its length (``payload`` is NULL for revisits).

    ``fault`` names a record whose segments or chunks are incomplete, or whose
    payload does not match its digest; otherwise it is NULL.
    """

    @F.arrow_udf("struct<payload: binary, payload_bytes: long, fault: string>")
    def decode(segments: pa.Array, total: pa.Array, digests: pa.Array) -> pa.Array:
        out = []
        for parts, length, digest in zip(segments.to_pylist(), total.to_pylist(), digests.to_pylist()):
            block = b"".join(p["block"] for p in parts)
            head, _, body = block.partition(b"\r\n\r\n")
            payload, fault = None, None
            if [p["segment"] for p in parts] != [*range(1, len(parts) + 1)] or length not in (None, len(block)) or (length is None and len(parts) > 1):
                fault = "segments are missing"
            elif b"Transfer-Encoding: chunked" in head:
                try:
                    payload = unframe(body)
                except ValueError as error:
                    fault = str(error)
            size = [int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.startswith(b"X-Payload-Length:")]
            if payload is not None and size != [len(payload)]:
                fault = "the payload has another length"
            elif payload is not None and digest != bare_digest(payload):
                fault = "the payload does not match its digest"
            out.append({"payload": payload, "payload_bytes": size[0] if size else None, "fault": fault})
        return pa.array(out, pa.struct([("payload", pa.binary()), ("payload_bytes", pa.int64()), ("fault", pa.string())]))

    pages = (
        read_records(spark, path)
        .groupBy("record_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"),
            F.max("total").alias("total"),
            F.min_by("type", "segment").alias("record_type"),
            *(F.first(c).alias(c) for c in ("page_id", "refers_to", "digest")),
        )
    )
    decoded = pages.withColumn("decoded", decode("segments", "total", "digest"))
    return decoded.select("page_id", "record_type", "refers_to", "digest", "decoded.*")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``pages`` as archives in the shared folder, read them back, and
    report each page's payload and record."""
    path = scratch_root(spark)
    write_archives(table(spark, sf_dir, "pages"), path)
    pages = read_archives(spark, path)
    complete = F.when(F.col("fault").isNull(), F.col("payload_bytes")).otherwise(F.raise_error(F.concat(F.lit("damaged record: "), "fault")))
    return pages.select("page_id", complete.cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
