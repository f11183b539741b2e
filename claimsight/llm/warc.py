"""Web pages written to WARC archives and read back.

The writer stores a page as an HTTP response in chunked framing, in as many segments as its
length needs: a first record and continuation records that name it as their origin. Of
pages with equal payloads one is stored and the others become revisit records that refer to
it. The reader groups segments by their origin, orders them by segment number, verifies the
total length, decodes the chunked framing and verifies the payload's digest.

Archives are written and read by Spark, so they can lie in any store that Spark reaches,
and the segments of a page may lie in different files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.batches import rows, to_batches
from claimsight.llm.scratch import scratch_tables

VERSION, LINE, RECORD_END = "WARC/1.1", "\r\n", "\r\n\r\n"
PAGE_ID = "urn:page:"
CHUNK = 64 << 10

RECORD = pa.schema([("record", pa.binary())])
SEGMENT = pa.schema([
    ("origin", pa.string()), ("number", pa.int64()), ("record_type", pa.string()),
    ("url", pa.string()), ("digest", pa.string()), ("refers_to", pa.string()),
    ("total_length", pa.int64()), ("block", pa.binary())])
PAGE = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("intact", pa.bool_()), ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes, size: int = CHUNK) -> bytes:
    """The body in HTTP's chunked transfer framing."""
    chunks = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in [*chunks, b""])


def unchunked(framed: bytes) -> bytes:
    """The body without its framing; raises ValueError where the framing is broken."""
    body, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(body)
        at = end + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it states")
        body.append(framed[end + 2:at])
        at += 2


def _record(headers: dict[str, object], block: bytes) -> tuple[bytes]:
    lines = [VERSION, *(f"{k}: {v}" for k, v in headers.items() if v is not None),
             f"Content-Length: {len(block)}", "", ""]
    return (LINE.join(lines).encode() + block,)


def _page_records(page_id: int, url: str | None, refers_to: int | None, payload: bytes,
                  date: str, segment: int) -> Iterator[tuple[bytes]]:
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    own = {"WARC-Record-ID": f"<{PAGE_ID}{page_id}>", "WARC-Date": date,
           "WARC-Target-URI": None if url is None else " ".join(url.split()),
           "WARC-Payload-Digest": f"sha1:{digest(payload)}",
           "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **own, "WARC-Profile": profile,
                       "WARC-Refers-To": f"<{PAGE_ID}{refers_to}>"},
                      f"{head}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    if len(parts) == 1:
        yield _record({"WARC-Type": "response", **own}, block)
        return
    yield _record({"WARC-Type": "response", **own, "WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Date": date,
            "WARC-Record-ID": f"<{PAGE_ID}{page_id}:segment:{number}>",
            "WARC-Segment-Origin-ID": own["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_pages(pages: DataFrame, path: str, segment_bytes: int = 1 << 20,
                smallest_revisit: int = 0, records_per_file: int = 20_000) -> None:
    """Write one page per row (``page_id``, ``url``, ``html``) to gzipped archives at ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the
    smallest ``page_id`` is stored. A null html is an empty payload and a null url is left
    out. Rows without a ``page_id`` can't be referred to and are rejected with an error.
    Rows that repeat a page's id and payload are read back as one page; ids that repeat with
    different payloads can't be told apart, and such a page is read as not intact. Other
    columns are ignored.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    held = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        html.alias("payload")).withColumn("sha1", F.unhex(F.sha1("payload")))
    held = held.withColumn("page_id", F.coalesce(
        "page_id", F.raise_error(F.lit("a page has no page_id")).cast("long")))
    repeated = held.filter(F.octet_length("payload") >= smallest_revisit).groupBy("sha1").agg(
        F.min("page_id").alias("stored"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    refers = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def task(batches):
        yield from to_batches((r for page in rows(batches)
                               for r in _page_records(*page, date, segment_bytes)), RECORD, 256)
    with scratch_tables(pages.sparkSession) as save:
        # Written first, so that Spark knows its size: payloads only move if it is large.
        first = save(repeated.select("sha1", "stored"), "repeated-payloads")
        records = held.join(first, "sha1", "left").select(
            "page_id", "url", refers.alias("refers_to"), "payload").mapInArrow(task, "record binary")
        # The text writer puts the separator, two line ends, after each record.
        (records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END)
         .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
         .option("maxRecordsPerFile", records_per_file).text(path))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by lower-case name, and the block of each record of an archive."""
    raw = io.BytesIO(archive)
    stream = gzip.GzipFile(fileobj=raw) if archive[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) != int(headers["content-length"]):
            raise ValueError("the archive ends within a record")
        yield headers, block


def _segments(archive: bytes) -> Iterator[tuple]:
    for h, block in parse(archive):
        if h["warc-type"] in ("response", "revisit", "continuation"):
            total = h.get("warc-segment-total-length")
            yield (h.get("warc-segment-origin-id", h["warc-record-id"]),
                   int(h.get("warc-segment-number", 1)), h["warc-type"], h.get("warc-target-uri"),
                   h.get("warc-payload-digest", "").removeprefix("sha1:"),
                   h.get("warc-refers-to"),
                   int(total) if total else None if "warc-segment-number" in h else len(block), block)


def _number(record_id: str | None) -> int | None:
    return int(record_id.strip("<>").removeprefix(PAGE_ID)) if record_id else None


def _page(origin: str, segments: list[dict]) -> tuple:
    """A page from its segments in order; not intact where one is missing or damaged."""
    first = segments[0]
    block = b"".join(s["block"] for s in segments)
    whole = ([s["number"] for s in segments] == list(range(1, len(segments) + 1))
             and segments[-1]["total_length"] == len(block))
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    described = (_number(origin), first["url"], first["record_type"], _number(first["refers_to"]))
    if first["record_type"] == "revisit":
        return (*described, int(fields[b"content-length"]), first["digest"], whole, None)
    try:
        payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    except ValueError:
        payload, whole = b"", False
    stated = first["digest"]
    return (*described, len(payload), digest(payload), whole and digest(payload) == stated, payload)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives that :func:`write_pages` wrote to ``path``.

    ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to`` (the stored
    page of a revisit), ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``intact`` (all segments there, of the stated length and digest) and ``payload``, null
    for revisits.
    """
    def segments(batches):
        yield from to_batches((s for (archive,) in rows(batches) for s in _segments(archive)),
                              SEGMENT, 256)

    def pages(batches):
        yield from to_batches((_page(*row) for row in rows(batches)), PAGE, 256)

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        segments, "origin string, number long, record_type string, url string, digest string, "
        "refers_to string, total_length long, block binary")
    # A repeated record counts once: equal segments are equal in all their fields.
    fields = F.struct("number", *(c for c in found.columns if c not in ("origin", "number")))
    whole = found.groupBy("origin").agg(F.sort_array(F.collect_set(fields)).alias("segments"))
    return whole.mapInArrow(
        pages, "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, intact boolean, payload binary")
