"""Web pages in WARC archives: writing, reading back, and putting segmented records together.

An archive folder holds gzip-compressed WARC 1.1 files. Each page is an HTTP response with a chunked
body. Of pages with equal payloads, the one with the largest ``page_id`` is stored as a response and
the others as revisits of it, without a body. A record longer than a segment continues in further
records, which name the first one as their origin.

Spark's text source finds the records: it splits files at the version line ``WARC/1.1``. The writer ends
a segment in the middle of that line wherever it occurs inside a page, so no page can be mistaken for a
record. An archive from elsewhere that holds such a page unsegmented shows a wrong length there.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.sources.storage import new_output_dir

VERSION = b"WARC/1.1\r\n"
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
DATE = "2025-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "record_id string, record_type string, segment int, total_length bigint, content_length bigint, "
    "target_uri string, refers_to string, payload_digest string, content binary"
)
PAGE_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary, is_whole boolean"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = []
    for i in range(0, len(payload), size):
        part = payload[i : i + size]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def from_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked ``body``, or None if its framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9A-Fa-f]+)\s*(?:;.*)?", body[at:end], re.S) if end >= 0 else None
        if not size:
            return None
        length, at = int(size[1], 16), end + 2
        if not length:
            return b"".join(parts)
        if body[at + length : at + length + 2] != b"\r\n":
            return None
        parts.append(body[at : at + length])
        at += length + 2


def segments(block: bytes, size: int = SEGMENT_BYTES) -> list[bytes]:
    """``block`` cut after ``size`` bytes at most, and inside every version line."""
    cuts, at = [0], 0
    inner = [m.start() + 4 for m in re.finditer(re.escape(VERSION), block)] + [len(block)]
    for end in inner:
        while end - at > size:
            at += size
            cuts.append(at)
        at = end
        cuts.append(at)
    return [block[a:b] for a, b in zip(cuts, cuts[1:])]


def records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The WARC records of one page, without the blank lines that end each."""
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    http += [f"Content-Length: {len(payload)}"] if refers_to else ["Transfer-Encoding: chunked"]
    block = "\r\n".join([*http, "", ""]).encode() + (b"" if refers_to else to_chunks(payload))
    first = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
    }
    parts, out = segments(block, segment_bytes), []
    for k, part in enumerate(parts, 1):
        own = record_id if k == 1 else f"{record_id}:{k}"
        head = {"WARC-Record-ID": f"<{own}>", "WARC-Date": DATE, "Content-Length": len(part)}
        head |= first if k == 1 else {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": f"<{record_id}>"}
        if len(parts) > 1:
            head["WARC-Segment-Number"] = k
            head["WARC-Segment-Total-Length"] = len(block) if k == len(parts) else None
        lines = [f"{name}: {value}" for name, value in head.items() if value is not None]
        out.append(VERSION + "\r\n".join([*lines, "", ""]).encode() + part)
    return out


def _written(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    task, row = TaskContext.get().partitionId(), 0
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))
        out: list[bytes] = []
        for page_id, url, payload, refers_to in zip(*columns):
            row += 1
            # Pages can share an id, so the record's id also names its task and row.
            out += records(
                f"urn:page:{'' if page_id is None else page_id}:{task}-{row}", url, payload,
                None if refers_to is None else f"urn:page:{refers_to}", segment_bytes,
            )
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one page per row of ``pages`` (``page_id``, ``url``, ``html``) to archives at ``path``.

    The payload is the html in UTF-8; a null html is empty. Rows that repeat the largest ``page_id`` of
    their payload are all responses, and so are all rows of a payload whose ids are all null. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    # Only payloads that repeat need a page to refer to. They are stored first, so that Spark sees how
    # many there are, and can split a payload that many pages share when it joins.
    repeated = new_output_dir(spark, "warc-repeated")
    rows.groupBy("sha1").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).filter("n > 1").select(
        "sha1", "newest"
    ).write.parquet(repeated)
    typed = rows.join(spark.read.parquet(repeated), "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    )
    out = typed.select("page_id", "url", "payload", "refers_to").mapInArrow(
        lambda batches: _written(batches, segment_bytes), "record binary"
    )
    out.select(F.col("record").cast("string")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def parse_record(data: bytes) -> dict:
    """The fields of one record that follows its version line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    h = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    number = lambda name: int(h[name]) if h.get(name, "").isdigit() else None
    length = number("content-length")
    bare = lambda name: h[name].strip("<>") if name in h else None
    return {
        "record_id": bare("warc-segment-origin-id") or bare("warc-record-id"),
        "record_type": h.get("warc-type"),
        "segment": number("warc-segment-number"),
        "total_length": number("warc-segment-total-length"),
        "content_length": length,
        "target_uri": bare("warc-target-uri"),
        "refers_to": bare("warc-refers-to"),
        "payload_digest": h["warc-payload-digest"].rpartition(":")[2] if "warc-payload-digest" in h else None,
        "content": rest[:length],
    }


def parse_page(content: bytes) -> tuple[int | None, bytes | None]:
    """Declared length and payload of an HTTP message; no payload if its framing is broken."""
    head, _, body = content.partition(b"\r\n\r\n")
    length = re.search(rb"\ncontent-length:\s*(\d+)", head, re.I)
    chunked = re.search(rb"\ntransfer-encoding:[^\r\n]*chunked", head, re.I)
    return (int(length[1]) if length else None), (from_chunks(body) if chunked else body)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), *[pa.string()] * 3, pa.binary()]
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        rows = [parse_record(x) for x in batch.column("value").to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(names, kinds))))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [*[pa.string()] * 5, pa.int64(), pa.binary(), pa.bool_()]
    names = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            parts = row.pop("parts")
            content = b"".join(p["content"] for p in parts)
            numbers = [p["segment"] for p in parts]
            whole = len(content) == row.pop("length") and numbers in ([None], [*range(1, len(parts) + 1)])
            declared, payload = parse_page(content)
            if row["record_type"] == "revisit":
                payload = None
            elif payload is not None:
                declared, digest = len(payload), payload_digest(payload)
                whole = whole and row["payload_digest"] in (None, digest)
                row["payload_digest"] = digest
            else:
                declared, whole = None, False
            out.append(row | {"payload_bytes": declared, "payload": payload, "is_whole": whole})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(list(zip(names, kinds))))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit of the archives at ``path``.

    Records that fit in one segment are decoded where they are read. Only the segments of longer ones
    are shuffled, by the id of their first record, and joined by their numbers. ``payload`` is the page without
    its chunked framing (null for revisits), and ``is_whole`` tells whether lengths, segment numbers and
    digest all agree. ``payload_bytes`` and ``payload_digest`` of a revisit are those of the page it repeats.
    """
    found = spark.read.text(path, lineSep=VERSION.decode()).filter("value <> ''")
    parsed = found.select(F.col("value").cast("binary")).mapInArrow(_parsed, RECORD_SCHEMA)
    part = F.struct("segment", "content")
    once = parsed.filter("segment is null and record_type in ('response', 'revisit')").select(
        "record_id", "record_type", "target_uri", "refers_to", "payload_digest",
        F.array(part).alias("parts"), F.col("content_length").alias("length"),
    )
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = parsed.filter("segment is not null").groupBy("record_id").agg(
        first("record_type"), first("target_uri"), first("refers_to"), first("payload_digest"),
        F.array_sort(F.collect_list(part)).alias("parts"), F.max("total_length").alias("length"),
    )
    return once.unionByName(joined.filter("record_type in ('response', 'revisit')")).mapInArrow(_decoded, PAGE_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under ``folder`` and read them back: what each page holds, and which page it
    revisits."""
    path = new_output_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page_of = lambda c: F.nullif(F.split_part(F.col(c), F.lit(":"), F.lit(3)), F.lit("")).cast("bigint")
    return read_archives(spark, path).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "target_uri", "is_whole",
    )
