"""Web archives: write page captures as WARC records, and assemble captures from records.

A capture is three records: the request, the response and metadata, of which the
request and the metadata name the response in ``WARC-Concurrent-To``. Where many
captures share one payload, a single response holds it; the others are revisit
records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.common import materialize

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To",
                 "uri": "WARC-Target-URI", "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest"}
BATCH_BYTES = 16 << 20


def _record_id(kind: str, row_no: Column) -> Column:
    return F.regexp_replace(F.md5(F.concat(F.lit(kind), row_no.cast("string")).cast("binary")),
                            "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _record(kind: Column, record_id: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    return F.concat(F.lit("WARC/1.1" + END), _header("WARC-Type", kind), _header("WARC-Record-ID", record_id), *headers,
                    _header("Content-Type", F.lit(content_type)), _header("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1_000,
                   captures_per_file: int = 1_000) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a capture; ``date`` is the time of capture.

    A null html is an empty payload, a null url leaves its header out. Of
    captures that share a payload of at least ``min_revisit_bytes``, the one
    with the largest ``page_id`` holds it. Repeated rows are captures of their own.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = materialize(pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"),
                                    F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"),
                                    F.monotonically_increasing_id().alias("row_no")), "archive-pages")
    shared = (rows.where(F.col("size") >= min_revisit_bytes).groupBy(F.col("digest").alias("shared_digest"))
              .agg(F.max(F.struct("page_id", "row_no")).alias("holder"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(materialize(shared.drop("n"), "shared-payloads"), F.col("digest") == F.col("shared_digest"), "left")

    revisits = F.coalesce(F.col("holder.row_no") != F.col("row_no"), F.lit(False))
    response_id = _record_id("response", F.col("row_no"))
    about = [_header("WARC-Target-URI", F.col("url")), _header("WARC-Date", F.lit(date))]
    concurrent = [*about, _header("WARC-Concurrent-To", response_id)]
    host, target = F.regexp_extract("url", "^[a-z]+://([^/?#]+)", 1), F.regexp_extract("url", "^[a-z]+://[^/?#]+([^#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(F.coalesce(target, F.lit("")) == "", "/").otherwise(target), F.lit(f" HTTP/1.1{END}"), _header("Host", host), F.lit(END))
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                        _header("Content-Length", F.col("size").cast("string")), F.lit(END), F.when(revisits, "").otherwise(F.col("payload")))
    metadata = F.concat(_header("page-id", F.col("page_id").cast("string")),
                        _header("original-page-id", F.when(revisits, F.col("holder.page_id").cast("string"))))
    records = F.array(
        _record(F.lit("request"), _record_id("request", F.col("row_no")), concurrent, "application/http;msgtype=request", request),
        _record(F.when(revisits, "revisit").otherwise("response"), response_id,
                [*about, _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                 _header("WARC-Refers-To", F.when(revisits, _record_id("response", F.col("holder.row_no")))),
                 _header("WARC-Profile", F.when(revisits, REVISIT_PROFILE))], "application/http;msgtype=response", response),
        _record(F.lit("metadata"), _record_id("metadata", F.col("row_no")), concurrent, "application/warc-fields", metadata))
    (rows.select(F.explode(records)).write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * captures_per_file).text(path))


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode("utf-8", "replace").partition(":") for line in lines)}


def parse_records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record of a WARC stream."""
    while version := data.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        lines = []
        while (line := data.readline()).strip():
            lines.append(line)
        headers = _fields(lines)
        yield headers, data.read(int(headers["content-length"]))


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``, gzipped or plain.

    ``fields`` has a metadata record's own fields, or the HTTP headers.
    ``payload_sha1`` is computed from the payload itself.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((c, pa.string()) for c in RECORD_FIELDS), ("fields", pa.map_(pa.string(), pa.string())),
                            ("payload_sha1", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content.as_buffer())
                rows, size = [], 0
                for headers, block in parse_records(gzip.GzipFile(fileobj=raw) if raw.getvalue()[:2] == b"\x1f\x8b" else raw):
                    http = headers.get("content-type", "").startswith("application/http")
                    head, _, payload = block.partition(b"\r\n\r\n") if http else (block, b"", b"")
                    rows.append({c: headers.get(name.lower()) for c, name in RECORD_FIELDS.items()} | {
                        "fields": list(_fields(head.splitlines()[1 if http else 0:]).items()),
                        "payload_sha1": hashlib.sha1(payload).hexdigest(), "payload": payload if with_payload else None})
                    size += len(payload) + 1_000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ", ".join(f"{c} string" for c in RECORD_FIELDS)
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(read, f"{columns}, fields map<string,string>, payload_sha1 string, payload binary"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record: ``response``, and its ``request`` and ``metadata`` (null if missing)."""
    def part(*kinds: str) -> DataFrame:
        return records.where(F.col("record_type").isin(*kinds)).select(F.struct("*").alias(kinds[0]))

    return (part("response", "revisit")
            .join(part("request"), F.col("response.record_id") == F.col("request.concurrent_to"), "left")
            .join(part("metadata"), F.col("response.record_id") == F.col("metadata.concurrent_to"), "left"))
