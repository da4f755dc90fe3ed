"""Write pages to WARC archives and read archives that contain segmented records.

The segments of a record may span several files. The reader therefore repartitions them by origin
ID, sorts them by segment number and validates the declared total length before decoding the HTTP
message. Unsegmented records are decoded without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tidemill.llm.corpus import BLOCK_BYTES, map_batches
from tidemill.llm.warc_format import (
    CorruptRecordError,
    Record,
    extract_http_payload,
    build_http_response,
    number,
    parse_records,
)
from tidemill.operators.joins import lookup_join
from tidemill.session import default_settings
from tidemill.storage import SHUFFLE_CLEANUP_SETTINGS, ScratchTables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "headers": _HEADERS_TYPE,
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {"headers": _HEADERS_TYPE, "problem": pa.string(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class ArchiveSizeLimits:
    """Maximum uncompressed sizes, in bytes, of HTTP chunks, record blocks and files."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 128 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    layout: ArchiveSizeLimits = ArchiveSizeLimits(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    The payload is the UTF-8 encoded HTML, and the ``Page-ID`` header holds the page ID. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a response
    record and the others become revisit records that refer to it. Each file is a WARC archive with
    one gzip member per record. Spark names and commits the files, so task retries do not duplicate
    output.

    Null or empty HTML produces an empty payload, large pages are segmented, and a null URL becomes
    ``about:blank``. Rows with a null ID are dropped. Duplicate rows produce duplicate records with
    the same record ID. Other columns are ignored. Empty input produces a directory with no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(**page, date=date, layout=layout)
            for page in _rows(batches)
        )
        segments = (
            segment
            for record in records
            for segment in _segments(record, layout.segment_bytes)
        )
        lines = ((_gzip_line(segment),) for segment in segments)
        return _batch_rows(lines, pa.schema({"line": pa.binary()}))

    with ScratchTables() as scratch, default_settings(
        pages.sparkSession, SHUFFLE_CLEANUP_SETTINGS
    ):
        large_pages = rows.where(length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
        large_pages = scratch.table(large_pages, "digests")
        responses = large_pages.groupBy("digest").agg(
            F.max("page_id").alias("response_id")
        )
        revisits = (
            lookup_join(large_pages, responses, ["digest"])
            .where("page_id < response_id")
            .distinct()
        )
        annotated = rows.join(
            scratch.table(revisits, "revisits"), ["page_id", "digest"], "left"
        )
        lines = map_batches(annotated, serialize_pages, "line binary").select(
            col("line").cast("string")
        )
        records_per_file = max(layout.file_bytes // layout.segment_bytes, 1)
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            output_dir, "none", lineSep="\0"
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the plain or gzipped archives in ``input_dir``, each under 2 GB, as one row per record.

    Returns ``(record_id, record_type, url, refers_to, headers, payload, problem)``. ``payload``
    is the dechunked body for an HTTP message, null for a revisit, and the raw block for any other
    record. Duplicate segments are dropped.

    Corrupt data does not fail the read. A record with a missing segment, a length mismatch,
    malformed chunks or a digest mismatch has a null payload, with the reason in ``problem``. The
    unreadable remainder of a file is reported as one more such row, with the file path in its
    ``warc-filename`` header. An empty directory produces no rows.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    segments = map_batches(files, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    ordered = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "block"
    )
    reassembled = map_batches(
        ordered, _reassemble_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    unsegmented = map_batches(
        files, _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    return unsegmented.unionByName(reassembled).select(
        coalesce(headers["warc-segment-origin-id"], headers["warc-record-id"]).alias(
            "record_id"
        ),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        "problem",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from each revisit's referenced record, if found.

    ``records`` is scanned twice, so it should be materialized.
    """
    originals = records.where(col("record_type") != "revisit").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = records.drop("original")
    revisits = lookup_join(
        records.where(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_record(
    page_id: int,
    digest: str,
    url: str,
    payload: bytes,
    response_id: int | None,
    date: str,
    layout: ArchiveSizeLimits,
) -> Record:
    headers = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": str(page_id),
    }
    if response_id is None:
        return Record(headers, build_http_response(payload, layout.chunk_bytes))
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(response_id, digest),
    }
    return Record(headers, build_http_response(None, layout.chunk_bytes))


def _segments(record: Record, segment_bytes: int) -> Iterator[Record]:
    headers, block = record
    if len(block) <= segment_bytes:
        yield record
        return
    yield Record({**headers, "WARC-Segment-Number": "1"}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(
                headers["WARC-Record-ID"], segment_number
            ),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": str(segment_number),
        }
        if start + segment_bytes >= len(block):
            fields["WARC-Segment-Total-Length"] = str(len(block))
        yield Record(fields, block[start : start + segment_bytes])


def _gzip_line(record: Record) -> bytes:
    """Compress the record as a gzip member, omitting the last byte for the text writer to restore.

    The writer appends a NUL separator to every row. A gzip member ends with its uncompressed size,
    so its last byte is zero below 16 MB. If it is nonzero, an empty member is appended.
    """
    member = zlib.compress(record.to_bytes(), level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(len(batch) * BLOCK_BYTES // max(batch.nbytes, 1), 1)
        for offset in range(0, len(batch), rows_per_slice):
            yield from batch.slice(offset, rows_per_slice).to_pylist()


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about ``BLOCK_BYTES``, estimating row size from the last field."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 512
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _parse_files(
    files: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Record, str | None]]:
    for file in _rows(files):
        try:
            for record in parse_records(file["content"]):
                yield record, None
        except CorruptRecordError as error:
            yield Record({"warc-filename": file["path"]}, b""), str(error)


def _read_unsegmented_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    unsegmented = (
        parsed
        for parsed in _parse_files(files)
        if "warc-segment-number" not in parsed[0].headers
    )
    return _batch_rows(
        (_decode_record(*parsed) for parsed in unsegmented), _RECORD_SCHEMA
    )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        (
            headers.get("warc-segment-origin-id") or headers.get("warc-record-id"),
            number(headers["warc-segment-number"]),
            headers,
            block,
        )
        for (headers, block), _ in _parse_files(files)
        if "warc-segment-number" in headers
    )
    return _batch_rows(segments, _SEGMENT_SCHEMA)


def _reassemble_records(ordered: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_origin = groupby(_rows(ordered), itemgetter("origin"))
    return _batch_rows(
        (_decode_record(*_merge_segments(segments)) for _, segments in by_origin),
        _RECORD_SCHEMA,
    )


def _merge_segments(segments: Iterable[dict]) -> tuple[Record, str | None]:
    deduped = [
        next(duplicates) for _, duplicates in groupby(segments, itemgetter("number"))
    ]
    record = Record(
        dict(deduped[0]["headers"]), b"".join(segment["block"] for segment in deduped)
    )
    declared_length = dict(deduped[-1]["headers"]).get("warc-segment-total-length")
    if declared_length is None or [segment["number"] for segment in deduped] != list(
        range(1, len(deduped) + 1)
    ):
        return record, "missing segment"
    return record, (
        None if number(declared_length) == len(record.block) else "wrong total length"
    )


def _decode_record(record: Record, problem: str | None) -> tuple:
    headers, payload = record
    if problem or headers.get("warc-type") == "revisit":
        return headers, problem, None
    if headers.get("content-type", "").startswith("application/http"):
        try:
            payload = extract_http_payload(record.block)
        except CorruptRecordError as error:
            return headers, str(error), None
    if not _digest_matches(record, payload):
        return headers, "wrong digest", None
    return headers, None, payload


def _digest_matches(record: Record, payload: bytes) -> bool:
    """Check the declared SHA-1, if any. Some crawlers hash the body with its chunk framing."""
    algorithm, _, declared = (
        record.headers.get("warc-payload-digest", "").upper().partition(":")
    )

    def matches(content: bytes) -> bool:
        digest = hashlib.sha1(content).digest()
        return declared in (base64.b32encode(digest).decode(), digest.hex().upper())

    return (
        algorithm != "SHA1"
        or matches(payload)
        or matches(record.block.partition(b"\r\n\r\n")[2])
    )
