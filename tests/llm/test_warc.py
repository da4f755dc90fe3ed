"""Round-trip tests for WARC reading and writing. The corrupt archives are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col

from tests.llm.corpora import with_conflicting_columns
from tests.support import multiset, rows
from tidemill.llm.warc import (
    ArchiveSizeLimits,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tidemill.llm.warc_format import Record, extract_http_payload, build_http_response

HTTP_RECORD_HEADERS = {"WARC-Type": "response", "Content-Type": "application/http"}


def pages(spark, records):
    df = spark.createDataFrame(records, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    first_headers = {**HTTP_RECORD_HEADERS, "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    headers = {
        **(first_headers if segment_number == 1 else continuation_headers),
        "WARC-Segment-Number": segment_number,
    }
    if total_length:
        headers["WARC-Segment-Total-Length"] = total_length
    return Record(headers, block).to_bytes()


@settings(max_examples=200)
@given(st.binary() | st.just(b"0\r\n\r\n" * 9), st.integers(1, 20))
def test_chunked_payload_round_trips(payload, chunk_bytes):
    assert extract_http_payload(build_http_response(payload, chunk_bytes)) == payload


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert (
        extract_http_payload(
            headers + b"A;x=1\r\n0123456789\r\n0\r\nTrailer: t\r\n\r\n"
        )
        == b"0123456789"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\na") == b"1\r\na"


def test_segmented_pages_round_trip_across_files(spark, folder):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00"
    bodies = [None, "", framing, "é" * 500, "é" * 500, "é" * 500, "x" * 999, "x" * 999]
    bodies.append(Random(19).randbytes(40_000).hex())
    records = [
        (n, [None, "http://h/a b\r\nX: y"][n % 2], body)
        for n, body in enumerate(bodies)
    ]
    size_limits = ArchiveSizeLimits(chunk_bytes=37, segment_bytes=300, file_bytes=6000)
    records += [records[8], (None, "u", "x")]
    write_archives(pages(spark, records), folder.path, layout=size_limits)

    archives = [
        gzip.decompress(Path(folder.path, name).read_bytes())
        for name in folder.children()
    ]
    assert sum(content.startswith(b"WARC/1.1\r\n") for content in archives) > 20
    actual_df = resolve_revisits(
        read_archives(spark, folder.path), "payload", "headers"
    ).select(
        col("headers")["page-id"].cast("int"),
        "url",
        coalesce("payload", "original.payload").cast("string"),
        col("original.headers")["page-id"].cast("int"),
        "problem",
    )
    urls = ["about:blank", "http://h/a%20b%0D%0AX:%20y"]
    assert rows(actual_df) == multiset(
        *(
            (n, urls[n % 2], body or "", {3: 5, 4: 5}.get(n), None)
            for n, body in enumerate(bodies)
        )
    )


def test_reports_corrupt_records_and_preserves_valid_records(spark, folder):
    response = build_http_response(b"payload", 3)
    head = response[:20]
    middle = response[20:-9]
    tail = response[-9:]
    size = len(response)

    def build_record(record_id: str, block: bytes, **headers: str) -> bytes:
        return Record(
            {**HTTP_RECORD_HEADERS, "WARC-Record-ID": record_id, **headers}, block
        ).to_bytes()

    archives = [
        segment("sound", 3, tail, size)
        + segment("gap", 1, head)
        + segment("gap", 3, tail, size),
        gzip.compress(
            segment("sound", 2, middle) * 2
            + segment("sound", 1, head)
            + segment("open", 1, head)
        ),
        segment("short", 1, head)
        + segment("short", 2, tail, size)
        + segment("orphan", 2, middle, size),
        build_record("chunks", response[:-8]),
        build_record("digest", response, **{"WARC-Payload-Digest": "sha1:A"}),
        build_record("before", response) + build_record("cut", response)[:-12],
        gzip.compress(build_record("unzipped", response))
        + gzip.compress(build_record("lost", response))[:20],
        b"junk",
    ]
    for index, content in enumerate(archives):
        (folder / f"{index}.warc").write_bytes(content)
    assert rows(
        read_archives(spark, folder.path).select("record_id", "payload", "problem")
    ) == multiset(
        *(
            (record_id, b"payload", None)
            for record_id in ("sound", "before", "unzipped")
        ),
        *(
            (record_id, None, "missing segment")
            for record_id in ("gap", "open", "orphan")
        ),
        ("short", None, "wrong total length"),
        ("chunks", None, "broken chunks"),
        ("digest", None, "wrong digest"),
        *(
            (None, None, problem)
            for problem in ("cut off", "broken compression", "not a record")
        ),
    )


def test_empty_input_writes_no_records(spark, folder):
    write_archives(pages(spark, []), folder.path)
    assert read_archives(spark, folder.path).isEmpty()
