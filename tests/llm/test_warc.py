"""Tests for WARC round trips, format compliance and chunked streaming."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from reeltone.llm import queries, warc, warc_format
from reeltone.llm.tables import read_table
from tests.llm.support import generate_text, table, with_clashing_columns
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages: one payload mimics a WARC record header, and one URL attempts header injection.
WARC_LIKE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LONG_TEXT = generate_text("long", 100_000)
EDGE_CASE_PAGES = [
    (5, "http://a.example/", WARC_LIKE_HTML),
    (3, "http://b.example/ü x\r\nWARC-Type: revisit", WARC_LIKE_HTML),
    (None, "http://c.example/", WARC_LIKE_HTML),
    (7, None, None),
    (8, "", ""),
    (9, "http://d.example/", LONG_TEXT),
    (9, "http://d.example/", LONG_TEXT),
]


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def summarize_records(spark, archive_dir):
    records_df = warc.summarize_records(warc.read_chunks(spark, str(archive_dir)))
    return rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to_page",
        "payload_bytes",
        "intact",
    )


def test_query_round_trips_every_page(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in rows(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(html.encode()),
                sha1_base32(html.encode()),
                *type_and_ref,
                True,
            )
        )
    assert rows(queries.warc_round_trip(spark, sample_dir).drop("url")) == expected


def test_edge_case_pages_round_trip_exactly_with_running_digests(spark, tmp_path):
    archive_dir = tmp_path / "two words 100%"
    pages_df = with_clashing_columns(
        table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), "record_id", "payload"
    )
    manifest = warc.write_archives(
        pages_df, str(archive_dir), chunk_bytes=1001
    ).collect()
    assert sum(row.n_records for row in manifest) == len(EDGE_CASE_PAGES)
    file_sizes = {path.name: path.stat().st_size for path in archive_dir.iterdir()}
    assert {row.archive: row.n_bytes for row in manifest} == file_sizes
    assert summarize_records(spark, archive_dir) == [
        (None, "revisit", 3, len(WARC_LIKE_HTML.encode()), True),
        (3, "response", None, len(WARC_LIKE_HTML.encode()), True),
        (5, "revisit", 3, len(WARC_LIKE_HTML.encode()), True),
        (7, "response", None, 0, True),
        (8, "revisit", 7, 0, True),
        (9, "response", None, len(LONG_TEXT.encode()), True),
        (9, "revisit", 9, len(LONG_TEXT.encode()), True),
    ]

    chunks = (
        warc.read_chunks(spark, str(archive_dir), 50_000).orderBy("chunk_no").collect()
    )
    assert len({chunk.record_id for chunk in chunks}) == len(EDGE_CASE_PAGES)
    payloads = {}
    for chunk in (chunk for chunk in chunks if chunk.record_type == "response"):
        prefix = payloads[chunk.url] = payloads.get(chunk.url, b"") + chunk.data
        assert len(chunk.data) <= 50_000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            sha1_base32(prefix),
        )
    assert payloads == {
        "http://b.example/%C3%BC%20x%0D%0AWARC-Type:%20revisit": WARC_LIKE_HTML.encode(),
        "about:blank": b"",
        "http://d.example/": LONG_TEXT.encode(),
    }


def test_each_record_is_one_gzip_member_and_output_is_deterministic(spark, tmp_path):
    fetched_at = datetime(2024, 2, 29, 12, tzinfo=UTC)
    for name, pages in (("a", EDGE_CASE_PAGES), ("b", EDGE_CASE_PAGES[::-1])):
        warc.write_archives(
            table(spark, PAGES_SCHEMA, pages),
            str(tmp_path / name),
            fetched_at=fetched_at,
        )
    n_records = 0
    for path in (tmp_path / "a").iterdir():
        remaining = path.read_bytes()
        assert remaining == (tmp_path / "b" / path.name).read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2024-02-29T12:00:00Z",
            )
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            remaining = decompressor.unused_data
            n_records = n_records + 1
    assert n_records == len(EDGE_CASE_PAGES)
    with pytest.raises(FileExistsError):
        warc.write_archives(
            table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), str(tmp_path / "a")
        )


def test_deduplicates_payloads_unless_below_min_revisit_bytes(
    spark, tmp_path, tight_limits
):
    pages = [
        (n, "http://e.example/", ("common", "tiny", f"page {n}")[n % 3])
        for n in range(150)
    ]
    warc.write_archives(
        table(spark, PAGES_SCHEMA, pages), str(tmp_path / "out"), min_revisit_bytes=5
    )
    assert summarize_records(spark, tmp_path / "out") == [
        (
            n,
            *(("revisit", 0) if n and html == "common" else ("response", None)),
            len(html),
            True,
        )
        for n, _, html in pages
    ]


def test_heavily_duplicated_row_stores_payload_once(spark, tmp_path, tight_limits):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "http://e.example/", "again")] * 60 + [(2, None, "once")],
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), chunk_bytes=2)
    assert summarize_records(spark, tmp_path / "out") == [
        (1, "response", None, 5, True),
        *[(1, "revisit", 1, 5, True)] * 59,
        (2, "response", None, 4, True),
    ]


def test_filtered_chunks_are_written_back_byte_for_byte(spark, tmp_path):
    def make_record(record_type, content_type, block):
        header = (
            f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type: {content_type}\r\n"
        )
        return f"{header}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode()

    # Synthetic records that mimic a third-party writer; none has a record ID.
    warcinfo = make_record("warcinfo", "text/plain", "")
    request = make_record("request", "application/http", "GET / HTTP/1.1\r\n\r\n")
    response = make_record(
        "response", "application/http", f"HTTP/1.1 404 Not Found\r\n\r\n{LONG_TEXT}"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(
        warcinfo + request + response + response
    )
    chunks_df = warc.read_chunks(spark, str(tmp_path / "in")).filter(
        "record_type != 'request'"
    )

    duplicated_df = with_clashing_columns(chunks_df.union(chunks_df), "file_name")
    (manifest_row,) = warc.write_chunks(
        duplicated_df, str(tmp_path / "out"), 1
    ).collect()
    assert manifest_row.n_records == 3
    assert (
        gzip.decompress((tmp_path / "out" / manifest_row.archive).read_bytes())
        == warcinfo + response * 2
    )
    assert warc.write_chunks(chunks_df.limit(0), str(tmp_path / "none")).count() == 0

    # Deliberately corrupted chunk tables.
    corrupt_cases = [
        (chunks_df.filter("chunk_no != 1"), "chunk 1 of .* is missing or changed"),
        (chunks_df.filter("chunk_no < 2"), "is cut off"),
        (
            chunks_df.withColumn("data", F.lit(None).cast("binary")),
            "is missing or changed",
        ),
    ]
    for i, (corrupt_df, message) in enumerate(corrupt_cases):
        with pytest.raises(Exception, match=f"DamagedArchive: .*{message}"):
            warc.write_chunks(corrupt_df, str(tmp_path / f"damaged-{i}"), 1)


def test_empty_table(spark, tmp_path):
    assert (
        warc.write_archives(
            table(spark, PAGES_SCHEMA, []), str(tmp_path / "out")
        ).count()
        == 0
    )
    assert summarize_records(spark, tmp_path / "out") == []


def test_reads_third_party_archives_and_reports_truncation(spark, tmp_path):
    # Two hand-written records, read first intact and then deliberately truncated.
    archive = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:elsewhere>\r\n"
        b"Content-Type: application/http\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    assert summarize_records(spark, tmp_path) == [
        (None, "resource", None, 5, None),
        (None, "revisit", None, None, None),
    ]
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(archive[: archive.index(b"llo")])
    )
    with pytest.raises(Exception, match="cut.warc.gz: urn:a is cut off"):
        summarize_records(spark, tmp_path)


def test_large_record_is_streamed_with_bounded_memory():
    chunk, n_chunks = bytes(2**16), 500
    record = dict.fromkeys(["record_id", "date", "url", "content_type"], "x") | {
        "page_id": 1,
        "refers_to": None,
        "payload_bytes": len(chunk) * n_chunks,
        "sha1": hashlib.sha1(chunk * n_chunks).digest(),
    }
    buffer = io.BytesIO()
    tracemalloc.start()
    warc_format.write_record(buffer, record, (chunk for _ in range(n_chunks)))
    buffer.seek(0)
    bytes_read = sum(
        len(row["data"]) for row in warc_format.read_chunks(gzip.open(buffer), 2**16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == record["payload_bytes"] and peak_bytes < bytes_read / 20
    with pytest.raises(warc_format.DamagedArchive):
        warc_format.write_record(io.BytesIO(), record, [chunk])
