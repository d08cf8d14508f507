"""Tests for the web archive: lossless round trips, payload deduplication and digest checks."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from lyricmill.llm.warc import WebArchive, build_page_records
from lyricmill.llm.warc_files import read_warc_files, write_warc_files
from lyricmill.sources.outputs import Output
from tests.llm.corpora import table
from tests.support import assert_rows_equal, create_dataframe, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = "header binary, payload binary"


@pytest.fixture
def archive(spark, tmp_path) -> WebArchive:
    return WebArchive(Output(spark, str(tmp_path / "archive")), buckets=3)


def build_warc_header(warc_type: str, *fields: str) -> bytes:
    return "\r\n".join(
        ["WARC/1.0", f"warc-type:  {warc_type}", *fields, "\r\n"]
    ).encode("latin-1")


def format_digest_field(payload: bytes) -> str:
    return f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"


def test_converts_pages_to_valid_response_and_revisit_records(spark, archive):
    large_html, small_html = "é" * 50, "x" * 99
    # Synthetic pages; the first attempts header and record injection.
    pages = [
        (1, "http://a.example/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n" * 20_000),
        *[
            (page_id, "http://a.example/a b", large_html)
            for page_id in range(20, 8, -1)
        ],
        (2, None, None),
        (3, "", ""),
        (4, "http://a.example/", small_html),
        (5, "http://a.example/", small_html),
        (5, "http://a.example/", small_html),
        (None, "http://a.example/", large_html),
    ]
    archive.add(build_page_records(table(spark, pages, PAGES_SCHEMA), date="2024"))

    html_by_id = {
        page_id: (text or "").encode() for page_id, _, text in pages if page_id
    }
    records = archive.records().collect()
    assert len(records) == len(html_by_id) and archive.payloads.read().count() == 4
    for row in records:
        header, _, rest = row.record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        page_id = int(fields["WARC-Record-ID"].strip("<>").rpartition(":")[2])
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            row.payload == html_by_id[page_id]
            and format_digest_field(row.payload).encode() in header
        )
        body = rest[:-4].partition(b"\r\n\r\n")[2]
        revisit = ("revisit", "<urn:page:2024:9>", b"")
        response = ("response", None, row.payload)
        expected = revisit if page_id > 9 else response
        assert (fields["WARC-Type"], fields.get("WARC-Refers-To"), body) == expected


def test_records_from_multiple_crawls_round_trip_byte_for_byte(spark, archive):
    content = bytes(range(256))
    first_crawl = [
        (build_warc_header("resource", "X: caf\xe9"), content),
        (build_warc_header("warcinfo"), None),
        (None, b"x"),
    ]
    revisits = [
        (build_warc_header("revisit", format_digest_field(payload)), None)
        for payload in (content, b"elsewhere")
    ]
    archive.add(create_dataframe(spark, first_crawl, RECORDS_SCHEMA))
    archive.add(
        create_dataframe(spark, first_crawl + revisits + revisits, RECORDS_SCHEMA)
    )

    payloads = [content, b"", content, None]
    expected = [
        header + (body or b"") + b"\r\n\r\n"
        for header, body in first_crawl[:2] + revisits
    ]
    assert_rows_equal(
        archive.records().select("record", "payload"), zip(expected, payloads)
    )
    assert_rows_equal(archive.payloads.read().select("payload"), [(b"",), (content,)])


def test_warc_files_round_trip_through_archive(spark, archive, tmp_path):
    def build_record(warc_type: str, block: bytes, *fields: str) -> bytes:
        return (
            build_warc_header(warc_type, *fields, f"content-length: {len(block)}")
            + block
            + b"\r\n\r\n"
        )

    body = b"\xff\r\n\r\nWARC/1.0\r\n"
    http_content_type = "Content-Type: application/http; msgtype=response"
    plain_records = [build_record("warcinfo", b""), build_record("resource", body)]
    gzip_records = [
        build_record(
            "response",
            b"HTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\n" + body,
            http_content_type,
        ),
        build_record(
            "revisit",
            b"HTTP/1.1 200 OK\r\n\r\n",
            http_content_type,
            format_digest_field(body),
        ),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a b.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "crawl/c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    archive.add(read_warc_files(spark, str(tmp_path / "crawl")))
    assert_rows_equal(archive.payloads.read().select("payload"), [(b"",), (body,)])

    write_warc_files(archive.records(), Output(spark, str(tmp_path / "export")))
    files = (tmp_path / "export").glob("*/*.warc.gz")
    exported = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert all(record in exported for record in plain_records + gzip_records)
    assert len(exported) == sum(map(len, plain_records + gzip_records))

    # A deliberately truncated file.
    (tmp_path / "crawl/d.warc").write_bytes(plain_records[1][:-6])
    with pytest.raises(Exception, match="d.warc is cut off"):
        read_warc_files(spark, str(tmp_path / "crawl")).collect()


def test_rejects_payload_with_digest_mismatch(spark, archive):
    with pytest.raises(Exception, match="does not match its digest"):
        archive.add(
            create_dataframe(
                spark,
                [(build_warc_header("resource", format_digest_field(b"a")), b"b")],
                RECORDS_SCHEMA,
            )
        )
    assert not collect_sorted_tuples(archive.records())

    # Simulate corruption by storing a payload under another payload's digest.
    corrupt_rows = [(hashlib.sha256(b"a").digest(), b"rot")]
    archive.payloads.append(
        create_dataframe(spark, corrupt_rows, "digest binary, payload binary")
    )
    archive.add(
        create_dataframe(spark, [(build_warc_header("resource"), b"a")], RECORDS_SCHEMA)
    )
    with pytest.raises(Exception, match="does not match its digest"):
        archive.records().select("header").collect()
