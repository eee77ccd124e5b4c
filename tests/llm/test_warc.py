"""Tests for lossless WARC round trips and conformance to the WARC standard."""

import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest

from playmart.llm.warc import read_pages, read_warc, write_warc
from playmart.sources.tables import create_literal_df

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, two of which attempt WARC header injection.
PAGES = [
    (1, "http://a.example/1", LARGE),
    (8, "http://a.example/8", LARGE),
    (3, None, LARGE),
    (4, "http://a.example/4?q=a%20b#top", SMALL),
    (5, "http://a.example/5", SMALL),
    (6, "", None),
    (7, "http://a.example/ü\r\nWARC-Type: x", ""),
    (-2, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (9, "http://a.example/long", "<p>long</p>" * 500_000),
]


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = create_literal_df(
        spark, PAGES, "page_id bigint, url string, html string"
    ).repartition(2)
    return write_warc(
        pages_df,
        str(tmp_path),
        captured=datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc),
    )


def test_read_warc_returns_record_types_and_full_payload_digests(
    spark, archive, tmp_path
):
    records = {
        record.page_id: record for record in read_warc(spark, str(tmp_path)).collect()
    }
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, record = (html or "").encode(), records[page_id]
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        expected = (
            ("revisit", 8, None) if page_id in (1, 3) else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
    assert [records[page_id].url for page_id in (3, 4, 6)] == [None, PAGES[3][1], ""]
    assert records[7].url == "http://a.example/%C3%BC%0D%0AWARC-Type:%20x"


def test_pages_round_trip(spark, no_broadcasts, archive, tmp_path):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert sorted(read_pages(spark, str(tmp_path)).collect()) == sorted(expected)


def test_reading_revisit_requires_only_referenced_response(spark, archive, tmp_path):
    entry = archive.filter("page_id = 8").first()
    for path in tmp_path.glob("part-*"):
        response_bytes = (
            path.read_bytes()[entry.offset :][: entry.length]
            if path.name == entry.file
            else b""
        )
        path.write_bytes(bytes(entry.offset) + response_bytes)
    assert read_pages(
        spark, str(tmp_path), archive.filter("url LIKE '%/1'")
    ).collect() == [PAGES[0]]


def test_warc_files_are_readable_without_index(archive, tmp_path):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    record_headers = []
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        record_headers.append(
            dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        )
        content = content[int(record_headers[-1]["Content-Length"]) :]
        assert content.startswith(b"\r\n\r\n")
        content = content[4:]
    headers_by_id = {header["WARC-Record-ID"]: header for header in record_headers}
    assert len(headers_by_id) == len(PAGES) and {
        header["WARC-Date"] for header in record_headers
    } == {"2025-01-02T03:04:05Z"}
    responses = [
        headers_by_id[header["WARC-Refers-To"]]
        for header in record_headers
        if header["WARC-Type"] == "revisit"
    ]
    assert [response["WARC-Target-URI"] for response in responses] == [
        "http://a.example/8"
    ] * 2


def test_write_warc_rejects_overwrite(spark, archive, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(
            create_literal_df(
                spark, PAGES[:1], "page_id bigint, url string, html string"
            ),
            str(tmp_path),
        )
