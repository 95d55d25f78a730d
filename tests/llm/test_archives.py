"""Web archives: exact round trips."""

from __future__ import annotations

import base64
import hashlib

import pytest

from scorelens.llm.warc import from_chunks, read_archives, to_chunks, write_archives

SCHEMA = "page_id bigint, url string, html string, sha1 string"


def test_chunked_framing():
    for payload in (b"", b"a", b"0\r\n\r\n" * 50, bytes(range(256))):
        assert from_chunks(to_chunks(payload, 7)) == payload
    assert from_chunks(b"5\r\nabc\r\n0\r\n\r\n") is None
    assert from_chunks(b"zz\r\n") is None


@pytest.mark.parametrize("segment_bytes", [61, 1 << 20])
def test_pages_round_trip(spark, tmp_path, segment_bytes):
    html = [None, "", "<p>é😀</p>", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb", "same", "same", "same", "x" * 5000]
    rows = [(i, None if i == 2 else f"http://a.example/{i}?q=a b", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows + [rows[6]], SCHEMA)
    write_archives(pages, str(tmp_path / "warc"), segment_bytes)
    got = read_archives(spark, str(tmp_path / "warc")).collect()
    assert len(got) == len(rows) + 1 and all(r.is_whole for r in got)
    newest = {(h or ""): i for i, h in enumerate(html)}
    for r in got:
        page = int(r.record_id.split(":")[2])
        text = html[page] or ""
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        if newest[text] == page:
            assert (r.record_type, bytes(r.payload), r.refers_to) == ("response", text.encode(), None)
        else:
            assert (r.record_type, r.payload, r.refers_to) == ("revisit", None, f"urn:page:{newest[text]}")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0
