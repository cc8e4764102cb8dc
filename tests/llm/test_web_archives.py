"""Round trips of captures through archive files."""

from __future__ import annotations

import hashlib
from base64 import b32encode

from staybook.llm.web_archives import assemble_captures, page_number, parse_archive, read_records, write_archives


def captures(spark, rows, path, **options):
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, size string"), path, **options)
    return assemble_captures(read_records(spark, path))


def test_payloads_survive_and_copies_become_revisits(spark, tmp_path):
    nasty = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\n"
    html = ["<p>a</p>", nasty, "<p>a</p>", None, "", "\n", "x" * 300_000, "<p>a</p>"]
    rows = [(k, f"http://a.org/{k}" if k else None, text, "x") for k, text in enumerate(html)]
    got = {}
    for row in captures(spark, rows, str(tmp_path / "a")).collect():
        got[int(row.capture_id.split(":")[-1].rstrip(">"))] = row
        assert row.request.url == row.response.url == row.metadata.url
    latest = {}
    for k, text in enumerate(html):
        latest[text or ""] = k
    for k, text in enumerate(html):
        data, response = (text or "").encode(), got[k].response
        assert response.payload_bytes == len(data)
        assert response.payload_digest == b32encode(hashlib.sha1(data).digest()).decode()
        first = latest[text or ""]
        assert response.record_type == ("response" if first == k else "revisit")
        assert response.refers_to == (None if first == k else f"<urn:x-page:{first}>")
        assert bytes(response.payload) == (data if first == k else b"")


def test_smallest_payload_missing_ids_and_no_pages(spark, tmp_path):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", ""), (None, "u", "q", ""), (None, "v", "q", "")]
    found = captures(spark, rows, str(tmp_path / "b"), smallest=3)
    kinds = {(r[0], r[1]) for r in found.select(page_number(found.response.record_id), "response.record_type").collect()}
    assert kinds == {(1, "response"), (2, "response"), (3, "revisit"), (4, "response"), (None, "response")}
    assert found.count() == 6
    assert captures(spark, [], str(tmp_path / "c")).count() == 0


def test_plain_archive_without_concurrent_records():
    data = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [r["payload"] for r in parse_archive(data * 2)] == [b"hi", b"hi"]
