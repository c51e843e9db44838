"""Archives must give back what was written, and damage must be noticed."""

from __future__ import annotations

import gzip

import pytest

from carechain.llm import warc

PAGES = [
    (3, "http://a.example/x y?q=é", "<p>same</p>"), (1, "http://b.example/", "<p>same</p>"), (7, None, "<p>same</p>"), (4, "u", None), (5, "u", ""),
    (6, "u\r\nWARC-Type: evil", "é\r\n\r\nWARC/1.1\r\n\r\n\x00"), (None, "u", "no id"), (8, "u", "z" * 3_000_000), (9, "u", "<p>same</p>"),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, record_type string").repartition(4)
    files = warc.write_archives(pages, f"file://{scratch}/warc", "2025-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert len(rows) == len(PAGES)
    for page_id, url, html in PAGES:
        row, data = rows[page_id], (html or "").encode()
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=page_id)
        assert row.payload_bytes == len(data) and row.payload_digest == warc.sha1_base32(data)
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload is None if first != page_id else bytes(row.payload) == data


def test_nothing_to_archive(spark, scratch):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none").count() == 0


def test_damage_is_noticed():
    """The damaged records are made for the test."""
    good = warc.record(1, "u", b"payload", None, "2025-01-01T00:00:00Z")
    assert [warc.parse(m)["payload"] for m in warc.members([good[:50], good[50:] + good])] == [b"payload", b"payload"]
    content = gzip.decompress(good)
    with pytest.raises(ValueError, match="digest"):
        warc.parse(content.replace(b"payload\r\n", b"paxload\r\n"))
    with pytest.raises(ValueError, match="framed"):
        warc.parse(content.replace(b"payload\r\n", b"payload and more\r\n"))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members([good[:-20]]))
