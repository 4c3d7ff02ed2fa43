"""Archives written and read back; all pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os

from wxframe.llm import web_archive

SCHEMA = "page_id long, url string, html string, digest string, n long"
NOW = dt.datetime(2026, 11, 1)


def test_pages_come_back(spark, scratch):
    long = "é Σ <p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 900
    html = [long, long + "x", None, "", "short", "short", "s" * 999, "s" * 999, "t" * 1000, "t" * 1000, "t" * 1000, "a\r\nb", "é" * 300_000]
    rows = [(i, f"http://example.com/{i}\r\nWARC-Type: x" if i % 3 else None, h, "d", i) for i, h in enumerate(html)]
    path = os.path.join(scratch, "archive")
    web_archive.write_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path, NOW)
    records = web_archive.read_records(spark, path)
    payloads = {r.page_id: r.payload for r in records.where("record_type = 'response'").collect()}
    assert payloads == {i: (h or "").encode() for i, h in enumerate(html) if i not in (8, 9)}
    want = {}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        revisit = i in (8, 9)
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 10 if revisit else None, True)
    assert {r.page_id: tuple(r)[1:] for r in web_archive.page_index(records).collect()} == want


def test_no_pages_make_an_empty_archive(spark, scratch):
    path = os.path.join(scratch, "archive")
    web_archive.write_pages(spark.createDataFrame([], SCHEMA), path, NOW)
    assert web_archive.page_index(web_archive.read_records(spark, path)).count() == 0


def _stored(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: {name}\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_others(spark, scratch):
    response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip, chunked\r\n\r\n3;name=value\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n"
    a, b, c = response[:20], response[20:61], response[61:]
    total = {"WARC_Segment_Total_Length": len(response)}
    first = [
        _stored("warcinfo", "<i>", b"software: other"),
        _stored("continuation", "<a3>", c, WARC_Segment_Origin_ID="<a1>", WARC_Segment_Number=3, **total),
        _stored("response", "<a1>", a, WARC_Segment_Number=1),
        _stored("response", "<b1>", a, WARC_Segment_Number=1),
        _stored("continuation", "<b3>", c, WARC_Segment_Origin_ID="<b1>", WARC_Segment_Number=3, **total),
        _stored("response", "<plain>", b"HTTP/1.0 200 OK\r\n\r\nas it is"),
        _stored("response", "<bad>", response[:-9]),
        _stored("response", "<digest>", b"HTTP/1.0 200 OK\r\n\r\nx", WARC_Payload_Digest="sha1:" + "0" * 40),
    ]
    second = [_stored("continuation", "<a2>", b, WARC_Segment_Origin_ID="<a1>", WARC_Segment_Number=2)] * 2 + [_stored("response", "<cut>", response)[:-30]]
    with open(os.path.join(scratch, "1.warc.gz"), "wb") as out:
        out.write(b"".join(gzip.compress(r) for r in first))  # one member for each record
    with open(os.path.join(scratch, "2.warc"), "wb") as out:
        out.write(b"".join(second))
    got = {r.record_id: (r.whole, bytes(r.payload) if r.payload is not None else None) for r in web_archive.read_records(spark, scratch).collect()}
    assert got["<a1>"] == (True, b"abc0123456789") and got["<plain>"] == (True, b"as it is")
    assert not any(got[name][0] for name in ("<b1>", "<bad>", "<digest>", "<cut>"))
