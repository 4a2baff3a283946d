"""Writing and reading web archives of small made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter

import pytest

from cairn.llm import web_archives

PAGES = "page_id long, url string, html string, record_id string, digest string"


def _pages():
    """Made-up pages: equal, empty, null, long and repeated ones, and texts that look like records."""
    texts = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "ü€" * 3000, "x\r\nWARC/1.1\r\n\r\ny\r\n\r\nWARC/", "\r\n\r\n\r\n"]
    texts += ["\r\nWARC/" * 900, "a\r" * 70_000, "<p>one</p>", "0\r\n\r\n"]
    rows = [(i, f"http://made.up/{i}\r\nX: {i}" if i % 3 else None, t, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[1], rows[5], (None, "http://made.up/", "<p>no id</p>", None, None)]


@pytest.mark.parametrize("segment", [700, 1 << 20])
def test_pages_survive_archiving(spark, scratch, segment):
    pages = spark.createDataFrame(_pages(), PAGES).repartition(3)
    path = web_archives.write_archives(pages, f"{scratch}/archives", segment)
    records = web_archives.read_archives(spark, path)
    held = Counter((r["target_uri"], bytes(r["payload"])) for r in records.where("record_type = 'response'").collect())
    newest = {}
    for page_id, _, html, *_ in _pages():
        newest[html or ""] = max(newest.get(html or "", -1), -1 if page_id is None else page_id)
    address = lambda url: url and url.replace("\r", "%0D").replace("\n", "%0A")
    responses = [(i, u, h or "") for i, u, h, *_ in _pages() if newest[h or ""] == (-1 if i is None else i)]
    assert held == Counter((address(u), h.encode()) for _, u, h in responses)
    expected = Counter()
    for page_id, _, html, *_ in _pages():
        raw = (html or "").encode()
        seen = newest[html or ""]
        kind = ("response", None) if seen in (page_id, -1) else ("revisit", seen)
        expected[page_id, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), *kind] += 1
    assert Counter(map(tuple, web_archives.payload_digests(records).collect())) == expected


def test_short_payloads_are_not_revisited(spark, scratch):
    pages = spark.createDataFrame([(1, None, "abc"), (2, None, "abc"), (3, None, "abcd"), (4, None, "abcd")], "page_id long, url string, html string")
    records = web_archives.read_archives(spark, web_archives.write_archives(pages, f"{scratch}/archives", least_revisited=4))
    kinds = {r["page_id"]: r["record_type"] for r in web_archives.payload_digests(records).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def _record(kind, name, block, **fields):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}"]
    lines += [f"WARC-{key.replace('_', '-')}: {value}" for key, value in fields.items()]
    return ("WARC/1.0\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_archives_of_others(spark, scratch):
    # Made-up records, each gzipped on its own; segments lie in two files and out of order.
    message = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: chunked\r\n\r\n3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n"
    cut = [message[:20], message[20:60], message[60:]]
    more = lambda name, k, **total: _record("continuation", f"{name}{k}", cut[k - 1], Segment_Origin_ID=f"<{name}>", Segment_Number=k, **total)
    start = lambda name: _record("response", name, cut[0], Segment_Number=1, Target_URI=f"http://made.up/{name}")
    total = {"Segment_Total_Length": len(message)}
    files = [
        [_record("warcinfo", "info", b"software: none"), more("good", 3, **total), more("hole", 3, **total), start("wrong"), start("good")],
        [more("good", 2), start("hole"), more("wrong", 2), more("wrong", 3, Segment_Total_Length=5), _record("response", "plain", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nnot framed")],
    ]
    os.mkdir(f"{scratch}/others")
    for i, records in enumerate(files):
        with open(f"{scratch}/others/{i}.warc.gz", "wb") as out:
            out.write(b"".join(map(gzip.compress, records)))
    found = {r["record_id"]: r for r in web_archives.read_archives(spark, f"{scratch}/others").collect()}
    payloads = {name: r["payload"] and bytes(r["payload"]) for name, r in found.items()}
    assert payloads == {
        "<info>": b"software: none", "<good>": b"abc0123456789", "<hole>": None, "<wrong>": None, "<plain>": b"not framed",
    }
    assert found["<good>"]["target_uri"] == "http://made.up/good"


def test_no_pages(spark, scratch):
    path = web_archives.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/archives")
    assert web_archives.payload_digests(web_archives.read_archives(spark, path)).count() == 0
