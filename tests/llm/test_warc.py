"""Archives read back against the pages they were made from."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections import defaultdict
from pathlib import Path

import pytest

from tagroll.llm.warc import read_warc, write_warc

# Made up: payloads that look like the markup of an archive or have unusual line ends.
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://a.example/b c", "<p>one</p>"), (9, None, "<p>one</p>"), (9, None, "<p>one</p>"),
         (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\nx\r\n\r\n"), (6, "u\r\nX: y", "\r\n"), (7, "u", "\n\n\r\r\n"),
         (8, "u", "é" * 70_001), (None, "u", "é" * 70_001), (None, "u", "no id"), (10, "u", "a\r\n\r\nb" * 5000), (11, "u", "\r"), (-5, "u", "negative")]


def digest(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least", [0, 1, 100])
def test_every_payload_comes_back(spark, scratch, least):
    pages = spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, last int, digest string")
    write_warc(pages, f"{scratch}/warc", least_revisit_bytes=least, segment_bytes=1001)
    records = defaultdict(list)
    for r in read_warc(spark, f"{scratch}/warc").collect():
        records[r.page_id, r.record_type, r.refers_to].append(r)
    largest = defaultdict(lambda: -9)
    for i, _, html in PAGES:
        payload = (html or "").encode()
        largest[payload] = max(largest[payload], -9 if i is None else i)
    stored = defaultdict(list)
    for (page, kind, refers_to), chunks in records.items():
        if kind == "revisit":
            assert all(c.data == b"" and c.last for c in chunks)
            stored[page] += [(kind, refers_to, c.payload_bytes, c.digest) for c in chunks]
            continue
        for start in [k for k, c in enumerate(chunks) if c.chunk == 0]:
            data, k = b"", start
            while True:
                assert chunks[k].start == len(data) and len(chunks[k].data) <= 1001 and chunks[k].chunk == k - start
                data += chunks[k].data
                assert chunks[k].digest == digest(data)
                if chunks[k].last:
                    break
                k += 1
            assert chunks[start].payload_bytes == len(data)
            stored[page].append((kind, None, len(data), digest(data)))
    wanted = defaultdict(list)
    for i, _, html in PAGES:
        payload = (html or "").encode()
        keeper = largest[payload]
        again = len(payload) >= least and keeper != -9 and keeper != i
        wanted[i].append(("revisit" if again else "response", keeper if again else None, len(payload), digest(payload)))
    assert {k: sorted(v, key=str) for k, v in stored.items()} == {k: sorted(v, key=str) for k, v in wanted.items()}


def test_archives_are_plain_warc_files(spark, scratch):
    write_warc(spark.createDataFrame([(7, "http://a.example/", "<p>ü</p>")], "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(scratch, "warc").glob("part-*"))
    head, http, payload, end = text.split(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\n") and end == b""
    assert f"Content-Length: {len(http) + 4 + len(payload)}".encode() in head and payload.decode() == "<p>ü</p>"
    assert b"Content-Length: 9" in http


def test_an_empty_table(spark, scratch):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert read_warc(spark, f"{scratch}/warc").count() == 0
