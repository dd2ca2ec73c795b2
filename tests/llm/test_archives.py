"""Archived pages against a description made in memory, on pages made up for the test."""

import base64
import hashlib

from tabcluster.llm.warc import MAGIC, round_trip


def test_every_column_describes_the_page_read_back(spark):
    html = ["<p>a</p>", "", None, "é" * 50, f"x\r\n\r\n{MAGIC}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "<p>a</p>", "<p>a</p>"]
    rows = list(enumerate(html))
    found = round_trip(spark.createDataFrame([(i, f"http://x/{i} y", h) for i, h in rows], "page_id long, url string, html string"))
    payload = {i: (h or "").encode() for i, h in rows}
    last = {p: i for i, p in sorted(payload.items())}
    expected = {
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
        for i, p in payload.items()
    }
    assert {(r.key, r.payload_bytes, r.digest, r.record_type, r.refers_to) for r in found.collect()} == expected
