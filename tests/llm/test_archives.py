from __future__ import annotations

import base64
import hashlib

import pytest
from pyarrow import fs

from tessera.llm.archives import frame_offsets, read_records, write_archives


@pytest.mark.parametrize("least", [0, 6])
def test_round_trip_and_revisits(spark, tmp_path, least):
    # Made-up pages: missing, empty, repeated, non-ASCII and long payloads, odd addresses.
    html = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\n😀", "short", "short", "x" * 300_000, "<p>one</p>"]
    urls = ["http://a/", None, "http://b/ c\r\nX: y", *["http://é/"] * 6]
    rows = [(i, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))]
    pages = spark.createDataFrame([*rows, (None, "u", "h")], "page_id bigint, url string, html string").repartition(2)
    index = write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=least, frame_bytes=1000)
    found = {int(r["id"]): r for r in read_records(index).collect()}
    assert set(found) == set(range(len(html)))
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), found[i]
        first = [(h or "").encode() for h in html].index(payload)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if first == i or len(payload) < least:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", str(first), None)
    assert found[2]["url"] == "http://b/%20c%0D%0AX:%20y"
    assert [r["id"] for r in read_records(index.where("id = '4'")).collect()] == ["4"]
    for r in index.select("archive").distinct().collect():
        store, path = fs.FileSystem.from_uri(r["archive"])
        with store.open_input_file(path) as source:
            assert len(frame_offsets(source)) == 1 + index.where(index["archive"] == r["archive"]).agg({"frame": "max"}).first()[0]


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_records(write_archives(pages, str(tmp_path / "out"))).count() == 0
