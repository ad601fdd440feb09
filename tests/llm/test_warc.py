"""Archives: duplicates become revisits, and records are found in parallel whatever payloads hold."""

from __future__ import annotations

import base64
import hashlib

import pytest

from feedlens.llm.warc import page_record, read_archives, write_archives

# Made-up pages; the traps hold text that looks like archive records.
TRAP = page_record(77, "http://made-up.example/", b"inner", None, "2000-01-01T00:00:00Z").decode()
HTML = [None, "", "<p>one</p>", "<p>one</p>", TRAP, TRAP * 30, "<p>é東😀</p>", "WARC/1.1\r\n", "x" * 30_000,
        "WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n", "<p>one</p>", *(f"<p>{i}</p>" * i for i in range(120))]


def _pages(spark, html):
    rows = [(i, f"http://made-up.example/{i} \r\nx" if i % 3 else None, h) for i, h in enumerate(html)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' path", "0 size")


@pytest.mark.parametrize("block_bytes,min_bytes", [(700, 0), (5000, 1), (1 << 24, 6)])
def test_round_trip(spark, block_bytes, min_bytes):
    pages = _pages(spark, HTML).repartition(3)
    archives = write_archives(pages, min_bytes, file_bytes=40_000)
    got = {r["record_id"]: r for r in read_archives(archives, block_bytes).collect()}
    assert len(got) == len(HTML)
    keeper = {h or "": i for i, h in enumerate(HTML)}
    for i, h in enumerate(HTML):
        payload, r = (h or "").encode(), got[f"<urn:page:{i}>"]
        revisit = len(payload) >= min_bytes and keeper[h or ""] != i
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == (f"<urn:page:{keeper[h or '']}>" if revisit else None)
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload"] == (None if revisit else payload)


def test_repeated_rows_null_ids_and_no_rows(spark):
    pages = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, "a"), (2, None, "a"), (None, None, None)],
                                  "page_id long, url string, html string")
    got = sorted((r["record_id"], r["record_type"]) for r in read_archives(write_archives(pages)).collect())
    assert got == [("<urn:page:1>", "revisit"), ("<urn:page:1>", "revisit"), ("<urn:page:2>", "response"),
                   ("<urn:page:>", "response"), ("<urn:page:>", "response")]
    assert read_archives(write_archives(pages.limit(0))).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 18, 1 << 24])
def test_headers_of_any_length(spark, block_bytes):
    urls = ["http://made-up.example/", "http://made-up.example/" + "a" * 1_100_000, None, "http://made-up.example/last"]
    pages = spark.createDataFrame([(i, url, f"<p>{i}</p>") for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = {r["record_id"]: r["uri"] for r in read_archives(write_archives(pages.coalesce(1)), block_bytes).collect()}
    assert got == {f"<urn:page:{i}>": url or "" for i, url in enumerate(urls)}


def test_a_damaged_record_ends_its_file(spark, tmp_path):
    records = [page_record(i, None, b"text", None, "2000-01-01T00:00:00Z") for i in range(4)]
    records[2] = records[2].replace(b"WARC/1.1", b"WRAC/1.1")
    path = tmp_path / "damaged.warc"
    path.write_bytes(b"".join(records))
    archives = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, size long")
    assert read_archives(archives, 300).count() == 2
