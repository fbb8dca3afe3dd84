"""Archives written and read back, on the data set and on odd pages made for the test."""

from __future__ import annotations

import glob
import io

import zstandard

from rankloom.llm import jobs, warc
from tests.oracle import assert_matches_sql


def test_archived_pages_equal_sql(spark, sf):
    assert_matches_sql(jobs.page_archives(spark, sf), jobs.PAGE_ARCHIVES_SQL, sf)


def test_odd_pages_come_back_whole(spark, tmp_path):
    page = "<p>a paragraph that several pages share</p>" * 5
    html = {1: page, 2: page, 3: None, 4: "", 5: "short", 6: "short", 7: "é\U0001F600\r\n\r\nWARC/1.1\r\n" * 30, 8: "x" * 30_000_000, 9: page}
    rows = [(i, None if i == 5 else f"http://a/{i}\r\nWARC-Type: x é", text, "clash") for i, text in html.items()]
    rows += [(2, "http://again", page, ""), (2, "http://again", page + "!", ""), (None, "http://none", page, "")]
    rows += [(i, f"http://b/{i}", f"<html>{i % 50} {page}", "") for i in range(100, 700)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = str(tmp_path / "warc")
    warc.write_archives(pages, path, archive_bytes=20_000_000, date="2026-01-01T00:00:00Z")
    back = warc.read_archives(spark, path).collect()
    assert len(back) == len(rows) and len(glob.glob(f"{path}/part-*")) > 1
    payloads = {r.record_id: r.payload for r in back if r.record_type == "response"}
    whole = sorted((r.record_id, payloads[r.refers_to] if r.refers_to else r.payload) for r in back)
    assert whole == sorted((f"<urn:page:{'' if i is None else i}>", (text or "").encode()) for i, _, text, _ in rows)
    assert sorted(r.record_id for r in back if r.refers_to == "<urn:page:1>") == ["<urn:page:2>", "<urn:page:2>", "<urn:page:9>"]
    assert sum(r.record_type == "revisit" for r in back) == 3 + 550
    assert {r.url for r in back if r.record_id == "<urn:page:5>"} == {"about:blank"}


def test_any_decoder_reads_an_archive(spark, tmp_path):
    """Frames stand alone: one record can be decompressed without those before it."""
    pages = spark.range(2000).selectExpr("id AS page_id", "concat('http://a/', id) AS url", "concat('<html><p>page ', id, '</p>', repeat('menu ', 40)) AS html")
    path = str(tmp_path / "warc")
    warc.write_archives(pages, path)
    content = open(glob.glob(f"{path}/part-*")[0], "rb").read()
    assert content[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.ZstdCompressionDict(content[8:8 + int.from_bytes(content[4:8], "little")])
    start = content.rindex(zstandard.FRAME_HEADER)
    last = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(content[start:])).read()
    assert last.startswith(b"WARC/1.1\r\n") and last.endswith(b"\r\n\r\n")


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    assert warc.read_archives(spark, str(tmp_path / "warc")).count() == 0
