"""Archived pages come back byte for byte, and the WARC files can be read by their stated lengths."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carecascade.llm.warc import archive, archived_pages, restore, write_warc

SCHEMA = "page_id long, url string, html string, digest string"
TRICKY = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n</p>"
PAGES = [(1, "http://a/", "<p>same</p>", "x"), (2, "http://b/", "<p>same</p>", "y"), (3, "http://c/", TRICKY, None),
         (4, None, None, None), (5, "http://e/\r\nWARC-Type: metadata", "", None), (-6, "http://f/", "<p>same</p>", None),
         (7, "http://g/", "long " * 50_000, None), (7, "http://g/", "long " * 50_000, None)]


def sha1(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def read_warc(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Records of a WARC file: header fields and block."""
    records = []
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert data[size:size + 4] == b"\r\n\r\n"
        records.append((fields, data[:size]))
        data = data[size + 4:]
    return records


def test_every_page_is_restored_and_each_body_stored_once(spark, tmp_path):
    folder = f"{tmp_path}/archive"
    archive(spark.createDataFrame(PAGES, SCHEMA), folder)
    got = {r.page_id: r for r in restore(spark, folder).collect()}
    assert {i: r.payload.decode() for i, r in got.items()} == {p[0]: p[2] or "" for p in PAGES}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: 5, 5: None, -6: 2, 7: None}
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_warc_files_hold_whole_records(spark, tmp_path):
    folder = f"{tmp_path}/archive"
    archive(spark.createDataFrame(PAGES, SCHEMA), folder)
    write_warc(spark, folder, f"{tmp_path}/warc")
    records = [r for f in glob.glob(f"{tmp_path}/warc/part-*.gz") for r in read_warc(gzip.open(f).read())]
    bodies = {f["WARC-Record-ID"]: (f, block.split(b"\r\n\r\n", 1)[1].decode()) for f, block in records}
    assert len(records) == len(bodies) == 7
    for page, _, html, _ in PAGES:
        fields, body = bodies[f"<urn:page:{page}>"]
        assert fields["WARC-Payload-Digest"] == "sha1:" + sha1(html or "")
        assert body == ((html or "") if fields["WARC-Type"] == "response" else "")


def test_short_bodies_can_stay_responses(spark, tmp_path):
    archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/a", least_bytes=12)
    got = restore(spark, f"{tmp_path}/a")
    assert got.filter("record_type = 'revisit'").count() == 0 and got.count() == 7


def test_damaged_payloads_are_noticed(spark, tmp_path):
    archive(spark.createDataFrame(PAGES[:1], SCHEMA), f"{tmp_path}/a")
    archive(spark.createDataFrame(PAGES[2:3], SCHEMA), f"{tmp_path}/b")
    # A payload stored under another one's digest, made up for the test.
    wrong = spark.read.parquet(f"{tmp_path}/a/payloads").select("digest", F.lit(b"other").alias("payload"))
    wrong.write.mode("overwrite").parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/headers").write.mode("overwrite").parquet(f"{tmp_path}/b/headers")
    with pytest.raises(PySparkException, match="damaged payload"):
        restore(spark, f"{tmp_path}/b").collect()


def test_query_reports_each_page_and_none_for_an_empty_table(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:7], SCHEMA)
    pages.write.parquet(f"{tmp_path}/some/pages.parquet")
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, f"{tmp_path}/some").collect()}
    last = {p[2] or "": max(q[0] for q in PAGES if (q[2] or "") == (p[2] or "")) for p in PAGES}
    for page, _, html, _ in PAGES:
        html = html or ""
        assert got[page] == (len(html.encode()), sha1(html), *(("response", None) if last[html] == page else ("revisit", last[html])))
    assert archived_pages(spark, f"{tmp_path}/none").count() == 0
