"""Web archives written, read and filtered. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from lexistaff.llm import warc

LONG = "<p>" + "long page " * 200
PAGES = [
    (1, "http://a.example/", LONG, 0), (2, "http://b.example/\r\nWARC-Type: forged", LONG, 0), (7, None, LONG, 0), (3, "http://c.example/é", "short", 0), (4, "", "short", 0),
    (5, "http://d.example/", None, 0), (6, "http://e.example/", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é中😀" * 400_000, 0), (8, "http://f.example/", "", 0),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives") / "pages")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload int").repartition(3)
    warc.write_archives(warc.page_records(pages), path)
    return path


def test_archives_return_every_page(spark, archive):
    got = {r.page: r for r in warc.read_archives(spark, archive).withColumn("page", warc.page_of("record_id")).collect()}
    assert sorted(got) == sorted(p[0] for p in PAGES)
    for page, url, html, _ in PAGES:
        payload, row = (html or "").encode(), got[page]
        assert (row.payload_digest, row.payload_length) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert row.target_uri == (url and url.replace("\r\n", "%0D%0A"))
        revisit = html == LONG and page != 7
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:7>") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_filters_reach_the_reader(spark, archive):
    wanted = warc.read_archives(spark, archive, payloads=False).where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://d") & (F.col("payload_length") == 0))
    assert [(r.record_id, r.payload) for r in wanted.collect()] == [("<urn:page:5>", None)]
    plan = wanted._jdf.queryExecution().optimizedPlan().toString()
    assert "payload_length" in plan.split("RelationV2")[0] and "StartsWith" not in plan.split("RelationV2")[0]


def test_compressed_records_of_other_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    blocks = [(b"warcinfo", b"software: test"), (b"resource", b"\x00\xff" * 50_000), (b"metadata", b"")]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(gzip.compress(record % (kind, i, len(block), block)) for i, (kind, block) in enumerate(blocks)))
    (tmp_path / "none.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_type.encode(), bytes(r.payload), r.payload_length) for r in rows] == [(kind, block, len(block)) for kind, block in blocks]


def test_damaged_and_empty_archives(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.page_records(empty), str(tmp_path / "empty"))
    assert warc.read_archives(spark, str(tmp_path / "empty")).collect() == []
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 90\r\n\r\nshort")
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, str(tmp_path / "cut.warc")).collect()
