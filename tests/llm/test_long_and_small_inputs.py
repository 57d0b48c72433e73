"""Very long values, leaks and small sources. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexistaff.llm import license_scan, mixing, packing, pseudonyms, url_filter
from lexistaff.llm.components import connected_components


def test_long_repeats_do_not_end_the_job(spark):
    texts = ["license " * 100_000, "Released under the MIT License." + " " * 600, "x@" + "a." * 50_000 + "com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.notices for r in sorted(license_scan.scan_licenses(docs).collect())] == [[], ["MIT"], []]
    assert len(pseudonyms.pseudonymize(docs, "key").collect()) == 3
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "example.com/en/")], "page_id long, url string")
    assert url_filter.judge_urls(pages, [("block", "example.com/en/"), ("allow", "com/")]).first().verdict == "block"


def test_no_letter_of_an_address_stays_and_phones_stay_linked(spark):
    texts = ["иван@example.com", "李雷@example.com", "jürgen.ö@example.com", "+1 555 555 0100", "+15555550100", "+1-555-555-0100", "+49 30 1234567", "+49301234567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in sorted(pseudonyms.pseudonymize(docs, "key").collect())]
    assert all(not set(a.split("@")[0]) & set("иван李雷üö") and a.endswith("@example.com") for a in out[:3])
    digits = [re.sub(r"\D", "", t) for t in out]
    assert digits[3] == digits[4] == digits[5] != "15555550100" and digits[6] == digits[7] and digits[6].startswith("49")
    assert re.fullmatch(r"\+1-\d{3}-\d{3}-\d{4}", out[5])


def test_small_sources_come_near_their_targets_and_shards_follow_the_draw(spark):
    pick = random.Random(3)
    rows = [(i, "w " * pick.randrange(1, 60), f"s{i % 9}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    taken = mixing.taken_words(mixing.mix_sources(docs)).join(docs.select("doc_id", "source"), "doc_id")
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.05 * r.target
    shards = []
    for seed in (0, 0, 1):
        items = mixing.mix_sources(docs, shard_blocks=50, seed=seed).items
        places = [(r.shard, r.place) for r in items.collect()]
        assert len(set(places)) == len(places) and max(p for _, p in places) < 50
        shards.append(sorted(map(tuple, items.groupBy("shard", "source").count().collect())))
    assert shards[0] == shards[1] != shards[2]


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_components_match_a_search(spark, links_per_task):
    pick = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(pick.randrange(200, 600), pick.randrange(200, 600)) for _ in range(150)] + [(7, 7), (-5, 100)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4), "test-links", links_per_task=links_per_task)
    assert sorted(map(tuple, got.collect())) == sorted((n, r) for n, r in root.items() if n != 7)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "test-links").collect() == []


def test_long_rows_reach_python_in_batches_of_bounded_size(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    packing.pack(spark.createDataFrame([(5,)], "length int"))
    rows = spark.range(0, 80, 1, 1).selectExpr("repeat('x', 1000000) AS text")  # made-up texts of 1 MB
    sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) == 80 and max(r.n for r in sizes) < 20
