"""Stages of the corpus pipeline on repeated rows and missing ids. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stored", [True, False])
def test_one_row_of_near_duplicates_stays(spark, tmp_path, stored):
    a, b = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(5, a), (5, a), (None, a), (None, a + " more"), (7, b), (7, "a text of its own"), (6, b), (None, None), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    if stored:
        docs.write.parquet(str(tmp_path / "documents"))
        docs = spark.read.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    want = [(5, a), (6, b), (7, "a text of its own"), (None, None), (None, None), (8, "")]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)


def test_stages_keep_columns_with_names_of_their_own(spark, tmp_path):
    words = "the house stood by the river and the people of the town came to see it every year"
    rows = [(i, f"{words} {i} {words}", "en", i / 10, "mine", True, i * 7, "x") for i in range(3)] + [(9, None, "en", 0.9, "mine", False, 63, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, rejected boolean, _row long, `a.b` string")
    docs.write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and sorted(map(tuple, known.collect())) == rows[:3]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows)
