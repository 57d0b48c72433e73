"""Facets from bitmaps equal a scan, and tables bucketed by a key join in place."""

from __future__ import annotations

import pytest

from lexistaff.operators import audits, facet_index, grid
from lexistaff.plans import storage
from lexistaff.sources import catalog
from lexistaff.sources.tables import read_table
from tests.conftest import assert_rows_equal

FACETS = ["TASK_TYPE", "PM", "COST"]


@pytest.mark.parametrize("filters", [
    {}, {"PM": "a"}, {"TASK_TYPE": "no such type"}, {"COST": (100, 500)}, {"COST": (None, 50.5), "PM": "e"},
    {"TASK_TYPE": "trans", "PM": "a", "COST": (0, None), "TARGET_LANG": "spanish"}])
def test_indexed_facets_equal_a_scan(spark, data_root, filters):
    log = read_table(spark, f"{data_root}/odd", "task_log")
    # far apart, so that rows fall into many bitmaps
    log = log.withColumn("index", log["index"] * 1009)
    index = facet_index.facet_index(log, [*FACETS, "TARGET_LANG"])
    got = facet_index.indexed_facet_counts(index, FACETS, filters)
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in grid.facet_counts(log, FACETS, filters).collect()])


def test_bucketed_tables_join_without_a_shuffle(spark, small):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = storage.task_feed_coverage(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_bucketed_tables_are_not_replaced(spark, small, tmp_path):
    log = read_table(spark, small, "task_log")
    stored = catalog.publish_bucketed(spark, {"log": log}, "TASK_ID", "bucketed_once", str(tmp_path / "db"), buckets=3)
    assert stored["log"].count() == log.where("TASK_ID IS NOT NULL").count()
    with pytest.raises(ValueError):
        catalog.publish_bucketed(spark, {"log": log}, "TASK_ID", "bucketed_once")
    assert audits.feed_coverage(log, read_table(spark, small, "status_events")).count() == stored["log"].select("TASK_ID").distinct().count()
