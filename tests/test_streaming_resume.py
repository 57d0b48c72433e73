"""Streams stopped and resumed from their checkpoint give the batch answer,
and a rerun over the same input changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lexistaff import schemas
from lexistaff.operators.audits import latest_task_rows
from lexistaff.plans import streams
from lexistaff.sources.tables import read_table
from lexistaff.streaming import deadlines, intake, status_feed, task_merge
from lexistaff.streaming.sinks import stream_table


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batches(path):
    return sorted(d for d in os.listdir(path) if d.startswith("_batch="))


def test_task_merge_resumes_and_is_idempotent(spark, small):
    log = read_table(spark, small, "task_log")
    work = tempfile.mkdtemp(prefix="merge-")
    src, table_path, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    # later rows first: the second run must replace rows the first one kept
    log.where("`index` >= 500").write.parquet(src)
    table = task_merge.TaskTable(table_path)
    task_merge.run_merge(stream_table(spark, src, schemas.TASK_LOG), table, ckpt)
    log.where("`index` < 500").write.mode("append").parquet(src)
    task_merge.run_merge(stream_table(spark, src, schemas.TASK_LOG), table, ckpt)
    expected = latest_task_rows(log)
    _same(table.current(spark).select(*expected.columns), expected)
    before = _batches(table_path)
    task_merge.run_merge(stream_table(spark, src, schemas.TASK_LOG), table, ckpt)
    assert _batches(table_path) == before
    _same(table.current(spark).select(*expected.columns), expected)


def test_a_later_duplicate_leaves_the_requests_table(spark):
    # made-up requests: the earlier one of task 5 arrives last
    body = '{"TASK_ID": %d, "MANUFACTURER": "Acme", "TASK_TYPE": "Edit", "SOURCE_LANG": "a", "TARGET_LANG": "b", "START": "2026-10-01T08:00:00", "END": "2026-10-02T08:00:00", "HOURS": 2}'
    clients = spark.createDataFrame([("Acme",)], "CLIENT_NAME STRING")
    work = tempfile.mkdtemp(prefix="desk-")
    desk = intake.RequestDesk(f"{work}/desk", clients)
    kept = []
    for day, request, task in ((9, 1, 5), (8, 2, 6), (7, 3, 5), (8, 4, 5)):
        row = spark.createDataFrame([(request, f"2026-10-0{day} 10:00:00", "api", body % task)], "REQUEST_ID BIGINT, t STRING, CHANNEL STRING, BODY STRING")
        row.select("REQUEST_ID", F.to_timestamp_ntz("t").alias("RECEIVED_AT"), "CHANNEL", "BODY").write.mode("append").parquet(f"{work}/src")
        desk.run(stream_table(spark, f"{work}/src", schemas.TASK_REQUESTS), f"{work}/ckpt")
        kept.append(sorted(r.REQUEST_ID for r in desk.valid().collect()))
    assert kept == [[1], [1, 2], [2, 3], [2, 3]]
    assert {r.REQUEST_ID: r.errors for r in desk.set_aside().collect()} == {1: ["duplicate_task"], 4: ["duplicate_task"]}


def _feed_in_two_runs(spark, root, run):
    """``run(events, checkpoint)`` over the later half of the feed, then over the earlier half, then once more."""
    events = read_table(spark, root, "status_events")
    middle = events.selectExpr("percentile(EVENT_ID, 0.5)").first()[0]
    work = tempfile.mkdtemp(prefix="feed-")
    events.where(F.col("EVENT_ID") > middle).write.parquet(f"{work}/src")
    run(stream_table(spark, f"{work}/src", schemas.STATUS_EVENTS), f"{work}/ckpt")
    events.where(F.col("EVENT_ID") <= middle).write.mode("append").parquet(f"{work}/src")
    for _ in range(2):
        run(stream_table(spark, f"{work}/src", schemas.STATUS_EVENTS, batch_bytes=1000), f"{work}/ckpt")


@pytest.mark.parametrize("start, read, job", [
    (status_feed.run_latest_status, status_feed.read_latest_status, streams.stream_task_status_latest),
    (status_feed.run_cycle_times, status_feed.read_cycle_times, streams.stream_cycle_times)])
def test_feed_tables_resume(spark, small, start, read, job):
    table = f"{tempfile.mkdtemp(prefix='feed-table-')}/table"
    _feed_in_two_runs(spark, small, lambda events, checkpoint: start(events, table, checkpoint))
    _same(read(spark, table), job(spark, small))
    assert len(_batches(table)) == 2  # one for each run that had new events


def test_finished_hours_are_appended_once(spark, small):
    counts = status_feed.HourlyCounts(spark, tempfile.mkdtemp(prefix="hours-"))
    _feed_in_two_runs(spark, small, counts.run)
    _same(counts.current(), streams.stream_status_counts_hourly(spark, small))
    rows = counts.finished.read(spark).where("NOT late")
    assert rows.count() == rows.select("window_start", "STATUS").distinct().count() > 0
    assert counts.finished.read(spark).where("late").count() > 0


def test_a_task_is_alerted_once(spark, small):
    ends = deadlines.task_deadlines(read_table(spark, small, "task_log"))
    watch = deadlines.OverdueWatch(tempfile.mkdtemp(prefix="overdue-"), ends)
    _feed_in_two_runs(spark, small, watch.run)
    overdue = watch.overdue()
    _same(overdue, streams.stream_overdue_tasks(spark, small))
    alerted = [r.TASK_ID for r in watch.alerts.read(spark).collect()]
    assert len(alerted) == len(set(alerted)) and {r.TASK_ID for r in overdue.collect()} <= set(alerted)
