"""Streaming jobs run to completion over the available files.

Each run gets fresh output and checkpoint folders under the shared folder;
restarting a job with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexistaff import schemas, workspace
from lexistaff.operators.audits import latest_task_rows
from lexistaff.sources.tables import read_table, table_path
from lexistaff.streaming import deadlines, intake, status_feed, task_merge
from lexistaff.streaming.sinks import stream_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, table_path(root, "status_events"), schemas.STATUS_EVENTS)


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = workspace.output_dir(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def stream_task_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the status feed into a table of each task's latest status."""
    table, ckpt = _folders(spark, "task_status_latest")
    status_feed.run_latest_status(_events(spark, root), table, ckpt)
    return workspace.store(status_feed.read_latest_status(spark, table), f"{table}-current")


def stream_status_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Stream the status feed into event counts per status and hour of event time; late events still count."""
    table, ckpt = _folders(spark, "status_counts_hourly")
    counts = status_feed.HourlyCounts(spark, table)
    counts.run(_events(spark, root), ckpt)
    return workspace.store(counts.current(), f"{table}-current")


def stream_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Stream the status feed into each task's time from assignment to closing."""
    table, ckpt = _folders(spark, "cycle_times")
    status_feed.run_cycle_times(_events(spark, root), table, ckpt)
    return status_feed.read_cycle_times(spark, table)


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the status feed and keep events that arrived more than an hour after they happened."""
    table, ckpt = _folders(spark, "late_events")
    status_feed.run_late_events(_events(spark, root), table, ckpt)
    return status_feed.read_late_events(spark, table)


def stream_overdue_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Stream the status feed against the log's deadlines and alert each task that misses its own, once."""
    base, ckpt = _folders(spark, "overdue_tasks")
    ends = workspace.cut_lineage(deadlines.task_deadlines(read_table(spark, root, "task_log")))
    watch = deadlines.OverdueWatch(base, ends)
    watch.run(_events(spark, root), ckpt)
    return watch.overdue()


def stream_request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Validate requests as they stream in: valid ones to the requests table, the rest to quarantine."""
    base = workspace.output_dir(spark, "request_intake_stream")
    requests = stream_table(spark, table_path(root, "task_requests"), schemas.TASK_REQUESTS)
    desk = intake.RequestDesk(f"{base}/desk", read_table(spark, root, "client_terms"))
    desk.run(requests, f"{base}/checkpoint")
    return workspace.store(desk.verdicts(), f"{base}/verdicts")


def upsert_task_log(spark: SparkSession, root: str) -> DataFrame:
    """Stream the task log into the current task table keyed by TASK_ID."""
    table, ckpt = _folders(spark, "current_tasks")
    rows = stream_table(spark, table_path(root, "task_log"), schemas.TASK_LOG)
    merged = task_merge.TaskTable(table)
    task_merge.run_merge(rows, merged, ckpt)
    current = merged.compact(spark, f"{table}-current")
    return current.select(*latest_task_rows(read_table(spark, root, "task_log")).columns)
