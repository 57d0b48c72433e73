"""Merge task-log rows, streamed or in batches, into the current task table.

Each micro-batch keeps its latest row per TASK_ID (greatest index) and
appends it to a ``BatchLog``; the current table is the greatest-index row
per TASK_ID over the log. Merging the same rows again changes nothing, and a
replayed batch overwrites its own partition. After a run its batches are merged
into one; ``compact`` stores the current table as a snapshot after many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistaff import workspace
from lexistaff.operators.audits import latest_task_rows
from lexistaff.streaming.sinks import BatchLog, run_available


class TaskTable:
    def __init__(self, path: str):
        self.log = BatchLog(path)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        self.log.write(latest_task_rows(rows), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        cur = self.log.latest(spark, ["TASK_ID"], order=F.col("index"))
        return cur

    def compact(self, spark: SparkSession, snapshot_path: str) -> DataFrame:
        """Store the current table, one row per TASK_ID, at a new path."""
        return workspace.store(self.current(spark), snapshot_path)


def run_merge(task_rows: DataFrame, table: TaskTable, checkpoint: str) -> None:
    """Merge all available task rows into ``table``; a rerun with the same checkpoint resumes after the
    last batch."""
    run_available(task_rows, checkpoint, output_mode="append", sink=table.merge)
    table.log.merge(task_rows.sparkSession, ["TASK_ID"], order=F.col("index"))
