"""Watch the status feed for tasks that miss their deadline.

The stream keeps two times per task, its earliest delivery and its latest event.
Both are a minimum or maximum, so redelivered and late events need no other
state. A task is overdue when it was delivered after its deadline or, while it
is not delivered, once the feed's clock (the latest event of all) has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.time import hours_between
from lexistaff.streaming.sinks import BatchLog, run_available

OVERDUE_SCHEMA = "TASK_ID BIGINT, deadline TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, hours_late DOUBLE"


def task_deadlines(task_log: DataFrame) -> DataFrame:
    """The END of each task's log row with the greatest index, where it has one."""
    latest = task_log.where(F.col("TASK_ID").isNotNull()).groupBy("TASK_ID").agg(
        F.max_by("END", "index").alias("deadline"))
    return latest.where(F.col("deadline").isNotNull())


def delivery_times(events: DataFrame) -> DataFrame:
    """Per task: the earliest DELIVERED event and the latest event of any kind."""
    return events.groupBy("TASK_ID").agg(
        F.min(F.when(F.col("STATUS") == "DELIVERED", F.col("EVENT_TIME"))).alias("delivered_at"),
        F.max("EVENT_TIME").alias("last_event"))


def overdue_tasks(times: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Tasks of ``times`` that missed their deadline, and by how many hours so far."""
    # the clock is one row by construction
    clock = F.broadcast(times.agg(F.max("last_event").alias("_clock")))
    known = times.join(deadlines, "TASK_ID").join(clock).withColumn("_until", F.coalesce("delivered_at", "_clock"))
    return known.where(F.col("deadline") < F.col("_until")).select(
        "TASK_ID", "deadline", "delivered_at", hours_between("deadline", "_until").alias("hours_late"))


class OverdueWatch:
    """The times of all tasks, updated by every micro-batch, and the alerts sent so far.

    A micro-batch alerts the overdue tasks that no earlier one has alerted. One
    that is replayed after a failure writes the same alerts in the same place, so
    a task is never alerted twice."""

    def __init__(self, path: str, deadlines: DataFrame):
        self.spark = deadlines.sparkSession
        self.deadlines = deadlines
        self.times = BatchLog(f"{path}/times")
        self.alerts = BatchLog(f"{path}/alerts", OVERDUE_SCHEMA)

    def run(self, events: DataFrame, checkpoint: str) -> None:
        """Take in all events available now; with the same checkpoint a later run goes on from there."""
        self.alerts.write(self.spark.createDataFrame([], OVERDUE_SCHEMA), -1)
        run_available(delivery_times(events), checkpoint, sink=self._take_in)
        self.times.merge(self.spark, ["TASK_ID"])

    def _take_in(self, changed: DataFrame, batch_id: int) -> None:
        self.times.write(changed, batch_id)
        alerted = self.alerts.read(self.spark).where(F.col("_batch") < batch_id).select("TASK_ID")
        self.alerts.write(self.overdue().join(alerted, "TASK_ID", "left_anti"), batch_id)

    def overdue(self) -> DataFrame:
        """All tasks that are overdue by the events taken in so far."""
        return overdue_tasks(self.times.latest(self.spark, ["TASK_ID"]), self.deadlines)


OVERDUE_TASKS_SQL = """
WITH deadlines AS (SELECT TASK_ID, "END" AS deadline FROM task_log WHERE TASK_ID IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY TASK_ID ORDER BY "index" DESC) = 1),
seen AS (SELECT TASK_ID, min(EVENT_TIME) FILTER (WHERE STATUS = 'DELIVERED') AS delivered_at
         FROM status_events GROUP BY TASK_ID),
until AS (SELECT *, coalesce(delivered_at, (SELECT max(EVENT_TIME) FROM status_events)) AS t FROM seen)
SELECT TASK_ID, deadline, delivered_at, (epoch_us(t) - epoch_us(deadline)) / 3600000000.0 AS hours_late
FROM until JOIN deadlines USING (TASK_ID) WHERE deadline < t
"""
