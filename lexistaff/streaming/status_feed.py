"""Streaming views of the task status feed.

Redelivered events carry the same EVENT_ID; streaming deduplication keeps
the seen ids in the state store (partitioned by id across executors and
checkpointed), so an event counts once even if its copy arrives days later.
No watermark drops late events: every result stays exact. Aggregates run in
update mode and each micro-batch upserts the changed keys into a ``BatchLog``;
after a run its batches are merged into one. Hourly counts are sums, so their
sink is only ever added to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistaff.functions.time import hours_between
from lexistaff.schemas import STAGES
from lexistaff.streaming.sinks import BatchLog, run_available


def stage_rank(col: str = "STATUS"):
    """Position of a stage name in the workflow (0 for ASSIGNED), null if unknown."""
    rank = None
    for i, stage in enumerate(STAGES):
        rank = F.when(F.col(col) == stage, i) if rank is None else rank.when(F.col(col) == stage, i)
    return rank


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with redelivered copies (same EVENT_ID) dropped; in a stream the seen ids live in the state
    store."""
    return events.dropDuplicates(["EVENT_ID"])


def latest_status(events: DataFrame) -> DataFrame:
    """Per task: the latest event by time, then later stage, then greater id,
    and the number of distinct events."""
    order = F.struct("EVENT_TIME", stage_rank().alias("_stage"), "EVENT_ID")
    return distinct_events(events).groupBy("TASK_ID").agg(
        F.max_by(F.struct("STATUS", "EVENT_TIME", "ACTOR"), order).alias("_latest"),
        F.count(F.lit(1)).alias("events"))


def cycle_bounds(events: DataFrame) -> DataFrame:
    """Earliest ASSIGNED and latest CLOSE time per task. Minimum and maximum
    ignore copies, so this state needs no deduplication."""
    return events.groupBy("TASK_ID").agg(
        F.min(F.when(F.col("STATUS") == "ASSIGNED", F.col("EVENT_TIME"))).alias("assigned_at"),
        F.max(F.when(F.col("STATUS") == "CLOSE", F.col("EVENT_TIME"))).alias("closed_at"))


def late_events(events: DataFrame, max_lag_hours: float = 1.0) -> DataFrame:
    """Distinct events that arrived more than ``max_lag_hours`` after they happened."""
    lag = hours_between("EVENT_TIME", "INGESTED_AT")
    flagged = events.where(lag > max_lag_hours).dropDuplicates(["EVENT_ID"])
    return flagged.select("EVENT_ID", "TASK_ID", "STATUS", lag.alias("lag_hours"))


def run_latest_status(events: DataFrame, table: str, checkpoint: str) -> None:
    """Run the latest-status aggregate over all available events, upserting changed tasks into ``table``."""
    log = BatchLog(table)
    run_available(latest_status(events), checkpoint, sink=log.write)
    log.merge(events.sparkSession, ["TASK_ID"])


def read_latest_status(spark: SparkSession, table: str) -> DataFrame:
    """The current latest status per task from the stored micro-batches."""
    cur = BatchLog(table).latest(spark, ["TASK_ID"])
    return cur.select("TASK_ID", "_latest.STATUS", "_latest.EVENT_TIME", "_latest.ACTOR", "events")


class HourlyCounts:
    """Distinct events per status and whole hour of event time, in a sink that is only added to.

    An hour is finished once the feed's clock (the latest event time seen) has passed its end by
    ``grace_hours``. The micro-batch that finishes it appends its counts to ``path/finished``,
    once. An event that comes later still adds a row of its own, marked ``late``, so the sums
    are exact and no row is ever rewritten. ``path/arrived`` holds each micro-batch's own
    counts; a batch that is replayed after a failure writes the same rows in the same place."""

    FINISHED_SCHEMA = "window_start TIMESTAMP_NTZ, STATUS STRING, event_count BIGINT, late BOOLEAN"

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 24):
        self.spark = spark
        self.grace = F.expr(f"INTERVAL '{grace_hours + 1}' HOUR")
        self.arrived = BatchLog(f"{path}/arrived", "window_start TIMESTAMP_NTZ, STATUS STRING, event_count BIGINT, latest TIMESTAMP_NTZ")
        self.finished = BatchLog(f"{path}/finished", self.FINISHED_SCHEMA)

    def run(self, events: DataFrame, checkpoint: str) -> None:
        """Take in all events available now; with the same checkpoint a later run goes on from there."""
        for log in (self.arrived, self.finished):
            log.write(self.spark.createDataFrame([], log.schema), -1)
        run_available(distinct_events(events), checkpoint, output_mode="append", sink=self._take_in)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        self.arrived.write(batch.groupBy(F.window("EVENT_TIME", "1 hour").start.alias("window_start"), "STATUS").agg(
            F.count(F.lit(1)).alias("event_count"), F.max("EVENT_TIME").alias("latest")), batch_id)
        seen = self.arrived.read(self.spark).where(F.col("_batch") <= batch_id)
        before, now = self._finished_until(seen.where(F.col("_batch") < batch_id)), self._finished_until(seen)
        was_finished = F.coalesce(F.col("window_start") <= F.lit(before), F.lit(False))
        is_finished = F.coalesce(F.col("window_start") <= F.lit(now), F.lit(False))
        rows = seen.where(is_finished & (~was_finished | (F.col("_batch") == batch_id)))
        self.finished.write(rows.groupBy("window_start", "STATUS", was_finished.alias("late")).agg(
            F.sum("event_count").alias("event_count")).select("window_start", "STATUS", "event_count", "late"), batch_id)

    def _finished_until(self, seen: DataFrame):
        """Start of the last hour that is finished by the events seen, or a time within that hour; null without events."""
        return seen.agg((F.max("latest") - self.grace)).first()[0]

    def current(self) -> DataFrame:
        """The count per hour and status so far: finished hours from the sink, the others from what arrived."""
        arrived, finished = self.arrived.read(self.spark), self.finished.read(self.spark)
        open_ = arrived.where(F.col("window_start") > F.lit(self._finished_until(arrived)))
        columns = ["window_start", "STATUS", "event_count"]
        return finished.select(columns).union(open_.select(columns)).groupBy("window_start", "STATUS").agg(
            F.sum("event_count").alias("event_count"))


def run_cycle_times(events: DataFrame, table: str, checkpoint: str) -> None:
    """Run the per-task assignment and closing bounds over all available events into ``table``."""
    log = BatchLog(table)
    run_available(cycle_bounds(events), checkpoint, sink=log.write)
    log.merge(events.sparkSession, ["TASK_ID"])


def read_cycle_times(spark: SparkSession, table: str) -> DataFrame:
    """Assignment-to-close hours of every task with both bounds known."""
    cur = BatchLog(table).latest(spark, ["TASK_ID"])
    done = cur.where(F.col("assigned_at").isNotNull() & F.col("closed_at").isNotNull())
    return done.select("TASK_ID", "assigned_at", "closed_at",
                       hours_between("assigned_at", "closed_at").alias("cycle_hours"))


def run_late_events(events: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Append late events to a Parquet audit sink (exactly once via the file
    sink's commit log)."""
    run_available(late_events(events), checkpoint, output_mode="append", path=sink_path)


def read_late_events(spark: SparkSession, sink_path: str) -> DataFrame:
    """The late events appended so far."""
    return spark.read.parquet(sink_path)
