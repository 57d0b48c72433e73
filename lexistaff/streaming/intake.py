"""Continuous validation of incoming task requests.

Every rule but 'duplicate_task' looks at one row and the static client list. That one
compares a request with the earliest of its task, which may also arrive later. The desk
therefore stores the earliest request of each task and joins every micro-batch with it.
A stored request that turns out to be a later one is set aside then, so the result never
depends on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.matching import broadcast_if_small
from lexistaff.operators.requests import REQUEST_FIELDS, VALIDATED_COLUMNS, parse_request_bodies, request_errors
from lexistaff.streaming.sinks import BatchLog, run_available

DUPLICATE = "duplicate_task"

CHECKED_SCHEMA = (
    "REQUEST_ID BIGINT, RECEIVED_AT TIMESTAMP_NTZ, TASK_ID BIGINT, MANUFACTURER STRING, TASK_TYPE STRING, "
    "SOURCE_LANG STRING, TARGET_LANG STRING, `START` TIMESTAMP_NTZ, `END` TIMESTAMP_NTZ, HOURS DOUBLE, errors ARRAY<STRING>"
)
CHECKED_COLUMNS = ("REQUEST_ID", "RECEIVED_AT", *REQUEST_FIELDS, "errors")


def checked_requests(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Every rule but 'duplicate_task', per row."""
    parsed = parse_request_bodies(requests)
    names = clients.select(F.col("CLIENT_NAME").alias("_client")).where("_client IS NOT NULL").distinct()
    joined = parsed.join(broadcast_if_small(names), parsed["MANUFACTURER"] == names["_client"], "left")
    errors = request_errors(F.col("_client").isNotNull(), F.lit(False))
    return joined.select("REQUEST_ID", "RECEIVED_AT", *REQUEST_FIELDS, errors.alias("errors"))


class RequestDesk:
    """Sorts requests into tables below ``path`` as they arrive.

    ``requests`` gets the valid ones, ``quarantine`` the others with their errors and
    ``first`` the earliest request of each task. All are only added to. A request that was
    valid until an earlier one of its task came in gets a row in ``quarantine``; ``valid``
    leaves it out."""

    def __init__(self, path: str, clients: DataFrame):
        self.spark = clients.sparkSession
        self.clients = clients
        self.requests, self.quarantine, self.first = (
            BatchLog(f"{path}/{name}", CHECKED_SCHEMA) for name in ("requests", "quarantine", "first"))

    def run(self, requests: DataFrame, checkpoint: str) -> None:
        """Take in all requests available now; with the same checkpoint a later run goes on from there."""
        for log in (self.requests, self.quarantine, self.first):
            log.write(self.spark.createDataFrame([], log.schema), -1)
        run_available(requests, checkpoint, output_mode="append", sink=self._take_in)
        self.first.merge(self.spark, ["TASK_ID"])

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        new = checked_requests(batch, self.clients).persist()
        tasks = new.where(F.col("TASK_ID").isNotNull()).select(F.col("TASK_ID").alias("_task")).distinct()
        known = self.first.read(self.spark).where(F.col("_batch") < batch_id)
        known = known.join(broadcast_if_small(tasks), F.col("TASK_ID") == F.col("_task"), "left_semi").groupBy("TASK_ID").agg(
            F.max_by(F.struct(*CHECKED_COLUMNS), "_batch").alias("_row")).select("_row.*")
        rows = new.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
        earliest = rows.where(F.col("TASK_ID").isNotNull()).groupBy(F.col("TASK_ID").alias("_task")).agg(
            F.min(F.struct("RECEIVED_AT", "REQUEST_ID"))["REQUEST_ID"].alias("_first"))
        judged = rows.join(broadcast_if_small(earliest), F.col("TASK_ID") == F.col("_task"), "left")
        later = F.coalesce(F.col("REQUEST_ID") != F.col("_first"), F.lit(False))
        judged = judged.withColumns({"_later": later, "errors": F.when(later, F.array_append("errors", DUPLICATE)).otherwise(F.col("errors"))})
        judged = judged.where("_new OR _later").persist()
        self.requests.write(judged.where(F.size("errors") == 0).select(*CHECKED_COLUMNS), batch_id)
        self.quarantine.write(judged.where(F.size("errors") > 0).select(*CHECKED_COLUMNS), batch_id)
        # Last, as Spark drops cached rows once a table they were read from is written to.
        self.first.write(judged.where("NOT _later AND TASK_ID IS NOT NULL").select(*CHECKED_COLUMNS), batch_id)
        judged.unpersist()
        new.unpersist()

    def set_aside(self) -> DataFrame:
        """Requests that break a rule, with all their errors."""
        return self.quarantine.latest(self.spark, ["REQUEST_ID"]).select(*CHECKED_COLUMNS)

    def valid(self) -> DataFrame:
        """The requests table: valid requests, each the earliest of its task."""
        rows = self.requests.read(self.spark).select(*CHECKED_COLUMNS)
        return rows.join(self.quarantine.read(self.spark).select("REQUEST_ID"), "REQUEST_ID", "left_anti")

    def verdicts(self) -> DataFrame:
        """Every request with its errors and whether it is valid."""
        rows = self.valid().unionByName(self.set_aside())
        return rows.withColumn("valid", F.size("errors") == 0).select(*VALIDATED_COLUMNS)
