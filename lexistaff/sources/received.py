"""Workbooks received from offices: new tasks for the task log and restated rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from lexistaff import schemas, workspace
from lexistaff.functions.time import round_to_second
from lexistaff.operators.matching import broadcast_if_small
from lexistaff.operators.scan import running_sums
from lexistaff.sources.workbooks import decode_workbooks, split_readable, typed_cell

TASK_SHEET, RATE_SHEET = "Data", "TranslatorsCost+Pairs"


def as_files(workbooks: DataFrame) -> DataFrame:
    """Received workbooks as ``(path, content)`` rows, the path being their id (FILE_NAME can repeat)."""
    return workbooks.select(F.lpad(F.col("WORKBOOK_ID").cast("string"), 19, "0").alias("path"),
                            F.col("CONTENT").alias("content"))


def decode_received(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (WORKBOOK_ID, sheet, row, cells) of the readable workbooks, and
    (WORKBOOK_ID, reason) of the others. Every workbook is decoded once, and one
    that breaks off half-way gives no rows at all."""
    decoded = workspace.cut_lineage(decode_workbooks(as_files(workbooks), report_unreadable=True))
    key = F.col("file").cast("bigint").alias("WORKBOOK_ID")
    readable, unreadable = split_readable(decoded)
    return readable.select(key, "sheet", "row", "cells"), unreadable.select(key, "reason")


def _typed(schema: str) -> list:
    """The columns of a sheet by ``schema``, without its key; workbook times are whole seconds."""
    out = []
    for field in StructType.fromDDL(schema).fields:
        if field.name != "index":
            value = typed_cell(F.col("cells"), field.name, field.dataType)
            is_time = isinstance(field.dataType, TimestampNTZType)
            out.append(round_to_second(value).alias(field.name) if is_time else value)
    return out


def task_rows(readable: DataFrame, first_index: int) -> DataFrame:
    """New task rows numbered from ``first_index`` by WORKBOOK_ID and place in the sheet.
    A blank row takes a number where a filled one follows it."""
    rows = readable.where(F.col("sheet") == TASK_SHEET)
    sizes = rows.groupBy("WORKBOOK_ID").agg((F.max("row") + 1).alias("rows"))
    starts = running_sums(sizes, [], [F.col("WORKBOOK_ID")], ["rows"]).select(
        "WORKBOOK_ID", (F.col("cum_rows") - F.col("rows") + first_index).alias("_start"))
    return rows.join(broadcast_if_small(starts), "WORKBOOK_ID").select(
        (F.col("_start") + F.col("row")).alias("index"), "WORKBOOK_ID", *_typed(schemas.TASK_LOG))


def restated_rates(readable: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rate rows of all workbooks with WORKBOOK_ID, RECEIVED_AT and their row in the sheet."""
    rows = readable.where(F.col("sheet") == RATE_SHEET).select("WORKBOOK_ID", "row", *_typed(schemas.TRANSLATOR_RATES))
    return rows.join(workbooks.select("WORKBOOK_ID", "RECEIVED_AT"), "WORKBOOK_ID")


class ReceivedLog:
    """A stored task log that received workbooks are appended to, each once.

    ``path/tasks`` holds the log's rows, with the WORKBOOK_ID they came from
    (null for the original rows), ``path/unreadable`` the workbooks set aside
    with their reason. A workbook listed in either is skipped on later runs.
    """

    def __init__(self, path: str):
        self.tasks_path = f"{path}/tasks"
        self.unreadable_path = f"{path}/unreadable"

    def create(self, task_log: DataFrame) -> None:
        """Store a copy of ``task_log`` to append to; an existing one is an error."""
        task_log.select("index", F.lit(None).cast("bigint").alias("WORKBOOK_ID"),
                        *[c for c in task_log.columns if c != "index"]).write.parquet(self.tasks_path)
        nothing = task_log.sparkSession.createDataFrame([], "WORKBOOK_ID BIGINT, reason STRING")
        nothing.write.parquet(self.unreadable_path)

    def tasks(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.tasks_path)

    def unreadable(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.unreadable_path)

    def append(self, workbooks: DataFrame) -> DataFrame:
        """Append the tasks of workbooks not seen before; returns the readable rows of these workbooks."""
        spark = workbooks.sparkSession
        seen = (self.tasks(spark).where(F.col("WORKBOOK_ID").isNotNull()).select("WORKBOOK_ID").distinct()
                .union(self.unreadable(spark).select("WORKBOOK_ID")))
        readable, unreadable = decode_received(workbooks.join(broadcast_if_small(seen), "WORKBOOK_ID", "left_anti"))
        last = self.tasks(spark).agg(F.max("index")).first()[0]
        rows = task_rows(readable, 0 if last is None else last + 1)
        rows.write.mode("append").parquet(self.tasks_path)
        unreadable.write.mode("append").parquet(self.unreadable_path)
        return readable
