"""Jobs that store, export or describe the four agency sheets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexistaff import workspace
from lexistaff.operators import audits, layout
from lexistaff.schemas import AGENCY_SHEETS
from lexistaff.sources import catalog, csv_export, json_records
from lexistaff.sources.tables import Tables, read_table


# DuckDB text of what publish_tables and export_csv_tables report: every row
# of each sheet is stored.
PUBLISHED_ROW_COUNTS_SQL = """
SELECT 'task_log' AS table_name, count(*) AS row_count FROM task_log
UNION ALL SELECT 'translator_schedules', count(*) FROM translator_schedules
UNION ALL SELECT 'client_terms', count(*) FROM client_terms
UNION ALL SELECT 'translator_rates', count(*) FROM translator_rates
"""

EXPORTED_ROW_COUNTS_SQL = """
SELECT 'task_log' AS table_name, count(*) AS rows_written FROM task_log
UNION ALL SELECT 'translator_schedules', count(*) FROM translator_schedules
UNION ALL SELECT 'client_terms', count(*) FROM client_terms
UNION ALL SELECT 'translator_rates', count(*) FROM translator_rates
"""


def _sheets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in AGENCY_SHEETS}


def publish_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Publish the four sheets into the catalog database ``database``, which must not
    hold them yet. Without a name, a new one under the shared folder is used."""
    location = None if database else workspace.output_dir(spark, "catalog")
    database = database or f"agency_{uuid.uuid4().hex[:12]}"
    return catalog.publish_tables(spark, _sheets(spark, root), database, location)


def task_feed_coverage(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Store the task log and the status feed side by side, split by task, and compare them
    task by task. Later jobs on tasks can join the stored tables in the same way."""
    location = None if database else workspace.output_dir(spark, "task_tables")
    database = database or f"tasks_{uuid.uuid4().hex[:12]}"
    tables = {name: read_table(spark, root, name) for name in ("task_log", "status_events")}
    stored = catalog.publish_bucketed(spark, tables, "TASK_ID", database, location)
    return audits.feed_coverage(stored["task_log"], stored["status_events"])


def export_csv_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the four sheets as CSV folders and report the rows written."""
    return csv_export.export_tables(spark, _sheets(spark, root), workspace.output_dir(spark, "csv_export"))


def tasks_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Every raw task row as one JSON object, written as JSON-lines files."""
    records = json_records.to_json_records(Tables(spark, root).task_log)
    path = workspace.output_dir(spark, "tasks_json")
    json_records.write_json_lines(records, path)
    return json_records.read_json_lines(spark, path)


def table_layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and filled-value counts of each agency table."""
    return layout.table_layout(_sheets(spark, root))
