"""Audit jobs: current status, duplicates, feed reconciliation and name checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistaff.operators import audits, name_matching
from lexistaff.operators.requests import parse_request_bodies
from lexistaff.sources.tables import Tables


def task_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Each task's current workflow stage and its time, from the task's latest log row."""
    return audits.task_current_status(Tables(spark, root).task_log)


def duplicate_task_audit(spark: SparkSession, root: str) -> DataFrame:
    """Task ids with more than one log row: how many copies, how many distinct contents, first and last index."""
    return audits.duplicate_task_audit(Tables(spark, root).task_log)


def event_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Status events whose time disagrees with the log's time for that stage, or whose task or stage time is missing."""
    t = Tables(spark, root)
    return audits.event_log_reconciliation(t.status_events, t.task_log)


def unscheduled_task_translators(spark: SparkSession, root: str) -> DataFrame:
    """Translator names in the task history that match no schedule name exactly, with their task counts."""
    t = Tables(spark, root)
    return audits.unmatched_names(t.task_log, "TRANSLATOR", t.translator_schedules, "NAME")


def unknown_client_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Client names in the task history without a client terms row, with their task counts."""
    t = Tables(spark, root)
    return audits.unmatched_names(t.task_log, "MANUFACTURER", t.client_terms, "CLIENT_NAME")


def translator_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """History names that match a schedule name only after trimming and ignoring case: spellings to fix."""
    t = Tables(spark, root)
    return audits.translator_name_variants(t.task_log, t.translator_schedules)


def name_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Known translators and clients up to two edits away from the names that tasks, rates and requests
    use for them, with how often each spelling is used."""
    t = Tables(spark, root)

    def named(table: DataFrame, kind: str, column: str, name: str) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), F.col(column).alias(name))

    used = [named(t.task_log, "translator", "TRANSLATOR", "name"), named(t.translator_rates, "translator", "TRANSLATOR", "name"),
            named(t.task_log, "client", "MANUFACTURER", "name"), named(parse_request_bodies(t.task_requests), "client", "MANUFACTURER", "name")]
    known = named(t.translator_schedules, "translator", "NAME", "known_name").union(named(t.client_terms, "client", "CLIENT_NAME", "known_name"))
    return name_matching.name_corrections(reduce(DataFrame.union, used), known)
