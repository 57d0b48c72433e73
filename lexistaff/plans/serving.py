"""Jobs behind the tables' HTTP pages and the data grid: pages, counts, top-k,
whole-table sorts and numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexistaff.operators import paging
from lexistaff.sources.tables import Tables


def page_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Page 40 of the raw task log, 200 rows a page, by START ascending."""
    return paging.paginate(Tables(spark, root).task_log, page=40, per_page=200, sort_by="START")


def page_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 of the schedules, 50 a page, by NAME descending."""
    return paging.paginate(Tables(spark, root).translator_schedules, page=2, per_page=50,
                           sort_by="NAME", ascending=False)


def page_clients(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 of the client terms, 200 a page, by selling price ascending."""
    return paging.paginate(Tables(spark, root).client_terms, page=1, per_page=200,
                           sort_by="SELLING_HOURLY_PRICE")


def page_rates(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 of the rate rows, 100 a page, by hourly rate descending."""
    return paging.paginate(Tables(spark, root).translator_rates, page=3, per_page=100,
                           sort_by="HOURLY_RATE", ascending=False)


def page_tasks_last(spark: SparkSession, root: str) -> DataFrame:
    """The last page of the task log by cost descending, 100 rows a page."""
    tasks = Tables(spark, root).task_log.select("index", "TASK_ID", "COST")
    total = tasks.count()
    last = max(1, (total + 99) // 100)
    return paging.paginate(tasks, page=last, per_page=100, sort_by="COST", ascending=False)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the four agency tables, as every page reports."""
    t = Tables(spark, root)
    return paging.row_counts({
        "task_log": t.task_log, "translator_schedules": t.translator_schedules,
        "client_terms": t.client_terms, "translator_rates": t.translator_rates,
    })


def top_quality_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The 50 raw task rows of highest quality evaluation, ties by index."""
    return paging.top_quality_tasks(Tables(spark, root).task_log, k=50)


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the task log in source order, with their identifying columns."""
    return paging.head_rows(Tables(spark, root).task_log, 10,
                            ["index", "TASK_ID", "START", "END", "TRANSLATOR", "MANUFACTURER"])


def sort_rows_natural(spark: SparkSession, root: str) -> DataFrame:
    """The whole task log by PROJECT_ID (natural), START descending, index."""
    tasks = Tables(spark, root).task_log.select("index", "PROJECT_ID", "START")
    out = paging.sort_rows(tasks, [("PROJECT_ID", True), ("START", False), ("index", True)],
                           natural=("PROJECT_ID",))
    return out.select("position", "index", "PROJECT_ID", "START")


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """A gapless 0-based position for every task row by start, task id and index."""
    return paging.task_row_numbers(Tables(spark, root).task_log)
