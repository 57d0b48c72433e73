"""Jobs over workbooks received from offices: the growing task log, the history of
rates and the information sheet on every translator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistaff import schemas, workspace
from lexistaff.operators import matching, rates, requests, shortlist
from lexistaff.operators.audits import name_variants
from lexistaff.operators.cleaning import drop_columns
from lexistaff.operators.curation import correct_names, curated_tasks
from lexistaff.operators import rate_history as periods
from lexistaff.sources import received, workbooks
from lexistaff.sources.tables import Tables

STATISTICS = ("task_count", "mean_quality", "on_time_share", "mean_working_time", "total_cost")


def ingest_workbook_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Store every agency sheet of the received workbooks as a typed table and report workbooks and rows per table."""
    files = received.as_files(Tables(spark, root).office_workbooks)
    return workbooks.ingest_workbooks(spark, files, workspace.output_dir(spark, "ingested_workbooks"), schemas.TABLES)


def workbook_sheet_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet and header of the received workbooks: how many fill the column, and its filled cells."""
    files = received.as_files(Tables(spark, root).office_workbooks)
    decoded = workspace.cut_lineage(workbooks.decode_workbooks(files, report_unreadable=True))
    return workbooks.list_sheets(workbooks.split_readable(decoded)[0])


def append_office_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Append the tasks of all received workbooks to a stored copy of the task log; returns the new rows."""
    t = Tables(spark, root)
    log = received.ReceivedLog(workspace.output_dir(spark, "received_log"))
    log.create(t.task_log)
    log.append(t.office_workbooks)
    return log.tasks(spark).where(F.col("WORKBOOK_ID").isNotNull())


def rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Each translator's rates per language pair with the time from and until which they held, stored as a table."""
    t = Tables(spark, root)
    readable, _ = received.decode_received(t.office_workbooks)
    history = periods.rate_history(t.translator_rates, received.restated_rates(readable, t.office_workbooks))
    return workspace.store(history, workspace.output_dir(spark, "rate_history"))


def tasks_at_rate_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Every task of the log, received ones included, with the rate agreed with its translator
    on the day it started and the cost at that rate; stored as a table."""
    t = Tables(spark, root)
    base = workspace.output_dir(spark, "tasks_at_rate_of_day")
    tasks, readable = _with_received_tasks(t, f"{base}/log")
    history = periods.rate_history(t.translator_rates, received.restated_rates(readable, t.office_workbooks))
    return workspace.store(periods.at_rate_of_day(tasks, history), f"{base}/priced")


def _with_received_tasks(t: Tables, path: str) -> tuple[DataFrame, DataFrame]:
    """A copy of the task log at ``path`` with the tasks of all received workbooks, and the readable rows of these."""
    log = received.ReceivedLog(path)
    log.create(t.task_log)
    readable = log.append(t.office_workbooks)
    return drop_columns(log.tasks(t.spark), ["WORKBOOK_ID"]), readable


def staff_received_requests(spark: SparkSession, root: str) -> DataFrame:
    """Shortlist three translators for each received request, by names, rates and records brought up to date.

    Stores under one new folder the extended log with the workbooks it could not read, the
    requests set aside with their errors (``quarantine``) and the shortlists. A valid request
    that nobody can take gives one row of rank 0. The given tables stay as they are."""
    t = Tables(spark, root)
    base = workspace.output_dir(spark, "staffed_requests")
    tasks, readable = _with_received_tasks(t, f"{base}/log")
    history = workspace.store(curated_tasks(tasks, t.translator_schedules, t.client_terms), f"{base}/history")
    rates_now = (periods.rate_history(t.translator_rates, received.restated_rates(readable, t.office_workbooks))
                 .where("valid_to IS NULL").select(*periods.RATE_KEY, "HOURLY_RATE", F.lit(0).alias("index")))
    parsed = requests.parse_request_bodies(t.task_requests)
    named = correct_names(parsed, "MANUFACTURER", name_variants(parsed, "MANUFACTURER", t.client_terms, "CLIENT_NAME"))
    checked = workspace.store(requests.validate_parsed(named, t.client_terms), f"{base}/checked")
    workspace.store(checked.where("NOT valid"), f"{base}/quarantine")
    valid = checked.where("valid").select("REQUEST_ID", "MANUFACTURER", "SOURCE_LANG", "TARGET_LANG", "START", "END", "HOURS")
    ranked = shortlist.ranked_candidates(
        shortlist.history_scored(matching.candidates(rates_now, t.translator_schedules), matching.translator_stats(history)))
    found = shortlist.shortlist(valid, ranked, t.client_terms, 3).select(*matching.RECOMMENDED_COLUMNS)
    every = valid.select("REQUEST_ID").join(found, "REQUEST_ID", "left").withColumn("rank", F.coalesce("rank", F.lit(0)))
    return workspace.store(every, f"{base}/shortlists")


def refresh_translator_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Every schedule row with the translator's current rates and track record, after
    the received workbooks are taken in.

    Stores the extended log, the curated history and the sheet under one new
    folder; the given tables stay as they are."""
    t = Tables(spark, root)
    base = workspace.output_dir(spark, "translator_sheet")
    extended, readable = _with_received_tasks(t, f"{base}/log")
    history = workspace.store(curated_tasks(extended, t.translator_schedules, t.client_terms), f"{base}/history")
    stats = matching.translator_stats(history).withColumnRenamed("TRANSLATOR", "_worked")
    restated = received.restated_rates(readable, t.office_workbooks)
    maps = periods.current_rate_maps(periods.rate_history(t.translator_rates, restated)).withColumnRenamed(
        "TRANSLATOR", "_rated")
    joined = (t.translator_schedules.join(maps, F.col("NAME") == F.col("_rated"), "left")
              .join(stats, F.col("NAME") == F.col("_worked"), "left"))
    sheet = joined.select(*rates.SCHEDULE_COLUMNS, "RATES", F.coalesce("task_count", F.lit(0)).alias("task_count"),
                          *STATISTICS[1:])
    return workspace.store(sheet, f"{base}/sheet")
