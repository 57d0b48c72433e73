"""Jobs over the task history: cleaning, its audits and the reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lexistaff import workspace
from lexistaff.operators import cleaning, curation, demand, fair_scores, past_assignments, reports, sketches, stage_sequences, workload
from lexistaff.sources.tables import Tables

FORECAST_FROM = dt.date(2026, 9, 1)


def prepare_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Clean the task log and store it as the prepared-tasks table."""
    prepared = cleaning.prepare_tasks(Tables(spark, root).task_log)
    return workspace.store(prepared, workspace.output_dir(spark, "prepared_tasks"))


def negative_length_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows whose deadline lies before their planned start, with the (negative) planned length."""
    return cleaning.negative_length_tasks(Tables(spark, root).task_log)


def task_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many raw rows each validity rule of the cleaning rejects, and how many are kept."""
    return cleaning.cleaning_audit(Tables(spark, root).task_log)


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaned_tasks(Tables(spark, root).task_log)


def _curated(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curation.curated_tasks(t.task_log, t.translator_schedules, t.client_terms)


def curated_task_history(spark: SparkSession, root: str) -> DataFrame:
    """One valid row per task with corrected names, stored as the history to learn from."""
    return workspace.store(_curated(spark, root), workspace.output_dir(spark, "curated_tasks"))


def past_assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each past assignment kept its client's price and quality limits and the translator's shifts."""
    t = Tables(spark, root)
    return past_assignments.past_assignment_audit(_cleaned(spark, root), t.translator_schedules, t.client_terms)


def stage_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and workflow stage: tasks that entered and left, and those waiting at the day's end."""
    return workload.stage_backlog_daily(Tables(spark, root).task_log)


def translator_peak_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per translator: most tasks at one moment, when that was, and the hours with any task in work."""
    return workload.peak_workload(_curated(spark, root))


def fair_translator_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality and punctuality of every scheduled translator, a short record counting for little; stored as a table."""
    scores = fair_scores.fair_translator_scores(_curated(spark, root), Tables(spark, root).translator_schedules)
    return workspace.store(scores, workspace.output_dir(spark, "fair_scores"))


def late_stage_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Orders of workflow stages, skipped and swapped ones included, with the share of late deliveries."""
    t = Tables(spark, root)
    history = curation.curated_tasks(t.task_log, t.translator_schedules, t.client_terms, keep=["ASSIGNED", "RECEIVED", "CLOSE"])
    return stage_sequences.late_stage_sequences(history)


def pair_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected tasks per language pair and day for the four weeks from 2026-09-01 on, beside the actual ones."""
    return demand.pair_demand_forecast(_curated(spark, root), FORECAST_FROM)


def quality_by_task_type(spark: SparkSession, root: str) -> DataFrame:
    """Per task type over cleaned tasks: volume, mean quality and on-time share."""
    return reports.quality_by_task_type(_cleaned(spark, root))


def on_time_by_pm_team(spark: SparkSession, root: str) -> DataFrame:
    """Per project-management team and month: cleaned tasks and their on-time share."""
    return reports.on_time_by_pm_team(_cleaned(spark, root))


def client_margin_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per client and month: hours billed at the client's selling price against the tasks' cost."""
    return reports.client_margin_monthly(_cleaned(spark, root), Tables(spark, root).client_terms)


def monthly_task_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per directed language pair and month: cleaned tasks, working time and cost."""
    return reports.monthly_task_volume(_cleaned(spark, root))


def client_sector_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned task count and cost rolled up through the four client industry levels, with subtotals."""
    return reports.client_sector_rollup(_cleaned(spark, root))


def translator_weekly_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled translator and week: hours worked against the hours their shifts offer."""
    return reports.translator_weekly_utilization(_cleaned(spark, root), Tables(spark, root).translator_schedules)


def pair_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per language pair: task demand against rated, scheduled translator supply."""
    t = Tables(spark, root)
    return reports.pair_supply_demand(_cleaned(spark, root), t.translator_rates, t.translator_schedules)


def approx_distinct_translators_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Distinct translators per client. A client has at most a few thousand
    translators, so the count is exact from deduplicated pairs (see
    ``sketches.distinct_per_group``) rather than a sketch, whose register
    collisions miss whole translators in small groups."""
    return sketches.distinct_per_group(Tables(spark, root).task_log, "MANUFACTURER", "TRANSLATOR",
                                       name="translators")


def approx_working_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of working time per task type."""
    return sketches.approx_quantiles(_cleaned(spark, root), "TASK_TYPE", "TRANSLATOR_WORKING_TIME")


def approx_busiest_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients holding at least one percent of the task rows."""
    return sketches.heavy_hitters(Tables(spark, root).task_log, "MANUFACTURER", 0.01)
