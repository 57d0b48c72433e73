"""Jobs behind the dashboard: grid filters, facets, selection, chart series and
the bug-report form checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistaff import workspace
from lexistaff.operators import audits, cleaning, facet_index, forms, grid, paging, series
from lexistaff.sources.tables import Tables


def filter_columns(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose translator contains 'ou', type contains 'trans' and cost is 100-500."""
    filters = {"TRANSLATOR": "ou", "TASK_TYPE": "trans", "COST": (100, 500)}
    return grid.filter_columns(Tables(spark, root).task_log, filters,
                               ["index", "TRANSLATOR", "TASK_TYPE", "COST"])


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Facets TASK_TYPE, TARGET_LANG, PM under filters type~'edit', target~'spanish'."""
    return grid.facet_counts(Tables(spark, root).task_log, ["TASK_TYPE", "TARGET_LANG", "PM"],
                             {"TASK_TYPE": "edit", "TARGET_LANG": "spanish"})


def facets_from_index(spark: SparkSession, root: str) -> DataFrame:
    """The facets of three saved views of the task grid, all answered from one summary of the log."""
    facets = ["TASK_TYPE", "TARGET_LANG", "PM"]
    summary = facet_index.facet_index(Tables(spark, root).task_log, [*facets, "QUALITY_EVALUATION"])
    summary = workspace.store(summary, workspace.output_dir(spark, "facet_index"))
    views = {"all": {}, "spanish edits": {"TASK_TYPE": "edit", "TARGET_LANG": "spanish"},
             "good translations": {"TASK_TYPE": "trans", "QUALITY_EVALUATION": (8, 10)}}
    counts = [facet_index.indexed_facet_counts(summary, facets, filters).select(F.lit(name).alias("view_name"), "*")
              for name, filters in views.items()]
    return reduce(DataFrame.unionByName, counts)


def selection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Proof-reading tasks, with those of quality 9.5 or more selected."""
    return grid.selection_summary(Tables(spark, root).task_log, {"TASK_TYPE": "proof"},
                                  F.col("QUALITY_EVALUATION") >= 9.5)


def selected_keys_summary(spark: SparkSession, root: str) -> DataFrame:
    """Translation tasks, ticked where they are among the 50 of best quality or the
    first or last log row of a repeated task id."""
    log = Tables(spark, root).task_log
    repeated = audits.duplicate_task_audit(log).where(F.col("TASK_ID").isNotNull())
    ticked = (paging.top_quality_tasks(log).select("index")
              .union(repeated.select(F.explode(F.array("first_index", "last_index")))))
    return grid.selection_summary(log, {"TASK_TYPE": "trans"}, ticked)


def trailing_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily traffic series from 30 days before 2026-06-30 onwards, the chart's trailing window."""
    return series.trailing_days(Tables(spark, root).traffic_daily, "2026-06-30", 30)


def stack_series(spark: SparkSession, root: str) -> DataFrame:
    """Mobile and desktop visitors per day stacked for an area chart, with each band's bounds and a day label."""
    return series.stack_series(Tables(spark, root).traffic_daily)


def daily_task_series(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tasks started per calendar day, split into on-time and late deliveries."""
    return series.daily_task_series(cleaning.cleaned_tasks(Tables(spark, root).task_log))


def validate_report_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Every issue report checked against the form's title and description length rules, with the messages it breaks."""
    return forms.validate_report_lengths(Tables(spark, root).issue_reports)
