"""The corrected task history: one valid row per task, names spelled as in the
schedules and client terms. Statistics and models learn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.audits import latest_task_versions, name_variants
from lexistaff.operators.cleaning import CLEANED_TASKS_SQL, PREPARED_COLUMNS, cleaned_tasks
from lexistaff.operators.matching import broadcast_if_small

CURATED_COLUMNS = ("index", "TASK_ID", *PREPARED_COLUMNS[1:])


def correct_names(rows: DataFrame, column: str, variants: DataFrame) -> DataFrame:
    """``rows`` with the spellings listed in ``variants`` (written, right, ...)
    replaced in ``column``; every other value stays."""
    written, right = variants.columns[:2]
    fixes = variants.select(F.col(written).alias("_written"), F.col(right).alias("_right"))
    joined = rows.join(broadcast_if_small(fixes), F.col(column) == F.col("_written"), "left")
    return joined.select(*[F.coalesce("_right", c).alias(c) if c == column else c for c in rows.columns])


def curated_tasks(task_log: DataFrame, schedules: DataFrame, clients: DataFrame, *, keep=()) -> DataFrame:
    """The latest version of each task, if it is valid, with corrected names and the raw columns ``keep``.

    An invalid latest version removes the task: an older one never takes its
    place. Variants are sought among the names alone, so the rows themselves
    only meet two small lists of corrections."""
    valid = cleaned_tasks(latest_task_versions(task_log)).select(*CURATED_COLUMNS, *keep)
    named = correct_names(valid, "TRANSLATOR", name_variants(task_log, "TRANSLATOR", schedules, "NAME"))
    return correct_names(named, "MANUFACTURER", name_variants(task_log, "MANUFACTURER", clients, "CLIENT_NAME"))


def _corrected_sql(column: str, table: str, name: str) -> str:
    key = r"lower(regexp_replace({}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))"
    return f"""CASE WHEN {column} IN (SELECT {name} FROM {table} WHERE {name} IS NOT NULL) THEN {column}
       ELSE coalesce((SELECT min(n.{name}) FROM {table} n WHERE {key.format("n." + name)} = {key.format("c." + column)}),
                     {column}) END AS {column}"""


CURATED_TASKS_SQL_CTE = f"""
latest AS (SELECT * FROM task_log
           QUALIFY TASK_ID IS NULL OR row_number() OVER (PARTITION BY TASK_ID ORDER BY "index" DESC) = 1),
{CLEANED_TASKS_SQL.replace("FROM task_log", "FROM latest")},
curated AS (
  SELECT "index", TASK_ID, {_corrected_sql("TRANSLATOR", "translator_schedules", "NAME")},
         "START", "END", TASK_TYPE, SOURCE_LANG, TARGET_LANG, READY, WORKING, DELIVERED, COST, QUALITY_EVALUATION,
         {_corrected_sql("MANUFACTURER", "client_terms", "CLIENT_NAME")},
         TASK_LENGTH, TRANSLATOR_WORKING_TIME, CAST(ON_TIME AS INTEGER) AS ON_TIME
  FROM cleaned c)
"""

CURATED_TASKS_SQL = f"WITH {CURATED_TASKS_SQL_CTE} SELECT * FROM curated"
