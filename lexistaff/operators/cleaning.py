"""Clean the raw task log: derive planned length, working time and punctuality,
and keep only the rows that can be trusted.

All steps are narrow (per row), so cleaning never shuffles, and Catalyst prunes
the scan to the columns a caller finally uses. The validity rules are written
null-safe (a missing duration or cost fails, a missing language passes), so
they run right after the scan rather than as Parquet predicates; nearly every
row group holds valid rows, so skipping row groups would gain little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.time import hours_between

# Columns of the raw log that cleaning drops, as the cleaning notebook drops them.
DROPPED_COLUMNS = (
    "PROJECT_ID", "PM", "TASK_ID", "ASSIGNED", "RECEIVED", "CLOSE", "HOURS", "HOURLY_RATE",
    "MANUFACTURER_SECTOR", "MANUFACTURER_INDUSTRY_GROUP", "MANUFACTURER_INDUSTRY",
    "MANUFACTURER_SUBINDUSTRY",
)

# Columns the cleaned table keeps from the raw log, in output order after ``index``.
KEPT_COLUMNS = (
    "TRANSLATOR", "START", "END", "TASK_TYPE", "SOURCE_LANG", "TARGET_LANG", "READY",
    "WORKING", "DELIVERED", "COST", "QUALITY_EVALUATION", "MANUFACTURER",
)

DERIVED_COLUMNS = ("TASK_LENGTH", "TRANSLATOR_WORKING_TIME", "ON_TIME")

PREPARED_COLUMNS = ("index", *KEPT_COLUMNS, *DERIVED_COLUMNS)

# Smallest planned length and working time, in hours, of a believable task (36 s).
MIN_HOURS = 0.01


def require_columns(df: DataFrame, names) -> None:
    """Fail loudly when an expected column is absent (Spark's drop would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names) -> DataFrame:
    """``df`` without ``names``; an unknown name is an error rather than ignored."""
    require_columns(df, names)
    return df.drop(*names)


def move_first(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name`` as its first column and the rest in their order."""
    require_columns(df, [name])
    return df.select(name, *[c for c in df.columns if c != name])


def with_task_measures(tasks: DataFrame) -> DataFrame:
    """Add TASK_LENGTH (END - START), TRANSLATOR_WORKING_TIME (DELIVERED - WORKING),
    both in signed hours, and ON_TIME (1 when delivered by the deadline, else 0)."""
    return tasks.select(
        "*",
        hours_between("START", "END").alias("TASK_LENGTH"),
        hours_between("WORKING", "DELIVERED").alias("TRANSLATOR_WORKING_TIME"),
        F.when(F.col("END") >= F.col("DELIVERED"), 1).otherwise(0).cast("int").alias("ON_TIME"),
    )


def rule_conditions(min_hours: float = MIN_HOURS) -> dict[str, Column]:
    """Each validity rule as a column that is true when the row passes it.

    A null duration or cost fails; NaN cost fails; a null language passes,
    because a pair with a missing side still counts as two languages.
    """
    cost = F.col("COST")
    return {
        "task_length": F.coalesce(F.col("TASK_LENGTH") > min_hours, F.lit(False)),
        "working_time": F.coalesce(F.col("TRANSLATOR_WORKING_TIME") > min_hours, F.lit(False)),
        "same_language": F.coalesce(F.col("SOURCE_LANG") != F.col("TARGET_LANG"), F.lit(True)),
        "cost": F.coalesce((cost > 0) & ~F.isnan(cost), F.lit(False)),
    }


def valid_condition(min_hours: float = MIN_HOURS) -> Column:
    """All validity rules together: true only for a row the cleaning keeps."""
    rules = list(rule_conditions(min_hours).values())
    cond = rules[0]
    for r in rules[1:]:
        cond = cond & r
    return cond


def cleaned_tasks(task_log: DataFrame, min_hours: float = MIN_HOURS) -> DataFrame:
    """Valid raw rows with every raw column plus the three derived ones.

    Analyses that need a dropped column (PM, HOURS, CLOSE, the industry levels)
    read it from the same row here instead of joining back by ``index``.
    """
    return with_task_measures(task_log).where(valid_condition(min_hours))


def prepare_tasks(task_log: DataFrame, min_hours: float = MIN_HOURS) -> DataFrame:
    """The cleaned task table: one row per valid raw row, nothing deduplicated."""
    require_columns(task_log, ("index", *DROPPED_COLUMNS, *KEPT_COLUMNS))
    return cleaned_tasks(task_log, min_hours).select(*PREPARED_COLUMNS)


def negative_length_tasks(task_log: DataFrame) -> DataFrame:
    """Rows whose deadline lies before their planned start (an audit before cleaning)."""
    return task_log.where(F.col("END") < F.col("START")).select(
        "index", "TASK_ID", "START", "END", hours_between("START", "END").alias("TASK_LENGTH")
    )


def cleaning_audit(task_log: DataFrame, min_hours: float = MIN_HOURS) -> DataFrame:
    """How many raw rows each validity rule rejects, plus the rows kept.

    One scan with a single partial aggregate; the five counts are then
    unpivoted into rows, so the job shuffles one row per task.
    """
    rules = rule_conditions(min_hours)
    measured = with_task_measures(task_log)
    counts = measured.agg(
        *[F.count_if(~cond).alias(name) for name, cond in rules.items()],
        F.count_if(valid_condition(min_hours)).alias("kept"),
        F.count(F.lit(1)).alias("total"),
    )
    names = [*rules.keys(), "kept"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(
        f"stack({len(names)}, {stacked}) AS (rule, rejected)", "total"
    ).select("rule", F.col("rejected").cast("bigint"), F.col("total").cast("bigint"))


# DuckDB text of the cleaned history, shared by the reference SQL of the
# queries that aggregate it.
CLEANED_TASKS_SQL = """
measured AS (
  SELECT *,
         (epoch_us("END") - epoch_us("START")) / 3600000000.0 AS TASK_LENGTH,
         (epoch_us(DELIVERED) - epoch_us(WORKING)) / 3600000000.0 AS TRANSLATOR_WORKING_TIME,
         CASE WHEN "END" >= DELIVERED THEN 1 ELSE 0 END AS ON_TIME
  FROM task_log),
cleaned AS (
  SELECT * FROM measured
  WHERE TASK_LENGTH > 0.01 AND TRANSLATOR_WORKING_TIME > 0.01
    AND COST > 0 AND NOT isnan(COST)
    AND coalesce(SOURCE_LANG <> TARGET_LANG, true))
"""

PREPARED_TASKS_SQL = f"""
WITH {CLEANED_TASKS_SQL}
SELECT "index", TRANSLATOR, "START", "END", TASK_TYPE, SOURCE_LANG, TARGET_LANG, READY,
       WORKING, DELIVERED, COST, QUALITY_EVALUATION, MANUFACTURER, TASK_LENGTH,
       TRANSLATOR_WORKING_TIME, CAST(ON_TIME AS INTEGER) AS ON_TIME
FROM cleaned
"""

NEGATIVE_LENGTH_SQL = """
SELECT "index", TASK_ID, "START", "END",
       (epoch_us("END") - epoch_us("START")) / 3600000000.0 AS TASK_LENGTH
FROM task_log WHERE "END" < "START"
"""

CLEANING_AUDIT_SQL = f"""
WITH {CLEANED_TASKS_SQL},
flags AS (
  SELECT coalesce(TASK_LENGTH > 0.01, false) AS ok_len,
         coalesce(TRANSLATOR_WORKING_TIME > 0.01, false) AS ok_wt,
         coalesce(SOURCE_LANG <> TARGET_LANG, true) AS ok_lang,
         coalesce(COST > 0 AND NOT isnan(COST), false) AS ok_cost
  FROM measured)
SELECT rule, CAST(rejected AS BIGINT) AS rejected, CAST(total AS BIGINT) AS total FROM (
  SELECT 'task_length' AS rule, count(*) FILTER (WHERE NOT ok_len) AS rejected, count(*) AS total FROM flags
  UNION ALL SELECT 'working_time', count(*) FILTER (WHERE NOT ok_wt), count(*) FROM flags
  UNION ALL SELECT 'same_language', count(*) FILTER (WHERE NOT ok_lang), count(*) FROM flags
  UNION ALL SELECT 'cost', count(*) FILTER (WHERE NOT ok_cost), count(*) FROM flags
  UNION ALL SELECT 'kept', count(*) FILTER (WHERE ok_len AND ok_wt AND ok_lang AND ok_cost), count(*) FROM flags)
"""
