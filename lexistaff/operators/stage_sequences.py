"""Orders of workflow stages and how often tasks that pass them are delivered late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.curation import CURATED_TASKS_SQL_CTE
from lexistaff.schemas import STAGES


def late_stage_sequences(history: DataFrame, stages=STAGES) -> DataFrame:
    """Every sequence of two or more stages that a task passes, skipped stages in between
    allowed: the tasks that contain it and the share of them delivered late.

    A task passes the stages that have a time, by time, ties in the order of ``stages``.
    Tasks with the same path are counted together first. Few paths exist whatever the
    number of tasks, so their sequences are listed after that count."""
    times = F.array(*[F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("at"), F.lit(i).alias("place"), F.lit(s).alias("stage")))
                      for i, s in enumerate(stages)])
    path = F.transform(F.array_sort(F.filter(times, lambda t: t.isNotNull())), lambda t: t["stage"])
    paths = history.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("ON_TIME") == 0).alias("late"))
    # the subsequences of a path: each stage doubles them, left out or put last
    start = F.array(F.array().cast("array<string>"))
    parts = F.aggregate("path", start, lambda found, stage: F.concat(found, F.transform(found, lambda s: F.array_append(s, stage))))
    longer = F.filter(parts, lambda s: F.size(s) >= 2)
    return (paths.select(F.explode(longer).alias("steps"), "tasks", "late").groupBy(F.array_join("steps", ">").alias("sequence"))
            .agg(F.sum("tasks").alias("tasks"), F.sum("late").alias("late"))
            .select("sequence", "tasks", (F.col("late") / F.col("tasks")).alias("late_share")))


_PLACES = ", ".join(f"CASE WHEN t.\"{s}\" IS NOT NULL THEN {{'at': t.\"{s}\", 'place': {i}, 'stage': '{s}'}} END" for i, s in enumerate(STAGES))

LATE_STAGE_SEQUENCES_SQL = f"""
WITH {CURATED_TASKS_SQL_CTE},
paths AS (SELECT c."index" AS task, ON_TIME, list_sort(list_filter([{_PLACES}], lambda x: x IS NOT NULL)) AS path
          FROM curated c JOIN task_log t ON t."index" = c."index"),
contained AS (SELECT task, ON_TIME, list_filter(path, lambda x, i: (mask >> (i - 1)) % 2 = 1) AS steps
              FROM paths, range({2 ** len(STAGES)}) m(mask) WHERE mask < (1 << len(path)))
SELECT array_to_string(list_transform(steps, lambda x: x.stage), '>') AS sequence, count(*) AS tasks,
       avg(CASE WHEN ON_TIME = 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM contained WHERE len(steps) >= 2 GROUP BY 1
"""
