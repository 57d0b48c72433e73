"""Where work piles up: tasks per workflow stage and day, and tasks that one
translator works on at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexistaff.functions.time import MICROS_PER_HOUR, micros_between
from lexistaff.operators.audits import latest_task_versions
from lexistaff.operators.curation import CURATED_TASKS_SQL_CTE
from lexistaff.operators.scan import running_sums
from lexistaff.schemas import STAGES


def stage_backlog_daily(task_log: DataFrame) -> DataFrame:
    """Per date and workflow stage: tasks that entered and left it, and those in it
    when the date ended; dates without a move have no row.

    A task moves through its filled stages in order of time (workflow order at
    equal times) and never leaves the last. Moves are counted per date and stage
    before the running total, which then sees no more rows than there are dates.
    """
    latest = latest_task_versions(task_log.select("index", "TASK_ID", *STAGES))
    stages = [F.struct(F.col(s).alias("at"), F.lit(i).alias("place"), F.lit(s).alias("stage"))
              for i, s in enumerate(STAGES)]
    path = latest.select(F.array_sort(F.filter(F.array(*stages), lambda s: s["at"].isNotNull())).alias("path"))
    steps = path.select("path", F.posexplode("path").alias("pos", "step"))
    next_at = F.try_element_at("path", F.col("pos") + 2)["at"]
    moves = steps.select(F.col("step.stage").alias("stage"), F.explode(F.array(
        F.struct(F.to_date("step.at").alias("date"), F.lit(1).alias("entered"), F.lit(0).alias("exited")),
        F.struct(F.to_date(next_at).alias("date"), F.lit(0).alias("entered"), F.lit(1).alias("exited")))).alias("m"))
    daily = (moves.where(F.col("m.date").isNotNull()).groupBy("m.date", "stage")
             .agg(F.sum("m.entered").alias("entered"), F.sum("m.exited").alias("exited")))
    so_far = Window.partitionBy("stage").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", "stage", "entered", "exited",
                        F.sum(F.col("entered") - F.col("exited")).over(so_far).alias("at_end"))


def peak_workload(tasks: DataFrame) -> DataFrame:
    """Per translator of ``tasks`` (worked on from WORKING until DELIVERED): how many,
    the most at one moment, when that was first reached, and the hours with any.

    Starts and ends are counted in order of time by a range-partitioned running
    total, so no two tasks are joined and a busy translator spreads over many
    partitions. At equal times ends come first. The busy time is the sum of the
    moments at which the count falls to 0 less those at which it leaves 0.
    """
    named = tasks.where(F.col("TRANSLATOR").isNotNull())
    events = named.select("TRANSLATOR", "index", F.explode(F.array(
        F.struct(F.col("WORKING").alias("at"), F.lit(1).cast("bigint").alias("change")),
        F.struct(F.col("DELIVERED").alias("at"), F.lit(-1).cast("bigint").alias("change")))).alias("e")
    ).select("TRANSLATOR", "index", "e.*")
    counted = running_sums(events, ["TRANSLATOR"], [F.col("at"), F.col("change"), F.col("index")], ["change"],
                           prefix="open_")
    is_open, change = F.col("open_change"), F.col("change")
    # decimals: a sum of microseconds since 1970 leaves the range of a bigint after a few thousand tasks
    moment = micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "at").cast("decimal(20,0)")
    busy = F.when((change == -1) & (is_open == 0), moment).when((change == 1) & (is_open == 1), -moment)
    return counted.groupBy("TRANSLATOR").agg(
        F.count_if(change == 1).alias("tasks"),
        F.min(F.struct((-is_open).alias("level"), F.col("at"))).alias("_peak"),
        F.sum(busy).alias("_busy"),
    ).select("TRANSLATOR", "tasks", (-F.col("_peak.level")).alias("peak_tasks"), F.col("_peak.at").alias("peak_start"),
             (F.col("_busy").cast("double") / MICROS_PER_HOUR).alias("busy_hours"))


_STAGE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT \"index\", '{s}' AS stage, {i} AS place, \"{s}\" AS moment FROM latest WHERE \"{s}\" IS NOT NULL"
    for i, s in enumerate(STAGES))

STAGE_BACKLOG_SQL = f"""
WITH latest AS (SELECT * FROM task_log
                QUALIFY TASK_ID IS NULL OR row_number() OVER (PARTITION BY TASK_ID ORDER BY "index" DESC) = 1),
steps AS (SELECT stage, moment, lead(moment) OVER (PARTITION BY "index" ORDER BY moment, place) AS next_at
          FROM ({_STAGE_ROWS_SQL})),
moves AS (SELECT CAST(moment AS DATE) AS date, stage, 1 AS entered, 0 AS exited FROM steps
          UNION ALL SELECT CAST(next_at AS DATE), stage, 0, 1 FROM steps WHERE next_at IS NOT NULL),
daily AS (SELECT date, stage, CAST(sum(entered) AS BIGINT) AS entered, CAST(sum(exited) AS BIGINT) AS exited
          FROM moves GROUP BY 1, 2)
SELECT *, CAST(sum(entered - exited) OVER (PARTITION BY stage ORDER BY date) AS BIGINT) AS at_end FROM daily
"""

PEAK_WORKLOAD_SQL = f"""
WITH {CURATED_TASKS_SQL_CTE},
changes AS (SELECT TRANSLATOR, moment, sum(change) AS change, sum(begun) AS begun FROM (
              SELECT TRANSLATOR, WORKING AS moment, 1 AS change, 1 AS begun FROM curated
              UNION ALL SELECT TRANSLATOR, DELIVERED, -1, 0 FROM curated)
            WHERE TRANSLATOR IS NOT NULL GROUP BY 1, 2),
levels AS (SELECT *, sum(change) OVER w AS level, lead(moment) OVER w AS until FROM changes
           WINDOW w AS (PARTITION BY TRANSLATOR ORDER BY moment))
SELECT TRANSLATOR, CAST(sum(begun) AS BIGINT) AS tasks, CAST(max(level) AS BIGINT) AS peak_tasks,
       arg_min(moment, (-level, moment)) AS peak_start,
       sum(CASE WHEN level > 0 THEN epoch_us(until) - epoch_us(moment) ELSE 0 END) / 3600000000.0 AS busy_hours
FROM levels GROUP BY TRANSLATOR
"""
