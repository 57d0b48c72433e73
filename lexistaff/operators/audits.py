"""Data-quality audits of the task log, the status feed and the name lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.text import trim_whitespace
from lexistaff.operators.matching import broadcast_if_small
from lexistaff.schemas import STAGES


def latest_rows(df: DataFrame, key: str, columns, order: str = "index") -> DataFrame:
    """Per ``key`` (null its own group), the listed columns of the row with the
    greatest ``order``; a grouped ``max_by`` combines map-side."""
    picked = F.max_by(F.struct(*columns), F.col(order)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, "_row.*")


def current_stage(stage_cols=STAGES) -> tuple[Column, Column]:
    """Name and time of the last workflow stage with a timestamp."""
    name, time = None, None
    for stage in reversed(stage_cols):
        hit = F.col(stage).isNotNull()
        name = F.when(hit, F.lit(stage)) if name is None else name.when(hit, F.lit(stage))
    time = F.coalesce(*[F.col(s) for s in reversed(stage_cols)])
    return name, time


def latest_task_versions(task_log: DataFrame) -> DataFrame:
    """``task_log`` without superseded rows: of the rows sharing a TASK_ID only the
    one with the greatest index stays; a row without TASK_ID is a task of its own.

    Only ids are grouped over the whole log. The few repeated ones then meet the
    log in one (broadcast, if small) join, so whole rows need no shuffle."""
    repeated = (task_log.where(F.col("TASK_ID").isNotNull()).groupBy(F.col("TASK_ID").alias("_id"))
                .agg(F.max("index").alias("_last"), F.count(F.lit(1)).alias("_copies"))
                .where("_copies > 1").drop("_copies"))
    joined = task_log.join(broadcast_if_small(repeated), F.col("TASK_ID") == F.col("_id"), "left")
    return joined.where(F.col("_last").isNull() | (F.col("index") == F.col("_last"))).select(*task_log.columns)


def task_current_status(task_log: DataFrame) -> DataFrame:
    latest = latest_rows(task_log, "TASK_ID", ["index", *STAGES])
    status, when = current_stage()
    return latest.select("TASK_ID", "index", status.alias("STATUS"), when.alias("STATUS_TIME"))


def duplicate_task_audit(task_log: DataFrame) -> DataFrame:
    """Task ids with several rows: copies, distinct contents (ignoring index;
    nulls and NaNs compare equal) and the first and last index.

    Only the ids are counted over the whole log; contents are compared for
    the rows of repeated ids alone."""
    repeated = task_log.groupBy(F.col("TASK_ID").alias("_id")).count().where("count > 1").select("_id")
    rows = task_log.join(broadcast_if_small(repeated), F.col("TASK_ID").eqNullSafe(F.col("_id")), "left_semi")
    content = F.struct(*[c for c in task_log.columns if c != "index"])
    return rows.groupBy("TASK_ID").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(content).alias("versions"),
        F.min("index").alias("first_index"), F.max("index").alias("last_index"))


def event_log_reconciliation(events: DataFrame, task_log: DataFrame) -> DataFrame:
    """Status events whose time disagrees with the latest log row of their task."""
    distinct_events = events.dropDuplicates(["EVENT_ID"])
    latest = latest_rows(task_log, "TASK_ID", list(STAGES)).withColumn("_found", F.lit(True))
    joined = distinct_events.join(latest, "TASK_ID", "left")
    log_time = F.when(F.col("STATUS") == STAGES[0], F.col(STAGES[0]))
    for stage in STAGES[1:]:
        log_time = log_time.when(F.col("STATUS") == stage, F.col(stage))
    reason = (F.when(F.col("_found").isNull(), F.lit("no_task"))
              .when(F.col("_log_time").isNull(), F.lit("no_log_time"))
              .when(F.col("_log_time") != F.col("EVENT_TIME"), F.lit("time_differs")))
    return (joined.withColumn("_log_time", log_time).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("EVENT_ID", "TASK_ID", "STATUS", "EVENT_TIME", F.col("_log_time").alias("log_time"), "reason"))


def unmatched_names(task_log: DataFrame, column: str, names: DataFrame, name_col: str) -> DataFrame:
    """Non-null values of ``column`` with no exact match in ``names``, with row counts.

    Counting first shrinks the log to one row per name before the anti join.
    """
    counts = task_log.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("task_rows"))
    known = names.select(F.col(name_col).alias("_known")).where("_known IS NOT NULL").distinct()
    return counts.join(known, counts[column] == known["_known"], "left_anti")


def name_key(col: str) -> Column:
    """Spelling-blind key: trimmed of white space and lower-cased."""
    return F.lower(trim_whitespace(col))


def name_variants(task_log: DataFrame, column: str, names: DataFrame, name_col: str) -> DataFrame:
    """Values of ``column`` that match a name of ``names`` only after trimming and
    lower-casing, with the name they should read (the smallest, if several) and
    their row counts."""
    unmatched = unmatched_names(task_log, column, names, name_col)
    keyed = (names.where(F.col(name_col).isNotNull()).groupBy(name_key(name_col).alias("_key"))
             .agg(F.min(name_col).alias(name_col)))
    return unmatched.join(keyed, name_key(column) == keyed["_key"]).select(column, name_col, "task_rows")


def translator_name_variants(task_log: DataFrame, schedules: DataFrame) -> DataFrame:
    """Spellings of translators in the task log that should read as a schedule name."""
    return name_variants(task_log, "TRANSLATOR", schedules, "NAME")


def feed_coverage(task_log: DataFrame, events: DataFrame) -> DataFrame:
    """Per task of the log: its log rows, its distinct events, and how many stages have a
    time in the log but no event. Tables bucketed by TASK_ID need no shuffle for this."""
    logged = task_log.where(F.col("TASK_ID").isNotNull()).groupBy("TASK_ID").agg(
        F.count("*").alias("log_rows"), *[(F.count(s) > 0).alias(f"_log_{s}") for s in STAGES])
    reported = events.groupBy("TASK_ID").agg(
        F.count_distinct("EVENT_ID").alias("events"), F.collect_set("STATUS").alias("_seen"))
    both = logged.join(reported, "TASK_ID", "left")
    missing = [(F.col(f"_log_{s}") & ~F.coalesce(F.array_contains("_seen", s), F.lit(False))).cast("bigint") for s in STAGES]
    return both.select("TASK_ID", "log_rows", F.coalesce("events", F.lit(0)).alias("events"), sum(missing[1:], missing[0]).alias("unreported_stages"))


def latest_task_rows(task_log: DataFrame) -> DataFrame:
    """The current task table: per TASK_ID, the row with the greatest index."""
    others = [c for c in task_log.columns if c != "TASK_ID"]
    return latest_rows(task_log, "TASK_ID", others).select("TASK_ID", *others)


_STAGE_CASE = " ".join(f"WHEN '{s}' THEN l.\"{s}\"" for s in STAGES)

TASK_CURRENT_STATUS_SQL = """
WITH latest AS (SELECT TASK_ID, arg_max({'i': "index", 'a': ASSIGNED, 'r': READY, 'w': WORKING, 'd': DELIVERED,
                                         'v': RECEIVED, 'c': "CLOSE"}, "index") AS l
                FROM task_log GROUP BY TASK_ID)
SELECT TASK_ID, l.i AS "index",
       CASE WHEN l.c IS NOT NULL THEN 'CLOSE' WHEN l.v IS NOT NULL THEN 'RECEIVED' WHEN l.d IS NOT NULL THEN 'DELIVERED'
            WHEN l.w IS NOT NULL THEN 'WORKING' WHEN l.r IS NOT NULL THEN 'READY' WHEN l.a IS NOT NULL THEN 'ASSIGNED' END
         AS STATUS,
       coalesce(l.c, l.v, l.d, l.w, l.r, l.a) AS STATUS_TIME
FROM latest
"""

DUPLICATE_TASK_AUDIT_SQL = """
SELECT TASK_ID, count(*) AS copies,
       count(DISTINCT {'a': PROJECT_ID, 'b': PM, 'c': "START", 'd': "END", 'e': TASK_TYPE, 'f': SOURCE_LANG,
                       'g': TARGET_LANG, 'h': TRANSLATOR, 'i': ASSIGNED, 'j': READY, 'k': WORKING, 'l': DELIVERED,
                       'm': RECEIVED, 'n': "CLOSE", 'o': "HOURS", 'p': HOURLY_RATE, 'q': COST,
                       'r': QUALITY_EVALUATION, 's': MANUFACTURER, 't': MANUFACTURER_SECTOR,
                       'u': MANUFACTURER_INDUSTRY_GROUP, 'v': MANUFACTURER_INDUSTRY,
                       'w': MANUFACTURER_SUBINDUSTRY}) AS versions,
       min("index") AS first_index, max("index") AS last_index
FROM task_log GROUP BY TASK_ID HAVING count(*) > 1
"""

EVENT_LOG_RECONCILIATION_SQL = """
WITH ev AS (SELECT DISTINCT ON (EVENT_ID) * FROM status_events ORDER BY EVENT_ID),
latest AS (SELECT TASK_ID, arg_max({'ASSIGNED': ASSIGNED, 'READY': READY, 'WORKING': WORKING,
                                   'DELIVERED': DELIVERED, 'RECEIVED': RECEIVED, 'CLOSE': "CLOSE"}, "index") AS l
           FROM task_log GROUP BY TASK_ID),
j AS (SELECT e.*, lt.TASK_ID IS NOT NULL AS found,
             CASE e.STATUS WHEN 'ASSIGNED' THEN lt.l.ASSIGNED WHEN 'READY' THEN lt.l.READY
                           WHEN 'WORKING' THEN lt.l.WORKING WHEN 'DELIVERED' THEN lt.l.DELIVERED
                           WHEN 'RECEIVED' THEN lt.l.RECEIVED WHEN 'CLOSE' THEN lt.l."CLOSE" END AS log_time
      FROM ev e LEFT JOIN latest lt ON lt.TASK_ID = e.TASK_ID)
SELECT EVENT_ID, TASK_ID, STATUS, EVENT_TIME, log_time,
       CASE WHEN NOT found THEN 'no_task' WHEN log_time IS NULL THEN 'no_log_time' ELSE 'time_differs' END AS reason
FROM j WHERE NOT found OR log_time IS NULL OR log_time <> EVENT_TIME
"""

FEED_COVERAGE_SQL = f"""
WITH logged AS (SELECT TASK_ID, count(*) AS log_rows,
                       list_filter([{", ".join(f"CASE WHEN count(\"{s}\") > 0 THEN '{s}' END" for s in STAGES)}], lambda s: s IS NOT NULL) AS stages
                FROM task_log WHERE TASK_ID IS NOT NULL GROUP BY TASK_ID),
reported AS (SELECT TASK_ID, count(DISTINCT EVENT_ID) AS events, list(DISTINCT STATUS) AS seen FROM status_events GROUP BY TASK_ID)
SELECT TASK_ID, log_rows, coalesce(events, 0) AS events,
       len(list_filter(stages, lambda s: NOT list_contains(coalesce(seen, []), s))) AS unreported_stages
FROM logged LEFT JOIN reported USING (TASK_ID)
"""

UNSCHEDULED_TASK_TRANSLATORS_SQL = """
SELECT TRANSLATOR, count(*) AS task_rows FROM task_log
WHERE TRANSLATOR IS NOT NULL AND TRANSLATOR NOT IN (SELECT NAME FROM translator_schedules WHERE NAME IS NOT NULL)
GROUP BY TRANSLATOR
"""

UNKNOWN_CLIENT_TASKS_SQL = """
SELECT MANUFACTURER, count(*) AS task_rows FROM task_log
WHERE MANUFACTURER IS NOT NULL
  AND MANUFACTURER NOT IN (SELECT CLIENT_NAME FROM client_terms WHERE CLIENT_NAME IS NOT NULL)
GROUP BY MANUFACTURER
"""

TRANSLATOR_NAME_VARIANTS_SQL = r"""
WITH unmatched AS (
  SELECT TRANSLATOR, count(*) AS task_rows FROM task_log
  WHERE TRANSLATOR IS NOT NULL AND TRANSLATOR NOT IN (SELECT NAME FROM translator_schedules WHERE NAME IS NOT NULL)
  GROUP BY TRANSLATOR),
keyed AS (SELECT lower(regexp_replace(NAME, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k, min(NAME) AS NAME
          FROM translator_schedules WHERE NAME IS NOT NULL GROUP BY 1)
SELECT u.TRANSLATOR, k.NAME, u.task_rows
FROM unmatched u JOIN keyed k ON lower(regexp_replace(u.TRANSLATOR, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = k.k
"""

UPSERT_TASK_LOG_SQL = """
SELECT TASK_ID, l.* FROM (
  SELECT TASK_ID, arg_max({'index': "index", 'PROJECT_ID': PROJECT_ID, 'PM': PM, 'START': "START", 'END': "END",
    'TASK_TYPE': TASK_TYPE, 'SOURCE_LANG': SOURCE_LANG, 'TARGET_LANG': TARGET_LANG, 'TRANSLATOR': TRANSLATOR,
    'ASSIGNED': ASSIGNED, 'READY': READY, 'WORKING': WORKING, 'DELIVERED': DELIVERED, 'RECEIVED': RECEIVED,
    'CLOSE': "CLOSE", 'HOURS': "HOURS", 'HOURLY_RATE': HOURLY_RATE, 'COST': COST,
    'QUALITY_EVALUATION': QUALITY_EVALUATION, 'MANUFACTURER': MANUFACTURER,
    'MANUFACTURER_SECTOR': MANUFACTURER_SECTOR, 'MANUFACTURER_INDUSTRY_GROUP': MANUFACTURER_INDUSTRY_GROUP,
    'MANUFACTURER_INDUSTRY': MANUFACTURER_INDUSTRY, 'MANUFACTURER_SUBINDUSTRY': MANUFACTURER_SUBINDUSTRY},
    "index") AS l
  FROM task_log GROUP BY TASK_ID)
"""
