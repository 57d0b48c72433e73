"""DuckDB reference text for the history reports."""

from lexistaff.operators.cleaning import CLEANED_TASKS_SQL

QUALITY_BY_TASK_TYPE_SQL = f"""
WITH {CLEANED_TASKS_SQL}
SELECT TASK_TYPE, count(*) AS tasks, avg(QUALITY_EVALUATION) AS mean_quality, avg(ON_TIME) AS on_time_share
FROM cleaned GROUP BY TASK_TYPE
"""

ON_TIME_BY_PM_TEAM_SQL = f"""
WITH {CLEANED_TASKS_SQL}
SELECT PM, CAST(date_trunc('month', "START") AS DATE) AS month, count(*) AS tasks,
       CAST(sum(ON_TIME) AS BIGINT) AS on_time, sum(ON_TIME) / count(*) AS on_time_share
FROM cleaned GROUP BY 1, 2
"""

MONTHLY_TASK_VOLUME_SQL = f"""
WITH {CLEANED_TASKS_SQL}
SELECT CAST(date_trunc('month', "START") AS DATE) AS month, SOURCE_LANG, TARGET_LANG, count(*) AS tasks,
       sum(TRANSLATOR_WORKING_TIME) AS working_hours, sum(COST) AS cost
FROM cleaned GROUP BY 1, 2, 3
"""

CLIENT_MARGIN_MONTHLY_SQL = f"""
WITH {CLEANED_TASKS_SQL},
terms AS (SELECT CLIENT_NAME, arg_min(SELLING_HOURLY_PRICE, "index") AS price
          FROM client_terms WHERE CLIENT_NAME IS NOT NULL GROUP BY 1),
rows AS (SELECT c.MANUFACTURER, CAST(date_trunc('month', c."START") AS DATE) AS month, c.COST,
                CASE WHEN c."HOURS" IS NOT NULL AND NOT isnan(c."HOURS") AND t.price IS NOT NULL
                     THEN t.price * c."HOURS" ELSE 0.0 END AS billed
         FROM cleaned c JOIN terms t ON t.CLIENT_NAME = c.MANUFACTURER)
SELECT MANUFACTURER, month, count(*) AS tasks, sum(billed) AS billed, sum(COST) AS cost,
       sum(billed) - sum(COST) AS margin
FROM rows GROUP BY 1, 2
"""

CLIENT_SECTOR_ROLLUP_SQL = f"""
WITH {CLEANED_TASKS_SQL}
SELECT CAST(4 - (grouping(MANUFACTURER_SECTOR) + grouping(MANUFACTURER_INDUSTRY_GROUP)
                 + grouping(MANUFACTURER_INDUSTRY) + grouping(MANUFACTURER_SUBINDUSTRY)) AS INTEGER) AS level,
       MANUFACTURER_SECTOR, MANUFACTURER_INDUSTRY_GROUP, MANUFACTURER_INDUSTRY, MANUFACTURER_SUBINDUSTRY,
       count(*) AS tasks, sum(COST) AS cost
FROM cleaned
GROUP BY ROLLUP (MANUFACTURER_SECTOR, MANUFACTURER_INDUSTRY_GROUP, MANUFACTURER_INDUSTRY, MANUFACTURER_SUBINDUSTRY)
"""

TRANSLATOR_WEEKLY_UTILIZATION_SQL = f"""
WITH {CLEANED_TASKS_SQL},
sched AS (SELECT NAME, arg_min({{'st': "START", 'en': "END", 'mon': MON, 'tue': TUES, 'wed': WED, 'thu': THURS,
                               'fri': FRI, 'sat': SAT, 'sun': SUN}}, "index") AS s
          FROM translator_schedules WHERE NAME IS NOT NULL GROUP BY NAME),
worked AS (SELECT c.TRANSLATOR AS NAME, CAST(date_trunc('week', c.WORKING) AS DATE) AS week_start,
                  sum(CASE WHEN c."HOURS" IS NULL OR isnan(c."HOURS") THEN 0.0 ELSE c."HOURS" END) AS worked_hours
           FROM cleaned c WHERE c.TRANSLATOR IN (SELECT NAME FROM sched) GROUP BY 1, 2),
days AS (SELECT w.NAME, w.week_start, s.s,
                CAST(unnest(generate_series(CAST(w.week_start AS TIMESTAMP) - INTERVAL 1 DAY,
                                            CAST(w.week_start AS TIMESTAMP) + INTERVAL 7 DAY, INTERVAL 1 DAY)) AS DATE) AS d
         FROM worked w JOIN sched s USING (NAME)),
shifts AS (SELECT NAME, week_start, CAST(week_start AS TIMESTAMP) AS ws, CAST(week_start AS TIMESTAMP) + INTERVAL 7 DAY AS we,
                  d + TRY_CAST(s.st AS TIME) AS ss,
                  d + TRY_CAST(s.en AS TIME)
                    + CASE WHEN TRY_CAST(s.en AS TIME) <= TRY_CAST(s.st AS TIME) THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS se,
                  coalesce(CASE isodow(d) WHEN 1 THEN s.mon WHEN 2 THEN s.tue WHEN 3 THEN s.wed WHEN 4 THEN s.thu
                                          WHEN 5 THEN s.fri WHEN 6 THEN s.sat ELSE s.sun END, 0) = 1 AS active
           FROM days),
offered AS (SELECT NAME, week_start,
                   coalesce(sum(CASE WHEN active AND ss IS NOT NULL AND se IS NOT NULL
                     THEN greatest(0, epoch_us(least(we, se)) - epoch_us(greatest(ws, ss))) / 3600000000.0 END), 0.0)
                     AS shift_hours
            FROM shifts GROUP BY 1, 2)
SELECT w.NAME, w.week_start, w.worked_hours, o.shift_hours,
       CASE WHEN o.shift_hours <> 0 THEN w.worked_hours / o.shift_hours END AS utilization
FROM worked w JOIN offered o USING (NAME, week_start)
"""

PAIR_SUPPLY_DEMAND_SQL = f"""
WITH {CLEANED_TASKS_SQL},
demand AS (SELECT SOURCE_LANG, TARGET_LANG, count(*) AS tasks FROM cleaned
           WHERE SOURCE_LANG IS NOT NULL AND TARGET_LANG IS NOT NULL GROUP BY 1, 2),
supply AS (SELECT SOURCE_LANG, TARGET_LANG, count(DISTINCT TRANSLATOR) FILTER (
             TRANSLATOR IN (SELECT NAME FROM translator_schedules WHERE NAME IS NOT NULL)) AS translators
           FROM (SELECT TRANSLATOR, SOURCE_LANG, TARGET_LANG FROM translator_rates
                 WHERE TRANSLATOR IS NOT NULL AND SOURCE_LANG IS NOT NULL AND TARGET_LANG IS NOT NULL
                   AND HOURLY_RATE IS NOT NULL) r GROUP BY 1, 2)
SELECT coalesce(d.SOURCE_LANG, s.SOURCE_LANG) AS SOURCE_LANG, coalesce(d.TARGET_LANG, s.TARGET_LANG) AS TARGET_LANG,
       CAST(coalesce(d.tasks, 0) AS BIGINT) AS tasks, CAST(coalesce(s.translators, 0) AS BIGINT) AS translators,
       CASE WHEN coalesce(s.translators, 0) > 0 THEN coalesce(d.tasks, 0) / s.translators END AS tasks_per_translator
FROM demand d FULL OUTER JOIN supply s ON d.SOURCE_LANG = s.SOURCE_LANG AND d.TARGET_LANG = s.TARGET_LANG
"""
