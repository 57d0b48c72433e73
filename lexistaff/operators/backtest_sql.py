"""DuckDB reference text for the backtests and the history features."""

from lexistaff.operators.cleaning import CLEANED_TASKS_SQL
from lexistaff.operators.history_features import HISTORY_FEATURES_SQL_CTE
from lexistaff.operators.matching_sql import AVAILABILITY_SQL, DIMENSIONS_SQL, checks_sql

# Needs ``cleaned``; ``ranked`` holds each replayed task's candidates in order.
FIRST_CHOICES_SQL_CTE = f"""
stats AS (SELECT TRANSLATOR, avg(QUALITY_EVALUATION) AS mean_quality, avg(ON_TIME) AS on_time_share
          FROM cleaned WHERE TRANSLATOR IS NOT NULL AND "CLOSE" < TIMESTAMP '2026-01-01' GROUP BY 1),
req AS (SELECT "index" AS REQUEST_ID, MANUFACTURER, SOURCE_LANG, TARGET_LANG, "START", "END", "HOURS",
               TRANSLATOR AS actual
        FROM cleaned WHERE "START" >= TIMESTAMP '2026-01-01' AND TRANSLATOR IS NOT NULL),
{DIMENSIONS_SQL}, {AVAILABILITY_SQL} {checks_sql()}"""

BACKTEST_SQL = f"""
WITH {CLEANED_TASKS_SQL}, {FIRST_CHOICES_SQL_CTE},
per AS (SELECT k.REQUEST_ID, count(*) AS recs, min(CASE WHEN k.NAME = r.actual THEN k.rank END) AS hit
        FROM ranked k JOIN req r USING (REQUEST_ID) WHERE k.rank <= 3 GROUP BY 1)
SELECT DATE '2026-01-01' AS cutoff, count(*) AS replayed, count(per.recs) AS covered,
       avg(CASE WHEN hit IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(coalesce(1.0 / hit, 0.0)) AS mrr
FROM req LEFT JOIN per USING (REQUEST_ID)
"""

ROLLING_BACKTEST_SQL = f"""
WITH {CLEANED_TASKS_SQL},
cuts AS (SELECT CAST(d AS DATE) AS cutoff, CAST(d AS DATE) + INTERVAL 1 MONTH AS next_cutoff
         FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) g(d)),
stats AS (SELECT c.cutoff, h.TRANSLATOR, avg(h.QUALITY_EVALUATION) AS mean_quality, avg(h.ON_TIME) AS on_time_share
          FROM cuts c JOIN cleaned h ON h."CLOSE" < c.cutoff WHERE h.TRANSLATOR IS NOT NULL GROUP BY 1, 2),
req AS (SELECT t."index" AS REQUEST_ID, c.cutoff, t.MANUFACTURER, t.SOURCE_LANG, t.TARGET_LANG, t."START", t."END",
               t."HOURS", t.TRANSLATOR AS actual
        FROM cleaned t JOIN cuts c ON t."START" >= c.cutoff AND t."START" < c.next_cutoff
        WHERE t.TRANSLATOR IS NOT NULL),
{DIMENSIONS_SQL}, {AVAILABILITY_SQL} {checks_sql("st.TRANSLATOR = p.NAME AND st.cutoff = p.cutoff")},
per AS (SELECT k.REQUEST_ID, count(*) AS recs, min(CASE WHEN k.NAME = r.actual THEN k.rank END) AS hit
        FROM ranked k JOIN req r USING (REQUEST_ID) WHERE k.rank <= 3 GROUP BY 1)
SELECT c.cutoff, count(r.REQUEST_ID) AS replayed, count(per.recs) AS covered,
       avg(CASE WHEN r.REQUEST_ID IS NULL THEN NULL WHEN hit IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(CASE WHEN r.REQUEST_ID IS NULL THEN NULL ELSE coalesce(1.0 / hit, 0.0) END) AS mrr
FROM cuts c LEFT JOIN req r ON r.cutoff = c.cutoff LEFT JOIN per ON per.REQUEST_ID = r.REQUEST_ID
GROUP BY c.cutoff
"""

HISTORY_FEATURES_SQL = f"""
WITH {CLEANED_TASKS_SQL}, {HISTORY_FEATURES_SQL_CTE}
SELECT "index", TRANSLATOR, prior_tasks, prior_mean_quality, prior_on_time_share FROM feat
"""
