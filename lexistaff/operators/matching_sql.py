"""DuckDB reference text for the matching chain.

Availability here is computed the slow, obvious way (one row per calendar day
of the request window, from the day before its start), which checks the
closed-form shift arithmetic of the Spark jobs.
"""

from lexistaff.operators.cleaning import CLEANED_TASKS_SQL
from lexistaff.operators.requests import VALIDATED_REQUESTS_SQL_CTE

DIMENSIONS_SQL = """
rm AS (SELECT TRANSLATOR, SOURCE_LANG, TARGET_LANG, arg_min(HOURLY_RATE, "index") AS HOURLY_RATE
       FROM translator_rates
       WHERE TRANSLATOR IS NOT NULL AND SOURCE_LANG IS NOT NULL AND TARGET_LANG IS NOT NULL
         AND HOURLY_RATE IS NOT NULL
       GROUP BY 1, 2, 3),
sched AS (SELECT NAME, arg_min({'st': "START", 'en': "END", 'mon': MON, 'tue': TUES, 'wed': WED, 'thu': THURS,
                               'fri': FRI, 'sat': SAT, 'sun': SUN}, "index") AS s
          FROM translator_schedules WHERE NAME IS NOT NULL GROUP BY NAME),
cand AS (SELECT rm.TRANSLATOR AS NAME, rm.SOURCE_LANG, rm.TARGET_LANG, rm.HOURLY_RATE, sched.s
         FROM rm JOIN sched ON rm.TRANSLATOR = sched.NAME),
terms AS (SELECT CLIENT_NAME, arg_min({'price': SELLING_HOURLY_PRICE, 'minq': MIN_QUALITY, 'wild': WILDCARD},
                                      "index") AS t
          FROM client_terms WHERE CLIENT_NAME IS NOT NULL GROUP BY CLIENT_NAME)
"""

# Shift hours of each row of ``pairs`` inside its window.
SHIFT_HOURS_SQL = """
days AS (SELECT p.REQUEST_ID, p.NAME, p."START" AS ws, p."END" AS we, p.s,
                CAST(unnest(generate_series(date_trunc('day', p."START") - INTERVAL 1 DAY, p."END",
                                            INTERVAL 1 DAY)) AS DATE) AS d
         FROM pairs p),
shifts AS (SELECT REQUEST_ID, NAME, ws, we,
                  d + TRY_CAST(s.st AS TIME) AS ss,
                  d + TRY_CAST(s.en AS TIME)
                    + CASE WHEN TRY_CAST(s.en AS TIME) <= TRY_CAST(s.st AS TIME) THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS se,
                  coalesce(CASE isodow(d) WHEN 1 THEN s.mon WHEN 2 THEN s.tue WHEN 3 THEN s.wed WHEN 4 THEN s.thu
                                          WHEN 5 THEN s.fri WHEN 6 THEN s.sat ELSE s.sun END, 0) = 1 AS active
           FROM days),
avail AS (SELECT REQUEST_ID, NAME,
                 coalesce(sum(CASE WHEN active AND ss IS NOT NULL AND se IS NOT NULL
                   THEN greatest(0, epoch_us(least(we, se)) - epoch_us(greatest(ws, ss))) / 3600000000.0 END), 0.0) AS hours
          FROM shifts GROUP BY 1, 2),
"""

AVAILABILITY_SQL = f"""
pairs AS (SELECT r.*, c.NAME, c.HOURLY_RATE, c.s FROM req r JOIN cand c USING (SOURCE_LANG, TARGET_LANG)),
{SHIFT_HOURS_SQL}
"""

def checks_sql(stats_join: str = "st.TRANSLATOR = p.NAME") -> str:
    return """
checked AS (
  SELECT p.REQUEST_ID, p.NAME, p.HOURLY_RATE, coalesce(st.mean_quality, 0.0) AS mean_quality, a.hours,
         coalesce(p.HOURLY_RATE <= t.t.price, false) AS price_ok,
         coalesce(coalesce(st.mean_quality, 0.0) >= t.t.minq, false) AS quality_ok,
         coalesce(a.hours >= p."HOURS", false) AS available_ok,
         t.t.wild AS WILDCARD,
         round(coalesce(st.mean_quality * st.on_time_share, 0.0), 9) AS score
  FROM pairs p JOIN avail a USING (REQUEST_ID, NAME)
  LEFT JOIN terms t ON t.CLIENT_NAME = p.MANUFACTURER
  LEFT JOIN (SELECT * REPLACE (round(mean_quality, 9) AS mean_quality, round(on_time_share, 9) AS on_time_share)
             FROM stats) st ON {stats_join}),
flagged AS (SELECT *, price_ok AND quality_ok AND available_ok AS eligible,
                  bool_or(price_ok AND quality_ok AND available_ok) OVER (PARTITION BY REQUEST_ID) AS any_ok
            FROM checked),
relaxed AS (SELECT *, CASE WHEN NOT any_ok AND WILDCARD IN ('Price', 'Quality', 'Deadline') THEN WILDCARD END AS relaxed
            FROM flagged
            WHERE CASE WHEN any_ok THEN eligible
                       WHEN WILDCARD = 'Price' THEN quality_ok AND available_ok
                       WHEN WILDCARD = 'Quality' THEN price_ok AND available_ok
                       WHEN WILDCARD = 'Deadline' THEN price_ok AND quality_ok
                       ELSE false END),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY REQUEST_ID ORDER BY score DESC, HOURLY_RATE, NAME) AS INTEGER) AS rank
           FROM relaxed)
""".replace("{stats_join}", stats_join)

STATS_SQL = """
stats AS (SELECT TRANSLATOR, count(*) AS task_count, avg(QUALITY_EVALUATION) AS mean_quality,
                 avg(ON_TIME) AS on_time_share, avg(TRANSLATOR_WORKING_TIME) AS mean_working_time,
                 sum(COST) AS total_cost
          FROM cleaned WHERE TRANSLATOR IS NOT NULL GROUP BY TRANSLATOR)
"""

MATCHING_CHAIN_SQL = f"""
WITH {CLEANED_TASKS_SQL}, {STATS_SQL}, {VALIDATED_REQUESTS_SQL_CTE},
req AS (SELECT REQUEST_ID, MANUFACTURER, SOURCE_LANG, TARGET_LANG, "START", "END", "HOURS" FROM validated WHERE valid),
{DIMENSIONS_SQL}, {AVAILABILITY_SQL} {checks_sql()}
"""

TRANSLATOR_STATS_SQL = f"""
WITH {CLEANED_TASKS_SQL}, {STATS_SQL}
SELECT * FROM stats
"""

ENRICH_TASKS_SQL = f"""
WITH {DIMENSIONS_SQL}
SELECT k."index", k.TASK_ID, k.TRANSLATOR, k.MANUFACTURER, sc.s.st AS SHIFT_START, sc.s.en AS SHIFT_END,
       sc.s.mon AS MON, sc.s.tue AS TUES, sc.s.wed AS WED, sc.s.thu AS THURS, sc.s.fri AS FRI,
       sc.s.sat AS SAT, sc.s.sun AS SUN, t.t.price AS SELLING_HOURLY_PRICE, t.t.minq AS MIN_QUALITY,
       t.t.wild AS WILDCARD
FROM task_log k LEFT JOIN sched sc ON sc.NAME = k.TRANSLATOR LEFT JOIN terms t ON t.CLIENT_NAME = k.MANUFACTURER
"""

AVAILABLE_HOURS_SQL = MATCHING_CHAIN_SQL + "SELECT REQUEST_ID, NAME, hours FROM checked"

ELIGIBLE_TRANSLATORS_SQL = MATCHING_CHAIN_SQL + """
SELECT REQUEST_ID, NAME, HOURLY_RATE, mean_quality, hours, price_ok, quality_ok, available_ok,
       price_ok AND quality_ok AND available_ok AS eligible FROM checked"""

RELAX_WILDCARD_SQL = MATCHING_CHAIN_SQL + """
SELECT REQUEST_ID, NAME, HOURLY_RATE, price_ok, quality_ok, available_ok, relaxed FROM relaxed"""

SCORE_CANDIDATES_SQL = MATCHING_CHAIN_SQL + "SELECT REQUEST_ID, NAME, score FROM relaxed"

RECOMMEND_TRANSLATORS_SQL = MATCHING_CHAIN_SQL + """
SELECT REQUEST_ID, rank, NAME, score, HOURLY_RATE, price_ok, quality_ok, available_ok, relaxed
FROM ranked WHERE rank <= 3"""

RECOMMENDATION_COVERAGE_SQL = MATCHING_CHAIN_SQL + """,
per_req AS (SELECT REQUEST_ID, max(relaxed) AS relaxed FROM relaxed GROUP BY REQUEST_ID)
SELECT q.SOURCE_LANG, q.TARGET_LANG, count(*) AS requests,
       count(*) FILTER (WHERE p.REQUEST_ID IS NOT NULL AND p.relaxed IS NULL) AS with_eligible,
       count(*) FILTER (WHERE p.relaxed = 'Price') AS relaxed_price,
       count(*) FILTER (WHERE p.relaxed = 'Quality') AS relaxed_quality,
       count(*) FILTER (WHERE p.relaxed = 'Deadline') AS relaxed_deadline,
       count(*) FILTER (WHERE p.REQUEST_ID IS NULL) AS without_kept,
       count(*) FILTER (WHERE p.REQUEST_ID IS NOT NULL AND p.relaxed IS NULL) / count(*) AS eligible_share
FROM req q LEFT JOIN per_req p USING (REQUEST_ID)
GROUP BY q.SOURCE_LANG, q.TARGET_LANG"""
