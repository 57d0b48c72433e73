"""DuckDB reference text for the streaming jobs' final tables."""

LATEST_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT ON (EVENT_ID) * FROM status_events ORDER BY EVENT_ID)
SELECT TASK_ID, l.STATUS, l.EVENT_TIME, l.ACTOR, events FROM (
  SELECT TASK_ID, count(*) AS events,
         arg_max({'STATUS': STATUS, 'EVENT_TIME': EVENT_TIME, 'ACTOR': ACTOR},
                 {'t': EVENT_TIME, 's': CASE STATUS WHEN 'ASSIGNED' THEN 0 WHEN 'READY' THEN 1 WHEN 'WORKING' THEN 2
                                        WHEN 'DELIVERED' THEN 3 WHEN 'RECEIVED' THEN 4 WHEN 'CLOSE' THEN 5 END,
                  'i': EVENT_ID}) AS l
  FROM ev GROUP BY TASK_ID)
"""

HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', EVENT_TIME) AS window_start, STATUS, count(DISTINCT EVENT_ID) AS event_count
FROM status_events GROUP BY 1, 2
"""

CYCLE_TIMES_SQL = """
SELECT TASK_ID, min(EVENT_TIME) FILTER (WHERE STATUS = 'ASSIGNED') AS assigned_at,
       max(EVENT_TIME) FILTER (WHERE STATUS = 'CLOSE') AS closed_at,
       (epoch_us(max(EVENT_TIME) FILTER (WHERE STATUS = 'CLOSE'))
        - epoch_us(min(EVENT_TIME) FILTER (WHERE STATUS = 'ASSIGNED'))) / 3600000000.0 AS cycle_hours
FROM status_events GROUP BY TASK_ID
HAVING count(*) FILTER (WHERE STATUS = 'ASSIGNED') > 0 AND count(*) FILTER (WHERE STATUS = 'CLOSE') > 0
"""

LATE_EVENTS_SQL = """
SELECT DISTINCT EVENT_ID, TASK_ID, STATUS, (epoch_us(INGESTED_AT) - epoch_us(EVENT_TIME)) / 3600000000.0 AS lag_hours
FROM status_events WHERE (epoch_us(INGESTED_AT) - epoch_us(EVENT_TIME)) / 3600000000.0 > 1
"""
