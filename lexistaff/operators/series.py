"""Daily series for the dashboard chart: trailing windows, stacking and the
task log's own started-per-day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.cleaning import CLEANED_TASKS_SQL


def trailing_days(df: DataFrame, anchor: dt.date | str, days: int = 90, column: str = "date") -> DataFrame:
    """Rows with ``column >= anchor - days``; inclusive, no upper bound.

    The anchor is an argument, never the clock, so a rerun gives the same rows;
    the bound is a literal the Parquet scan can use to skip row groups.
    """
    if isinstance(anchor, str):
        anchor = dt.date.fromisoformat(anchor)
    return df.where(F.col(column) >= F.lit(anchor - dt.timedelta(days=days)))


def stack_series(df: DataFrame, x: str = "date", series=("mobile", "desktop")) -> DataFrame:
    """Two or more series stacked per ``x``: each row gets its value and the
    band [lower, upper) it fills, a missing value counting 0 for the bands.

    Bounds are running sums across the series of one row, computed before the
    rows are split, so no window or shuffle is needed.
    """
    entries, lower = [], F.lit(0).cast("bigint")
    for name in series:
        value = F.col(name)
        upper = lower + F.coalesce(value, F.lit(0)).cast("bigint")
        entries.append(F.struct(F.lit(name).alias("series"), value.cast("bigint").alias("value"),
                                lower.alias("lower"), upper.alias("upper")))
        lower = upper
    stacked = df.select(F.col(x), F.explode(F.array(*entries)).alias("s"))
    return stacked.select(x, "s.series", "s.value", "s.lower", "s.upper",
                          F.date_format(F.col(x), "MMM d").alias("label"))


def daily_task_series(cleaned: DataFrame) -> DataFrame:
    """Started tasks per calendar date, split by on-time and late delivery."""
    return cleaned.groupBy(F.to_date("START").alias("date")).agg(
        F.sum("ON_TIME").cast("bigint").alias("on_time"),
        F.sum(1 - F.col("ON_TIME")).cast("bigint").alias("late"),
    ).where(F.col("date").isNotNull())


TRAILING_DAYS_SQL = """
SELECT "date", desktop, mobile FROM traffic_daily WHERE "date" >= DATE '2026-06-30' - INTERVAL 30 DAY
"""

STACK_SERIES_SQL = """
SELECT "date", 'mobile' AS series, mobile AS value, CAST(0 AS BIGINT) AS lower,
       CAST(coalesce(mobile, 0) AS BIGINT) AS upper, strftime("date", '%b ') || CAST(day("date") AS VARCHAR) AS label
FROM traffic_daily
UNION ALL
SELECT "date", 'desktop', desktop, CAST(coalesce(mobile, 0) AS BIGINT),
       CAST(coalesce(mobile, 0) + coalesce(desktop, 0) AS BIGINT), strftime("date", '%b ') || CAST(day("date") AS VARCHAR)
FROM traffic_daily
"""

DAILY_TASK_SERIES_SQL = """
WITH {cleaned}
SELECT CAST("START" AS DATE) AS "date", CAST(sum(ON_TIME) AS BIGINT) AS on_time,
       CAST(sum(1 - ON_TIME) AS BIGINT) AS late
FROM cleaned GROUP BY 1
""".format(cleaned=CLEANED_TASKS_SQL)
