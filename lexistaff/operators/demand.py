"""How many tasks to expect per language pair and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ("SOURCE_LANG", "TARGET_LANG")


def pair_demand_forecast(history: DataFrame, cutoff: dt.date, *, days: int = 28, half_life: float = 90.0, steadiness: float = 200.0) -> DataFrame:
    """Expected and actual tasks per language pair and day for ``days`` days from ``cutoff`` on.

    A pair's level is its mean number of tasks a day since its first one, days without
    tasks included; a day counts half as much as one ``half_life`` days later. The level
    is spread over the week as the tasks of all pairs are, since most pairs have too few
    for a rhythm of their own; ``steadiness`` tasks spread evenly are added to that count.
    Only pairs with a task before the cutoff are forecast, and only from tasks before it.
    Tasks are counted per pair and day first, so a hot pair costs no more than others."""
    until = F.lit(cutoff)
    started = history.where(" AND ".join(f"{c} IS NOT NULL" for c in (*PAIR, "START")))
    daily = started.groupBy(*PAIR, F.to_date("START").alias("date")).agg(F.count(F.lit(1)).alias("tasks"))
    fade = 0.5 ** (1 / half_life)
    past = daily.where(F.col("date") < until).withColumn("_age", F.datediff(until, "date"))
    weight = F.pow(F.lit(fade), F.col("_age"))
    weighted = F.sum(weight * F.col("tasks"))
    # the weights of all days from the first one on, with or without tasks
    all_days = fade * (1 - F.pow(F.lit(fade), F.max("_age"))) / (1 - fade)
    levels = past.groupBy(*PAIR).agg((weighted / all_days).alias("level"))
    week = past.groupBy(F.weekday("date").alias("_day")).agg(weighted.alias("_tasks"))
    shares = week.agg(F.map_from_entries(F.collect_list(F.struct("_day", "_tasks"))).alias("_week"), F.sum("_tasks").alias("_all"))  # one row of seven days
    dates = F.explode(F.sequence(until, F.lit(cutoff + dt.timedelta(days=days - 1)))).alias("date")
    rows = levels.crossJoin(F.broadcast(shares)).select(*PAIR, "level", "_week", "_all", dates)
    on_day = F.coalesce(F.try_element_at("_week", F.weekday("date")), F.lit(0.0))
    factor = (on_day + steadiness / 7) / (F.col("_all") + steadiness) * 7
    return rows.join(daily, [*PAIR, "date"], "left").select(
        *PAIR, "date", (F.col("level") * factor).alias("expected_tasks"), F.coalesce("tasks", F.lit(0)).alias("actual_tasks"))
