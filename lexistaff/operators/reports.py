"""Management reports over the cleaned task history.

Every report is one grouped aggregate that Spark combines map-side, so hot
clients, pairs or translators shuffle one partial row per task and key.
Dimension lookups (clients, schedules) join after the aggregation, when
the big side has already shrunk to one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.shifts import with_shift_overlap
from lexistaff.functions.time import month_start, nan_to_null, week_start
from lexistaff.operators.matching import broadcast_if_small, candidates, client_rows, schedule_rows
from lexistaff.schemas import WEEKDAY_FLAGS

INDUSTRY_LEVELS = ("MANUFACTURER_SECTOR", "MANUFACTURER_INDUSTRY_GROUP", "MANUFACTURER_INDUSTRY",
                   "MANUFACTURER_SUBINDUSTRY")


def quality_by_task_type(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("TASK_TYPE").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.avg("QUALITY_EVALUATION").alias("mean_quality"),
        F.avg("ON_TIME").alias("on_time_share"),
    )


def on_time_by_pm_team(cleaned: DataFrame) -> DataFrame:
    grouped = cleaned.groupBy("PM", month_start("START").alias("month")).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("ON_TIME").cast("bigint").alias("on_time"))
    return grouped.withColumn("on_time_share", F.col("on_time") / F.col("tasks"))


def monthly_task_volume(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(month_start("START").alias("month"), "SOURCE_LANG", "TARGET_LANG").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("TRANSLATOR_WORKING_TIME").alias("working_hours"),
        F.sum("COST").alias("cost"),
    )


def client_margin_monthly(cleaned: DataFrame, clients: DataFrame) -> DataFrame:
    """Billed (selling price x hours) against cost per known client and month.

    The price depends only on the client, so hours are summed per client and
    month first and priced after the join: the join sees one row per group.
    """
    hours = nan_to_null("HOURS")
    grouped = cleaned.groupBy("MANUFACTURER", month_start("START").alias("month")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(hours).alias("_hours"),
        F.count(hours).alias("_priced"),
        F.sum("COST").alias("cost"),
    )
    terms = broadcast_if_small(client_rows(clients).select("CLIENT_NAME", "SELLING_HOURLY_PRICE"))
    joined = grouped.join(terms, grouped["MANUFACTURER"] == terms["CLIENT_NAME"])
    billed = F.when((F.col("_priced") > 0) & F.col("SELLING_HOURLY_PRICE").isNotNull(),
                    F.col("SELLING_HOURLY_PRICE") * F.col("_hours")).otherwise(F.lit(0.0))
    return joined.select("MANUFACTURER", "month", "tasks", billed.alias("billed"), "cost",
                         (billed - F.col("cost")).alias("margin"))


def client_sector_rollup(cleaned: DataFrame) -> DataFrame:
    """Count and cost at every prefix of the four-level industry hierarchy.

    ``level`` tells a rolled-up null apart from a null value in the data.
    """
    rolled = cleaned.rollup(*INDUSTRY_LEVELS).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("COST").alias("cost"),
        F.grouping_id().alias("_gid"))
    level = (F.lit(len(INDUSTRY_LEVELS)) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), *INDUSTRY_LEVELS, "tasks", "cost")


def translator_weekly_utilization(cleaned: DataFrame, schedules: DataFrame) -> DataFrame:
    """Worked hours per scheduled translator and Monday-based week of WORKING,
    against the hours the translator's shifts offer that week."""
    worked = cleaned.where(F.col("TRANSLATOR").isNotNull()).groupBy(
        "TRANSLATOR", week_start("WORKING").alias("week_start")
    ).agg(F.sum(F.coalesce(nan_to_null("HOURS"), F.lit(0.0))).alias("worked_hours"))
    sched = broadcast_if_small(schedule_rows(schedules))
    joined = worked.join(sched, worked["TRANSLATOR"] == sched["NAME"])
    bounds = joined.select(
        "NAME", "week_start", "worked_hours", "SHIFT_START", "SHIFT_END", *WEEKDAY_FLAGS,
        F.to_timestamp_ntz(F.col("week_start").cast("string")).alias("_from"),
        F.to_timestamp_ntz(F.date_add("week_start", 7).cast("string")).alias("_to"))
    with_shift = with_shift_overlap(bounds, "shift_hours", "_from", "_to", "SHIFT_START", "SHIFT_END")
    util = F.when(F.col("shift_hours") != 0, F.col("worked_hours") / F.col("shift_hours"))
    return with_shift.select("NAME", "week_start", "worked_hours", "shift_hours", util.alias("utilization"))


def pair_supply_demand(cleaned: DataFrame, rates: DataFrame, schedules: DataFrame) -> DataFrame:
    """Cleaned task demand per pair against rated, scheduled translator supply."""
    keys = ["SOURCE_LANG", "TARGET_LANG"]
    demand = (cleaned.where(F.col("SOURCE_LANG").isNotNull() & F.col("TARGET_LANG").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_tasks")))
    supply = candidates(rates, schedules).groupBy(*keys).agg(F.count_distinct("NAME").alias("_translators"))
    # A pair that only translators without a schedule offer has no supply, but it is on offer.
    rated = rates.dropna(subset=["TRANSLATOR", *keys, "HOURLY_RATE"]).select(*keys).distinct()
    joined = demand.join(rated.join(supply, keys, "left"), keys, "full_outer")
    tasks = F.coalesce(F.col("_tasks"), F.lit(0)).cast("bigint")
    translators = F.coalesce(F.col("_translators"), F.lit(0)).cast("bigint")
    return joined.select(*keys, tasks.alias("tasks"), translators.alias("translators"),
                         F.when(translators > 0, tasks / translators).alias("tasks_per_translator"))
