"""Each translator's rates over time, as the offices' workbooks restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexistaff.functions.time import nan_to_null
from lexistaff.operators.rates import language_pair, rate_matrix
from lexistaff.operators.scan import last_known

RATE_KEY = ("TRANSLATOR", "SOURCE_LANG", "TARGET_LANG")


def rate_history(rates: DataFrame, restated: DataFrame) -> DataFrame:
    """One row per (translator, language pair) and unbroken period of one rate.

    The rate sheet holds from the start (``valid_from`` null). ``restated`` has
    the key, HOURLY_RATE, WORKBOOK_ID, RECEIVED_AT and ``row``, the place in the
    workbook. The first rate a workbook states for a key counts, and the greatest
    WORKBOOK_ID among workbooks received at once; an equal rate starts no period.
    """
    usable = restated.where(" AND ".join(f"{c} IS NOT NULL" for c in (*RATE_KEY, "HOURLY_RATE")))
    # smallest (-WORKBOOK_ID, row): the first statement in the newest workbook of the moment
    stated = usable.groupBy(*RATE_KEY, F.col("RECEIVED_AT").alias("valid_from")).agg(
        F.min_by("HOURLY_RATE", F.struct(-F.col("WORKBOOK_ID"), F.col("row"))).alias("HOURLY_RATE"))
    first = rate_matrix(rates).select(*RATE_KEY, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "HOURLY_RATE")
    in_time = Window.partitionBy(*RATE_KEY).orderBy(F.col("valid_from").asc_nulls_first())
    changes = first.unionByName(stated).select("*", F.lag("HOURLY_RATE").over(in_time).alias("_before")).where(
        ~F.col("HOURLY_RATE").eqNullSafe(F.col("_before")))
    return changes.select(*RATE_KEY, F.row_number().over(in_time).cast("int").alias("version"), "HOURLY_RATE",
                          "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def current_rate_maps(history: DataFrame) -> DataFrame:
    """Per translator, a map from pair label to today's rate (the smallest, if two pairs share a label)."""
    current = history.where(F.col("valid_to").isNull()).groupBy("TRANSLATOR", language_pair().alias("PAIR")).agg(
        F.min("HOURLY_RATE").alias("HOURLY_RATE"))
    entries = F.array_sort(F.collect_list(F.struct("PAIR", "HOURLY_RATE")))
    return current.groupBy("TRANSLATOR").agg(F.map_from_entries(entries).alias("RATES"))


def at_rate_of_day(tasks: DataFrame, history: DataFrame, *, num_partitions: int | None = None) -> DataFrame:
    """Every task with ``agreed_rate``, the rate that held for its translator and language
    pair when it started, and ``agreed_cost``, that rate times its hours.

    ``history`` comes from ``rate_history``: a period ends where the next one starts, so the
    last rate stated up to START is the one that holds. Both are null where none is known."""
    columns = ("index", "TASK_ID", "TRANSLATOR", "START", "HOURLY_RATE", "COST")
    priced = last_known(tasks.select(*columns, "SOURCE_LANG", "TARGET_LANG", "HOURS"), history, list(RATE_KEY), at="START",
                        since="valid_from", value="HOURLY_RATE", name="agreed_rate", num_partitions=num_partitions)
    return priced.select(*columns, "agreed_rate", (F.col("agreed_rate") * nan_to_null("HOURS")).alias("agreed_cost"))
