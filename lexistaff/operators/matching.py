"""Match task requests to translators under the agency's hard constraints.

Requests meet candidates on an exact (source, target) equi-join. Candidates
are rate-matrix rows of scheduled translators, so their number is bounded by
the rate sheet; when a size check confirms that, they are broadcast and the
hot English to Spanish pair cannot pile up in one shuffle partition.

The scoring rules here are this library's own reading of the staffing brief:
the price, quality and availability checks, the one-constraint wildcard
relaxation and the history score (mean quality times on-time share) are
parameters of these functions, not facts of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from lexistaff.functions.shifts import SHIFT_TERMS, WINDOW_TERMS, shift_terms, staged_overlap, window_terms
from lexistaff.operators.keys import first_row_per_key
from lexistaff.operators.rates import rate_matrix
from lexistaff.schemas import WEEKDAY_FLAGS

# Largest side, in rows, that a join may broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Largest such side in bytes, as its values take in memory.
BROADCAST_BYTE_LIMIT = 256 * 2**20

WILDCARDS = ("Price", "Quality", "Deadline")

# Decimals kept in a score before ranking.
SCORE_DECIMALS = 9


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` is proven small enough to send to every task: its rows and the
    bytes of its values are measured in one pass."""
    width = F.lit(16 * len(df.columns))
    for field in df.schema.fields:
        name = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            width = width + F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width.cast("bigint"))).first()
    return rows <= max_rows and (size or 0) <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, *, small: bool | None = None) -> DataFrame:
    """Hint a broadcast only after counting the side (or when ``small`` says a
    bound is already proven); beyond the bound the join stays a shuffle join,
    where adaptive execution splits skewed keys."""
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


def schedule_rows(schedules: DataFrame) -> DataFrame:
    """One schedule per exact NAME (smallest index), shift times renamed."""
    first = first_row_per_key(schedules, "NAME", ["START", "END", *WEEKDAY_FLAGS])
    return first.withColumnRenamed("START", "SHIFT_START").withColumnRenamed("END", "SHIFT_END")


def client_rows(clients: DataFrame) -> DataFrame:
    """One client row per exact CLIENT_NAME (smallest index)."""
    return first_row_per_key(clients, "CLIENT_NAME", ["SELLING_HOURLY_PRICE", "MIN_QUALITY", "WILDCARD"])


def translator_stats(cleaned: DataFrame) -> DataFrame:
    """Per exact translator name over cleaned tasks: volume, quality,
    punctuality, working time and cost. Combines map-side, so a translator
    with a third of the rows still shuffles one partial row per task."""
    return cleaned.where(F.col("TRANSLATOR").isNotNull()).groupBy("TRANSLATOR").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.avg("QUALITY_EVALUATION").alias("mean_quality"),
        F.avg("ON_TIME").alias("on_time_share"),
        F.avg("TRANSLATOR_WORKING_TIME").alias("mean_working_time"),
        F.sum("COST").alias("total_cost"),
    )


def candidates(rates: DataFrame, schedules: DataFrame) -> DataFrame:
    """Rate-matrix rows whose translator has a schedule, with that schedule."""
    rm = rate_matrix(rates)
    sched = schedule_rows(schedules)
    joined = rm.join(sched, rm["TRANSLATOR"] == sched["NAME"])
    return joined.select("NAME", "SOURCE_LANG", "TARGET_LANG", "HOURLY_RATE", "SHIFT_START",
                         "SHIFT_END", *WEEKDAY_FLAGS)


def enrich_tasks(tasks: DataFrame, schedules: DataFrame, clients: DataFrame) -> DataFrame:
    """Every task with its translator's shift and its client's terms (left joins)."""
    sched = broadcast_if_small(schedule_rows(schedules))
    terms = broadcast_if_small(client_rows(clients))
    base = tasks.select("index", "TASK_ID", "TRANSLATOR", "MANUFACTURER")
    joined = (base.join(sched, base["TRANSLATOR"] == sched["NAME"], "left")
              .join(terms, base["MANUFACTURER"] == terms["CLIENT_NAME"], "left"))
    return joined.select("index", "TASK_ID", "TRANSLATOR", "MANUFACTURER", "SHIFT_START", "SHIFT_END",
                         *WEEKDAY_FLAGS, "SELLING_HOURLY_PRICE", "MIN_QUALITY", "WILDCARD")


def available_hours(requests: DataFrame, cands: DataFrame, key: str = "REQUEST_ID", *,
                    cands_small: bool | None = None) -> DataFrame:
    """Each request with each candidate offering its exact pair, and the hours
    of the candidate's shifts inside [START, END). The request's own HOURS is
    carried as REQUEST_HOURS, since column names compare case-blind.

    Requests are hash-partitioned on ``key`` before they fan out to their
    candidates, and the candidates are broadcast: the per-request windows that
    follow then find their rows in place, so only the narrow requests shuffle,
    never the fanned-out pairs. The window terms are computed once per
    request and the shift terms once per candidate, before the join.
    """
    # an explicit partition count: adaptive execution would coalesce the narrow
    # request rows into a few tasks, but each of them fans out many times below
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged_requests = requests.withColumnRenamed("HOURS", "REQUEST_HOURS").select(
        "*", *window_terms("START", "END")).repartition(parts, key)
    staged_cands = cands.select("*", *shift_terms("SHIFT_START", "SHIFT_END"))
    joined = staged_requests.join(broadcast_if_small(staged_cands, small=cands_small), ["SOURCE_LANG", "TARGET_LANG"])
    return joined.withColumn("hours", staged_overlap()).drop(*SHIFT_TERMS, *WINDOW_TERMS)


def check_constraints(requests: DataFrame, cands: DataFrame, clients: DataFrame, stats: DataFrame,
                      stats_keys=(), stats_groups: int = 1) -> DataFrame:
    """Candidates of each request with price, quality and availability flags.

    ``stats`` has TRANSLATOR, mean_quality and on_time_share (plus
    ``stats_keys`` when histories differ per request group, as in a backtest,
    with at most ``stats_groups`` groups). Only the candidates are counted:
    history is cut to candidate names, so it is bounded by candidates times
    groups and can be broadcast on that proof without computing it twice.
    """
    cand_rows = cands.count()
    small = cand_rows * max(stats_groups, 1) <= BROADCAST_ROW_LIMIT
    matched = available_hours(requests, cands, cands_small=small)
    terms = broadcast_if_small(client_rows(clients))
    names = cands.select("NAME").distinct()
    # means are rounded so that a value equal to a threshold in exact arithmetic
    # passes it whatever the summation order
    hist = stats.select(F.col("TRANSLATOR").alias("NAME"), *stats_keys,
                        F.round("mean_quality", SCORE_DECIMALS).alias("_mq"),
                        F.round("on_time_share", SCORE_DECIMALS).alias("_ots"))
    hist = hist.join(broadcast_if_small(names, small=small), "NAME", "left_semi")
    # history has one row per candidate translator (and group): broadcast on
    # that bound, so the hot translators of a pair never meet in one shuffle task
    joined = (matched.join(terms, matched["MANUFACTURER"] == terms["CLIENT_NAME"], "left")
              .join(broadcast_if_small(hist, small=small), ["NAME", *stats_keys], "left"))
    mean_quality = F.coalesce(F.col("_mq"), F.lit(0.0))
    price_ok = F.coalesce(F.col("HOURLY_RATE") <= F.col("SELLING_HOURLY_PRICE"), F.lit(False))
    quality_ok = F.coalesce(mean_quality >= F.col("MIN_QUALITY"), F.lit(False))
    available_ok = F.coalesce(F.col("hours") >= F.col("REQUEST_HOURS"), F.lit(False))
    return joined.select(
        "*", mean_quality.alias("mean_quality"), price_ok.alias("price_ok"),
        quality_ok.alias("quality_ok"), available_ok.alias("available_ok"),
        (price_ok & quality_ok & available_ok).alias("eligible"),
        F.round(F.coalesce(F.col("_mq") * F.col("_ots"), F.lit(0.0)), SCORE_DECIMALS).alias("history_score"),
    )


ELIGIBLE_COLUMNS = ("REQUEST_ID", "NAME", "HOURLY_RATE", "mean_quality", "hours", "price_ok",
                    "quality_ok", "available_ok", "eligible")


def relax_wildcard(checked: DataFrame, key: str = "REQUEST_ID") -> DataFrame:
    """Eligible candidates; for a request with none, those passing the two
    constraints its client's wildcard does not name. The pair is never relaxed
    and an unknown wildcard relaxes nothing."""
    any_eligible = F.max(F.col("eligible").cast("int")).over(Window.partitionBy(key)) == 1
    w = F.col("WILDCARD")
    kept = (F.when(any_eligible, F.col("eligible"))
            .when(w == "Price", F.col("quality_ok") & F.col("available_ok"))
            .when(w == "Quality", F.col("price_ok") & F.col("available_ok"))
            .when(w == "Deadline", F.col("price_ok") & F.col("quality_ok"))
            .otherwise(F.lit(False)))
    relaxed = F.when(~any_eligible & w.isin(*WILDCARDS), w)
    return (checked.withColumn("_kept", kept).withColumn("relaxed", relaxed)
            .where("_kept").drop("_kept"))


RELAXED_COLUMNS = ("REQUEST_ID", "NAME", "HOURLY_RATE", "price_ok", "quality_ok", "available_ok", "relaxed")


def recommend(scored: DataFrame, n: int = 3, key: str = "REQUEST_ID") -> DataFrame:
    """Top ``n`` per request by score, then cheaper rate, then name.

    The row_number filter becomes a per-partition group limit, so each task
    keeps at most ``n`` rows per request before the final window.
    """
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("HOURLY_RATE").asc(), F.col("NAME").asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


RECOMMENDED_COLUMNS = ("REQUEST_ID", "rank", "NAME", "score", "HOURLY_RATE", "price_ok", "quality_ok",
                       "available_ok", "relaxed")


COVERAGE_COLUMNS = ("SOURCE_LANG", "TARGET_LANG", "requests", "with_eligible", "relaxed_price", "relaxed_quality",
                    "relaxed_deadline", "without_kept", "eligible_share")


def coverage_by_pair(requests: DataFrame, recs: DataFrame, key: str = "REQUEST_ID") -> DataFrame:
    """Per directed pair of ``requests``: how many have an eligible candidate,
    how many kept candidates only by relaxing each wildcard, and how many
    kept none. ``recs`` holds a request's recommendations (``relaxed`` is set
    on all of them when none was eligible); both sides combine map-side, so
    a hot pair shuffles one partial row per task."""
    per_request = recs.groupBy(key).agg(F.max("relaxed").alias("_relaxed")).withColumn("_kept", F.lit(True))
    joined = requests.select(key, "SOURCE_LANG", "TARGET_LANG").join(per_request, key, "left")
    kept = F.coalesce(F.col("_kept"), F.lit(False))
    counts = joined.groupBy("SOURCE_LANG", "TARGET_LANG").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(kept & F.col("_relaxed").isNull()).alias("with_eligible"),
        *[F.count_if(F.col("_relaxed") == w).alias(f"relaxed_{w.lower()}") for w in WILDCARDS],
        F.count_if(~kept).alias("without_kept"))
    return counts.select(*COVERAGE_COLUMNS[:-1], (F.col("with_eligible") / F.col("requests")).alias("eligible_share"))
