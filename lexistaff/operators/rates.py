"""Translator rates: the long rate matrix, wide profiles and name reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.schemas import WEEKDAY_FLAGS

SCHEDULE_COLUMNS = ("index", "NAME", "START", "END", *WEEKDAY_FLAGS)

# The pairs of the fixed profile pivot: (source, target, output column).
FIXED_PROFILE_PAIRS = (
    ("English", "Spanish (Iberian)", "EN_ES"),
    ("English", "German", "EN_DE"),
    ("English", "Japanese", "EN_JA"),
)


def language_pair(source="SOURCE_LANG", target="TARGET_LANG"):
    """``source_target``; null when either side is null (unlike ``concat_ws``)."""
    return F.concat(F.col(source), F.lit("_"), F.col(target))


def _usable_rates(rates: DataFrame) -> DataFrame:
    return rates.where(
        F.col("TRANSLATOR").isNotNull()
        & F.col("SOURCE_LANG").isNotNull()
        & F.col("TARGET_LANG").isNotNull()
        & F.col("HOURLY_RATE").isNotNull()
    )


def rate_matrix(rates: DataFrame) -> DataFrame:
    """One rate per (translator, source, target): the first non-null rate in
    ``index`` order. Names and languages compare exactly."""
    return (
        _usable_rates(rates)
        .groupBy("TRANSLATOR", "SOURCE_LANG", "TARGET_LANG")
        .agg(F.min_by("HOURLY_RATE", "index").alias("HOURLY_RATE"))
        .select("TRANSLATOR", "SOURCE_LANG", "TARGET_LANG",
                language_pair().alias("PAIR"), "HOURLY_RATE")
    )


def rate_maps(rates: DataFrame) -> DataFrame:
    """Per translator, a map from ``source_target`` to its first non-null rate.

    Rates are reduced per (translator, pair label) first, so two language
    pairs that happen to spell the same label cannot collide in the map.
    The map holds one entry per pair a translator offers, which is bounded by
    the language list, not by the data volume.
    """
    per_pair = (
        _usable_rates(rates)
        .groupBy("TRANSLATOR", language_pair().alias("PAIR"))
        .agg(F.min_by("HOURLY_RATE", "index").alias("HOURLY_RATE"))
    )
    return per_pair.groupBy("TRANSLATOR").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("PAIR", "HOURLY_RATE")))).alias("RATES")
    )


def translator_profiles(schedules: DataFrame, rates: DataFrame) -> DataFrame:
    """Every schedule row with its translator's rate map (null when none)."""
    maps = rate_maps(rates)
    joined = schedules.join(maps, schedules["NAME"] == maps["TRANSLATOR"], "left")
    return joined.select(*[schedules[c] for c in SCHEDULE_COLUMNS], maps["RATES"])


def pivot_rates(rates: DataFrame, pairs=FIXED_PROFILE_PAIRS) -> DataFrame:
    """One column per requested pair, one row per translator rating any of them.

    Naming the pivot values up front saves the job that would discover them
    and keeps the output schema fixed whatever the data holds.
    """
    label = None
    wanted = None
    for src, tgt, out in pairs:
        hit = (F.col("SOURCE_LANG") == src) & (F.col("TARGET_LANG") == tgt)
        label = F.when(hit, out) if label is None else label.when(hit, out)
        wanted = hit if wanted is None else wanted | hit
    picked = (
        rates.where(F.col("TRANSLATOR").isNotNull() & F.col("HOURLY_RATE").isNotNull() & wanted)
        .withColumn("_pair", label)
        .groupBy("TRANSLATOR")
        .pivot("_pair", [out for _, _, out in pairs])
        .agg(F.min_by("HOURLY_RATE", "index"))
    )
    return picked.select(F.col("TRANSLATOR").alias("NAME"), *[out for _, _, out in pairs])


def rate_columns(rates: DataFrame) -> list[str]:
    """Labels of all language pairs that some translator has a rate for, by code point.
    The list is bounded by the languages, not by the number of rates."""
    return sorted(r[0] for r in _usable_rates(rates).select(language_pair()).distinct().collect())


def wide_profiles(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """``translator_profiles`` with one rate column per pair label instead of the map."""
    cells = [F.try_element_at("RATES", F.lit(c)).alias(c) for c in columns]
    return profiles.select(*SCHEDULE_COLUMNS, *cells)


def rate_column_report(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Per rate column of ``wide`` its place, its filled rows and their mean rate."""
    listed = wide.sparkSession.createDataFrame(list(enumerate(columns, 1)), "position INT, column_name STRING")
    if not columns:
        return listed.select("column_name", "position", F.lit(0).cast("bigint").alias("filled"),
                             F.lit(None).cast("double").alias("mean_rate"))
    cells = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{c.replace('`', '``')}`").alias("rate"))
        for i, c in enumerate(columns, 1)])).alias("cell")).select("cell.*")
    filled = cells.where(F.col("rate").isNotNull()).groupBy("position").agg(
        F.count(F.lit(1)).alias("filled"), F.avg("rate").alias("mean_rate"))
    return listed.join(filled, "position", "left").select(
        "column_name", "position", F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"), "mean_rate")


def names_without_rates(schedules: DataFrame, rates: DataFrame) -> DataFrame:
    """Scheduled names with no rate row at all (exact comparison)."""
    named = schedules.select("NAME").where(F.col("NAME").isNotNull())
    rated = rates.select(F.col("TRANSLATOR").alias("NAME")).where(F.col("NAME").isNotNull())
    return named.subtract(rated)


def names_without_schedule(schedules: DataFrame, rates: DataFrame) -> DataFrame:
    """Rated names with no schedule row (exact comparison)."""
    rated = rates.select("TRANSLATOR").where(F.col("TRANSLATOR").isNotNull())
    named = schedules.select(F.col("NAME").alias("TRANSLATOR")).where(F.col("TRANSLATOR").isNotNull())
    return rated.subtract(named)


def pair_rate_summary(rates: DataFrame) -> DataFrame:
    """Per directed pair: how many translators offer it and their rate range."""
    return rate_matrix(rates).groupBy("SOURCE_LANG", "TARGET_LANG").agg(
        F.count(F.lit(1)).alias("translators"),
        F.min("HOURLY_RATE").alias("min_rate"),
        F.max("HOURLY_RATE").alias("max_rate"),
        F.avg("HOURLY_RATE").alias("avg_rate"),
    )


_USABLE_RATES_SQL = """
usable AS (SELECT * FROM translator_rates
           WHERE TRANSLATOR IS NOT NULL AND SOURCE_LANG IS NOT NULL
             AND TARGET_LANG IS NOT NULL AND HOURLY_RATE IS NOT NULL)"""

RATE_MATRIX_SQL = f"""
WITH {_USABLE_RATES_SQL}
SELECT TRANSLATOR, SOURCE_LANG, TARGET_LANG, SOURCE_LANG || '_' || TARGET_LANG AS PAIR,
       arg_min(HOURLY_RATE, "index") AS HOURLY_RATE
FROM usable GROUP BY TRANSLATOR, SOURCE_LANG, TARGET_LANG
"""

TRANSLATOR_PROFILES_SQL = f"""
WITH {_USABLE_RATES_SQL},
per_pair AS (SELECT TRANSLATOR, SOURCE_LANG || '_' || TARGET_LANG AS PAIR,
                    arg_min(HOURLY_RATE, "index") AS rate
             FROM usable GROUP BY 1, 2),
maps AS (SELECT TRANSLATOR, map_from_entries(list({{'k': PAIR, 'v': rate}})) AS RATES
         FROM per_pair GROUP BY 1)
SELECT s."index", s.NAME, s."START", s."END", s.MON, s.TUES, s.WED, s.THURS, s.FRI, s.SAT, s.SUN,
       m.RATES
FROM translator_schedules s LEFT JOIN maps m ON s.NAME = m.TRANSLATOR
"""

RATE_COLUMNS_SQL = f"""
WITH {_USABLE_RATES_SQL},
per_pair AS (SELECT TRANSLATOR, SOURCE_LANG || '_' || TARGET_LANG AS column_name,
                    arg_min(HOURLY_RATE, "index") AS rate
             FROM usable GROUP BY 1, 2)
SELECT column_name, CAST(row_number() OVER (ORDER BY column_name) AS INTEGER) AS position,
       count(s."index") AS filled, avg(rate) FILTER (WHERE s."index" IS NOT NULL) AS mean_rate
FROM per_pair p LEFT JOIN translator_schedules s ON s.NAME = p.TRANSLATOR
GROUP BY column_name
"""

PIVOT_FIXED_PAIRS_SQL = """
SELECT TRANSLATOR AS NAME,
  arg_min(HOURLY_RATE, "index") FILTER (WHERE SOURCE_LANG = 'English' AND TARGET_LANG = 'Spanish (Iberian)') AS EN_ES,
  arg_min(HOURLY_RATE, "index") FILTER (WHERE SOURCE_LANG = 'English' AND TARGET_LANG = 'German') AS EN_DE,
  arg_min(HOURLY_RATE, "index") FILTER (WHERE SOURCE_LANG = 'English' AND TARGET_LANG = 'Japanese') AS EN_JA
FROM translator_rates
WHERE TRANSLATOR IS NOT NULL AND HOURLY_RATE IS NOT NULL AND SOURCE_LANG = 'English'
  AND TARGET_LANG IN ('Spanish (Iberian)', 'German', 'Japanese')
GROUP BY TRANSLATOR
"""

NAMES_WITHOUT_RATES_SQL = """
SELECT NAME FROM translator_schedules WHERE NAME IS NOT NULL
EXCEPT SELECT TRANSLATOR FROM translator_rates WHERE TRANSLATOR IS NOT NULL
"""

NAMES_WITHOUT_SCHEDULE_SQL = """
SELECT TRANSLATOR FROM translator_rates WHERE TRANSLATOR IS NOT NULL
EXCEPT SELECT NAME FROM translator_schedules WHERE NAME IS NOT NULL
"""

PAIR_RATE_SUMMARY_SQL = f"""
WITH {_USABLE_RATES_SQL},
m AS (SELECT TRANSLATOR, SOURCE_LANG, TARGET_LANG, arg_min(HOURLY_RATE, "index") AS HOURLY_RATE
      FROM usable GROUP BY 1, 2, 3)
SELECT SOURCE_LANG, TARGET_LANG, count(*) AS translators, min(HOURLY_RATE) AS min_rate,
       max(HOURLY_RATE) AS max_rate, avg(HOURLY_RATE) AS avg_rate
FROM m GROUP BY 1, 2
"""
