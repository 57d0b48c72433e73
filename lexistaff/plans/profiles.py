"""Jobs over the rate sheet and schedules: profiles, the rate matrix and name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexistaff import workspace
from lexistaff.operators import rates
from lexistaff.sources.tables import Tables


def translator_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each schedule row with its translator's pair-to-rate map, stored as a table."""
    t = Tables(spark, root)
    profiles = rates.translator_profiles(t.translator_schedules, t.translator_rates)
    return workspace.store(profiles, workspace.output_dir(spark, "translator_profiles"))


def translator_profiles_wide(spark: SparkSession, root: str) -> DataFrame:
    """Store the profiles with one rate column per language pair of the rate sheet, and report those columns.

    Languages compare exactly, so two columns may differ only in case; a session
    of its own tells such names apart and leaves the caller's settings alone."""
    path = workspace.output_dir(spark, "translator_profiles_wide")
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    t = Tables(exact, root)
    columns = rates.rate_columns(t.translator_rates)
    profiles = rates.translator_profiles(t.translator_schedules, t.translator_rates)
    return rates.rate_column_report(workspace.store(rates.wide_profiles(profiles, columns), path), columns)


def rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One rate per translator and directed pair: the first non-null rate in sheet order."""
    return rates.rate_matrix(Tables(spark, root).translator_rates)


def profile_pivot_fixed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One rate column per pair of a fixed list, one row per translator rating any of them."""
    return rates.pivot_rates(Tables(spark, root).translator_rates)


def names_without_rates(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled translator names with no rate row at all."""
    t = Tables(spark, root)
    return rates.names_without_rates(t.translator_schedules, t.translator_rates)


def names_without_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Rated translator names with no schedule row (expected empty)."""
    t = Tables(spark, root)
    return rates.names_without_schedule(t.translator_schedules, t.translator_rates)


def pair_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per directed pair: how many translators offer it and their lowest, highest and mean rate."""
    return rates.pair_rate_summary(Tables(spark, root).translator_rates)
