"""Key helpers for the small dimension sheets (schedules, clients, rates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, key: str, columns, order: str = "index") -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order`` value.

    A grouped ``min_by`` combines map-side, so a key repeated millions of
    times still shuffles one partial row per task.
    """
    picked = F.min_by(F.struct(*columns), F.col(order)).alias("_row")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(picked).select(key, "_row.*")
