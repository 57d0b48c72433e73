"""Cheap estimates over the whole task log.

Greenwald-Khanna quantiles and HyperLogLog++ distinct counts are mergeable
sketches: each task summarises its rows, only the small sketches shuffle,
and the result does not depend on row order or partitioning. Distinct counts
of small groups (translators per client) are taken exactly from map-side
deduplicated pairs, which is both cheaper and exact at that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = DISTINCT_RSD,
                              name: str = "estimate") -> DataFrame:
    """HyperLogLog++ distinct count per group. Suited to groups with very many
    distinct values; below a few dozen, two values sharing one of the sketch's
    registers already costs several percent, and every map task ships a
    buffer of 2^14 registers per group whatever the group holds."""
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(name))


def distinct_per_group(df: DataFrame, group: str, value: str, name: str = "estimate") -> DataFrame:
    """Exact distinct non-null ``value`` count per non-null ``group``, as a double.

    Two aggregations: (group, value) pairs are deduplicated map-side, so only
    distinct pairs shuffle (a hot group shuffles one row per distinct value and
    task, never its raw rows), and the pairs are then counted per group, again
    combined map-side. When each group holds few distinct values this moves
    less data than one fixed-size sketch per group and task, and it is exact.
    """
    pairs = df.where(F.col(group).isNotNull()).select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(value).cast("double").alias(name))


def approx_quantiles(df: DataFrame, group: str, value: str, probs=(0.5, 0.9, 0.99),
                     names=("p50", "p90", "p99"), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: the row count and the given quantiles of ``value`` from a mergeable percentile sketch
    (rank error at most n / ``accuracy``)."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(group, "tasks", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with counts.

    Counts combine map-side; the grand total is a scalar subquery over the
    same aggregate, evaluated once and broadcast as a literal.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = counts.select(F.sum("rows_estimate")).scalar()
    return (counts.where(F.col("rows_estimate") >= F.lit(min_share) * total)
            .select(column, "rows_estimate", (F.col("rows_estimate") / total).alias("share")))


BUSIEST_CLIENTS_SQL = """
WITH c AS (SELECT MANUFACTURER, count(*) AS rows_estimate FROM task_log WHERE MANUFACTURER IS NOT NULL GROUP BY 1),
t AS (SELECT sum(rows_estimate) AS n FROM c)
SELECT MANUFACTURER, rows_estimate, rows_estimate / n AS share FROM c, t WHERE rows_estimate >= 0.01 * n
"""

DISTINCT_TRANSLATORS_SQL = """
SELECT MANUFACTURER, CAST(count(DISTINCT TRANSLATOR) AS DOUBLE) AS translators
FROM task_log WHERE MANUFACTURER IS NOT NULL GROUP BY MANUFACTURER
"""
