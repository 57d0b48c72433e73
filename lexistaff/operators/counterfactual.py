"""What a scorer's choices would have brought, judged by tasks that show only the choice made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.backtest_sql import CLEANED_TASKS_SQL, FIRST_CHOICES_SQL_CTE

PAIR = ("SOURCE_LANG", "TARGET_LANG")


def choice_chances(history: DataFrame) -> DataFrame:
    """Each translator's share (``chance``) of the past tasks with one language pair."""
    counts = history.where("TRANSLATOR IS NOT NULL").groupBy(*PAIR, "TRANSLATOR").agg(F.count(F.lit(1)).alias("_own"))
    pairs = counts.groupBy(*PAIR).agg(F.sum("_own").alias("_all"))
    return counts.join(pairs, [*PAIR]).select(*PAIR, "TRANSLATOR", (F.col("_own") / F.col("_all")).alias("chance"))


def expected_quality(requests: DataFrame, recs: DataFrame, chances: DataFrame) -> DataFrame:
    """One row: tasks whose translator the scorer ranks first (``matched``), the quality its first
    choices would bring, and the plain mean quality of all replayed tasks.

    Translators who are often chosen are matched often. Weighing each matched task by
    1 / chance undoes that (self-normalised inverse propensity weighting). Tasks without a
    quality, or with a translator who had no past task with the pair, are not matched."""
    quality = F.when(~F.isnan("QUALITY_EVALUATION"), F.col("QUALITY_EVALUATION"))
    first = recs.where((F.col("rank") == 1) & (F.col("NAME") == F.col("_actual"))).select("REQUEST_ID", F.col("NAME").alias("TRANSLATOR"))
    matched = (requests.select("REQUEST_ID", *PAIR, quality.alias("quality")).where("quality IS NOT NULL").join(first, "REQUEST_ID")
               .join(chances, [*PAIR, "TRANSLATOR"]))
    weighted = matched.agg(F.count(F.lit(1)).alias("matched"), F.try_divide(F.sum(F.col("quality") / F.col("chance")), F.sum(1 / F.col("chance"))).alias("expected_quality"))
    return weighted.crossJoin(requests.agg(F.avg(quality).alias("past_quality")))  # one row each


DEFAULT_SCORER_SQL = f"""
WITH {CLEANED_TASKS_SQL}, {FIRST_CHOICES_SQL_CTE},
past AS (SELECT SOURCE_LANG, TARGET_LANG, TRANSLATOR, count(*) AS own FROM cleaned
         WHERE "CLOSE" < TIMESTAMP '2026-01-01' AND TRANSLATOR IS NOT NULL GROUP BY ALL),
chances AS (SELECT *, own / sum(own) OVER (PARTITION BY SOURCE_LANG, TARGET_LANG) AS chance FROM past),
graded AS (SELECT r.*, c.QUALITY_EVALUATION AS q FROM req r JOIN cleaned c ON c."index" = r.REQUEST_ID
           WHERE c.QUALITY_EVALUATION IS NOT NULL AND NOT isnan(c.QUALITY_EVALUATION)),
hits AS (SELECT g.q, h.chance FROM graded g JOIN ranked k ON k.REQUEST_ID = g.REQUEST_ID AND k.rank = 1 AND k.NAME = g.actual
         JOIN chances h ON h.SOURCE_LANG = g.SOURCE_LANG AND h.TARGET_LANG = g.TARGET_LANG AND h.TRANSLATOR = g.actual)
SELECT 'default' AS scorer, count(*) AS matched, sum(q / chance) / sum(1 / chance) AS expected_quality,
       (SELECT avg(q) FROM graded) AS past_quality FROM hits
"""
