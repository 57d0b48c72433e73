"""Forecasts against simple guesses on tasks that they have not seen, and estimators on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lexistaff.operators import counterfactual, demand, fair_scores, pairings
from lexistaff.operators.curation import CURATED_TASKS_SQL_CTE
from lexistaff.plans import history
from tests.conftest import assert_rows_equal, duck


def _against(df, root, sql):
    con = duck(root)
    con.register("forecast", df.toPandas())
    return con.execute(sql).fetchone()


def test_demand_forecast_beats_last_week(spark, medium):
    ours, last_week, rows = _against(history.pair_demand_forecast(spark, medium), medium, f"""
        WITH {CURATED_TASKS_SQL_CTE},
        daily AS (SELECT SOURCE_LANG, TARGET_LANG, CAST("START" AS DATE) AS d, count(*) AS n FROM curated GROUP BY ALL)
        SELECT sum((expected_tasks - actual_tasks) ** 2), sum((coalesce(n, 0) - actual_tasks) ** 2), count(*)
        FROM forecast f LEFT JOIN daily y ON y.SOURCE_LANG = f.SOURCE_LANG AND y.TARGET_LANG = f.TARGET_LANG
             AND y.d = DATE '2026-08-25' + CAST(date_diff('day', DATE '2026-09-01', CAST(f.date AS DATE)) % 7 AS INTEGER)""")
    assert rows % 28 == 0 and ours < last_week


def test_demand_counts_days_without_tasks(spark):
    rows = [("en", "de", dt.datetime(2026, 8, 1 + i, 9)) for i in range(0, 30, 2)] + [("en", "fr", dt.datetime(2026, 9, 2, 9)), (None, "de", dt.datetime(2026, 8, 3))]
    table = spark.createDataFrame(rows, "SOURCE_LANG string, TARGET_LANG string, START timestamp_ntz")
    got = demand.pair_demand_forecast(table, dt.date(2026, 9, 1), half_life=1e6, steadiness=1e9).collect()
    assert len(got) == 28 and {r.TARGET_LANG for r in got} == {"de"}
    assert all(abs(r.expected_tasks - 15 / 31) < 1e-3 and r.actual_tasks == 0 for r in got)


def test_fair_scores_by_hand(spark):
    # means 2 and 8 of two tasks each, 5 of one: N = 5, T = 3, M = 5, within = 4 / 2 = 2
    rows = [("a", 1.0, 1), ("a", 3.0, 1), ("b", 7.0, 1), ("b", 9.0, 1), ("c", 5.0, 1), ("c", float("nan"), 1), ("c", None, 1)]
    table = spark.createDataFrame(rows, "TRANSLATOR string, QUALITY_EVALUATION double, ON_TIME int")
    names = spark.createDataFrame([("a",), ("c",), ("new",), (None,), ("a",)], "NAME string")
    between = (2 * 9 + 2 * 9 + 0 - 2 * 2) / (5 - 9 / 5)
    a = 5 - 3 * between / (between + 1)
    assert_rows_equal(fair_scores.fair_translator_scores(table, names).collect(), [("a", 2, a, 1.0, a), ("c", 3, 5.0, 1.0, 5.0), ("new", 0, 5.0, 1.0, 5.0)])
    assert_rows_equal(fair_scores.fair_translator_scores(table.limit(0), names).collect(), [(n, 0, None, None, None) for n in ("a", "c", "new")])


def test_weighing_by_chance_recovers_the_true_quality(spark):
    """Simulated assignments: good translators were chosen more often, the scorer picks at random."""
    pick = random.Random(11)
    names, odds, quality = ["x", "y", "z"], [8, 3, 1], {"x": 9.0, "y": 6.0, "z": 3.0}
    tasks = [(i, "en", "de", *pick.choices(names, odds)) for i in range(12_000)]
    requests = spark.createDataFrame([(i, s, t, quality[n]) for i, s, t, n in tasks], "REQUEST_ID long, SOURCE_LANG string, TARGET_LANG string, QUALITY_EVALUATION double")
    recs = spark.createDataFrame([(i, 1, pick.choice(names), n) for i, _, _, n in tasks], "REQUEST_ID long, rank int, NAME string, _actual string")
    chances = counterfactual.choice_chances(spark.createDataFrame(tasks, "id long, SOURCE_LANG string, TARGET_LANG string, TRANSLATOR string"))
    got = counterfactual.expected_quality(requests, recs, chances).first()
    assert got.past_quality > 7.5 and abs(got.expected_quality - 6.0) < 0.3
    nothing = counterfactual.expected_quality(requests.limit(0), recs, chances).first()
    assert (nothing.matched, nothing.expected_quality, nothing.past_quality) == (0, None, None)


def test_pairings_without_any_graded_task(spark, tmp_path):
    table = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", float("nan"))], "index long, TRANSLATOR string, MANUFACTURER string, QUALITY_EVALUATION double")
    pairings.fit_pairings(table, str(tmp_path / "model"))
    asked = table.union(table.select(F.lit(3), F.lit("a"), F.lit("y"), F.lit(None)).limit(1))
    got = pairings.predict_pairings(asked, str(tmp_path / "model")).collect()
    assert sorted((r["index"], r.new_pairing, r.predicted_quality) for r in got) == [(1, False, 0.0), (2, False, 0.0), (3, True, 0.0)]
