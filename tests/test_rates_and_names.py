"""Rates of the day, misspelt names and staffed requests against plain searches. All names are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lexistaff.operators.name_matching import name_corrections
from lexistaff.operators.rate_history import at_rate_of_day
from tests.conftest import assert_rows_equal


def _day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


@pytest.mark.parametrize("partitions", [1, 7])
def test_tasks_get_the_rate_that_held_at_their_start(spark, partitions):
    pick = random.Random(4)
    keys = [("hot", "en", "de")] * 6 + [(t, "en", x) for t in ("a", "b", "c") for x in ("de", "fr")]
    periods = {k: [(None if i == 0 and k[2] == "de" else _day(pick.randrange(400)), 10.0 + i) for i in range(12 if k[0] == "hot" else 2)] for k in keys}
    periods = {k: sorted({at: r for at, r in p}.items(), key=lambda x: (x[0] is not None, x[0])) for k, p in periods.items()}
    tasks = [(i, i, *pick.choice([*keys, (None, "en", "de"), ("hot", "en", None), ("unknown", "en", "de")]), pick.choice([_day(pick.randrange(400)), _day(0), None]),
              pick.choice([2.0, None, float("nan")])) for i in range(600)]
    table = spark.createDataFrame(tasks, "index long, TASK_ID long, TRANSLATOR string, SOURCE_LANG string, TARGET_LANG string, START timestamp_ntz, HOURS double")
    table = table.withColumns({"HOURLY_RATE": F.lit(1.0), "COST": F.lit(2.0)})
    history = spark.createDataFrame([(*k, r, at) for k, p in periods.items() for at, r in p], "TRANSLATOR string, SOURCE_LANG string, TARGET_LANG string, HOURLY_RATE double, valid_from timestamp_ntz")
    expected = []
    for i, _, name, source, target, start, hours in tasks:
        held = [r for at, r in periods.get((name, source, target), []) if start is not None and (at is None or at <= start)]
        rate = held[-1] if held else None
        expected.append((i, rate, rate * hours if rate and hours == 2.0 else None))
    got = at_rate_of_day(table, history, num_partitions=partitions)
    assert_rows_equal(got.select("index", "agreed_rate", "agreed_cost").collect(), expected)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_names_within_two_edits_are_found(spark):
    pick = random.Random(9)
    known = ["Ann", "Bo", "é", "", "Anna Lindqvist", "Jörg Weiß", "😀 Studio", "x" * 60 + " North", "x" * 60 + " South", *("".join(pick.choice("abc ") for _ in range(pick.randrange(1, 9))) for _ in range(30))]
    wrong = []
    for name in known * 6:
        letters = list(name)
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(letters) + 1)
            letters[at : at + pick.randrange(2)] = pick.choice(["", "q", "É", " "])
        wrong.append("".join(letters))
    used = spark.createDataFrame([("client", n) for n in [*wrong, None, "nobody like this"]] + [("translator", "Ann ")], "kind string, name string")
    right = spark.createDataFrame([("client", n) for n in [*known, None, "Ann"]], "kind string, known_name string")
    expected = [("client", w, k, d, wrong.count(w)) for w in set(wrong) - set(known) for k in set(known) if (d := _edits(w.strip().lower(), k.strip().lower())) <= 2]
    assert_rows_equal(name_corrections(used, right).collect(), expected)
