"""Jobs whose answer is an estimate or a model, checked against exact
recounts, a plain replay or held-out error on the given tables."""

from __future__ import annotations

import json
import math

import duckdb

from lexistaff.operators import cleaning
from lexistaff.plans import history, storage
from lexistaff.sources.tables import Tables
from tests.conftest import duck


def test_distinct_translator_estimates_within_five_percent(spark, medium):
    got = {r.MANUFACTURER: r.translators
           for r in history.approx_distinct_translators_per_client(spark, medium).collect()}
    exact = dict(duck(medium).execute(
        "SELECT MANUFACTURER, count(DISTINCT TRANSLATOR) FROM task_log "
        "WHERE MANUFACTURER IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for client, n in exact.items():
        assert abs(got[client] - n) <= 0.05 * n, client


def test_distinct_estimates_do_not_depend_on_partitioning(spark, medium):
    from lexistaff.operators import sketches
    log = Tables(spark, medium).task_log
    a = sketches.approx_distinct_per_group(log, "MANUFACTURER", "TRANSLATOR").collect()
    b = sketches.approx_distinct_per_group(log.repartition(13, "TRANSLATOR"), "MANUFACTURER",
                                           "TRANSLATOR").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_working_time_quantiles_within_rank_error(spark, medium):
    got = {r.TASK_TYPE: r for r in history.approx_working_time_quantiles(spark, medium).collect()}
    values = {}
    for task_type, wt in cleaning.prepare_tasks(Tables(spark, medium).task_log).select(
            "TASK_TYPE", "TRANSLATOR_WORKING_TIME").collect():
        values.setdefault(task_type, []).append(wt)
    assert set(got) == set(values)
    for task_type, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[task_type]
        assert row.tasks == n
        slack = max(1.0, 0.01 * n)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, (task_type, q)
            assert any(abs(r - q * n) <= slack for r in ranks), (task_type, q, est)


def test_task_json_round_trip(spark, data_root):
    root = f"{data_root}/odd"
    out = {r["index"]: json.loads(r.json) for r in storage.tasks_as_json(spark, root).collect()}
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM '{root}/task_log.parquet'")
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    assert len(out) == len(rows)
    for row in rows:
        obj = out[row[0]]
        assert list(obj) == names
        for name, value in zip(names, row):
            if value is None or (isinstance(value, float) and math.isnan(value)):
                assert obj[name] is None
            elif hasattr(value, "isoformat"):
                text = value.isoformat()
                assert obj[name] == text, (name, obj[name], text)
            else:
                assert obj[name] == value
