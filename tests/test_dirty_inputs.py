"""Inputs that clean tables do not show: folder tables, early closings, ill-typed requests. All rows are made up."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from lexistaff.operators.reports import pair_supply_demand
from lexistaff.plans import streams
from lexistaff.streaming.intake import RequestDesk

STREAMS = ["stream_task_status_latest", "stream_status_counts_hourly", "stream_cycle_times", "stream_late_events",
           "stream_request_intake", "upsert_task_log"]


@pytest.fixture(scope="module")
def folder_tables(spark, small, tmp_path_factory):
    """The smallest tables, those that streams read stored as folders of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("status_events", "task_requests", "task_log"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    shutil.copy(f"{small}/client_terms.parquet", root)
    return root


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_tables_stored_as_folders(spark, small, folder_tables, job):
    run = getattr(streams, job)
    rows = lambda root: sorted(map(repr, run(spark, root).collect()))
    assert rows(folder_tables) == rows(small) != []


def test_intake_without_a_valid_request_reads_as_quarantine(spark, tmp_path):
    spark.createDataFrame([(1, datetime(2024, 1, 1), "no JSON")], "REQUEST_ID long, RECEIVED_AT timestamp_ntz, BODY string").write.parquet(f"{tmp_path}/in")
    desk = RequestDesk(f"{tmp_path}/desk", spark.createDataFrame([], "CLIENT_NAME string"))
    desk.run(spark.readStream.schema(spark.read.parquet(f"{tmp_path}/in").schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/checkpoint")
    assert [(r.REQUEST_ID, r.valid) for r in desk.verdicts().collect()] == [(1, False)]


def test_a_pair_rated_only_by_unscheduled_translators_stays(spark):
    tasks = spark.createDataFrame([], "SOURCE_LANG string, TARGET_LANG string")
    rates = spark.createDataFrame([(0, "A", "en", "de", 20.0)], "index long, TRANSLATOR string, SOURCE_LANG string, TARGET_LANG string, HOURLY_RATE double")
    days = ", ".join(f"{d} int" for d in ("MON", "TUES", "WED", "THURS", "FRI", "SAT", "SUN"))
    schedules = spark.createDataFrame([], f"index long, NAME string, START string, END string, {days}")
    assert [tuple(r) for r in pair_supply_demand(tasks, rates, schedules).collect()] == [("en", "de", 0, 0, None)]
