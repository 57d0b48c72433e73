"""Hand-made rows at the edges of each rule: boundaries, nulls, NaN, repeated
keys and case twins. Every row here is made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lexistaff import schemas, workspace
from lexistaff.functions.text import natural_sort_key
from lexistaff.functions.time import hours_between
from lexistaff.operators import audits, cleaning, forms, grid, matching, paging, rates, series
from lexistaff.operators.scan import number_rows, running_sums
from lexistaff.sources import catalog, csv_export, json_records, workbooks

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def _task(index, *, start=T0, length=dt.timedelta(hours=8), working=T0 + dt.timedelta(hours=1),
          delivered=T0 + dt.timedelta(hours=5), src="English", tgt="German", cost=100.0):
    end = None if start is None or length is None else start + length
    return (index, f"P{index}", "PM-A", index, start, end, "Translation", src, tgt, "ana", T0, T0,
            working, delivered, T0, T0, 4.0, 25.0, cost, 8.5, "Acme", "S", "G", "I", "SI")


def _tasks(spark, rows):
    return spark.createDataFrame(rows, schemas.TASK_LOG)


def test_cleaning_boundaries(spark):
    secs = dt.timedelta(seconds=1)
    rows = [
        _task(0, length=36 * secs),                                   # planned length exactly 36 s: dropped
        _task(1, length=37 * secs, working=T0, delivered=T0 + dt.timedelta(hours=1)),  # 37 s: kept
        _task(2, working=T0, delivered=T0 + 36 * secs),               # working time exactly 36 s: dropped
        _task(3, cost=0.0),
        _task(4, cost=-5.0),
        _task(5, cost=None),
        _task(6, cost=float("nan")),
        _task(7, src="German", tgt="German"),                         # same language: dropped
        _task(8, src=None),                                           # one language missing: kept
        _task(9, src=None, tgt=None),                                 # both missing: kept
        _task(10, delivered=None),                                    # no delivery: dropped
        _task(11, length=-dt.timedelta(hours=1)),                     # negative length: dropped
    ]
    out = cleaning.prepare_tasks(_tasks(spark, rows))
    assert out.columns == list(cleaning.PREPARED_COLUMNS)
    assert sorted(r["index"] for r in out.collect()) == [1, 8, 9]
    audit = {r.rule: r.rejected for r in cleaning.cleaning_audit(_tasks(spark, rows)).collect()}
    assert audit == {"task_length": 2, "working_time": 2, "same_language": 1, "cost": 4, "kept": 3}


def test_on_time_at_the_deadline(spark):
    end = T0 + dt.timedelta(hours=8)
    rows = [
        _task(0, delivered=end),                                      # at the deadline: on time
        _task(1, delivered=end + dt.timedelta(seconds=1)),            # a second late
    ]
    measured = cleaning.with_task_measures(_tasks(spark, rows)).orderBy("index")
    assert [r.ON_TIME for r in measured.collect()] == [1, 0]
    no_delivery = cleaning.with_task_measures(_tasks(spark, [_task(2, delivered=None)]))
    assert no_delivery.first().ON_TIME == 0


def test_unknown_column_is_an_error(spark):
    df = _tasks(spark, [_task(0)])
    with pytest.raises(ValueError):
        cleaning.drop_columns(df, ["NOT_A_COLUMN"])
    with pytest.raises(ValueError):
        cleaning.prepare_tasks(df.drop("PM"))


def test_length_in_hours_across_a_clock_change(spark):
    # 2026-03-08 is a daylight-saving change in the test session's zone
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 0, 0), dt.datetime(2026, 3, 8, 4, 30))],
                               "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    assert df.select(hours_between("a", "b")).first()[0] == pytest.approx(4.5)


def test_negative_length_listing(spark):
    rows = [_task(0, length=-dt.timedelta(hours=1)), _task(1, length=dt.timedelta(0)), _task(2)]
    out = cleaning.negative_length_tasks(_tasks(spark, rows)).collect()
    assert [(r["index"], r.TASK_LENGTH) for r in out] == [(0, -1.0)]


def _rates(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSLATOR_RATES)


def _schedules(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSLATOR_SCHEDULES)


def test_first_non_null_rate_in_index_order(spark):
    rows = [
        (5, "ana", "English", "German", None),
        (7, "ana", "English", "German", 20.0),
        (9, "ana", "English", "German", 10.0),
        (1, "ana", None, "German", 30.0),                 # a missing language gives no pair
        (2, "bo", "English", "Japanese", None),           # only null rates: no pair for bo
        (3, "ana", "German", "German", 15.0),             # same-language rates stay
    ]
    got = {(r.TRANSLATOR, r.PAIR): r.HOURLY_RATE for r in rates.rate_matrix(_rates(spark, rows)).collect()}
    assert got == {("ana", "English_German"): 20.0, ("ana", "German_German"): 15.0}
    pivot = rates.pivot_rates(_rates(spark, rows), pairs=(("English", "German", "EN_DE"),)).collect()
    assert [(r.NAME, r.EN_DE) for r in pivot] == [("ana", 20.0)]


def test_profiles_keep_schedules_without_rates(spark):
    sched = _schedules(spark, [(0, "ana", "08:00:00", "16:00:00", 1, 1, 1, 1, 1, 0, 0),
                               (1, "cy", "08:00:00", "16:00:00", 1, 1, 1, 1, 1, 0, 0)])
    r = _rates(spark, [(0, "ana", "English", "German", 20.0), (1, "dee", "English", "German", 30.0)])
    got = {row.NAME: row.RATES for row in rates.translator_profiles(sched, r).collect()}
    assert got == {"ana": {"English_German": 20.0}, "cy": None}


def test_name_differences_are_exact_and_distinct(spark):
    sched = _schedules(spark, [(0, "Kim", "08:00:00", "16:00:00", 1, 1, 1, 1, 1, 0, 0),
                               (1, "Lee", "08:00:00", "16:00:00", 1, 1, 1, 1, 1, 0, 0),
                               (2, "Lee", "09:00:00", "17:00:00", 1, 1, 1, 1, 1, 0, 0)])
    r = _rates(spark, [(0, "kim", "English", "German", 20.0), (1, "kim", "English", "Japanese", 25.0)])
    assert [row.TRANSLATOR for row in rates.names_without_schedule(sched, r).collect()] == ["kim"]
    assert sorted(row.NAME for row in rates.names_without_rates(sched, r).collect()) == ["Kim", "Lee"]


def _numbered(spark, n):
    return spark.createDataFrame([(i, f"name{i % 7}", float(i % 5)) for i in range(n)],
                                 "`index` BIGINT, NAME STRING, v DOUBLE")


def test_page_envelope(spark):
    df = _numbered(spark, 25)
    third = paginate_rows(df, page=3)
    assert [r.position for r in third] == [1, 2, 3, 4, 5]
    assert {(r.total, r.total_pages) for r in third} == {(25, 3)}
    fourth = paginate_rows(df, page=4)
    assert len(fourth) == 1 and fourth[0].position is None and fourth[0].total_pages == 3
    empty = paginate_rows(df.where(F.lit(False)), page=1)
    assert (empty[0].total, empty[0].total_pages, empty[0].position) == (0, 0, None)
    for page, per_page in [(0, 10), (1, 0), (1, 201)]:
        with pytest.raises(ValueError):
            paging.paginate(df, page=page, per_page=per_page)


def paginate_rows(df, **kw):
    return paging.paginate(df, per_page=10, **kw).orderBy("position").collect()


def test_deep_pages_equal_shallow_pages(spark):
    df = _numbered(spark, 57)
    for page in range(1, 8):
        for asc in (True, False):
            shallow = paging.paginate(df, page, 9, "v", asc).collect()
            reversed_topk = paging.paginate(df, page, 9, "v", asc, topk_limit=9).collect()
            numbered = paging.paginate(df, page, 9, "v", asc, topk_limit=0).collect()
            key = sorted((r.position, r["index"]) for r in shallow)
            assert sorted((r.position, r["index"]) for r in reversed_topk) == key
            assert sorted((r.position, r["index"]) for r in numbered) == key


def test_deep_pages_with_repeated_keys(spark):
    df = spark.createDataFrame([(i // 3, float(i // 9)) for i in range(40)], "`index` BIGINT, v DOUBLE")
    for page in range(1, 6):
        near, deep = (paging.paginate(df, page, 8, "v", topk_limit=n).collect() for n in (1000, 0))
        assert near == deep


def test_selection_by_keys(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "b"), (3, "ab"), (None, "ab")], "`index` BIGINT, t STRING")
    ticked = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "`index` BIGINT")
    assert tuple(grid.selection_summary(df, {"t": "a"}, ticked).first()) == (1, 3)


def test_blank_workbook_rows_keep_their_numbers(spark):
    # made-up decoded rows without an index column; row 1 of the first file is blank
    rows = spark.createDataFrame([("a.xlsx", "Clients", n, {"CLIENT_NAME": f"a{n}"}) for n in (0, 2)]
                                 + [("b.xlsx", "Clients", n, {"CLIENT_NAME": f"b{n}"}) for n in (0, 1)],
                                 "file STRING, sheet STRING, row BIGINT, cells MAP<STRING, STRING>")
    table = workbooks.sheet_table(rows, "Clients", "`index` BIGINT, CLIENT_NAME STRING")
    assert {tuple(r) for r in table.collect()} == {(0, "a0"), (2, "a2"), (3, "b0"), (4, "b1")}


def test_duplicate_audit_counts_only_repeated_ids(spark):
    log = spark.createDataFrame([(0, 7, 1.0), (1, 7, 1.0), (2, 7, 2.0), (3, 8, 1.0), (4, None, None), (5, None, None)],
                                "`index` BIGINT, TASK_ID BIGINT, COST DOUBLE")
    assert {tuple(r) for r in audits.duplicate_task_audit(log).collect()} == {(7, 3, 2, 0, 2), (None, 2, 1, 4, 5)}


def test_page_order_nulls_and_bytes(spark):
    df = spark.createDataFrame([(0, "a"), (1, None), (2, "Z"), (3, "é")], "`index` BIGINT, NAME STRING")
    asc = paging.paginate(df, 1, 10, "name", True).orderBy("position").collect()
    assert [r.NAME for r in asc] == [None, "Z", "a", "é"]
    desc = paging.paginate(df, 1, 10, "NAME", False).orderBy("position").collect()
    assert [r.NAME for r in desc] == ["é", "a", "Z", None]


def test_sort_column_is_resolved_not_pasted(spark):
    df = spark.createDataFrame([(1, "b"), (0, "a")], "`index` BIGINT, CLIENT_NAME STRING")
    with pytest.raises(ValueError):
        paging.paginate(df, 1, 10, "TRANSLATOR")
    with pytest.raises(ValueError):
        paging.paginate(df, 1, 10, "index; DROP TABLE x")
    loose = paging.paginate(df, 1, 10, "TRANSLATOR", strict=False).orderBy("position").collect()
    assert [r["index"] for r in loose] == [0, 1]


def test_natural_sort(spark):
    df = spark.createDataFrame([(0, "item10"), (1, "Item2"), (2, None), (3, "item02b"), (4, "item2a")],
                               "`index` BIGINT, NAME STRING")
    out = paging.sort_rows(df, [("NAME", True)], natural=("NAME",)).orderBy("position").collect()
    assert [r.NAME for r in out] == [None, "Item2", "item2a", "item02b", "item10"]
    keys = df.select(natural_sort_key("NAME").alias("k")).collect()
    assert keys[2].k is None


def test_numbering_and_running_sums_match_a_plain_replay(spark):
    # one key holds most rows, as a hot client would
    rows = [(i, "hot" if i % 4 else f"k{i % 3}", float((i * 7) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "`index` BIGINT, k STRING, v DOUBLE")
    order = [F.col("v").asc(), F.col("index").asc()]
    numbered = number_rows(df, order, num_partitions=5).collect()
    expected = {idx: pos for pos, (idx, _, _) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert {r["index"]: r.row_position for r in numbered} == expected
    sums = running_sums(df, ["k"], [F.col("index").asc()], ["v"], num_partitions=5).collect()
    running, want = {}, {}
    for idx, k, v in sorted(rows):
        running[k] = running.get(k, 0.0) + v
        want[idx] = running[k]
    assert {r["index"]: r.cum_v for r in sums} == pytest.approx(want)


def test_csv_round_trip_keeps_text(spark):
    rows = [(0, "Acme, Inc.", 20.0, 7.5, "Price"),
            (1, 'The "Best" Co', None, 0.0, None),
            (2, "  Crème brûlée  ", 35.0, 8.0, ""),
            (3, "line\nbreak", float("nan"), 7.0, "Deadline")]
    df = spark.createDataFrame(rows, schemas.CLIENT_TERMS)
    folder = workspace.output_dir(spark, "csv_test")
    csv_export.export_csv(df, folder)
    header = spark.read.text(folder).where(F.col("value").contains("CLIENT_NAME")).first().value
    assert next(csv.reader([header])) == ["", "CLIENT_NAME", "SELLING_HOURLY_PRICE", "MIN_QUALITY", "WILDCARD"]
    back = csv_export.read_csv_export(spark, folder, df.schema).orderBy("index").collect()
    for got, want in zip(back, rows):
        for a, b in zip(got, want):
            assert (isinstance(b, float) and math.isnan(b) and math.isnan(a)) or a == b


def test_publish_refuses_to_overwrite(spark):
    df = spark.createDataFrame([(0, "Acme", 20.0, 7.0, "Price")], schemas.CLIENT_TERMS)
    db = f"test_{uuid.uuid4().hex[:8]}"
    location = workspace.output_dir(spark, "catalog_test")
    counts = catalog.publish_tables(spark, {"client_terms": df}, db, location).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("client_terms", 1)]
    with pytest.raises(ValueError):
        catalog.publish_tables(spark, {"client_terms": df}, db, location)


def test_json_records_name_every_column(spark):
    rows = [_task(0, src=None, cost=float("nan"))]
    rec = json_records.to_json_records(_tasks(spark, rows)).first()
    obj = json.loads(rec.json)
    assert set(obj) == {f.split()[0].strip("`") for f in schemas.TASK_LOG.split(", ")}
    assert obj["SOURCE_LANG"] is None and obj["COST"] is None
    assert obj["START"] == "2026-03-02T09:00:00"


def test_trailing_days_are_inclusive(spark):
    anchor = dt.date(2024, 6, 30)
    days = [anchor - dt.timedelta(days=i) for i in range(91)] + [anchor + dt.timedelta(days=1)]
    df = spark.createDataFrame([(d, 1, 1) for d in days], schemas.TRAFFIC_DAILY)
    counts = [series.trailing_days(df, anchor, n).count() for n in (7, 30, 90)]
    assert counts == [9, 32, 92]  # 8, 31 and 91 days up to the anchor, plus the day after it


def test_stack_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 3), 5, 3), (dt.date(2024, 6, 4), 2, None)],
                               schemas.TRAFFIC_DAILY)
    out = {(r.date.day, r.series): (r.lower, r.upper, r.label) for r in series.stack_series(df).collect()}
    assert out[(3, "mobile")] == (0, 3, "Jun 3")
    assert out[(3, "desktop")] == (3, 8, "Jun 3")
    assert out[(4, "mobile")] == (0, 0, "Jun 4") and out[(4, "desktop")] == (0, 2, "Jun 4")


def test_form_lengths_count_utf16_units(spark):
    desc = "d" * 20
    rows = [(0, "a" * 4, desc), (1, "a" * 5, desc), (2, "a" * 32, desc), (3, "a" * 33, desc),
            (4, "\U0001F600\U0001F600\U0001F600", desc),    # three emoji, six UTF-16 units
            (5, None, "x" * 101)]
    df = spark.createDataFrame(rows, "REPORT_ID BIGINT, TITLE STRING, DESCRIPTION STRING")
    got = {r.REPORT_ID: (r.valid, list(r.errors)) for r in forms.validate_report_lengths(df).collect()}
    assert [got[i][0] for i in range(5)] == [False, True, True, False, True]
    assert got[5][1] == ["Bug title is required.", "Description must be at most 100 characters."]


def _cand(name, start, end, flags, src="English", tgt="German", rate=20.0):
    return (name, src, tgt, rate, start, end, *flags)


CAND_SCHEMA = ("NAME STRING, SOURCE_LANG STRING, TARGET_LANG STRING, HOURLY_RATE DOUBLE, "
               "SHIFT_START STRING, SHIFT_END STRING, MON INT, TUES INT, WED INT, THURS INT, "
               "FRI INT, SAT INT, SUN INT")
REQ_SCHEMA = ("REQUEST_ID BIGINT, MANUFACTURER STRING, SOURCE_LANG STRING, TARGET_LANG STRING, "
              "`START` TIMESTAMP_NTZ, `END` TIMESTAMP_NTZ, HOURS DOUBLE")


def _brute_hours(start_t, end_t, flags, a, b):
    """Shift hours in [a, b) by walking every day from the day before ``a``."""
    s = dt.datetime.strptime(start_t, "%H:%M:%S").time()
    e = dt.datetime.strptime(end_t, "%H:%M:%S").time()
    total, day = 0.0, a.date() - dt.timedelta(days=1)
    while day <= b.date():
        if flags[day.weekday()] == 1:
            lo = dt.datetime.combine(day, s)
            hi = dt.datetime.combine(day + dt.timedelta(days=1 if e <= s else 0), e)
            total += max(0.0, (min(hi, b) - max(lo, a)).total_seconds() / 3600)
        day += dt.timedelta(days=1)
    return total


def test_available_hours_against_day_by_day_walk(spark):
    wed_only = (0, 0, 1, 0, 0, 0, 0)
    cands = [_cand("night", "23:00:00", "09:00:00", wed_only),
             _cand("week", "08:30:00", "17:15:00", (1, 1, 1, 1, 1, 0, 0)),
             _cand("allday", "00:00:00", "00:00:00", (1, 0, 1, 0, 1, 0, 1)),
             _cand("noflags", "09:00:00", "17:00:00", (None,) * 7),
             _cand("notime", None, "17:00:00", (1,) * 7)]
    thu = dt.datetime(2026, 10, 8)  # a Thursday
    windows = [(thu, thu + dt.timedelta(hours=12)),
               (thu - dt.timedelta(days=1, hours=1), thu + dt.timedelta(days=17, minutes=30)),
               (thu + dt.timedelta(hours=3), thu + dt.timedelta(hours=3)),
               (thu, thu - dt.timedelta(hours=5))]
    reqs = [(i, "Acme", "English", "German", a, b, 1.0) for i, (a, b) in enumerate(windows)]
    out = matching.available_hours(spark.createDataFrame(reqs, REQ_SCHEMA),
                                   spark.createDataFrame(cands, CAND_SCHEMA)).collect()
    got = {(r.REQUEST_ID, r.NAME): r.hours for r in out}
    assert got[(0, "night")] == pytest.approx(9.0)
    for (rid, name), hours in got.items():
        cand = next(c for c in cands if c[0] == name)
        a, b = windows[rid]
        if name == "notime":  # a missing shift time gives no shifts
            assert hours == 0.0
            continue
        flags = tuple(f if f is not None else 0 for f in cand[6:])
        assert hours == pytest.approx(_brute_hours(cand[4], cand[5], flags, a, b) if b > a else 0.0,
                                      abs=1e-9), (rid, name)


def test_wildcard_relaxes_only_without_an_eligible_candidate(spark):
    schema = ("REQUEST_ID BIGINT, NAME STRING, WILDCARD STRING, price_ok BOOLEAN, quality_ok BOOLEAN, "
              "available_ok BOOLEAN, eligible BOOLEAN")
    rows = [
        (1, "a", "Price", True, True, True, True),       # request 1 has an eligible candidate
        (1, "b", "Price", False, True, True, False),
        (2, "a", "Price", False, True, True, False),     # none eligible: price is ignored
        (2, "b", "Price", False, False, True, False),
        (3, "a", "Deadline", True, True, False, False),  # deadline ignores availability
        (3, "b", "Deadline", False, True, False, False),
        (4, "a", "unknown", True, True, False, False),   # an unknown wildcard relaxes nothing
        (5, "a", None, True, False, True, False),
    ]
    out = matching.relax_wildcard(spark.createDataFrame(rows, schema)).collect()
    got = sorted((r.REQUEST_ID, r.NAME, r.relaxed) for r in out)
    assert got == [(1, "a", None), (2, "a", "Price"), (3, "a", "Deadline")]


def test_recommend_breaks_ties_by_rate_then_name(spark):
    rows = [Row(REQUEST_ID=1, NAME=n, score=s, HOURLY_RATE=r)
            for n, s, r in [("d", 0.9, 30.0), ("c", 0.9, 20.0), ("b", 0.9, 20.0), ("a", 0.5, 5.0)]]
    out = matching.recommend(spark.createDataFrame(rows), n=3).orderBy("rank").collect()
    assert [(r.rank, r.NAME) for r in out] == [(1, "b"), (2, "c"), (3, "d")]


def test_parse_timestamps(spark):
    from lexistaff.functions.time import parse_timestamps

    df = spark.createDataFrame([("2024-03-01T12:00:00", None), ("2024-03-01 12:30:00.5", "x")],
                               "a STRING, b STRING")
    got = [r.a for r in parse_timestamps(df, ["a"]).collect()]
    assert got == [dt.datetime(2024, 3, 1, 12, 0), dt.datetime(2024, 3, 1, 12, 30, 0, 500000)]
    nulls = spark.createDataFrame([(None,)], "a STRING")
    assert parse_timestamps(nulls, ["a"]).first().a is None
    with pytest.raises(Exception):
        parse_timestamps(spark.createDataFrame([("junk",)], "a STRING"), ["a"]).collect()


def test_coverage_counts_per_pair(spark):
    reqs = spark.createDataFrame(
        [(1, "EN", "ES"), (2, "EN", "ES"), (3, "EN", "ES"), (4, "EN", "ES"), (5, "EN", "DE"), (6, "EN", "DE")],
        "REQUEST_ID BIGINT, SOURCE_LANG STRING, TARGET_LANG STRING")
    recs = spark.createDataFrame(
        [(1, "a", None), (1, "b", None),           # eligible candidates
         (2, "a", "Price"), (2, "c", "Price"),      # kept only by relaxing price
         (3, "a", "Deadline"),                      # kept only by relaxing the deadline
         (5, "d", None)],                           # request 4 and 6 kept nobody
        "REQUEST_ID BIGINT, NAME STRING, relaxed STRING")
    got = {(r.SOURCE_LANG, r.TARGET_LANG): r for r in matching.coverage_by_pair(reqs, recs).collect()}
    es, de = got[("EN", "ES")], got[("EN", "DE")]
    assert (es.requests, es.with_eligible, es.relaxed_price, es.relaxed_quality, es.relaxed_deadline,
            es.without_kept) == (4, 1, 1, 0, 1, 1)
    assert es.eligible_share == pytest.approx(0.25)
    assert (de.requests, de.with_eligible, de.without_kept, de.eligible_share) == (2, 1, 1, 0.5)
    assert list(matching.coverage_by_pair(reqs, recs).columns) == list(matching.COVERAGE_COLUMNS)
