"""Workbooks received from offices, on small files made up for these tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from lexistaff import schemas, workspace
from lexistaff.operators.rate_history import current_rate_maps, rate_history
from lexistaff.plans import offices
from lexistaff.sources import received

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, list], date1904: bool = False) -> bytes:
    """A workbook of inline text, numbers and times; ``None`` for a row leaves it out of the file."""
    start = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)

    def cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, dt.datetime):
            return f'<c s="1"><v>{(value - start) / dt.timedelta(days=1)!r}</v></c>'
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f"<c><v>{value}</v></c>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
        archive.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{OFFICE}">'
                         f'<workbookPr date1904="{int(date1904)}"/><sheets>{listed}</sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels",
                         '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                         + "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>'
                                   for i in range(1, len(sheets) + 1)) + "</Relationships>")
        archive.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
                                          "</styleSheet>")
        for i, rows in enumerate(sheets.values(), 1):
            body = "".join(f'<row r="{r}">{"".join(map(cell, row))}</row>'
                           for r, row in enumerate(rows, 1) if row is not None)
            archive.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buffer.getvalue()


def books(spark, rows):
    received_at = dt.datetime(2026, 11, 1, 9)
    return spark.createDataFrame([(i, f"{i}.xlsx", at or received_at, content) for i, at, content in rows],
                                 schemas.OFFICE_WORKBOOKS)


HEADER = ["TASK_ID", "START", "PM"]
NOON = dt.datetime(2026, 11, 2, 12, 0, 7)


@pytest.fixture()
def log(spark):
    stored = received.ReceivedLog(workspace.output_dir(spark, "test_received_log"))
    stored.create(spark.createDataFrame([(41, "P")], "index BIGINT, PROJECT_ID STRING").selectExpr(
        *[c if c in ("`index`", "PROJECT_ID") else f"CAST(NULL AS {t}) AS {c}" for c, t in
          (column.split() for column in schemas.TASK_LOG.split(", "))]))
    return stored


def test_rows_are_numbered_on_from_the_log_and_appended_once(spark, log):
    whole = workbook({"Data": [HEADER, [1, NOON, " a "], None, [None, None, None], [2, None, "b"], [None] * 3]})
    other_dates = workbook({"Rates": [], "Data": [HEADER[::-1], ["c", NOON, 3]]}, date1904=True)
    received_books = books(spark, [(12, None, other_dates), (3, None, whole), (5, None, None), (7, None, whole[:300]),
                                   (9, None, workbook({"Data": [HEADER]}))])
    for _ in range(2):
        log.append(received_books)
        rows = log.tasks(spark).where("WORKBOOK_ID IS NOT NULL").orderBy("index")
        assert [tuple(r) for r in rows.select("index", "WORKBOOK_ID", "TASK_ID", "START", "PM").collect()] == [
            (42, 3, 1, NOON, " a "), (45, 3, 2, None, "b"), (46, 12, 3, NOON, "c")]
        assert sorted(r.WORKBOOK_ID for r in log.unreadable(spark).collect()) == [5, 7]
    log.append(books(spark, [(1, None, workbook({"Data": [HEADER, [4, NOON, "d"]]}))]))
    assert log.tasks(spark).where("TASK_ID = 4").first()["index"] == 47


def test_a_workbook_damaged_half_way_gives_no_rows(spark):
    good = workbook({"Data": [HEADER, [1, NOON, "a"]], "More": [HEADER, [2, NOON, "b"]]})
    with zipfile.ZipFile(io.BytesIO(good)) as archive:
        parts = {n: archive.read(n) for n in archive.namelist()}
    parts["xl/worksheets/s2.xml"] = parts["xl/worksheets/s2.xml"][:-20]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in parts.items():
            archive.writestr(name, data)
    readable, unreadable = received.decode_received(books(spark, [(1, None, buffer.getvalue()), (2, None, good)]))
    assert {r.WORKBOOK_ID for r in readable.collect()} == {2}
    assert unreadable.first().reason.startswith("ParseError")


def test_rates_change_only_when_restated_otherwise(spark):
    header = ["HOURLY_RATE", "TRANSLATOR", "SOURCE_LANG", "TARGET_LANG"]
    days = [dt.datetime(2026, 10, d) for d in (1, 2, 3)]

    def sheet(*rates):
        return workbook({received.RATE_SHEET: [header, *[[r, "Ann", "en", "de"] for r in rates]]})

    received_books = books(spark, [
        (1, days[0], sheet(20.0)), (2, days[1], sheet(None, 25.0, 99.0)), (3, days[1], sheet(None)),
        (4, days[2], sheet(31.0)), (5, days[2], sheet(30.0)),
        (6, days[2], workbook({received.RATE_SHEET: [header, [9.0, "Bob", "en", "de"], [9.0, None, "en", "de"]]}))])
    sheet_rates = spark.createDataFrame([(0, "Ann", "en", "de", 20.0)], schemas.TRANSLATOR_RATES)
    readable, _ = received.decode_received(received_books)
    history = rate_history(sheet_rates, received.restated_rates(readable, received_books))
    columns = ("TRANSLATOR", "version", "HOURLY_RATE", "valid_from", "valid_to")
    assert [tuple(r) for r in history.select(*columns).orderBy("TRANSLATOR", "version").collect()] == [
        ("Ann", 1, 20.0, None, days[1]), ("Ann", 2, 25.0, days[1], days[2]), ("Ann", 3, 30.0, days[2], None),
        ("Bob", 1, 9.0, days[2], None)]
    assert {r.TRANSLATOR: r.RATES for r in current_rate_maps(history).collect()} == {
        "Ann": {"en_de": 30.0}, "Bob": {"en_de": 9.0}}


def test_the_sheet_keeps_every_schedule_row(spark, small):
    sheet = offices.refresh_translator_sheet(spark, small)
    schedules = spark.read.parquet(f"{small}/translator_schedules.parquet")
    assert sheet.select(schedules.columns).exceptAll(schedules).isEmpty() and sheet.count() == schedules.count()
    assert sheet.where("task_count > 0 AND mean_working_time IS NULL").isEmpty()
    assert not sheet.where("task_count > 0").isEmpty()


def test_new_indexes_never_repeat(spark, small):
    new = offices.append_office_workbooks(spark, small).select("index")
    old = spark.read.parquet(f"{small}/task_log.parquet").select("index")
    assert not new.isEmpty() and new.union(old).distinct().count() == new.count() + old.count()
