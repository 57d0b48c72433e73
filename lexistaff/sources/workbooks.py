"""Read a folder of spreadsheet workbooks (Office Open XML, ``.xlsx``) into
Spark tables, every sheet with its first row as the header.

A workbook is a zip archive and cannot be split, so the unit of parallelism is
the file: ``binaryFile`` lists the folder, and each task decodes its files
with the standard library (``zipfile`` and a streaming XML parser) and emits
Arrow batches of long rows ``(file, sheet, row, cells)``, where ``cells`` maps
a header name to the cell's text. Typing happens afterwards in Spark with
plain casts, so a sheet becomes a typed table without any Python per field.

Decoded rows are kept as text on purpose: a spreadsheet column has no type of
its own, and the declared schema of each agency table decides how to read it.
Dates are stored in a workbook as day numbers with a date style; they come out
as ISO text (``yyyy-MM-dd HH:mm:ss.SSSSSS``) exact to the microsecond.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lexistaff.operators.matching import broadcast_if_small

ROWS_SCHEMA = "file STRING, sheet STRING, row BIGINT, cells MAP<STRING, STRING>"

# Sheet names of the agency workbook and the tables they hold.
AGENCY_SHEET_TABLES = {
    "Data": "task_log",
    "Schedules": "translator_schedules",
    "Clients": "client_terms",
    "TranslatorsCost+Pairs": "translator_rates",
}

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376, part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

# What decoding a damaged or encrypted workbook can raise.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ParseError, LookupError, ValueError, EOFError, OverflowError,
               NotImplementedError, RuntimeError)

# Key of a failure's reason among the ``cells`` of an unreadable workbook's row.
REASON = "reason"

# Rows per Arrow batch handed back to Spark.
_BATCH_ROWS = 8192

_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_MICROS_PER_DAY = 86_400_000_000


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date when it has a date or time token
    outside quoted text and bracketed colours or locales."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return re.search(r"[ymdhs]", plain, re.IGNORECASE) is not None


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell styles whose number format is a date."""
    try:
        data = zf.read("xl/styles.xml")
    except KeyError:
        return set()
    custom, styles, in_xfs = {}, [], False
    for event, el in iterparse(io.BytesIO(data), events=("start", "end")):
        if event == "start" and el.tag == f"{_MAIN}cellXfs":
            in_xfs = True
        elif event == "end" and el.tag == f"{_MAIN}cellXfs":
            in_xfs = False
        elif event == "end" and el.tag == f"{_MAIN}numFmt":
            custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
        elif event == "end" and el.tag == f"{_MAIN}xf" and in_xfs:
            styles.append(int(el.get("numFmtId", "0")))
    out = set()
    for i, fmt in enumerate(styles):
        if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            out.add(i)
    return out


_ESCAPED_CHAR = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _string(node) -> str:
    """Text of a string item, its rich-text runs joined; ``_xHHHH_`` stands
    for a character that XML cannot carry (ECMA-376 ST_Xstring)."""
    text = "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    if "_x" in text:
        text = _ESCAPED_CHAR.sub(lambda m: chr(int(m.group(1), 16)), text)
    return text


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, el in iterparse(data, events=("end",)):
        if el.tag == f"{_MAIN}si":
            out.append(_string(el))
            el.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether dates count from 1904."""
    wb = zf.read("xl/workbook.xml")
    rels = zf.read("xl/_rels/workbook.xml.rels")
    targets = {}
    for _, el in iterparse(io.BytesIO(rels), events=("end",)):
        if el.tag == f"{_PKG_REL}Relationship":
            target = el.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
            targets[el.get("Id")] = path
    sheets, date1904 = [], False
    for _, el in iterparse(io.BytesIO(wb), events=("end",)):
        if el.tag == f"{_MAIN}workbookPr":
            date1904 = el.get("date1904", "0").lower() in ("1", "true")
        elif el.tag == f"{_MAIN}sheet":
            sheets.append((el.get("name"), targets[el.get(f"{_REL}id")]))
    return sheets, date1904


def _column_number(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _serial_to_text(serial: float, epoch: dt.datetime) -> str:
    days = int(serial // 1)
    micros = round((serial - days) * _MICROS_PER_DAY)
    stamp = epoch + dt.timedelta(days=days, microseconds=micros)
    return stamp.strftime("%Y-%m-%d %H:%M:%S.%f")


def _number_text(raw: str) -> str:
    """A stored number as text; whole numbers without a fraction, so they cast to integers."""
    value = float(raw)
    if value.is_integer() and abs(value) < 2**53:
        return str(int(value))
    return raw


def _cell_text(cell, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _string(node)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    raw = value.text
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "true" if raw.strip() == "1" else "false"
    if kind in ("str", "e"):
        return raw if kind == "str" else None
    if int(cell.get("s", "0")) in date_styles:
        return _serial_to_text(float(raw), epoch)
    return _number_text(raw)


def _sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str], date_styles: set[int],
                epoch: dt.datetime) -> Iterator[tuple[int, dict[str, str]]]:
    """(0-based data row, {header: text}) for each row below the header. Blank rows are
    skipped but counted; a row that states no number follows the one before it."""
    header: list[str] | None = None
    row_number = -1
    with zf.open(part) as stream:
        for _, el in iterparse(stream, events=("end",)):
            if el.tag != f"{_MAIN}row":
                continue
            values, pos = {}, 0
            for cell in el.iter(f"{_MAIN}c"):
                ref = cell.get("r")
                pos = _column_number(ref) if ref else pos
                text = _cell_text(cell, shared, date_styles, epoch)
                if text is not None:
                    values[pos] = text
                pos += 1
            row_number = int(el.get("r")) - 1 if el.get("r") else row_number + 1
            el.clear()
            if header is None:
                if not values:
                    continue
                width = max(values, default=-1) + 1
                header = [values.get(i, "") for i in range(width)]
                header_row = row_number
                continue
            cells = {header[i]: v for i, v in values.items() if i < len(header) and header[i] != ""}
            if cells:
                yield row_number - header_row - 1, cells


def decode_workbook(path: str, content: bytes) -> Iterator[tuple[str, str, int, dict[str, str]]]:
    """Every data row of every sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        sheets, date1904 = _sheets(zf)
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        epoch = _EPOCH_1904 if date1904 else _EPOCH_1900
        for name, part in sheets:
            for row, cells in _sheet_rows(zf, part, shared, date_styles, epoch):
                yield path, name, row, cells


_ARROW_SCHEMA = pa.schema([
    ("file", pa.string()), ("sheet", pa.string()), ("row", pa.int64()),
    ("cells", pa.map_(pa.string(), pa.string())),
])


def _rows_or_reason(path: str, content: bytes | None) -> Iterator[tuple]:
    """The rows of a workbook; where it cannot be read (to its end), the last row has no sheet but the reason."""
    if content is None:
        yield path, None, None, {REASON: "no content"}
        return
    try:
        yield from decode_workbook(path, content)
    except _UNREADABLE as error:
        yield path, None, None, {REASON: f"{type(error).__name__}: {error}"}


def _decode_batches(batches: Iterator[pa.RecordBatch], decode=decode_workbook) -> Iterator[pa.RecordBatch]:
    buf: list[tuple] = []

    def flush() -> pa.RecordBatch:
        cols = list(zip(*buf))
        batch = pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()), pa.array(cols[2], pa.int64()),
             pa.array([list(c.items()) for c in cols[3]], pa.map_(pa.string(), pa.string()))],
            schema=_ARROW_SCHEMA)
        buf.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        for i, path in enumerate(paths):
            content = batch.column("content")[i].as_py()
            for rec in decode(path, content):
                buf.append(rec)
                if len(buf) >= _BATCH_ROWS:
                    yield flush()
    if buf:
        yield flush()


def decode_workbooks(files: DataFrame, *, report_unreadable: bool = False) -> DataFrame:
    """Long rows ``(file, sheet, row, cells)`` of workbooks given as
    ``(path, content)`` rows, the shape of a ``binaryFile`` listing.

    Each task decodes its files one at a time, and batches stream out as a
    sheet is parsed, so a task never holds a whole sheet of rows.

    An unreadable workbook fails the job, or, with ``report_unreadable``, adds a
    row without a sheet whose ``cells`` hold the reason. Rows decoded before the
    damage was met stay; ``split_readable`` takes them out.
    """
    decode = functools.partial(_decode_batches, decode=_rows_or_reason) if report_unreadable else _decode_batches
    return files.select("path", "content").mapInArrow(decode, ROWS_SCHEMA)


def split_readable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded rows, which must be stored, without those of unreadable workbooks, and (file, reason) of these."""
    unreadable = rows.where(F.col("sheet").isNull()).select("file", F.col("cells")[REASON].alias("reason"))
    readable = rows.where(F.col("sheet").isNotNull()).join(
        broadcast_if_small(unreadable.select("file")), "file", "left_anti")
    return readable, unreadable


def list_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """``(path, content)`` of every workbook under ``path``, subfolders included."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Long rows ``(file, sheet, row, cells)`` of every workbook under ``path``."""
    return decode_workbooks(list_workbooks(spark, path, glob))


def list_sheets(rows: DataFrame) -> DataFrame:
    """Layout across workbooks: for each sheet and header name, how many files
    and rows carry it and how many of those cells are filled."""
    cols = rows.select("file", "sheet", F.explode("cells").alias("column", "value"))
    return cols.groupBy("sheet", "column").agg(
        F.count_distinct("file").alias("workbooks"),
        F.count(F.lit(1)).alias("filled_cells"),
    )


def typed_cell(cells, name: str, data_type) -> F.Column:
    text = F.try_element_at(cells, F.lit(name))
    if isinstance(data_type, StringType):
        return text.alias(name)
    # a blank cell in a number or date column is a missing value
    return F.when(F.trim(text) == "", None).otherwise(text).cast(data_type).alias(name)


def sheet_table(rows: DataFrame, sheet: str, schema: str | StructType, *, key: str = "index") -> DataFrame:
    """One sheet as a typed table with the declared ``schema``.

    A header named like ``key`` gives each row its key; a sheet without one is
    numbered from 0 across its files in file-name order. A blank row takes a
    number too, so each file starts after the last row number of the files before it.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    picked = rows.where(F.col("sheet") == sheet)
    fields = [f for f in struct.fields if f.name != key]
    has_key = key in [f.name for f in struct.fields]
    typed = picked.select("file", "row", "cells", *[typed_cell(F.col("cells"), f.name, f.dataType) for f in fields])
    if has_key:
        stated = F.try_element_at(F.col("cells"), F.lit(key)).cast(struct[key].dataType)
        typed = typed.withColumn("_stated", stated)
        per_file = picked.groupBy("file").agg((F.max("row") + 1).alias("_n"))
        # one row per file, so this unpartitioned window is as small as the file list
        in_file_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        offsets = per_file.select("file", (F.sum("_n").over(in_file_order) - F.col("_n")).alias("_offset"))
        typed = typed.join(broadcast_if_small(offsets), "file", "left").withColumn(
            key, F.coalesce("_stated", (F.col("_offset") + F.col("row")).cast(struct[key].dataType)))
    return typed.select(*[f.name for f in struct.fields])


def ingest_workbooks(spark: SparkSession, source: str | DataFrame, out_dir: str, tables: dict[str, str],
                     sheet_tables: dict[str, str] | None = None) -> DataFrame:
    """Decode every workbook of ``source`` (a folder, or ``(path, content)``
    rows) once, store each agency sheet as a
    typed Parquet table under ``out_dir/<table>``, and report per table its
    sheet, workbooks and rows.

    ``tables`` maps a table name to its declared schema; ``sheet_tables``
    maps sheet names to table names (the agency workbook's by default). The
    decoded long rows are written once, so the four tables cost one parse. Unreadable
    workbooks are set aside with their reason under ``out_dir/_unreadable``.
    """
    sheet_tables = sheet_tables or AGENCY_SHEET_TABLES
    decoded_path = f"{out_dir.rstrip('/')}/_decoded"
    files = list_workbooks(spark, source) if isinstance(source, str) else source
    # stored by sheet, so each table below reads only its own sheet's folder
    decoded = decode_workbooks(files, report_unreadable=True)
    decoded.write.mode("errorifexists").partitionBy("sheet").parquet(decoded_path)
    decoded, unreadable = split_readable(spark.read.schema(ROWS_SCHEMA).parquet(decoded_path))
    unreadable.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/_unreadable")
    summaries = []
    for sheet, table in sheet_tables.items():
        typed = sheet_table(decoded, sheet, tables[table])
        target = f"{out_dir.rstrip('/')}/{table}"
        typed.write.mode("errorifexists").parquet(target)
        summaries.append(
            decoded.where(F.col("sheet") == sheet).agg(
                F.count_distinct("file").alias("workbooks"), F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(sheet).alias("sheet"), "workbooks", "row_count"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
