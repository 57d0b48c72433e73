"""Web archives (WARC files) as a Spark data source, and pages stored as such archives.

``read_archives`` plans partitions of whole files. A task parses a record's headers
first; filters on them reach the reader, and the content of records that they rule
out, like all content with ``payloads=False``, is passed over in the file without
being read into memory or decoded. ``write_archives`` stores records; ``page_records``
makes them from web pages, the first of equal payloads in full and the others as
revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, In, InputPartition, IsNotNull, IsNull, StringContains,
    StringEndsWith, StringStartsWith, WriterCommitMessage,
)

from lexistaff.llm.components import saved

# Columns with the header that each holds; all are strings.
_HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
SCHEMA = ", ".join([*(f"{name} string" for name in _HEADERS), "payload_length long", "payload binary", "file string", "offset long"])
_WRITTEN = ("record_type", "record_id", "target_uri", "date", "refers_to", "payload_digest", "payload_length", "payload")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One row per record of the archives (plain or gzip) under ``path``.

    ``payload_digest`` is the bare lower-case hex SHA-1, if the record states one.
    ``payload_length`` counts the payload's bytes; a revisit, which has no payload of
    its own, gives that of the page it saw. Archives without a record, and folders
    without an archive, give no rows. A damaged archive is an error that names the file."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Add ``records`` to the folder ``path``, one archive per task.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``date``, ``refers_to``,
    ``payload_digest`` (hex SHA-1), ``payload_length`` and ``payload``; other columns are
    not stored. Null fields leave their header out, a null payload is empty."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select(*_WRITTEN).write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", *, date: str = "1970-01-01T00:00:00Z",
                 least_bytes: int = 1000) -> DataFrame:
    """An archive record per page, its payload the page in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``least_bytes`` the one with the greatest id
    is stored in full; the others become revisits that refer to it. Rows that repeat that
    greatest id are all stored in full. An empty table gives no records."""
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.length("payload").cast("long"))
    repeated = pages.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest").agg(F.max("id").alias("full"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    repeated = saved(repeated, "repeated-pages")  # few as a rule: known to be small, they need no shuffle of the pages
    revisits = F.coalesce(F.col("id") != F.col("full"), F.col("full").isNotNull())
    return pages.join(repeated, "payload_digest", "left").select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), _record_id("id").alias("record_id"), "target_uri", F.lit(date).alias("date"),
        F.when(revisits, _record_id("full")).alias("refers_to"), "payload_digest", "payload_length", F.when(~revisits, F.col("payload")).alias("payload"),
    )


def _record_id(column: str):
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def page_of(record_id: str):
    """The page id in a record id written by ``page_records``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are added to a folder, never overwritten; use mode append")
        return _Writer(self.options["path"])


_TESTS = {
    EqualTo: lambda have, f: have is not None and have == f.value,
    EqualNullSafe: lambda have, f: have == f.value,
    In: lambda have, f: have is not None and have in f.value,
    IsNull: lambda have, f: have is None,
    IsNotNull: lambda have, f: have is not None,
    StringStartsWith: lambda have, f: have is not None and have.startswith(f.value),
    StringEndsWith: lambda have, f: have is not None and have.endswith(f.value),
    StringContains: lambda have, f: have is not None and f.value in have,
}


class _Reader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters):
        for f in filters:
            if type(f) in _TESTS and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self):
        fs, root = pafs.FileSystem.from_uri(self.path)
        found = [fs.get_file_info(root)]
        if found[0].type == pafs.FileType.Directory:
            found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.type == pafs.FileType.File and not f.base_name.startswith(("_", ".")))
        parts, room = [], 0
        for file, size in files:
            if not parts or size > room:
                parts.append([])
                room = _PARTITION_BYTES
            parts[-1].append(file)
            room -= size
        return [InputPartition(p) for p in parts] or [InputPartition([])]

    def read(self, partition):
        fs, _ = pafs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for file in partition.value:
            with fs.open_input_file(file) as native:
                for row in self._records(io.BufferedReader(native, 1 << 20), file):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, stream, file: str):
        if stream.peek(2)[:2] == b"\x1f\x8b":
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
        while True:
            offset = stream.tell()
            line = stream.readline()
            if not line:
                return
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{file}: no archive record at byte {offset}")
            headers = _header_lines(stream)
            if not headers.get("content-length", "").isdigit():
                raise ValueError(f"{file}: record at byte {offset} does not state its length")
            block = int(headers["content-length"])
            row = {name: headers.get(header.lower()) for name, header in _HEADERS.items()}
            row["payload_digest"] = _hex(row["payload_digest"])
            end = stream.tell() + block
            if all(_TESTS[type(f)](row[f.attribute[0]], f) for f in self.filters):
                length = block
                if (row["content_type"] or "").startswith("application/http"):
                    stated = _header_lines(stream).get("content-length", "") if block else ""
                    length = int(stated) if stated.isdigit() else end - stream.tell()
                payload = None
                if self.payloads and row["record_type"] != "revisit":
                    payload = stream.read(end - stream.tell())
                    if stream.tell() != end:
                        raise ValueError(f"{file}: record at byte {offset} is cut off")
                yield row | {"payload_length": length, "payload": payload, "file": file, "offset": offset}
            stream.seek(end)


def _header_lines(stream) -> dict[str, str]:
    """Headers up to the next blank line, by lower-case name; of repeated ones the first."""
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers.setdefault(name.strip().lower(), value.strip())
    return headers


def _hex(digest: str | None) -> str | None:
    """The SHA-1 of a digest header as hex; writers state it in base 32 or base 16."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_length": pa.int64(), "payload": pa.binary(), "offset": pa.int64()}
    names = [*_HEADERS, "payload_length", "payload", "file", "offset"]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.string())) for name in names]))


class _Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


class _Writer(DataSourceArrowWriter):
    """Each task writes a file whose name readers pass over; the job's end gives it its own name."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        with fs.open_output_stream(f"{root}/_{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    for part in _record(row):
                        out.write(part)
        return _Written(name)

    def commit(self, messages):
        fs, root = pafs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            fs.move(f"{root}/_{message.name}", f"{root}/{message.name}")

    def abort(self, messages):
        fs, root = pafs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            fs.delete_file(f"{root}/_{message.name}")


def _record(row: dict) -> tuple[bytes, bytes, bytes]:
    payload = row["payload"] or b""
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    digest = row["payload_digest"] and "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {header: row.get(name) for name, header in _HEADERS.items()} | {
        "WARC-Payload-Digest": digest, "WARC-Profile": _PROFILE if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload),
    }
    lines = [f"{name}: {_one_line(str(value))}" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + http, payload, b"\r\n\r\n"


def _one_line(value: str) -> str:
    """Line breaks would end a header; they are written as in urls."""
    return value.replace("\r", "%0D").replace("\n", "%0A")
