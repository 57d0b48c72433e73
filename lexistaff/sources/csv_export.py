"""CSV export of the agency sheets in the spreadsheet-export layout.

The header starts with an empty field standing for the row index, then the
column names. Text keeps its spaces, null is an empty field while an empty
string is quoted, and timestamps are ISO text, so reading an export back
with the table's schema gives the rows unchanged. Each table is one folder
of part files, written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexistaff.operators.cleaning import move_first

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an unquoted empty field is null, while a quoted empty field
# stays an empty string (no text field ever equals a lone NUL character).
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


def _export_frame(df: DataFrame, index: str = "index") -> DataFrame:
    return move_first(df, index).withColumnRenamed(index, "")


def export_csv(df: DataFrame, path: str, index: str = "index") -> int:
    """Write one table as a CSV folder at ``path``, replacing an earlier export;
    returns the rows written, counted on the way."""
    written = Observation()
    counted = _export_frame(df, index).observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return written.get.get("rows", 0)


def read_csv_export(spark: SparkSession, path: str, schema: StructType, index: str = "index") -> DataFrame:
    """Read an export back with its table's schema (index field first)."""
    fields = [schema[index]] + [f for f in schema.fields if f.name != index]
    ordered = StructType([StructField(f.name, f.dataType, True) for f in fields])
    return spark.read.schema(ordered).options(**READ_OPTIONS).csv(path).select(*schema.names)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export every table under ``folder/<name>`` and report the rows written."""
    counts = [(name, export_csv(df, f"{folder.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name STRING, rows_written BIGINT")
