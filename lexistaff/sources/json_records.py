"""Rows as JSON objects, as the HTTP pages return them, and JSON-record input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from lexistaff.functions.time import parse_timestamps


def _iso_from_text(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, with ``.ffffff`` only when the fraction is not
    zero, from a zone-less timestamp's text form ``YYYY-MM-DD HH:MM:SS[.f]``."""
    whole = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    frac = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.isNull(), F.lit(None)).when(~text.contains("."), whole).otherwise(
        F.concat(whole, F.lit("."), frac))


def _is_timestamp(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (TimestampNTZType, TimestampType))


def to_json_records(df: DataFrame, key: str = "index") -> DataFrame:
    """One JSON object per row naming every column; nulls are written as null,
    NaN as null and timestamps as ISO text.

    Timestamps are first cast to text in a projection of their own (the text
    form of a zone-less timestamp ignores the session zone, unlike
    ``date_format``); the ISO form is then cut from that text, so each cast
    runs once per value rather than once per use.
    """
    staged = df.select(*[F.col(c).cast("timestamp_ntz").cast("string").alias(c) if _is_timestamp(df, c)
                         else F.col(c) for c in df.columns])
    fields = []
    for c in df.columns:
        t = df.schema[c].dataType
        if _is_timestamp(df, c):
            fields.append(_iso_from_text(F.col(c)).alias(c))
        elif isinstance(t, (DoubleType, FloatType)):
            fields.append(F.when(~F.isnan(c), F.col(c)).alias(c))
        else:
            fields.append(F.col(c))
    obj = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return staged.select(F.col(key), obj.alias("json"))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON-lines files, one object per line."""
    records.select("json").write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str, key: str = "index", key_type: str = "bigint") -> DataFrame:
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").cast(key_type).alias(key), F.col("value").alias("json"))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files holding JSON arrays of flat objects (or JSON lines), typed by ``schema``.

    Times are ISO text in such files. A text that is no time is an error, not a missing value."""
    fields = StructType.fromDDL(schema).fields
    times = [f.name for f in fields if isinstance(f.dataType, TimestampNTZType)]
    as_text = StructType([StructField(f.name, StringType()) if f.name in times else f for f in fields])
    return parse_timestamps(spark.read.schema(as_text).option("multiLine", "true").json(path), times)
