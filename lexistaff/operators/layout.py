"""Layout report of tables: columns, types and how many values are filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_layout(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, lower-case type name, filled
    (non-null, NaN counted as filled) and the table's row count.

    Each table costs one scan with one count per column; the counts are then
    unpivoted, so nothing but one row per table is shuffled.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(c)).alias(f"_f{i}") for i, c in enumerate(df.columns)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                            F.col(f"_f{i}").alias("filled"))
                   for i, c in enumerate(df.columns)]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e"),
                                   F.col("_rows").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "e.column_name", F.col("e.position").cast("int").alias("position"),
                      "e.data_type", F.col("e.filled").cast("bigint").alias("filled"),
                      F.col("rows").cast("bigint").alias("rows"))


def _layout_sql(table: str, columns: list[tuple[str, str]]) -> str:
    rows = []
    for i, (col, dtype) in enumerate(columns):
        rows.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
                    f"'{dtype}' AS data_type, count(\"{col}\") AS filled, count(*) AS \"rows\" FROM {table}")
    return "\nUNION ALL ".join(rows)


_LAYOUTS = {
    "task_log": [("index", "bigint"), ("PROJECT_ID", "string"), ("PM", "string"), ("TASK_ID", "bigint"),
                 ("START", "timestamp_ntz"), ("END", "timestamp_ntz"), ("TASK_TYPE", "string"),
                 ("SOURCE_LANG", "string"), ("TARGET_LANG", "string"), ("TRANSLATOR", "string"),
                 ("ASSIGNED", "timestamp_ntz"), ("READY", "timestamp_ntz"), ("WORKING", "timestamp_ntz"),
                 ("DELIVERED", "timestamp_ntz"), ("RECEIVED", "timestamp_ntz"), ("CLOSE", "timestamp_ntz"),
                 ("HOURS", "double"), ("HOURLY_RATE", "double"), ("COST", "double"),
                 ("QUALITY_EVALUATION", "double"), ("MANUFACTURER", "string"), ("MANUFACTURER_SECTOR", "string"),
                 ("MANUFACTURER_INDUSTRY_GROUP", "string"), ("MANUFACTURER_INDUSTRY", "string"),
                 ("MANUFACTURER_SUBINDUSTRY", "string")],
    "translator_schedules": [("index", "bigint"), ("NAME", "string"), ("START", "string"), ("END", "string"),
                             ("MON", "int"), ("TUES", "int"), ("WED", "int"), ("THURS", "int"), ("FRI", "int"),
                             ("SAT", "int"), ("SUN", "int")],
    "client_terms": [("index", "bigint"), ("CLIENT_NAME", "string"), ("SELLING_HOURLY_PRICE", "double"),
                     ("MIN_QUALITY", "double"), ("WILDCARD", "string")],
    "translator_rates": [("index", "bigint"), ("TRANSLATOR", "string"), ("SOURCE_LANG", "string"),
                         ("TARGET_LANG", "string"), ("HOURLY_RATE", "double")],
}

TABLE_LAYOUT_SQL = "\nUNION ALL ".join(_layout_sql(t, cols) for t, cols in _LAYOUTS.items())
