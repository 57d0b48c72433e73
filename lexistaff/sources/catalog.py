"""Publish agency sheets as catalog tables and scan them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _claim(spark: SparkSession, names, database: str, location: str | None) -> None:
    """Create ``database`` where it is missing; an error if it holds one of the tables."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    existing = [n for n in names if spark.catalog.tableExists(f"{database}.{n}")]
    if existing:
        raise ValueError(f"tables already exist in {database}: {', '.join(existing)}")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                   location: str | None = None) -> DataFrame:
    """Store each table unchanged as ``database.name``; refuse to overwrite.

    Every target is checked before anything is written, so a clash leaves
    the catalog as it was. Returns one row per table with its stored count.
    """
    _claim(spark, tables, database, location)
    for name, df in tables.items():
        df.write.mode("errorifexists").format("parquet").saveAsTable(f"`{database}`.`{name}`")
    counts = [scan_table(spark, f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_bucketed(spark: SparkSession, tables: dict[str, DataFrame], key: str, database: str,
                     location: str | None = None, *, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store each table as ``database.name``, split into ``buckets`` by ``key`` and sorted by it.

    Tables stored in one call join and group by ``key`` without moving a row. Rows without a
    key can't join and are left out. ``buckets`` is by default the session's number of shuffle
    partitions, which must suit the largest table in the same way."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _claim(spark, tables, database, location)
    for name, df in tables.items():
        (df.where(F.col(key).isNotNull()).repartition(buckets, key).write.mode("errorifexists").format("parquet")
         .bucketBy(buckets, key).sortBy(key).saveAsTable(f"`{database}`.`{name}`"))
    return {name: scan_table(spark, f"{database}.{name}") for name in tables}


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` of a stored table, as a lazy DataFrame."""
    return spark.table(name)
