"""Facet counts for any filter from one stored summary of the table.

For each value of a column, the summary holds the rows that have it as bitmaps of 32,768
row numbers each. A filter picks values, of which there are few, and joins their bitmaps,
so the table itself is not read again. This fits columns with up to some thousands of
values; a nearly unique column would take one bitmap per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.grid import range_filter, text_filter


def facet_index(df: DataFrame, columns: list[str], key: str = "index") -> DataFrame:
    """``column_name``, ``value`` (text), ``bucket`` and ``rows``, the bitmap of the rows with that value.

    ``key`` numbers the rows of ``df``: unique, never null."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    cells = df.select(F.bitmap_bucket_number(key).alias("bucket"), F.bitmap_bit_position(key).alias("bit"), F.explode(pairs).alias("cell"))
    return cells.select("cell.*", "bucket", "bit").groupBy("column_name", "value", "bucket").agg(F.bitmap_construct_agg("bit").alias("rows"))


def indexed_facet_counts(index: DataFrame, facets: list[str], filters: dict) -> DataFrame:
    """What ``grid.facet_counts`` gives for the indexed table: each facet's values with their
    rows under every filter but the facet's own. Facets and filtered columns must be indexed."""
    cells = index.where(F.col("column_name").isin(facets))
    if filters:
        cells = _under_filters(cells, index, facets, filters)
    counts = cells.groupBy("column_name", "value").agg(F.sum(F.bitmap_count("rows")).alias("row_count"))
    return counts.where("row_count > 0")


def _under_filters(cells: DataFrame, index: DataFrame, facets: list[str], filters: dict) -> DataFrame:
    picked = F.lit(False)
    for column, spec in filters.items():
        passes = range_filter("_number", *spec) if isinstance(spec, tuple) else text_filter("value", spec)
        picked = picked | ((F.col("column_name") == column) & passes)
    numbers = index.withColumn("_number", F.col("value").try_cast("double"))
    passing = numbers.where(picked).groupBy("column_name", "bucket").agg(F.bitmap_or_agg("rows").alias("rows"))
    # Rows that pass all filters but the facet's own; where one filter has no row of a bucket, none passes.
    masks = (passing.select(F.explode(F.array(*map(F.lit, facets))).alias("facet"), "column_name", "bucket", "rows").where("facet <> column_name")
             .groupBy("facet", "bucket").agg(F.bitmap_and_agg("rows").alias("mask"), F.count("*").alias("met")))
    asked = F.lit(len(filters)) - F.col("column_name").isin(list(filters)).cast("int")
    joined = cells.join(masks, (F.col("column_name") == F.col("facet")) & (cells["bucket"] == masks["bucket"]), "left")
    return (joined.where((asked == 0) | (F.col("met") == asked))
            .select("column_name", "value", cells["bucket"], F.explode(F.array("rows", F.coalesce("mask", "rows"))).alias("rows"))
            .groupBy("column_name", "value", "bucket").agg(F.bitmap_and_agg("rows").alias("rows")))


FACETS_FROM_INDEX_SQL = """
WITH f AS (SELECT TASK_TYPE, TARGET_LANG, PM, coalesce(contains(lower(TASK_TYPE), 'edit'), false) AS edits,
                  coalesce(contains(lower(TARGET_LANG), 'spanish'), false) AS spanish,
                  coalesce(contains(lower(TASK_TYPE), 'trans'), false) AS translations,
                  coalesce(QUALITY_EVALUATION BETWEEN 8 AND 10, false) AS good
           FROM task_log)
SELECT 'all' AS view_name, 'TASK_TYPE' AS column_name, TASK_TYPE AS value, count(*) AS row_count FROM f GROUP BY 3
UNION ALL SELECT 'all', 'TARGET_LANG', TARGET_LANG, count(*) FROM f GROUP BY 3
UNION ALL SELECT 'all', 'PM', PM, count(*) FROM f GROUP BY 3
UNION ALL SELECT 'spanish edits', 'TASK_TYPE', TASK_TYPE, count(*) FROM f WHERE spanish GROUP BY 3
UNION ALL SELECT 'spanish edits', 'TARGET_LANG', TARGET_LANG, count(*) FROM f WHERE edits GROUP BY 3
UNION ALL SELECT 'spanish edits', 'PM', PM, count(*) FROM f WHERE edits AND spanish GROUP BY 3
UNION ALL SELECT 'good translations', 'TASK_TYPE', TASK_TYPE, count(*) FROM f WHERE good GROUP BY 3
UNION ALL SELECT 'good translations', 'TARGET_LANG', TARGET_LANG, count(*) FROM f WHERE translations AND good GROUP BY 3
UNION ALL SELECT 'good translations', 'PM', PM, count(*) FROM f WHERE translations AND good GROUP BY 3
"""
