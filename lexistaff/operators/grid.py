"""The data grid's filters, facets and selection counter, run over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.text import contains_ignore_case


def text_filter(col: str, needle: str) -> Column:
    """Case-blind substring filter; a null value fails."""
    return F.coalesce(contains_ignore_case(col, needle), F.lit(False))


def range_filter(col: str, low: float | None, high: float | None) -> Column:
    """Inclusive numeric range; a null or NaN value fails."""
    c = F.col(col)
    cond = c.isNotNull() & ~F.isnan(c.cast("double"))
    if low is not None:
        cond = cond & (c >= low)
    if high is not None:
        cond = cond & (c <= high)
    return cond


def column_filters(filters: dict) -> dict[str, Column]:
    """Per-column predicates from ``{column: text}`` or ``{column: (low, high)}``."""
    out = {}
    for col, spec in filters.items():
        out[col] = range_filter(col, *spec) if isinstance(spec, tuple) else text_filter(col, spec)
    return out


def _all(conds) -> Column:
    conds = list(conds)
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def filter_columns(df: DataFrame, filters: dict, columns=None) -> DataFrame:
    """Rows passing every column filter (AND)."""
    kept = df.where(_all(column_filters(filters).values()))
    return kept.select(*columns) if columns else kept


def facet_counts(df: DataFrame, facets: list[str], filters: dict) -> DataFrame:
    """Each facet column's values with row counts under every filter but its own.

    One scan: each row emits one (column, value) pair per facet it counts for,
    and a map-side partial count merges them before the shuffle.
    """
    preds = column_filters(filters)
    entries = []
    for col in facets:
        others = _all(p for c, p in preds.items() if c != col)
        entries.append(F.struct(F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("value"), others.alias("passes")))
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return (exploded.where("passes").groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def selection_summary(df: DataFrame, filters: dict, selected: Column | DataFrame) -> DataFrame:
    """'N of M selected': rows passing the filters that are selected, and all
    rows passing them, in one aggregate. ``selected`` is a condition, or a table
    of the ticked rows' keys whose one column is named as the key is in ``df``."""
    if isinstance(selected, DataFrame):
        key = selected.columns[0]
        ticked = selected.distinct().withColumnRenamed(key, "_ticked")
        df = df.join(ticked, F.col(key) == F.col("_ticked"), "left")
        selected = F.col("_ticked").isNotNull()
    passes = _all(column_filters(filters).values())
    return df.agg(
        F.count_if(passes & F.coalesce(selected, F.lit(False))).cast("bigint").alias("selected"),
        F.count_if(passes).cast("bigint").alias("total"),
    )


FILTER_COLUMNS_SQL = """
SELECT "index", TRANSLATOR, TASK_TYPE, COST FROM task_log
WHERE contains(lower(TRANSLATOR), 'ou') AND contains(lower(TASK_TYPE), 'trans')
  AND COST >= 100 AND COST <= 500 AND NOT isnan(COST)
"""

FACET_COUNTS_SQL = """
WITH f AS (SELECT TASK_TYPE, TARGET_LANG, PM,
                  coalesce(contains(lower(TASK_TYPE), 'edit'), false) AS p_type,
                  coalesce(contains(lower(TARGET_LANG), 'spanish'), false) AS p_target
           FROM task_log)
SELECT 'TASK_TYPE' AS column_name, TASK_TYPE AS value, count(*) AS row_count FROM f WHERE p_target GROUP BY 2
UNION ALL SELECT 'TARGET_LANG', TARGET_LANG, count(*) FROM f WHERE p_type GROUP BY 2
UNION ALL SELECT 'PM', PM, count(*) FROM f WHERE p_type AND p_target GROUP BY 2
"""

SELECTED_KEYS_SQL = """
WITH best AS (SELECT "index" FROM task_log ORDER BY QUALITY_EVALUATION DESC NULLS LAST, "index" LIMIT 50),
repeated AS (SELECT min("index") AS lo, max("index") AS hi FROM task_log WHERE TASK_ID IS NOT NULL
             GROUP BY TASK_ID HAVING count(*) > 1),
ticked AS (SELECT "index" FROM best UNION SELECT lo FROM repeated UNION SELECT hi FROM repeated)
SELECT count(*) FILTER (WHERE "index" IN (SELECT "index" FROM ticked)) AS selected, count(*) AS total
FROM task_log WHERE contains(lower(TASK_TYPE), 'trans')
"""

SELECTION_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE QUALITY_EVALUATION >= 9.5) AS selected, count(*) AS total
FROM task_log WHERE contains(lower(TASK_TYPE), 'proof')
"""
