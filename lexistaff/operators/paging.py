"""Sorted pages with an envelope, top-k, heads and whole-table numbering.

A page asks for ``per_page`` rows after ``offset`` others. Shallow pages use
Spark's bounded top-k (``TakeOrderedAndProject``), which keeps at most
``offset + per_page`` rows per task. A page near the end is read as a top-k of
the reversed order. Anything deeper numbers only the sort column and the key with
a range-partitioned scan and fetches the rows of the page by them, so no task ever
holds a deep offset's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lexistaff.functions.text import natural_sort_key
from lexistaff.operators.scan import number_rows

MAX_PER_PAGE = 200
# Largest number of rows a bounded top-k may keep per task.
TOPK_ROW_LIMIT = 100_000


def resolve_column(df: DataFrame, name: str, *, strict: bool = True, fallback: str = "index") -> str:
    """The column of ``df`` named ``name`` ignoring case; never pasted into SQL."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if len(matches) == 1:
        return matches[0]
    if len(matches) > 1:
        exact = [c for c in matches if c == name]
        if exact:
            return exact[0]
        raise ValueError(f"ambiguous sort column {name!r}")
    if strict:
        raise ValueError(f"unknown sort column {name!r}")
    return fallback


def _sort_value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = F.when(~F.isnan(c), c)  # NaN sorts as a missing value
    return c


def page_order(df: DataFrame, sort_by: str, ascending: bool, key: str = "index") -> tuple[list[Column], list[Column]]:
    """Forward and reversed orderings: nulls first ascending, last descending,
    ties by ascending ``key``."""
    v = _sort_value(df, sort_by)
    fwd = [v.asc_nulls_first() if ascending else v.desc_nulls_last(), F.col(key).asc()]
    rev = [v.desc_nulls_last() if ascending else v.asc_nulls_first(), F.col(key).desc()]
    return fwd, rev


def _check_page(page: int, per_page: int) -> None:
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= per_page <= MAX_PER_PAGE:
        raise ValueError(f"per_page must lie between 1 and {MAX_PER_PAGE}")


def paginate(df: DataFrame, page: int = 1, per_page: int = 10, sort_by: str = "index",
             ascending: bool = True, *, key: str = "index", strict: bool = True,
             topk_limit: int = TOPK_ROW_LIMIT) -> DataFrame:
    """One sorted page: ``page, per_page, total, total_pages, position`` and the
    table's columns. An empty page is one row whose position and columns are null."""
    _check_page(page, per_page)
    sort_col = resolve_column(df, sort_by, strict=strict, fallback=key)
    columns = df.columns
    total = df.count()
    total_pages = (total + per_page - 1) // per_page
    offset = (page - 1) * per_page
    envelope = [
        F.lit(page).cast("int").alias("page"),
        F.lit(per_page).cast("int").alias("per_page"),
        F.lit(total).cast("bigint").alias("total"),
        F.lit(total_pages).cast("bigint").alias("total_pages"),
    ]
    if offset >= total:
        nulls = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns]
        empty = df.sparkSession.range(1).select(*envelope, F.lit(None).cast("int").alias("position"), *nulls)
        return empty
    fwd, rev = page_order(df, sort_col, ascending, key)
    on_page = min(per_page, total - offset)
    if offset + per_page <= topk_limit:
        rows = df.orderBy(*fwd).offset(offset).limit(per_page)
        ordered = Window.orderBy(*fwd)
    elif total - offset <= topk_limit:
        rows = df.orderBy(*rev).offset(total - offset - on_page).limit(on_page)
        ordered = Window.orderBy(*fwd)
    else:
        rows = _fetch_positions(df, list(dict.fromkeys([sort_col, key])), fwd, offset, on_page)
        ordered = Window.orderBy(*fwd)
    # at most per_page rows remain, so numbering them in one task is free
    return rows.select(*envelope, F.row_number().over(ordered).cast("int").alias("position"), *columns)


def _fetch_positions(df: DataFrame, keys: list[str], order: list[Column], offset: int, count: int) -> DataFrame:
    """The ``count`` rows of ``df`` from position ``offset`` in ``order``, which ``keys`` decide.

    Rows that repeat the page's first keys may lie before the page; they are skipped."""
    numbered = number_rows(df.select(*keys), order, name="_pos", start=0)
    page = numbered.where((F.col("_pos") >= offset) & (F.col("_pos") < offset + count))
    wanted = F.broadcast(page.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct())
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    first = F.broadcast(page.where(F.col("_pos") == offset).select(*[F.col(k).alias(f"_key_{k}") for k in keys]))
    skipped = numbered.where(F.col("_pos") < offset).join(first, same, "left_semi").count()
    return df.join(wanted, same, "left_semi").orderBy(*order).offset(skipped).limit(count)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``COUNT(*)`` of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("table_name"), "total")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k(df: DataFrame, order: list[Column], k: int, *, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def top_quality_tasks(task_log: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` raw rows of highest quality, nulls last, ties by ``index``."""
    return top_k(task_log, [F.col("QUALITY_EVALUATION").desc_nulls_last(), F.col("index").asc()], k)


def head_rows(df: DataFrame, n: int = 10, columns=None, key: str = "index") -> DataFrame:
    """The first ``n`` rows in source order (smallest ``key``)."""
    shown = list(columns) if columns else df.columns
    return top_k(df.select(*dict.fromkeys([key, *shown])), [F.col(key).asc()], n, name="position").select(
        "position", *shown
    )


def sort_rows(df: DataFrame, keys: list[tuple[str, bool]], *, natural: tuple[str, ...] = (),
              key: str = "index", name: str = "position") -> DataFrame:
    """Stable multi-key sort of the whole table, numbered from 1.

    ``keys`` is a list of (column, ascending). Columns in ``natural`` compare
    case-blind with digit runs by numeric value, as the data grid does.
    """
    # Sort keys are computed once into columns of their own: as expressions
    # they would be re-evaluated by the range partitioner and in every
    # comparison of the sort, and a natural key costs a regular expression.
    staged, order = [], []
    for i, (col, asc) in enumerate(keys):
        v = natural_sort_key(col) if col in natural else _sort_value(df, col)
        staged.append(v.alias(f"_sort_key_{i}"))
        k = F.col(f"_sort_key_{i}")
        order.append(k.asc_nulls_first() if asc else k.desc_nulls_last())
    if key not in [k for k, _ in keys]:
        order.append(F.col(key).asc())
    numbered = number_rows(df.select("*", *staged), order, name=name, start=1)
    return numbered.drop(*[f"_sort_key_{i}" for i in range(len(keys))])


def task_row_numbers(task_log: DataFrame) -> DataFrame:
    """Gapless 0-based ``row_position`` by START (nulls first), TASK_ID, index."""
    order = [F.col("START").asc_nulls_first(), F.col("TASK_ID").asc_nulls_first(), F.col("index").asc()]
    return number_rows(task_log.select("index", "START", "TASK_ID"), order).select("row_position", "index")


_TASK_COLUMNS_SQL = (
    '"index", PROJECT_ID, PM, TASK_ID, "START", "END", TASK_TYPE, SOURCE_LANG, TARGET_LANG, '
    'TRANSLATOR, ASSIGNED, READY, WORKING, DELIVERED, RECEIVED, "CLOSE", "HOURS", HOURLY_RATE, '
    'COST, QUALITY_EVALUATION, MANUFACTURER, MANUFACTURER_SECTOR, MANUFACTURER_INDUSTRY_GROUP, '
    'MANUFACTURER_INDUSTRY, MANUFACTURER_SUBINDUSTRY'
)


def page_sql(table: str, columns_sql: str, order_sql: str, page: int, per_page: int) -> str:
    """DuckDB text of one page with its envelope (the non-empty case)."""
    offset = (page - 1) * per_page
    nulls = ", ".join(["NULL"] * len(columns_sql.split(",")))
    return f"""
WITH t AS (SELECT count(*) AS total FROM {table}),
ranked AS (SELECT row_number() OVER (ORDER BY {order_sql}) AS pos, * FROM {table})
SELECT CAST({page} AS INTEGER) AS page, CAST({per_page} AS INTEGER) AS per_page,
       CAST(t.total AS BIGINT) AS total, CAST((t.total + {per_page} - 1) // {per_page} AS BIGINT) AS total_pages,
       CAST(pos - {offset} AS INTEGER) AS position, {columns_sql}
FROM ranked, t WHERE pos > {offset} AND pos <= {offset + per_page}
UNION ALL
SELECT CAST({page} AS INTEGER), CAST({per_page} AS INTEGER), CAST(t.total AS BIGINT),
       CAST((t.total + {per_page} - 1) // {per_page} AS BIGINT), NULL, {nulls}
FROM t WHERE t.total <= {offset}
"""


PAGE_TASKS_SQL = page_sql("task_log", _TASK_COLUMNS_SQL, '"START" ASC NULLS FIRST, "index"', 40, 200)
PAGE_SCHEDULES_SQL = page_sql(
    "translator_schedules", '"index", NAME, "START", "END", MON, TUES, WED, THURS, FRI, SAT, SUN',
    'NAME DESC NULLS LAST, "index"', 2, 50)
PAGE_CLIENTS_SQL = page_sql(
    "client_terms", '"index", CLIENT_NAME, SELLING_HOURLY_PRICE, MIN_QUALITY, WILDCARD',
    'SELLING_HOURLY_PRICE ASC NULLS FIRST, "index"', 1, 200)
PAGE_RATES_SQL = page_sql(
    "translator_rates", '"index", TRANSLATOR, SOURCE_LANG, TARGET_LANG, HOURLY_RATE',
    'HOURLY_RATE DESC NULLS LAST, "index"', 3, 100)

LAST_PAGE_TASKS_SQL = """
WITH t AS (SELECT count(*) AS total, (count(*) + 99) // 100 AS pages FROM task_log),
ranked AS (SELECT row_number() OVER (
             ORDER BY CASE WHEN isnan(COST) THEN NULL ELSE COST END DESC NULLS LAST, "index") AS pos,
           "index", TASK_ID, COST FROM task_log)
SELECT CAST(t.pages AS INTEGER) AS page, CAST(100 AS INTEGER) AS per_page, CAST(t.total AS BIGINT) AS total,
       CAST(t.pages AS BIGINT) AS total_pages, CAST(pos - (t.pages - 1) * 100 AS INTEGER) AS position,
       "index", TASK_ID, COST
FROM ranked, t WHERE pos > (t.pages - 1) * 100
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'task_log' AS table_name, count(*) AS total FROM task_log
UNION ALL SELECT 'translator_schedules', count(*) FROM translator_schedules
UNION ALL SELECT 'client_terms', count(*) FROM client_terms
UNION ALL SELECT 'translator_rates', count(*) FROM translator_rates
"""

TOP_QUALITY_TASKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY QUALITY_EVALUATION DESC NULLS LAST, "index") AS INTEGER) AS rank,
       {_TASK_COLUMNS_SQL}
FROM task_log ORDER BY QUALITY_EVALUATION DESC NULLS LAST, "index" LIMIT 50
"""

HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "index") AS INTEGER) AS position,
       "index", TASK_ID, "START", "END", TRANSLATOR, MANUFACTURER
FROM task_log ORDER BY "index" LIMIT 10
"""

NUMBER_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "START" ASC NULLS FIRST, TASK_ID ASC NULLS FIRST, "index") - 1 AS BIGINT)
         AS row_position, "index"
FROM task_log
"""

SORT_ROWS_NATURAL_SQL = """
WITH keyed AS (
  SELECT *, CASE WHEN PROJECT_ID IS NOT NULL THEN array_to_string(list_transform(
      regexp_extract_all(lower(PROJECT_ID), '([0-9]+|[^0-9]+)', 1),
      lambda t: CASE WHEN regexp_matches(t, '^[0-9]')
                THEN '0' || lpad(CAST(length(ltrim(t, '0')) AS VARCHAR), 10, '0') || ltrim(t, '0')
                ELSE t END), '') END AS k
  FROM task_log)
SELECT CAST(row_number() OVER (ORDER BY k ASC NULLS FIRST, "START" DESC NULLS LAST, "index") AS BIGINT) AS position,
       "index", PROJECT_ID, "START"
FROM keyed
"""
