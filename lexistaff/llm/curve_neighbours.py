"""Nearest neighbours along several shifted Hilbert curves.

Each curve orders all vectors by their place on a Hilbert curve through a random
projection with a shift of its own. The orders are range-partitioned and cut into
blocks; a query looks through the blocks around its own on every curve, and what they
yield is merged and ranked by true distance. How far to look is measured, not guessed:
for some queries the true neighbours are found by comparing all vectors, and the
windows are made just wide enough to hold the wanted share of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lexistaff.llm.components import saved
from lexistaff.llm.graph_dedup import is_usable
from lexistaff.operators.scan import number_rows

CURVES = 4
DIMENSIONS = 8
BITS = 7
BLOCK_VECTORS = 1024
AUDIT_QUERIES = 100
AUDIT_RECALL = 0.96


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell numbers (0 to 2**bits - 1) on the Hilbert curve through all cells.

    Follows J. Skilling, "Programming the Hilbert curve" (2004)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            is_set = axis & bit > 0
            swap = np.where(is_set, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(is_set, below, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> level & 1
    return place


def nearest_vectors(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", *, k: int = 10, recall: float = AUDIT_RECALL,
                    curves: int = CURVES, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``vectors``. ``score`` is the Euclidean distance in double
    precision; of equally near vectors that with the smaller id comes first. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those of another
    length than most. With ``k`` or fewer candidates all are returned. Ids should be unique.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & is_usable(F.col("vector")))
    most = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = saved(rows.where(F.size("vector") == most["width"]), "curve-vectors")
    placed = number_rows(rows.mapInArrow(_places(rows, most["width"], curves), "curve int, place long, vec_id long"), [F.col("curve"), F.col("place"), F.col("vec_id")])
    # A last block of k vectors or fewer joins the one before it, so that every block holds k others for each of its own.
    block_vectors = max(block_vectors, k + 1)
    last = max(0, (most["count"] - k - 1) // block_vectors)
    block = F.floor((F.col("row_position") - F.col("curve") * most["count"]) / block_vectors)
    placed = saved(placed.select("curve", "vec_id", F.least(block, F.lit(last).cast("long")).alias("block")), "curve-blocks")
    used, reach = _reach(rows, placed, k, recall, curves, last)

    near = placed.where(F.col("curve") < used)
    candidates = rows.select("vec_id", "vector").join(near, "vec_id").select("curve", "block", "vec_id", "vector")
    around = F.sequence(F.greatest(F.lit(0), F.col("block") - reach), F.least(F.lit(last), F.col("block") + reach))
    queries = rows.where("asks").select("vec_id", "vector").join(near, "vec_id").select("curve", F.explode(around).alias("block"), "vec_id", "vector")
    queries = queries.toDF("curve", "block", "vec_id", "vector")  # columns of its own, apart from those of the candidates
    found = queries.groupBy("curve", "block").cogroup(candidates.groupBy("curve", "block")).applyInArrow(lambda asked, there: _nearest(asked, there, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _places(rows: DataFrame, width: int, curves: int):
    """Each vector's place on every curve."""

    def moments(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"))
            yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.sum(0)], pa.list_(pa.float64())), pa.array([(x**2).sum()])], ["n", "sum", "squares"])

    parts = rows.select("vector").mapInArrow(moments, "n long, sum array<double>, squares double").agg(
        F.sum("n").alias("n"), F.sum("squares").alias("squares"), *(F.sum(F.col("sum")[i]).alias(f"x{i}") for i in range(width))
    ).first()
    mean = np.array([parts[f"x{i}"] for i in range(width)]) / parts["n"]
    spread = np.sqrt(max(parts["squares"] / parts["n"] - (mean**2).sum(), 1e-300) / width)
    random = np.random.default_rng(5)
    used = min(DIMENSIONS, width)
    axes = [np.linalg.qr(random.standard_normal((width, used)))[0] for _ in range(curves)]
    shifts = random.uniform(-0.5, 0.5, (curves, used))

    def place(batches):
        for batch in batches:
            x = (_matrix(batch.column("vector")) - mean) / spread
            for curve in range(curves):
                cells = np.clip((x @ axes[curve] + shifts[curve] + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_index(cells, BITS)), batch.column("vec_id")], ["curve", "place", "vec_id"])

    return place


def _reach(rows: DataFrame, placed: DataFrame, k: int, recall: float, curves: int, last: int) -> tuple[int, int]:
    """How many curves to use and how many blocks to look to either side: the cheapest way to the wanted recall."""
    sample = pa.Table.from_pylist([r.asDict() for r in rows.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDIT_QUERIES).select("vec_id", "vector").collect()],
                                  pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.float64()))]))
    if last == 0 or sample.num_rows == 0:
        return 1, 0

    def compare(batches):
        for batch in batches:
            yield from _nearest(sample, pa.Table.from_batches([batch]), k).to_batches()

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    true = rows.select("vec_id", "vector").mapInArrow(compare, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    own = placed.select(F.col("vec_id").alias("query_id"), "curve", F.col("block").alias("own"))
    apart = true.select("query_id", "vec_id").join(placed, "vec_id").join(own, ["query_id", "curve"]).select("query_id", "vec_id", "curve", F.abs(F.col("own") - F.col("block")).alias("apart"))
    pairs = apart.groupBy("query_id", "vec_id").agg(F.map_from_entries(F.collect_list(F.struct("curve", "apart"))).alias("apart")).collect()
    choices = []
    for used in range(1, curves + 1):
        nearest = sorted(min(p["apart"][c] for c in range(used)) for p in pairs)
        reach = nearest[min(len(nearest) - 1, int(np.ceil(recall * len(nearest))) - 1)] if nearest else 0
        choices.append((used * min(2 * reach + 1, last + 1), used, int(reach)))
    return min(choices)[1:]


def _nearest(asked: pa.Table, there: pa.Table, k: int) -> pa.Table:
    """The k nearest of ``there`` for each of ``asked``, itself left out."""
    out = []
    if asked.num_rows and there.num_rows:
        x, ids, queries = _matrix(there.column("vector")), there.column("vec_id").to_numpy(), _matrix(asked.column("vector"))
        squares = (x**2).sum(1)
        for query_id, query in zip(asked.column("vec_id").to_pylist(), queries):
            rough = squares - 2 * (x @ query) + query @ query
            rough[ids == query_id] = np.inf
            limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
            near = np.flatnonzero((rough <= limit + 1e-9 * (abs(limit) + query @ query)) & (ids != query_id)) if np.isfinite(limit) else np.flatnonzero(ids != query_id)
            score = np.sqrt(((x[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], score))[:k]
            out.append((np.full(len(best), query_id), ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(columns, ["query_id", "vec_id", "score"])
