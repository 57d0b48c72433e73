"""Near-duplicate embeddings by small-world graphs, one per shard.

Vectors of one label are dealt into shards of bounded size. Each shard gets a graph
(``small_world``), and every vector of the label searches every shard. Beams widen until
an audit passes: vectors made at the similarity limit from stored ones must lead back to
them. A query whose whole beam lies within the limit widens on its own until it does not.
Links count only by their exact cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lexistaff.llm.components import connected_components, saved
from lexistaff.llm.small_world import SmallWorld

SIMILARITY = 0.93
SHARD_VECTORS = 8192
AUDIT_QUERIES = 256
AUDIT_RECALL = 0.98


def is_usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", *,
                           similarity: float = SIMILARITY, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``similarity``. ``component_id`` is the smallest id that links reach, itself included;
    it is ``kept``. Unusable vectors (null, zero, or with null or non-finite components) link
    with nothing. Vectors of different lengths never link. Ids should be unique; rows that
    repeat one each get the links of all of them. Other columns are not read.
    """
    vectors = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("string").alias("label"))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & is_usable(F.col("vector")))
    usable = usable.withColumn("width", F.size("vector"))
    sizes = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    dealt = usable.join(sizes, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    shards = saved(dealt.groupBy("label", "width", "shard").applyInArrow(_build(similarity), "label string, width int, shard int, ids binary, vectors binary, graph binary, beam int"), "vector-shards")
    queries = shards.select("label", "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    found = saved(shards.join(queries, ["label", "width"]).repartition(F.xxhash64("ids"), F.xxhash64("query_ids")).mapInArrow(_search(similarity), "vec_id long, n_links long, root long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), "vector-components")
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _units(table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _build(similarity: float):
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        units, ids = _units(table), table.column("vec_id").to_numpy()
        graph = SmallWorld(units)
        beam = _audited(graph, units, similarity)
        row = [[table.column(c)[0].as_py()] for c in ("label", "width", "shard")]
        binary = [pa.array([x.tobytes()], pa.binary()) for x in (ids, units, np.stack(graph.layers))]
        return pa.table([pa.array(row[0], pa.string()), pa.array(row[1], pa.int32()), pa.array(row[2], pa.int32()), *binary, pa.array([beam], pa.int32())],
                        ["label", "width", "shard", "ids", "vectors", "graph", "beam"])

    return build


def _audited(graph: SmallWorld, units: np.ndarray, similarity: float) -> int:
    """The least beam width, of doubling ones, that finds vectors made at the limit from stored ones."""
    random = np.random.default_rng(len(units))
    target = random.choice(len(units), min(AUDIT_QUERIES, len(units)), replace=False)
    aside = random.standard_normal((len(target), units.shape[1]))
    aside -= np.einsum("ij,ij->i", aside, units[target])[:, None] * units[target]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    queries = similarity * units[target] + np.sqrt(1 - similarity**2) * aside
    width = 16
    while width < len(units):
        nodes, cosines = graph.search(queries, width)
        # A beam full of nodes within the limit is widened later, so it counts as found.
        if ((nodes == target[:, None]).any(1) | (cosines[:, -1] >= similarity)).mean() >= AUDIT_RECALL:
            break
        width *= 2
    return width


def _search(similarity: float):
    def links(graph: SmallWorld, ids, units, query_ids, queries, width: int):
        """Pairs (query, node) within the limit."""
        open_ = np.arange(len(queries))
        yield open_[:0], open_[:0]
        while len(open_):
            width = min(width, len(ids))
            nodes, cosines = graph.search(queries[open_], width)
            full = (cosines[:, -1] >= similarity - 1e-5) & (width < len(ids))
            q, c = np.nonzero((cosines >= similarity - 1e-5) & (nodes >= 0) & ~full[:, None])
            q, n = open_[q], nodes[q, c]
            for part in range(0, len(q), 100_000):
                a, b = q[part : part + 100_000], n[part : part + 100_000]
                near = (np.einsum("ij,ij->i", queries[a], units[b]) >= similarity) & (query_ids[a] != ids[b])
                yield a[near], b[near]
            open_, width = open_[full], width * 4

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                units, queries = (np.frombuffer(row[c], np.float64).reshape(-1, row["width"]) for c in ("vectors", "queries"))
                graph = SmallWorld.stored(units, np.frombuffer(row["graph"], np.int32))
                pairs = list(links(graph, ids, units, query_ids, queries, row["beam"]))
                a, b = np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])
                if row["ids"] == row["query_ids"]:  # what either of two vectors finds is a link of both
                    a, b = np.divmod(np.unique(np.concatenate([a * len(ids) + b, b * len(ids) + a])), len(ids))
                every, place = np.unique(np.concatenate([query_ids, ids]), return_inverse=True)
                counts = np.bincount(place[a], minlength=len(every))
                root = np.arange(len(every))
                a, b = place[a], place[len(query_ids) + b]
                while True:
                    low, new = np.minimum(root[a], root[b]), root.copy()
                    np.minimum.at(new, a, low)
                    np.minimum.at(new, b, low)
                    new = new[new]
                    if (new == root).all():
                        break
                    root = new
                told = np.flatnonzero((counts > 0) | (root != np.arange(len(every))))
                yield pa.RecordBatch.from_arrays([pa.array(every[told]), pa.array(counts[told]), pa.array(every[root[told]])], ["vec_id", "n_links", "root"])

    return search
