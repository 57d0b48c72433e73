"""Stored rows with keys of their own, and connected components of links that no single machine could hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from lexistaff.workspace import output_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it from there.

    Later steps then start from stored rows, also after an executor is lost."""
    path = output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, key: str, job: str) -> DataFrame:
    """``df`` with a column ``key`` (long) that no two rows share and that every read repeats.

    Rows read straight from Parquet files are known by file and position, which copies
    nothing; all others are stored first."""
    if df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation" or "_metadata" in df.columns:
        return saved(df.withColumn(key, F.monotonically_increasing_id()), job)
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:  # a source other than Parquet files
        return saved(df.withColumn(key, F.monotonically_increasing_id()), job)
    # One row per file, numbered from 0 in a single task.
    files = saved(placed.select("_file").distinct().coalesce(1).withColumn("_number", F.monotonically_increasing_id()), job)
    return placed.join(F.broadcast(files), "_file").select(*(F.col(f"`{c}`") for c in df.columns), (F.shiftleft("_number", 40) + F.col("_index")).alias(key))


# Links that one task unites, about.
LINKS_PER_TASK = 1_000_000


def _united(batches):
    """The links of one task as stars: each node with the smallest one that its links reach."""
    tables = [pa.Table.from_batches([b]) for b in batches]
    if not tables:
        return
    table = pa.concat_tables(tables)
    nodes, place = np.unique(np.concatenate([table.column(c).to_numpy() for c in ("a", "b")]), return_inverse=True)
    a, b = place[: len(table)], place[len(table) :]
    root = np.arange(len(nodes))
    while len(a):
        # Hang the larger root of every link below the smaller one, then lead all nodes to their roots.
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    far = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(nodes[root[far]])], ["a", "b"])


def connected_components(links: DataFrame, job: str, *, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has the columns ``a`` and ``b`` (long). Returns ``node`` and ``component``.
    Every round first unites the links inside each task, which takes no shuffle and
    holds about ``links_per_task`` links. If that took more than one task, every node's
    links then move to its smallest neighbour (first those from larger nodes, then those
    from smaller ones), so chains halve and the rounds grow with the logarithm of a
    component's width. Only minima per node are gathered, and a node with very many
    links is split over tasks by the skew handling of the join.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")), job)
    before = None
    while True:
        tasks = max(1, -(-links.count() // links_per_task))
        links = saved(links.coalesce(tasks).mapInArrow(_united, "a long, b long"), job)
        if tasks == 1:
            break
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a").select("far", "least")
        own = least.select(F.col("a").alias("far"), "least")
        stars = larger.union(own).where("far <> least").distinct()
        nearest = stars.groupBy("far").agg(F.min("least").alias("root"))
        links = saved(
            stars.join(nearest, "far")
            .select(F.explode(F.array(F.struct(F.col("far").alias("a"), F.col("root").alias("b")), F.struct(F.col("least").alias("a"), F.col("root").alias("b")))).alias("link"))
            .select("link.*").where("a <> b").distinct(),
            job,
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.union(links.select("b", "b").distinct())
