"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Two documents link when their sets of five-word shingles have an intersection of
at least three quarters of their union. The join loses no link and tests few pairs:

1. Documents with equal sets count as one set from here on.
2. Shingles are counted by hash ranges. Only shingles that another set also
   holds go on, and only sets that could reach the similarity with them.
3. With the rarest shingles first, two similar sets must share one of their first
   few elements. Sets that do form clusters of candidates.
4. Each cluster is joined by a prefix tree (``prefix_tree``). A large cluster is
   dealt out in chunks that each also hold the cluster's most central set; only
   sets that this leaves apart from the central one meet every other chunk.
5. Linked sets union into components.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexistaff.llm import runs
from lexistaff.llm.components import connected_components, saved
from lexistaff.llm.prefix_tree import similar_pairs

WORDS = 5
SHARE = (3, 4)
# Text whose sets a task holds at a time, about.
BATCH_BYTES = 4 << 20
# Elements that one hash range holds, sets and elements that one chunk holds, about.
RANGE_ELEMENTS = 1_000_000
CHUNK_SETS = 1_000
CHUNK_ELEMENTS = 4_000_000
# A shingle in this share of a task's first documents is common; its entries are dealt by set.
COMMON_SHARE = 0.02

_BLOCK = "range int, sets binary, sizes binary, counts binary, elements binary"


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, words: int = WORDS, share: tuple[int, int] = SHARE,
                    chunk_sets: int = CHUNK_SETS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach from the document, itself
    included. Words are runs of bytes other than space and 9 to 13, with A-Z in
    lower case. A document with fewer than ``words`` words has its whole sequence
    as its one shingle. A null, empty or blank text has no shingle and links with
    nothing. Rows that repeat an id stay separate rows; a null id can be linked
    but never names a component unless all ids in it are null. Other columns are
    not read. An empty table gives an empty result.
    """
    runs.limit_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = saved(docs.mapInArrow(_describe(words), "doc_id long, n_shingles int, set long, common array<long>"), "shingle-sets")
    size = known.agg(F.sum("n_shingles").alias("elements")).first()["elements"] or 0
    candidates = saved(_candidate_sets(docs, known, int(size), words, share), "shingle-candidates")
    roots = connected_components(_links(candidates, share, chunk_sets), "shingle-links")
    placed = known.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("component", "set"))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _set_key(elements: np.ndarray) -> int:
    return int(runs.mix(runs.mix(elements).sum(keepdims=True) + np.uint64(len(elements)))[0].astype(np.int64))


def _describe(words: int):
    """Each document's set size and set key; a task's first row also lists its common shingles."""

    def describe(batches):
        common = None
        for batch in runs.small_batches(batches, "text", BATCH_BYTES):
            sets = list(runs.shingle_sets(batch.column("text"), words))
            found = [None] * len(sets)
            if common is None and len(sets):
                element, count = np.unique(np.concatenate(sets), return_counts=True)
                common = found[0] = element[count >= max(20, COMMON_SHARE * len(sets))].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()), pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set", "common"],
            )

    return describe


def _candidate_sets(docs: DataFrame, known: DataFrame, size: int, words: int, share: tuple[int, int]) -> DataFrame:
    """Sets that could reach the similarity with what other sets also hold: ``set``, ``size``,
    the shared ``elements`` and the first of them (``keys``), of which similar sets have one in common."""
    spark = docs.sparkSession
    ranges = max(64, 1 << (size // RANGE_ELEMENTS).bit_length())
    # At most 1 / COMMON_SHARE sets' worth of shingles a task, and these only balance the work.
    rows = known.where("common is not null").select(F.explode("common").alias("element")).groupBy("element").count().orderBy(F.desc("count"), "element").limit(500_000)
    common = spark.sparkContext.broadcast(np.sort(np.array([r["element"] for r in rows.collect()], np.int64).astype(np.uint64)))
    by_range = docs.where("text is not null").mapInArrow(_deal(words, ranges, common), _BLOCK)
    by_set = by_range.groupBy("range").applyInArrow(_shared_elements(ranges, common), _BLOCK + ", rarity binary")
    return by_set.groupBy("range").applyInArrow(_able_sets(share), "set long, size int, elements binary, keys array<long>")


def _blocks(home: np.ndarray, key: np.ndarray, size: np.ndarray, element: np.ndarray, *more: np.ndarray):
    """Rows of one range each, with the elements of every set side by side."""
    order = np.lexsort((key, home))
    home, key, size, element, more = home[order], key[order], size[order], element[order], [m[order] for m in more]
    edges = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1], [True]])) if len(home) else np.zeros(1, int)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        heads = a + np.flatnonzero(np.concatenate([[True], key[a + 1 : b] != key[a : b - 1]]))
        yield [int(home[a]), key[heads].tobytes(), size[heads].astype(np.int32).tobytes(), np.diff(np.append(heads, b)).astype(np.int32).tobytes(), element[a:b].tobytes(), *(m[a:b].tobytes() for m in more)]


def _entries(table: pa.Table):
    """The columns of ``_blocks`` again, one entry per set and element."""
    joined = {name: b"".join(table.column(name).to_pylist()) for name in table.column_names if name != "range"}
    counts = np.frombuffer(joined["counts"], np.int32)
    yield np.repeat(np.frombuffer(joined["sets"], np.int64), counts)
    yield np.repeat(np.frombuffer(joined["sizes"], np.int32), counts)
    yield np.frombuffer(joined["elements"], np.uint64)
    if "rarity" in joined:
        yield np.frombuffer(joined["rarity"], np.int32)


def _table(rows: list, names: str) -> pa.Table:
    kinds = [("range", pa.int32()), *((n, pa.binary()) for n in names.split())]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [n for n, _ in kinds])


def _deal(words: int, ranges: int, common):
    def deal(batches):
        for batch in runs.small_batches(batches, "text", BATCH_BYTES):
            sets = {_set_key(s): s for s in runs.shingle_sets(batch.column("text"), words) if len(s)}
            if not sets:
                continue
            size = np.array([len(s) for s in sets.values()])
            key, element = np.repeat(np.array(list(sets), np.int64), size), np.concatenate(list(sets.values()))
            spread = np.where(_within(element, common.value), runs.mix(key.astype(np.uint64)), element)
            rows = list(_blocks((spread % np.uint64(ranges)).astype(np.int32), key, np.repeat(size, size), element))
            yield from _table(rows, "sets sizes counts elements").to_batches()

    return deal


def _within(element: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if len(ordered) == 0:
        return np.zeros(len(element), bool)
    return ordered[np.minimum(np.searchsorted(ordered, element), len(ordered) - 1)] == element


def _shared_elements(ranges: int, common):
    """Elements of one hash range that two or more sets hold, with the number of those sets, dealt by set."""

    def shared(table: pa.Table) -> pa.Table:
        runs.release_memory()
        key, size, element = _entries(table)
        order = np.argsort(element, kind="stable")
        ordered = element[order]
        same = ordered[1:] == ordered[:-1]
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        order = order[again | _within(ordered, common.value)]
        del ordered, same, again
        key, size, element = key[order], size[order], element[order]
        order = np.lexsort((key, element))
        key, size, element = key[order], size[order], element[order]
        first = np.ones(len(key), bool)
        first[1:] = (element[1:] != element[:-1]) | (key[1:] != key[:-1])  # copies in other batches repeat a set
        key, size, element = key[first], size[first], element[first]
        new = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]])) if len(element) else np.zeros(0, int)
        count = np.diff(np.append(new, len(element)))
        rarity = np.where(_within(element, common.value), np.iinfo(np.int32).max, np.repeat(count, count)).astype(np.int32)
        keep = rarity > 1
        home = (runs.mix(key.astype(np.uint64)) % np.uint64(ranges)).astype(np.int32)
        return _table(list(_blocks(home[keep], key[keep], size[keep], element[keep], rarity[keep])), "sets sizes counts elements rarity")

    return shared


def _able_sets(share: tuple[int, int]):
    part, whole = share

    def able(table: pa.Table) -> pa.Table:
        runs.release_memory()
        key, size, element, rarity = _entries(table)
        order = np.lexsort((element, rarity, key))
        key, size, element = key[order], size[order], element[order]
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        count = np.diff(np.append(heads, len(key)))
        least = -(-part * size[heads].astype(np.int64) // whole)  # what a similar set has in common with it at least
        rows = [(int(key[h]), int(size[h]), element[h : h + n].tobytes(), element[h : h + n - m + 1].astype(np.int64)) for h, n, m in zip(heads.tolist(), count.tolist(), least.tolist()) if n >= m]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())))], ["set", "size", "elements", "keys"])

    return able


def _links(candidates: DataFrame, share: tuple[int, int], chunk_sets: int) -> DataFrame:
    """Links (a, b) that connect all sets of every component."""
    keys = candidates.select("set", F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least < most")
    clusters = connected_components(keys.join(least, "key").select(F.col("set").alias("a"), F.col("least").alias("b")), "shingle-clusters")
    narrow = candidates.select("set", "size", (F.length("elements") / 8).alias("shared")).join(clusters.withColumnRenamed("node", "set"), "set")
    central = F.struct((F.col("size") - F.col("shared")) / F.col("size"), -F.col("size"), "set")
    cluster = narrow.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / chunk_sets), F.ceil(F.sum("shared") / CHUNK_ELEMENTS)).cast("int").alias("chunks"), F.min(central)["set"].alias("centre")
    )
    placed = saved(narrow.join(cluster, "component").select("set", "component", "chunks", "centre", F.pmod(F.xxhash64("set"), "chunks").cast("int").alias("chunk")), "shingle-chunks")
    sets = candidates.select("set", "size", "elements")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    own = placed.select("set", "component", F.when(F.col("set") == F.col("centre"), every).otherwise(F.array("chunk")).alias("at"))
    first = saved(_joined(own.select("set", "component", F.explode("at").alias("chunk"), F.lit(0).alias("block"), F.lit(True).alias("probes")), sets, share), "shingle-pairs")
    large = placed.where("chunks > 1")
    if large.isEmpty():
        return first
    # Sets that are not yet connected with the centre of their large cluster meet all of its chunks.
    roots = connected_components(first, "shingle-large").withColumnRenamed("node", "set").withColumnRenamed("component", "root")
    large = large.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    centres = large.where("set = centre").select("component", F.col("root").alias("main"))
    large = large.join(centres, "component").withColumn("apart", F.col("root") != F.col("main"))
    blocks = large.groupBy("component").agg(F.ceil(F.sum(F.col("apart").cast("int")) / chunk_sets).cast("int").alias("blocks")).where("blocks > 0")
    large = large.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("set", F.lit(1)), "blocks").cast("int"))
    probes = large.where("apart").select("set", "component", F.explode(every).alias("chunk"), F.col("own").alias("block"), F.lit(True).alias("probes"))
    others = large.select("set", "component", "chunk", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(False).alias("probes"))
    return first.union(_joined(probes.union(others), sets, share))


def _joined(tasks: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Links among the sets of each (component, chunk, block), as few as connect them."""

    def join(table: pa.Table) -> pa.Table:
        key, probes = table.column("set").to_numpy(), table.column("probes").to_numpy()
        order = np.lexsort((~probes, key))
        order = order[np.concatenate([[True], key[order][1:] != key[order][:-1]])]
        elements = table.column("elements").take(order).to_pylist()
        key, probes, size = key[order], probes[order], table.column("size").to_numpy()[order].astype(np.int64)
        a, b = similar_pairs([np.frombuffer(e, np.uint64) for e in elements], size, share, np.flatnonzero(probes))
        label = np.arange(len(key))
        while True:
            low = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = new[new]
            if (new == label).all():
                break
            label = new
        far = np.flatnonzero(label != np.arange(len(key)))
        return pa.table({"a": key[far], "b": key[label[far]]})

    work = tasks.join(sets, "set")
    return work.groupBy("component", "chunk", "block").applyInArrow(join, "a long, b long")
