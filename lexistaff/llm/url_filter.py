"""Judge urls by listed hosts and paths with a cascade of Bloom filters.

A Bloom filter alone lets some unlisted keys pass. The cascade's second filter holds
exactly those of the corpus's keys, the third the listed keys that the second lets pass,
and so on until none is left. Over the corpus it was built for the answer is exact, and
urls are judged where they lie, without a join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lexistaff.llm import runs
from lexistaff.llm.components import saved

# All filters of a cascade together; about a billion listed keys.
MOST_BYTES = 4 << 30

Filter = tuple[np.ndarray, int]  # words of 64 bits, number of positions per key


def _positions(first: np.ndarray, second: np.ndarray, level: int, filter_: Filter) -> np.ndarray:
    """Bit positions of each key (a row each) in the filter of this level."""
    bits, turns = np.uint64(len(filter_[0]) * 64), np.arange(filter_[1], dtype=np.uint64)
    base = runs.mix(first + np.uint64(level))[:, None]
    return runs.mix(base + turns * (second | np.uint64(1))[:, None]) % bits


def _passes(first: np.ndarray, second: np.ndarray, level: int, filter_: Filter) -> np.ndarray:
    at = _positions(first, second, level, filter_)
    return ((filter_[0][at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def is_listed(first: np.ndarray, second: np.ndarray, cascade: list[Filter]) -> np.ndarray:
    """Exact membership of the corpus's keys, given as two 64-bit hashes.

    The first filter that stops a key decides: an even one says unlisted, an odd one listed."""
    listed = np.full(len(first), len(cascade) % 2 == 1)
    open_ = np.arange(len(first))
    for level, filter_ in enumerate(cascade):
        passed = _passes(first[open_], second[open_], level, filter_)
        listed[open_[~passed]] = level % 2 == 1
        open_ = open_[passed]
    return listed


def build_cascade(keys: DataFrame, listed: str) -> list[Filter]:
    """The filters for ``keys``: stored rows of ``first`` and ``second`` (hashes), distinct, and the
    boolean column ``listed``. The driver holds the filters, never the keys."""
    counts = keys.groupBy(listed).count().collect()
    n = {bool(r[0]): r[1] for r in counts}
    cascade: list[Filter] = []
    left = n.get(True, 0)
    share = left / max(1, n.get(False, 0))  # then about as many unlisted keys pass as there are listed ones
    while left:
        rate = min(0.5, share) if not cascade else 0.5
        turns = max(1, round(-math.log2(rate)))
        words = max(1, math.ceil(left * turns / math.log(2) / 64))
        if 8 * words + sum(f[0].nbytes for f in cascade) > MOST_BYTES:
            raise ValueError(f"{left} keys need more than {MOST_BYTES} bytes of filters")
        level, told = len(cascade), keys.sparkSession.sparkContext.broadcast(cascade)
        own = keys.where(F.col(listed) == F.lit(level % 2 == 0)).select("first", "second")

        def bits(batches, words=words, turns=turns, level=level, told=told):
            for batch in batches:
                first, second = _passing(batch, told.value)
                at = np.unique(_positions(first, second, level, (np.empty(words), turns)))
                word, begin = np.unique(at >> np.uint64(6), return_index=True)
                mask = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), begin) if len(at) else at
                yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(mask.view(np.int64))], ["word", "mask"])

        rows = own.mapInArrow(bits, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
        filter_ = np.zeros(words, np.uint64)
        filter_[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64).view(np.uint64)
        cascade = [*cascade, (filter_, turns)]
        told = keys.sparkSession.sparkContext.broadcast(cascade)

        def passing(batches, told=told):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([len(_passing(batch, told.value)[0])], pa.int64())], ["n"])

        other = keys.where(F.col(listed) == F.lit(level % 2 == 1)).select("first", "second")
        left = other.mapInArrow(passing, "n long").agg(F.sum("n")).first()[0] or 0
    return cascade


def _passing(batch: pa.RecordBatch, cascade: list[Filter]) -> tuple[np.ndarray, np.ndarray]:
    first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
    for level, filter_ in enumerate(cascade):
        passed = _passes(first, second, level, filter_)
        first, second = first[passed], second[passed]
    return first, second


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case, and the path up to
    ``?``, ``#`` or the end. Both are empty for null and for a url without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url", *, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are pairs (verdict, host with path), such as ("block", "example.com/en/"). A rule
    fits its host and all subdomains if the path starts with the rule's. The longest fitting
    rule decides, of equally long ones that with the longer host; without any, ``rule`` is null
    and ``otherwise`` the verdict. Null and malformed urls fit no rule. Repeated rows stay.
    An empty table gives no rows.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url).cast("string"))
    pages = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules}, reverse=True)
    labels = F.split("host", r"\.")
    # A rule can only fit ends of the host with at most as many labels as its own.
    most = max((rule[: rule.index("/")].count(".") + 1 for _, rule in rules), default=1)
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct((-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("host"), F.concat(h, p).alias("key")))))
    asked = pages.withColumn("keys", F.transform(F.array_sort(keys), lambda k: k["key"]))

    two = (F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit(1)).alias("second"))
    verdicts = sorted({v for v, _ in rules})
    told = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict)))
    universe = asked.select(F.explode("keys").alias("key")).distinct()
    known = saved(universe.select(*two, F.get(F.map_values(F.map_filter(told, lambda rule, _: rule == F.col("key"))), F.lit(0)).alias("told")).select("first", "second", *(F.coalesce(F.col("told") == v, F.lit(False)).alias(f"is_{i}") for i, v in enumerate(verdicts))), "url-keys")
    cascades = spark.sparkContext.broadcast([build_cascade(known, f"is_{i}") for i in range(len(verdicts))])

    def judge(batches):
        for batch in batches:
            first, second = (batch.column(c) for c in ("first", "second"))
            edges = first.offsets.to_numpy() - first.offsets[0].as_py()
            a, b = first.flatten().to_numpy(zero_copy_only=False).view(np.uint64), second.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            verdict = np.full(len(a), -1)
            for i, cascade in enumerate(cascades.value):
                verdict[is_listed(a, b, cascade)] = i
            hits = np.flatnonzero(verdict >= 0)
            at = np.searchsorted(hits, edges[:-1])
            nearest = np.append(hits, len(a))[at]
            found = nearest < edges[1:]
            place = pa.array(np.where(found, nearest - edges[:-1], 0), mask=~found)
            names = pa.array([verdicts[verdict[i]] if f else otherwise for i, f in zip(nearest.tolist(), found.tolist())], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path", "keys")), place.cast(pa.int32()), names], ["page_id", "host", "path", "keys", "at", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    hashed = asked.select("*", F.transform("keys", lambda k: F.xxhash64(k)).alias("first"), F.transform("keys", lambda k: F.xxhash64(k, F.lit(1))).alias("second"))
    judged = hashed.mapInArrow(judge, f"page_id {kind}, host string, path string, keys array<string>, at int, verdict string")
    return judged.select("page_id", "host", "path", F.get("keys", F.col("at")).alias("rule"), "verdict")
