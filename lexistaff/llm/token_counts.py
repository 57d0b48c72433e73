"""Token counts of whole documents, without shuffling their words.

Two tiers answer for a stretch of text: a broadcast table of the corpus's most
frequent ones, then the worker's own table of those it has met. Only what neither
knows is encoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from lexistaff.llm import runs
from lexistaff.llm.token_cache import Encoder, hash_table, stretches, worker_cache

# Frequent stretches: so many are broadcast; each 8 MB of text names its most frequent ones.
BROADCAST_STRETCHES = 65_536
NAMED_PER_BATCH = 2_000


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", *, limit: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a tokenizer file, the same on every machine. Special
    strings inside a text count as the tokenizer's library has it by default; none are
    added. A null text counts as an empty one: no bytes, no tokens. Repeated rows stay,
    other columns are not read, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(_frequent(docs, tokenizer))
    kept = docs.sparkSession.sparkContext.broadcast({})

    def count(batches):
        cache = worker_cache(tokenizer, kept.value)
        for batch in runs.small_batches(batches, "text"):
            column = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(cache.counts(column, known.value), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def _frequent(docs: DataFrame, tokenizer: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The table of frequent stretches of all documents; it changes speed, never a count."""
    encoder = Encoder(tokenizer)
    if not encoder.cuts:
        return None

    def name(batches):
        for batch in runs.small_batches(batches, "text"):
            data, offsets = runs.text_bytes(batch.column("text"))
            starts, _ = stretches(data, offsets)
            key, first, count = np.unique(runs.hash_runs(data, starts), return_index=True, return_counts=True)
            top = np.argsort(-count, kind="stable")[:NAMED_PER_BATCH]
            ends = np.append(starts, len(data))[first[top] + 1]
            short = ends - starts[first[top]] <= 64
            top, ends = top[short], ends[short]
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[first[top]].tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(key[top].astype(np.int64)), pa.array(texts, pa.string()), pa.array(count[top], pa.int64())], ["key", "stretch", "n"])

    named = docs.mapInArrow(name, "key long, stretch string, n long").groupBy("key").agg(F.first("stretch").alias("stretch"), F.sum("n").alias("n"))
    rows = named.orderBy(F.desc("n"), "key").limit(BROADCAST_STRETCHES).select("key", "stretch").toPandas()
    counts = np.array([len(ids) for ids in encoder.encode(rows["stretch"].tolist())], np.int32)
    return hash_table(rows["key"].to_numpy(np.int64).astype(np.uint64), counts)
