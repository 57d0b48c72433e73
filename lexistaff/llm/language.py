"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed letter trigrams. Each language is
clustered into a few centroids, so that its registers (prose, tables, capitals)
need not share one. The language of the centroid with the highest cosine wins. A text too
far from every centroid is rejected, if it is long enough for its cosine to tell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexistaff.llm import runs
from lexistaff.llm.components import saved

BUCKETS = 4096
CENTROIDS = 4
# The model is fitted on about this many labelled texts of each language.
SAMPLE_PER_LANGUAGE = 1_000
# The cosine of a text with fewer trigrams says more about its length than its language.
LEAST_TRIGRAMS = 160
# A text is too far from all known languages below this share of the cosine that
# all but a hundredth of the labelled texts reach in every language.
LEAST_SHARE = 0.25
UNKNOWN = "und"

# A-Z count as a-z, and every other ASCII character as a space.
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[:128] = 32
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one row each, of length 1
    idf: np.ndarray
    least_cosine: float = 0.0  # of a text in a known language


def trigram_counts(column: pa.Array):
    """Runs of rows as matrices of trigram counts, and which of the rows hold a letter."""
    for first in range(0, len(column), 256):
        part = column.slice(first, 256)
        data, offsets = runs.text_bytes(part)
        rows = len(offsets) - 1
        counts = np.zeros((rows, BUCKETS), np.float32)
        letters = np.zeros(rows, bool)
        if len(data) > 0:
            folded = _FOLDED[data]
            row = np.repeat(np.arange(rows), np.diff(offsets))
            letters = np.bincount(row[(folded > 32) & (folded < 128)], minlength=rows) > 0
            for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)).tolist():
                letters[i] = any(c.isalpha() for c in part[i].as_py())
        if len(data) > 2:
            code = folded[:-2] << np.uint64(16) | folded[1:-1] << np.uint64(8) | folded[2:]
            real = (row[:-2] == row[2:]) & (code != 0x202020)
            bucket = (runs.mix(code[real]) % np.uint64(BUCKETS)).astype(np.int64)
            counts = np.bincount(row[:-2][real] * BUCKETS + bucket, minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(np.float32)
        yield counts, letters


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", *, doc_id: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit a model on a sample of texts that have a language.

    The sample is bounded by ``per_language``, drawn by the hash of ``doc_id``, so reruns
    agree. Rows without text or language are left out. Without any labelled row the model
    knows no language and finds none.
    """
    runs.limit_batches(labelled.sparkSession)
    labelled = labelled.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count()
    drawn = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(""))), F.lit(1 << 40)) < F.lit(float(1 << 40)) * per_language / F.col("count")
    sample = labelled.join(F.broadcast(counts), "lang").where(drawn).select("lang", "text")  # one row per language

    def count(batches):
        for batch in runs.small_batches(batches, "text", 4 << 20):
            vectors = [v.astype("<f4").tobytes() for part, _ in trigram_counts(batch.column("text")) for v in part]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(vectors, pa.binary())], ["lang", "vector"])

    sample = saved(sample.mapInArrow(count, "lang string, vector binary"), "language-sample")

    def frequencies(table: pa.Table) -> pa.Table:
        found = (_matrix(table) > 0).sum(0).astype("<i8")
        return pa.table({"n": [table.num_rows], "found": pa.array([found.tobytes()], pa.binary())})

    rows = sample.groupBy("lang").applyInArrow(frequencies, "n long, found binary").collect()
    total = sum(r["n"] for r in rows)
    found = sum((np.frombuffer(r["found"], "<i8") for r in rows), np.zeros(BUCKETS))
    idf = np.log((1 + total) / (1 + found)).astype(np.float32) + np.float32(0.1)

    def cluster(table: pa.Table) -> pa.Table:
        counts = _matrix(table)
        vectors = _weighted(counts, idf)
        centres = _clustered(vectors, centroids).astype("<f4")
        cosine = (vectors[counts.sum(1) >= LEAST_TRIGRAMS] @ centres.T).max(1)
        usual = float(np.quantile(cosine, 0.01)) if len(cosine) else None
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(centres), "centre": pa.array([c.tobytes() for c in centres], pa.binary()), "usual": pa.array([usual] * len(centres), pa.float64())})

    rows = sorted(sample.groupBy("lang").applyInArrow(cluster, "lang string, centre binary, usual double").collect(), key=lambda r: (r["lang"], r["centre"]))
    least = LEAST_SHARE * min((r["usual"] for r in rows if r["usual"] is not None), default=0.0)
    return LanguageModel([r["lang"] for r in rows], np.array([np.frombuffer(r["centre"], "<f4") for r in rows]).reshape(-1, BUCKETS), idf, least)


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = sorted(table.column("vector").to_pylist())  # an order that reruns share
    return np.frombuffer(b"".join(vectors), "<f4").reshape(-1, BUCKETS)


def _clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; each first centre is the vector farthest from those before it."""
    centres = [vectors.mean(0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(1))])
    centres = np.array(centres)
    for _ in range(15):
        own = (vectors @ centres.T).argmax(1)
        centres = np.array([vectors[own == i].mean(0) for i in range(len(centres)) if (own == i).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", *, least_cosine: float | None = None, keep: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text and one without a letter give ``und``, score 0 and rejected; so does
    every text if the model knows no language. Other texts are rejected if they have
    ``LEAST_TRIGRAMS`` and a score below ``least_cosine``, by default the model's; they still
    name their nearest language. Repeated rows stay. With ``keep`` all columns of ``docs`` stay,
    and those of its columns that have one of the three new names are replaced.
    """
    runs.limit_batches(docs.sparkSession)
    new = ("lang_pred", "score", "rejected")
    own = docs.drop(*new) if keep else docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    column = text if keep else "text"
    least = model.least_cosine if least_cosine is None else least_cosine
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.centroids, model.idf))

    def name(batches):
        known, centroids, idf = shared.value
        for batch in runs.small_batches(batches, column, 4 << 20):
            languages, scores, rejected = [], [], []
            for counts, letters in trigram_counts(batch.column(column)):
                if len(known) == 0:
                    letters = np.zeros(len(counts), bool)
                    best, score = np.zeros(len(counts), int), np.zeros(len(counts))
                else:
                    cosine = _weighted(counts, idf) @ centroids.T
                    best, score = cosine.argmax(1), np.where(letters, np.clip(cosine.max(1), 0, 1), 0).astype(float)
                languages += [known[i] if has else UNKNOWN for i, has in zip(best, letters)]
                scores.append(score)
                rejected.append(~letters | (counts.sum(1) >= LEAST_TRIGRAMS) & (score < least))
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(languages, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rejected))], [*names, *new])

    names = own.columns if keep else ["doc_id"]
    schema = own.select(*(F.col(f"`{n}`") for n in names)).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return own.mapInArrow(name, schema)
