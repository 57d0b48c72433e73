"""Pack tokenised documents into few fixed-length sequences by best fit.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces per length: at most one row per token of a sequence, whatever
the corpus. Pieces above a third of a sequence are matched first, each with the
longest partner that fits, which fills a sequence with two of them at most; the
smaller ones then go, longest first, where they leave the smallest gap. Every
piece finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lexistaff.llm import runs
from lexistaff.llm.components import saved
from lexistaff.llm.token_cache import worker_cache

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces are numbered in groups of about this many.
GROUP_PIECES = 200_000


def tokenized_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", *, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, closed by ``end_id`` and cut only if longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). All pieces of
    a cut document but the first are full. A null text counts as empty: one piece that
    holds the end id. Repeated rows each give their pieces; other columns are not read.
    """
    runs.limit_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kept = docs.sparkSession.sparkContext.broadcast({})

    def cut(batches):
        cache = worker_cache(tokenizer, kept.value)
        for batch in runs.small_batches(batches, "text", 4 << 20):
            ids, before = cache.ids(batch.column("text"))
            rows = len(before) - 1
            ids = np.insert(ids, before[1:], np.uint32(end_id))
            ends = before[1:] + np.arange(1, rows + 1)
            total = np.diff(ends, prepend=0)
            pieces = -(-total // capacity)
            first = total - (pieces - 1) * capacity
            row = np.repeat(np.arange(rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.where(piece == 0, first[row], capacity)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            limits = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(limits.astype(np.int64).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    The pieces of a sequence follow one another from offset 0 without a gap. ``pieces``
    should be stored rows, since they are read twice. Rows that are equal in all columns
    are interchangeable; an empty table gives an empty result.
    """
    runs.limit_batches(pieces.sparkSession)
    own = pieces.columns
    key = F.xxhash64(*[F.col(c) for c in own])
    total = pieces.count()
    grouped = pieces.withColumn("_group", F.pmod(key, F.lit(max(1, -(-total // GROUP_PIECES), min(64, total // 1000)))).cast("int"))
    sizes = saved(grouped.groupBy("length", "_group").count(), "packing-lengths")
    before = sizes.select("length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    within = Window.partitionBy("length", "_group").orderBy(key, *own)
    numbered = grouped.withColumn("_number", F.row_number().over(within) - 1).join(before, ["length", "_group"])

    def place(batches):
        length, number, sequence, offset = shared.value
        order = length * (1 << 44) + number
        for batch in batches:
            nth = batch.column("_nth").to_numpy()
            at = np.searchsorted(order, batch.column("length").to_numpy() * (1 << 44) + nth, "right") - 1
            columns = [batch.column(c) for c in own]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[at] + nth - number[at]), pa.array(offset[at])], [*own, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*own, (F.col("_number") + F.col("_before")).alias("_nth")).mapInArrow(place, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of each length go: columns length, number, sequence and offset.

    A row says that from this number on, the pieces of this length lie at this offset,
    one in each sequence from the named one on; it holds until the next row of that length.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, how many)
    sequences = 0

    def put(length: int, first: int, count: int, gap: int, paired: bool = False) -> None:
        rows.append((length, placed[length], first, capacity - gap))
        placed[length] += count
        left[length] -= count
        if gap > length and not paired:
            gaps.setdefault(gap - length, []).append((first, count))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= length and n + length <= capacity and left[n] > (n == length)), None)
            count = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, sequences, count, capacity, paired=partner is not None)
            if partner is not None:
                put(partner, sequences, count, capacity - length)
            sequences += count
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                count = -(-left[length] // (capacity // length))
                gaps[gap := capacity] = [(sequences, count)]
                sequences += count
            first, free = gaps[gap].pop()
            count = min(free, left[length])
            if count < free:
                gaps[gap].append((first + count, free - count))
            if not gaps[gap]:
                del gaps[gap]
            put(length, first, count, gap)
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return columns[0], columns[1], columns[2], columns[3]
