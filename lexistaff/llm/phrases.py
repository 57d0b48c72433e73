"""Collocations: phrases of two or three words that stand together more often than their parts would.

Every phrase is counted exactly, over whole texts and per language, without shuffling texts:

1. Words are counted. Only frequent ones get a number; texts are stored as runs of
   numbers, 0 wherever no phrase can pass (a rare word, a sentence mark, the end of a text).
2. Runs of frequent words are counted by the hash of the phrase. A hash that stays below
   the least count rules out all its phrases; the others are candidates.
3. Candidates go into double-array tries (``word_trie``) of bounded size. Each is broadcast,
   all positions of a text walk it together, and the tasks' counts are summed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lexistaff.llm import runs
from lexistaff.llm.components import saved
from lexistaff.llm.word_trie import WordTrie
from lexistaff.operators.scan import number_rows

MAX_WORDS = 3
# Frequent words numbered in one pass, candidates in one trie, hashes in one range, about.
WORDS_PER_PASS = 16_000_000
PHRASES_PER_TRIE = 1_000_000
RANGE_ENTRIES = 1_000_000
_WINDOWS = 1 << 19
_TEXT_BYTES = 2 << 20

_ENDS = np.zeros(256, bool)
_ENDS[[*b"\n\x0b\x0c\r.,;:!?"]] = True
_APART = _ENDS.copy()
_APART[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = runs._random_odd(256, 71)[_LOWER]
_VALUES[_APART] = 0
_FACTORS = runs._random_odd(MAX_WORDS, 73)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", *, least: int = 10, top: int = 2000, words_per_pass: int = WORDS_PER_PASS,
                 phrases_per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """Each language's ``top`` phrases by how much their parts attract each other.

    Words are runs of characters other than space and tab, A-Z in lower case; phrases do not
    cross ``.,;:!?`` or line breaks. Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, its
    count ``a`` (``least`` or more), the counts ``l`` and ``r`` of its two parts, ``n`` words of
    the language and ``score``, a million times a * a / (l * r) rounded down, for the cut into
    parts that scores lowest (the first, if equal). A phrase is left out if one that holds it
    is at least half as frequent. Ties go to the more frequent phrase, then by its bytes.
    Null and empty texts have no words; other columns are not read; an empty table gives no rows.
    """
    docs = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    counted = docs.mapInArrow(_word_counts, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    counted = saved(counted, "phrase-vocabulary")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = saved(number_rows(counted.where(F.col("n") >= least), [F.desc("n"), F.asc("lang"), F.asc("word")], name="id", start=1), "phrase-words")
    texts = _numbered_texts(docs, words, words_per_pass)
    phrases = _counted_phrases(texts, least, phrases_per_trie, counted.agg(F.sum("n")).first()[0] or 0)
    return _ranked(phrases, words, totals, top)


def _positions(batch: pa.RecordBatch):
    """Where words begin, their keys (word and language), and whether each goes on from the one before."""
    data, offsets = runs.text_bytes(batch.column("text"))
    starts, before = runs.word_starts(data, offsets, _APART)
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()], np.uint64)
    number = np.repeat(langs.indices.to_numpy(), np.diff(before))
    keys = runs.mix(runs.hash_runs(data, starts, _VALUES) ^ salts[number]) if len(starts) else np.zeros(0, np.uint64)
    ends = np.cumsum(_ENDS[data], dtype=np.int32)[starts]
    goes_on = np.zeros(len(starts), bool)
    goes_on[1:] = ends[1:] == ends[:-1]
    goes_on[before[:-1][before[:-1] < len(starts)]] = False
    return data, starts, keys, goes_on, number, langs.dictionary


def _word_counts(batches):
    for batch in runs.small_batches(batches, "text", _TEXT_BYTES):
        data, starts, keys, _, number, langs = _positions(batch)
        key, first, n = np.unique(keys, return_index=True, return_counts=True)
        begin = starts[first]
        stop = np.append(starts, len(data))[first + 1]
        length = stop - begin
        at = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
        inside = ~_APART[data[at]]  # what follows a word up to the next one does not belong to it
        owner = np.repeat(np.arange(len(first)), length)[inside]
        edges = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(first)))])
        text = _LOWER[data[at[inside]]]
        words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(edges.astype(np.int64).tobytes()), pa.py_buffer(text.tobytes())]).cast(pa.string())
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(number[first])), words, pa.array(key.astype(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])


def _keys(batches):
    """Word keys in order; 0 ends a run of words. Their lowest bit is set, which no number's place uses."""
    for batch in runs.small_batches(batches, "text", _TEXT_BYTES):
        _, _, keys, goes_on, _, _ = _positions(batch)
        yield pa.RecordBatch.from_arrays([pa.array([np.insert(keys | _MARK, np.flatnonzero(~goes_on), np.uint64(0)).tobytes()], pa.binary())], ["words"])


_MARK = np.uint64(1 << 63)


def _numbered_texts(docs: DataFrame, words: DataFrame, words_per_pass: int) -> DataFrame:
    """Texts as 32-bit word numbers. Frequent words beyond what one broadcast may hold take further passes."""
    spark, frequent = docs.sparkSession, words.count()
    texts = docs
    for first in range(0, max(1, frequent), words_per_pass):
        part = words.where(F.col("id").between(first + 1, first + words_per_pass)).select("key", "id").toArrow()
        key, number = part.column("key").to_numpy().astype(np.uint64) | _MARK, part.column("id").to_numpy().astype(np.uint32)
        order = np.argsort(key)
        known = spark.sparkContext.broadcast((key[order], number[order]))
        texts = saved(texts.mapInArrow(_numbering(known, first == 0, first + words_per_pass >= frequent), "words binary"), "phrase-texts")
    return texts


def _numbering(known, first: bool, last: bool):
    """The first pass starts from the texts: keys made in a step before it would take a second Python worker per task."""

    def number(batches):
        keys, numbers = known.value
        for batch in _keys(batches) if first else batches:
            for text in batch.column("words"):
                words = np.frombuffer(text.as_buffer(), np.uint64).copy()
                if len(keys) and len(words):
                    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                    words = np.where(keys[at] == words, numbers[at].astype(np.uint64), words)
                if last:
                    words = np.where(words < _MARK, words, 0).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([words.tobytes()], pa.binary())], ["words"])

    return number


def _windows(batches):
    """Hashes and words of all phrases of two words or more, some texts at a time."""
    for batch in batches:
        for text in batch.column("words"):
            words = np.frombuffer(text.as_buffer(), np.uint32)
            for first in range(0, len(words), _WINDOWS):
                part = words[first : first + _WINDOWS + MAX_WORDS - 1]
                for size in range(2, MAX_WORDS + 1):
                    n = min(_WINDOWS, len(part) - size + 1)
                    if n < 1:
                        continue
                    at = np.flatnonzero(np.logical_and.reduce([part[i : i + n] > 0 for i in range(size)]))
                    phrase = np.zeros((len(at), MAX_WORDS), np.uint32)
                    key = np.full(len(at), size, np.uint64)
                    for i in range(size):
                        phrase[:, i] = part[at + i]
                        key += phrase[:, i] * _FACTORS[i]
                    yield runs.mix(key), phrase
            runs.release_memory()


def _counted_phrases(texts: DataFrame, least: int, phrases_per_trie: int, n_words: int) -> DataFrame:
    """``w1``, ``w2``, ``w3`` (0 for pairs) and the count ``a`` of every phrase that occurs ``least`` times."""
    spark = texts.sparkSession
    bits = max(6, (MAX_WORDS * n_words // RANGE_ENTRIES).bit_length())

    def sums(batches):
        for keys, _ in _windows(batches):
            # A phrase's range and 32 further bits of its hash; counts above ``least`` say no more.
            key, n = np.unique(keys >> np.uint64(32 - bits), return_counts=True)
            home = (key >> np.uint64(32)).astype(np.int32)
            edges = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1], [True]])) if len(home) else np.zeros(1, int)
            low, n = key.astype(np.uint32), np.minimum(n, least).astype(np.uint16)
            rows = [(int(home[a]), low[a:b].tobytes(), n[a:b].tobytes()) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int32(), pa.binary(), pa.binary()))], ["range", "keys", "counts"])

    def frequent(table: pa.Table) -> pa.Table:
        low, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("keys", np.uint32), ("counts", np.uint16)))
        key, place = np.unique(low, return_inverse=True)
        key = key[np.bincount(place, n) >= least]
        return pa.table({"range": pa.array([table.column("range")[0].as_py()], pa.int32()), "n": pa.array([len(key)], pa.int64()), "keys": pa.array([key.tobytes()], pa.binary())})

    able = saved(texts.mapInArrow(sums, "range int, keys binary, counts binary").groupBy("range").applyInArrow(frequent, "range int, n long, keys binary"), "phrase-hashes")
    tries = max(1, -(-(able.agg(F.sum("n")).first()[0] or 0) // phrases_per_trie))
    counts = [_count_share(spark, texts, able.where(F.floor(F.col("range") * tries / (1 << bits)) == i), bits, least) for i in range(tries)]
    out = counts[0]
    for more in counts[1:]:
        out = out.union(more)
    return out


def _count_share(spark, texts: DataFrame, able: DataFrame, bits: int, least: int) -> DataFrame:
    """Counts of the phrases whose hashes are in ``able``, stored before the next trie is made, so workers hold one at a time."""
    rows = able.orderBy("range").select("range", "keys").toArrow().to_pylist()
    hashes = [(np.uint64(r["range"]) << np.uint64(32)) | np.frombuffer(r["keys"], np.uint32).astype(np.uint64) for r in rows]
    wanted = spark.sparkContext.broadcast(np.concatenate([np.zeros(0, np.uint64), *hashes]))

    def candidates(batches):
        ordered = wanted.value
        for keys, phrase in _windows(batches):
            key = keys >> np.uint64(32 - bits)
            if len(ordered) and len(key):
                at = np.minimum(np.searchsorted(ordered, key), len(ordered) - 1)
                able = np.flatnonzero(ordered[at] == key)
                phrase = phrase[able[np.unique(keys[able], return_index=True)[1]]]
                yield pa.RecordBatch.from_arrays([pa.array(phrase[:, i].astype(np.int64)) for i in range(MAX_WORDS)], ["w1", "w2", "w3"])

    found = texts.mapInArrow(candidates, "w1 long, w2 long, w3 long").distinct().toArrow()
    trie = spark.sparkContext.broadcast(WordTrie(np.column_stack([found.column(c).to_numpy().astype(np.uint32) for c in ("w1", "w2", "w3")])).arrays())

    def count(batches):
        known = WordTrie.of(trie.value)
        total = np.zeros(len(known.phrases), np.int64)
        for batch in batches:
            for text in batch.column("words"):
                total += known.count(np.frombuffer(text.as_buffer(), np.uint32))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([*(pa.array(known.phrases[at, i].astype(np.int64)) for i in range(MAX_WORDS)), pa.array(total[at])], ["w1", "w2", "w3", "a"])

    counts = texts.mapInArrow(count, "w1 long, w2 long, w3 long, a long").groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a"))
    counts = saved(counts.where(F.col("a") >= least), "phrase-counts")
    for known in (wanted, trie):
        known.unpersist()
    return counts


def _ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    pairs, triples = phrases.where("w3 = 0"), phrases.where("w3 > 0")
    longer = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    pairs = pairs.join(longer, ["w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a").drop("longer")
    first = phrases.where("w3 = 0").select("w1", "w2", F.col("a").alias("first_two"))
    rest = phrases.where("w3 = 0").select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("last_two"))
    both = pairs.withColumns({"first_two": F.lit(None).cast("long"), "last_two": F.lit(None).cast("long")}).unionByName(triples.join(first, ["w1", "w2"]).join(rest, ["w2", "w3"]))
    for i in range(1, MAX_WORDS + 1):
        word = words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))
        both = both.join(word, f"w{i}", "left" if i == MAX_WORDS else "inner")

    def score(left: str, right: str):
        # Products of counts may pass 64 bits.
        return F.expr(f"cast(1000000 as decimal(38,0)) * cast(a as decimal(38,0)) * cast(a as decimal(38,0)) div (cast({left} as decimal(38,0)) * cast({right} as decimal(38,0)))")

    after_one = F.struct(score("n1", "coalesce(last_two, n2)").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.coalesce("last_two", "n2").alias("r"))
    after_two = F.when(F.col("w3") > 0, F.struct(score("first_two", "n3").alias("score"), F.lit(2).alias("k"), F.col("first_two").alias("l"), F.col("n3").alias("r")))
    scored = both.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(after_one, after_two).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
