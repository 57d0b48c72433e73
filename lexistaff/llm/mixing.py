"""Mix the sources of a corpus to target weights, in blocks of equal length.

The words of each source form one long row that is cut into blocks of one length, shorter
for sources that give only a few. The mix has output shards of a fixed number of blocks.
How many blocks a shard takes from each source is a multinomial draw under the condition
that every source ends at its target. The slots so drawn are numbered per source and run
through its blocks in passes, each in a pseudorandom order of its own, so no block comes a
further time before all others have come as often. Blocks meet their slots by index;
nothing is sorted, and no source is gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from lexistaff.llm.components import keyed, saved

# About what a training sequence of 2,048 tokens holds, so that most documents are taken whole.
BLOCK_WORDS = 1024
# A source gives at least about this many blocks, so that it comes near its target.
LEAST_BLOCKS = 40
SHARD_BLOCKS = 4096
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Documents are laid out in groups of about this many, items generated in runs of this many.
GROUP_ROWS = 100_000
RUN_ITEMS = 10_000


@dataclass
class Mix:
    """``documents``: ``row``, ``doc_id``, ``content`` (hash of the text), ``source``, ``size``, ``source_size``, ``target``.
    ``pieces``: what each document (``row``) has in the blocks of its source: ``source``, ``block``,
    ``start`` (words of the document before it), ``words`` and the document's ``size``.
    ``items``: ``source``, ``block``, ``turn`` (its how-manieth pass, from 0), output ``shard`` and ``place``.

    Spark takes ``items`` for small, since they are generated: join them with the hint ``merge``."""

    documents: DataFrame
    pieces: DataFrame
    items: DataFrame


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; what a source could not give in ``most`` passes goes to the others."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    total = sum(sizes.values())
    while len(out) < len(order):
        rest, open_ = total - sum(out.values()), [s for s in order if s not in out]
        weights_left = sum(weight[s] for s in open_)
        share = {s: rest * weight[s] / weights_left for s in open_}
        full = [s for s in open_ if share[s] > most * sizes[s]]
        out |= {s: float(most * sizes[s]) for s in full} if full else share
    return out


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 puts ``index``.

    A Feistel network permutes a rectangle that is hardly larger than ``size``; an index
    that lands outside goes through it again until it is inside."""
    high = F.ceil(F.sqrt(size.cast("double"))).cast("long")
    low = F.ceil(size / high).cast("long")

    def turn(s: Column, i: Column) -> Column:
        first = F.pmod(s["a"] + F.pmod(F.xxhash64(i, s["b"], *seed), high), high)
        second = F.pmod(s["b"] + F.pmod(F.xxhash64(i, s["a"], *seed), low), low)
        return F.when(i % 2 == 1, F.struct(first.alias("a"), s["b"].alias("b"))).otherwise(F.struct(s["a"].alias("a"), second.alias("b")))

    def once(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(6)), F.struct(F.floor(x / low).alias("a"), F.pmod(x, low).alias("b")), turn, lambda s: s["a"] * low + s["b"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(32)), once(index), lambda x, _: F.when(x < size, x).otherwise(once(x)))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", *, row: str | None = None, weights: tuple[int, ...] = WEIGHTS,
                most: int = MOST_PASSES, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> Mix:
    """Plan the mix of all documents; reruns over the same rows with the same ``seed`` agree.

    Sources in order of their names, null last, have the repeating ``weights`` and share the
    number of all words; none gives more than ``most`` times its own, and each that has words
    gives a block at least. A null or blank text has
    no words and gives none. Repeated rows are documents of their own. The sources, not the
    documents, pass through the driver. ``row`` names a column with a key of each stored row
    (``components.keyed``); without it rows get one. Other columns are not read.
    """
    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(text).alias("content"), (F.col(row) if row else F.monotonically_increasing_id()).alias("row"))
    read = saved(read, "mix-sizes")
    totals = {r["source"]: (r["size"], r["rows"]) for r in read.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    target = targets({s: size for s, (size, _) in totals.items()}, weights, most)
    facts, first = [], 0
    for name, (size, rows) in sorted(totals.items(), key=lambda t: (t[0] is None, t[0] or "")):
        width = min(block_words, max(1, int(min(size, target[name]) / LEAST_BLOCKS)))
        blocks = -(-size // width)
        items = min(most * blocks, max(1, round(target[name] / size * blocks))) if size else 0
        facts.append((name, size, float(target[name]), width, blocks, items, first, -(-rows // GROUP_ROWS) * 16))
        first += items
    sources = docs.sparkSession.createDataFrame(facts, "source string, source_size long, target double, width long, blocks long, items long, first long, groups long")
    sources = saved(sources, "mix-sources")

    known = read.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Each document's first word in its source: words in earlier groups, then in earlier documents of its group.
    known = known.withColumn("group", F.pmod(F.xxhash64("doc_id", "content"), "groups"))
    groups = known.groupBy("source", "group").agg(F.sum("size").alias("words"))
    before = groups.select(F.col("source").alias("_source"), F.col("group").alias("_group"), (F.sum("words").over(Window.partitionBy("source").orderBy("group")) - F.col("words")).alias("_before"))
    order = Window.partitionBy("source", "group").orderBy("content", "doc_id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = known.withColumn("_end", F.sum("size").over(order)).join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("group") == F.col("_group")))
    placed = placed.withColumn("begin", F.col("_before") + F.col("_end") - F.col("size")).withColumn("end", F.col("_before") + F.col("_end"))
    width = F.col("width")
    blocks = F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))
    pieces = placed.where("size > 0").select("row", "source", "begin", "end", "width", F.explode(blocks).alias("block")).select(
        "row", "source", "block", F.greatest(F.lit(0), F.col("block") * width - F.col("begin")).alias("start"),
        (F.least("end", (F.col("block") + 1) * width) - F.greatest("begin", F.col("block") * width)).alias("words"), (F.col("end") - F.col("begin")).alias("size"),
    )

    draws = _draws(sources, first, shard_blocks, seed)
    # The slots that a shard draws from a source follow those of earlier shards.
    so_far = F.sum("count").over(Window.partitionBy("source").orderBy("shard")) - F.col("count")
    in_shard = F.sum("count").over(Window.partitionBy("shard").orderBy("source")) - F.col("count")
    slots = draws.select("*", so_far.alias("from"), in_shard.alias("_from"), F.sum("count").over(Window.partitionBy("shard")).alias("_all"))
    slots = slots.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("_i")).withColumn("slot", F.col("from") + F.col("_i"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    items = slots.select(
        "source", permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.coalesce("source", F.lit("")), turn, F.lit(seed)).alias("block"), turn.alias("turn"), "shard",
        permuted(F.col("_from") + F.col("_i"), F.col("_all"), F.col("shard"), F.lit(seed)).alias("place"))
    return Mix(known.select("row", "doc_id", "content", "source", "size", "source_size", "target"), pieces, items)


def _draws(sources: DataFrame, total: int, shard_blocks: int, seed: int) -> DataFrame:
    """How many blocks (``count``) each output shard takes from each source.

    The blocks that all sources owe are dealt to the places of the output by one keyed
    permutation: a multinomial draw per shard, given what each source gives in all."""
    owed = sources.where("items > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("items") - 1, F.lit(RUN_ITEMS).cast("long"))).alias("from"))
    owed = owed.repartition(F.col("first") + F.col("from"))
    owed = owed.select("source", "blocks", "first", F.explode(F.sequence("from", F.least(F.col("from") + RUN_ITEMS, "items") - 1)).alias("item"))
    place = permuted(F.col("first") + F.col("item"), F.lit(total).cast("long"), F.lit("places"), F.lit(seed))
    return owed.groupBy("source", "blocks", F.floor(place / shard_blocks).alias("shard")).count()


def taken_words(mix: Mix) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words the mix has of it."""
    times = mix.items.groupBy("source", "block").count().select(F.col("source").alias("_source"), F.col("block").alias("_block"), "count")
    taken = mix.pieces.join(times.hint("merge"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).groupBy("row").agg(F.sum(F.col("words") * F.col("count")).alias("taken"))
    return mix.documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents as the mix has them: one row per document, pass and unbroken passage taken.

    Where a pass takes all of a document its text is unchanged. Else each run of adjacent
    blocks gives a row of its own, so no text is joined across a gap. All columns stay.
    Repeated rows are documents of their own.
    """
    rows = keyed(docs, "_row", "mix-rows")
    joined = rows.join(_passages(mix_sources(rows, doc_id, text, source, row="_row", **options)), "_row")
    return joined.withColumn(text, F.explode(_passage_texts(F.col(text)))).select(*docs.columns)


def _passages(mix: Mix) -> DataFrame:
    """What the mix takes of each document: ``_row``, ``_size`` and ``_passages``, each from word ``start`` to before ``end``."""
    items = mix.items.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "turn")
    spans = mix.pieces.join(items.hint("merge"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    spans = spans.groupBy("row").agg(F.max("size").alias("_size"), F.array_sort(F.collect_list(F.struct("turn", "start", "words"))).alias("_spans"))

    def adjoin(a: Column, b: Column) -> Column:
        return F.coalesce((a["turn"] == b["turn"]) & (a["start"] + a["words"] == b["start"]), F.lit(False))

    first = F.filter("_spans", lambda span, i: ~adjoin(F.get("_spans", i - 1), span))
    last = F.filter("_spans", lambda span, i: ~adjoin(span, F.get("_spans", i + 1)))
    passages = F.zip_with(first, last, lambda a, b: F.struct(a["start"].alias("start"), (b["start"] + b["words"]).alias("end")))
    return spans.select(F.col("row").alias("_row"), "_size", passages.alias("_passages"))


def _passage_texts(text: Column) -> Column:
    """The text of each passage; words keep the white space before them."""
    whole = lambda p: p["end"] - p["start"] == F.col("_size")
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = lambda w, p: F.array_join(F.slice(w, p["start"].cast("int") + 1, (p["end"] - p["start"]).cast("int")), "")
    # The array around the words has them found once, not for every passage.
    texts = F.transform(F.array(words), lambda w: F.transform("_passages", lambda p: F.when(whole(p), text).otherwise(cut(w, p))))[0]
    return F.when(F.forall("_passages", whole), F.transform("_passages", lambda p: text)).otherwise(texts)
