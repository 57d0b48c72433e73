"""Repair of conversations whose turns are missing, empty, repeated, cut off or under a wrong role.

A repaired conversation is an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits are found by a Viterbi search that runs in parallel
along a conversation, so one with a third of all turns is spread over many tasks:

1. Turns are range-partitioned in their order and stored as pieces: runs of turns of one
   conversation. Most conversations are one piece.
2. Pieces of longer conversations start from assumed costs behind them. Passes repeat for
   those whose assumption differs, by more than a constant, from what the next piece
   found; after a few turns such differences vanish, so passes are few.
3. With the costs known, each piece tells where it leads from each state. Joined up, this
   gives the state before each piece, and every piece picks its edits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from lexistaff.llm import turn_costs
from lexistaff.llm.components import saved
from lexistaff.llm.turn_costs import BLANK, DUPLICATE, EDITS, END, FAULTS, INSERT, REROLE, TRUNCATED, Runs

_SPACE = " \t\n\x0b\x0c\r"
_ROLES = ("user", "assistant")
_EDIT_TYPE = "array<struct<edit:string,turn:long,given_role:string,role:string,text:string,fault:string>>"


def repair(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", *, piece_rows: int = 10_000) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row per piece of it.

    Returns ``conv_id``, ``piece`` (ascending along a conversation), ``cut`` (the conversation
    has more pieces) and ``edits``: in order, every turn kept (Keep, free), given the other role
    (Rerole, 3), deleted (Delete, 4) or inserted with an empty text (Insert, 3), with its
    ``turn``, ``given_role``, repaired ``role``, ``text`` and ``fault``. Turns are taken by
    ``turn``, nulls first, then by role and text. The first fault that fits is given: ``blank``
    (null, empty or white space only), ``duplicate`` (role and text of an earlier turn) or
    ``truncated`` (not ended by ``.``, ``!`` or ``?``). Blank and duplicate turns are always
    deleted; truncated ones cost 3 more unless deleted. Of equally cheap repairs, that whose
    edits' initials come first in the alphabet is taken. Roles count by their first letter;
    null and unknown ones must change. A null id is a conversation of its own. Other columns
    are not read. An empty table gives no rows.
    """
    role_text = F.coalesce(F.col("role"), F.lit(""))
    last = F.substring(F.rtrim(F.col("text"), F.lit(_SPACE)), -1, 1)
    kind = F.when(role_text.startswith("s"), 0).when(role_text.startswith("u"), 1).when(role_text.startswith("a"), 2).otherwise(3)
    fault = F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    digest = F.unhex(F.md5(F.concat(F.length(role_text).cast("string"), F.when(F.col("role").isNull(), "-").otherwise(":"), role_text, F.coalesce("text", F.lit("")))))
    turns = rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    turns = turns.select("*", kind.cast("byte").alias("kind"), fault.cast("byte").alias("fault"), digest.alias("digest"), F.substring("text", 1, 40).alias("_start"), F.monotonically_increasing_id().alias("_row"))
    order = ["conv_id", "turn", "role", "_start", "digest", "_row"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("_start", "_row")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    stored = f"conv_id {id_type}, piece long, turn array<long>, role array<string>, text array<string>, kind binary, fault binary, digest binary"
    pieces = saved(turns.mapInArrow(_pieces(piece_rows), stored), "conversation-pieces")
    along = Window.partitionBy("conv_id").orderBy("piece")
    chain = pieces.select("conv_id", "piece", F.lead("piece").over(along).alias("next"), F.lag("piece").over(along).alias("last"))
    chain = saved(chain.where("next is not null or last is not null").drop("last"), "conversation-chain")
    known = _known_ends(pieces, chain)
    return pieces.join(known, "piece", "left").mapInArrow(_edits, f"conv_id {id_type}, piece long, cut boolean, edits {_EDIT_TYPE}")


def _pieces(piece_rows: int):
    def cut(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            n = len(batch)
            if n == 0:
                continue
            code = batch.column("conv_id").dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
            edges = np.concatenate([np.arange(a, b, piece_rows) for a, b in zip(heads, np.append(heads[1:], n))] + [[n]]).astype(np.int32)
            at = pa.array(edges)
            lists = [pa.ListArray.from_arrays(at, batch.column(c)) for c in ("turn", "role", "text")]
            codes = [_binary(edges, batch.column(c).to_numpy(zero_copy_only=False).astype(np.uint8)) for c in ("kind", "fault")]
            digests = _binary(edges * 16, np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint8))
            ids = pa.array(number + np.arange(len(edges) - 1, dtype=np.int64))
            number += len(edges) - 1
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(at[:-1]), ids, *lists, *codes, digests], ["conv_id", "piece", "turn", "role", "text", "kind", "fault", "digest"])

    return cut


def _binary(edges: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def _known_ends(pieces: DataFrame, chain: DataFrame) -> DataFrame:
    """For pieces of conversations that have several: the digests of their turns that earlier
    pieces hold too (``seen``), the costs behind them and the state before them."""
    cut = pieces.select("piece", "kind", "fault", "digest").join(chain, "piece")
    each = F.explode(F.transform(F.sequence(F.lit(1), F.length("digest"), F.lit(16)), lambda i: F.substring("digest", i, F.lit(16))))
    held = cut.select("conv_id", "piece", each.alias("one")).distinct()
    first = F.min("piece").over(Window.partitionBy("conv_id", "one"))
    seen = held.select("piece", "one", first.alias("first")).where("piece > first").groupBy("piece").agg(F.collect_list("one").alias("seen"))
    work = saved(cut.join(seen, "piece", "left").select("conv_id", "piece", "next", "kind", "fault", "digest", "seen"), "conversation-work")
    end = F.array(*(F.lit(int(c)).cast("long") for c in END))
    costs = saved(work.select("*", end.alias("behind")).mapInArrow(_costs, "piece long, next long, behind array<long>, before array<long>"), "conversation-costs")
    while True:
        found = costs.select(F.col("piece").alias("next"), F.col("before").alias("found"))
        wrong = saved(costs.join(found, "next").where("found <> behind").select("piece", F.col("found").alias("behind")), "conversation-wrong")
        if wrong.isEmpty():
            break
        again = work.join(wrong, "piece").mapInArrow(_costs, "piece long, next long, behind array<long>, before array<long>")
        costs = saved(costs.join(wrong.select("piece"), "piece", "left_anti").unionByName(again), "conversation-costs")
    ready = work.join(costs.select("piece", "behind"), "piece")
    exits = ready.mapInArrow(_exits, "conv_id " + work.schema["conv_id"].dataType.simpleString() + ", piece long, exits array<long>")
    entries = exits.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_entries, "piece long, entry long")
    return saved(ready.select("piece", "next", "seen", "behind").join(entries, "piece"), "conversation-ends")


def _runs(batch: pa.RecordBatch, behind: np.ndarray, seen: list) -> tuple[Runs, np.ndarray]:
    """The turns of a batch of pieces, duplicates marked, and where each piece begins."""
    kind, fault, digest = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8) for c in ("kind", "fault", "digest"))
    lengths = np.array([len(k) for k in batch.column("kind").to_pylist()])
    edges = np.concatenate([[0], np.cumsum(lengths)])
    owner, (high, low) = np.repeat(np.arange(len(batch)), lengths), digest.view(np.uint64).reshape(-1, 2).T
    order = np.lexsort((np.arange(len(owner)), low, high, owner))
    again = np.zeros(len(owner), bool)
    again[order[1:]] = (owner[order[1:]] == owner[order[:-1]]) & (high[order[1:]] == high[order[:-1]]) & (low[order[1:]] == low[order[:-1]])
    for i, earlier in enumerate(seen):
        if earlier:
            own = digest[16 * edges[i] : 16 * edges[i + 1]].view("V16")
            again[edges[i] : edges[i + 1]] |= np.isin(own, np.frombuffer(b"".join(earlier), "V16"))
    fault = np.where(again & (fault != BLANK), DUPLICATE, fault)
    return Runs(kind, fault, edges, behind), edges


def _costs(batches):
    for batch in batches:
        if len(batch):
            runs, _ = _runs(batch, np.array(batch.column("behind").to_pylist()), batch.column("seen").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("piece"), batch.column("next"), batch.column("behind"), pa.array(runs.before.tolist(), pa.list_(pa.int64()))], ["piece", "next", "behind", "before"])


def _exits(batches):
    for batch in batches:
        if len(batch):
            runs, _ = _runs(batch, np.array(batch.column("behind").to_pylist()), batch.column("seen").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(runs.exits().tolist(), pa.list_(pa.int64()))], ["conv_id", "piece", "exits"])


def _entries(batches):
    """Follow each conversation's pieces from the start state; they come in order."""
    conv, state, begun = None, 0, False
    for batch in batches:
        entry = []
        for own, exits in zip(batch.column("conv_id").to_pylist(), batch.column("exits").to_pylist()):
            if not begun or own != conv:
                conv, state, begun = own, 0, True
            entry.append(state)
            state = exits[state]
        yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(entry, pa.int64())], ["piece", "entry"])


def _edits(batches):
    for batch in batches:
        if len(batch) == 0:
            continue
        entry = batch.column("entry").to_pylist()
        behind = np.array([b or END.tolist() for b in batch.column("behind").to_pylist()])
        runs, edges = _runs(batch, behind, batch.column("seen").to_pylist())
        inserted, met, end = runs.trace(np.array([e or 0 for e in entry]))
        ends = np.array([n is None for n in batch.column("next").to_pylist()])
        closing = np.where(ends, END[end] // 3, 0)
        n_before = np.diff(np.concatenate([[0], np.cumsum(inserted)])[edges]) + np.diff(edges) + closing
        # Every turn's row follows those inserted before it; a last one per piece stands for the missing end.
        source = np.insert(np.arange(len(met)), edges[1:], -1)
        own_row = source >= 0
        gap = np.insert(inserted, edges[1:], closing)
        count = gap + own_row
        at = np.repeat(np.arange(len(source)), count)
        within = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        is_new = within < gap[at]
        source = np.where(is_new, -1, source[at])
        # The state before the gap's first insert: a gap of two ends where it began, but for the start.
        reached = np.insert(met, edges[1:], 3)[at]
        left = gap[at] - within - 1
        new_role = np.where(reached == 3, left % 2 == 0, left % 2 == 1).astype(int)
        edit = np.where(is_new, INSERT, runs.edit[source, np.insert(met, edges[1:], 0)[at]])
        new_role = np.where(is_new, new_role, (turn_costs.NEXT[reached] == 3).astype(int))
        taken = pa.array(source, mask=source < 0)
        given = {c: batch.column(c).flatten().take(taken) for c in ("turn", "role", "text")}
        renamed = pa.array(np.array(_ROLES, object)[new_role], pa.string())
        role = pc.if_else(pa.array((edit == INSERT) | (edit == REROLE)), renamed, given["role"])
        text = pc.if_else(pa.array(is_new), "", given["text"])
        fault = pa.array(np.array(FAULTS, object)[np.where(is_new, 0, runs.fault[source])], pa.string())
        columns = {"edit": pa.array(np.array(EDITS, object)[edit], pa.string()), "turn": given["turn"], "given_role": given["role"], "role": role, "text": text, "fault": fault}
        rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_before)]).astype(np.int32))
        cut = pa.array([e is not None for e in entry])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), cut, pa.ListArray.from_arrays(offsets, rows)], ["conv_id", "piece", "cut", "edits"])


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (ascending), ``role`` and ``text``."""
    edits = repaired.select("conv_id", "piece", F.posexplode("edits").alias("at", "edit")).where("edit.edit <> 'Delete'")
    return edits.select("conv_id", F.struct("piece", "at").alias("place"), "edit.role", "edit.text")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a SHA-256 of the result.

    ``gaps`` counts missing turn numbers between the least and greatest, ``illegal`` neighbouring
    turns whose roles cannot follow each other. The checksum covers the repaired turns as
    ``role:text``, joined by line breaks. A conversation in several pieces is read through in
    one task, a piece at a time, since a checksum has one order."""
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    pieces = repaired.where("cut").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return repaired.where("not cut").union(pieces).mapInArrow(_report, schema)


class _Totals:
    def __init__(self, conv):
        self.conv, self.sums, self.audit, self.hash = conv, dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0), [], hashlib.sha256()
        self.least = self.turn = self.role = None
        self.turns, self.any = 0, False

    def add(self, edits) -> None:
        names, turns, given, roles, texts, faults = ([*edits.field(i).to_pylist()] for i in range(6))
        for edit, turn, was, role, text, fault in zip(names, turns, given, roles, texts, faults):
            self.sums["cost"] += turn_costs.COST[EDITS.index(edit)] + 3 * (fault == "truncated" and edit != "Delete")
            if edit != "Insert":
                if turn is not None and turn != self.turn:
                    self.least = turn if self.least is None else self.least
                    self.turn, self.turns = turn, self.turns + 1
                if fault:
                    self.sums[fault] += 1
                initial = (was or "")[:1]
                self.sums["illegal"] += self.role is not None and self.role + initial not in ("su", "ua", "au")
                self.role = initial
            if edit != "Delete":
                self.hash.update(("\n" * self.any + f"{role}:{text}").encode())
                self.any = True
        self.audit.append("".join(name[0] for name in names))

    def row(self) -> dict:
        gaps = 0 if self.least is None else self.turn - self.least + 1 - self.turns
        return {"conv_id": self.conv, "gaps": gaps, **self.sums, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def _report(batches):
    open_ = None
    for batch in batches:
        rows = []
        lists = batch.column("edits")
        for i, (conv, cut) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("cut").to_pylist())):
            if open_ is None or not cut or open_.conv != conv:
                rows += [open_.row()] if open_ else []
                open_ = _Totals(conv)
            open_.add(lists[i].values)
        yield _report_batch(rows, batch.schema.field("conv_id").type)
        kind = batch.schema.field("conv_id").type
    if open_:
        yield _report_batch([open_.row()], kind)


def _report_batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", kind), *((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())]))
