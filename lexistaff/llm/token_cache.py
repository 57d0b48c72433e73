"""Token ids of whole text columns, encoding each stretch of text once per worker.

A byte-level BPE tokenizer never joins a letter and a following space or line
break in one token, so a text can be cut before each white-space run and the
stretches encoded apart. The most frequent stretches repeat by the million;
their ids come from a direct-mapped table keyed by 64-bit hash. Tokenizers of
another kind encode whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np

from lexistaff.llm import runs

_SLOTS_LOG2 = 19
_STORED_IDS = 1 << 22
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Last bytes after which a space is sure to begin a new token: visible ASCII, and
# characters of two or three bytes by their first byte, which leaves out every other white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_LEAD_2 = np.zeros(256, bool)
_LEAD_2[0xC3:0xE0] = True
_LEAD_3 = np.zeros(256, bool)
_LEAD_3[0xE4:0xF0] = True


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each independently encodable stretch begins, and the number of them before each row."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    begins = (data == 32) | (data == 10)
    at = np.flatnonzero(begins)
    at = at[at > 2]
    sure = _VISIBLE[data[at - 1]] | (data[at - 1] >= 0x80) & (_LEAD_2[data[at - 2]] | (data[at - 2] >= 0x80) & _LEAD_3[data[at - 3]])
    begins[:] = False
    begins[at[sure]] = True
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


class Encoder:
    """Encodes lists of strings with a ``tokenizers`` file (.json) or a ``sentencepiece`` file (.model)."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.cuts = False
        self._fast = None
        if path.endswith(".model"):
            import sentencepiece

            self._pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        import tokenizers

        self._pieces = None
        self._whole = tokenizers.Tokenizer.from_file(path)
        self._whole.no_truncation()
        self._whole.no_padding()
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        before = told.get("pre_tokenizer") or {}
        self.cuts = told["model"]["type"] == "BPE" and not told.get("normalizer") and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] or "\n" in t["content"] for t in told["added_tokens"])
        self._added = [t["content"].encode() for t in told["added_tokens"]]
        if self.cuts:
            self._fast, self._widths = _ranked(told)

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self._pieces is not None:
            return self._pieces.encode(texts, num_threads=1)
        return [e.ids for e in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of stretches of ``data`` one after another, and the number of ids of each.

        ``closed``: the stretch ends with a visible character. Those that also begin with
        a space or line break keep their tokens when they stand in one text, which the
        library without offsets encodes several times faster. Characters that the two
        libraries could class differently, and added tokens, are left to the tokenizer."""
        lengths = ends - starts
        joined = np.zeros(len(starts), bool)
        if self._fast is not None and len(starts):
            joined = closed & ((data[starts] == 32) | (data[starts] == 10))
            at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            joined &= np.maximum.reduceat(data[at], np.cumsum(lengths) - lengths) < 0xC9
            text = data[at].tobytes()
            for token in self._added:
                found = text.find(token)
                while found >= 0:
                    joined[np.searchsorted(np.cumsum(lengths), found, "right")] = False
                    found = text.find(token, found + 1)
        counts = np.zeros(len(starts), np.int64)
        one = np.flatnonzero(joined)
        if len(one):
            at = np.repeat(starts[one] - (np.cumsum(lengths[one]) - lengths[one]), lengths[one]) + np.arange(lengths[one].sum())
            ids = self._fast(data[at].tobytes().decode())
            counts[one] = np.diff(np.searchsorted(np.cumsum(self._widths[ids]), np.cumsum(lengths[one]), "left") + 1, prepend=0)
        rest = np.flatnonzero(~joined)
        each = self.encode([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[rest].tolist(), ends[rest].tolist())])
        counts[rest] = [len(i) for i in each]
        out = np.zeros(counts.sum(), np.uint32)
        kind = np.repeat(joined, counts)
        if len(one):
            out[kind] = ids
        out[~kind] = np.fromiter((i for ids in each for i in ids), np.uint32)
        return out, counts


def _ranked(told: dict):
    """The same BPE by ranks and the bytes of each id, if the file's merges stand in the order of their ids."""
    vocabulary = told["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]]
    if [vocabulary.get(a + b) for a, b in merges] != list(range(256, 256 + len(merges))) or told["model"].get("ignore_merges"):
        return None, None
    import tiktoken

    # The byte-level alphabet: visible Latin-1 characters stand for themselves, other bytes for 256 and up.
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(itself)]
    byte = {chr(b): b for b in itself} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"] for t in told["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        widths[i] = len(token)
    encoding = tiktoken.Encoding("ranked", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_to_numpy(text, disallowed_special=()), widths


class TokenCache:
    """Ids or numbers of ids of every stretch, from a table of the latest ones."""

    def __init__(self, path: str):
        self.encoder = Encoder(path)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << _SLOTS_LOG2, np.uint64)
        self._counts = np.zeros(1 << _SLOTS_LOG2, np.int32)
        self._places = np.zeros(1 << _SLOTS_LOG2, np.int64)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._used = 0

    def counts(self, column, known: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Number of tokens of each row. ``known``: a ``hash_table`` of frequent stretches to look in first."""
        if not self.encoder.cuts:
            return np.array([len(ids) for ids in self.encoder.encode([t or "" for t in column.to_pylist()])], np.int64)
        data, offsets = runs.text_bytes(column)
        starts, before = stretches(data, offsets)
        key = runs.hash_runs(data, starts)
        count, open_ = np.zeros(len(key), np.int64), np.arange(len(key))
        if known is not None and len(key):
            hashes, sizes = known
            slot = (key >> np.uint64(64 - _log2(len(hashes)))).astype(np.int64)
            hit = hashes[slot] == key
            count[hit] = sizes[slot[hit]]
            open_ = np.flatnonzero(~hit)
        count[open_] = self._find(data, offsets, starts, key, open_, keep_ids=False)[0]
        return np.diff(np.concatenate([[0], np.cumsum(count)])[before])

    def ids(self, column) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the column, and the number of them before each row."""
        if not self.encoder.cuts:
            each = self.encoder.encode([t or "" for t in column.to_pylist()])
            return np.array([i for ids in each for i in ids], np.uint32), np.concatenate([[0], np.cumsum([len(ids) for ids in each], dtype=np.int64)])
        data, offsets = runs.text_bytes(column)
        starts, before = stretches(data, offsets)
        key = runs.hash_runs(data, starts)
        count, place = self._find(data, offsets, starts, key, np.arange(len(key)), keep_ids=True)
        ends = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat(place - ends[:-1], count) + np.arange(ends[-1])
        return self._ids[at], ends[before]

    def _find(self, data, offsets, starts, key, wanted, keep_ids: bool):
        """Counts and places of the wanted stretches; those not in the table are encoded and put there."""
        if keep_ids and self._used > _STORED_IDS:
            self._clear()
        key = key[wanted]
        slot = (key >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64)
        count, place = self._counts[slot].astype(np.int64), self._places[slot]
        missed = np.flatnonzero((self._keys[slot] != key) | (count == 0))
        if len(missed):
            new, first, back = np.unique(key[missed], return_index=True, return_inverse=True)
            first = wanted[missed[first]]
            ends = np.append(starts, len(data))[first + 1]
            closed = _VISIBLE[data[ends - 1]] | (offsets[np.searchsorted(offsets, ends)] != ends)
            ids, new_count = self.encoder.encode_stretches(data, starts[first], ends, closed)
            new_place = np.zeros(len(new), np.int64)
            if keep_ids:
                new_place = self._used + np.cumsum(new_count) - new_count
                self._store(ids)
            # Of new stretches on one slot the first is kept; ``new`` is in the order of its slots.
            at = (new >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64)
            one = np.concatenate([[True], at[1:] != at[:-1]])
            self._keys[at[one]], self._counts[at[one]], self._places[at[one]] = new[one], new_count[one], new_place[one]
            count[missed], place[missed] = new_count[back], new_place[back]
        return count, place

    def _store(self, ids: np.ndarray) -> None:
        if self._used + len(ids) > len(self._ids):
            grown = np.zeros(max(2 * len(self._ids), self._used + len(ids)), np.uint32)
            grown[: self._used] = self._ids[: self._used]
            self._ids = grown
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)


def worker_cache(path: str, kept: dict[str, TokenCache]) -> TokenCache:
    """The token cache of this Python worker, in the value of a broadcast empty dict.

    Workers outlive tasks and hold a broadcast's value while their next tasks name it, so
    the cache serves all tasks of a job and leaves the memory with the first task of another."""
    if path not in kept:
        kept[path] = TokenCache(path)
    return kept[path]


def _log2(slots: int) -> int:
    return slots.bit_length() - 1


def hash_table(keys: np.ndarray, counts: np.ndarray, slots_log2: int = 17) -> tuple[np.ndarray, np.ndarray]:
    """A direct-mapped table (hashes, counts); of keys on one slot the first stays."""
    hashes, sizes = np.zeros(1 << slots_log2, np.uint64), np.zeros(1 << slots_log2, np.int32)
    slot, first = np.unique((keys >> np.uint64(64 - slots_log2)).astype(np.int64), return_index=True)
    hashes[slot], sizes[slot] = keys[first], counts[first]
    return hashes, sizes
