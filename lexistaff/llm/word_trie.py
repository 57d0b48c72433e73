"""A double-array trie of phrases of word numbers, built and walked with numpy."""

from __future__ import annotations

import numpy as np

_SYMBOLS = 256
_TRIES = 24


class WordTrie:
    """Phrases of word numbers (rows of ``phrases``, ended by zeros) as ``base`` and ``check`` arrays.

    The child of a state for a symbol lies at the state's base plus the symbol, where
    ``check`` names the state. First words are their own states; a further word takes one
    step per byte of its number, so that no state has more than 256 children. ``phrase``
    gives the row of the phrase that ends in a state, or -1."""

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        highest = int(phrases.max(initial=0))
        self.bytes = max(1, (highest.bit_length() + 7) // 8)
        self._random = np.random.default_rng(1)
        self.base = np.zeros(highest + 1, np.int32)
        self.check = np.full(highest + 1, -1, np.int32)
        self.check[phrases[:, 0]] = 0
        state = phrases[:, 0].astype(np.int64)
        for place in range(1, phrases.shape[1]):
            longer = np.flatnonzero(phrases[:, place] > 0)
            for symbol in self._symbols(phrases[longer, place]):
                state[longer] = self._children(state[longer], symbol)
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[state] = np.arange(len(phrases))

    def arrays(self) -> dict:
        """What ``of`` makes the same trie from, without this class, for tasks on other machines."""
        return {name: vars(self)[name] for name in ("phrases", "bytes", "base", "check", "phrase")}

    @classmethod
    def of(cls, arrays: dict) -> WordTrie:
        trie = cls.__new__(cls)
        vars(trie).update(arrays)
        return trie

    def _symbols(self, words: np.ndarray):
        return [(words >> (8 * i)).astype(np.int64) & 255 for i in range(self.bytes)]

    def _children(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Give every pair of a state and a symbol a place in the arrays, the states with most children first."""
        if len(state) == 0:
            return state
        pairs, back = np.unique(state * _SYMBOLS + symbol, return_inverse=True)
        parent, symbols = pairs // _SYMBOLS, pairs % _SYMBOLS
        heads = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
        size = np.diff(np.append(heads, len(parent)))
        self._grow(len(parent) + _SYMBOLS)
        place = np.zeros(len(pairs), np.int64)
        open_ = np.argsort(-size, kind="stable")
        for attempt in range(_TRIES + 1):
            if attempt == _TRIES:  # what still finds no gap gets room of its own
                base = len(self.base) + np.arange(len(open_)) * _SYMBOLS
                self._grow(len(open_) * _SYMBOLS)
            else:
                base = self._random.integers(0, len(self.base) - _SYMBOLS, len(open_))
            count = size[open_]
            first = np.cumsum(count) - count
            at = np.repeat(heads[open_] - first, count) + np.arange(count.sum())
            slot = np.repeat(base, count) + symbols[at]
            mine = np.zeros(len(slot), bool)
            mine[np.unique(slot, return_index=True)[1]] = True
            fits = np.logical_and.reduceat(mine & (self.check[slot] < 0) & (slot > 0), first)
            kept = np.repeat(fits, count)
            place[at[kept]] = slot[kept]
            self.check[slot[kept]] = parent[at[kept]]
            self.base[parent[heads[open_[fits]]]] = base[fits]
            open_ = open_[~fits]
            if len(open_) == 0:
                break
        return place[back]

    def _grow(self, more: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in ``words``; 0 stands for anything that no phrase can span.

        The states of all positions advance together, word by word."""
        at = np.flatnonzero((words > 0) & (words < len(self.check)))
        at = at[self.check[words[at]] == 0]
        state = words[at].astype(np.int64)
        found = np.bincount(self._ends(state), minlength=len(self.phrases))
        for place in range(1, self.phrases.shape[1]):
            on = at + place < len(words)
            at, state = at[on], state[on]
            word = words[at + place]
            at, state, word = at[word > 0], state[word > 0], word[word > 0]
            for i in range(self.bytes):
                slot = self.base[state] + ((word >> (8 * i)) & 255).astype(np.int64)
                on = self.check[slot] == state
                at, state, word = at[on], slot[on], word[on]
            on = word >> (8 * self.bytes) == 0 if self.bytes < 4 else slice(None)
            at, state = at[on], state[on]
            found += np.bincount(self._ends(state), minlength=len(self.phrases))
        return found

    def _ends(self, state: np.ndarray) -> np.ndarray:
        phrase = self.phrase[state]
        return phrase[phrase >= 0]
