"""A hierarchical navigable small-world graph over one shard of unit vectors.

Many queries walk the graph together: in each step every query looks at the
neighbours of the best nodes it has not yet left, as one array operation.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 24
_GATHER = 64  # nodes a new node chooses its neighbours from
_QUERIES = 256


class SmallWorld:
    """``vectors``: rows of length 1, in any fixed order. ``layers``: the neighbours of every node (-1: none),
    from the sparsest layer, which holds the first few nodes of ``order``, to the one with all nodes."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        self.order = np.random.default_rng(seed).permutation(n)
        sizes = [n]
        while sizes[-1] > _GATHER:
            sizes.append(-(-sizes[-1] // 16))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.append(np.full((n, NEIGHBOURS), -1, np.int32))
            done = 0
            while done < size:  # each batch is at most as large as what it can already be linked to
                new = self.order[done : min(size, done + max(_GATHER, min(done, 512)))]
                self._insert(new, done)
                done += len(new)

    @classmethod
    def stored(cls, vectors: np.ndarray, layers: np.ndarray, seed: int = 7) -> "SmallWorld":
        """The graph of these vectors again, from its stored layers."""
        graph = cls.__new__(cls)
        graph.vectors = np.ascontiguousarray(vectors, np.float32)
        graph.order = np.random.default_rng(seed).permutation(len(vectors))
        graph.layers = list(layers.reshape(-1, len(vectors), NEIGHBOURS))
        return graph

    def _insert(self, new: np.ndarray, done: int) -> None:
        near = (self.vectors[new] @ self.vectors[new].T)
        np.fill_diagonal(near, -2)
        mates = np.argsort(-near, axis=1)[:, : min(_GATHER // 2, len(new) - 1)]
        options = new[mates]
        if done:
            found, _ = self._beam(self.vectors[new], self._entries(self.vectors[new], done), _GATHER, self.layers[-1])
            options = np.concatenate([found, options], axis=1)
        links = self.layers[-1]
        links[new] = self._diverse(new, options)
        # The chosen ones choose anew among their neighbours and the new nodes.
        a, b = np.repeat(new, NEIGHBOURS), links[new].ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[a], self.vectors[b]), b))
        a, b = a[order], b[order]
        if len(b) == 0:
            return
        node, first, count = np.unique(b, return_index=True, return_counts=True)
        place = np.arange(len(b)) - np.repeat(first, count)
        row = np.repeat(np.arange(len(node)), count)
        more = np.full((len(node), _GATHER), -1)
        more[row[place < _GATHER], place[place < _GATHER]] = a[place < _GATHER]
        more = more[:, : min(_GATHER, count.max())]
        for part in range(0, len(node), 1024):
            own = node[part : part + 1024]
            links[own] = self._diverse(own, np.concatenate([links[own], more[part : part + 1024]], axis=1))

    def _diverse(self, node: np.ndarray, options: np.ndarray) -> np.ndarray:
        """For each node up to NEIGHBOURS options: nearest first, but none that is nearer to a chosen one
        than to the node, which keeps ways open between dense groups; left places go to the nearest others."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        options[options == node[:, None]] = -1
        near = np.einsum("ij,ikj->ik", self.vectors[node], self.vectors[options])
        near[options < 0] = -3
        order = np.argsort(-near, axis=1)[:, :_GATHER]
        options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        among = np.matmul(self.vectors[options], self.vectors[options].transpose(0, 2, 1))
        chosen = np.zeros(options.shape, bool)
        for i in range(options.shape[1]):
            hidden = (chosen & (among[:, i] > near[:, i, None])).any(1)
            chosen[:, i] = ~hidden & (options[:, i] >= 0) & (chosen.sum(1) < NEIGHBOURS - 4)
        rank = np.argsort(np.where(options < 0, 2, ~chosen), axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.full((len(node), NEIGHBOURS), -1, np.int32)
        out[:, : rank.shape[1]] = np.take_along_axis(options, rank, 1)
        return out

    def _entries(self, queries: np.ndarray, done: int) -> np.ndarray:
        """Nodes to start from in the newest layer, found by way of the sparser ones."""
        start = np.repeat(self.order[: min(done, 4)][None], len(queries), 0)
        for layer in self.layers[:-1]:
            start = self._beam(queries, start, 8, layer)[0]
        inside = np.zeros(len(self.vectors) + 1, bool)
        inside[self.order[:done]] = True
        return np.where(inside[start], start, self.order[0])

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found by a beam of this width and their cosines, nearest first (-1: none)."""
        queries = np.ascontiguousarray(queries, np.float32)
        nodes, cosines = [], []
        for first in range(0, len(queries), _QUERIES):
            part = queries[first : first + _QUERIES]
            found = self._beam(part, self._entries(part, len(self.vectors)), width, self.layers[-1])
            nodes.append(found[0])
            cosines.append(found[1])
        return np.concatenate(nodes), np.concatenate(cosines)

    def _beam(self, queries: np.ndarray, start: np.ndarray, width: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for "none"
        seen[:, -1] = True
        node = np.full((len(queries), width), -1, np.int64)
        cosine = np.full((len(queries), width), -2, np.float32)
        left = np.zeros((len(queries), width), bool)
        step = max(4, width // 8)
        new = start
        while True:
            new = np.sort(new, axis=1)
            fresh = ~seen[rows[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows[:, None], new] = True
            q, c = np.nonzero(fresh)
            if len(q) == 0 and not ((node >= 0) & ~left).any():
                break
            near = np.full(new.shape, -2, np.float32)
            near[q, c] = np.einsum("ij,ij->i", queries[q], self.vectors[new[q, c]])
            node, cosine = np.concatenate([node, np.where(fresh, new, -1)], 1), np.concatenate([cosine, near], 1)
            left = np.concatenate([left, np.zeros(new.shape, bool)], 1)
            best = np.argsort(-cosine, axis=1, kind="stable")[:, :width]
            node, cosine, left = (np.take_along_axis(x, best, 1) for x in (node, cosine, left))
            open_ = (node >= 0) & ~left
            go = open_ & (np.cumsum(open_, axis=1) <= step)
            if not go.any():
                break
            left |= go
            places = np.argsort(~go, axis=1, kind="stable")[:, : int(go.sum(1).max())]
            from_ = np.where(np.take_along_axis(go, places, 1), np.take_along_axis(node, places, 1), -1)
            new = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(queries), -1)
        return node, cosine
