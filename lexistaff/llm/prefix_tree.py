"""Similar sets by walking a prefix tree, inside one task."""

from __future__ import annotations

import numpy as np

_STEP = 16
_PROBES = 64


def similar_pairs(sets: list[np.ndarray], sizes: np.ndarray, share: tuple[int, int], probes: np.ndarray):
    """Pairs (probe, other) whose intersection is at least ``share`` of their union.

    ``sets`` hold the elements that can be common; ``sizes`` are the whole set
    sizes, elements that no other set has included. The sets are put in one order,
    rare elements first, and stored in a tree whose nodes hold up to 16 elements,
    so sets with an equal start share its nodes. All probes walk down together:
    each node adds its overlap to that of its parent, and a subtree is left once
    its sets could not reach the share if all their remaining elements matched.
    """
    part, whole = share
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    element = rank[element]
    element = element[np.lexsort((element, owner))]
    begin = np.concatenate([[0], np.cumsum(lengths)])
    levels = _tree(element, begin, lengths, sizes, part, whole)
    found = []
    for first in range(0, len(probes), _PROBES):
        group = probes[first : first + _PROBES]
        hits = np.zeros((len(group), len(count) + 1), np.uint8)
        for row, probe in enumerate(group):
            hits[row, element[begin[probe] : begin[probe + 1]]] = 1
        need = part * sizes[group]
        # pairs of (node, probe) that are still open, and what they have in common so far
        node = np.repeat(np.arange(len(levels[0]["elements"])), len(group))
        probe = np.tile(np.arange(len(group)), len(levels[0]["elements"]))
        common = np.zeros(len(node), np.int64)
        for level in levels:
            common = common + hits[probe[:, None], level["elements"][node]].sum(1, dtype=np.int64)
            is_open = (part + whole) * common + level["best"][node] >= need[probe]
            node, probe, common = node[is_open], probe[is_open], common[is_open]
            at, other = _expand(node, level["ended"])
            similar = (part + whole) * common[at] >= need[probe[at]] + part * sizes[other]
            found.append(np.stack([group[probe[at[similar]]], other[similar]]))
            at, node = _expand(node, level["children"])
            probe, common = probe[at], common[at]
            if len(node) == 0:
                break
    pairs = np.concatenate(found, axis=1)
    return pairs[:, pairs[0] != pairs[1]]


def _tree(element, begin, lengths, sizes, part, whole) -> list[dict]:
    """The tree by levels: each node's elements, its children, the sets that end there and its bound."""
    levels = []
    alive = np.flatnonzero(lengths > 0)
    parent = np.zeros(len(alive), np.int64)
    absent = int(element.max()) + 1
    depth = 0
    while len(alive):
        place = begin[alive][:, None] + depth * _STEP + np.arange(_STEP)
        inside = place < begin[alive + 1][:, None]
        run = np.where(inside, element[np.minimum(place, len(element) - 1)], absent)
        key = np.ascontiguousarray(np.column_stack([parent, run]))
        _, head, node = np.unique(key.view([("", key.dtype)] * key.shape[1]).ravel(), return_index=True, return_inverse=True)
        left = lengths[alive] - np.minimum(lengths[alive], (depth + 1) * _STEP)
        best = np.full(len(head), np.iinfo(np.int64).min)
        np.maximum.at(best, node, (part + whole) * left - part * sizes[alive])
        if levels:
            levels[-1]["children"] = _grouped(parent[head], np.arange(len(head)), len(levels[-1]["elements"]))
        done = left == 0
        levels.append({"elements": run[head], "best": best, "ended": _grouped(node[done], alive[done], len(head)), "children": _grouped(node[:0], node[:0], len(head))})
        alive, parent = alive[~done], node[~done]
        depth += 1
    return levels


def _grouped(key: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key, kind="stable")
    return np.searchsorted(key[order], np.arange(n + 1)), value[order]


def _expand(node: np.ndarray, grouped: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of ``node`` all values grouped under it, and the entry each belongs to."""
    edges, values = grouped
    count = edges[node + 1] - edges[node]
    at = np.repeat(np.arange(len(node)), count)
    inner = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    return at, values[edges[node][at] + inner]
