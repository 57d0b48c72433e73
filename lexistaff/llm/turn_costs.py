"""The cheapest repair of many runs of conversation turns at once, inside one task.

A valid conversation is an optional system turn and then pairs of a user and an
assistant turn. Where a conversation stands is one of four states: at the start,
after the system turn, after a user turn, after an assistant turn.
"""

from __future__ import annotations

import numpy as np

DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their initials
EDITS = ("Delete", "Insert", "Keep", "Rerole")
COST = np.array([4, 3, 0, 3])
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
FAULTS = (None, "blank", "duplicate", "truncated")

# The state that an inserted or reroled turn leads to, which also tells its role.
NEXT = np.array([2, 2, 3, 2])
# What it costs to end the conversation in each state: missing turns are inserted.
END = np.array([0, 6, 3, 0])
_NEVER = 1 << 30
# The state that a kept turn leads to, by role (system, user, assistant, other) and state; 4: not allowed.
_KEPT = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])
_LANE = 128


def level(vector: np.ndarray) -> np.ndarray:
    """Cost vectors without the constant that all their states share."""
    return vector - vector.min(axis=-1, keepdims=True)


class Runs:
    """Runs of turns, one after another in ``role`` and ``fault``, each beginning at ``edges``.

    The runs are cut into lanes that step back through their turns together. A lane
    inside a run first assumes the costs behind it; those whose assumption differs by
    more than a constant from what the next lane then found go again. ``behind`` holds
    the costs of each state after each run."""

    def __init__(self, role: np.ndarray, fault: np.ndarray, edges: np.ndarray, behind: np.ndarray):
        self.role, self.fault = role, fault
        lengths = np.diff(edges)
        lanes = np.maximum(1, -(-lengths // _LANE))
        self.run = np.repeat(np.arange(len(lengths)), lanes)
        self.place = np.arange(len(self.run)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        self.begin = edges[:-1][self.run] + self.place * _LANE
        self.end = np.minimum(self.begin + _LANE, edges[1:][self.run])
        self.first = np.cumsum(lanes) - lanes
        self.edit = np.zeros((len(role), 4), np.uint8)
        inner = np.flatnonzero(self.place + 1 < lanes[self.run])
        used = level(behind[self.run])
        before = self._back(np.arange(len(self.run)), used)
        while len(inner):
            found = level(before[inner + 1])
            wrong = inner[(found != used[inner]).any(1)]
            if len(wrong) == 0:
                break
            used[wrong] = level(before[wrong + 1])
            before[wrong] = self._back(wrong, used[wrong])
        self.before = level(before[self.first])

    def _back(self, lanes: np.ndarray, cost: np.ndarray) -> np.ndarray:
        cost = cost.astype(np.int64)
        begin, end = self.begin[lanes], self.end[lanes]
        for step in range(int((end - begin).max(initial=0))):
            on = np.flatnonzero(end - step > begin)
            at = end[on] - step - 1
            after, role, fault = cost[on], self.role[at], self.fault[at]
            stays = np.where((fault == BLANK) | (fault == DUPLICATE), _NEVER, np.where(fault == TRUNCATED, 3, 0))[:, None]
            delete = COST[DELETE] + after
            keep = stays + np.take_along_axis(np.column_stack([after, np.full(len(on), _NEVER)]), _KEPT[role], 1)
            rerole = COST[REROLE] + stays + after[:, NEXT]
            best = np.minimum(np.minimum(delete, keep), rerole)
            best[:, 2:] = np.minimum(best[:, 2:], COST[INSERT] + best[:, [3, 2]])
            best[:, :2] = np.minimum(best[:, :2], COST[INSERT] + best[:, [2]])
            # Of equally cheap edits the one whose initial comes first.
            self.edit[at] = np.select([delete == best, COST[INSERT] + best[:, NEXT] == best, keep == best], [DELETE, INSERT, KEEP], REROLE)
            cost[on] = best
        return cost

    def _step(self, at: np.ndarray, state: np.ndarray):
        """Turns inserted before each turn, and the state in which the turn itself is met."""
        inserted = np.zeros(len(at), np.int64)
        for _ in range(2):
            more = self.edit[at, state] == INSERT
            state = np.where(more, NEXT[state], state)
            inserted += more
        return inserted, state

    def _after(self, at: np.ndarray, state: np.ndarray) -> np.ndarray:
        edit = self.edit[at, state]
        return np.select([edit == DELETE, edit == KEEP], [state, _KEPT[self.role[at], state]], NEXT[state])

    def exits(self) -> np.ndarray:
        """For each run the state after it, by the state before it."""
        lane = np.tile(np.arange(4), (len(self.run), 1))
        for step in range(int((self.end - self.begin).max(initial=0))):
            on = np.flatnonzero(self.begin + step < self.end)
            at, state = np.repeat(self.begin[on] + step, 4), lane[on].ravel()
            lane[on] = self._after(at, self._step(at, state)[1]).reshape(-1, 4)
        self._lane_exits = lane
        out = np.tile(np.arange(4), (len(self.first), 1))
        for place in range(int(self.place.max(initial=-1)) + 1):
            on = np.flatnonzero(self.place == place)
            out[self.run[on]] = np.take_along_axis(lane[on], out[self.run[on]], 1)
        return out

    def trace(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For runs entered in the states ``entry``: per turn the turns inserted before it and
        the state in which it is met, and per run the state after it."""
        self.exits()
        state, lane_entry = entry.copy(), np.zeros(len(self.run), np.int64)
        for place in range(int(self.place.max(initial=-1)) + 1):
            on = np.flatnonzero(self.place == place)
            lane_entry[on] = state[self.run[on]]
            state[self.run[on]] = self._lane_exits[on, lane_entry[on]]
        inserted, met = np.zeros(len(self.role), np.int64), np.zeros(len(self.role), np.int64)
        for step in range(int((self.end - self.begin).max(initial=0))):
            on = np.flatnonzero(self.begin + step < self.end)
            at = self.begin[on] + step
            inserted[at], met[at] = self._step(at, lane_entry[on])
            lane_entry[on] = self._after(at, met[at])
        return inserted, met, state
