"""Minimal acyclic transducers that map sorted terms to their ordinals.

A transducer is built from terms in byte order: states with equal
continuations are merged as soon as no later term can change them, so common
endings are stored once.  Every arc carries the number of terms that sort
before those behind it; the sum along a term's path is its ordinal.

The arcs lie in one hash table keyed by state and byte.  Text runs through it
as arrays: all terms of a text advance together, byte by byte, and drop out
where no arc leads on.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Spreads (state, byte) keys over the table: 2**64 divided by the golden ratio.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = -1

# What becomes of each byte before terms are read: capitals A-Z are lowered,
# ASCII characters other than letters separate terms.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _minimal_states(terms: Iterable[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States (accepts, arcs) of the minimal automaton; targets precede sources, the start is last."""
    states: list = []
    known: dict = {}

    def settle(node):
        state = (node[0], tuple(node[1]))
        number = known.setdefault(state, len(states))
        if number == len(states):
            states.append(state)
        return number

    path, previous = [[False, []]], b""
    for term in terms:
        shared = 0
        for a, b in zip(previous, term):
            if a != b:
                break
            shared += 1
        while len(path) - 1 > shared:
            done = settle(path.pop())
            path[-1][1].append((previous[len(path) - 1], done))
        path.extend([False, []] for _ in range(len(term) - shared))
        path[-1][0] = True
        previous = term
    while len(path) > 1:
        done = settle(path.pop())
        path[-1][1].append((previous[len(path) - 1], done))
    # The start is never merged, so it is the last state.
    states.append((path[0][0], tuple(path[0][1])))
    return states


class Transducer:
    """Ordinals of a fixed set of terms; build it with :meth:`of`."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, accepts: np.ndarray) -> None:
        self.keys, self.targets, self.skips, self.accepts = keys, targets, skips, accepts

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Transducer:
        """Build from distinct terms in byte order."""
        states = _minimal_states(terms)
        behind = [0] * len(states)
        arcs = []
        for number, (accepts, out) in enumerate(states):
            total = int(accepts)
            for byte, target in out:
                arcs.append((number << 8 | byte, target, total))
                total += behind[target]
            behind[number] = total
        table = np.array(arcs, np.int64).reshape(-1, 3)
        bits = max(4, int(2 * len(arcs)).bit_length())
        keys = np.full(1 << bits, _EMPTY, np.int64)
        row = np.zeros(1 << bits, np.int64)
        left = np.arange(len(arcs))
        slots = cls._slots(table[:, 0], bits)
        while len(left):
            free = keys[slots] == _EMPTY
            keys[slots[free]] = table[left[free], 0]
            row[slots[free]] = left[free]
            # Of several arcs for one free slot, the last one written has it.
            lost = keys[slots] != table[left, 0]
            left, slots = left[lost], (slots[lost] + 1) & ((1 << bits) - 1)
        if len(arcs):
            return cls(keys, table[row, 1].astype(np.int32), table[row, 2].astype(np.int32), np.array([s[0] for s in states]))
        return cls(keys, row.astype(np.int32), row.astype(np.int32), np.array([s[0] for s in states]))

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)

    def dump(self) -> bytes:
        """The transducer as bytes for :meth:`load`."""
        sizes = np.array([len(self.keys), len(self.accepts)], np.int64)
        return b"".join(a.tobytes() for a in (sizes, self.keys, self.targets, self.skips, self.accepts))

    @classmethod
    def load(cls, data: bytes) -> Transducer:
        """Read what :meth:`dump` returned, without copying it."""
        n, m = (int(x) for x in np.frombuffer(data, np.int64, 2))
        return cls(
            np.frombuffer(data, np.int64, n, 16), np.frombuffer(data, np.int32, n, 16 + 8 * n),
            np.frombuffer(data, np.int32, n, 16 + 12 * n), np.frombuffer(data, np.bool_, m, 16 + 16 * n),
        )

    def read(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the terms ``text[start:end]`` through the arcs.

        Returns the indices of the known ones among them, and their ordinals.
        """
        bits = len(self.keys).bit_length() - 1
        last = len(self.keys) - 1
        which = np.arange(len(starts))
        at, end = starts, ends
        state = np.full(len(starts), len(self.accepts) - 1, np.int64)
        ordinal = np.zeros(len(starts), np.int64)
        found, told = [], []
        while len(which):
            key = state << 8 | text[at]
            slot = self._slots(key, bits)
            held = self.keys[slot]
            astray = np.flatnonzero((held != key) & (held != _EMPTY))
            while len(astray):
                slot[astray] = (slot[astray] + 1) & last
                held[astray] = self.keys[slot[astray]]
                astray = astray[(held[astray] != key[astray]) & (held[astray] != _EMPTY)]
            led = np.flatnonzero(held == key)
            slot = slot[led]
            which, at, end = which[led], at[led] + 1, end[led]
            state = self.targets[slot].astype(np.int64)
            ordinal = ordinal[led] + self.skips[slot]
            over = at == end
            if over.any():
                known = over & self.accepts[state]
                found.append(which[known])
                told.append(ordinal[known])
                on = ~over
                which, at, end, state, ordinal = which[on], at[on], end[on], state[on], ordinal[on]
        if not found:
            return which, ordinal
        return np.concatenate(found), np.concatenate(told)


def term_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the terms in text folded by :data:`FOLD`."""
    edge = np.flatnonzero(np.diff((text != 32).astype(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2]
