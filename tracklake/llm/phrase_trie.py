"""A trie of word ids with hash containers at its leaves, for counting phrases.

Phrases of one length are counted.  The root leads by a phrase's first word
to a container, a hash table from the packed remaining words to their count.
A container that grows too large bursts: a branch by the next word takes its
place, with a container for each.  Frequent beginnings thus get branches of
their own while rare ones share one table, and all phrases behind a first
word can leave together as one sorted run.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: Bits of a word id; the words of a phrase after its first fit into 63 bits.
ID_BITS = 21
BURST_ENTRIES = 1 << 12


class _Branch(dict):
    """Next word id to container or branch."""


def _groups(heads: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Values of sorted ``heads`` with the start and end of each one's run."""
    starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
    return heads[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(heads)]


class PhraseTrie:
    """Counts of phrases of ``words`` word ids each."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.entries = 0
        self._root: dict[int, dict] = {}
        self._sizes: dict[int, int] = {}

    def add(self, ids: np.ndarray) -> None:
        """Count phrases, given as an array with one column per word."""
        if not len(ids):
            return
        first = ids[:, 0]
        rest = np.zeros(len(ids), np.int64)
        for k in range(1, self.words):
            rest = rest << ID_BITS | ids[:, k]
        shift = ID_BITS * (self.words - 1)
        if self.words <= 3:
            packed = np.sort(first << shift | rest)
            first, rest = packed >> shift, packed & ((1 << shift) - 1)
        else:
            order = np.lexsort((rest, first))
            first, rest = first[order], rest[order]
        for word, a, b in zip(*_groups(first)):
            self._root[word], made = self._put(self._root.get(word), self.words - 1, rest[a:b])
            self._sizes[word] = self._sizes.get(word, 0) + made
            self.entries += made

    def _put(self, node: dict | None, left: int, keys: np.ndarray) -> tuple[dict, int]:
        """Count sorted keys of ``left`` words below ``node``; return its successor and the new entries."""
        if isinstance(node, _Branch):
            shift, made = ID_BITS * (left - 1), 0
            below = keys & ((1 << shift) - 1)
            for word, a, b in zip(*_groups(keys >> shift)):
                node[word], more = self._put(node.get(word), left - 1, below[a:b])
                made += more
            return node, made
        node = Counter() if node is None else node
        before = len(node)
        node.update(keys.tolist())
        made = len(node) - before
        if len(node) > BURST_ENTRIES and left > 1:
            node = self._burst(node, ID_BITS * (left - 1))
        return node, made

    @staticmethod
    def _burst(node: Counter, shift: int) -> _Branch:
        branch = _Branch()
        for key, count in node.items():
            branch.setdefault(key >> shift, Counter())[key & ((1 << shift) - 1)] = count
        return branch

    def _read(self, node: dict, left: int, above: int, keys: list, counts: list) -> None:
        """Append the keys and counts of every container below ``node``."""
        if isinstance(node, _Branch):
            for word, below in node.items():
                self._read(below, left - 1, above << ID_BITS | word, keys, counts)
        else:
            keys.append(np.fromiter(node.keys(), np.int64, len(node)) | above << ID_BITS * left)
            counts.append(np.fromiter(node.values(), np.int64, len(node)))

    def spill(self, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees, the largest first, until ``keep`` entries are left.

        Returns their phrases, one column per word id, and counts.
        """
        words, sizes, keys, counts = [], [], [], []
        for word in sorted(self._sizes, key=self._sizes.get, reverse=True):
            if self.entries <= keep:
                break
            words.append(word)
            sizes.append(self._sizes.pop(word))
            self._read(self._root.pop(word), self.words - 1, 0, keys, counts)
            self.entries -= sizes[-1]
        ids = np.empty((sum(sizes), self.words), np.int64)
        if sizes:
            ids[:, 0] = np.repeat(words, sizes)
            below = np.concatenate(keys)
            for k in range(self.words - 1, 0, -1):
                ids[:, k] = below & ((1 << ID_BITS) - 1)
                below >>= ID_BITS
        return ids, np.concatenate([np.empty(0, np.int64), *counts])
