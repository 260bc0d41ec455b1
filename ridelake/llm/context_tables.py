"""Next-byte statistics of variable-length contexts, looked up with numpy.

A *gram* is a context of up to ``order`` bytes and the byte that follows it,
packed into one 64-bit number with the newest byte lowest.  Tasks count the
longest grams of their texts; shorter contexts are their marginals.  The
finished tables answer whole batches of positions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

SLICE = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Row numbers of distinct 64-bit keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(len(keys) * 2).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.append(keys, np.uint64(0))  # the last one stands for no row
        self.rows = np.full((1 << bits) + len(keys) + 1, -1, np.int32)
        slot, left = self._home(keys), np.arange(len(keys))
        while len(left):
            free = self.rows[slot] < 0
            self.rows[slot[free]] = left[free]
            taken = self.rows[slot] != left
            slot, left = slot[taken] + 1, left[taken]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(23))) * _MIX >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is absent."""
        slot = self._home(keys)
        rows = self.rows[slot]
        left = np.flatnonzero((self.keys[rows] != keys) & (rows >= 0))
        while len(left):
            slot[left] += 1
            rows[left] = self.rows[slot[left]]
            left = left[(self.keys[rows[left]] != keys[left]) & (rows[left] >= 0)]
        return rows


def packed(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grams of all bytes of the texts, in slices of bounded size.

    Yields ``(grams, starts, owners)``: the grams of a slice, where each
    text's part of it starts, and which text that is.  A text begins as if
    after line breaks, so its first bytes have full-length grams too.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    full = np.flatnonzero(lengths)
    pad = b"\n" * order
    flat = np.frombuffer(b"".join(x for i in full for x in (pad, texts[i])), np.uint8)
    begins = np.concatenate([[0], np.cumsum(lengths[full] + order)])
    for a in range(0, len(flat), SLICE):
        b = min(a + SLICE, len(flat))
        back = min(a, order)
        part = flat[a - back : b].astype(np.uint64)
        grams = part[back:].copy()
        for j in range(1, order + 1):
            older = part[max(0, back - j) : len(part) - j]
            grams[len(grams) - len(older) :] |= older << np.uint64(8 * j)
        first = np.searchsorted(begins, a, "right") - 1
        last = np.searchsorted(begins, b, "left")
        real = np.ones(b - a, bool)
        starts, owners, gone = [], [], 0
        for k in range(first, last):
            lo, hi = max(begins[k], a), min(begins[k] + order, b)
            if hi > lo:
                real[lo - a : hi - a] = False
            hi = max(begins[k] + order, a)
            end = min(begins[k + 1], b)
            if end > hi:
                starts.append(gone)
                owners.append(full[k])
                gone += end - hi
        if gone:
            yield grams[real], np.array(starts), np.array(owners)


def count_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of the texts and how often each occurs."""
    all_grams = [g for g, _, _ in packed(texts, order)]
    if not all_grams:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(np.concatenate(all_grams), return_counts=True)


def marginals(grams: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts (one row per gram, one column per class) for ``depth`` context bytes."""
    short = grams & np.uint64((1 << 8 * (depth + 1)) - 1)
    keys, at = np.unique(short, return_inverse=True)
    out = np.zeros((len(keys), counts.shape[1]))
    for c in range(counts.shape[1]):
        out[:, c] = np.bincount(at, counts[:, c], len(keys))
    return keys, out


class Level:
    """Log probabilities for contexts of one length.

    ``values`` holds a gram's log probability per class, ``escapes`` what a
    context costs when the next byte was never seen after it.
    """

    def __init__(self, depth: int, keys: np.ndarray, values: np.ndarray, contexts: np.ndarray, escapes: np.ndarray):
        self.depth, self.mask = depth, np.uint64((1 << 8 * (depth + 1)) - 1)
        self.keys, self.values = keys, values.astype(np.float32)
        self.context_keys, self.escapes = contexts, escapes.astype(np.float32)

    @cached_property
    def grams(self) -> KeyIndex:
        """Built where it is first used, so that a model travels without it."""
        return KeyIndex(self.keys)

    @cached_property
    def contexts(self) -> KeyIndex:
        return KeyIndex(self.context_keys)


class ContextTables:
    """Levels from the longest context down to none; below them every byte
    is equally likely."""

    def __init__(self, order: int, classes: int, levels: list[Level]):
        self.order, self.classes, self.levels = order, classes, levels

    def log_probs(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of each gram's last byte, per class."""
        out = np.zeros((len(grams), self.classes), np.float32)
        left = None
        for level in self.levels:
            g = grams & level.mask
            rows = level.grams.find(g)
            hit = rows >= 0
            if left is None:
                if hit.all():
                    return level.values[rows]
                out[hit] = level.values[rows[hit]]
                left = np.flatnonzero(~hit)
            else:
                out[left[hit]] += level.values[rows[hit]]
                left = left[~hit]
            if not len(left):
                return out
            grams = grams[~hit]
            seen = level.contexts.find((grams & level.mask) >> np.uint64(8))
            known = seen >= 0
            out[left[known]] += level.escapes[seen[known]]
        out[left if left is not None else slice(None)] -= np.float32(np.log(256))
        return out

    def text_log_probs(self, texts: list[bytes]) -> np.ndarray:
        """Log probability of each whole text (rows) under each class."""
        total = np.zeros((len(texts), self.classes))
        for grams, starts, owners in packed(texts, self.order):
            total[owners] += np.add.reduceat(self.log_probs(grams), starts, axis=0, dtype=np.float64)
        return total
