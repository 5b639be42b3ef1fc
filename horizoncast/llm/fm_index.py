"""An FM-index over sequences of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``codes`` in order, by prefix doubling."""
    rank, width, n = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1, len(codes)
    while True:
        ahead = np.full(n, 0, np.int64)
        ahead[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if new[order[-1]] == n - 1 or width >= n:
            return order
        rank, width = new, width * 2


class FmIndex:
    """Burrows-Wheeler transform with wavelet ranks and sampled suffix positions.

    ``codes`` holds numbers from 1 on; 0 closes the sequence.
    """

    def __init__(self, codes: np.ndarray):
        codes = np.append(codes, 0)
        order = suffix_array(codes)
        last = codes[order - 1]
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)
        self.before = np.searchsorted(np.sort(codes), np.arange(codes.max() + 2))
        self.last = last
        self.levels = []
        for bit in reversed(range(int(codes.max()).bit_length())):
            ones = last >> bit & 1
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        # Where each code's own stretch starts on the lowest level.
        self.origin = self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            at = np.where(code >> bit & 1, zeros + ones[at], at - ones[at])
        return at

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code occurs in the transform before each position."""
        return self._descend(code, at) - self.origin[code]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; shorter phrases are padded with -1 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for code in phrases.T[::-1]:
            on = np.flatnonzero((code >= 0) & (low < high))
            ok = code[on] < len(self.before) - 1
            low[on[~ok]] = high[on[~ok]] = 0
            on = on[ok]
            low[on] = self.before[code[on]] + self.rank(code[on], low[on])
            high[on] = self.before[code[on]] + self.rank(code[on], high[on])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        position, steps = self.sampled[row], np.zeros(len(row), np.int64)
        while (open_ := np.flatnonzero(position < 0)).size:
            code = self.last[row[open_]]
            row[open_] = self.before[code] + self.rank(code, row[open_])
            steps[open_] += 1
            position[open_] = self.sampled[row[open_]]
        return position + steps
