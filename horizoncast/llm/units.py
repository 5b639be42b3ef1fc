"""Token ids of whole texts from their distinct space-delimited units.

A byte-level BPE never joins a character with the blank that follows it, so a text
falls into units, each a blank and the word after it, whose ids do not depend on their
neighbours.  Words repeat a lot: every distinct unit is encoded once and looked up after.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_KEPT = 500_000


def split_units(text: str) -> list[str]:
    """The text cut before each blank that follows a character other than white space."""
    head, *rest = text.split(" ")
    units = [head]
    for part in rest:
        if units[-1] and not units[-1][-1].isspace():
            units.append(" " + part)
        else:
            units[-1] += " " + part
    return units


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start:start + size]`` for each start and size."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class UnitCodes:
    """Encodes batches of texts; keeps the ids of units seen before.

    ``encode`` turns a list of distinct units into their id counts and all ids in one
    array.  At most ``MAX_KEPT`` units are remembered between batches, to bound memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.starts, self.sizes, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def _learn(self, units: list[str]) -> None:
        sizes, ids = self.encode(units)
        self.codes.update(zip(units, range(len(self.codes), len(self.codes) + len(units))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, the ids of all texts in one array)."""
        if len(self.codes) > MAX_KEPT:
            self._clear()
        array = pa.array(texts, pa.large_string())
        lists = pc.split_pattern(pc.replace_substring(array, " ", "\0 "), "\0")
        coded = lists.values.dictionary_encode()
        offsets, codes = lists.offsets.to_numpy(), coded.indices.to_numpy()
        units = coded.dictionary.to_pylist()
        # White space before a blank, or the mark itself in a text: such texts need a careful cut.
        open_ended = np.fromiter((u[-1:].isspace() for u in units), bool, len(units))
        inner = open_ended[codes]
        inner[offsets[1:] - 1] = False
        odd = set(np.searchsorted(offsets, np.flatnonzero(inner), "right") - 1)
        odd.update(np.flatnonzero(pc.match_substring(array, "\0").to_numpy(zero_copy_only=False)))
        careful = {i: split_units(texts[i]) for i in odd}
        new = list(dict.fromkeys(u for u in chain(units, *careful.values()) if u not in self.codes))
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, units), np.int64, len(units))[codes]
        if careful:
            parts = np.split(codes, offsets[1:-1])
            for i, cut in careful.items():
                parts[i] = np.fromiter(map(self.codes.__getitem__, cut), np.int64, len(cut))
            codes = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        sizes = self.sizes[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets[1:]]
        return np.diff(ends, prepend=0), ragged(self.ids, self.starts[codes], sizes)


def worker_codes(key: Hashable, make: Callable[[], Callable]) -> UnitCodes:
    """The worker process's own ``UnitCodes`` for ``key``: it lives as long as the worker."""
    live = getattr(UnitCodes, "live", None)
    if live is None or live[0] != key:
        live = UnitCodes.live = (key, UnitCodes(make()))
    return live[1]
