"""Minimal perfect hash: distinct 64-bit keys to 0..n-1, without keeping the keys.

Built level by level (Limasset et al., 2017): a key that is alone at its
position of a level's bit array stays there, the others go on to the next
level.  A key's index is the number of set bits before its own.  About four
bits a key.
"""

from __future__ import annotations

import numpy as np

from keyflow.llm.texts import mix

SLOTS_PER_KEY = 1.5


class PerfectHash:
    def __init__(self, levels: list[bytes]):
        """``levels``: packed bit arrays, as ``build`` makes them and a table stores them."""
        self.levels = levels
        self._bits = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels]
        self._ranks, before = [], 0
        for bits in self._bits:
            self._ranks.append(before + np.cumsum(bits) - 1)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = 8 * (1 + int(len(keys) * SLOTS_PER_KEY) // 8)
            at = mix(keys, len(levels)) % np.uint64(slots)
            alone = np.bincount(at.astype(np.int64), minlength=slots) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[at]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; for a key that was not built in, some index or -1."""
        index, waiting = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self._bits, self._ranks)):
            at = mix(keys[waiting], level) % np.uint64(len(bits))
            hit = bits[at]
            index[waiting[hit]] = ranks[at[hit]]
            waiting = waiting[~hit]
        return index
