"""Minimal perfect hashing of 64-bit keys with numpy.

Every key hashes into a bit array twice as long as there are keys. Keys that
are alone at their bit stay there; the others go on to a next, smaller array.
A key's number is the count of set bits before its own, so n keys get the
numbers 0 to n-1 for about three bits each and a constant number of steps.
"""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A bijective hash of unsigned 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers 0 to n-1 for n keys; a key that was not built in gets any number or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._bits = [np.unpackbits(level, bitorder="little").astype(bool) for level in levels]
        self._before = [np.cumsum(bits) - bits for bits in self._bits]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct unsigned 64-bit integers."""
        levels, rest = [], keys
        while len(rest):
            place = (mix(rest, len(levels)) % np.uint64(16 * -(-len(rest) // 8))).astype(np.int64)
            used = np.bincount(place, minlength=16 * -(-len(rest) // 8))
            levels.append(np.packbits(used == 1, bitorder="little"))
            rest = rest[used[place] > 1]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out, first = np.full(len(keys), -1, np.int64), 0
        for level, (bits, before) in enumerate(zip(self._bits, self._before)):
            place = (mix(keys, level) % np.uint64(len(bits))).astype(np.int64)
            found = bits[place] & (out < 0)
            out[found] = first + before[place[found]]
            first += int(before[-1]) + int(bits[-1])
        return out
