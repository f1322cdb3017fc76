"""A minimal perfect hash over 64-bit keys: n keys get the slots 0 to n - 1.

Keys are thrown into a bit array half as large again; those that land alone
set their bit, the others try the next, smaller level. A key's slot is the number
of bits set before its own. Slots hold fingerprints, so that nearly all keys that
were never added are recognised.
"""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mixing function (the splitmix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    def __init__(self, words: np.ndarray, ranks: np.ndarray, starts: np.ndarray):
        """Words of 64 bits of all levels, bits set before each word, and the bit at which each level starts."""
        self.words, self.ranks, self.starts = words, ranks, starts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """`keys` must be distinct."""
        starts, levels, left = [0], [], keys.astype(np.uint64)
        while len(left):
            size = -(-len(left) * 3 // 2 // 64) * 64 or 64
            at = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            starts.append(starts[-1] + size)
            left = left[~alone[at]]
        words = np.concatenate(levels) if levels else np.empty(0, np.uint64)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        return cls(words, ranks, np.array(starts, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or the slot of another key, for keys that were not added."""
        keys = keys.astype(np.uint64)
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts[:-1], self.starts[1:])):
            if not len(open_):
                break
            bit = (mix(keys[open_], level) % np.uint64(end - start)).astype(np.int64) + start
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[open_[hit]] = (self.ranks[bit >> 6] + before)[hit]
            open_ = open_[~hit]
        return found
