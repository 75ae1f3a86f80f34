"""A minimal perfect hash function (Limasset et al., 2017) with vectorized construction and lookup.

Each level is a bitmap with two bits per key. A key that hashes to a bit without colliding sets it; colliding keys
move on to the next level. A key's slot is its rank, the number of set bits before its own, so n keys map to slots 0 to
n - 1. A lookup probes 1.6 levels on average, regardless of the number of keys.
"""

from dataclasses import dataclass

import numpy as np

from seedcast.llm.arrays import mix64, lengths_to_offsets


def _places(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + (level + 1)) % (64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Stores each level's length in 64-bit words, the concatenated bitmaps, and the set-bit count before each word."""

    level_words: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        keys, levels = np.unique(keys), []
        while len(keys):
            n_words = len(keys) // 32 + 1
            bit_positions = _places(keys, len(levels), n_words)
            is_unique = np.bincount(bit_positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_positions]]
        bits = np.concatenate([np.empty(0, np.uint64), *levels])
        ranks = lengths_to_offsets(np.bitwise_count(bits))[:-1].astype(np.uint64)
        return cls(np.array([len(level) for level in levels], np.uint64), bits, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word, bit = np.divmod(_places(keys[pending], level, n_words), 64)
            prefix_bits = self.bits[level_offset + word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[level_offset + word] + np.bitwise_count(prefix_bits)
            )[is_set] - 1
            pending = pending[~is_set]
            level_offset = level_offset + n_words
            if not len(pending):
                break
        return slots
