"""The log-frequency Bloom filter of Talbot and Osborne, "Smoothed Bloom Filter Language Models".

A count c is quantised to the level 1 + floor(log2 c) and stored in unary, by inserting the entries
(key, 1) to (key, level). A lookup probes successive levels until the first miss. Most n-grams are
rare, so most need only one or two entries. Levels are never underestimated.
"""

import numpy as np

from curbside.llm.arrays import hash_range_index, hash_integers

MAX_LEVEL = 63

# These settings give a false positive rate of about 1% per probe.
_BITS_PER_MEMBER = 12
_BITS_SET = 5

# The representative count for each level: the geometric mean of its minimum and maximum count.
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(MAX_LEVEL)
TYPICAL_COUNTS = np.append(
    0.0, np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1))
)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the log-frequency level of each count. A count of zero maps to level zero."""
    return np.frexp(counts)[1]


class LogFrequencyFilter:
    """Bloom filter of quantised counts for 64-bit keys.

    All bits of an entry are in the same word, so each probe needs only one memory read.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = quantise(counts)
        self._top_level = int(levels.max(initial=0))
        self._words = np.zeros(
            int(levels.sum()) * _BITS_PER_MEMBER // 64 + 1, np.uint64
        )
        for level in range(1, self._top_level + 1):
            active_indices = np.flatnonzero(levels >= level)
            keys = keys[active_indices]
            levels = levels[active_indices]
            np.bitwise_or.at(self._words, *self._bits(keys, level))

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, which is rarely overestimated and never underestimated."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, self._top_level + 1):
            word_indices, masks = self._bits(keys[active_indices], level)
            active_indices = active_indices[
                np.flatnonzero(self._words[word_indices] & masks == masks)
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _bits(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_integers(keys, level)
        masks = np.zeros(len(keys), np.uint64)
        for bit in range(_BITS_SET):
            masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
        return hash_range_index(hashes, len(self._words)), masks
