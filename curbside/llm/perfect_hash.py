"""A minimal perfect hash function and a compact count table indexed by it.

Uses the cascading bit arrays of Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets" (2017), which take about five bits per key.
"""

import numpy as np

from curbside.llm.arrays import hash_range_index, lengths_to_offsets, hash_integers

ABSENT = -1

_BITS_PER_PENDING_KEY = 2
_FINGERPRINT_SEED = 1_000


class MinimalPerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without storing the keys.

    Each level hashes the pending keys into a bit array. Keys without a collision set their bit, and
    colliding keys move to the next level. A key's slot is its rank: the number of set bits before
    its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        keys = np.sort(keys)
        if (keys[1:] == keys[:-1]).any():
            raise ValueError("the keys of a perfect hash must be distinct")
        n_assigned = 0
        while len(keys):
            n_bits = 64 * (_BITS_PER_PENDING_KEY * len(keys) // 64 + 1)
            bit_indices = hash_range_index(
                hash_integers(keys, len(self._levels)), n_bits
            )
            has_single_key = np.bincount(bit_indices, minlength=n_bits) == 1
            words = np.packbits(has_single_key, bitorder="little").view("<u8")
            ranks = n_assigned + lengths_to_offsets(np.bitwise_count(words))
            self._levels.append((words, ranks[:-1].astype(np.uint32)))
            n_assigned = ranks[-1]
            keys = keys[~has_single_key[bit_indices]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get an arbitrary slot or `ABSENT`."""
        slots = np.full(len(keys), ABSENT)
        pending = np.arange(len(keys))
        for level, (words, ranks) in enumerate(self._levels):
            if not len(pending):
                break
            bit_indices = hash_range_index(
                hash_integers(keys[pending], level), 64 * len(words)
            )
            prefix_bits = words[bit_indices >> 6] << (63 - (bit_indices & 63)).view(
                np.uint64
            )
            is_set = prefix_bits.view(np.int64) < 0
            found = np.flatnonzero(is_set)
            rank_in_word = np.bitwise_count(prefix_bits[found] << 1)
            slots[pending[found]] = ranks[bit_indices[found] >> 6] + rank_in_word
            pending = pending[np.flatnonzero(~is_set)]
        return slots


class CountTable:
    """Exact counts of distinct keys, stored as fingerprint and count arrays in perfect-hash order.

    The false positive rate for unknown keys is 1 in 2^32.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._hash = MinimalPerfectHash(keys)
        slots = self._hash.slots(keys)
        # The extra last entry is a sentinel, indexed by ABSENT (-1).
        self._fingerprints = np.zeros(len(keys) + 1, np.uint32)
        self._fingerprints[slots] = _fingerprints(keys)
        self.counts = np.zeros(len(keys) + 1, np.min_scalar_type(counts.max(initial=0)))
        self.counts[slots] = counts

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in `counts`, or `ABSENT`."""
        slots = self._hash.slots(keys)
        return np.where(self._fingerprints[slots] == _fingerprints(keys), slots, ABSENT)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or zero for unknown keys."""
        return self.counts[self.slots(keys)].astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return hash_integers(keys, _FINGERPRINT_SEED).astype(np.uint32)
