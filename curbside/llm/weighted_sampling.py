"""Ioffe's "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbside.llm import arrays

_POOL_SIZE = 1 << 20

# Elements per chunk, sized so that the matrices fit in the CPU cache.
_CHUNK_SIZE = 512


class WeightedSampler:
    """Draws a fixed number of samples from weighted sets of 64-bit hashes.

    Each element needs three random variates per sample, consistent across all sets. They are
    looked up by element hash in seeded pools, which is much cheaper than generating them.
    """

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = _POOL_SIZE + samples
        pools = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.random(size),
        )
        self._pools = [
            sliding_window_view(pool.astype(np.float32), samples) for pool in pools
        ]
        self._columns = np.arange(samples)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantized weight."""
        pool_indices = arrays.hash_range_index(elements, _POOL_SIZE)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        min_scores = np.full(len(self._columns), np.inf, np.float32)
        samples = np.zeros(len(self._columns), np.uint64)
        for start in range(0, len(elements), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            step_size, log_scale, offset = (
                pool[pool_indices[chunk]] for pool in self._pools
            )
            quantized = np.floor(log_weights[chunk] / step_size + offset)
            scores = log_scale - step_size * (quantized - offset + 1)
            min_indices = scores.argmin(axis=0)
            chunk_min = scores[min_indices, self._columns]
            selected_quantized = (
                quantized[min_indices, self._columns].astype(np.int64).view(np.uint64)
            )
            hashes = arrays.extend_hash(
                elements[chunk][min_indices], selected_quantized
            )
            samples = np.where(chunk_min < min_scores, hashes, samples)
            min_scores = np.minimum(chunk_min, min_scores)
        return samples


@lru_cache(maxsize=1)
def shared_sampler(samples: int, seed: int) -> WeightedSampler:
    """Return a sampler cached per worker process, so its pools are generated only once."""
    return WeightedSampler(samples, seed)
