"""NumPy helpers for ragged data: many sequences in one flat array, delimited by offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer; one-to-one for a given seed."""
    hashes = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * _INCREMENT % 2**64
    )
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def extend_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Extend each prefix hash by one hashed item. Apply `hash_integers` to the final result."""
    return prefix_hashes * _FIRST_MULTIPLIER + item_hashes


def hash_range_index(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of `num_buckets` equal-width ranges, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort hashes several times faster than `argsort` by packing indices into the low bits."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    ordered_hashes = hashes[order]
    is_sorted = (ordered_hashes[:-1] <= ordered_hashes[1:]).all()
    return order if is_sorted else order[np.argsort(ordered_hashes, kind="stable")]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_sequence(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sequence_sums(
    values: np.ndarray, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or zero for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def sequence_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine element hashes into one order-sensitive hash per sequence."""
    return sequence_sums(
        hash_integers(hashes + positions_in_sequence(offsets).view(np.uint64)),
        offsets,
        np.uint64,
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs that begin where `is_run_start` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each sequence as one binary value, far cheaper to move than a row per element."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into flat values and offsets; the inverse of `pack`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
