"""Vectorized word and line splitting for batches of texts, with no per-word Python loop."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from curbside.llm import arrays

WORD = r"[^\x20\x09-\x0D]+"


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def first_occurrence_mask(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash within its text."""
    mask = np.zeros(len(hashes), bool)
    mask[
        np.unique(hashes + arrays.hash_integers(text_indices), return_index=True)[1]
    ] = True
    return mask


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int):
    """Hash every sliding window of `width` items within each text.

    Returns the window hashes, the start index of each window, and per-text offsets into both.
    """
    window_offsets = arrays.lengths_to_offsets(
        np.maximum(np.diff(offsets) - width + 1, 0)
    )
    starts = np.arange(window_offsets[-1])
    starts += np.repeat((offsets - window_offsets)[:-1], np.diff(window_offsets))
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for shift in range(1, width):
        combined = arrays.extend_hash(combined, hashes[shift : shift + num_windows])
    return arrays.hash_integers(combined[starts]), starts, window_offsets


class Words:
    """The `WORD` matches in each text, dictionary-encoded as indices into the batch vocabulary.

    String operations run on `vocabulary`, so each distinct word is processed only once.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        parts = split.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.numbers: np.ndarray = encoded.indices.to_numpy()[is_word]
        self.offsets = arrays.lengths_to_offsets(
            arrays.sequence_sums(is_word, split.offsets.to_numpy())
        )

    def folded_hashes(self) -> np.ndarray:
        """Return the hash of each lowercased word."""
        return hash_strings(pc.utf8_lower(self.vocabulary))[self.numbers]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values`, one value per vocabulary entry, over the words of each text."""
        return arrays.sequence_sums(vocab_values.to_numpy()[self.numbers], self.offsets)


class Lines:
    """The lines of each text, split on line feeds. An empty text yields one empty line."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, "\n")
        self.strings: pa.Array = split.flatten()
        self.offsets: np.ndarray = split.offsets.to_numpy().astype(np.int64)
        self.owners = arrays.owners(self.offsets)

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the lines marked in `drop_mask` removed."""
        offsets = arrays.lengths_to_offsets(
            arrays.sequence_sums(~drop_mask, self.offsets)
        )
        remaining_lines = pa.LargeListArray.from_arrays(
            offsets, self.strings.filter(~drop_mask)
        )
        return pc.binary_join(remaining_lines, pa.scalar("\n", self.strings.type))
