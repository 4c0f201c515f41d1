"""Encode batches of texts to token ids using a `tokenizers` file."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from curbside.llm import arrays
from curbside.llm.text import Words, hash_strings

TOKEN_ID_DTYPE = np.dtype("<u4")

# Word cache size limit. Each entry takes about 40 bytes.
REMEMBERED_WORDS = 2_000_000

# Uncached words are encoded in batches, with a rare separator word to delimit their token ids.
_WORDS_PER_CALL = 128
_SEPARATOR = "~"

_SPACING_SAMPLE = " One two  it's\tfour,\nfive.\r\n\n67 \x0b8\x0cnine "


class Encoder:
    """Encodes whole texts, without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        return arrays.unpack(self._one_by_one(texts.to_pylist()), TOKEN_ID_DTYPE)

    def _one_by_one(self, texts: list[str]) -> pa.BinaryArray:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


class WordEncoder(Encoder):
    """Encodes each distinct word once and caches it, which is several times faster than `Encoder`.

    The token ids are identical as long as the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, path: str):
        super().__init__(path)
        encoded_by_word = b"".join(
            self._one_by_one(_SPACING_SAMPLE.split()).to_pylist()
        )
        if self._ids(_SPACING_SAMPLE).tobytes() != encoded_by_word:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        self._separator_ids = self._ids(_SEPARATOR)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        words = Words(texts)
        encoded = self._recall(words.vocabulary)
        ids, word_offsets = arrays.unpack(encoded.take(words.numbers), TOKEN_ID_DTYPE)
        return ids, word_offsets[words.offsets]

    def _forget(self) -> None:
        """Reset the cache to just the empty string. Sorted hashes map to indices in `_encoded`."""
        self._hashes = hash_strings(pa.array([""]))
        self._entries = np.zeros(1, np.int32)
        self._encoded = pa.array([b""])

    def _recall(self, words: pa.Array) -> pa.BinaryArray:
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes.take(positions, mode="clip") != hashes
        entries = np.empty(len(words), np.int32)
        miss_indices = order[is_miss]
        entries[order] = self._entries.take(positions, mode="clip")
        entries[miss_indices] = len(self._encoded) + np.arange(len(miss_indices))

        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._entries = np.insert(
            self._entries, positions[is_miss], entries[miss_indices]
        )
        uncached = words.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(uncached), _WORDS_PER_CALL)
        encoded = [
            self._together(uncached[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._encoded = pa.concat_arrays([self._encoded, *encoded])
        return self._encoded.take(entries)

    def _together(self, words: list[str]) -> pa.BinaryArray:
        ids = self._ids(f" {_SEPARATOR} ".join(["", *words, ""]))
        if len(self._separator_ids) == 1:
            boundaries = np.flatnonzero(ids == self._separator_ids[0])
            if len(boundaries) == len(words) + 1:
                return arrays.pack(
                    np.delete(ids, boundaries), boundaries - np.arange(len(boundaries))
                )
        return self._one_by_one(words)
