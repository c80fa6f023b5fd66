"""Vectorized word tokenization and hashing, run inside a task.

A word is a run of characters other than ASCII whitespace: space, and tab through carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rezone.llm.arrays import mix64, slice_by_weight, unpack_lists

# Intermediate arrays are many times larger than the input text, and are fastest when they fit in the CPU cache.
SPAN_BYTES = 2**19

# Words up to this length are hashed in vectorized eight-byte steps. The rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Word shapes map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")


def text_spans(texts: pa.Array, target_bytes: int = SPAN_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``target_bytes`` bytes each."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset of ``data`` as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class HashedWords:
    """The words of a batch of texts, in order, as 64-bit ``hashes``. Null texts have no words."""

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if fold_case else texts, "", "\n"
        )
        self._data, self._text_bounds = unpack_lists(terminated)
        word_bounds = np.flatnonzero(np.diff(is_whitespace(self._data), prepend=True))
        self._starts = word_bounds[::2].copy()
        self._ends = word_bounds[1::2]
        self.hashes = self._hash()

    def by_text(self) -> np.ndarray:
        """Return the offsets of each text's words in ``hashes``."""
        return np.searchsorted(self._starts, self._text_bounds)

    def by_line(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets per line and the line offsets per text. Texts are split at every line feed."""
        line_bounds = np.concatenate([[0], np.flatnonzero(self._data == 0x0A) + 1])
        return np.searchsorted(self._starts, line_bounds), np.searchsorted(
            line_bounds, self._text_bounds
        )

    def shapes(self) -> np.ndarray:
        """Encode the character classes of each word's first byte and last two bytes, such as "Aa," for "Hello,"."""
        offsets = (
            self._starts,
            np.maximum(self._ends - 2, self._starts),
            self._ends - 1,
        )
        first, second_last, last = (
            _SHAPE_OF_BYTE[self._data[offset]] for offset in offsets
        )
        return first << 16 | second_last << 8 | last

    def _hash(self) -> np.ndarray:
        chunks = sliding_uint64_view(self._data)
        starts = self._starts
        lengths = self._ends - self._starts
        hashes = mix64(
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = mix64(hashes[pending]) ^ (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            pending = pending[bytes_left > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._data[starts[index] : starts[index] + lengths[index]]
            )
        return mix64(hashes)
