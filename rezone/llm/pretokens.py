"""Encode each distinct word in a batch once, for tokenizers that pre-tokenize with ``SPLIT_PATTERN``.

With that pattern, whitespace followed by a visible character always starts a new match, and the preceding
text matches as it would at the end of the input. Texts can therefore be split at these positions into
*chunks* that are encoded independently. A batch has several times fewer distinct chunks than words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from rezone.llm.arrays import pack_lists, unpack_lists
from rezone.llm.words import is_whitespace, text_spans

# Pre-tokenization regex used by the published 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that cannot start a whitespace character. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_LEAD_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# Bytes of text whose chunks are deduplicated and encoded together. Larger values save work but use more memory.
_SHARED_BYTES = 2**25

# Maps an array of chunks to their uint32 token IDs and the per-chunk offsets into those IDs.
EncodeChunks = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a chunk may start, with one entry per byte plus one for the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace(data[:-1]) & _IS_VISIBLE_LEAD_BYTE.take(data[1:])
    return is_boundary


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the chunks with their per-text offsets."""
    data, text_offsets = unpack_lists(texts)
    is_boundary = chunk_boundary_mask(data)
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_lists(data, boundaries), np.searchsorted(boundaries, text_offsets)


def encode_by_chunks(
    batch: pa.RecordBatch, encode_chunks: EncodeChunks
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield consecutive slices of a batch, each with the token IDs of its ``text`` column and their offsets."""
    for dedup_span in text_spans(batch["text"], _SHARED_BYTES):
        sub_batches = [
            batch[dedup_span][span] for span in text_spans(batch["text"][dedup_span])
        ]
        chunks, chunk_offsets = zip(
            *(_split_into_chunks(sub_batch["text"]) for sub_batch in sub_batches)
        )
        dict_array = pa.concat_arrays(chunks).dictionary_encode()
        encoded = [
            pack_lists(*encode_chunks(dict_array.dictionary[span]))
            for span in text_spans(dict_array.dictionary)
        ]
        ids_by_chunk = pa.chunked_array(encoded, pa.binary()).combine_chunks()
        start = 0
        for sub_batch, offsets in zip(sub_batches, chunk_offsets):
            ids, id_offsets = unpack_lists(
                ids_by_chunk.take(dict_array.indices[start : start + offsets[-1]]),
                "<u4",
            )
            yield sub_batch, ids, id_offsets[offsets]
            start += offsets[-1]
