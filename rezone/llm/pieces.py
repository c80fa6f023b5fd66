"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

from rezone.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from rezone.llm.pretokens import chunk_boundary_mask, encode_by_chunks
from rezone.llm.words import text_spans

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_CHUNKS_PER_CALL = 256


class _Encoder:
    """A task-local tokenizer wrapper."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_by_pattern = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield consecutive slices of a batch, each with its token ids and their per-text offsets."""
        if self._splits_by_pattern:
            return encode_by_chunks(batch, self._encode_chunks)
        return (
            (batch[span], *self._encode_texts(batch["text"][span]))
            for span in text_spans(batch["text"])
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        token_ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(token_ids), lengths_to_offsets(list(map(len, token_ids)))

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode adjacent chunks as one string where no token can span them, then split the ids by byte length."""
        data, offsets = unpack_lists(chunks)
        split_mask = ~chunk_boundary_mask(data)[offsets]
        split_mask[:-1] |= np.diff(offsets) == 1
        split_mask[::_CHUNKS_PER_CALL] = True
        token_ids, _ = self._encode_texts(pack_lists(data, offsets[split_mask]))
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = list_parent_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    position_columns = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            **position_columns,
            "ids": pack_lists(token_ids, lengths_to_offsets(lengths)),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and split it if longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than ``capacity``.

    A null text is treated as empty and yields a single-token piece. Each row is a separate document, even if
    its id is null or duplicated. Special token strings are encoded as ordinary text.
    """
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_json_bc.value)
            for sub_batch, token_ids, offsets in encoder.encode(batch):
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    sub_batch["doc_id"],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    capacity,
                )

    texts = docs.selectExpr(
        "CAST(doc_id AS bigint)", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(tokenize, PIECE_SCHEMA)
