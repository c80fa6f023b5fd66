"""Byte-level BPE using a SentencePiece model serialised directly from a tiktoken ranks file.

Rank-based BPE merges the adjacent pair whose concatenation has the lowest rank, leftmost first.
SentencePiece merges the pair with the highest score, so using negated ranks as scores is equivalent.
Each byte maps to its own Unicode character, so SentencePiece never sees whitespace or partial UTF-8 sequences.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from rezone.llm.arrays import lengths_to_offsets, pack_lists, unpack_lists
from rezone.llm.pretokens import SPLIT_PATTERN, encode_by_chunks

# Enum values from the SentencePiece model proto.
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if (
        set(tokens) != set(range(len(tokens)))
        or sum(len(token) == 1 for token in set(tokens.values())) < 256
    ):
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps, and hold every single byte."
        )
    return [tokens[rank] for rank in range(len(tokens))]


def _bytes_to_unicode(tokens: pa.Array) -> list[bytes]:
    """Map each byte ``b`` to the code point U+0100 + ``b``, encoded as UTF-8."""
    data, offsets = unpack_lists(tokens)
    return pack_lists(
        np.stack([0xC4 + (data >> 6), 0x80 | data & 0x3F], axis=1).ravel(), 2 * offsets
    ).to_pylist()


def _unicode_to_bytes(pieces: Sequence[str]) -> pa.Array:
    """Invert ``_bytes_to_unicode``."""
    data, offsets = unpack_lists(pa.array(pieces, pa.string()))
    return pack_lists(data[::2] << 6 | data[1::2] & 0x3F, offsets // 2)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([0x80 | value & 0x7F]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model with ranks as token ids and normalisation disabled."""
    unicode_tokens = _bytes_to_unicode(pa.array(tokens, pa.binary()))
    pieces = [
        _encode_protobuf_field(1, piece or b"<empty>")
        + _encode_protobuf_field(2, -float(rank))
        for rank, piece in enumerate(unicode_tokens)
    ]
    pieces.append(
        _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, _UNKNOWN_PIECE)
    )
    trainer_spec = (
        _encode_protobuf_field(3, _BPE_MODEL)
        + _encode_protobuf_field(4, len(pieces))
        + _encode_protobuf_field(40, len(tokens))
    )
    # Fields 3-5 disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normaliser_spec)
    )


class _Codec:
    """Task-local encoder and decoder for a serialised model."""

    def __init__(self, model_proto: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._tokens = _unicode_to_bytes(
            ["" if piece == "<empty>" else piece for piece in pieces]
        )
        self._whole = {piece.encode(): [rank] for rank, piece in enumerate(pieces)}
        # This regex engine classifies letters as tiktoken does; the regex module uses a newer Unicode version.
        self._split = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-chunk offsets. A pre-token in the vocabulary maps directly to its id."""
        matches = [
            self._split(chunk.decode(errors="replace")) for chunk in chunks.to_pylist()
        ]
        pretokens = _bytes_to_unicode(
            pa.array([match for splits in matches for match, _ in splits], pa.string())
        )
        bpe_ids = self._processor.encode(pretokens, num_threads=1)
        ids = pa.array(
            list(map(self._whole.get, pretokens, bpe_ids)), pa.list_(pa.uint32())
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, matches)))],
        )

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_offsets = unpack_lists(self._tokens.take(ids))
        return pack_lists(data, token_offsets[offsets])


def encode_documents(
    docs: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenise the full text of every row, including duplicates, and return ``doc_id`` and token ``ids``.

    Null text is treated as empty, and special tokens are encoded as ordinary text. ``with_decoded`` adds the
    round-tripped bytes as ``decoded``, to validate a vocabulary in one pass. The ranks are read once and broadcast.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        serialise_model(read_ranks(ranks_path))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model.value)
        for batch in batches:
            for sub_batch, ids, offsets in encode_by_chunks(batch, codec.encode):
                id_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                )
                decoded = (
                    {"decoded": codec.decode(ids, offsets)} if with_decoded else {}
                )
                yield pa.record_batch(
                    {"doc_id": sub_batch["doc_id"], "ids": id_lists, **decoded}
                )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return docs.selectExpr("CAST(doc_id AS bigint)", "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the token ``ids`` of every row and return ``doc_id`` and the ``decoded`` bytes.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    model = encoded.sparkSession.sparkContext.broadcast(
        serialise_model(read_ranks(ranks_path))
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model.value)
        for batch in batches:
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": codec.decode(batch["ids"].flatten(), offsets),
                }
            )

    return encoded.selectExpr("CAST(doc_id AS bigint)", "ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )
