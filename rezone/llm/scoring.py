"""Score the likelihood of each document under a byte-level model and a unigram baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10, octet_length, zeroifnull

from rezone.llm.context_tree import fit_context_tree
from rezone.llm.key_tables import KeyTable, count_keys, sum_over_texts
from rezone.llm.scratch import ScratchDir
from rezone.llm.words import HashedWords
from rezone.runtime import materialize

_END_OF_TEXT = 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = HashedWords(texts)
    offsets = words.by_text()
    return np.insert(words.hashes >> 1, offsets[1:], _END_OF_TEXT), offsets + np.arange(
        len(offsets)
    )


def _fit_word_frequencies(docs: DataFrame, scratch: ScratchDir) -> tuple[KeyTable, int]:
    """Fit a unigram model with add-0.5 smoothing and one unknown token. Return it and the training token count."""
    counts = scratch.store(count_keys(docs, _tokens))
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    value_cols = {
        "n_tokens": lit(1.0),
        "n_known": (col("trained") > 0).cast("double"),
        "base_score": log10(
            (col("trained") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ),
    }
    return (
        KeyTable(
            _tokens, counts.withColumns(value_cols).drop("trained"), list(value_cols)
        ),
        train_tokens,
    )


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, max_broadcast_keys: int = 2**22
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents. ASCII letters are lowercased.

    Returns one row per input row, with ``doc_id``, ``held_out`` and:

    - ``n_tokens``: word count plus an end-of-text token; ``n_known`` occur in the ``train_tokens`` training tokens;
    - ``base_score``: log10 probability of these tokens under the unigram baseline;
    - ``score``: log10 probability of the bytes and end marker, using context-tree weighting over ``depth`` bytes;
    - ``bits_per_byte``: the corresponding code length per byte, including the end marker.

    Null text is treated as empty and null ``held_out`` as false. Duplicate rows are counted and scored separately.
    With no training data, each bit has probability 0.5. ``max_broadcast_keys`` only affects performance.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        zeroifnull(octet_length("text")).alias("n_bytes"),
        "text",
    )
    with ScratchDir(docs.sparkSession) as scratch:
        baseline, train_tokens = _fit_word_frequencies(texts, scratch)
        scores = sum_over_texts(
            texts,
            [baseline, fit_context_tree(texts, depth, scratch)],
            max_broadcast_keys,
            scratch,
        )
        return materialize(
            scores.select(
                "doc_id",
                "held_out",
                col("n_tokens").cast("bigint"),
                col("n_known").cast("bigint"),
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                "base_score",
                "score",
                (-math.log2(10) * col("score") / (col("n_bytes") + 1)).alias(
                    "bits_per_byte"
                ),
            )
        )
