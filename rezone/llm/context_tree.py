"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), trained on a whole corpus.

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions has a context
tree that branches on the preceding bytes. A node averages its Krichevsky-Trofimov (KT) estimate with
the product of its children's probabilities, so the root is a mixture over pruned trees of all depths.

KT estimates depend only on counts, not on order. Tree weights are therefore computed from a single table
of *grams* (a byte plus its context), giving the code length of every gram. All decisions under the same
two-byte context are processed in one task, and their number is bounded by the alphabet size. The top two
levels have a fixed size of at most 65,536 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from rezone.llm.arrays import (
    columns_to_numpy,
    list_parent_indices,
    reduce_lists,
    run_offsets,
    unpack_lists,
)
from rezone.llm.key_tables import KeyTable, count_keys
from rezone.llm.scratch import ScratchDir
from rezone.llm.splitting import map_groups
from rezone.llm.words import sliding_uint64_view

# This byte never occurs in UTF-8. It terminates each text and left-pads the initial context.
BOUNDARY = b"\xff"

_LOG_GAMMA_OF_HALVES = np.array([0.0, *(math.lgamma(n / 2) for n in range(1, 1024))])


def byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed gram for each byte and terminator of the lower-cased texts, and per-text offsets.

    The predicted byte is the most significant, followed by its context from nearest to farthest.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).fill_null(b"")
    data, offsets = unpack_lists(
        pc.binary_join_element_wise(BOUNDARY * depth, lowercased, BOUNDARY, b"")
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    grams = (sliding_uint64_view(data) & np.uint64(256 ** (depth + 1) - 1))[within_text]
    return grams, offsets - depth * np.arange(len(offsets))


def _log_gamma_of_half(n: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(n / 2)`` using a lookup table for small ``n`` and Stirling's series otherwise."""
    result = _LOG_GAMMA_OF_HALVES.take(n, mode="clip")
    is_large = n >= len(_LOG_GAMMA_OF_HALVES)
    x = n[is_large] / 2
    result[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result


class _Nodes(NamedTuple):
    """Per-node bit ``counts``, log ``weighted`` probability, and mixture weight of the node's ``own`` estimate."""

    counts: np.ndarray
    weighted: np.ndarray
    own: np.ndarray

    def predict(
        self,
        nodes: np.ndarray,
        bits: np.ndarray,
        child_probabilities: np.ndarray | float,
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the child's prediction."""
        estimate = (self.counts[nodes, bits] + 0.5) / (
            self.counts[nodes, 0] + self.counts[nodes, 1] + 1
        )
        return child_probabilities + self.own[nodes] * (estimate - child_probabilities)


def _compute_weighted_nodes(
    counts: np.ndarray, child_log_probs: np.ndarray | None
) -> _Nodes:
    """Mix each node's KT estimate with the product of its children, in log space. Pass ``None`` for leaves."""
    zeros, ones = 2 * counts.T
    log_estimate = (
        _log_gamma_of_half(zeros + 1)
        + _log_gamma_of_half(ones + 1)
        - _log_gamma_of_half(zeros + ones + 2)
    )
    log_estimate -= math.log(math.pi)
    if child_log_probs is None:
        return _Nodes(counts, log_estimate, np.ones(len(counts)))
    log_sum = np.logaddexp(log_estimate, child_log_probs)
    return _Nodes(counts, log_sum - math.log(2), np.exp(log_estimate - log_sum))


class _Subtrees(NamedTuple):
    """Results for one bit position: each gram's bit value, its subtree probability, and its index into ``roots``.

    ``parents`` identifies each root's parent node by its decision and nearest context byte.
    """

    bits: np.ndarray
    probabilities: np.ndarray
    nodes: np.ndarray
    roots: _Nodes
    parents: np.ndarray


def _compute_subtree_weights(batch: pa.RecordBatch, depth: int) -> Iterator[_Subtrees]:
    """Compute weights bottom-up for contexts of two or more bytes, yielding one result per bit position."""
    grams, train_counts = columns_to_numpy(batch, "key", "trained")
    symbols, contexts = np.divmod(grams, 256**depth)
    for bit_index in range(8):
        bits = symbols >> (7 - bit_index) & 1
        decisions = (256 | symbols) >> (8 - bit_index)
        paths, nodes = np.unique(decisions << 8 * depth | contexts, return_inverse=True)
        counts = np.zeros(2 * len(paths), np.int64)
        np.add.at(counts, 2 * nodes + bits, train_counts)
        level = _compute_weighted_nodes(counts.reshape(-1, 2), None)
        probabilities = level.predict(nodes, bits, 0.0)
        for _ in range(depth - 2):
            sibling_offsets = run_offsets(paths >> 8)
            paths = paths[sibling_offsets[:-1]] >> 8
            nodes = list_parent_indices(sibling_offsets)[nodes]
            level = _compute_weighted_nodes(
                *(
                    reduce_lists(np.add, values, sibling_offsets)
                    for values in (level.counts, level.weighted)
                )
            )
            probabilities = level.predict(nodes, bits, probabilities)
        yield _Subtrees(bits, probabilities, nodes, level, paths >> 8)


def _compute_top_level_weights(grams: DataFrame, depth: int) -> tuple[_Nodes, _Nodes]:
    """Compute the nodes for one-byte contexts (order 1) and the empty context (order 0)."""

    def compute_root_stats(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for trees in _compute_subtree_weights(batch, depth):
            zeros, ones = trees.roots.counts.T
            yield pa.record_batch(
                {
                    "node": trees.parents,
                    "zeros": zeros,
                    "ones": ones,
                    "log": trees.roots.weighted,
                }
            )

    roots = map_groups(
        grams,
        ["subtree"],
        compute_root_stats,
        "node bigint, zeros bigint, ones bigint, log double",
    )
    counts = np.zeros((256 * 256, 2), np.int64)
    child_log_probs = np.zeros(256 * 256)
    for node, zeros, ones, log_prob in (
        roots.groupBy("node").sum("zeros", "ones", "log").collect()
    ):
        counts[node], child_log_probs[node] = (zeros, ones), log_prob
    order1_nodes = _compute_weighted_nodes(counts, child_log_probs)
    return order1_nodes, _compute_weighted_nodes(
        counts.reshape(256, 256, 2).sum(1),
        order1_nodes.weighted.reshape(256, 256).sum(1),
    )


def fit_context_tree(docs: DataFrame, depth: int, scratch: ScratchDir) -> KeyTable:
    """Train on texts that are not ``held_out`` and compute a log10 probability ``score`` for every gram in all texts.

    Scoring does not update the model, so scores are independent of row order.
    A task holds at most ``256 ** (depth - 1)`` grams per subtree.
    """
    if not 2 <= depth <= 6:
        raise ValueError(f"The depth must be from 2 to 6 bytes, not {depth}.")
    extract_keys = partial(byte_grams, depth=depth)
    subtree_key = shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    grams = scratch.store(count_keys(docs, extract_keys)).withColumn(
        "subtree", subtree_key
    )
    order1_nodes, order0_nodes = _compute_top_level_weights(grams, depth)

    def score_grams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = np.zeros(len(batch))
        for trees in _compute_subtree_weights(batch, depth):
            nodes = trees.parents[trees.nodes]
            probabilities = order1_nodes.predict(nodes, trees.bits, trees.probabilities)
            scores += np.log10(
                order0_nodes.predict(nodes >> 8, trees.bits, probabilities)
            )
        yield pa.record_batch(
            {"key": batch["key"], "uses": batch["uses"], "score": scores}
        )

    scored = map_groups(
        grams, ["subtree"], score_grams, "key bigint, uses bigint, score double"
    )
    return KeyTable(extract_keys, scratch.store(scored), ["score"])
