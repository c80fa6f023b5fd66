"""Task-local line filters for the PPJoin set-similarity join (Xiao, Wang, Lin and Yu, 2008).

A *posting* is one token from the prefix of one line, and a *bucket* is the posting list of one token.
In addition to the prefix, length and positional filters, per-line parity bitmaps give a lower bound on the
number of tokens by which two lines differ (Sandes, Teodoro and Melo, 2020). No filter has false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from rezone.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    sort_and_dedup_lists,
    slice_by_weight,
)
from rezone.llm.jaccard import JaccardThreshold
from rezone.operators.components import label_components

BITMAP_WORDS = 3

_MAX_PAIRS_PER_BATCH = 2**17
_MAX_TOKENS_PER_BATCH = 2**19

# A bucket with more candidate pairs per posting contains near-duplicates, so its search stops early.
_MAX_PAIRS_PER_POSTING = 4


class LineSets(NamedTuple):
    """The distinct words of each line, sorted rarest first."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, slot_frequencies: np.ndarray
    ) -> LineSets:
        """Build token sets. A token holds the word's quantized frequency in its top six bits and its hash in the rest."""
        frequencies = slot_frequencies.take(
            (hashes & np.uint64(len(slot_frequencies) - 1)).view(np.int64)
        )
        return cls(
            *sort_and_dedup_lists(
                frequencies.astype(np.uint64) << 58 | hashes >> 6, offsets
            )
        )

    def bitmaps(self) -> np.ndarray:
        """Return parity bitmaps as ``BITMAP_WORDS`` rows with one column per line. Each token flips one bit."""
        bit_positions = (
            (self.tokens & np.uint64(2**32 - 1)) * np.uint64(64 * BITMAP_WORDS)
        ) >> 32
        masks = (
            np.uint64(1) << (bit_positions - np.uint64(64 * word))
            for word in range(BITMAP_WORDS)
        )
        return np.stack(
            [reduce_lists(np.bitwise_xor, bits, self.offsets) for bits in masks]
        )

    def prefixes(self, jaccard: JaccardThreshold) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's prefix tokens, truncated to 32 bits, and their offsets."""
        lengths = jaccard.prefix_lengths(np.diff(self.offsets))
        return self.tokens[concat_ranges(self.offsets[:-1], lengths)].astype(
            np.int32
        ), lengths_to_offsets(lengths)


class Postings(NamedTuple):
    """Per-posting filter data: the line's ``size`` and ``bitmaps``, and the ``largest`` set size it can match."""

    size: np.ndarray
    largest: np.ndarray
    bitmaps: np.ndarray

    def candidates(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        is_active: Callable[[np.ndarray], np.ndarray],
        jaccard: JaccardThreshold,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each posting ``i`` with those in ``[starts[i], ends[i])`` and yield the pairs that pass the filters.

        The number of comparisons per posting doubles on each pass, for as long as ``is_active`` holds for it.
        """
        active, scanned = np.arange(len(starts)), 0
        while len(
            active := active[
                (starts[active] + scanned < ends[active]) & is_active(active)
            ]
        ):
            counts = np.minimum(ends[active] - starts[active] - scanned, scanned + 2)
            for span in slice_by_weight(counts, _MAX_PAIRS_PER_BATCH):
                a, b = np.repeat(active[span], counts[span]), concat_ranges(
                    starts[active[span]] + scanned, counts[span]
                )
                size_compatible = np.flatnonzero(
                    (self.size[a] <= self.largest[b])
                    & (self.size[b] <= self.largest[a])
                )
                a, b = a[size_compatible], b[size_compatible]
                total_size = self.size[a] + self.size[b]
                hamming_distance = sum(
                    np.bitwise_count(word[a] ^ word[b]) for word in self.bitmaps
                )
                is_candidate = jaccard.is_met(
                    total_size - hamming_distance, total_size + hamming_distance
                )
                yield a[is_candidate], b[is_candidate]
            scanned += scanned + 2


def find_candidate_groups(
    tokens: np.ndarray, lines: np.ndarray, postings: Postings, jaccard: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Group candidate lines, given a contiguous batch of the postings sorted by token and size.

    Returns group ids and line ids. Any two lines that match on one of these tokens share a group. The group id
    is its minimum line id, so the same lines are compared only once however many tokens they share. The first
    and last buckets may continue in other batches, so each is emitted unfiltered with its own negative id.
    """
    bucket_offsets = run_offsets(tokens)
    buckets = list_parent_indices(bucket_offsets)
    indices = np.arange(len(tokens))
    is_boundary = (buckets == 0) | (buckets == buckets[-1])
    ends = np.searchsorted(
        buckets << 32 | postings.size,
        buckets << 32 | np.minimum(postings.largest, 2**31),
        "right",
    )
    pair_budget = np.diff(bucket_offsets) * _MAX_PAIRS_PER_POSTING

    pairs = [np.zeros((2, 0), np.int64)]
    for a, b in postings.candidates(
        indices + 1,
        ends,
        lambda idx: ~is_boundary[idx] & (pair_budget[buckets[idx]] >= 0),
        jaccard,
    ):
        pairs.append(np.stack([a, b]))
        np.subtract.at(pair_budget, buckets[a], 1)

    a, b = np.concatenate(pairs, axis=1)
    is_paired = np.zeros(len(tokens), bool)
    is_paired[a] = is_paired[b] = True
    is_dense = pair_budget[buckets] < 0
    components = np.where(
        is_dense, bucket_offsets[buckets], label_components(len(tokens), a, b)
    )
    group_ids = np.full(len(tokens), np.iinfo(np.int64).max)
    np.minimum.at(group_ids, components[is_paired], lines[is_paired])
    is_candidate = is_paired | is_dense | is_boundary
    return (
        np.where(is_boundary, tokens.astype(np.int64) - 2**31, group_ids[components])[
            is_candidate
        ],
        lines[is_candidate],
    )


def _count_shared_tokens(
    keys: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by lines ``a`` and ``b``. ``keys`` are packed as ``line << 32 | token_id``."""
    sizes = offsets[a + 1] - offsets[a]
    overlaps = np.zeros(len(a), np.int64)
    for span in slice_by_weight(sizes, _MAX_TOKENS_PER_BATCH):
        lookup_keys = keys[concat_ranges(offsets[a[span]], sizes[span])] + np.repeat(
            (b[span] - a[span]) << 32, sizes[span]
        )
        found = (
            keys.take(np.searchsorted(keys, lookup_keys), mode="clip") == lookup_keys
        )
        overlaps[span] = reduce_lists(
            np.add, found.astype(np.int64), lengths_to_offsets(sizes[span])
        )
    return overlaps


def has_earlier_match(
    sets: LineSets, tiles: np.ndarray, is_probe: np.ndarray, jaccard: JaccardThreshold
) -> np.ndarray:
    """Return a mask of the probes that match an earlier line in their tile. Each probe stops at its first match."""
    sizes = np.diff(sets.offsets)
    tokens, prefix_offsets = sets.prefixes(jaccard)
    lines = list_parent_indices(prefix_offsets)
    buckets = (tiles[lines] << 32) + tokens
    order = np.argsort(buckets, kind="stable")
    lines, positions, bucket_offsets = (
        lines[order],
        concat_ranges(0, np.diff(prefix_offsets))[order],
        run_offsets(buckets[order]),
    )
    postings = Postings(
        sizes[lines],
        jaccard.largest_partners(sizes[lines], positions),
        sets.bitmaps()[:, lines],
    )
    keys = (
        list_parent_indices(sets.offsets) << 32
        | np.unique_inverse(sets.tokens).inverse_indices
    )

    is_unmatched = is_probe.copy()
    starts = bucket_offsets[list_parent_indices(bucket_offsets)]
    ends = np.arange(len(lines))
    for a, b in postings.candidates(
        starts, ends, lambda idx: is_unmatched[lines[idx]], jaccard
    ):
        pairs = np.sort((lines[a] << 32 | lines[b])[lines[a] != lines[b]])
        later, earlier = np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)
        overlaps = _count_shared_tokens(keys, sets.offsets, later, earlier)
        is_unmatched[
            later[jaccard.is_met(overlaps, sizes[later] + sizes[earlier] - overlaps)]
        ] = False
    return is_probe & ~is_unmatched
