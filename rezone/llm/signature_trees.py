"""Find all matching pairs of sets within each group, using a dual-tree traversal of signature trees.

A node covers sets of similar size and stores their size range and the bitwise OR of their token bitmaps.
The bitmaps of two nodes give an upper bound on the overlap between any set under one and any set under
the other, so a node pair and all its descendant pairs are pruned when that bound is too small.

Each group's sets are sorted by size and split into *blocks* of bounded weight. The levels above the blocks
are DataFrames with hashed bitmaps, traversed with joins. Each remaining pair of blocks is a *tile*, where
the traversal continues inside a single task. Within a tile every shared token has its own bit, so the
bound at the leaves is the exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    col,
    count,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    zip_with,
)

from rezone.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    list_parent_indices,
    run_offsets,
    sort_and_dedup_lists,
)
from rezone.llm.jaccard import JaccardThreshold
from rezone.llm.scratch import ScratchDir
from rezone.llm.splitting import map_groups, with_exclusive_prefix_sum
from rezone.operators.components import label_components
from rezone.operators.groups import aggregate_for_join

_FAN_OUT = 8
_HASHED_BITMAP_WORDS = 1024
_MAX_SETS_PER_BLOCK = 1024
_BITMAP_WORDS_PER_BATCH = 2**17


def _build_bitmaps(
    rows: np.ndarray, bits: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    words = np.zeros(shape[0] * shape[1], np.uint64)
    np.bitwise_or.at(
        words,
        rows * shape[1] + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    return words.reshape(shape)


def _build_exact_bitmaps(lists: pa.ListArray) -> np.ndarray:
    """Build one bitmap per list, with a bit for each value that also occurs in another list."""
    _, inverse, counts = np.unique(
        lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[inverse]
    bit_indices = lengths_to_offsets(counts > 1)
    rows = list_parent_indices(lists.offsets.to_numpy())
    return _build_bitmaps(
        rows[is_shared],
        bit_indices[inverse[is_shared]],
        (len(lists), bit_indices[-1] // 64 + 1),
    )


class _TreeLevel(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return _TreeLevel(
            *(
                op.reduceat(field, starts)
                for op, field in zip((np.bitwise_or, np.minimum, np.maximum), self)
            )
        )


def _matching_leaves(
    left: _TreeLevel, right: _TreeLevel, jaccard: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a tree over each side's leaves and yield matching index pairs. A self-join yields each pair once."""
    levels = [(left, right)]
    while max(len(side.bitmaps) for side in levels[-1]) > _FAN_OUT:
        levels.append((levels[-1][0].parents(), levels[-1][1].parents()))
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    batch_size = max(
        1, _BITMAP_WORDS_PER_BATCH // (left.bitmaps.shape[1] * _FAN_OUT**2)
    )

    def descend(
        height: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_level, right_level = levels[height]
        a = (a[:, None] * _FAN_OUT + left_child).ravel()
        b = (b[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (a < len(left_level.bitmaps)) & (b < len(right_level.bitmaps))
        if left is right:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        common_bits = np.bitwise_count(
            left_level.bitmaps[a] & right_level.bitmaps[b]
        ).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(
            common_bits, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        union = (
            np.maximum(left_level.smallest[a], overlap)
            + np.maximum(right_level.smallest[b], overlap)
            - overlap
        )
        is_candidate = jaccard.is_met(overlap, union)
        a, b = a[is_candidate], b[is_candidate]
        if not height:
            yield a, b
            return
        for start in range(0, len(a), batch_size):
            yield from descend(
                height - 1, a[start : start + batch_size], b[start : start + batch_size]
            )

    return descend(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))


def _link_tile(tile: pa.RecordBatch, jaccard: JaccardThreshold) -> np.ndarray:
    """Return a 3-row array: the tile's matched sets, their component representatives and matching document counts."""
    set_ids, copies, is_right = columns_to_numpy(tile, "set_no", "copies", "is_right")
    bitmaps = _build_exact_bitmaps(tile["tokens"])
    sizes = np.diff(tile["tokens"].offsets.to_numpy())
    split = int(np.argmax(is_right))
    right = _TreeLevel(bitmaps[split:], sizes[split:], sizes[split:])
    left = _TreeLevel(bitmaps[:split], sizes[:split], sizes[:split]) if split else right

    earlier_groups = _build_exact_bitmaps(tile["earlier_groups"])
    pairs = [np.zeros((2, 0), np.int64)]
    for a, b in _matching_leaves(left, right, jaccard):
        pairs.append(
            np.stack([a, b + split])[
                :, ~(earlier_groups[a] & earlier_groups[b + split]).any(axis=1)
            ]
        )
    edges = np.concatenate(pairs, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
    return np.stack(
        [set_ids, set_ids[label_components(len(tile), *edges)], link_counts]
    )[:, link_counts > 0]


def _iter_groups(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    offsets = run_offsets(*columns_to_numpy(batch, *keys)).tolist()
    return (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def _compute_block_signatures(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one node per block. ``slack`` is the maximum number of bitmap hash collisions within any one set."""
    for block in _iter_groups(batch, "group", "block"):
        sizes = block["tokens"].value_lengths().to_numpy().astype(np.int64)
        hashed_tokens = block["tokens"].flatten().to_numpy() % (
            64 * _HASHED_BITMAP_WORDS
        )
        bits, offsets = sort_and_dedup_lists(hashed_tokens, lengths_to_offsets(sizes))
        bitmap = _build_bitmaps(
            np.zeros_like(bits), bits, (1, _HASHED_BITMAP_WORDS)
        ).view(np.int64)
        stats = {
            "smallest": [sizes.min()],
            "largest": [sizes.max()],
            "slack": [(sizes - np.diff(offsets)).max()],
        }
        node_key = {"group": block["group"][:1], "node": block["block"][:1]}
        yield pa.record_batch({**node_key, **stats, "bitmap": list(bitmap)})


def _parent_nodes(nodes: DataFrame) -> DataFrame:
    bitmap_agg = f"""
        aggregate(collect_list(bitmap), array_repeat(0L, {_HASHED_BITMAP_WORDS}),
                  (so_far, next) -> zip_with(so_far, next, (x, y) -> x | y)) AS bitmap"""
    stat_aggs = (
        "min(smallest) AS smallest",
        "max(largest) AS largest",
        "max(slack) AS slack",
    )
    return nodes.groupBy("group", expr(f"node DIV {_FAN_OUT} AS node")).agg(
        *map(expr, (*stat_aggs, bitmap_agg))
    )


def _may_match(a: Column, b: Column, jaccard: JaccardThreshold) -> Column:
    common_bits = zip_with(
        a["bitmap"], b["bitmap"], lambda x, y: bit_count(x.bitwiseAND(y))
    )
    bitmap_bound = aggregate(
        common_bits, least(a["slack"], b["slack"]), lambda acc, x: acc + x
    )
    max_overlap = least(bitmap_bound, a["largest"], b["largest"])
    return exists(
        array(max_overlap),
        lambda overlap: jaccard.is_met(
            overlap,
            greatest(a["smallest"], overlap)
            + greatest(b["smallest"], overlap)
            - overlap,
        ),
    )


def _pair_blocks(
    blocks: DataFrame, last_block: int, jaccard: JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Traverse the levels above the blocks and return the candidate block pairs (``a``, ``b``) per ``group``."""
    schema = "group bigint, node bigint, smallest bigint, largest bigint, slack bigint, bitmap array<bigint>"
    levels = [
        scratch.store(
            map_groups(blocks, ["group", "block"], _compute_block_signatures, schema)
        )
    ]
    while last_block >= _FAN_OUT ** len(levels):
        levels.append(scratch.store(_parent_nodes(levels[-1])))

    pairs = levels[-1].selectExpr("group", "0L AS a", "0L AS b").distinct()
    for nodes in reversed(levels):
        for side in ("a", "b"):
            children = nodes.selectExpr(
                "group", f"node DIV {_FAN_OUT} AS {side}", f"struct(*) AS below_{side}"
            )
            pairs = pairs.join(children, ["group", side])
        pairs = pairs.where(
            expr("below_a.node <= below_b.node")
            & _may_match(pairs.below_a, pairs.below_b, jaccard)
        )
        pairs = scratch.store(
            pairs.selectExpr("group", "below_a.node AS a", "below_b.node AS b")
        )
    return pairs


def link_sets(
    members: DataFrame,
    sets: DataFrame,
    jaccard: JaccardThreshold,
    block_tokens: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Summarise the matches among the ``members`` of each group, without emitting every matching pair.

    ``members`` has ``group``, ``set_no``, ``size`` and the set's ``earlier_groups``; a pair is counted only in the
    first group containing both sets. ``sets`` maps each ``set_no`` to its ``tokens`` and its number of ``copies``.
    The returned (``node``, ``other``) edges form the same connected components as the full match graph, and a
    node's ``links`` sum to the total copies of all the sets it matches.
    """
    weight = least(
        greatest("size", lit(block_tokens // _MAX_SETS_PER_BLOCK)), lit(block_tokens)
    )
    block_members = with_exclusive_prefix_sum(
        members, ["group"], ["size", "set_no"], weight, "before"
    )
    block_members = scratch.store(
        block_members.withColumn("block", expr(f"before DIV {block_tokens}"))
    )
    group_stats = aggregate_for_join(
        block_members,
        ["group"],
        count("*").alias("sets"),
        F.max("block").alias("last_block"),
    )
    block_members = block_members.join(group_stats.where("sets > 1"), "group")

    tiles = block_members.where("last_block = 0").withColumns(
        {"a": col("block"), "b": col("block")}
    )
    if last_block := group_stats.agg(F.max("last_block")).first()[0]:
        multi_block_members = block_members.where("last_block > 0")
        blocks = multi_block_members.join(sets, "set_no").select(
            "group", "block", "tokens"
        )
        pairs = _pair_blocks(blocks, last_block, jaccard, scratch)
        tile_blocks = pairs.withColumn(
            "block", explode(array_distinct(array("a", "b")))
        )
        tiles = tiles.unionByName(
            multi_block_members.join(tile_blocks, ["group", "block"])
        )

    def link_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tile_links = [
            _link_tile(tile, jaccard) for tile in _iter_groups(batch, "group", "a", "b")
        ]
        yield pa.record_batch(
            list(np.concatenate(tile_links, axis=1)), ["node", "other", "links"]
        )

    tile_sets = tiles.selectExpr(
        "group", "a", "b", "block != a AS is_right", "set_no", "earlier_groups"
    )
    tile_sets = tile_sets.join(sets.select("set_no", "copies", "tokens"), "set_no")
    return map_groups(
        tile_sets,
        ["group", "a", "b"],
        link_tiles,
        "node bigint, other bigint, links bigint",
        ["is_right"],
    )
