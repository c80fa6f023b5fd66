"""Compute exact intersection areas between the zones of two layers without polygon clipping.

Along a vertical line, a polygon is a sum of signed step functions: +1 at each lower edge and -1 at
each upper edge. The intersection length of two polygons on that line is then minus half the sum, over
pairs of their edges, of the two signs times the distance between the edges. Integrating over x reduces
the intersection area to a sum over the edge pairs whose x ranges overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rezone.functions.edges import Edges, expand_ranges, polygon_edges
from rezone.operators.blocks import CogroupBlocks, CogroupSide, divide_into_blocks
from rezone.operators.spatial.tiles import (
    explode_polygons_with_bounds,
    split_dense_tiles,
    explode_to_tiles,
    rms_extent,
)

ZONES_PER_TILE_SIDE = 5
VERTICES_PER_BLOCK = 30_000

_TILE_COLUMNS = ("tile_column", "tile_row", "tile_size")


def _orient_and_sort_edges(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Return the edges oriented eastward and sorted by polygon and start x, with signs: 1 for lower, -1 for upper."""
    ring_areas = np.bincount(
        edges.ring, (edges.x1 - edges.x2) * (edges.y1 + edges.y2 - 2 * edges.y1[0])
    )
    is_outer = edges.ring == edges.ring[np.searchsorted(edges.polygon, edges.polygon)]
    signs = (
        np.sign(edges.x2 - edges.x1)
        * np.sign(ring_areas)[edges.ring]
        * np.where(is_outer, 1, -1)
    )
    oriented = edges.reversed_where(edges.x1 > edges.x2)
    order = np.lexsort((oriented.x1, oriented.polygon))
    order = order[signs[order] != 0]
    return oriented.take(order), signs[order]


def _iter_overlapping_edge_pairs(
    edges: Edges, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (pair, edge, other edge) indices for the polygon pairs ``a`` and ``b``.

    The other edge always starts within the x range of the first.
    """
    starts = np.sort(edges.x1)
    west_rank = np.searchsorted(starts, edges.x1)
    east_rank = np.searchsorted(starts, edges.x2)
    stride = len(starts) + 1
    keys = edges.polygon * stride + west_rank
    for current, other, tie_offset in ((a, b, 0), (b, a, 1)):
        for pair, edge in expand_ranges(
            np.searchsorted(edges.polygon, current),
            np.searchsorted(edges.polygon, current + 1),
        ):
            base = other[pair] * stride
            first = np.searchsorted(keys, base + west_rank[edge] + tie_offset)
            stop = np.searchsorted(keys, base + east_rank[edge])
            for match_idx, other_edge in expand_ranges(first, stop):
                yield pair[match_idx], edge[match_idx], other_edge


def _compute_pairwise_intersection_areas(
    edges: Edges, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    edges, signs = _orient_and_sort_edges(edges)
    _, _, x1, y1, x2, y2 = edges
    slopes = (y2 - y1) / (x2 - x1)
    areas = np.zeros(len(a))
    for pair, e, f in _iter_overlapping_edge_pairs(edges, a, b):
        width = np.minimum(x2[e], x2[f]) - x1[f]
        west_gap = y1[e] - y1[f] + slopes[e] * (x1[f] - x1[e])
        east_gap = west_gap + (slopes[e] - slopes[f]) * width
        gap_sum = np.abs(west_gap) + np.abs(east_gap)
        # Edges that cross enclose two triangles instead of a trapezoid.
        mean_gap = gap_sum / 2 + np.minimum(west_gap * east_gap, 0) / np.maximum(
            gap_sum, np.finfo(float).tiny
        )
        areas -= np.bincount(pair, signs[e] * signs[f] * width * mean_gap / 2, len(a))
    return areas


def _find_overlapping_bounds(
    left_bounds: np.ndarray, right_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of overlapping bounding boxes.

    Uses a sweep along x: if two boxes overlap, one of them starts within the other's x range.
    """
    pairs = []
    for first, second, search_side, step in (
        (left_bounds, right_bounds, "left", 1),
        (right_bounds, left_bounds, "right", -1),
    ):
        order = np.argsort(second[:, 0])
        sorted_min_x = second[order, 0]
        starts = np.searchsorted(sorted_min_x, first[:, 0], search_side)
        stops = np.searchsorted(sorted_min_x, first[:, 2])
        for a, sorted_idx in expand_ranges(starts, np.maximum(starts, stops)):
            b = order[sorted_idx]
            overlaps_y = (first[a, 1] < second[b, 3]) & (second[b, 1] < first[a, 3])
            pairs.append(np.stack([a[overlaps_y], b[overlaps_y]])[::step])
    return tuple(np.concatenate(pairs, axis=1))


def build_candidate_blocks(
    left: DataFrame, right: DataFrame, vertices_per_block: int
) -> CogroupBlocks:
    """Partition two layers into size-limited blocks that co-locate polygons with overlapping bounding boxes."""
    # Re-alias the columns to avoid ambiguous references when both sides are the same DataFrame.
    layers = explode_polygons_with_bounds(left), explode_polygons_with_bounds(
        right.toDF(*right.columns)
    )
    tile_size = (
        ZONES_PER_TILE_SIDE
        * layers[0].unionByName(layers[1]).agg(rms_extent()).first()[0]
        or 1.0
    )
    left_tiled, right_tiled = (explode_to_tiles(layer, tile_size) for layer in layers)

    def build_blocks(*tiled: DataFrame) -> CogroupBlocks:
        return divide_into_blocks(
            *(
                CogroupSide(side, "zone_id", vertices_per_block, "vertices")
                for side in tiled
            ),
            "tile",
        )

    blocks = build_blocks(left_tiled, right_tiled)
    return (
        build_blocks(
            *reversed(split_dense_tiles(right_tiled, left_tiled, vertices_per_block))
        )
        if blocks.right_is_split
        else blocks
    )


def compute_intersection_areas(
    left: DataFrame, right: DataFrame, vertices_per_block: int = VERTICES_PER_BLOCK
) -> DataFrame:
    """Compute the ``shared_area`` of each ``left_id`` and nearby ``right_id``; 0 up to rounding if they are disjoint.

    Both inputs must have a ``zone_id`` and a ``geometry`` in the same planar coordinate system. They are read
    several times, so they should be materialized.
    """

    def compute_block_areas(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        a = b = np.empty(0, np.int64)
        areas = np.empty(0)
        if left_block.num_rows and right_block.num_rows:
            edges = polygon_edges(
                pa.chunked_array(
                    left_block["rings"].chunks + right_block["rings"].chunks
                )
            )
            left_bounds, right_bounds = np.split(
                np.column_stack(edges.bounds()), [left_block.num_rows]
            )
            a, b = _find_overlapping_bounds(left_bounds, right_bounds)
            # A pair may appear in several tiles. Deduplicate by keeping it only in the tile that contains
            # the lower-left corner of its bounding box intersection.
            *tile, tile_size = (left_block[name][0].as_py() for name in _TILE_COLUMNS)
            is_reference_tile = (
                np.floor(
                    np.maximum(left_bounds[a, :2], right_bounds[b, :2]) / tile_size
                )
                == tile
            ).all(axis=1)
            a, b = a[is_reference_tile], b[is_reference_tile]
            areas = _compute_pairwise_intersection_areas(
                edges, a, left_block.num_rows + b
            )
        return pa.table(
            {
                "left_id": left_block["zone_id"].take(a),
                "right_id": right_block["zone_id"].take(b),
                "area": areas,
            }
        )

    schema = "left_id bigint, right_id bigint, area double"
    columns = ["zone_id", "rings"]
    partial_areas = build_candidate_blocks(left, right, vertices_per_block).apply(
        compute_block_areas, schema, [*columns, *_TILE_COLUMNS], columns
    )
    return partial_areas.groupBy("left_id", "right_id").agg(
        F.sum("area").alias("shared_area")
    )
