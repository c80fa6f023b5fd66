"""Assemble half-edges into closed rings, vectorized over a batch of regions within a task.

A half-edge is a row of x1, y1, x2, y2, directed so that its region is on the left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rezone.operators.components import label_components
from rezone.operators.spatial.lattice import CENTIMETRE_LATTICE

RINGS_TYPE = "array<array<array<double>>>"


def _next_cyclic_indices(group_starts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the next index for each row, wrapping from the last row of a group to its first."""
    next_idx = np.arange(1, num_rows + 1)
    next_idx[np.append(group_starts[1:], num_rows) - 1] = group_starts
    return next_idx


def _find_successors(region_idx: np.ndarray, half_edges: np.ndarray) -> np.ndarray:
    """Return the index of each half-edge's successor.

    Where a region touches itself, taking the sharpest right turn keeps its rings simple.
    """
    endpoints = np.concatenate([half_edges[:, :2], half_edges[:, 2:]])
    directions = np.roll(endpoints, len(half_edges), axis=0) - endpoints
    vertex_keys = np.column_stack([np.tile(region_idx, 2), endpoints])
    angular_order = np.lexsort(
        (np.arctan2(directions[:, 1], directions[:, 0]), *vertex_keys.T[::-1])
    )
    group_starts = np.flatnonzero(
        np.r_[True, np.diff(vertex_keys[angular_order], axis=0).any(axis=1)]
    )
    successors = np.empty(len(endpoints), np.int64)
    successors[angular_order] = angular_order[
        _next_cyclic_indices(group_starts, len(endpoints))
    ]
    return successors[len(half_edges) :]


def _traverse_rings(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-edge indices in traversal order, with their ring ids.

    Each ring starts at its lowest half-edge index, which also serves as its id.
    """
    edge_idx = np.arange(len(successors))
    ring_ids = label_components(len(successors), edge_idx, successors)
    is_last = successors == ring_ids
    jump_idx = np.where(is_last, edge_idx, successors)
    distance_to_end = (~is_last).astype(np.int64)
    while not is_last[jump_idx].all():
        jump_idx, distance_to_end = (
            jump_idx[jump_idx],
            distance_to_end + distance_to_end[jump_idx],
        )
    order = np.lexsort((-distance_to_end, ring_ids))
    return order, ring_ids[order]


def _is_corner(vertices: np.ndarray, ring_ids: np.ndarray) -> np.ndarray:
    """Return a mask that excludes the collinear vertices inserted where an edge crosses a tile boundary."""
    next_idx = _next_cyclic_indices(
        np.flatnonzero(np.diff(ring_ids, prepend=-1)), len(ring_ids)
    )
    prev_vertices = np.empty_like(vertices)
    prev_vertices[next_idx] = vertices
    (dx, dy), (offset_x, offset_y) = (vertices[next_idx] - prev_vertices).T, (
        vertices - prev_vertices
    ).T
    is_corner = (vertices % CENTIMETRE_LATTICE.min_tile_size).all(axis=1) | (
        np.abs(dx * offset_y - dy * offset_x) > np.hypot(dx, dy)
    )
    return is_corner | (np.bincount(ring_ids, is_corner)[ring_ids] < 3)


def _extract_ring_vertices(
    regions: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start vertex of each half-edge in traversal order, with its ring id and region index."""
    half_edges = regions.flatten().to_numpy().reshape(-1, 4)
    region_idx = regions.value_parent_indices().to_numpy()[::4]
    x1, y1, x2, y2 = half_edges.T
    x_order = np.lexsort((np.arctan2(y2 - y1, x2 - x1), y1, x1, region_idx))
    half_edges = half_edges[x_order]
    region_idx = region_idx[x_order]
    traversal_order, ring_ids = _traverse_rings(
        _find_successors(region_idx, half_edges)
    )
    return half_edges[traversal_order, :2], ring_ids, region_idx[traversal_order]


def _build_closed_rings(
    vertices: np.ndarray, ring_ids: np.ndarray, region_idx: np.ndarray, regions: int
) -> pa.Array:
    ring_starts = np.flatnonzero(np.diff(ring_ids, prepend=-1))
    ring_offsets = np.append(ring_starts, len(vertices))
    closed_vertices = np.insert(
        vertices, ring_offsets[1:], vertices[ring_starts], axis=0
    )
    nested = pa.array(closed_vertices.ravel())
    region_offsets = np.searchsorted(region_idx[ring_starts], np.arange(regions + 1))
    for offsets in (
        2 * np.arange(len(closed_vertices) + 1),
        ring_offsets + np.arange(len(ring_offsets)),
        region_offsets,
    ):
        nested = pa.ListArray.from_arrays(offsets.astype(np.int32), nested)
    return nested


def string_rings(regions: pa.Array) -> pa.Array:
    """Assemble each region's rings from a flat list of its half-edges, preserving all vertices.

    Rings are ordered by their westernmost vertex, which puts the exterior ring first.
    """
    return _build_closed_rings(*_extract_ring_vertices(regions), len(regions))


def string_seamless_rings(regions: pa.Array) -> pa.Array:
    """Like :func:`string_rings`, but convert centimetres to metres and drop the vertices added by tiling."""
    vertices, ring_ids, region_idx = _extract_ring_vertices(regions)
    is_corner = _is_corner(vertices, ring_ids)
    return _build_closed_rings(
        vertices[is_corner] / CENTIMETRE_LATTICE.units_per_metre,
        ring_ids[is_corner],
        region_idx[is_corner],
        len(regions),
    )
