"""Subdivide a square tile into faces, each covered by at most one feature.

Coordinates are integers relative to the tile's origin. Polygon edges and the tile boundary are split
at their intersections by snap rounding (Hobby, "Practical segment intersection with finite precision
output", 1999), which is exact and leaves no crossings. The faces therefore always partition the
tile, and adjacent tiles split their shared boundary at the same nodes.

An edge well inside a higher-precedence polygon is occluded: it separates nothing and is not split.
When many polygons are near-duplicates, this leaves only a few edges to intersect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rezone.functions.edges import Edges, expand_ranges, squared_edge_distances
from rezone.operators.components import label_components
from rezone.operators.spatial.ray_casting import iter_contained_points

NO_POLYGON = np.iinfo(np.int64).max
OUTSIDE_FACE = -1

# Offset from an edge to the probe point used to test which polygon covers a face.
_PROBE_DISTANCE = 1e-4

# Snapping moves a boundary by less than one unit, so it never reaches an edge that lies this far inside.
_OCCLUSION_MARGIN = 2


def _cross_product(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0]


def unique_rows_with_inverse(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the index of each input row among them."""
    order = np.lexsort(rows.T[::-1])
    is_first = np.r_[True, np.diff(rows[order], axis=0).any(axis=1)]
    inverse = np.empty(len(rows), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return rows[order[is_first]], inverse


def _find_intersections(start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Return the rounded points where lines cross. The lines must be oriented eastward and sorted by start point."""
    south = np.minimum(start, end)[:, 1]
    north = np.maximum(start, end)[:, 1]
    points, delta = [], end - start
    for a, b in expand_ranges(
        np.arange(1, len(start) + 1), np.searchsorted(start[:, 0], end[:, 0], "right")
    ):
        overlaps_y = (south[a] <= north[b]) & (south[b] <= north[a])
        a, b = a[overlaps_y], b[overlaps_y]
        start_cross, end_cross = _cross_product(
            delta[b], start[a] - start[b]
        ), _cross_product(delta[b], end[a] - start[b])
        straddles = (
            np.sign(_cross_product(delta[a], start[b] - start[a]))
            * np.sign(_cross_product(delta[a], end[b] - start[a]))
            < 0
        )
        intersects = straddles & (np.sign(start_cross) * np.sign(end_cross) < 0)
        # Python integers keep the product exact, so every tile rounds an intersection identically.
        numerator, denominator = (
            value[intersects, None].astype(object)
            for value in (start_cross, start_cross - end_cross)
        )
        points.append(
            start[a[intersects]]
            + (
                (2 * numerator * delta[a[intersects]] + denominator)
                // (2 * denominator)
            ).astype(np.int64)
        )
    return points


def _snap_round(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Snap each line to the nodes whose unit square (hot pixel) it passes through.

    Returns the nodes, the resulting segments, and each segment's source line.
    """
    nodes, _ = unique_rows_with_inverse(
        np.concatenate([start, end, *_find_intersections(start, end)])
    )
    south = np.minimum(start, end)[:, 1]
    north = np.maximum(start, end)[:, 1]
    first = np.searchsorted(nodes[:, 0], start[:, 0])
    stop = np.searchsorted(nodes[:, 0], end[:, 0], "right")
    line_node_pairs = []
    for line, node in expand_ranges(first, stop):
        in_y_range = (south[line] <= nodes[node, 1]) & (nodes[node, 1] <= north[line])
        line, node = line[in_y_range], node[in_y_range]
        delta = end[line] - start[line]
        offset = nodes[node] - start[line]
        scaled_distance = 2 * _cross_product(delta, offset)
        threshold = np.abs(delta).sum(axis=1)
        # Unit squares are half-open: the lower-left corner is the only corner included.
        hits = np.flatnonzero(
            (np.abs(scaled_distance) < threshold)
            | ((scaled_distance == threshold) & (delta[:, 1] < 0))
        )
        hits = hits[np.lexsort(((delta * offset).sum(axis=1)[hits], line[hits]))]
        line_node_pairs.append(np.column_stack([line[hits], node[hits]]))
    line, node = np.concatenate(line_node_pairs).T
    segment_starts = np.flatnonzero(line[:-1] == line[1:])
    return (
        nodes,
        np.column_stack([node[segment_starts], node[segment_starts + 1]]),
        line[segment_starts],
    )


def _iter_doubling_ranges(count: int) -> Iterator[tuple[int, int]]:
    """Yield inclusive polygon index ranges of doubling size, so later batches can skip what earlier ones resolved."""
    first = 0
    while first < count:
        yield first, 2 * first + 31
        first = 2 * first + 32


def _find_first_containing_polygon(
    polygon: np.ndarray, endpoints: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return the lowest ``polygon`` id containing each probe, or ``NO_POLYGON``. Edges are rows of x1, y1, x2, y2."""
    order = np.argsort(polygon, kind="stable")
    polygon_ids, inverse = np.unique(polygon[order], return_inverse=True)
    edges = Edges(inverse, inverse, *endpoints[order].T.astype(float))
    min_polygon_id = np.full(len(probes), NO_POLYGON)
    for first, last in _iter_doubling_ranges(len(polygon_ids)):
        unmatched = np.flatnonzero(min_polygon_id == NO_POLYGON)
        for polygon_idx, probe_idx in iter_contained_points(
            edges.of_polygons(first, last), *probes[unmatched].T
        ):
            np.minimum.at(
                min_polygon_id, unmatched[probe_idx], polygon_ids[polygon_idx]
            )
    return min_polygon_id


def _edges_within_margin(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of edge pairs (rows of x1, y1, x2, y2) that cross or are within the occlusion margin."""
    is_close = np.zeros(len(a), bool)
    intersects = np.ones(len(a), bool)
    for current, other in ((a, b), (b, a)):
        delta, to_start, to_end = (
            points - current[:, :2]
            for points in (current[:, 2:], other[:, :2], other[:, 2:])
        )
        intersects &= (
            np.sign(_cross_product(delta, to_start))
            * np.sign(_cross_product(delta, to_end))
            < 0
        )
        for offset in (to_start, to_end):
            is_close |= (
                squared_edge_distances(*offset.T.astype(float), *delta.T.astype(float))
                <= _OCCLUSION_MARGIN**2
            )
    return is_close | intersects


def _hidden(
    polygon: np.ndarray, endpoints: np.ndarray, is_near: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``is_near`` edges that lie well inside a single higher-precedence polygon.

    The result for an edge is the same in every tile it touches.
    """
    edges = Edges(polygon, polygon, *endpoints.T.astype(float))
    is_occluded = np.zeros(len(endpoints), bool)
    min_xy = np.minimum(endpoints[:, :2], endpoints[:, 2:]) - _OCCLUSION_MARGIN
    max_xy = np.maximum(endpoints[:, :2], endpoints[:, 2:])
    for first, last in _iter_doubling_ranges(polygon[-1]):
        candidates = np.flatnonzero(is_near & ~is_occluded & (polygon > first))
        for occluder, candidate_idx in iter_contained_points(
            edges.of_polygons(first, last), edges.x1[candidates], edges.y1[candidates]
        ):
            has_precedence = occluder < polygon[candidates[candidate_idx]]
            occluder = occluder[has_precedence]
            edge = candidates[candidate_idx[has_precedence]]
            is_contained = np.ones(len(edge), bool)
            for pair, occluder_edge in expand_ranges(
                np.searchsorted(polygon, occluder),
                np.searchsorted(polygon, occluder + 1),
            ):
                bounds_overlap = (
                    (min_xy[edge[pair]] <= max_xy[occluder_edge])
                    & (min_xy[occluder_edge] <= max_xy[edge[pair]])
                ).all(axis=1)
                pair = pair[bounds_overlap]
                occluder_edge = occluder_edge[bounds_overlap]
                is_contained[
                    pair[
                        _edges_within_margin(
                            endpoints[edge[pair]], endpoints[occluder_edge]
                        )
                    ]
                ] = False
            is_occluded[edge[is_contained]] = True
        first = last + 1
    return is_occluded


def _label_face_cycles(
    origin: np.ndarray, delta: np.ndarray, twin: np.ndarray
) -> np.ndarray:
    """Label the half-edge cycles formed by always taking the sharpest left turn. Each cycle bounds one face."""
    angular_order = np.lexsort((np.arctan2(delta[:, 1], delta[:, 0]), origin))
    group_starts = np.flatnonzero(np.diff(origin[angular_order], prepend=-1))
    clockwise = np.arange(len(angular_order)) - 1
    clockwise[group_starts] = np.r_[group_starts[1:], len(angular_order)] - 1
    return np.unique(
        label_components(
            len(angular_order), twin[angular_order], angular_order[clockwise]
        ),
        return_inverse=True,
    )[1]


def is_near_tile(endpoints: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the edges (rows of x1, y1, x2, y2) that may touch the tile after snapping."""
    min_xy = np.minimum(endpoints[:, :2], endpoints[:, 2:])
    max_xy = np.maximum(endpoints[:, :2], endpoints[:, 2:])
    return ((min_xy <= size + 1) & (max_xy >= -1)).all(axis=1)


def orient_edges_eastward(endpoints: np.ndarray) -> np.ndarray:
    """Orient each edge eastward, or northward if it is vertical."""
    needs_flip = np.where(
        endpoints[:, 0] == endpoints[:, 2],
        endpoints[:, 1] > endpoints[:, 3],
        endpoints[:, 0] > endpoints[:, 2],
    )
    return np.where(needs_flip[:, None], endpoints[:, [2, 3, 0, 1]], endpoints)


@dataclass(frozen=True)
class Subdivision:
    """A planar subdivision of a tile, stored as half-edges in ``sides``.

    For each half-edge, ``face`` is the face on its left and ``across`` is the face on its right, or ``OUTSIDE_FACE``.
    ``is_drawn`` is false if it belongs only to the tile boundary, and ``probe`` indexes the point in ``probes`` that
    lies in its face. ``outlines`` holds the edges of each ``polygon`` after snapping.
    """

    sides: np.ndarray
    face: np.ndarray
    across: np.ndarray
    is_drawn: np.ndarray
    probe: np.ndarray
    probes: np.ndarray
    polygon: np.ndarray
    outlines: np.ndarray

    def first_covering(self, counts: np.ndarray | None = None) -> np.ndarray:
        """Return the first polygon covering each half-edge's face, or ``NO_POLYGON``.

        ``counts`` is an optional mask of the polygons to consider.
        """
        edges = (
            np.arange(len(self.polygon))
            if counts is None
            else np.flatnonzero(counts[self.polygon])
        )
        return _find_first_containing_polygon(
            self.polygon[edges], self.outlines[edges], self.probes
        )[self.probe]


def subdivide_tile(
    polygon: np.ndarray, endpoints: np.ndarray, is_cut: np.ndarray, size: int
) -> Subdivision:
    """Subdivide a tile along the edges marked ``is_cut``. The remaining edges only serve to close their polygons."""
    tile_boundary = size * np.array(
        [[0, 0, 1, 0], [1, 0, 1, 1], [0, 1, 1, 1], [0, 0, 0, 1]]
    )
    lines, line_inverse = unique_rows_with_inverse(
        orient_edges_eastward(np.concatenate([endpoints[is_cut], tile_boundary]))
    )
    polygon_lines = line_inverse[: -len(tile_boundary)]
    nodes, segments, segment_line = _snap_round(lines[:, :2], lines[:, 2:])

    in_tile = ((nodes[segments] >= 0) & (nodes[segments] <= size)).all(axis=(1, 2))
    tile_segments, segment_inverse = unique_rows_with_inverse(
        np.sort(segments[in_tile])
    )
    is_polygon_edge = np.tile(
        np.bincount(segment_inverse, np.isin(segment_line[in_tile], polygon_lines)) > 0,
        2,
    )
    half_edges = np.concatenate([tile_segments, tile_segments[:, ::-1]])
    twin = np.roll(np.arange(len(half_edges)), len(tile_segments))
    start = nodes[half_edges[:, 0]]
    delta = nodes[half_edges[:, 1]] - nodes[half_edges[:, 0]]
    half_edge_endpoints = nodes[half_edges].reshape(-1, 4)
    cycle = _label_face_cycles(half_edges[:, 0], delta, twin)
    first_edge = np.unique(cycle, return_index=True)[1]
    left_normal = (
        delta[first_edge, ::-1] * [-1, 1] / np.hypot(*delta[first_edge].T)[:, None]
    )
    probes = start[first_edge] + delta[first_edge] / 2 + _PROBE_DISTANCE * left_normal

    # Identify each face by the smallest counter-clockwise cycle containing its probe, which assigns holes to their faces.
    areas = np.bincount(cycle, _cross_product(start - start[first_edge][cycle], delta))
    area_rank = np.argsort(np.argsort(areas, kind="stable"))
    is_ccw = areas[cycle] > 0
    face = _find_first_containing_polygon(
        area_rank[cycle[is_ccw]], half_edge_endpoints[is_ccw], probes
    )
    face[face == NO_POLYGON] = OUTSIDE_FACE

    outlines = [(polygon[~is_cut], endpoints[~is_cut])]
    for edge, segment in expand_ranges(
        *(
            np.searchsorted(segment_line, polygon_lines, side)
            for side in ("left", "right")
        )
    ):
        outlines.append(
            (polygon[is_cut][edge], nodes[segments[segment]].reshape(-1, 4))
        )

    face_boundary_idx = np.flatnonzero(
        (face[cycle] != OUTSIDE_FACE) & (face[cycle] != face[cycle[twin]])
    )
    half_edge_fields = (
        half_edge_endpoints,
        face[cycle],
        face[cycle[twin]],
        is_polygon_edge,
        cycle,
    )
    return Subdivision(
        *(values[face_boundary_idx] for values in half_edge_fields),
        probes,
        *map(np.concatenate, zip(*outlines)),
    )


def trace_faces(
    polygon: np.ndarray, endpoints: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Trace the half-edges of all faces in a tile, given the polygons' edges in order of precedence.

    Returns each half-edge's endpoints, the face on its left, the face on its right (or ``OUTSIDE_FACE``),
    and the first polygon covering the left face (or ``NO_POLYGON``).
    """
    is_near = is_near_tile(endpoints, size)
    # A zero-length edge marks where the tile boundary must be split, even if another polygon covers it.
    has_length = (endpoints[:, :2] != endpoints[:, 2:]).any(axis=1)
    subdivision = subdivide_tile(
        polygon,
        endpoints,
        is_near & ~_hidden(polygon, endpoints, is_near & has_length),
        size,
    )
    return (
        subdivision.sides,
        subdivision.face,
        subdivision.across,
        subdivision.first_covering(),
    )
