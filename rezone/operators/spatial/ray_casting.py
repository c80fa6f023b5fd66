"""Ray-casting point-in-polygon test for a single block of a spatial join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rezone.functions.edges import Edges, expand_ranges
from rezone.functions.projection import WGS84_SRID, UTM_32N_SRID, to_metres


class PointBlock:
    """The points of a block, with coordinates and sort order computed lazily and cached per SRID."""

    def __init__(self, points: pa.Table):
        self._coordinates = {
            WGS84_SRID: (points["lon"].to_numpy(), points["lat"].to_numpy())
        }
        self._northwards: dict[int, np.ndarray] = {}

    def coordinates(self, srid: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the x and y coordinates of all points in ``srid``, in their original order."""
        if srid == UTM_32N_SRID and srid not in self._coordinates:
            self._coordinates[srid] = to_metres(*self._coordinates[WGS84_SRID])
        return self._coordinates[srid]

    def contained(
        self, edges: Edges, srids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of polygons and the points they contain, in bounded batches ordered by polygon.

        ``srids`` gives each polygon's coordinate system, in which its edges are treated as straight.
        """
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(srids)) + 1, len(srids)]
        ):
            srid = int(srids[start])
            x, y = self.coordinates(srid)
            if srid not in self._northwards:
                self._northwards[srid] = np.argsort(y)
            yield from iter_contained_points(
                edges.of_polygons(start, stop - 1), x, y, self._northwards[srid]
            )


def iter_contained_points(
    edges: Edges, x: np.ndarray, y: np.ndarray, y_order: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of polygons and the points they contain.

    Polygons must be numbered consecutively. ``y_order`` is an optional precomputed argsort of ``y``.
    """
    order = np.argsort(y) if y_order is None else y_order
    x, y = x[order], y[order]
    min_x, min_y, max_x, max_y = edges.bounds()
    for bbox_idx, point_idx in expand_ranges(
        np.searchsorted(y, min_y), np.searchsorted(y, max_y)
    ):
        candidate_x = x[point_idx]
        in_bbox = np.flatnonzero(
            (candidate_x >= min_x[bbox_idx]) & (candidate_x < max_x[bbox_idx])
        )
        if len(in_bbox):
            polygon_idx = edges.polygon[0] + bbox_idx[in_bbox]
            point_idx = point_idx[in_bbox]
            is_inside = _is_point_in_polygon(
                edges.of_polygons(polygon_idx[0], polygon_idx[-1]),
                polygon_idx,
                point_idx,
                x,
                y,
            )
            yield polygon_idx[is_inside], order[point_idx[is_inside]]


def _iter_ray_crossings(
    edges: Edges,
    polygon_idx: np.ndarray,
    point_idx: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cast an eastward ray for each sorted (polygon, point) pair and yield the (edge, pair) indices of crossings.

    ``y`` is ascending, so each edge is only tested against the contiguous pairs within its y range. That
    range includes the lower endpoint but not the upper, and a point on an edge does not cross it. A point
    on a shared border therefore belongs to exactly one side: the east, or the north if it is horizontal.
    """
    edge_polygon_idx, _, x1, y1, x2, y2 = edges.reversed_where(edges.y1 > edges.y2)
    pair_keys = polygon_idx * len(y) + point_idx
    starts, stops = (
        np.searchsorted(
            pair_keys, edge_polygon_idx * len(y) + np.searchsorted(y, bound)
        )
        for bound in (y1, y2)
    )
    x, y, dx, dy = x[point_idx], y[point_idx], x2 - x1, y2 - y1
    for edge_idx, pair_idx in expand_ranges(starts, stops):
        crossing_idx = np.flatnonzero(
            dx[edge_idx] * (y[pair_idx] - y1[edge_idx])
            > dy[edge_idx] * (x[pair_idx] - x1[edge_idx])
        )
        yield edge_idx[crossing_idx], pair_idx[crossing_idx]


def _is_point_in_polygon(
    edges: Edges,
    polygon_idx: np.ndarray,
    point_idx: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
) -> np.ndarray:
    """Flag the sorted (polygon, point) pairs whose point is inside the exterior ring and outside all holes.

    The even-odd rule is applied per ring, since a redrawn ring may intersect itself or another ring.
    """
    is_hole_edge = (
        edges.ring != edges.ring[np.searchsorted(edges.polygon, edges.polygon)]
    )
    crossings = np.zeros(len(point_idx), np.int64)
    for _, pair_idx in _iter_ray_crossings(
        edges.take(~is_hole_edge), polygon_idx, point_idx, x, y
    ):
        crossings += np.bincount(pair_idx, minlength=len(point_idx))
    if is_hole_edge.any():
        holes = edges.take(is_hole_edge)
        crossing_keys = [
            holes.ring[edge_idx] * len(point_idx) + pair_idx
            for edge_idx, pair_idx in _iter_ray_crossings(
                holes, polygon_idx, point_idx, x, y
            )
        ]
        hole_pair_keys, counts = np.unique(
            np.concatenate(crossing_keys), return_counts=True
        )
        crossings[hole_pair_keys[counts & 1 == 1] % len(point_idx)] = 0
    return crossings & 1 == 1
