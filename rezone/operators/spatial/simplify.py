"""Simplify the boundaries of a layer without opening gaps between neighbours.

Rings are split into arcs at anchor vertices: ring start points and border junctions. Adjacent zones
share the same arc, so it is deduplicated and simplified once with Douglas-Peucker, and both zones
retain the same vertices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, explode_outer, sort_array

from rezone.functions.edges import coordinates, squared_edge_distances
from rezone.functions.projection import to_metres
from rezone.operators.spatial.outlines import (
    explode_edges,
    explode_rings,
    explode_vertices,
)

RING_KEY = ["target_id", "polygon_no", "ring_no"]

# Split a ring into arcs at the vertex numbers in ``cuts``, dropping consecutive duplicate vertices.
_ARCS_SQL = """filter(
    transform(slice(cuts, 2, size(cuts)), (cut, i) ->
        filter(slice(ring, cuts[i], cut - cuts[i] + 1), (spot, j) -> j = 0 OR spot != ring[cuts[i] + j - 2])),
    arc -> size(arc) > 1)"""

# A ring needs three vertices. If it has fewer anchors, the arc with the most vertices must retain the rest.
_ARCS_WITH_MIN_VERTICES_SQL = """transform(arcs, arc -> (
    least(arc, reverse(arc)) AS arc,
    if(size(arcs) < 3 AND arc = array_max(transform(arcs, a -> (size(a), a))).a, 3 - size(arcs), 0) AS min_inner))"""


def _segmented_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment, where segments begin at ``starts``."""
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[np.searchsorted(max_indices, starts)]


def _simplify_arcs(
    arcs: pa.ListArray, min_inner: np.ndarray, tolerance: float
) -> pa.ListArray:
    """Run vectorized Douglas-Peucker on a batch of arcs. Each pass splits all segments that exceed ``tolerance``."""
    vertices = arcs.flatten()
    offsets = arcs.offsets.to_numpy() - arcs.offsets[0].as_py()
    x, y = to_metres(*coordinates(vertices))
    keep_mask = np.zeros(len(vertices), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    while True:
        keep_idx = np.flatnonzero(keep_mask)
        segment_ids = np.cumsum(keep_mask) - 1
        start = keep_idx[segment_ids]
        end = keep_idx[segment_ids + ~keep_mask]
        sq_distances = squared_edge_distances(
            x - x[start], y - y[start], x[end] - x[start], y[end] - y[start]
        )
        sq_distances[keep_mask] = -1
        farthest_idx = _segmented_argmax(sq_distances, keep_idx)
        keep_mask[farthest_idx[sq_distances[farthest_idx] > tolerance**2]] = True
        below_min_vertices = (
            np.add.reduceat(keep_mask, offsets[:-1], dtype=int) < 2 + min_inner
        )
        keep_mask[_segmented_argmax(sq_distances, offsets[:-1])[below_min_vertices]] = (
            True
        )
        if keep_mask.sum() == len(keep_idx):
            return pa.ListArray.from_arrays(
                np.searchsorted(keep_idx, offsets).astype(np.int32),
                vertices.take(keep_idx),
            )


def _find_anchor_vertices(rings: DataFrame) -> DataFrame:
    endpoints = explode_edges(rings).selectExpr(
        "stack(2, x1, y1, x2, y2, x2, y2, x1, y1) AS (x, y, other_x, other_y)"
    )
    junctions = endpoints.distinct().groupBy("x", "y").count().where("count > 2")
    return junctions.select("x", "y").union(
        rings.selectExpr("get(ring, 0)[0]", "get(ring, 0)[1]")
    )


def simplify_outlines(targets: DataFrame, tolerance: float) -> DataFrame:
    """Simplify outlines to within ``tolerance`` metres and return the retained vertices with their original numbers.

    Geometries in ``targets`` must be in degrees, and neighbours must share their border vertices.
    """

    @arrow_udf("array<array<double>>")
    def simplify_udf(arcs: pa.Array, min_inner: pa.Array) -> pa.Array:
        return _simplify_arcs(arcs, min_inner.to_numpy(), tolerance)

    outlines = targets.select("target_id", "geometry")
    rings = explode_rings(outlines)
    vertices = explode_vertices(outlines)
    split_points = (
        vertices.join(_find_anchor_vertices(rings), ["x", "y"], "left_semi")
        .groupBy(*RING_KEY)
        .agg(sort_array(collect_list("vertex_no")).alias("cuts"))
    )
    retained_vertices = (
        rings.join(split_points, RING_KEY)
        .selectExpr(f"{_ARCS_SQL} AS arcs")
        .selectExpr(f"inline({_ARCS_WITH_MIN_VERTICES_SQL})")
        .groupBy("arc")
        .agg(F.max("min_inner").alias("min_inner"))
        .select(explode_outer(simplify_udf("arc", "min_inner")).alias("spot"))
        .selectExpr("spot[0] AS x", "spot[1] AS y")
    )
    return vertices.join(retained_vertices, ["x", "y"], "left_semi")
