"""Aggregate each zone's population by distance to its border."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from rezone.functions.edges import Edges, polygon_edges, squared_edge_distances
from rezone.functions.projection import UTM_32N_SRID, to_metres
from rezone.operators.spatial.copies import deduplicate_polygons
from rezone.operators.spatial.overlay import TiledZones
from rezone.operators.spatial.ray_casting import PointBlock

# Long rings are searched in chunks of this many edges. A point skips chunks whose bounding box is too far away.
EDGES_PER_CHUNK = 48


def _project_to_metres(edges: Edges, srids: np.ndarray) -> Edges:
    endpoints = np.stack([edges.x1, edges.y1, edges.x2, edges.y2])
    in_degrees = srids[edges.polygon] != UTM_32N_SRID
    endpoints[:, in_degrees] = *to_metres(*endpoints[:2, in_degrees]), *to_metres(
        *endpoints[2:, in_degrees]
    )
    return Edges(edges.polygon, edges.ring, *endpoints)


def _compute_nearest_edge_distances(
    x: np.ndarray, y: np.ndarray, edges: Edges
) -> np.ndarray:
    """Return the distance from each point to the nearest edge."""
    chunks = [
        edges.take(slice(start, start + EDGES_PER_CHUNK))
        for start in range(0, len(edges.x1), EDGES_PER_CHUNK)
    ]
    min_sq_dist = np.full(len(x), np.inf)
    for chunk in chunks:
        np.minimum(
            min_sq_dist,
            (x - chunk.x1[0]) ** 2 + (y - chunk.y1[0]) ** 2,
            out=min_sq_dist,
        )
    for chunk in chunks:
        west, south, east, north = chunk.bounds()
        candidates = np.flatnonzero(
            (x - x.clip(west, east)) ** 2 + (y - y.clip(south, north)) ** 2
            < min_sq_dist
        )
        x1, y1, x2, y2 = (
            coord[:, None] for coord in (chunk.x1, chunk.y1, chunk.x2, chunk.y2)
        )
        min_sq_dist[candidates] = np.minimum(
            min_sq_dist[candidates],
            squared_edge_distances(
                x[candidates] - x1, y[candidates] - y1, x2 - x1, y2 - y1
            ).min(axis=0),
        )
    return np.sqrt(min_sq_dist)


def _sum_population_within_limits(
    points: pa.Table, polygons: pa.Table, limits: Sequence[float]
) -> np.ndarray:
    """Sum the population inside each polygon that is within each distance limit of its border, inclusive."""
    totals = np.zeros((polygons.num_rows, len(limits)), np.int64)
    if not points.num_rows or not polygons.num_rows:
        return totals

    block = PointBlock(points)
    population = points["population"].to_numpy()
    edges = polygon_edges(polygons["rings"])
    srids = polygons["srid"].to_numpy()
    borders, (x, y) = _project_to_metres(edges, srids), block.coordinates(UTM_32N_SRID)
    for polygon, point in block.contained(edges, srids):
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(polygon, prepend=-1)), len(polygon)]
        ):
            polygon_idx = polygon[start]
            contained = point[start:stop]
            distance = _compute_nearest_edge_distances(
                x[contained],
                y[contained],
                borders.of_polygons(polygon_idx, polygon_idx),
            )
            totals[polygon_idx] += population[contained] @ (distance[:, None] <= limits)
    return totals


def compute_population_near_borders(
    points: DataFrame, zones: TiledZones, limits: Sequence[int]
) -> DataFrame:
    """Return the ``population`` of each populated ``zone_id`` and the count ``within_<limit>`` metres of its border.

    Zones are evaluated independently, so a point inside several zones counts towards each of them.
    """
    sum_columns = ["population", *(f"within_{limit}" for limit in limits)]

    def sum_block_population(points_in_block: pa.Table, polygons: pa.Table) -> pa.Table:
        polygons = deduplicate_polygons(polygons)
        totals = _sum_population_within_limits(
            points_in_block, polygons, [np.inf, *limits]
        )
        return pa.table([polygons["stands_for"], *totals.T], ["zone_ids", *sum_columns])

    partial_sums = zones.blocks_with(points).apply(
        sum_block_population,
        f"zone_ids array<bigint>, {', '.join(f'{name} bigint' for name in sum_columns)}",
        left=["lon", "lat", "population"],
        right=["layer", "zone_id", "srid", "rings"],
    )
    return (
        partial_sums.where("population > 0")
        .withColumn("zone_id", explode("zone_ids"))
        .groupBy("zone_id")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
