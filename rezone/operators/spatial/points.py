"""Validate and sample census points, and assign them to grid cells and nearest target zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from rezone.functions.geometry import cell_range_sql
from rezone.functions.projection import reproject, with_metres
from rezone.operators.spatial.outlines import (
    explode_edges_to_cells,
    explode_edges,
    explode_rings,
)

# Coordinates outside this bounding box are data errors, such as zeros or swapped lon/lat.
IN_RANGE_SQL = "lon BETWEEN -20 AND 40 AND lat BETWEEN 5 AND 80"

POINT_STATUS_SQL = f"""CASE
    WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
    WHEN NOT ({IN_RANGE_SQL}) THEN 'out_of_range'
    WHEN population IS NULL OR population < 0 THEN 'withheld'
    WHEN population = 0 THEN 'empty'
    ELSE 'usable'
END"""

# Distances that differ by no more than this many metres count as equal.
DISTANCE_TIE_TOLERANCE = 0.001


def filter_usable_points(points: DataFrame) -> DataFrame:
    """Keep points with in-range coordinates and a positive population. The filter is pushed down to the scan."""
    return points.where(f"{IN_RANGE_SQL} AND population > 0")


def sample_points(points: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample about ``fraction`` of the points by hashing ``point_id``, independently of partitioning."""
    return points.where(xxhash64("point_id", lit(seed)) / 2.0**64 + 0.5 < fraction)


def with_grid_cell(points: DataFrame, cell_size: int) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, the point's cell in a grid with a resolution of ``cell_size`` metres."""
    return with_metres(points).selectExpr(
        "*", f"floor(x / {cell_size}) AS cell_x", f"floor(y / {cell_size}) AS cell_y"
    )


def with_nearest_target(
    points: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Add the ``target_id`` with the nearest border and its ``distance``, both null beyond ``max_distance`` metres.

    Each point is joined only to edges in the four grid cells within its search radius. Ties are broken
    by lowest id. Input rows must be unique, which including ``point_id`` guarantees.
    """
    point_cols = [name for name in points.columns if name not in ("lon", "lat")]
    edges = explode_edges(
        explode_rings(reproject(targets.select("target_id", "srid", "geometry")))
    )
    search_radius = max_distance + DISTANCE_TIE_TOLERANCE
    cell_size = 2 * max_distance
    x_range_sql, y_range_sql = (
        cell_range_sql(
            f"{axis} - {search_radius}", f"{axis} + {search_radius}", cell_size
        )
        for axis in "xy"
    )
    projection_sql = "((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / (pow(x2 - x1, 2) + pow(y2 - y1, 2))"
    distances = (
        with_metres(points)
        .selectExpr("*", f"explode_outer({x_range_sql}) AS cell_x")
        .selectExpr("*", f"explode_outer({y_range_sql}) AS cell_y")
        .join(
            explode_edges_to_cells(edges, cell_size).hint("merge"),
            ["cell_x", "cell_y"],
            "left",
        )
        .selectExpr("*", f"least(greatest({projection_sql}, 0), 1) AS along")
        .groupBy(*point_cols, "target_id")
        .agg(
            expr(
                "min(hypot(x - x1 - along * (x2 - x1), y - y1 - along * (y2 - y1))) AS distance"
            )
        )
        .withColumn("shortest", F.min("distance").over(Window.partitionBy(*point_cols)))
    )
    is_nearest_sql = f"shortest <= {max_distance} AND distance <= shortest + {DISTANCE_TIE_TOLERANCE}"
    return distances.groupBy(*point_cols).agg(
        expr(f"min(target_id) FILTER (WHERE {is_nearest_sql}) AS target_id"),
        expr(f"min(distance) FILTER (WHERE {is_nearest_sql}) AS distance"),
    )
