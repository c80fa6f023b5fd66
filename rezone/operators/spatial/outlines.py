"""Explode zone geometries into polygons, rings, vertices and edges, and run topology checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from rezone.functions.geometry import cell_range_sql, length_sql, polygon_area_sql
from rezone.functions.projection import UTM_32N_SRID, reproject, with_metres

# The edges of a ring, numbered from 1.
_EDGES_SQL = """transform(
    slice(ring, 2, size(ring)),
    (spot, i) -> (i + 1 AS edge_no, ring[i][0] AS x1, ring[i][1] AS y1, spot[0] AS x2, spot[1] AS y2))"""

# Rounding tolerance as a fraction of the cell size. An edge this close to a cell is also assigned to it.
_CELL_MARGIN = 0.001

# True if edges a and b properly intersect: each has its endpoints strictly on opposite sides of the other's line.
_EDGES_CROSS_SQL = """
        sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
      * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
    AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
      * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0"""


def _explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    # With a plain posexplode, Spark would re-evaluate a computed array to check whether it is empty.
    return (
        df.selectExpr(
            f"* EXCEPT ({array_col})",
            f"posexplode_outer({array_col}) AS ({position_col}, {element_col})",
        )
        .where(f"{position_col} IS NOT NULL")
        .withColumn(position_col, col(position_col) + 1)
    )


def explode_polygons(zones: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per polygon, with ``polygon_no`` and its ``rings``."""
    return _explode_with_position(zones, "geometry", "polygon_no", "rings")


def explode_rings(zones: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per ``ring``, with ``polygon_no`` and ``ring_no``."""
    return _explode_with_position(explode_polygons(zones), "rings", "ring_no", "ring")


def explode_vertices(zones: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per vertex, with ``x``, ``y`` and its ``vertex_no`` in the ring."""
    vertices = _explode_with_position(
        explode_rings(zones), "ring", "vertex_no", "vertex"
    )
    return vertices.selectExpr("* EXCEPT (vertex)", "vertex[0] AS x", "vertex[1] AS y")


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per edge of non-zero length, from ``x1``, ``y1`` to ``x2``, ``y2``."""
    return rings.selectExpr("* EXCEPT (ring)", f"inline({_EDGES_SQL})").where(
        "x1 != x2 OR y1 != y2"
    )


def explode_edges_to_cells(edges: DataFrame, cell_size: str | float) -> DataFrame:
    """Explode each edge into one row per grid cell (``cell_x``, ``cell_y``) that it intersects.

    The cell count grows linearly with edge length, whereas using the bounding box would be quadratic.
    """

    def interpolate_y_sql(grid_x_sql: str, vertical_fallback: int) -> str:
        fraction_sql = f"coalesce(try_divide(({grid_x_sql}) * {cell_size} - x1, x2 - x1), {vertical_fallback})"
        return f"y1 + least(greatest({fraction_sql}, 0), 1) * (y2 - y1)"

    margin = f"{_CELL_MARGIN}D * {cell_size}"
    x_range_sql = cell_range_sql("least(x1, x2)", "greatest(x1, x2)", cell_size)
    y_range_sql = cell_range_sql(
        f"least(west_y, east_y) - {margin}",
        f"greatest(west_y, east_y) + {margin}",
        cell_size,
    )
    return (
        edges.selectExpr("*", f"explode({x_range_sql}) AS cell_x")
        .withColumn(
            "west_y",
            expr(interpolate_y_sql(f"cell_x - {_CELL_MARGIN}D", vertical_fallback=0)),
        )
        .withColumn(
            "east_y",
            expr(
                interpolate_y_sql(f"cell_x + 1 + {_CELL_MARGIN}D", vertical_fallback=1)
            ),
        )
        .selectExpr("* EXCEPT (west_y, east_y)", f"explode({y_range_sql}) AS cell_y")
    )


def find_slivers(zones: DataFrame, min_area: float) -> DataFrame:
    """Return polygons below ``min_area`` square metres, with ``polygon_no``, ``area`` and ``only_polygon``."""
    return (
        explode_polygons(
            reproject(zones.selectExpr("*", "size(geometry) = 1 AS only_polygon"))
        )
        .selectExpr("* EXCEPT (rings)", f"{polygon_area_sql('rings')} AS area")
        .where(col("area") < min_area)
    )


def find_self_intersections(zones: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return self-intersecting rings, with their number of ``crossings`` and the ``first_edge`` involved.

    Only edges that share a grid cell are compared. Each ring has its own grid, with a cell size close
    to its mean edge length.
    """
    ring_key = [*key_cols, "polygon_no", "ring_no"]
    mean_edge_length = expr(f"{length_sql('ring')} / size(ring)")
    rings = explode_rings(zones.select(*key_cols, "geometry")).withColumn(
        "cell_size", mean_edge_length
    )
    edges = explode_edges_to_cells(explode_edges(rings), "cell_size")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could wrongly broadcast.
    return (
        edges.alias("a")
        .join(edges.alias("b").hint("merge"), [*ring_key, "cell_x", "cell_y"])
        .where(f"a.edge_no < b.edge_no AND {_EDGES_CROSS_SQL}")
        .groupBy(*ring_key)
        .agg(
            count_distinct("a.edge_no", "b.edge_no").alias("crossings"),
            F.min("a.edge_no").alias("first_edge"),
        )
    )


def find_shared_borders(targets: DataFrame) -> DataFrame:
    """Return pairs of target zones that share edges, lower id first, with the border length in metres.

    Adjacent zones have identical vertices along their border, so this is a self-join on edge endpoints.
    Zones do not overlap, so an edge belongs to at most two of them.
    """
    edges = explode_edges(
        explode_rings(targets.select("target_id", "srid", "geometry"))
    ).selectExpr(
        "target_id",
        "srid",
        "least(x1, x2) AS from_x",
        "if((x1, y1) < (x2, y2), y1, y2) AS from_y",
        "greatest(x1, x2) AS to_x",
        "if((x1, y1) < (x2, y2), y2, y1) AS to_y",
    )
    neighbour_edges = edges.withColumnRenamed("target_id", "neighbour_id").hint("merge")
    edge_length_sql = f"if(srid = {UTM_32N_SRID}, hypot(to_x - from_x, to_y - from_y), hypot(x2 - x1, y2 - y1))"
    return (
        edges.join(neighbour_edges, ["srid", "from_x", "from_y", "to_x", "to_y"])
        .where("target_id < neighbour_id")
        .distinct()
        .transform(with_metres, ("from_x", "from_y"), ("x1", "y1"))
        .transform(with_metres, ("to_x", "to_y"), ("x2", "y2"))
        .groupBy("target_id", "neighbour_id")
        .agg(
            count("*").alias("edges"),
            F.sum(expr(edge_length_sql)).alias("border_length"),
        )
    )
