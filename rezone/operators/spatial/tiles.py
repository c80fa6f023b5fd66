"""Partition space into square tiles, so that a spatial join can run as an equi-join on the tile key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from rezone.functions.geometry import cell_range_sql
from rezone.runtime import broadcast_if_small, materialize

# Whether a polygon's flattened outer ring has more than one vertex.
HAS_EDGES_SQL = "size(get(rings, 0)) > 2"

# A dense tile is split into this many subtiles per side. A power of two keeps tile boundaries exact.
SUBTILES_PER_SIDE = 4
MAX_SPLITS = 8

MAX_BROADCAST_BYTES = 8 * 2**20


def tile_key_sql(column_sql: str, row_sql: str) -> str:
    """Return SQL that packs a tile's column and row indices into a single key."""
    return f"shiftleft({column_sql}, 32) + {row_sql}"


def with_bounds(df: DataFrame, positions_sql: str) -> DataFrame:
    """Add the bounding box (``min_x``, ``min_y``, ``max_x``, ``max_y``) of an array of positions; null if empty."""
    with_coords = df.selectExpr(
        "*",
        f"transform({positions_sql}, spot -> spot[0]) AS xs",
        f"transform({positions_sql}, spot -> spot[1]) AS ys",
    )
    return with_coords.selectExpr(
        "* EXCEPT (xs, ys)",
        "array_min(xs) AS min_x",
        "array_min(ys) AS min_y",
        "array_max(xs) AS max_x",
        "array_max(ys) AS max_y",
    )


def explode_polygons_with_bounds(zones: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per polygon with its ``rings`` and bounds, or one row of nulls if it has none.

    Each ring is flattened to an array of interleaved x and y, which takes less than half the space of
    nested positions. ``vertices`` is the vertex count across all rings.
    """
    polygons = with_bounds(
        zones.selectExpr("* EXCEPT (geometry)", "explode_outer(geometry) AS rings"),
        "get(rings, 0)",
    )
    return polygons.selectExpr(
        "* EXCEPT (rings)",
        "aggregate(rings, 0, (total, ring) -> total + size(ring)) AS vertices",
        "transform(rings, ring -> flatten(ring)) AS rings",
    )


def rms_extent() -> Column:
    """Return an aggregate for the root mean square of each bounding box's longer side; 0 if there are none.

    On a grid with cells of about this size, each polygon intersects a few cells on average, regardless
    of the distribution of polygon sizes.
    """
    return expr(
        "coalesce(sqrt(avg(pow(greatest(max_x - min_x, max_y - min_y), 2))), 0)"
    )


def with_tile(df: DataFrame, column_sql: str, row_sql: str, size: float) -> DataFrame:
    """Add the ``tile`` key along with ``tile_column``, ``tile_row`` and ``tile_size``."""
    tiled = df.selectExpr("*", f"{column_sql} AS tile_column").selectExpr(
        "*", f"{row_sql} AS tile_row"
    )
    return tiled.selectExpr(
        "*",
        f"double({size}) AS tile_size",
        f"{tile_key_sql('tile_column', 'tile_row')} AS tile",
    )


def explode_to_tiles(polygons: DataFrame, size: float) -> DataFrame:
    """Explode each polygon into one row per tile that its bounding box intersects."""
    column_sql, row_sql = (
        f"explode({cell_range_sql(f'min_{axis}', f'max_{axis}', size)})"
        for axis in "xy"
    )
    return with_tile(polygons.where(HAS_EDGES_SQL), column_sql, row_sql, size)


def _explode_to_subtiles(df: DataFrame) -> DataFrame:
    """Reassign each row from its tile to the subtiles that its bounding box intersects."""
    subtiles = df.withColumn("tile_size", col("tile_size") / SUBTILES_PER_SIDE)
    for axis, index_col in (("x", "tile_column"), ("y", "tile_row")):
        first_sql = f"greatest(floor(min_{axis} / tile_size), {index_col} * {SUBTILES_PER_SIDE})"
        last_sql = f"least(floor(max_{axis} / tile_size), ({index_col} + 1) * {SUBTILES_PER_SIDE} - 1)"
        subtiles = subtiles.withColumn(
            index_col, expr(f"explode(sequence({first_sql}, {last_sql}))")
        )
    return subtiles.withColumn("tile", xxhash64("tile_size", "tile_column", "tile_row"))


def split_dense_tiles(
    polygons: DataFrame, other_df: DataFrame, max_vertices: int
) -> list[DataFrame]:
    """Subdivide tiles identically on both sides of a join while their small polygons exceed ``max_vertices`` in total.

    This limits skew in dense cities, as rows only join with nearby rows. Polygons larger than a subtile cannot
    be separated by splitting, so they are not counted. Each pass reads only the tiles split by the previous one.
    """
    pending = [polygons, other_df]
    completed: list[list[DataFrame]] = [[] for _ in pending]
    for _ in range(MAX_SPLITS):
        small_polygons = pending[0].where(
            f"greatest(max_x - min_x, max_y - min_y) < tile_size / {SUBTILES_PER_SIDE}"
        )
        counts = small_polygons.groupBy("tile").agg(F.sum("vertices").alias("load"))
        dense_tiles = broadcast_if_small(
            counts.where(col("load") > max_vertices).select("tile"), MAX_BROADCAST_BYTES
        )
        if dense_tiles.isEmpty():
            break
        for parts, df in zip(completed, pending):
            parts.append(df.join(dense_tiles, "tile", "left_anti"))
        pending = [
            materialize(_explode_to_subtiles(df.join(dense_tiles, "tile", "left_semi")))
            for df in pending
        ]
    return [
        reduce(DataFrame.unionByName, parts, df)
        for parts, df in zip(completed, pending)
    ]
