"""Square tiles on an integer lattice, used to split polygon boundaries exactly and reassemble them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, floor, lit, log2, when

from rezone.functions.edges import Edges, polygon_edges
from rezone.operators.spatial.faces import OUTSIDE_FACE
from rezone.operators.spatial.tiles import explode_polygons_with_bounds, rms_extent
from rezone.runtime import materialize, estimate_num_tasks

ZONES_PER_TILE_SIDE = 6
VERTICES_PER_TILE = 50_000

TILE_KEY = ["vintage", "west", "south", "size"]
ADJACENCY_SCHEMA = "vintage int, face bigint, across bigint, length double, area double, sides array<bigint>"

# Bits per field in a face id, which packs the tile column, the tile row and the face's index within the tile.
_ID_BITS = 21


def _count_edges_in_tiles(
    rings: pa.Array, west: pa.Array, south: pa.Array, size: pa.Array
) -> pa.Array:
    """Count the edges of each polygon that intersect its tile. Edges longer than the tile count fractionally."""
    edges = polygon_edges(pa.chunked_array([rings]))
    left, bottom, tile_size = (
        column.to_numpy()[edges.polygon] for column in (west, south, size)
    )
    dx, dy = edges.x2 - edges.x1, edges.y2 - edges.y1
    offset_x = 2 * left + tile_size - edges.x1 - edges.x2
    offset_y = 2 * bottom + tile_size - edges.y1 - edges.y2
    intersects = (abs(offset_x) <= abs(dx) + tile_size) & (
        abs(offset_y) <= abs(dy) + tile_size
    )
    intersects &= abs(dx * offset_y - dy * offset_x) <= tile_size * (abs(dx) + abs(dy))
    weights = intersects * tile_size / np.maximum(np.hypot(dx, dy), tile_size)
    return pa.array(np.bincount(edges.polygon, weights, len(rings)), pa.float64())


def _split_into_quadrants(tiled: DataFrame) -> DataFrame:
    """Replicate each row for the four quadrants of its tile."""
    return tiled.selectExpr(
        "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (east, north)"
    ).selectExpr(
        "* EXCEPT (west, south, size, east, north)",
        "west + east * size DIV 2 AS west",
        "south + north * size DIV 2 AS south",
        "size DIV 2 AS size",
    )


@dataclass(frozen=True)
class Tile:
    """A single tile being processed by a task. Its origin and size are in lattice units."""

    lattice: Lattice
    vintage: int
    west: int
    south: int
    size: int

    @property
    def _corner(self) -> np.ndarray:
        return np.array([self.west, self.south, self.west, self.south])

    def ends_of(self, edges: Edges) -> np.ndarray:
        """Convert edges in metres to rows of x1, y1, x2, y2 in integer lattice units relative to the tile's origin."""
        return (
            np.rint(self.lattice.units_per_metre * np.column_stack(edges[2:])).astype(
                np.int64
            )
            - self._corner
        )

    def contacts(
        self,
        sides: np.ndarray,
        face: np.ndarray,
        across: np.ndarray,
        **labels: pa.Array,
    ) -> pa.Table:
        """Group half-edges into one ``ADJACENCY_SCHEMA`` row per (``face``, ``across``) pair.

        ``labels`` are taken from the first half-edge of each group. Each half-edge on the tile boundary gets its
        own row, with a null ``across``.
        """
        order = np.lexsort((across, face))
        sides = sides[order] + self._corner
        face = face[order]
        across = across[order]
        is_group_start = (np.diff(face, prepend=-1) != 0) | (
            np.diff(across, prepend=-1) != 0
        )
        group_starts = np.flatnonzero(is_group_start | (across == OUTSIDE_FACE))
        x1, y1, x2, y2 = sides.T / self.lattice.units_per_metre
        if face.max() >> _ID_BITS:
            raise ValueError(
                f"Too many outlines of {self.vintage} cross near {x1[0]:.0f}, {y1[0]:.0f}."
            )
        min_tile_size = self.lattice.min_tile_size
        base_id = (
            (self.west // min_tile_size << _ID_BITS) + self.south // min_tile_size
        ) << _ID_BITS
        columns = {
            "vintage": np.full(len(group_starts), self.vintage, np.int32),
            "face": base_id + face[group_starts],
            "across": pa.array(
                base_id + across[group_starts],
                mask=across[group_starts] == OUTSIDE_FACE,
            ),
            "length": np.add.reduceat(np.hypot(x2 - x1, y2 - y1), group_starts),
            "area": np.add.reduceat(
                (sides[:, 0] - sides[:, 2]) * (y1 + y2) / 2, group_starts
            )
            / self.lattice.units_per_metre,
            "sides": pa.ListArray.from_arrays(
                4 * np.append(group_starts, len(sides)).astype(np.int32), sides.ravel()
            ),
        }
        return pa.table(
            columns
            | {
                name: values.take(order[group_starts])
                for name, values in labels.items()
            }
        )


@dataclass(frozen=True)
class Lattice:
    """A fixed-precision coordinate grid. Tile sizes are powers of two in its units, starting at ``min_tile_size``."""

    units_per_metre: int
    min_tile_size: int

    def tile(self, key: tuple) -> Tile:
        """Build the tile for a group of rows from its ``TILE_KEY`` values."""
        return Tile(self, *(part.as_py() for part in key))

    def tile_size(self, polygons: DataFrame) -> int:
        """Choose a tile size that spans a few of the given polygons."""
        extent = (
            ZONES_PER_TILE_SIDE
            * self.units_per_metre
            * polygons.agg(rms_extent()).first()[0]
        )
        return 2 ** round(math.log2(max(extent, self.min_tile_size)))

    def _reach(self, axis: str) -> tuple[str, str]:
        """Return SQL expressions for a polygon's lower and upper bounds along an axis, padded to allow for rounding."""
        return (
            f"({self.units_per_metre} * min_{axis} - 2)",
            f"({self.units_per_metre} * max_{axis} + 2)",
        )

    def _on_tiles(self, polygons: DataFrame, sizes: list[int]) -> DataFrame:
        def tile_origins_sql(axis: str) -> str:
            low, high = self._reach(axis)
            return f"explode(sequence(floor({low} / size) * size, floor({high} / size) * size, size))"

        with_size = polygons.withColumn(
            "size", explode(lit(sizes).cast("array<bigint>"))
        )
        return with_size.selectExpr("*", f"{tile_origins_sql('x')} AS west").selectExpr(
            "*", f"{tile_origins_sql('y')} AS south"
        )

    def _crowded(
        self, tiled: DataFrame, max_vertices: int, max_crossings: int
    ) -> DataFrame:
        """Find dense tiles: those with too many vertices in small polygons or too many estimated edge crossings.

        Polygons are bucketed by approximate size and location. Within a bucket, an edge is assumed to cross every
        other polygon's boundary about once.
        """
        units = self.units_per_metre
        extent = expr("greatest(max_x - min_x, max_y - min_y, 1)")
        scale = F.pow(2, floor(log2(extent)))
        bucket_key = [
            scale,
            *(floor(expr(f"min_{axis} + max_{axis}") / scale) for axis in "xy"),
        ]
        tile_in_metres = (col(name) / units for name in ("west", "south", "size"))
        return (
            tiled.where(col("size") > self.min_tile_size)
            .withColumn(
                "edges",
                arrow_udf(_count_edges_in_tiles, "double")("rings", *tile_in_metres),
            )
            .groupBy(*TILE_KEY, *bucket_key)
            .agg(
                F.sum(when(units * extent < col("size") / 2, col("vertices"))).alias(
                    "vertices"
                ),
                expr("(count_if(edges > 0) - 1) * sum(edges) / 2 AS crossings"),
            )
            .groupBy(*TILE_KEY)
            .agg(
                expr(
                    f"sum(vertices) > {max_vertices} OR sum(crossings) > {max_crossings} AS is_crowded"
                )
            )
            .where("is_crowded")
            .select(*TILE_KEY)
        )

    def _pins(self, split_tiles: DataFrame, sizes: list[int]) -> DataFrame:
        """Build zero-extent marker polygons so that a larger tile splits its boundary where two adjacent quadrants meet."""
        units = self.units_per_metre
        midpoints = split_tiles.selectExpr(
            "*", "stack(4, 1, 0, 0, 1, 2, 1, 1, 2) AS (east, north)"
        )
        midpoint_sql = f"array((west + east * size / 2) / {units}, (south + north * size / 2) / {units})"
        markers = explode_polygons_with_bounds(
            midpoints.selectExpr(
                "vintage", f"array(array(array_repeat({midpoint_sql}, 2))) AS geometry"
            )
        )
        quadrant_markers = self._on_tiles(markers, sizes[1:]).join(
            _split_into_quadrants(split_tiles), TILE_KEY, "left_semi"
        )
        return (
            self._on_tiles(markers, sizes[:1])
            .unionByName(quadrant_markers)
            .join(split_tiles, TILE_KEY, "left_anti")
        )

    def on_bounded_tiles(
        self, polygons: DataFrame, size: int, max_vertices: int, max_crossings: int
    ) -> DataFrame:
        """Assign polygons to tiles, repeatedly splitting dense tiles into quadrants.

        Each iteration reads only the tiles produced by the previous split.
        """
        (left, right), (bottom, top) = self._reach("x"), self._reach("y")
        touches_tile = f"{left} <= west + size AND {right} >= west AND {bottom} <= south + size AND {top} >= south"
        tiled = self._on_tiles(polygons, [size])
        leaves_by_level = []
        splits_by_level = []
        while not (
            dense_tiles := materialize(
                self._crowded(tiled, max_vertices, max_crossings)
            )
        ).isEmpty():
            splits_by_level.append(dense_tiles)
            leaves_by_level.append(tiled.join(dense_tiles, TILE_KEY, "left_anti"))
            tiled = materialize(
                _split_into_quadrants(
                    tiled.join(dense_tiles, TILE_KEY, "left_semi")
                ).where(touches_tile)
            )
        if not splits_by_level:
            return tiled
        sizes = [size >> level for level in range(len(splits_by_level) + 1)]
        split_tiles = materialize(
            reduce(DataFrame.union, splits_by_level).hint("rebalance")
        )
        markers = self._pins(split_tiles, sizes)
        combined = reduce(DataFrame.unionByName, leaves_by_level, tiled).unionByName(
            markers, allowMissingColumns=True
        )
        # Even small inputs can be expensive to process here, so data size alone must not determine the partition count.
        return combined.repartition(
            max(estimate_num_tasks(polygons), split_tiles.count()), *TILE_KEY
        )


CENTIMETRE_LATTICE = Lattice(units_per_metre=100, min_tile_size=1_024)
MILLIMETRE_LATTICE = Lattice(units_per_metre=1_000, min_tile_size=8_192)


def match_tile_boundaries(adjacency: DataFrame, label: str) -> DataFrame:
    """Join each half-edge on a tile boundary to its twin in the adjacent tile.

    Returns the twin's face as ``across`` and its ``label`` as ``opposite``. Both are null if there is no match.
    """
    boundary_edges = adjacency.where("across IS NULL").drop("across")
    reversed_edges = boundary_edges.selectExpr(
        "vintage",
        "array(sides[2], sides[3], sides[0], sides[1]) AS sides",
        "face AS across",
        f"{label} AS opposite",
    )
    return materialize(
        boundary_edges.join(reversed_edges, ["vintage", "sides"], "left")
    )
