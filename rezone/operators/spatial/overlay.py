"""Spatial join of census points against any number of boundary layers in a single pass.

Both boundaries and points grow with the dataset, so neither side is broadcast. Space is partitioned
into square tiles a few zones wide. Each point is assigned to one tile, and each polygon is replicated
to every tile its bounding box intersects. Dense tiles are subdivided, and any remaining skew is handled
by splitting them into blocks. A point is matched against all layers in the same block, so the points
are shuffled once regardless of the number of vintages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, collect_set, expr

from rezone.functions.edges import polygon_edges
from rezone.functions.projection import bounds_in_degrees
from rezone.operators.blocks import CogroupBlocks, CogroupSide, divide_into_blocks
from rezone.operators.spatial.copies import deduplicate_polygons
from rezone.operators.spatial.ray_casting import PointBlock
from rezone.operators.spatial.tiles import (
    explode_polygons_with_bounds,
    with_tile,
    split_dense_tiles,
    explode_to_tiles,
    rms_extent,
)
from rezone.runtime import materialize

# Source layers use their vintage as the layer id. Current boundaries use negative ids to avoid collisions.
TARGET_LAYER = -1
WEST_LAYER = -2
VARIANT_TARGET_LAYER = -3
VARIANT_WEST_LAYER = -4

POINTS_PER_BLOCK = 50_000
VERTICES_PER_BLOCK = 1_000_000

# Tiles are sized for about this many vertices, with their width clamped to a range measured in zones.
VERTICES_PER_TILE = 200_000
ZONES_PER_TILE_SIDE = (0.5, 4)
MIN_TILE_DEGREES = 1e-3


@dataclass(frozen=True)
class TiledZones:
    """Zone polygons partitioned into tiles of ``tile_size`` degrees, with block size limits.

    ``layers`` is sorted in ascending order. ``fields`` are the zone columns attached to matching points.
    """

    polygons: DataFrame
    fields: list[str]
    layers: list[int]
    tile_size: float
    points_per_block: int = POINTS_PER_BLOCK
    vertices_per_block: int = VERTICES_PER_BLOCK

    def blocks_with(self, points: DataFrame) -> CogroupBlocks:
        """Cogroup points and polygons by tile. ``points`` must have ``point_id``, ``lon`` and ``lat``."""
        tile_size = self.tile_size
        points = with_tile(
            points,
            f"floor(lon / {tile_size}D)",
            f"floor(lat / {tile_size}D)",
            tile_size,
        )

        def build_blocks(polygons: DataFrame, tiled_points: DataFrame) -> CogroupBlocks:
            left = CogroupSide(tiled_points, "point_id", self.points_per_block)
            return divide_into_blocks(
                left,
                CogroupSide(polygons, "zone_id", self.vertices_per_block, "vertices"),
                "tile",
            )

        blocks = build_blocks(self.polygons, points)
        if not blocks.right_is_split:
            return blocks
        # Duplicate polygons do not affect the result, so deduplicating is only worth a shuffle if a tile is too dense.
        points_with_bounds = points.selectExpr(
            "*", "lon AS min_x", "lon AS max_x", "lat AS min_y", "lat AS max_y"
        )
        return build_blocks(
            *split_dense_tiles(
                materialize(self.polygons.distinct()),
                points_with_bounds,
                self.vertices_per_block,
            )
        )

    def zone_in(self, layer: int) -> Column:
        """Return the id of the zone in ``layer`` that contains a located point, or null if there is none."""
        return expr(
            f"zones[{self.layers.index(layer)}].zone_id"
            if layer in self.layers
            else "bigint(NULL)"
        )


def build_source_layers(sources: DataFrame) -> DataFrame:
    """Convert the source zones into one layer per vintage."""
    return sources.selectExpr(
        "vintage AS layer", "source_id AS zone_id", "srid", "geometry"
    )


def build_target_layer(
    targets: DataFrame, *attributes: str, layer: int = TARGET_LAYER
) -> DataFrame:
    """Convert the target zones into a single layer."""
    return targets.selectExpr(
        f"{layer} AS layer", "target_id AS zone_id", "srid", "geometry", *attributes
    )


def _choose_tile_size(
    zone_extent: float, vertices_per_zone: float, num_layers: int
) -> float:
    """Choose a tile size in degrees that balances polygon replication against block size.

    Larger tiles replicate fewer polygons, but can exceed the block limit when geometries are detailed.
    A tile that is n zones wide intersects about (n + 1)^2 zones per layer.
    """
    zones_per_side = (
        math.sqrt(VERTICES_PER_TILE / max(vertices_per_zone * num_layers, 1)) - 1
    )
    return max(
        zone_extent * float(np.clip(zones_per_side, *ZONES_PER_TILE_SIDE)),
        MIN_TILE_DEGREES,
    )


def tile_zones(layers: DataFrame) -> TiledZones:
    """Partition zones into tiles sized according to their extent and vertex count.

    ``layers`` must have ``layer``, ``zone_id``, ``srid`` and ``geometry``; other columns are zone
    attributes. Zones with a null id match no points, but their layer is still included.
    """
    polygons = materialize(bounds_in_degrees(explode_polygons_with_bounds(layers)))
    extent, avg_vertices, layer_ids = polygons.agg(
        rms_extent(), avg("vertices"), collect_set("layer")
    ).first()
    tile_size = _choose_tile_size(extent, avg_vertices or 0, len(layer_ids))
    fields = [
        name for name in layers.columns if name not in ("layer", "srid", "geometry")
    ]
    return TiledZones(
        explode_to_tiles(polygons.where("zone_id IS NOT NULL"), tile_size),
        fields,
        sorted(layer_ids),
        tile_size,
    )


def _find_containing_zones(
    points: pa.Table, polygons: pa.Table, layers: list[int]
) -> np.ndarray:
    """Return the row index of the first containing zone and the match count for each point and layer.

    ``polygons`` must be sorted by layer and zone id; a zone is identified by its first row. A slot
    indexes one (point, layer) pair. Matches arrive in batches and in zone order, so a slot's
    ``last_zone`` tracks which zones have already been counted.
    """
    num_slots = len(layers) * points.num_rows
    first_zone = np.full(num_slots, polygons.num_rows)
    last_zone = np.full(num_slots, -1)
    match_counts = np.zeros(num_slots, np.int64)
    if points.num_rows and polygons.num_rows:
        polygon_to_layer = np.searchsorted(layers, polygons["layer"].to_numpy())
        is_zone_start = np.r_[
            True,
            (np.diff(polygon_to_layer) != 0)
            | (np.diff(polygons["zone_id"].to_numpy()) != 0),
        ]
        polygon_to_zone = np.flatnonzero(is_zone_start)[np.cumsum(is_zone_start) - 1]
        edges = polygon_edges(polygons["rings"])
        srids = polygons["srid"].to_numpy()
        multiplicity = (
            polygons["stands_for"].combine_chunks().value_lengths().to_numpy()
        )
        for polygon_idx, point_idx in PointBlock(points).contained(edges, srids):
            slot_idx = point_idx * len(layers) + polygon_to_layer[polygon_idx]
            zone_idx = polygon_to_zone[polygon_idx]
            is_new = zone_idx > last_zone[slot_idx]
            slot_idx = slot_idx[is_new]
            zone_idx = zone_idx[is_new]
            np.minimum.at(first_zone, slot_idx, zone_idx)
            np.maximum.at(last_zone, slot_idx, zone_idx)
            # Count each slot's last zone directly. Only the rare earlier matches need a sort to deduplicate.
            match_counts[slot_idx] += multiplicity[last_zone[slot_idx]]
            is_earlier = zone_idx < last_zone[slot_idx]
            earlier_zone, earlier_slot = np.divmod(
                np.unique(zone_idx[is_earlier] * num_slots + slot_idx[is_earlier]),
                num_slots,
            )
            np.add.at(match_counts, earlier_slot, multiplicity[earlier_zone])
    return np.stack([first_zone, match_counts], axis=1, dtype=np.int32).reshape(
        points.num_rows, len(layers), 2
    )


def _aggregate_points_by_zones(
    points: pa.Table, matches: np.ndarray, by: list[str], sums: list[str]
) -> tuple[pa.Table, np.ndarray]:
    """Group points by their zone matches and the ``by`` columns, and sum the ``sums`` columns."""
    match_buffer = pa.py_buffer(matches.tobytes())
    signature = pa.Array.from_buffers(
        pa.binary(matches[0].nbytes), len(matches), [None, match_buffer]
    )
    groups = (
        points.append_column("signature", signature)
        .append_column("row", [np.arange(len(matches))])
        .group_by(["signature", *by], use_threads=False)
        .aggregate([("row", "min"), *((name, "sum") for name in sums)])
    )
    return (
        groups.rename_columns({f"{name}_sum": name for name in sums}),
        matches[groups["row_min"].to_numpy()],
    )


def _locate_points(
    blocks: CogroupBlocks,
    layers: list[int],
    fields: list[str],
    keep: list[str],
    sums: list[str],
) -> DataFrame:
    def join_block(points: pa.Table, polygons: pa.Table) -> pa.Table:
        polygons = deduplicate_polygons(
            polygons.sort_by([("layer", "ascending"), ("zone_id", "ascending")])
        )
        matches = _find_containing_zones(points, polygons, layers)
        if sums and matches.size:
            points, matches = _aggregate_points_by_zones(points, matches, keep, sums)
        zone_idx, match_counts = matches.reshape(-1, 2).T
        zones = polygons.select(fields).take(pa.array(zone_idx, mask=match_counts == 0))
        entries = pa.StructArray.from_arrays(
            [
                np.tile(np.int32(layers), len(matches)),
                *(zones[name].combine_chunks() for name in fields),
                match_counts,
            ],
            ["layer", *fields, "candidates"],
        )
        offsets = np.arange(len(matches) + 1, dtype=np.int32) * len(layers)
        return points.select([*keep, *sums]).append_column(
            "zones", pa.ListArray.from_arrays(offsets, entries)
        )

    entry_type = blocks.right.selectExpr(
        "layer", *fields, "0 AS candidates"
    ).schema.simpleString()
    schema = f"{blocks.left.selectExpr(*keep, *sums).schema.toDDL()}, zones array<{entry_type}>"
    return blocks.apply(
        join_block,
        schema,
        ["lon", "lat", *keep, *sums],
        ["layer", *fields, "srid", "rings"],
    )


def join_points_in_zones(
    points: DataFrame,
    zones: TiledZones,
    keep: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per point, with its ``keep`` columns and a ``zones`` array with one entry per layer.

    Each entry holds the ``layer``, the lowest ``zone_id`` containing the point (null if unmatched), and
    the number of distinct matching zone ids as ``candidates``.

    Pass columns that are only needed as totals in ``sums``. Points in a block with the same zones and
    ``keep`` values are then pre-aggregated into one row, which greatly reduces the output size.
    """
    blocks = zones.blocks_with(points)
    keep = list(keep)
    sums = list(sums)
    if not blocks.right_is_split:
        return _locate_points(blocks, zones.layers, zones.fields, keep, sums)

    # If a tile's polygons are split across blocks, each point gets one partial result per block to merge.
    def merge_entry_sql(i: int) -> str:
        fields_sql = ", ".join(
            f"min_by(zones[{i}].{name}, zones[{i}].zone_id) AS {name}"
            for name in zones.fields
        )
        return f"({zones.layers[i]} AS layer, {fields_sql}, int(sum(zones[{i}].candidates)) AS candidates)"

    point_cols = list(dict.fromkeys(["point_id", *keep, *sums]))
    merged_results = (
        _locate_points(
            blocks.where("is_partial"), zones.layers, zones.fields, point_cols, []
        )
        .groupBy(*point_cols)
        .agg(
            expr(
                f"array({', '.join(map(merge_entry_sql, range(len(zones.layers))))}) AS zones"
            )
        )
    )
    unsplit_results = _locate_points(
        blocks.where("NOT is_partial"), zones.layers, zones.fields, keep, sums
    )
    return unsplit_results.union(merged_results.select(unsplit_results.columns))


def with_target_id(
    points: DataFrame,
    zones: TiledZones,
    keep: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`join_points_in_zones` and add ``target_id``, which is null outside the target zones."""
    return join_points_in_zones(points, zones, keep, sums).withColumn(
        "target_id", zones.zone_in(TARGET_LAYER)
    )


def explode_vintages(located: DataFrame) -> DataFrame:
    """Explode ``zones`` into one row per point and ``vintage``, with a nullable ``source_id`` and ``candidates``."""
    return located.selectExpr(
        "*", "inline(zones) AS (vintage, source_id, candidates)"
    ).where("vintage >= 0")
