"""Split boundary layers into regions: connected areas assigned to a single feature, or to none.

Each tile is subdivided into faces by the polygon boundaries that cross it. As with census points, a face
is assigned to the lowest zone id that covers it. Adjacent faces of the same feature form a region, even
across tiles. Regions are stored as border segments, so no region has to fit in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rezone.functions.edges import polygon_edges
from rezone.operators.components import connected_components, label_components
from rezone.operators.spatial.faces import NO_POLYGON, OUTSIDE_FACE, trace_faces
from rezone.operators.spatial.lattice import (
    CENTIMETRE_LATTICE,
    ADJACENCY_SCHEMA,
    TILE_KEY,
    VERTICES_PER_TILE,
    match_tile_boundaries,
)
from rezone.operators.spatial.tiles import HAS_EDGES_SQL, explode_polygons_with_bounds
from rezone.runtime import materialize

# Most of these intersections are covered by a higher-priority polygon and are never noded.
CROSSINGS_PER_TILE = 500_000


def _compute_tile_adjacency(key: tuple, polygons: pa.Table) -> pa.Table:
    tile = CENTIMETRE_LATTICE.tile(key)
    polygons = polygons.sort_by(
        [("source_id", "ascending"), ("feature_id", "ascending")]
    )
    edges = polygon_edges(polygons["rings"])
    half_edges, face, adjacent_face, polygon_idx = trace_faces(
        edges.polygon, tile.ends_of(edges), tile.size
    )

    # Merge faces of the same polygon that are separated only by a covered boundary.
    face_to_polygon = np.full(face.max() + 2, OUTSIDE_FACE)
    face_to_polygon[face] = polygon_idx
    is_internal = polygon_idx == face_to_polygon[adjacent_face]
    face_labels = np.append(
        label_components(face.max() + 1, face[is_internal], adjacent_face[is_internal]),
        OUTSIDE_FACE,
    )
    half_edges, face, adjacent_face, polygon_idx = (
        values[~is_internal]
        for values in (half_edges, face, adjacent_face, polygon_idx)
    )
    feature_id = polygons["feature_id"].take(
        pa.array(polygon_idx, mask=polygon_idx == NO_POLYGON)
    )
    return tile.contacts(
        half_edges, face_labels[face], face_labels[adjacent_face], feature_id=feature_id
    )


def relabel_faces(borders: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Map the ``face`` and ``across`` ids from ``old`` to ``new``, and drop borders internal to a face."""
    for face_col in ("face", "across"):
        borders = borders.join(
            label_mapping.selectExpr("vintage", f"old AS {face_col}", "new"),
            ["vintage", face_col],
            "left",
        )
        borders = borders.withColumn(face_col, coalesce("new", face_col)).drop("new")
    return borders.where("NOT face <=> across")


def merge_faces(borders: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the faces in each connected component of ``links``, an edge list of ``node`` and ``other``."""
    label_mapping = connected_components(links, ["vintage"]).selectExpr(
        "vintage", "node AS old", "component AS new"
    )
    return relabel_faces(borders, materialize(label_mapping))


def _merge_regions_across_tiles(adjacency: DataFrame) -> DataFrame:
    """Merge faces across tiles, so that ``face`` and ``across`` identify complete regions.

    The unbounded exterior has a null ``across``.
    """
    tile_boundaries = match_tile_boundaries(adjacency, "feature_id")
    links = tile_boundaries.where(
        "face < across AND feature_id <=> opposite"
    ).selectExpr("*", "face AS node", "across AS other")
    return merge_faces(
        adjacency.where("across IS NOT NULL").unionByName(
            tile_boundaries.drop("opposite")
        ),
        links,
    )


def compute_region_borders(
    features: DataFrame, vertices_per_tile: int = VERTICES_PER_TILE
) -> DataFrame:
    """Return the border segments of each region. ``features`` must be materialized and in metres.

    Each row has the region id (``face``), its ``feature_id`` and the adjacent region (``across``), plus
    the half-edges in centimetres (``sides``), their ``length`` and their contribution to the region's ``area``.
    """
    polygons = explode_polygons_with_bounds(
        features.select("vintage", "feature_id", "source_id", "geometry")
    )
    unique_polygons = materialize(
        polygons.where(HAS_EDGES_SQL)
        .groupBy("vintage", "min_x", "min_y", "max_x", "max_y", "vertices", "rings")
        .agg(expr("min((source_id IS NULL, source_id, feature_id)) AS first"))
        .selectExpr("* EXCEPT (first)", "first.source_id", "first.feature_id")
    )
    tile_size = CENTIMETRE_LATTICE.tile_size(polygons)
    tiles = CENTIMETRE_LATTICE.on_bounded_tiles(
        unique_polygons, tile_size, vertices_per_tile, CROSSINGS_PER_TILE
    ).groupBy(*TILE_KEY)
    return _merge_regions_across_tiles(
        materialize(
            tiles.applyInArrow(
                _compute_tile_adjacency, f"{ADJACENCY_SCHEMA}, feature_id bigint"
            )
        )
    )
