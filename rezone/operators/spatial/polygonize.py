"""Polygonize the linework of a digitized layer together with the state borders.

Lines are noded per tile, and face fragments are merged across tile boundaries unless an input line separates them.
Each tile receives nearby zones rather than whole states, and dissolves edges shared by zones of the same state.
Edges are only collected for bounded faces; the unbounded exterior face is filtered out by its signed area.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lead,
    lit,
    transform,
)

from rezone.functions.edges import polygon_edges
from rezone.operators.groups import aggregate_for_join
from rezone.operators.spatial.faces import (
    NO_POLYGON,
    unique_rows_with_inverse,
    orient_edges_eastward,
    is_near_tile,
    subdivide_tile,
)
from rezone.operators.spatial.lattice import (
    ADJACENCY_SCHEMA,
    MILLIMETRE_LATTICE,
    TILE_KEY,
    VERTICES_PER_TILE,
    match_tile_boundaries,
)
from rezone.operators.spatial.regions import merge_faces
from rezone.operators.spatial.rings import RINGS_TYPE, string_rings
from rezone.operators.spatial.tiles import HAS_EDGES_SQL, explode_polygons_with_bounds
from rezone.runtime import materialize

# Faces below this area, in square metres, are indistinguishable from rounding artefacts.
MIN_FACE_AREA = 0.01

CROSSINGS_PER_TILE = 25_000

_LABELLED_ADJACENCY_SCHEMA = (
    f"{ADJACENCY_SCHEMA}, source_id bigint, state_code string, is_drawn boolean"
)


def _is_intrastate_edge(state_idx: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Flag edges shared by two zones of the same state. ``state_idx`` is negative for edges without a state."""
    _, unique_edge_idx = unique_rows_with_inverse(
        np.column_stack([state_idx, orient_edges_eastward(endpoints)])
    )
    return (state_idx >= 0) & (np.bincount(unique_edge_idx)[unique_edge_idx] > 1)


def _compute_tile_adjacency(key: tuple, polygons: pa.Table) -> pa.Table:
    tile, polygons = MILLIMETRE_LATTICE.tile(key), polygons.sort_by("source_id")
    edges = polygon_edges(polygons["rings"])
    endpoints = tile.ends_of(edges)
    state_idx = (
        polygons["state_code"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_splitting_edge = is_near_tile(endpoints, tile.size) & ~_is_intrastate_edge(
        state_idx[edges.polygon], endpoints
    )
    faces = subdivide_tile(edges.polygon, endpoints, is_splitting_edge, tile.size)

    def get_covering_labels(label_col: str) -> pa.ChunkedArray:
        polygon_idx = faces.first_covering(polygons[label_col].is_valid().to_numpy())
        return polygons[label_col].take(
            pa.array(polygon_idx, mask=polygon_idx == NO_POLYGON)
        )

    labels = {
        label_col: get_covering_labels(label_col)
        for label_col in ("source_id", "state_code")
    }
    return tile.contacts(
        faces.sides,
        faces.face,
        faces.across,
        **labels,
        is_drawn=pa.array(faces.is_drawn),
    )


def _link_faces_across_empty_tiles(
    tile_boundaries: DataFrame, tile_size: int
) -> DataFrame:
    """Link the faces at both ends of each horizontal run of empty tiles, e.g. in a large lake around an island."""
    unmatched_edges = tile_boundaries.where(
        "across IS NULL AND sides[0] = sides[2]"
    ).selectExpr(
        "vintage",
        "face AS node",
        "sides[0] AS x",
        "least(sides[1], sides[3]) AS y",
        "sides[1] < sides[3] AS ends_tile",
    )
    tile_row_window = Window.partitionBy("vintage", "y").orderBy("x")
    face_pairs = unmatched_edges.where(col("y") % tile_size == 0).withColumn(
        "other", lead("node").over(tile_row_window)
    )
    return face_pairs.where("ends_tile AND other IS NOT NULL").select(
        "vintage", "node", "other"
    )


def _compute_face_borders(adjacency: DataFrame, tile_size: int) -> DataFrame:
    """Merge faces across tiles, so that ``face`` identifies a complete face and only input linework remains."""
    tile_boundaries = match_tile_boundaries(adjacency, "is_drawn").withColumn(
        "is_drawn", expr("is_drawn OR coalesce(opposite, false)")
    )
    links = tile_boundaries.where("face < across AND NOT is_drawn").selectExpr(
        "vintage", "face AS node", "across AS other"
    )
    borders = adjacency.where("across IS NOT NULL").unionByName(
        tile_boundaries.where("is_drawn").drop("opposite")
    )
    return merge_faces(
        borders, links.union(_link_faces_across_empty_tiles(tile_boundaries, tile_size))
    )


def polygonize(
    features: DataFrame,
    zones: DataFrame,
    vintages: Sequence[int],
    vertices_per_tile: int = VERTICES_PER_TILE,
) -> DataFrame:
    """Return the bounded faces formed by the rings of each vintage's ``features`` and the state borders of ``zones``.

    Both inputs must be in metres. Snapping moves lines by less than two millimetres. Each face has its
    ``geometry``, the covering ``state_code`` and the lowest covering ``source_id``, each null if there is none.
    """
    selected_features = features.where(col("vintage").isin(list(vintages)))
    source_polygons = explode_polygons_with_bounds(
        selected_features.select("vintage", "source_id", "geometry")
    )
    unique_polygons = source_polygons.groupBy(
        *source_polygons.drop("source_id").columns
    ).agg(F.min("source_id").alias("source_id"))
    exploded_vintages = explode(lit(list(vintages)).cast("array<int>"))
    state_polygons = explode_polygons_with_bounds(
        zones.select("state_code", "geometry")
    ).withColumn("vintage", exploded_vintages)
    polygons = materialize(
        unique_polygons.unionByName(state_polygons, allowMissingColumns=True)
    ).where(HAS_EDGES_SQL)

    tile_size = MILLIMETRE_LATTICE.tile_size(polygons)
    tiles = MILLIMETRE_LATTICE.on_bounded_tiles(
        polygons, tile_size, vertices_per_tile, CROSSINGS_PER_TILE
    ).groupBy(*TILE_KEY)
    borders = materialize(
        _compute_face_borders(
            materialize(
                tiles.applyInArrow(_compute_tile_adjacency, _LABELLED_ADJACENCY_SCHEMA)
            ),
            tile_size,
        )
    )
    face_key = ["vintage", "face"]
    bounded_faces = aggregate_for_join(
        borders, face_key, F.sum("area").alias("area")
    ).where(col("area") >= MIN_FACE_AREA)
    half_edges_in_metres = transform(
        "sides", lambda coord: coord / MILLIMETRE_LATTICE.units_per_metre
    )
    return (
        borders.join(bounded_faces, face_key, "left_semi")
        .groupBy(*face_key)
        .agg(
            expr("max_by((source_id, state_code), length) AS cover"),
            expr("flatten(collect_list(sides)) AS sides"),
        )
        .select(
            "vintage",
            "cover.*",
            array(arrow_udf(string_rings, RINGS_TYPE)(half_edges_in_metres)).alias(
                "geometry"
            ),
        )
    )
