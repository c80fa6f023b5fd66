"""Tests for boundary layer repair: known cases, and random layers checked at sampled points."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rezone.operators.crosswalk import locate_in_vintages
from rezone.operators.spatial import faces
from rezone.operators.spatial.areas import compute_intersection_areas
from rezone.operators.spatial.faces import NO_POLYGON, trace_faces
from rezone.operators.spatial.outlines import find_self_intersections
from rezone.operators.spatial.repair import repair_layers
from rezone.plans.boundaries import repair_boundary_layers
from rezone.plans.crosswalks import build_crosswalks
from rezone.plans.inputs import read_usable_points
from rezone.sources.tables import SCHEMAS
from tests.support import (
    area,
    make_box_ring,
    contains,
    run_reference_query,
    rows,
    generate_star_ring,
    write_tables,
)

KM = 1_000


def square(x, y, inset=0):
    return make_box_ring(
        x * KM + inset, y * KM + inset, (x + 1) * KM - inset, (y + 1) * KM - inset
    )


def build_zone_grid(vintage, centre_geometry, *extra_features):
    """Build a 3x3 grid of 1 km square zones with a custom centre geometry and optional extra features."""
    geometries = [
        centre_geometry if (x, y) == (1, 1) else [[square(x, y)]]
        for x, y in product(range(3), repeat=2)
    ]
    features = [*enumerate(geometries), *extra_features]
    return [
        (100 * vintage + n, vintage, source_id, 25832, geom)
        for n, (source_id, geom) in enumerate(features)
    ]


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    exterior = square(1, 1)
    lake = square(1, 1, inset=400)
    layers = [
        *build_zone_grid(1, [[square(1, 1, inset=30)]]),
        *build_zone_grid(2, [[square(1, 1, inset=-100)]]),
        *build_zone_grid(
            3,
            [[exterior, square(1, 1, inset=480)]],
            (None, [[square(0, 0, 470)]]),
            (0, [[square(2, 2, 470)]]),
        ),
        *build_zone_grid(
            4,
            [[exterior, lake]],
            (4, [[exterior, lake]]),
            (9, [[square(5, 5, inset=480)]]),
        ),
        *build_zone_grid(5, None),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("layers"), source_zones=layers)
    return {
        row.feature_id: row
        for row in repair_boundary_layers(spark, data_dir, max_gap_width=200).collect()
    }


def get_repaired_areas(repaired, vintage):
    return [
        round(row.area_after)
        for _, row in sorted(repaired.items())
        if row.vintage == vintage
    ]


def test_narrow_gap_is_assigned_to_zone_with_longest_shared_border(repaired):
    assert get_repaired_areas(repaired, 1) == [KM**2] * 9
    assert (repaired[104].action, repaired[104].geometry) == (
        "reshaped",
        [[square(1, 1)]],
    )
    assert (repaired[100].action, repaired[100].geometry) == ("kept", [[square(0, 0)]])


def test_overlap_is_assigned_to_lower_source_id(repaired):
    assert get_repaired_areas(repaired, 2) == [KM**2] * 4 + [
        1_220_000,
        900_000,
        990_000,
        900_000,
        990_000,
    ]


def test_slivers_and_small_holes_are_absorbed(repaired):
    assert get_repaired_areas(repaired, 3) == [KM**2] * 9 + [0, 0]
    assert {repaired[309].action, repaired[310].action} == {"removed"}


def test_keeps_lakes_and_islands_and_removes_duplicates(repaired):
    assert [repaired[feature_id].action for feature_id in (404, 409, 410)] == [
        "kept",
        "removed",
        "kept",
    ]
    assert [len(rings) for rings in repaired[404].geometry] == [2]


def test_gap_from_missing_geometry_is_added_with_null_source_id(repaired):
    (added,) = (row for row in repaired.values() if row.action == "added")
    assert (added.vintage, added.source_id, added.geometry) == (
        5,
        None,
        [[square(1, 1)]],
    )
    assert added.feature_id < 0 and repaired[504].action == "empty"


@pytest.mark.parametrize("polygons_per_tile", [1_000, 4])
def test_repairing_random_zones_removes_overlaps_and_preserves_coverage(
    spark, polygons_per_tile
):
    rng = Random(polygons_per_tile)
    centres = [
        (rng.uniform(-4_000, 4_000), rng.uniform(-4_000, 4_000)) for _ in range(50)
    ]
    geometries = [
        [[generate_star_ring(rng, *centre, rng.choice((200, 900, 1_500)), 8)]]
        for centre in centres
    ]
    features_df = spark.createDataFrame(
        [(n, 1, n, 25832, g) for n, g in enumerate(geometries)], SCHEMAS["source_zones"]
    )

    repaired_df = repair_layers(
        features_df, 0, 0, vertices_per_tile=9 * polygons_per_tile
    ).checkpoint()
    zones = rows(repaired_df, "feature_id", "geometry")
    for point in np.random.default_rng(0).uniform(-5_000, 5_000, (400, 2)).tolist():
        ids_before = [n for n, geom in enumerate(geometries) if contains(geom, *point)]
        ids_after = [feature_id for feature_id, geom in zones if contains(geom, *point)]
        assert ids_after == ids_before[:1] or (ids_after == [None] and not ids_before)

    keyed_df = repaired_df.selectExpr("xxhash64(geometry) AS zone_id", "geometry")
    assert (
        compute_intersection_areas(keyed_df, keyed_df)
        .where("left_id != right_id AND shared_area > 0.01")
        .isEmpty()
    )
    assert find_self_intersections(keyed_df, ["zone_id"]).isEmpty()
    assert all(area([rings]) > 0 for _, geom in zones for rings in geom)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-3, 15)] * 2), min_size=3, max_size=3),
        min_size=1,
        max_size=5,
    )
)
def test_faces_cover_tile_on_coarse_snapping_grid(triangles):
    segments = np.array(
        [(*triangle[i - 1], *triangle[i]) for triangle in triangles for i in range(3)]
    )
    half_edges, face_ids, _, owners = trace_faces(
        np.arange(len(segments)) // 3, segments, 12
    )

    x1, y1, x2, y2 = half_edges.T
    areas = np.bincount(face_ids, (x1 - x2) * (y1 + y2) / 2)
    assert areas.sum() == 144 and (areas[face_ids] > 0).all()
    assert len(set(zip(face_ids, owners))) == len(set(face_ids))
    assert set(owners) <= {NO_POLYGON, *range(len(triangles))}


def test_pinned_vertex_splits_tile_border_even_when_covered_by_polygon():
    covering_ring = np.array(make_box_ring(-50, -50, 50, 50), np.int64)
    segments = np.vstack(
        [np.hstack([covering_ring[:-1], covering_ring[1:]]), [6, 0, 6, 0]]
    )
    half_edges, *_ = trace_faces(np.array([0, 0, 0, 0, 1]), segments, 12)
    assert [0, 0, 6, 0] in half_edges.tolist()


def trace_near_copies(num_copies):
    """Trace jittered copies of one ring and return the half-edge count and the area assigned to each copy."""
    base_ring = np.array(
        generate_star_ring(Random(0), 500_000, 500_000, 400_000, 24)[:-1]
    )
    rings = np.rint(
        base_ring + np.random.default_rng(0).uniform(-4_000, 4_000, (num_copies, 24, 2))
    ).astype(np.int64)
    segments = np.concatenate([rings, np.roll(rings, -1, axis=1)], axis=2).reshape(
        -1, 4
    )
    half_edges, _, _, owners = trace_faces(
        np.arange(len(segments)) // 24, segments, 2**20
    )
    x1, y1, x2, y2 = half_edges[owners != NO_POLYGON].T
    return len(half_edges), np.bincount(
        owners[owners != NO_POLYGON], (x1 - x2) * (y1 + y2) / 2, num_copies
    )


def test_pruning_covered_edges_preserves_areas_and_limits_edge_growth(monkeypatch):
    (pruned_edge_count, areas), (edge_count_at_10x, _) = trace_near_copies(
        30
    ), trace_near_copies(300)
    monkeypatch.setattr(
        faces, "_hidden", lambda polygon_ids, *_: np.zeros(len(polygon_ids), bool)
    )
    unpruned_edge_count, exact_areas = trace_near_copies(30)
    assert areas == pytest.approx(exact_areas, abs=1e-5 * exact_areas.sum())
    assert (
        pruned_edge_count < unpruned_edge_count
        and edge_count_at_10x < 20 * pruned_edge_count
    )


def test_repair_removes_ambiguous_matches_and_increases_crosswalk_population(
    spark, medium_dir, tmp_path
):
    repaired_df = repair_boundary_layers(spark, medium_dir, str(tmp_path))
    points_df = read_usable_points(spark, medium_dir)
    assert (
        run_reference_query(medium_dir, "layer_gaps_and_overlaps")
        .to_pandas()
        .overlap_population.any()
    )
    assert (
        locate_in_vintages(points_df, repaired_df, ["point_id"])
        .where("candidates > 1")
        .isEmpty()
    )

    crosswalks_df = build_crosswalks(
        spark, medium_dir, boundaries=f"{tmp_path}/repaired_zones"
    )
    population_before = (
        run_reference_query(medium_dir, "build_crosswalks").to_pandas().population.sum()
    )
    assert crosswalks_df.groupBy().sum("population").first()[0] > population_before
