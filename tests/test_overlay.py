"""Validate spatial joins against brute-force results, including when every tile must be split."""

import shutil
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from rezone.functions import edges
from rezone.functions.geometry import GEOMETRY_TYPE
from rezone.functions.projection import to_metres
from rezone.operators import blocks
from rezone.operators.spatial import outlines, overlay
from rezone.operators.spatial.areas import (
    build_candidate_blocks,
    compute_intersection_areas,
)
from rezone.operators.spatial.copies import deduplicate_polygons
from rezone.operators.spatial.ray_casting import iter_contained_points
from rezone.plans.crosswalks import area_crosswalk, sampled_crosswalk
from rezone.plans.layer_checks import suggest_zone_numbers
from tests.support import (
    make_box_ring,
    contains,
    run_reference_query,
    rows,
    generate_star_ring,
)

GRID_POINTS = list(product(range(-1, 8), repeat=2))


def find_contained_points(polygons, points):
    flattened = [[np.ravel(ring) for ring in rings] for rings in polygons]
    batches = iter_contained_points(
        edges.polygon_edges(pa.chunked_array([flattened])), *np.array(points, float).T
    )
    return {
        (polygon_idx, points[point_idx])
        for batch in batches
        for polygon_idx, point_idx in zip(*batch)
    }


def test_boundary_point_belongs_to_polygon_on_its_east_or_north():
    points = [(1, 1), (0, 5), (5, 0), (6, 5), (5, 5), (4, 4), (10, 5), (5, 10)]
    assert find_contained_points(
        [[make_box_ring(0, 0, 10, 10), make_box_ring(4, 4, 6, 6)]], points
    ) == {(0, point) for point in points[:4]}


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(GRID_POINTS), min_size=1, max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_ray_casting_is_exact_for_arbitrary_rings_regardless_of_batch_size(rings):
    polygons = [
        [[list(map(float, vertex)) for vertex in (*ring, ring[0])]] for ring in rings
    ]
    expected = {
        (i, point)
        for i, rings in enumerate(polygons)
        for point in GRID_POINTS
        if contains([rings], *point)
    }
    assert find_contained_points(polygons, GRID_POINTS) == expected
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edges, "PAIRS_PER_STEP", 7)
        assert find_contained_points(polygons, GRID_POINTS) == expected


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from(GRID_POINTS), min_size=3, max_size=6),
        min_size=2,
        max_size=4,
    )
)
def test_ray_casting_handles_holes_intersecting_each_other_and_exterior_ring(rings):
    polygon = [
        [list(map(float, vertex)) for vertex in (*ring, ring[0])] for ring in rings
    ]
    polygons = [polygon, polygon[::-1]]
    expected = {
        (i, point)
        for i, rings in enumerate(polygons)
        for point in GRID_POINTS
        if contains([rings], *point)
    }
    assert find_contained_points(polygons, GRID_POINTS) == expected


@pytest.fixture(scope="module")
def scene(spark):
    """Return skewed points, tiled zones and the expected point-in-polygon join result.

    The zones overlap, use both coordinate systems and include duplicate geometries with the same and different IDs.
    A third of the points share one location.
    """
    rng = Random(5)
    zones = []
    for layer, _ in product((1, 2), range(25)):
        centre = rng.uniform(14, 14.5), rng.uniform(50, 50.5)
        rings = [
            generate_star_ring(rng, *centre, 0.08, 9),
            generate_star_ring(rng, *centre, 0.02, 5),
        ]
        srid = rng.choice((4326, 25832))
        if srid == 25832:
            rings = [
                np.column_stack(to_metres(*np.array(ring).T)).tolist() for ring in rings
            ]
        zones.append((layer, rng.randrange(-3, 8), srid, [rings]))
    zones += [
        (layer, zone_id, srid, geom)
        for layer, _, srid, geom in zones[::6]
        for zone_id in (-9, 3, 20, 21)
    ]
    coords = [
        (rng.uniform(13.9, 14.6), rng.uniform(49.9, 50.6)) for _ in range(400)
    ] + [(14.2, 50.2)] * 200

    expected = []
    for (point_id, coord), layer in product(enumerate(coords), (1, 2, 3)):
        position = {4326: coord, 25832: tuple(map(float, to_metres(*coord)))}
        ids = {
            zone_id
            for zone_layer, zone_id, srid, geom in zones
            if zone_layer == layer and contains(geom, *position[srid])
        }
        expected.append((point_id, layer, min(ids, default=None), len(ids)))

    zones += zones[:1] * 30 + [
        (3, None, *zones[0][2:]),
        (1, 9, 4326, None),
        (1, 9, 4326, []),
    ]
    layers_df = spark.createDataFrame(
        zones, f"layer int, zone_id bigint, srid int, geometry {GEOMETRY_TYPE}"
    )
    points = [(point_id, *coord, 1) for point_id, coord in enumerate(coords)]
    points = spark.createDataFrame(
        points, "point_id bigint, lon double, lat double, population bigint"
    )
    return points, overlay.tile_zones(layers_df), expected


@pytest.mark.parametrize(
    "points_per_block, vertices_per_block, broadcast_keys",
    [(10_000, 10_000, 100), (40, 10_000, 100), (40, 100, 100), (40, 100, 0)],
)
def test_tile_splitting_preserves_results(
    scene, monkeypatch, points_per_block, vertices_per_block, broadcast_keys
):
    points_df, zones, expected = scene
    monkeypatch.setattr(blocks, "MAX_BROADCAST_KEYS", broadcast_keys)
    zones = replace(
        zones, points_per_block=points_per_block, vertices_per_block=vertices_per_block
    )

    joined_df = overlay.join_points_in_zones(points_df, zones, ["point_id"])
    assert rows(joined_df.selectExpr("point_id", "inline(zones)")) == expected

    summed_df = overlay.join_points_in_zones(
        points_df, zones, sums=["population"]
    ).selectExpr("*", "inline(zones)")
    totals = rows(summed_df.groupBy("layer", "zone_id", "candidates").sum("population"))
    assert {row[:3]: row[3] for row in totals} == Counter(row[1:] for row in expected)


def test_skewed_location_is_split_across_blocks(scene):
    points_df, zones, _ = scene
    join_blocks = replace(zones, points_per_block=20).blocks_with(points_df)
    sizes_df = join_blocks.apply(
        lambda left, _: pa.table({"size": [len(left)]}),
        "size bigint",
        ["lon"],
        ["srid"],
    )
    assert sizes_df.selectExpr("sum(size) = 600 AND max(size) <= 40").first()[0]


def test_zones_are_deduplicated_only_if_all_polygons_match():
    a = [np.ravel(make_box_ring(0, 0, 1, 1))]
    b = [np.ravel(make_box_ring(0, 0, 5, 5)), np.ravel(make_box_ring(1, 1, 2, 2))]
    records = [
        (1, 1, a),
        (1, 1, b),
        (1, 1, a),
        (1, 2, b),
        (1, 2, a),
        (1, 3, a),
        (2, 4, a),
    ]
    polygons = pa.table(
        dict(
            zip(("layer", "zone_id", "rings"), zip(*records)),
            srid=[4326] * len(records),
        )
    )
    deduplicated = deduplicate_polygons(polygons)
    assert deduplicated["zone_id"].to_pylist() == [1, 1, 3, 4]
    assert deduplicated["stands_for"].to_pylist() == [[1, 2], [1, 2], [3], [4]]
    assert deduplicate_polygons(polygons.slice(3))["stands_for"].to_pylist() == [
        [2],
        [2],
        [3],
        [4],
    ]
    assert deduplicate_polygons(polygons.schema.empty_table()).num_rows == 0


def test_tile_size_decreases_with_vertex_count(spark):
    def get_tile_size(repeats):
        ring = [
            vertex for vertex in make_box_ring(9, 50, 10, 51) for _ in range(repeats)
        ]
        zones = [(layer, 1, 4326, [[ring]]) for layer in range(10)]
        layers_df = spark.createDataFrame(
            zones, f"layer int, zone_id bigint, srid int, geometry {GEOMETRY_TYPE}"
        )
        return overlay.tile_zones(layers_df).tile_size

    assert (get_tile_size(1), get_tile_size(1_000)) == (4, 1)


def test_outlier_vertex_causes_no_missed_intersections_or_row_explosion(spark):
    ring = [
        [1_000 * np.cos(angle).item(), 1_000 * np.sin(angle).item()]
        for angle in np.linspace(0, 6.28, 5_000)
    ]
    ring[600] = [-70_000.0, -50_000.0]
    zones_df = spark.createDataFrame(
        [(1, [[[*ring, ring[0]]]])], f"id int, geometry {GEOMETRY_TYPE}"
    )
    assert rows(
        outlines.find_self_intersections(zones_df, ["id"]), "crossings", "first_edge"
    ) == [(2, 600)]

    cells_df = outlines.explode_edges_to_cells(
        outlines.explode_edges(outlines.explode_rings(zones_df)), 35
    )
    assert cells_df.count() < 4 * len(ring)


def estimate_intersection_area(a, b, num_scanlines=2_000):
    """Estimate the intersection area of two polygons from their overlap along horizontal scanlines."""

    def get_intervals(rings, y):
        segments = (pair for ring in rings for pair in pairwise(ring))
        xs = sorted(
            x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for (x1, y1), (x2, y2) in segments
            if (y1 > y) != (y2 > y)
        )
        return list(zip(xs[::2], xs[1::2]))

    min_y = max(min(y for _, y in p[0]) for p in (a, b))
    max_y = min(max(y for _, y in p[0]) for p in (a, b))
    ys = (
        min_y
        + (np.arange(num_scanlines if min_y < max_y else 0) + 0.5)
        * (max_y - min_y)
        / num_scanlines
    )
    overlaps = (
        min(a_hi, b_hi) - max(a_lo, b_lo)
        for y in ys
        for (a_lo, a_hi), (b_lo, b_hi) in product(
            get_intervals(a, y), get_intervals(b, y)
        )
    )
    return (
        sum(length for length in overlaps if length > 0)
        * (max_y - min_y)
        / num_scanlines
    )


@pytest.mark.parametrize("vertices_per_block", [30, 10_000])
def test_intersection_areas_match_scanline_estimate(spark, vertices_per_block):
    rng = Random(2)
    centres = [
        (rng.uniform(-300, 300), 5_400_000 + rng.uniform(0, 600)) for _ in range(16)
    ]
    polygons = [
        [
            generate_star_ring(rng, *centre, 150, 12),
            generate_star_ring(rng, *centre, 40, 5),
        ]
        for centre in centres
    ]
    left = [
        *polygons[:9],
        [make_box_ring(0, 0, 100, 100)],
        [make_box_ring(100, 0, 200, 100)],
    ]
    right = [
        *polygons[8:],
        [make_box_ring(0, 0, 100, 100)[::-1]],
        [make_box_ring(50, 50, 150, 300)],
    ]
    schema = f"zone_id bigint, geometry {GEOMETRY_TYPE}"
    layers = (
        spark.createDataFrame([(i, [rings]) for i, rings in enumerate(side)], schema)
        for side in (left, right)
    )

    areas = {
        (a, b): area
        for a, b, area in compute_intersection_areas(
            *layers, vertices_per_block
        ).collect()
    }
    for a, b in product(range(len(left)), range(len(right))):
        assert areas.get((a, b), 0) == pytest.approx(
            estimate_intersection_area(left[a], right[b]), rel=1e-3, abs=0.5
        )


def test_area_crosswalk_of_layer_with_itself_is_identity(spark, medium_dir, tmp_path):
    targets_df = spark.read.parquet(f"{medium_dir}/target_zones.parquet")
    targets_df.write.parquet(f"{tmp_path}/target_zones.parquet")
    sources_df = targets_df.selectExpr(
        "target_id AS feature_id",
        "2021 AS vintage",
        "1L AS source_id",
        "srid",
        "geometry",
    )
    sources_df.write.parquet(f"{tmp_path}/source_zones.parquet")
    result = rows(
        area_crosswalk(spark, str(tmp_path)), "feature_id", "target_id", "fraction"
    )
    assert result == [
        (target_id, target_id, pytest.approx(1))
        for (target_id,) in rows(targets_df, "target_id")
    ]


def test_sampled_crosswalk_uses_unbiased_20_percent_sample(spark, medium_dir):
    points = (
        run_reference_query(medium_dir, "crosswalk_points")
        .to_pandas()
        .assign(square=lambda df: df.population**2)
    )
    sample = sampled_crosswalk(spark, medium_dir).toArrow().to_pandas()

    def compute_normalized_errors(*keys):
        expected = points.groupby(list(keys))[["population", "square"]].sum()
        estimate = sample.groupby(list(keys)).population.sum()
        assert estimate.index.isin(expected.index).all()
        return (
            estimate.sub(expected.population, fill_value=0).abs() / expected.square**0.5
        )

    assert (
        compute_normalized_errors("vintage", "source_id", "target_id") <= 6
    ).mean() >= 0.9
    assert compute_normalized_errors("vintage").max() <= 10
    assert (
        (
            sample.groupby("vintage").sampled_points.sum()
            / points.groupby("vintage").size()
        )
        .between(0.15, 0.25)
        .all()
    )
    assert np.allclose(sample.groupby(["vintage", "source_id"]).fraction.sum(), 1)


def test_held_out_zone_numbers_are_recovered(spark, medium_dir, tmp_path):
    sources_df = spark.read.parquet(f"{medium_dir}/source_zones.parquet")
    is_held_out = expr("source_id IS NOT NULL AND feature_id % 17 = 0")
    masked_df = sources_df.withColumn("source_id", when(~is_held_out, col("source_id")))
    masked_df.write.parquet(f"{tmp_path}/source_zones.parquet")
    shutil.copy(f"{medium_dir}/population_points.parquet", tmp_path)

    expected = dict(rows(sources_df.where(is_held_out), "feature_id", "source_id"))
    suggested = dict(
        rows(suggest_zone_numbers(spark, str(tmp_path)), "feature_id", "source_id")
    )
    assert (
        np.mean(
            [
                suggested[feature_id] == source_id
                for feature_id, source_id in expected.items()
            ]
        )
        >= 0.85
    )


@pytest.fixture(scope="module")
def city_and_country(spark):
    """Return a dense 16x16 grid of small square zones next to a grid of twice as many large ones."""
    urban = [
        make_box_ring(x / 128, y / 128, (x + 1) / 128, (y + 1) / 128)
        for x, y in product(range(16), repeat=2)
    ]
    rural = [
        make_box_ring(1 + x / 8, y / 8, 1 + (x + 1) / 8, (y + 1) / 8)
        for x, y in product(range(32), range(16))
    ]
    zones = [(0, zone_id, 4326, [[ring]]) for zone_id, ring in enumerate(urban + rural)]
    schema = f"layer int, zone_id bigint, srid int, geometry {GEOMETRY_TYPE}"
    return spark.createDataFrame(zones, schema).coalesce(1).checkpoint()


def test_intersection_areas_use_smaller_tiles_in_dense_regions(city_and_country):
    assert not build_candidate_blocks(
        city_and_country, city_and_country, 300
    ).right_is_split
    areas_df = compute_intersection_areas(
        city_and_country, city_and_country, 300
    ).where("shared_area > 1e-12")
    assert rows(areas_df) == [(i, i, 128**-2 if i < 256 else 8**-2) for i in range(768)]


def test_point_in_polygon_join_uses_smaller_tiles_in_dense_regions(
    spark, city_and_country
):
    points_df = spark.range(256).selectExpr(
        "id AS point_id", "(id DIV 16) / 128 AS lon", "(id % 16) / 128 AS lat"
    )
    tiled = replace(overlay.tile_zones(city_and_country), vertices_per_block=300)
    assert not tiled.blocks_with(points_df).right_is_split
    joined_df = overlay.join_points_in_zones(points_df, tiled, ["point_id"]).select(
        "point_id", tiled.zone_in(0)
    )
    assert rows(joined_df) == [(i, i) for i in range(256)]
