"""Test polygonization on known cases and against an untiled reference that uses exact rational arithmetic."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from math import atan2, dist
from random import Random

import numpy as np
import pytest

from rezone.operators.spatial.lattice import MILLIMETRE_LATTICE, TILE_KEY
from rezone.operators.spatial.polygonize import polygonize
from rezone.operators.spatial.tiles import explode_polygons_with_bounds
from rezone.plans.boundaries import polygonize_traced_borders
from rezone.rules import COVERAGE
from rezone.sources.tables import SCHEMAS
from tests.support import (
    area,
    make_box_ring,
    contains,
    in_metres,
    read_records,
    ring_area,
    generate_star_ring,
)

# Minimum face area to compare, in square metres. Well above the size at which faces may be dropped.
MIN_COMPARED_AREA = 3


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def get_segments(zone):
    rings = (
        [tuple(map(Fraction, vertex)) for vertex in ring]
        for rings in zone["geometry"]
        for ring in rings
    )
    return [
        (min(edge), max(edge))
        for ring in rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    ]


def build_planar_graph(segments):
    """Split segments at their intersections and map each node to its neighbours in counter-clockwise order."""
    segment_nodes = [set(seg) for seg in segments]
    mins = np.array(segments, float).min(1)
    maxs = np.array(segments, float).max(1)
    for i, (a, b) in enumerate(segments):
        for c, d in (
            segments[j]
            for j in np.flatnonzero(((mins <= maxs[i]) & (maxs >= mins[i])).all(1))
        ):
            segment_nodes[i] |= {
                end for end in (c, d) if a < end < b and cross_product(a, b, end) == 0
            }
            if (
                cross_product(a, b, c) * cross_product(a, b, d) < 0
                and cross_product(c, d, a) * cross_product(c, d, b) < 0
            ):
                t = cross_product(c, d, a) / (
                    cross_product(c, d, a) - cross_product(c, d, b)
                )
                segment_nodes[i].add(
                    tuple(start + t * (end - start) for start, end in zip(a, b))
                )
    adjacency = defaultdict(set)
    for a, b in (edge for nodes in segment_nodes for edge in pairwise(sorted(nodes))):
        adjacency[a].add(b)
        adjacency[b].add(a)
    return {
        a: sorted(neighbours, key=lambda b: atan2(b[1] - a[1], b[0] - a[0]))
        for a, neighbours in adjacency.items()
    }


def trace_faces(adjacency):
    """Yield each face boundary as a ring, with its signed area and a probe point just to its left."""
    unvisited = {(a, b) for a in adjacency for b in adjacency[a]}
    while unvisited:
        ring = list(next(iter(unvisited)))
        while (half_edge := tuple(ring[-2:])) in unvisited:
            unvisited.remove(half_edge)
            ring.append(
                adjacency[half_edge[1]][adjacency[half_edge[1]].index(half_edge[0]) - 1]
            )
        signed_area = float(
            sum(cross_product(ring[0], *edge) for edge in pairwise(ring[:-1])) / 2
        )
        ring = [(float(x), float(y)) for x, y in ring[:-1]]
        (x1, y1), (x2, y2) = longest_edge = max(
            pairwise(ring), key=lambda edge: dist(*edge)
        )
        scale = 1e-6 / dist(*longest_edge)
        yield ring, signed_area, (
            (x1 + x2) / 2 - scale * (y2 - y1),
            (y1 + y2) / 2 + scale * (x2 - x1),
        )


def compute_exact_faces(features, zones):
    """Return the reference face geometries grouped by (source_id, state_code)."""
    border_counts = Counter(
        (zone["state_code"], seg) for zone in zones for seg in get_segments(zone)
    )
    segments = {seg for feature in features for seg in get_segments(feature)}
    cycles = list(
        trace_faces(
            build_planar_graph(
                list(
                    segments
                    | {seg for (_, seg), count in border_counts.items() if count == 1}
                )
            )
        )
    )
    faces = [
        ([ring], probe)
        for ring, signed_area, probe in sorted(cycles, key=lambda cycle: cycle[1])
        if signed_area > 0
    ]
    for ring, _, probe in (cycle for cycle in cycles if cycle[1] < 0):
        next((rings for rings, _ in faces if contains([rings[:1]], *probe)), []).append(
            ring
        )

    def get_min_label(column, layer, probe):
        labels = (
            row[column]
            for row in layer
            if row[column] is not None and contains(row["geometry"], *probe)
        )
        return min(labels, default=None)

    faces_by_label = defaultdict(list)
    for rings, probe in faces:
        faces_by_label[
            get_min_label("source_id", features, probe),
            get_min_label("state_code", zones, probe),
        ].append([rings])
    return faces_by_label


def assert_exact_faces(faces, features, zones):
    actual = defaultdict(list)
    for face in faces:
        actual[face.source_id, face.state_code].append(face.geometry)
        (rings,) = face.geometry
        assert (
            all(ring[0] == ring[-1] for ring in rings)
            and max(rings, key=ring_area) == rings[0]
        )
    expected = compute_exact_faces(features, zones)
    for left, right in ((actual, expected), (expected, actual)):
        for label, geometries in list(left.items()):
            unmatched = [area(geometry) for geometry in right[label]]
            for geometry in sorted(geometries, key=area, reverse=True):
                if (face_area := area(geometry)) >= MIN_COMPARED_AREA:
                    unmatched.remove(
                        closest_area := min(
                            unmatched, key=lambda candidate: abs(candidate - face_area)
                        )
                    )
                    perimeter = sum(
                        dist(*edge) for ring in geometry[0] for edge in pairwise(ring)
                    )
                    assert abs(closest_area - face_area) < 0.002 * perimeter


def run_polygonize(spark, features, zones, **options):
    layer_df = spark.createDataFrame(
        [{"vintage": 1} | row for row in features], SCHEMAS["source_zones"]
    )
    return polygonize(
        layer_df, spark.createDataFrame(zones, SCHEMAS["target_zones"]), [1], **options
    ).collect()


def test_traced_layers_match_reference_faces(spark, medium_dir):
    faces = polygonize_traced_borders(spark, medium_dir).collect()
    zones = [
        zone
        for zone in read_records(medium_dir, "target_zones")
        if zone["state_code"] in COVERAGE.western_states
    ]
    assert {face.vintage for face in faces} == {1949, 1965, 1976, 1980}
    assert all(
        face.area == pytest.approx(area(face.geometry))
        and face.sliver == (face.area < 1e4)
        for face in faces
    )
    for vintage in (1949, 1976):
        features = [
            in_metres(zone)
            for zone in read_records(medium_dir, "source_zones")
            if zone["vintage"] == vintage
        ]
        assert_exact_faces(
            [face for face in faces if face.vintage == vintage],
            features,
            list(map(in_metres, zones)),
        )


@pytest.mark.parametrize("vertices_per_tile", [50_000, 150])
def test_overlapping_polygons_match_reference_faces_regardless_of_tiling(
    spark, vertices_per_tile
):
    rng = Random(5)
    geoms = [
        [
            [
                generate_star_ring(
                    rng, rng.uniform(-4e3, 4e3), rng.uniform(-4e3, 4e3), 900, 9
                )
            ]
        ]
        for _ in range(60)
    ]
    features = [
        {"source_id": rng.choice([None, *range(9)]), "geometry": geom}
        for geom in geoms + geoms[:5]
    ]
    zones = [
        {
            "state_code": rng.choice(("01", "02")),
            "geometry": [[make_box_ring(x, y, x + 2_000, y + 2_000)]],
        }
        for x in range(-4_000, 4_000, 2_000)
        for y in range(-4_000, 4_000, 2_000)
    ]
    assert_exact_faces(
        run_polygonize(spark, features, zones, vertices_per_tile=vertices_per_tile),
        features,
        zones,
    )


def test_near_duplicates_are_split_across_tiles_without_losing_faces(
    spark, monkeypatch
):
    base_ring = np.array(generate_star_ring(Random(0), 5_000, 5_000, 4_000, 12)[:-1])
    rings = (
        base_ring + np.random.default_rng(0).uniform(-40, 40, (10, 12, 2))
    ).tolist()
    features = [
        {"vintage": 1, "source_id": i, "geometry": [[[*ring, ring[0]]]]}
        for i, ring in enumerate(rings)
    ]
    polygons_df = explode_polygons_with_bounds(
        spark.createDataFrame(features, SCHEMAS["source_zones"])
    )
    assert (
        MILLIMETRE_LATTICE.on_bounded_tiles(polygons_df, 2**23, 10**6, 100)
        .select(*TILE_KEY)
        .distinct()
        .count()
        > 20
    )

    monkeypatch.setattr("rezone.operators.spatial.polygonize.CROSSINGS_PER_TILE", 100)
    assert_exact_faces(run_polygonize(spark, features, []), features, [])


def test_lake_spanning_many_tiles_is_one_face_with_island_as_hole(spark):
    shore_cells = {
        cell for i in range(60) for cell in ((i, 0), (i, 59), (0, i), (59, i))
    }
    zones = [
        {
            "state_code": "01",
            "geometry": [[make_box_ring(10 * x, 10 * y, 10 * x + 10, 10 * y + 10)]],
        }
        for x, y in shore_cells
    ]
    islands = [
        {"source_id": i, "geometry": [[make_box_ring(x, 300, x + 10, 310)]]}
        for i, x in enumerate((300, 900))
    ]
    faces = run_polygonize(spark, islands, zones)
    assert Counter(
        (f.source_id, f.state_code, len(f.geometry[0]), round(area(f.geometry)))
        for f in faces
    ) == Counter(
        [
            (None, "01", 2, 600**2 - 580**2),
            (None, None, 2, 580**2 - 100),
            (0, None, 1, 100),
            (1, None, 1, 100),
        ]
    )
