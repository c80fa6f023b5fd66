"""Check simplified boundaries against their invariants and a recursive Douglas-Peucker reference."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rezone.functions.projection import to_metres
from rezone.plans.boundaries import simplify_target_boundaries
from rezone.sources.tables import read_table
from tests.support import make_box_ring, write_tables


def compute_distances_to_chord(path):
    """Return the distance in metres from each interior vertex to the segment joining the path's endpoints."""
    chord = path[-1] - path[0]
    offsets = path[1:-1] - path[0]
    chord_fractions = np.clip(offsets @ chord / max(chord @ chord, 1e-12), 0, 1)
    return np.linalg.norm(offsets - chord_fractions[:, None] * chord, axis=1)


def count_retained_interior_points(path):
    if len(path) < 3 or compute_distances_to_chord(path).max() <= 50:
        return 0
    split_idx = 1 + compute_distances_to_chord(path).argmax()
    return (
        1
        + count_retained_interior_points(path[: split_idx + 1])
        + count_retained_interior_points(path[split_idx:])
    )


@pytest.fixture
def tiny_rings_dir(tmp_path):
    """Write zones with a duplicate vertex and a sub-tolerance exclave whose start vertex differs from its hole's."""
    exclave = make_box_ring(9.01, 50.01, 9.0101, 50.0101)
    exterior = make_box_ring(9, 50, 9.1, 50.1)
    zones = [
        (1, "Host", "01", 4326, [[[*exterior[:2], *exterior[1:]], exclave]]),
        (
            2,
            "Speck",
            "01",
            4326,
            [
                [[*exclave[2:], *exclave[1:3]]],
                [make_box_ring(9.2, 50, 9.2001, 50.0001)],
            ],
        ),
    ]
    return write_tables(tmp_path, target_zones=zones)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "tiny_rings_dir"])
def test_simplification_respects_tolerance_topology_and_vertex_budget(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    rings = {
        (zone.target_id, polygon_no, ring_no): list(map(tuple, ring))
        for zone in read_table(spark, data_dir, "target_zones").collect()
        for polygon_no, polygon in enumerate(zone.geometry, 1)
        for ring_no, ring in enumerate(polygon, 1)
    }
    simplified = {
        tuple(row[:4]): (row.lon, row.lat)
        for row in simplify_target_boundaries(spark, data_dir).collect()
    }
    retained_points = set(simplified.values())

    neighbours = defaultdict(set)
    for a, b in (
        edge for ring in rings.values() for edge in pairwise(ring) if edge[0] != edge[1]
    ):
        neighbours[a].add(b)
        neighbours[b].add(a)
    anchors = {ring[0] for ring in rings.values()} | {
        point for point in neighbours if len(neighbours[point]) > 2
    }
    assert anchors <= retained_points

    reference_count = 0
    for key, ring in rings.items():
        assert [simplified.get((*key, n)) for n in range(1, len(ring) + 1)] == [
            p if p in retained_points else None for p in ring
        ]
        path = np.column_stack(to_metres(*np.array(ring).T))
        retained_indices, anchor_indices = (
            [n for n, point in enumerate(ring) if point in points]
            for points in (retained_points, anchors)
        )
        assert len(retained_indices) >= 4
        assert all(
            compute_distances_to_chord(path[a : b + 1]).max(initial=0) <= 50
            for a, b in pairwise(retained_indices)
        )
        reference_count += max(
            4,
            len(anchor_indices)
            + sum(
                count_retained_interior_points(path[a : b + 1])
                for a, b in pairwise(anchor_indices)
            ),
        )
    assert len(simplified) <= 1.25 * reference_count
