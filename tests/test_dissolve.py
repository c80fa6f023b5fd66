"""Test dissolving zones into states against a brute-force polygon merge."""

from collections import Counter
from itertools import pairwise, product
from math import dist
from random import Random

import pytest

from rezone.plans.boundaries import dissolve_state_boundaries
from tests.support import (
    area,
    make_box_ring,
    in_metres,
    read_records,
    ring_area,
    write_tables,
)


@pytest.fixture(scope="module")
def patchwork_dir(tmp_path_factory):
    """Write a grid of zones with random state codes, producing many enclaves and parts that self-touch at a vertex."""
    rng, zones = Random(3), []
    for target_id, (x, y) in enumerate(product(range(24), repeat=2)):
        ring = make_box_ring(
            9 + x / 64, 50 + y / 64, 9 + (x + 1) / 64, 50 + (y + 1) / 64
        )[:: rng.choice((1, -1))]
        zones.append(
            (
                target_id,
                "",
                rng.choice(["01"] * 5 + ["02", None]),
                4326,
                [[[ring[0], *ring]]],
            )
        )
    return write_tables(tmp_path_factory.mktemp("patchwork"), target_zones=zones)


def count_edges(rings):
    return Counter(
        frozenset(map(tuple, edge))
        for ring in rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    )


def brute_force_dissolve(zones):
    """Merge same-state polygons that share an edge and return (state, polygon IDs, edge counts) for each part."""
    parts = []
    for zone in zones:
        for polygon_no, rings in enumerate(zone["geometry"], 1):
            state, polygon_ids, edge_counts = (
                zone["state_code"],
                [(zone["target_id"], polygon_no)],
                count_edges(rings),
            )
            for part in [
                part
                for part in parts
                if part[0] == state and not edge_counts.keys().isdisjoint(part[2])
            ]:
                parts.remove(part)
                polygon_ids, edge_counts = polygon_ids + part[1], edge_counts + part[2]
            parts.append((state, polygon_ids, edge_counts))
    return parts


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "patchwork_dir"])
def test_dissolve_builds_simple_rings_from_unshared_edges(request, spark, tables):
    zones = read_records(data_dir := request.getfixturevalue(tables), "target_zones")
    actual = sorted(dissolve_state_boundaries(spark, data_dir).collect())
    expected = sorted(brute_force_dissolve(zones), key=lambda part: min(part[1]))
    geometries = {zone["target_id"]: in_metres(zone)["geometry"] for zone in zones}
    for part, (state, polygon_ids, edge_counts) in zip(actual, expected, strict=True):
        (rings,) = part.geometry
        assert part[:5] == (
            *min(polygon_ids),
            state,
            len(dict(polygon_ids)),
            len(rings) - 1,
        )
        assert count_edges(rings) == Counter(
            edge for edge, count in edge_counts.items() if count == 1
        )
        assert all(
            ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
            for ring in rings
        )
        assert max(rings, key=ring_area) == rings[0]

        (projected_rings,) = in_metres({"srid": 4326, "geometry": part.geometry})[
            "geometry"
        ]
        assert 1e6 * part.area_km2 == pytest.approx(
            area(
                [
                    geometries[target_id][polygon_no - 1]
                    for target_id, polygon_no in polygon_ids
                ]
            ),
            1e-9,
        )
        assert 1e3 * part.perimeter_km == pytest.approx(
            sum(dist(*edge) for ring in projected_rings for edge in pairwise(ring))
        )
