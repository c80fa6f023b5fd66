"""Validate the projection to metres against numerical integration, which is independent of the series expansion."""

from itertools import product

import numpy as np
import pytest

from rezone.functions import projection
from rezone.functions.geometry import GEOMETRY_TYPE
from tests.support import make_box_ring, rows

SAMPLE_POINTS = list(product((-3.0, 6.5, 9.0, 14.0, 21.0), (44.0, 48.0, 52.0, 58.0)))


def project_by_integration(lon, lat):
    """Project a point to Transverse Mercator by numerically integrating the meridian arc.

    The arc is analytically continued to the complex latitude that matches the point's complex isometric latitude.
    """
    e2 = projection.FLATTENING * (2 - projection.FLATTENING)

    def to_isometric_latitude(phi):
        return np.arcsinh(np.tan(phi)) - e2**0.5 * np.arctanh(e2**0.5 * np.sin(phi))

    phi = complex(np.radians(lat))
    target_psi = to_isometric_latitude(phi) + 1j * np.radians(lon - 9)
    for _ in range(20):
        phi -= (
            (to_isometric_latitude(phi) - target_psi)
            * (1 - e2 * np.sin(phi) ** 2)
            * np.cos(phi)
            / (1 - e2)
        )
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arc = (
        phi
        / 2
        * weights
        @ (6_378_137 * (1 - e2) / (1 - e2 * np.sin(phi * (nodes + 1) / 2) ** 2) ** 1.5)
    )
    return 500_000 + 0.9996 * arc.imag, 0.9996 * arc.real


def test_spark_and_numpy_projections_are_accurate_to_a_tenth_of_a_millimetre(spark):
    expected = np.array([project_by_integration(*point) for point in SAMPLE_POINTS])
    projected_df = projection.with_metres(
        spark.createDataFrame(SAMPLE_POINTS, "lon double, lat double")
    )
    assert np.abs(np.array(rows(projected_df))[:, 2:] - expected).max() < 1e-4
    assert (
        np.abs(
            np.column_stack(projection.to_metres(*np.array(SAMPLE_POINTS).T)) - expected
        ).max()
        < 1e-4
    )
    assert project_by_integration(9, 48) == pytest.approx(
        (500_000, 5_316_300.22), abs=0.01
    )


def test_reproject_preserves_nesting_and_skips_already_projected_geometries(spark):
    geom = [
        [make_box_ring(6, 48, 8, 50), make_box_ring(6.5, 48.5, 7, 49)],
        [make_box_ring(8, 48, 9, 50)],
    ]
    zones = [(1, 4326, geom), (2, 4326, None), (3, 25832, geom), (4, 4326, [])]
    zones = spark.createDataFrame(
        zones, f"id int, srid int, geometry {GEOMETRY_TYPE}"
    ).coalesce(1)
    (_, srid, projected), *other_rows = rows(projection.reproject(zones))

    assert (srid, other_rows) == (
        25832,
        [(2, 25832, None), (3, 25832, geom), (4, 25832, [])],
    )
    assert projected[0][1][2] == pytest.approx(project_by_integration(7, 49), abs=1e-4)
    assert (
        projected[0][0][0] == projected[0][0][-1]
        and projected[0][0][1] == projected[1][0][0]
    )


def test_bounds_in_degrees_enclose_every_corner(spark):
    boxes = [
        (
            lon,
            lat,
            25832,
            *map(
                float, (min(x, x + dx), min(y, y + dy), max(x, x + dx), max(y, y + dy))
            ),
        )
        for lon, lat in SAMPLE_POINTS
        for x, y in [project_by_integration(lon, lat)]
        for dx, dy in product((-200_000, -50, 0, 3_000), repeat=2)
    ]
    schema = "lon double, lat double, srid int, min_x double, min_y double, max_x double, max_y double"
    bounds_df = projection.bounds_in_degrees(spark.createDataFrame(boxes, schema))
    assert bounds_df.where(
        "lon NOT BETWEEN min_x AND max_x OR lat NOT BETWEEN min_y AND max_y"
    ).isEmpty()
