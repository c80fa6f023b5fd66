"""Project longitude and latitude (EPSG:4326) to metres (EPSG:25832).

Implements the Krüger transverse Mercator series as given by Karney, "Transverse Mercator with an
accuracy of a few nanometers", Journal of Geodesy 85 (2011). With four terms, the error is well below a
millimetre within 1,000 km of the central meridian. Both coordinate systems are assumed to share a datum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from rezone.functions.edges import coordinates
from rezone.functions.geometry import GEOMETRY_TYPE

WGS84_SRID = 4326
UTM_32N_SRID = 25832

# The GRS 80 ellipsoid and the parameters of UTM zone 32N.
SEMI_MAJOR_AXIS = 6_378_137.0
FLATTENING = 1 / 298.257222101
CENTRAL_MERIDIAN = 9
SCALE = 0.9996
FALSE_EASTING = 500_000

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_RADIUS = (
    SCALE
    * SEMI_MAJOR_AXIS
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)

# Series coefficients, keyed by angle multiplier.
_SERIES_COEFFICIENTS = {
    2: _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 5 * _THIRD_FLATTENING**3 / 16
    + 41 * _THIRD_FLATTENING**4 / 180
    - 127 * _THIRD_FLATTENING**5 / 288,
    4: 13 * _THIRD_FLATTENING**2 / 48
    - 3 * _THIRD_FLATTENING**3 / 5
    + 557 * _THIRD_FLATTENING**4 / 1440
    + 281 * _THIRD_FLATTENING**5 / 630,
    6: 61 * _THIRD_FLATTENING**3 / 240
    - 103 * _THIRD_FLATTENING**4 / 140
    + 15061 * _THIRD_FLATTENING**5 / 26880,
    8: 49561 * _THIRD_FLATTENING**4 / 161280 - 179 * _THIRD_FLATTENING**5 / 168,
}


def with_metres(
    points: DataFrame,
    degrees: tuple[str, str] = ("lon", "lat"),
    metres: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Add easting and northing columns, named by ``metres``, projected from the ``degrees`` columns."""
    (lon, lat), (x, y) = degrees, metres
    east_series = " + ".join(
        f"{coeff}D * cos({k} * xi) * sinh({k} * eta)"
        for k, coeff in _SERIES_COEFFICIENTS.items()
    )
    north_series = " + ".join(
        f"{coeff}D * sin({k} * xi) * cosh({k} * eta)"
        for k, coeff in _SERIES_COEFFICIENTS.items()
    )
    return (
        points.selectExpr(
            "*",
            f"radians({lon} - {CENTRAL_MERIDIAN}) AS turn",
            f"sin(radians({lat})) AS sine",
        )
        .selectExpr(
            "*",
            f"atanh(sine) - {_ECCENTRICITY}D * atanh({_ECCENTRICITY}D * sine) AS psi",
        )
        .selectExpr(
            "*",
            "atan2(sinh(psi), cos(turn)) AS xi",
            "atanh(sin(turn) / cosh(psi)) AS eta",
        )
        .selectExpr(
            "* EXCEPT (turn, sine, psi, xi, eta)",
            f"{FALSE_EASTING} + {_RADIUS}D * (eta + {east_series}) AS {x}",
            f"{_RADIUS}D * (xi + {north_series}) AS {y}",
        )
    )


def to_metres(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply the :func:`with_metres` projection to NumPy arrays inside a Spark task."""
    delta_lon = np.radians(lon - CENTRAL_MERIDIAN)
    sin_lat = np.sin(np.radians(lat))
    psi = np.arctanh(sin_lat) - _ECCENTRICITY * np.arctanh(_ECCENTRICITY * sin_lat)
    xi = np.arctan2(np.sinh(psi), np.cos(delta_lon))
    eta = np.arctanh(np.sin(delta_lon) / np.cosh(psi))
    east_series = sum(
        coeff * np.cos(k * xi) * np.sinh(k * eta)
        for k, coeff in _SERIES_COEFFICIENTS.items()
    )
    north_series = sum(
        coeff * np.sin(k * xi) * np.cosh(k * eta)
        for k, coeff in _SERIES_COEFFICIENTS.items()
    )
    return FALSE_EASTING + _RADIUS * (eta + east_series), _RADIUS * (xi + north_series)


def _reproject_nested(lists: pa.Array, srids: pa.Array) -> pa.Array:
    """Recursively reproject the innermost [x, y] points of nested lists, using each row's source SRID."""
    if pa.types.is_list(lists.type.value_type):
        children = _reproject_nested(
            lists.flatten(), srids.take(lists.value_parent_indices())
        )
        return pa.ListArray.from_arrays(
            pc.subtract(lists.offsets, lists.offsets[0]), children, mask=lists.is_null()
        )
    coords = np.column_stack(coordinates(lists))
    in_degrees = srids.to_numpy() != UTM_32N_SRID
    coords[in_degrees] = np.column_stack(
        to_metres(coords[in_degrees, 0], coords[in_degrees, 1])
    )
    return pa.ListArray.from_arrays(
        np.arange(0, coords.size + 1, 2, dtype=np.int32), coords.ravel()
    )


def reproject(zones: DataFrame) -> DataFrame:
    """Reproject ``geometry`` to metres and update ``srid``, preserving the nesting and all other columns.

    Spark would interpret the series per vertex inside nested lambdas. Vectorizing the projection over
    a whole Arrow batch is several times faster.
    """
    reproject_udf = arrow_udf(_reproject_nested, GEOMETRY_TYPE)
    return zones.withColumns(
        {"geometry": reproject_udf("geometry", "srid"), "srid": lit(UTM_32N_SRID)}
    )


def bounds_in_degrees(boxes: DataFrame) -> DataFrame:
    """Convert ``min_x``, ``min_y``, ``max_x`` and ``max_y`` from metres to an enclosing bounding box in degrees.

    Only the centre is converted, using the first term of the inverse series. The bounding circle is
    padded by 1% for scale distortion and by about 100 m for the omitted terms.
    """
    first_coeff = f"{_SERIES_COEFFICIENTS[2]}D"
    circles = boxes.selectExpr(
        "*",
        f"(min_y + max_y) / 2 / {_RADIUS}D AS map_xi",
        f"((min_x + max_x) / 2 - {FALSE_EASTING}) / {_RADIUS}D AS map_eta",
        f"map_xi - {first_coeff} * sin(2 * map_xi) * cosh(2 * map_eta) AS xi",
        f"map_eta - {first_coeff} * cos(2 * map_xi) * sinh(2 * map_eta) AS eta",
        "asin(sin(xi) / cosh(eta)) AS chi",
        f"degrees(chi + {2 * _THIRD_FLATTENING}D * sin(2 * chi) + {7 * _THIRD_FLATTENING**2 / 3}D * sin(4 * chi)) AS centre_lat",
        f"{CENTRAL_MERIDIAN} + degrees(atan2(sinh(eta), cos(xi))) AS centre_lon",
        f"1.01D * degrees(hypot(max_x - min_x, max_y - min_y) / 2 / {_RADIUS}D) + 0.001D AS lat_reach",
        "lat_reach / cos(radians(least(abs(centre_lat) + lat_reach, 89.9D))) AS lon_reach",
    )
    degree_bounds = {
        "min_x": "centre_lon - lon_reach",
        "min_y": "centre_lat - lat_reach",
        "max_x": "centre_lon + lon_reach",
        "max_y": "centre_lat + lat_reach",
    }
    return circles.selectExpr(
        *(name for name in boxes.columns if name not in degree_bounds),
        *(
            f"if(srid = {UTM_32N_SRID}, {bound}, {name}) AS {name}"
            for name, bound in degree_bounds.items()
        ),
    )
