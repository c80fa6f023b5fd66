"""SQL expressions for planar measurements of rings, polygons and geometries.

A geometry is an array of polygons, a polygon is an array of closed rings (exterior ring first), and
a ring is an array of [x, y] vertices.
"""

from __future__ import annotations

GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def signed_area_sql(ring: str) -> str:
    """Return SQL for a ring's signed area, which is positive for counter-clockwise rings.

    The y coordinates are taken relative to the first vertex to avoid precision loss with large coordinates.
    """
    return f"""aggregate(
        zip_with({ring}, slice({ring}, 2, size({ring})),
                 (a, b) -> (a[0] - b[0]) * (a[1] - {ring}[0][1] + (b[1] - {ring}[0][1]))),
        0D, (total, strip) -> total + coalesce(strip / 2, 0))"""


def polygon_area_sql(rings: str) -> str:
    """Return SQL for the area of a polygon's exterior ring minus its holes."""
    return f"""aggregate(
        transform({rings}, (ring, i) -> if(i = 0, 1, -1) * abs({signed_area_sql("ring")})),
        0D, (total, part) -> total + part)"""


def area_sql(geometry: str) -> str:
    """Return SQL for the total area of a geometry's polygons."""
    return f"aggregate({geometry}, 0D, (total, rings) -> total + {polygon_area_sql('rings')})"


def length_sql(path: str) -> str:
    """Return SQL for the length of a ring or polyline."""
    return f"""aggregate(
        zip_with({path}, slice({path}, 2, size({path})), (a, b) -> hypot(b[0] - a[0], b[1] - a[1])),
        0D, (total, edge) -> total + coalesce(edge, 0))"""


def perimeter_sql(geometry: str) -> str:
    """Return SQL for the total length of a geometry's rings, including holes."""
    return f"aggregate(flatten({geometry}), 0D, (total, ring) -> total + {length_sql('ring')})"


def vertices_sql(geometry: str) -> str:
    """Return SQL for all vertices of a geometry, including each ring's closing vertex."""
    return f"flatten(flatten({geometry}))"


def vertex_count_sql(geometry: str) -> str:
    """Return SQL for a geometry's vertex count; 0 for a null geometry."""
    return f"coalesce(array_size({vertices_sql(geometry)}), 0)"


def cell_range_sql(low: str, high: str, cell_size: str | float) -> str:
    """Return SQL for the indices of the grid cells that an interval intersects along one axis."""
    return f"sequence(floor(({low}) / double({cell_size})), floor(({high}) / double({cell_size})))"
