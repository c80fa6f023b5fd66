"""Deduplicate zones with identical geometry so that an overlay block tests them only once."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa


def _serialize_polygons(polygons: pa.Table) -> list[bytes]:
    """Serialize each polygon's coordinates to bytes."""
    geometries = polygons["rings"].combine_chunks()
    rings = geometries.values
    coordinates = rings.values.to_numpy()
    offsets = rings.offsets.to_numpy()[geometries.offsets.to_numpy()]
    return [part.tobytes() for part in np.split(coordinates, offsets)[1:-1]]


def deduplicate_polygons(polygons: pa.Table) -> pa.Table:
    """Drop duplicate polygons within each zone, then keep the first zone per layer and distinct set of polygons.

    Row order is preserved. The added ``stands_for`` column lists the ids of all zones that a row's zone represents,
    including itself. Without deduplication, the cost would grow with the number of duplicates times the number of points.
    """
    layers, zone_ids, srids = (
        polygons[name].to_numpy().tolist() for name in ("layer", "zone_id", "srid")
    )
    geometry_rows_by_zone = defaultdict(dict)
    for row, geometry_key in enumerate(zip(srids, _serialize_polygons(polygons))):
        geometry_rows_by_zone[layers[row], zone_ids[row]].setdefault(geometry_key, row)

    zones_by_geometry = defaultdict(list)
    for (layer, zone_id), geometry_rows in geometry_rows_by_zone.items():
        zones_by_geometry[layer, frozenset(geometry_rows)].append(zone_id)

    zone_ids_by_row = {
        row: ids
        for (layer, _), ids in zones_by_geometry.items()
        for row in geometry_rows_by_zone[layer, ids[0]].values()
    }
    rows = np.array(sorted(zone_ids_by_row), np.int64)
    return polygons.take(rows).append_column(
        "stands_for",
        pa.array([zone_ids_by_row[row] for row in rows], pa.list_(pa.int64())),
    )
