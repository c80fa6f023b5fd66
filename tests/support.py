"""Test helpers for writing input tables, running DuckDB reference queries and computing geometry by brute force."""

import math
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rezone.definitions import build_sql_definition
from rezone.functions.projection import UTM_32N_SRID, to_metres

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_GEOMETRY_COLUMNS = {
    "srid": _INT,
    "geometry": pa.list_(pa.list_(pa.list_(pa.list_(_DOUBLE)))),
}
_FILE_COLUMNS = {
    "file_id": _LONG,
    "file_name": _TEXT,
    "first_source_id": _LONG,
    "received_at": _TIME,
}
TABLE_COLUMNS = {
    "population_points": {"point_id": _LONG, "lon": _DOUBLE, "lat": _DOUBLE}
    | dict.fromkeys(("population", "adult_citizens", "municipality_id"), _LONG),
    "target_zones": {"target_id": _LONG, "zone_name": _TEXT, "state_code": _TEXT}
    | _GEOMETRY_COLUMNS,
    "source_zones": {"feature_id": _LONG, "vintage": _INT, "source_id": _LONG}
    | _GEOMETRY_COLUMNS,
    "boundary_files": _FILE_COLUMNS | {"content": _TEXT},
    "zone_overlaps": {
        "source_id": _LONG,
        "target_id": _LONG,
        "vintage": _INT,
        "fraction": _DOUBLE,
    },
    "result_sheets": _FILE_COLUMNS | {"content": pa.binary()},
    "official_sheets": {
        "file_id": _LONG,
        "first_target_id": _LONG,
        "content": pa.binary(),
    },
    "zone_reports": {
        "report_id": _LONG,
        "period": _INT,
        "source_id": _LONG,
        "zone_name": _TEXT,
        "ballot": _TEXT,
    }
    | dict.fromkeys(("eligible", "voters", "valid", "invalid"), _LONG)
    | {"party_votes": pa.list_(pa.struct({"party": _TEXT, "votes": _LONG}))}
    | dict.fromkeys(("reported_at", "received_at"), _TIME),
    "election_calendar": {"vintage": _INT, "period": _INT},
    "party_aliases": {"rule_no": _LONG, "pattern": _TEXT, "replacement": _TEXT},
    "party_glossary": {"party": _TEXT, "label": _TEXT},
}


def create_arrow_table(name, tuples):
    records = [dict(zip(TABLE_COLUMNS[name], row, strict=True)) for row in tuples]
    return pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[name]))


def write_tables(output_dir, **tables):
    """Write the input tables as Parquet from lists of tuples. Omitted tables are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir, name):
    return query_duckdb(data_dir, build_sql_definition(name))


def rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    tuples = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _normalize_for_comparison(table):
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            columns[name] = column.to_numpy()
        else:
            values = (
                column.cast(_LONG) if pa.types.is_timestamp(column.type) else column
            )
            columns[name] = pd.Series(map(repr, values.to_pylist()), dtype=object)
    pdf = pd.DataFrame(columns)
    sort_columns = sorted(pdf, key=lambda name: pdf[name].dtype == float)
    return pdf.sort_values(sort_columns, ignore_index=True)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or not pa.types.is_integer(
            expected_field.type
        ), actual_field.name
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
        rtol=1e-11,
        atol=1e-5,
    )


def make_box_ring(west, south, east, north):
    """Return a closed counter-clockwise ring for a bounding box."""
    corners = (west, south), (east, south), (east, north), (west, north), (west, south)
    return [[float(x), float(y)] for x, y in corners]


def generate_star_ring(rng, x, y, radius, n_vertices):
    """Generate a random non-self-intersecting ring around (x, y), with random winding order."""
    angles = [
        2 * math.pi * (i + rng.uniform(0, 0.9)) / n_vertices for i in range(n_vertices)
    ]
    radii = [radius * rng.uniform(0.4, 1) for _ in angles]
    ring = [
        [x + r * math.cos(angle), y + r * math.sin(angle)]
        for angle, r in zip(angles, radii)
    ]
    return [*ring, ring[0]][:: rng.choice((1, -1))]


def ring_area(ring):
    return (
        abs(
            sum(
                (x1 - x2) * (y1 + y2 - 2 * ring[0][1])
                for (x1, y1), (x2, y2) in pairwise(ring)
            )
        )
        / 2
    )


def area(geometry):
    return sum(
        ring_area(exterior) - sum(map(ring_area, holes))
        for exterior, *holes in geometry or []
    )


def _ring_contains(ring, x, y):
    crossing_edges = (
        [*map(Fraction, a + b)] for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y)
    )
    return (
        sum(
            x < x1 + (Fraction(y) - y1) * (x2 - x1) / (y2 - y1)
            for x1, y1, x2, y2 in crossing_edges
        )
        % 2
        == 1
    )


def contains(geometry, x, y):
    """Return whether a point is inside an exterior ring and outside its holes, using exact arithmetic."""
    return any(
        _ring_contains(exterior, x, y)
        and not any(_ring_contains(hole, x, y) for hole in holes)
        for exterior, *holes in geometry or []
    )


def read_records(data_dir, name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def copy_with_tables(data_dir, output_dir, **tables):
    """Copy a data directory, replacing the tables that are passed as lists of dictionaries."""
    Path(output_dir).mkdir()
    for name, columns in TABLE_COLUMNS.items():
        records = tables[name] if name in tables else read_records(data_dir, name)
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def in_metres(zone, shift=(0, 0)):
    """Return the zone record with its geometry projected to UTM 32N metres and translated by ``shift``."""

    def transform_ring(ring):
        coords = (
            np.array(ring)
            if zone["srid"] == UTM_32N_SRID
            else np.column_stack(to_metres(*np.array(ring).T))
        )
        return (coords + shift).tolist()

    return zone | {
        "srid": UTM_32N_SRID,
        "geometry": [
            list(map(transform_ring, rings)) for rings in zone["geometry"] or []
        ],
    }
