"""Read and write boundary layers as GeoJSON.

Each nesting level is read as a string and parsed separately, so one malformed feature or field
does not invalidate the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rezone.functions.geometry import GEOMETRY_TYPE
from rezone.functions.projection import WGS84_SRID, UTM_32N_SRID
from rezone.runtime import with_column_evaluated_once
from rezone.sources.sinks import sink_json_lines

LAYER_PROPERTIES = {
    "feature_id": "bigint",
    "zone_id": "bigint",
    "zone_name": "string",
    "state_code": "string",
    "srid": "int",
}

# The JSON parser stops at the end of the first value. Wrap the document and append a sentinel field
# to detect truncated files and trailing text: in both cases the parser never reaches the sentinel.
_WRAPPED_JSON_SQL = """concat('{"document": ', trim(LEADING '\\ufeff' FROM content), ', "complete": true}')"""
_WRAPPER_SCHEMA = (
    "document struct<crs: string, features: array<string>>, complete boolean"
)
_STRICT_JSON_OPTIONS_SQL = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_FEATURE_STATUS_SQL = """CASE
    WHEN zone_no IS NULL THEN 'no_id'
    WHEN coalesce(array_size(flatten(geometry)), 0) = 0 THEN 'not_polygon'
    WHEN exists(flatten(geometry), ring -> coalesce(array_size(ring), 0) < 4) THEN 'short_ring'
    WHEN exists(flatten(geometry), ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
    WHEN exists(flatten(flatten(geometry)), spot -> get(spot, 0) + get(spot, 1) IS NULL) THEN 'not_polygon'
    ELSE 'ok'
END"""


def _parse_features_sql(id_field: str) -> str:
    """Build SQL that parses ``features``, an array of JSON strings, into an array of typed structs."""
    feature_sql = "from_json(feature, 'properties string, geometry struct<type: string, coordinates: string>')"
    polygons_sql = """CASE f.geometry.type
        WHEN 'Polygon' THEN concat('[', f.geometry.coordinates, ']')
        WHEN 'MultiPolygon' THEN f.geometry.coordinates
    END"""
    zone_no_sql = rf"regexp_substr(get_json_object(f.properties, '$.{id_field}'), r'\A[0-9]{{1,9}}\z')"
    force_2d_sql = (
        "rings -> transform(rings, ring -> transform(ring, spot -> slice(spot, 1, 2)))"
    )
    geometry_sql = (
        f"transform(from_json({polygons_sql}, '{GEOMETRY_TYPE}'), {force_2d_sql})"
    )
    struct_sql = (
        f"(bigint({zone_no_sql}) AS zone_no, f.properties, {geometry_sql} AS geometry)"
    )
    return (
        f"transform(transform(features, feature -> {feature_sql}), f -> {struct_sql})"
    )


def scan_boundaries(files: DataFrame, id_field: str = "id") -> DataFrame:
    """Parse the FeatureCollections in ``content`` into one row per feature, dropping ``content``.

    Adds ``feature_no``, ``srid``, ``zone_no`` (from ``id_field``), ``properties`` as a JSON string,
    ``geometry`` and ``status``, which is ``ok`` or the first validation error. An unparseable file
    produces a single row with feature number 0.
    """
    parse_sql = f"from_json({_WRAPPED_JSON_SQL}, '{_WRAPPER_SCHEMA}', {_STRICT_JSON_OPTIONS_SQL})"
    crs_name_sql = "get_json_object(parsed.document.crs, '$.properties.name')"
    return (
        with_column_evaluated_once(files, "parsed", expr(parse_sql))
        .selectExpr(
            "* EXCEPT (content, parsed)",
            "if(parsed.complete, parsed.document.features, NULL) AS features",
            f"if(endswith({crs_name_sql}, '{UTM_32N_SRID}'), {UTM_32N_SRID}, {WGS84_SRID}) AS file_srid",
        )
        .selectExpr(
            "* EXCEPT (features)",
            "features IS NOT NULL AS readable",
            f"posexplode_outer({_parse_features_sql(id_field)}) AS (place, feature)",
        )
        .where("place IS NOT NULL OR NOT readable")
        .selectExpr("* EXCEPT (feature)", "feature.*")
        .selectExpr(
            "* EXCEPT (place, readable, file_srid)",
            "coalesce(place + 1, 0) AS feature_no",
            "if(readable, file_srid, NULL) AS srid",
            f"if(readable, {_FEATURE_STATUS_SQL}, 'unreadable') AS status",
        )
    )


def scan_feature_lines(lines: DataFrame, id_field: str = "id") -> DataFrame:
    """Parse one feature per ``line``, like :func:`scan_boundaries` but without ``feature_no``.

    The CRS comes from the ``srid`` property and defaults to WGS 84. The ``zone_id`` property takes
    precedence over ``id_field``. Blank lines are skipped.
    """
    features = lines.where("trim(line) != ''").selectExpr(
        "*", "array(trim(LEADING '\\ufeff' FROM line)) AS features"
    )
    property_columns = {
        "zone_no": expr(
            "coalesce(try_cast(get_json_object(properties, '$.zone_id') AS bigint), zone_no)"
        ),
        "srid": expr(
            f"try_cast(coalesce(get_json_object(properties, '$.srid'), '{WGS84_SRID}') AS int)"
        ),
    }
    status_sql = f"""CASE
        WHEN properties IS NULL AND geometry IS NULL THEN 'unreadable'
        WHEN srid IN ({WGS84_SRID}, {UTM_32N_SRID}) THEN {_FEATURE_STATUS_SQL}
        ELSE 'unknown_srid'
    END AS status"""
    parsed = features.selectExpr(
        "* EXCEPT (line, features)", f"inline_outer({_parse_features_sql(id_field)})"
    )
    return parsed.withColumns(property_columns).selectExpr("*", status_sql)


def sink_boundaries(zones: DataFrame, folder: str, name: str) -> None:
    """Write zones as newline-delimited GeoJSON features, partitioned by ``layer``.

    One feature per line allows each layer to be written and read in parallel.
    """
    features = zones.selectExpr(
        "layer",
        "'Feature' AS type",
        f"struct({', '.join(LAYER_PROPERTIES)}) AS properties",
        "if(geometry IS NULL, NULL, ('MultiPolygon' AS type, geometry AS coordinates)) AS geometry",
    )
    sink_json_lines(features, folder, name, partition_by="layer")


def scan_boundary_layers(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the boundary layers written by :func:`sink_boundaries`."""
    properties_ddl = ", ".join(
        f"{field}: {data_type}" for field, data_type in LAYER_PROPERTIES.items()
    )
    schema = f"properties struct<{properties_ddl}>, geometry struct<coordinates: {GEOMETRY_TYPE}>, layer string"
    features = spark.read.schema(schema).json(f"{folder}/{name}", mode="FAILFAST")
    return features.selectExpr(
        "layer", "properties.*", "geometry.coordinates AS geometry"
    )
