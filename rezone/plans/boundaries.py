"""Import, validate, merge and export boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, expr, lit

from rezone.functions.geometry import (
    area_sql,
    perimeter_sql,
    vertex_count_sql,
    vertices_sql,
)
from rezone.functions.projection import UTM_32N_SRID, reproject
from rezone.operators.groups import distinct_keys, latest_per_key
from rezone.operators.spatial import outlines
from rezone.operators.spatial.dissolve import dissolve
from rezone.operators.spatial.polygonize import polygonize
from rezone.operators.spatial.repair import repair_layers
from rezone.operators.spatial.simplify import RING_KEY, simplify_outlines
from rezone.operators.spatial.tiles import with_bounds
from rezone.rules import ElectionRules
from rezone.runtime import (
    MAX_KEY_LIST_BYTES,
    broadcast_if_small,
    materialize,
    resolve_output_folder,
    repartition_if_small,
)
from rezone.sources.archive import extract_vintage
from rezone.sources.geojson import (
    scan_boundaries,
    scan_boundary_layers,
    sink_boundaries,
)
from rezone.sources.sinks import sink_parquet
from rezone.sources.tables import read_rules, read_table, read_vintages

# Polygons smaller than one census cell (in square metres) are treated as slivers.
SLIVER_AREA = 10_000

# In metres: the widest gap attributable to tracing error, and the deviation that is invisible on a web map.
TRACING_GAP = 500
WEB_MAP_TOLERANCE = 50

LAYERS_FOLDER = "boundary_layers"
WEST_SUFFIX = "_west"


def _read_revised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_boundaries(
        repartition_if_small(read_table(spark, data_dir, "boundary_files"))
    ).select(
        "file_id",
        "feature_no",
        "received_at",
        extract_vintage("file_name").alias("vintage"),
        expr("first_source_id + zone_no - 1 AS source_id"),
        "srid",
        "status",
        expr("if(status = 'ok', geometry, NULL) AS geometry"),
        expr(f"{_new_feature_id_sql('file_id, feature_no')} AS feature_id"),
    )


def _new_feature_id_sql(key_sql: str) -> str:
    """Return SQL for a new feature's deterministic surrogate id. It is negative to avoid colliding with input ids."""
    return f"-1 - shiftrightunsigned(xxhash64({key_sql}), 1)"


def _quarantine_invalid_features(features: DataFrame, folder: str) -> None:
    sink_parquet(
        features.where("status != 'ok'").drop("geometry", "feature_id"),
        folder,
        "quarantined_features",
    )


def import_boundary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load GeoJSON files into a typed zone table, quarantine invalid features, and summarize every feature."""
    folder = resolve_output_folder(spark, output_dir)
    features = materialize(_read_revised_features(spark, data_dir))
    sink_parquet(
        features.where("status = 'ok'").drop("status"), folder, "imported_zones"
    )
    _quarantine_invalid_features(features, folder)
    return features.selectExpr(
        "* EXCEPT (received_at, geometry, feature_id)",
        "array_size(geometry) AS polygons",
        "array_size(flatten(geometry)) AS rings",
        f"array_size({vertices_sql('geometry')}) AS vertices",
    )


def merge_revisions(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Upsert each zone's latest valid revision into the source layers, and write them with an ``action`` per row."""
    features = materialize(_read_revised_features(spark, data_dir))
    _quarantine_invalid_features(features, folder)

    zone_key = ["vintage", "source_id"]
    sources = read_table(spark, data_dir, "source_zones")
    revisions = features.where("status = 'ok'")
    existing_keys = sources.selectExpr(*zone_key, "'replaced' AS action").distinct()
    upserts = (
        latest_per_key(revisions, zone_key, ("received_at", "file_id", "feature_no"))
        .join(existing_keys, zone_key, "left")
        .fillna("inserted", "action")
        .select("feature_id", *zone_key, "srid", "geometry", "action", "file_id")
    )
    revised_keys = broadcast_if_small(
        distinct_keys(revisions, zone_key), MAX_KEY_LIST_BYTES
    )
    unchanged = sources.join(revised_keys, zone_key, "left_anti").select(
        *sources.columns, lit("kept").alias("action")
    )
    return sink_parquet(
        unchanged.unionByName(upserts, allowMissingColumns=True),
        folder,
        "revised_zones",
    )


def apply_boundary_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each zone's latest valid revision into the source layers, and return a summary per zone."""
    return (
        merge_revisions(spark, data_dir, resolve_output_folder(spark, output_dir))
        .where("source_id IS NOT NULL")
        .groupBy("vintage", "source_id", "action", "file_id")
        .agg(
            count("*").alias("features"),
            expr(f"sum({vertex_count_sql('geometry')}) AS vertices"),
        )
    )


def find_self_crossing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-intersecting rings in revised features before they are merged into a layer."""
    valid_features = _read_revised_features(spark, data_dir).where("status = 'ok'")
    return outlines.find_self_intersections(valid_features, ["file_id", "feature_no"])


def export_layers(
    sources: DataFrame, targets: DataFrame, rules: ElectionRules, folder: str
) -> str:
    """Write each source layer, the target layer and its western subset as GeoJSON, and return their directory."""
    source_layers = sources.selectExpr(
        "'wkr' || vintage AS layer",
        "feature_id",
        "source_id AS zone_id",
        "srid",
        "geometry",
    )
    target_layers = targets.selectExpr(
        f"'wkr{rules.target_vintage}' AS layer",
        *("target_id AS feature_id", "target_id AS zone_id", "* EXCEPT (target_id)"),
    )
    western_zones = target_layers.where(
        col("state_code").isin(*rules.coverage.western_states)
    )
    target_layers = target_layers.union(
        western_zones.withColumn("layer", concat("layer", lit(WEST_SUFFIX)))
    )
    sink_boundaries(
        target_layers.unionByName(source_layers, allowMissingColumns=True),
        folder,
        LAYERS_FOLDER,
    )
    return f"{folder}/{LAYERS_FOLDER}"


def export_boundary_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each source layer, the target layer and its western subset as GeoJSON, and summarize the output."""
    sources, targets = (
        read_table(spark, data_dir, name) for name in ("source_zones", "target_zones")
    )
    folder = resolve_output_folder(spark, output_dir)
    export_layers(sources, targets, read_rules(spark, data_dir), folder)
    exported = scan_boundary_layers(spark, folder, LAYERS_FOLDER).selectExpr(
        "*",
        "coalesce(array_size(geometry), 0) AS polygons",
        f"{vertex_count_sql('geometry')} AS vertices",
    )
    return with_bounds(exported, vertices_sql("geometry")).drop("geometry")


def reproject_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject both zone tables to metres, write them, and return their vertices."""
    folder = resolve_output_folder(spark, output_dir)

    def reproject_and_write(layer: str, id_column: str) -> DataFrame:
        zones = reproject(
            repartition_if_small(read_table(spark, data_dir, f"{layer}_zones"))
        )
        written = sink_parquet(zones, folder, f"{layer}_zones_in_metres")
        return written.selectExpr(
            f"'{layer}' AS layer", f"{id_column} AS feature_id", "geometry"
        )

    zones = reproject_and_write("source", "feature_id").union(
        reproject_and_write("target", "target_id")
    )
    return outlines.explode_vertices(zones)


def flag_slivers(
    spark: SparkSession, data_dir: str, min_area: float = SLIVER_AREA
) -> DataFrame:
    """Find the sliver polygons that tracing left in the source layers."""
    slivers = outlines.find_slivers(
        repartition_if_small(read_table(spark, data_dir, "source_zones")), min_area
    )
    return slivers.select(
        "feature_id", "polygon_no", "vintage", "source_id", "area", "only_polygon"
    )


def repair_boundary_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_area: float = SLIVER_AREA,
    max_gap_width: float = TRACING_GAP,
) -> DataFrame:
    """Merge slivers, close gaps and remove overlaps, so that each source layer covers its area exactly once.

    The output table can be used in place of ``source_zones``. It has every feature, in metres, with an
    ``action``: ``kept``, ``reshaped``, ``removed`` (a duplicate or a sliver), or ``empty`` (no input geometry).
    Gaps that are too wide to distribute among neighbouring zones are ``added`` with a null ``source_id``
    and a negative feature id.
    """
    zones = reproject(repartition_if_small(read_table(spark, data_dir, "source_zones")))
    features = materialize(
        zones.selectExpr("*", f"coalesce({area_sql('geometry')}, 0) AS area_before")
    )
    original = features.selectExpr(
        "* EXCEPT (srid, geometry)",
        "coalesce(array_size(geometry), 0) AS polygons_before",
    )
    # The area tolerance scales with the perimeter, since rounding to centimetres alone can shift the border.
    action_sql = f"""CASE
        WHEN feature_id IS NULL THEN 'added'
        WHEN polygons_before = 0 THEN 'empty'
        WHEN geometry IS NULL THEN 'removed'
        WHEN size(geometry) = polygons_before
            AND abs(area_after - area_before) < 0.01 * {perimeter_sql("geometry")} THEN 'kept'
        ELSE 'reshaped'
    END"""
    repaired = (
        original.join(
            repair_layers(features, min_area, max_gap_width),
            ["vintage", "feature_id"],
            "full",
        )
        .selectExpr("*", f"coalesce({area_sql('geometry')}, 0) AS area_after")
        .selectExpr(
            f"coalesce(feature_id, {_new_feature_id_sql('vintage, geometry')}) AS feature_id",
            "vintage",
            "source_id",
            f"{UTM_32N_SRID} AS srid",
            "geometry",
            f"{action_sql} AS action",
            "coalesce(area_before, 0) AS area_before",
            "area_after",
        )
    )
    return sink_parquet(
        repaired, resolve_output_folder(spark, output_dir), "repaired_zones"
    )


def polygonize_traced_borders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_area: float = SLIVER_AREA,
) -> DataFrame:
    """Polygonize each traced layer together with the western state borders, and flag the slivers.

    Traced lines never match a state border exactly, so the faces in between need manual correction.
    Those below ``min_area`` square metres are flagged as ``sliver``. All faces are written to ``traced_faces``.
    """
    coverage = read_rules(spark, data_dir).coverage
    vintages = [
        vintage
        for vintage in read_vintages(spark, data_dir)
        if vintage < coverage.everyone_from
    ]
    features = repartition_if_small(read_table(spark, data_dir, "source_zones"))
    western_zones = read_table(spark, data_dir, "target_zones").where(
        col("state_code").isin(*coverage.western_states)
    )
    faces = (
        polygonize(reproject(features), reproject(western_zones), vintages)
        .withColumn("area", expr(area_sql("geometry")))
        .select(
            "vintage",
            "source_id",
            "state_code",
            "area",
            (col("area") < min_area).alias("sliver"),
            "geometry",
        )
    )
    return sink_parquet(faces, resolve_output_folder(spark, output_dir), "traced_faces")


def dissolve_state_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the target zones by state, with one row per connected component."""
    parts = dissolve(
        repartition_if_small(read_table(spark, data_dir, "target_zones")),
        by="state_code",
    )
    return reproject(parts.withColumn("outline", col("geometry"))).selectExpr(
        *("target_id", "polygon_no", "state_code", "targets"),
        "size(outline[0]) - 1 AS holes",
        f"{area_sql('geometry')} / 1e6 AS area_km2",
        f"{perimeter_sql('geometry')} / 1e3 AS perimeter_km",
        "outline AS geometry",
    )


def target_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of adjacent target zones and the length of their shared border."""
    targets = read_table(spark, data_dir, "target_zones")
    return (
        outlines.find_shared_borders(repartition_if_small(targets))
        .join(targets.selectExpr("target_id", "state_code"), "target_id")
        .join(
            targets.selectExpr(
                "target_id AS neighbour_id", "state_code AS other_state"
            ),
            "neighbour_id",
        )
        .selectExpr(
            "target_id",
            "neighbour_id",
            "edges",
            "border_length",
            "state_code != other_state AS state_border",
        )
    )


def simplify_target_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = WEB_MAP_TOLERANCE
) -> DataFrame:
    """Simplify the target boundaries for web maps to within ``tolerance`` metres, preserving shared borders."""
    vertices = simplify_outlines(
        repartition_if_small(read_table(spark, data_dir, "target_zones")), tolerance
    )
    return vertices.selectExpr(*RING_KEY, "vertex_no", "x AS lon", "y AS lat")
