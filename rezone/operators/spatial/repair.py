"""Repair the topology of each boundary layer: remove overlaps, merge slivers and fill gaps.

Splitting a layer into regions already removes its overlaps. Regions that are too small or too narrow are then
merged into the neighbour with the longest shared border, and the remaining borders are assembled into rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
)

from rezone.operators.groups import aggregate_for_join
from rezone.operators.spatial.lattice import VERTICES_PER_TILE
from rezone.operators.spatial.regions import compute_region_borders, relabel_faces
from rezone.operators.spatial.rings import RINGS_TYPE, string_seamless_rings
from rezone.runtime import materialize


def _classify_regions(
    borders: DataFrame, min_area: float, max_gap_width: float
) -> DataFrame:
    """Return each region's ``feature_id``, its merge target (``heir``), if any, and an ``is_land`` flag."""
    regions = materialize(
        borders.groupBy("vintage", "face", "feature_id").agg(
            expr(f"sum(area) < {min_area} AS is_tiny"),
            expr(f"2 * sum(area) < {max_gap_width} * sum(length) AS is_narrow"),
            expr("bool_or(across IS NULL) AS is_open"),
        )
    )
    merge_targets = regions.where("feature_id IS NOT NULL AND NOT is_tiny").selectExpr(
        "vintage", "face AS across"
    )
    neighbours = borders.groupBy("vintage", "face", "across").agg(
        F.round(F.sum("length"), 3).alias("length")
    )
    neighbour_stats = aggregate_for_join(
        neighbours.join(merge_targets, ["vintage", "across"], "left_semi"),
        ["vintage", "face"],
        count("*").alias("neighbours"),
        expr("max((length, across)).across AS closest"),
    )
    # An uncovered region inside a single zone is an intentional hole, such as a lake, rather than a gap.
    return regions.join(neighbour_stats, ["vintage", "face"], "left").selectExpr(
        "vintage",
        "face",
        "feature_id",
        "feature_id IS NULL AND NOT is_open AND neighbours > 1 AS is_gap",
        "if(is_tiny AND NOT is_open OR is_gap AND is_narrow, closest, NULL) AS heir",
        "feature_id IS NOT NULL OR is_gap AS is_land",
    )


def repair_layers(
    features: DataFrame,
    min_area: float,
    max_gap_width: float,
    vertices_per_tile: int = VERTICES_PER_TILE,
) -> DataFrame:
    """Return the repaired ``geometry`` per ``vintage`` and ``feature_id``, from materialized features in metres.

    Regions below ``min_area`` and enclosed gaps with a mean width below ``max_gap_width`` are merged into a
    neighbour. A wider gap between zones, e.g. from a missing zone, becomes a row with a null ``feature_id``.
    Lakes, islands and coastal inlets are preserved. Features with no remaining area are dropped.
    """
    borders = materialize(compute_region_borders(features, vertices_per_tile))
    regions = materialize(_classify_regions(borders, min_area, max_gap_width))
    merge_mapping = regions.where("heir IS NOT NULL").selectExpr(
        "vintage", "face AS old", "heir AS new"
    )
    return (
        relabel_faces(borders.drop("feature_id"), merge_mapping)
        .join(regions.where("is_land"), ["vintage", "face"])
        .groupBy("vintage", "face", "feature_id")
        .agg(flatten(collect_list("sides")).alias("sides"))
        .withColumn("rings", arrow_udf(string_seamless_rings, RINGS_TYPE)("sides"))
        .groupBy(
            "vintage", "feature_id", expr("if(feature_id IS NULL, face, NULL) AS gap")
        )
        .agg(sort_array(collect_list("rings")).alias("geometry"))
        .drop("gap")
    )
