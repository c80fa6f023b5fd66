"""Build crosswalks from census points: how each source zone's population is distributed across other zones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    struct,
    when,
)

from rezone.operators.groups import with_group_fractions, with_group_sums
from rezone.operators.spatial import overlay
from rezone.operators.spatial.overlay import (
    TARGET_LAYER,
    VARIANT_TARGET_LAYER,
    VARIANT_WEST_LAYER,
    WEST_LAYER,
)
from rezone.rules import COVERAGE, Coverage
from rezone.runtime import MAX_YEARS, materialize

SOURCE_KEY = ("vintage", "source_id")


def overlay_pairs(
    points: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    measures: Sequence[str] = ("population",),
    coverage: Coverage = COVERAGE,
    western: DataFrame | None = None,
    variant_targets: DataFrame | None = None,
) -> DataFrame:
    """Sum the points' ``measures`` per vintage, source zone and target zone.

    Vintages from before all states voted are matched against the ``western`` zones only, so that imprecise
    boundaries allocate no population to the east. By default, these are the targets filtered by state.
    Points without a source or target zone are dropped. Variants of one vintage can share a single pass over
    the points if their vintage numbers differ by multiples of ``MAX_YEARS``. Vintages numbered ``MAX_YEARS``
    or higher are matched against ``variant_targets``, if given.
    """
    in_west = col("state_code").isin(*coverage.western_states)
    is_west_only = col("vintage") % MAX_YEARS < coverage.everyone_from
    target_layers = {
        TARGET_LAYER: targets,
        WEST_LAYER: targets.where(in_west) if western is None else western,
    }
    matched_layer = when(is_west_only, WEST_LAYER).otherwise(TARGET_LAYER)
    if variant_targets is not None:
        target_layers |= {
            VARIANT_TARGET_LAYER: variant_targets,
            VARIANT_WEST_LAYER: variant_targets.where(in_west),
        }
        variant_layer = when(is_west_only, VARIANT_WEST_LAYER).otherwise(
            VARIANT_TARGET_LAYER
        )
        matched_layer = when(col("vintage") < MAX_YEARS, matched_layer).otherwise(
            variant_layer
        )

    layers = (
        overlay.build_target_layer(layer_zones, layer=layer)
        for layer, layer_zones in target_layers.items()
    )
    zones = overlay.tile_zones(
        reduce(DataFrame.union, layers, overlay.build_source_layers(sources))
    )
    target_by_layer = map_from_arrays(
        lit(list(target_layers)), array(*map(zones.zone_in, target_layers))
    )
    return (
        overlay.join_points_in_zones(points, zones, sums=measures)
        .withColumn("target_by_layer", target_by_layer)
        .transform(overlay.explode_vintages)
        .withColumn("target_id", col("target_by_layer")[matched_layer])
        .where("source_id IS NOT NULL AND target_id IS NOT NULL")
        .groupBy(*SOURCE_KEY, "target_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def overlap_fractions(pairs: DataFrame, **extra_measures: str) -> DataFrame:
    """Add each pair's ``fraction`` of its source zone's population, plus fractions for any ``extra_measures``."""
    return with_group_fractions(
        materialize(pairs), SOURCE_KEY, fraction="population", **extra_measures
    )


def locate_in_vintages(
    points: DataFrame, sources: DataFrame, keep: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Return one row per point and vintage in which the point falls in a source zone with a non-null id."""
    located = overlay.join_points_in_zones(
        points, overlay.tile_zones(overlay.build_source_layers(sources)), keep, sums
    )
    return overlay.explode_vintages(located).where("source_id IS NOT NULL")


def redistricting_moves(points: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the population overlap between each source zone and each zone of the next vintage.

    ``from_total`` is the population summed over all pairs of the earlier zone.
    """
    moves = (
        overlay.join_points_in_zones(
            points,
            overlay.tile_zones(overlay.build_source_layers(sources)),
            sums=["population"],
        )
        .selectExpr("*", "posexplode(zones) AS (place, zone)")
        .selectExpr(
            "zone.layer AS vintage",
            "get(zones, place + 1).layer AS next_vintage",
            "zone.zone_id AS source_id",
            "get(zones, place + 1).zone_id AS next_source_id",
            "population",
        )
        .where("source_id IS NOT NULL AND next_source_id IS NOT NULL")
        .groupBy("vintage", "next_vintage", "source_id", "next_source_id")
        .agg(F.sum("population").alias("population"))
    )
    return with_group_sums(materialize(moves), SOURCE_KEY, from_total="population")


def resolve_origin_zones(links: DataFrame, longest_chain: int) -> DataFrame:
    """Resolve each zone's predecessor link (``first_vintage``, ``first_source_id``) to its earliest ancestor.

    Pointer jumping doubles the hops covered on each pass, so a chain of n links takes log n joins.
    """
    origin_key = ["first_vintage", "first_source_id"]
    hops = 1
    while hops < longest_chain:
        links = materialize(links)
        ancestors = links.select(*SOURCE_KEY, struct(*origin_key)).toDF(
            *origin_key, "further"
        )
        links = links.join(ancestors, origin_key, "left").select(
            *SOURCE_KEY,
            *(coalesce(f"further.{name}", name).alias(name) for name in origin_key),
        )
        hops *= 2
    return links
