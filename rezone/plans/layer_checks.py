"""Measure the impact of errors in the source boundary layers and detect incorrect or missing zone IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rezone.functions.calendar import Calendar
from rezone.operators.crosswalk import (
    SOURCE_KEY,
    locate_in_vintages,
    redistricting_moves,
)
from rezone.operators.groups import distinct_keys
from rezone.operators.sensitivity import (
    compute_restated_share_ranges,
    build_shifted_variants,
    compute_variant_overlaps,
)
from rezone.operators.spatial import overlay
from rezone.operators.spatial.border_distance import compute_population_near_borders
from rezone.plans.inputs import read_tallies, read_usable_points
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize, repartition_if_small
from rezone.sources.tables import read_calendar, read_rules, read_table

# Earlier vintages were traced from printed maps.
FIRST_DIGITAL_VINTAGE = 1990

# Typical and occasional positional errors of a traced border, in metres.
TRACING_ERRORS = (300, 1_000)


def layer_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population in each source layer's gaps and overlaps per target zone."""
    sources, targets = (
        read_table(spark, data_dir, name) for name in ("source_zones", "target_zones")
    )
    zones = overlay.tile_zones(
        overlay.build_source_layers(sources).union(overlay.build_target_layer(targets))
    )
    return (
        overlay.with_target_id(
            read_usable_points(spark, data_dir), zones, sums=["population"]
        )
        .where("target_id IS NOT NULL")
        .transform(overlay.explode_vintages)
        .groupBy("vintage", "target_id")
        .agg(
            F.sum("population").alias("population"),
            expr("sum(if(candidates = 0, population, 0)) AS gap_population"),
            expr("sum(if(candidates > 1, population, 0)) AS overlap_population"),
        )
    )


def border_population_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population close enough to a traced border to risk assignment to the wrong zone."""
    traced_zones = read_table(spark, data_dir, "source_zones").where(
        f"vintage < {FIRST_DIGITAL_VINTAGE}"
    )
    features = overlay.tile_zones(
        traced_zones.selectExpr(
            "vintage AS layer", "feature_id AS zone_id", "srid", "geometry"
        )
    )
    population = compute_population_near_borders(
        read_usable_points(spark, data_dir), features, TRACING_ERRORS
    )
    return traced_zones.drop("srid", "geometry").join(
        population.withColumnRenamed("zone_id", "feature_id"), "feature_id"
    )


def border_shift_sensitivity(
    spark: SparkSession, data_dir: str, distance: float = TRACING_ERRORS[0]
) -> DataFrame:
    """Measure the sensitivity of restated shares to positional errors in the traced boundaries.

    Second-ballot votes that predate digital maps are restated five times: with the original source zones, and with
    those zones shifted ``distance`` metres east, west, north and south. Each row has the baseline ``share``, the number
    of ``cases`` in which the zone has any share, and the party's ``min_share`` and ``max_share`` across those cases.
    """
    elections = read_calendar(spark, data_dir).vintages
    predigital_calendar = Calendar(
        {
            period: vintage
            for period, vintage in elections.items()
            if period < FIRST_DIGITAL_VINTAGE
        }
    )
    traced_zones = read_table(spark, data_dir, "source_zones").where(
        col("vintage").isin(list(predigital_calendar.vintages.values()))
    )
    variants = build_shifted_variants(
        repartition_if_small(traced_zones),
        [(distance, 0), (-distance, 0), (0, distance), (0, -distance)],
    )
    points = read_usable_points(spark, data_dir)
    targets = read_table(spark, data_dir, "target_zones")
    coverage = read_rules(spark, data_dir).coverage
    overlaps = compute_variant_overlaps(points, variants, targets, coverage)
    tallies = read_tallies(spark, data_dir, predigital_calendar, SECOND_BALLOT)
    return compute_restated_share_ranges(
        tallies, overlaps, targets, predigital_calendar, coverage
    )


def suspect_zone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of manually entered zone IDs that appear to be swapped between consecutive vintages.

    A zone's successor is the zone in the next vintage that receives the majority of its population. If two
    zones are each other's successor, their IDs were probably swapped.
    """
    sources = read_table(spark, data_dir, "source_zones")
    transitions = redistricting_moves(read_usable_points(spark, data_dir), sources)
    return (
        transitions.where("2 * population > from_total AND source_id != next_source_id")
        .groupBy(
            "vintage",
            expr("least(source_id, next_source_id) AS source_id"),
            expr("greatest(source_id, next_source_id) AS other_source_id"),
            "next_vintage",
        )
        .agg(F.sum("population").alias("population"), count("*").alias("directions"))
        .where("directions = 2")
        .drop("directions")
    )


def suggest_zone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a ``source_id`` for each source feature that is missing one.

    The ID comes from the zone in another vintage that contains the majority of the feature's population, provided
    it is unused in the feature's own vintage. ``seen_in`` is the nearest such vintage and ``agreement`` is the
    matching population fraction. All three columns are null if there is no match, such as for a sliver.
    """
    sources = read_table(spark, data_dir, "source_zones")
    unnumbered_zones = sources.where("source_id IS NULL").withColumn(
        "source_id", col("feature_id")
    )
    point_cols = ["point_id", "lon", "lat", "population"]
    feature_key = ["feature_id", "own_vintage"]
    matched_points = materialize(
        locate_in_vintages(
            read_usable_points(spark, data_dir), unnumbered_zones, point_cols
        ).selectExpr(*point_cols, "source_id AS feature_id", "vintage AS own_vintage")
    )
    totals = matched_points.groupBy(*feature_key).agg(
        F.sum("population").alias("total")
    )
    existing_ids = distinct_keys(
        sources.where("size(geometry) > 0"), SOURCE_KEY
    ).withColumnRenamed("vintage", "own_vintage")
    suggestion_sql = "(source_id, vintage AS seen_in, population / total AS agreement)"
    best_matches = (
        locate_in_vintages(matched_points, sources, feature_key, sums=["population"])
        .groupBy(*feature_key, *SOURCE_KEY)
        .agg(F.sum("population").alias("population"))
        .join(totals, feature_key)
        .where("2 * population > total")
        .join(existing_ids, ["own_vintage", "source_id"], "left_anti")
        .groupBy("feature_id")
        .agg(
            expr(
                f"min_by({suggestion_sql}, (abs(vintage - own_vintage), vintage)) AS best"
            )
        )
    )
    return unnumbered_zones.join(best_matches, "feature_id", "left").select(
        "feature_id", "vintage", "best.*"
    )
