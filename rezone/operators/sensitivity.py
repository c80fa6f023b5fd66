"""Restate counts on several shifted variants of the source boundaries at once to measure share sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, expr

from rezone.functions.calendar import Calendar
from rezone.functions.literals import sql_literal
from rezone.functions.projection import reproject
from rezone.operators.crosswalk import overlap_fractions, overlay_pairs
from rezone.operators.restate import (
    MAX_GATHERED_OVERLAPS,
    WeightedContributions,
    round_estimates,
)
from rezone.operators.weights import (
    expand_vintage_periods,
    filter_coverage,
    join_zone_attributes,
    normalize_weights,
)
from rezone.rules import Coverage
from rezone.runtime import (
    MAX_KEY_LIST_BYTES,
    MAX_YEARS,
    broadcast_if_small,
    get_parallelism,
    materialize,
)

BASELINE_VARIANT = 0

# Approximate number of overlaps whose tallies are aggregated by one task.
OVERLAPS_PER_TASK = 20_000


def build_shifted_variants(
    sources: DataFrame, shifts: Sequence[tuple[float, float]]
) -> DataFrame:
    """Return the source zones as ``BASELINE_VARIANT`` plus one shifted ``variant`` per shift, numbered from 1.

    Each of ``shifts`` is an (east, north) offset in metres.
    """
    baseline = sources.select("vintage", "source_id", "srid", "geometry")
    shifted_ring_sql = (
        "transform(ring, spot -> array(spot[0] + shift[0], spot[1] + shift[1]))"
    )
    shifted = (
        reproject(baseline)
        .selectExpr("*", f"posexplode({sql_literal(shifts)}) AS (place, shift)")
        .withColumn(
            "geometry",
            expr(
                f"transform(geometry, rings -> transform(rings, ring -> {shifted_ring_sql}))"
            ),
        )
    )
    return baseline.selectExpr("*", f"{BASELINE_VARIANT} AS variant").union(
        shifted.selectExpr(*baseline.columns, "place + 1")
    )


def compute_variant_overlaps(
    points: DataFrame, variants: DataFrame, targets: DataFrame, coverage: Coverage
) -> DataFrame:
    """Compute all variants' crosswalks in one shuffle of the points, encoding the variant number in ``vintage``."""
    layers = variants.withColumn("vintage", col("variant") * MAX_YEARS + col("vintage"))
    return materialize(
        overlap_fractions(overlay_pairs(points, layers, targets, coverage=coverage))
    )


def compute_variant_weights(
    overlaps: DataFrame, targets: DataFrame, calendar: Calendar, coverage: Coverage
) -> DataFrame:
    """Compute weights that sum to 1 per ``variant``, period and target."""
    return (
        normalize_weights(overlaps, by="target_id")
        .withColumns(
            {
                "variant": expr(f"int(vintage DIV {MAX_YEARS})"),
                "vintage": col("vintage") % MAX_YEARS,
            }
        )
        .transform(join_zone_attributes, targets, "state_code")
        .transform(expand_vintage_periods, calendar)
        .transform(filter_coverage, coverage)
        .select("variant", "period", "source_id", "target_id", "weight")
    )


@dataclass(frozen=True)
class _VariantContributions(WeightedContributions):
    """Weighted contributions that use an explicit partition count, ``tasks``, when repartitioned by zone.

    The per-variant copies of a tally compress very well, so sizing tasks by shuffle bytes would give them too many rows.
    """

    tasks: int = 1

    @property
    def rows(self) -> DataFrame:
        return (
            self.weighed.repartition(self.tasks, *self.zone_id)
            if self.is_gathered
            else self.weighed
        )


def compute_restated_share_ranges(
    tallies: DataFrame,
    overlaps: DataFrame,
    targets: DataFrame,
    calendar: Calendar,
    coverage: Coverage,
) -> DataFrame:
    """Restate tallies using overlaps from :func:`compute_variant_overlaps`, then apply :func:`compute_share_ranges`.

    A zone's tallies for all variants are shuffled to one task, which computes its sums, shares and ranges. Only
    skewed zones use map-side aggregation instead, which requires a shuffle for each of these steps.
    """
    overlap_counts = overlaps.groupBy("target_id").count()
    is_skewed = col("count") > MAX_GATHERED_OVERLAPS
    total_overlaps, num_skewed_zones = overlap_counts.agg(
        F.sum("count"), count_if(is_skewed)
    ).first()
    num_tasks = max(
        (total_overlaps or 0) // OVERLAPS_PER_TASK + 1, get_parallelism(overlaps)
    )

    def compute_ranges(zone_overlaps: DataFrame, may_be_skewed: bool) -> DataFrame:
        weights = compute_variant_weights(zone_overlaps, targets, calendar, coverage)
        contributions = _VariantContributions.of(
            tallies, weights, per=("period", "variant"), may_be_crowded=may_be_skewed
        )
        return compute_share_ranges(
            round_estimates(replace(contributions, tasks=num_tasks).weighted_sums())
        )

    if not num_skewed_zones:
        return compute_ranges(overlaps, may_be_skewed=False)
    skewed_keys = broadcast_if_small(
        overlap_counts.where(is_skewed).select("target_id"), MAX_KEY_LIST_BYTES
    )
    non_skewed_ranges = compute_ranges(
        overlaps.join(skewed_keys, "target_id", "left_anti"), may_be_skewed=False
    )
    return non_skewed_ranges.union(
        compute_ranges(
            overlaps.join(skewed_keys, "target_id", "left_semi"), may_be_skewed=True
        )
    )


def compute_share_ranges(results: DataFrame) -> DataFrame:
    """Return each baseline ``share`` with its minimum and maximum across variants.

    Only variants in which the zone has shares are included, and ``cases`` counts them. A party with no share in
    one of these variants is treated as having a share of 0.
    """
    zone_key = ["period", "target_id"]
    party_stats = (
        results.where("share IS NOT NULL")
        .groupBy(*zone_key, "party")
        .agg(
            expr(f"max(share) FILTER (WHERE variant = {BASELINE_VARIANT}) AS share"),
            expr("bit_or(shiftleft(1L, variant)) AS own_cases"),
            F.min("share").alias("lowest"),
            F.max("share").alias("highest"),
        )
    )
    return (
        party_stats.withColumn(
            "all_cases", bit_or("own_cases").over(Window.partitionBy(*zone_key))
        )
        .where("share IS NOT NULL")
        .selectExpr(
            *(*zone_key, "party", "share", "bit_count(all_cases) AS cases"),
            "if(own_cases = all_cases, lowest, least(lowest, 0D)) AS min_share",
            "if(own_cases = all_cases, highest, greatest(highest, 0D)) AS max_share",
        )
    )
