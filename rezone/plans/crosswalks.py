"""Build crosswalks from source zones to target zones and derive weights from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rezone.functions.geometry import area_sql
from rezone.functions.projection import reproject
from rezone.operators.components import connected_components
from rezone.operators.crosswalk import (
    SOURCE_KEY,
    resolve_origin_zones,
    overlap_fractions,
    overlay_pairs,
    redistricting_moves,
)
from rezone.operators.groups import aggregate_for_join, with_group_sums
from rezone.operators.restate import has_crowded_zone
from rezone.operators.spatial.areas import compute_intersection_areas
from rezone.operators.spatial.points import sample_points
from rezone.operators.weights import (
    PAIR_KEY,
    compute_averaging_weights,
    sum_overlap_fractions,
)
from rezone.plans.inputs import read_usable_points
from rezone.runtime import (
    collect_distinct_years,
    materialize,
    resolve_output_folder,
    repartition_if_small,
)
from rezone.sources.crosswalk_files import CrosswalkFiles
from rezone.sources.folders import Folder
from rezone.sources.tables import (
    read_calendar,
    read_rules,
    read_table,
    read_table_at,
    read_vintages,
    table_path,
)

# Area fractions below this threshold are rounding noise from zones that only touch.
NEGLIGIBLE_FRACTION = 1e-7

# Minimum fraction of a source zone's population that links it to a target zone in a stable region.
LINK_FRACTION = 0.1

# Batch size for resumable overlays. Each batch scans the census once; an interruption loses at most one batch.
VINTAGES_PER_PASS = 7


def _compute_overlaps(
    spark: SparkSession, data_dir: str, points: DataFrame, measures: Sequence[str]
) -> DataFrame:
    sources, targets = (
        read_table(spark, data_dir, name) for name in ("source_zones", "target_zones")
    )
    return overlay_pairs(
        points, sources, targets, measures, read_rules(spark, data_dir).coverage
    )


def get_input_fingerprint(spark: SparkSession, path: str) -> list:
    """Return the fingerprint that a journal stores to detect changes to an input table."""
    return [path, *Folder(spark, path).stamp()]


class CrosswalkBuilder:
    """Build crosswalks from the current points and boundaries in ``data_dir`` and store them in ``folder``.

    ``boundaries`` is the path of a table that overrides ``source_zones``, such as revised or repaired layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        boundaries: str | None = None,
    ):
        boundaries = boundaries or table_path(data_dir, "source_zones")
        self._sources = read_table_at(spark, boundaries, "source_zones")
        self._points = read_usable_points(spark, data_dir)
        self._targets = read_table(spark, data_dir, "target_zones")
        paths = (
            table_path(data_dir, "population_points"),
            boundaries,
            table_path(data_dir, "target_zones"),
        )
        fingerprints = [get_input_fingerprint(spark, path) for path in paths]
        self._coverage = coverage = read_rules(spark, data_dir).coverage
        self.inputs = [
            *fingerprints,
            [coverage.everyone_from, *coverage.western_states],
        ]
        self.files = CrosswalkFiles(spark, folder, self.inputs)

    @cached_property
    def vintages(self) -> list[int]:
        """The distinct boundary vintages, in ascending order."""
        return collect_distinct_years(self._sources, "vintage")

    def zones(self, vintages: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        """Return the source zones for the given vintages and all target zones."""
        return self._sources.where(col("vintage").isin(list(vintages))), self._targets

    def overlay(self, vintages: Sequence[int]) -> DataFrame:
        """Compute the crosswalks for the given vintages in a single census scan."""
        return overlap_fractions(
            overlay_pairs(self._points, *self.zones(vintages), coverage=self._coverage)
        )

    def write(self, vintages: Sequence[int]) -> None:
        """Compute and write the crosswalks for the given vintages."""
        self.files.sink_crosswalk(self.overlay(vintages), vintages)

    def completed(
        self, vintages: Sequence[int], vintages_per_pass: int = VINTAGES_PER_PASS
    ) -> DataFrame:
        """Return the stored crosswalks for ``vintages``, building any unfinished ones first."""
        for batch in batched(self.files.unfinished(vintages), vintages_per_pass):
            self.write(list(batch))
        return self.files.scan_crosswalk(vintages)


def build_crosswalks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: str | None = None,
) -> DataFrame:
    """Overlay all source and target zones on the census points and write one crosswalk per vintage.

    ``boundaries`` optionally points to revised or repaired layers that override ``source_zones``.
    """
    builder = CrosswalkBuilder(
        spark, data_dir, resolve_output_folder(spark, output_dir), boundaries
    )
    builder.write(builder.vintages)
    return builder.files.scan_crosswalk()


def prepare_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw overlaps into weights that sum to 1 per period and target zone."""
    overlaps, targets = (
        read_table(spark, data_dir, name) for name in ("zone_overlaps", "target_zones")
    )
    calendar = read_calendar(spark, data_dir)
    coverage = read_rules(spark, data_dir).coverage
    return compute_averaging_weights(
        overlaps, calendar, targets, coverage, may_be_crowded=has_crowded_zone(overlaps)
    )


def electorate_weighted_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the crosswalks by eligible voters to show the bias of weighting by total population."""
    points = read_usable_points(spark, data_dir).withColumns(
        {
            "adult_citizens": expr("greatest(adult_citizens, 0)"),
            "unknown_population": expr("if(adult_citizens >= 0, 0, population)"),
        }
    )
    pairs = _compute_overlaps(
        spark, data_dir, points, ["population", "adult_citizens", "unknown_population"]
    )
    return overlap_fractions(pairs, electorate_fraction="adult_citizens").selectExpr(
        *PAIR_KEY,
        "fraction",
        "adult_citizens",
        "unknown_population",
        "electorate_fraction",
    )


def sampled_crosswalk(
    spark: SparkSession, data_dir: str, fraction: float = 0.2
) -> DataFrame:
    """Estimate the crosswalks from a deterministic census sample to preview boundary changes."""
    sample = sample_points(read_usable_points(spark, data_dir), fraction).selectExpr(
        "*", "1L AS sampled_points"
    )
    pairs = overlap_fractions(
        _compute_overlaps(spark, data_dir, sample, ["sampled_points", "population"])
    )
    return pairs.select(
        *PAIR_KEY,
        "sampled_points",
        (col("population") / fraction).alias("population"),
        "fraction",
    )


def area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build area-weighted crosswalks as a cross-check where the current population is a poor proxy."""
    numbered_zones = repartition_if_small(
        read_table(spark, data_dir, "source_zones").where("source_id IS NOT NULL")
    )
    features = materialize(
        reproject(numbered_zones).selectExpr("*", f"{area_sql('geometry')} AS area")
    )
    targets = materialize(reproject(read_table(spark, data_dir, "target_zones")))
    pairs = compute_intersection_areas(
        features.selectExpr("feature_id AS zone_id", "geometry"),
        targets.selectExpr("target_id AS zone_id", "geometry"),
    )
    return (
        pairs.withColumnsRenamed({"left_id": "feature_id", "right_id": "target_id"})
        .join(features.where("area > 0"), "feature_id")
        .where(f"shared_area > {NEGLIGIBLE_FRACTION} * area")
        .selectExpr(
            "feature_id",
            "target_id",
            "vintage",
            "source_id",
            "least(shared_area / area, 1) AS fraction",
        )
    )


def successive_vintage_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population reassigned from each zone to each zone of the next vintage.

    A zone counts as contained in another if they share at least 95% of its population.
    """
    sources = read_table(spark, data_dir, "source_zones")
    transitions = redistricting_moves(read_usable_points(spark, data_dir), sources)
    from_contained, to_contained = (
        f"20 * population >= 19 * {total}" for total in ("from_total", "to_total")
    )
    return with_group_sums(
        transitions, ["vintage", "next_source_id"], to_total="population"
    ).selectExpr(
        *("vintage", "next_vintage", "source_id", "next_source_id", "population"),
        "population / from_total AS from_fraction",
        "population / to_total AS to_fraction",
        f"""CASE WHEN {from_contained} AND {to_contained} THEN 'same'
                 WHEN {from_contained} THEN 'absorbed'
                 WHEN {to_contained} THEN 'split_off'
                 ELSE 'mixed' END AS relation""",
    )


def trace_unchanged_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest vintage and original ID of each zone left unchanged by redistricting.

    Its counts are comparable back to ``first_vintage`` without restatement, even if it was renumbered.
    """
    unchanged_zones = successive_vintage_crosswalk(spark, data_dir).where(
        "relation = 'same'"
    )
    predecessors = unchanged_zones.selectExpr(
        "next_vintage AS vintage",
        "next_source_id AS source_id",
        "vintage AS first_vintage",
        "source_id AS first_source_id",
    )
    return resolve_origin_zones(
        predecessors, longest_chain=len(read_vintages(spark, data_dir)) - 1
    )


def stable_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest groups of source and target zones that cover approximately the same population.

    Counts for these regions are comparable over time without weighting.
    """
    pairs = sum_overlap_fractions(read_table(spark, data_dir, "zone_overlaps"))
    pairs = pairs.selectExpr(
        *PAIR_KEY, f"round(fraction, 6) >= {LINK_FRACTION} AS linked"
    )

    # Represent each source by its lowest linked target ID so that the graph contains only targets.
    sources = aggregate_for_join(
        pairs, SOURCE_KEY, expr("min(target_id) FILTER (WHERE linked) AS node")
    )
    edges = (
        pairs.where("linked").join(sources, list(SOURCE_KEY)).where("node != target_id")
    )
    components = connected_components(
        edges.withColumnRenamed("target_id", "other"), scope=["vintage"]
    )

    targets = pairs.selectExpr(
        "vintage", "'target' AS side", "target_id AS zone_id", "target_id AS node"
    ).distinct()
    zones = materialize(
        sources.selectExpr(
            "vintage", "'source' AS side", "source_id AS zone_id", "node"
        )
        .union(targets)
        .join(components, ["vintage", "node"], "left")
        .selectExpr(
            "*", "node IS NULL AS alone", "coalesce(component, node, zone_id) AS region"
        )
    )
    region_key = ["vintage", "alone", "region"]
    region_sizes = aggregate_for_join(
        zones,
        region_key,
        expr("min(zone_id) FILTER (WHERE side = 'target') AS region_id"),
        expr("count_if(side = 'source') AS sources"),
        expr("count_if(side = 'target') AS targets"),
    )
    return zones.join(region_sizes, region_key).select(
        "vintage", "side", "zone_id", "region_id", "sources", "targets"
    )
