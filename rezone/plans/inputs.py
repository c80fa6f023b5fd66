"""Read and prepare the inputs shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rezone.functions.calendar import Calendar
from rezone.operators import restate
from rezone.operators.harmonize import harmonize_official, yearly_line_tallies
from rezone.operators.spatial import overlay
from rezone.operators.spatial.points import filter_usable_points
from rezone.operators.tallies import (
    get_current_tallies,
    filter_observed,
    filter_periods_and_ballot,
)
from rezone.operators.weights import compute_averaging_weights
from rezone.rules import SECOND_BALLOT, ElectionRules
from rezone.sources.sheets import scan_yearly_sheets
from rezone.sources.tables import read_aliases, read_calendar, read_rules, read_table


def read_yearly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly result sheets, skipping unrelated files."""
    return scan_yearly_sheets(
        read_table(spark, data_dir, "result_sheets"),
        read_rules(spark, data_dir).yearly_layouts,
    )


def read_line_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly sheets as one tally per zone line and ballot."""
    files = read_table(spark, data_dir, "result_sheets")
    return yearly_line_tallies(
        files, read_aliases(spark, data_dir), read_rules(spark, data_dir)
    )


def read_official_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official results for the target zones in long format."""
    files = read_table(spark, data_dir, "official_sheets")
    return harmonize_official(
        files, read_aliases(spark, data_dir), read_rules(spark, data_dir)
    )


def read_official_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read official second-ballot votes and shares, deduplicated to the highest vote count per zone and party."""
    return (
        read_official_facts(spark, data_dir)
        .where(col("ballot") == SECOND_BALLOT)
        .groupBy("target_id", "party")
        .agg(F.max(struct("votes", "share")).alias("highest"))
        .selectExpr(
            "target_id",
            "party",
            "highest.votes AS official_votes",
            "highest.share AS official_share",
        )
    )


def read_usable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census points with a positive population and plausible coordinates."""
    return filter_usable_points(read_table(spark, data_dir, "population_points"))


def read_tiled_targets(
    spark: SparkSession, data_dir: str, *attributes: str
) -> overlay.TiledZones:
    """Read the target zones and tile them for a spatial overlay."""
    return overlay.tile_zones(
        overlay.build_target_layer(
            read_table(spark, data_dir, "target_zones"), *attributes
        )
    )


def read_tallies(
    spark: SparkSession, data_dir: str, calendar: Calendar, ballot: str | None = None
) -> DataFrame:
    """Read the current tallies that have votes, filtered to the calendar periods and optionally to one ballot."""
    reports = filter_periods_and_ballot(
        read_table(spark, data_dir, "zone_reports"), calendar.periods, ballot
    )
    return filter_observed(get_current_tallies(reports))


@dataclass(frozen=True)
class RestatementInputs:
    """The tallies, weights and target zones required to restate counts.

    Results are grouped by zone and the ``per`` columns, which include the ballot only if both ballots were loaded.
    """

    rules: ElectionRules
    calendar: Calendar
    tallies: DataFrame
    weights: DataFrame
    targets: DataFrame
    per: tuple[str, ...]
    has_crowded_zone: bool

    @classmethod
    def of(
        cls,
        rules: ElectionRules,
        calendar: Calendar,
        tallies: DataFrame,
        overlaps: DataFrame,
        targets: DataFrame,
        per: tuple[str, ...] = ("period", "ballot"),
    ) -> RestatementInputs:
        """Build the inputs for restating ``tallies`` in the calendar periods, with weights from raw ``overlaps``."""
        is_crowded = restate.has_crowded_zone(overlaps)
        weights = compute_averaging_weights(
            overlaps, calendar, targets, rules.coverage, is_crowded
        )
        return cls(
            rules,
            calendar,
            tallies,
            filter_periods_and_ballot(weights, calendar.periods),
            targets,
            per,
            is_crowded,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, ballot: str | None = None
    ) -> RestatementInputs:
        """Load the inputs from the report feed and crosswalk in ``data_dir``, optionally filtered to one ballot."""
        calendar = read_calendar(spark, data_dir)
        return cls.of(
            read_rules(spark, data_dir),
            calendar,
            read_tallies(spark, data_dir, calendar, ballot),
            read_table(spark, data_dir, "zone_overlaps"),
            read_table(spark, data_dir, "target_zones"),
            per=("period",) if ballot else ("period", "ballot"),
        )

    @cached_property
    def contributions(self) -> restate.WeightedContributions:
        """The tallies with their weights for each target zone."""
        return restate.WeightedContributions.of(
            self.tallies,
            self.weights,
            per=self.per,
            may_be_crowded=self.has_crowded_zone,
        )

    def votes(self) -> DataFrame:
        """Return only the ``votes`` of :meth:`results`, avoiding the aggregation of zone totals."""
        return restate.truncate_counts(
            restate.filter_min_estimate(self.contributions.weighted_votes()), ["votes"]
        )

    def results(self) -> DataFrame:
        """Return restated votes per zone and party, with vote shares and zone totals."""
        return restate.round_estimates(self.contributions.weighted_sums())

    def estimates(self) -> DataFrame:
        """Return the full estimates table, including zone names and lineage."""
        return restate.reallocate_votes(self.contributions, self.targets)
