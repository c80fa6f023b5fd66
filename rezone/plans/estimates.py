"""Restate the reported counts of every election on other boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rezone.functions.numeric import percent
from rezone.operators.crosswalk import SOURCE_KEY, locate_in_vintages
from rezone.operators.groups import with_group_fractions, with_group_sums
from rezone.operators.models.raking import PARTY_KEY, rake_votes
from rezone.operators.restate import (
    ZONE_KEY,
    WeightedContributions,
    apportion_votes,
    has_crowded_zone,
    join_crosswalk,
)
from rezone.operators.spatial.points import with_grid_cell
from rezone.operators.tallies import TALLY_KEY, unpivot_votes, votes_sum_sql
from rezone.operators.weights import (
    expand_vintage_periods,
    normalize_weights,
    compute_splitting_weights,
    sum_overlap_fractions,
)
from rezone.plans.inputs import RestatementInputs, read_tallies, read_usable_points
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize
from rezone.sources.tables import read_calendar, read_table


def reallocate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate every election on the target zones, with vote shares and source zone lineage.

    A target zone's counts are a weighted average of the source zones it overlaps, so shares are
    comparable over time, but counts do not sum to the overall result.
    """
    return RestatementInputs.load(spark, data_dir).estimates()


def zone_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restated zone and contributing source zone, with its weight and weighted votes.

    Unlike the lists in ``source_ids`` and ``weights``, these rows are exact, joinable, and bounded in
    size regardless of the number of sources per target. ``vote_fraction`` sums to 1 per zone and ballot.
    """
    inputs = RestatementInputs.load(spark, data_dir)
    source_totals = inputs.tallies.selectExpr(
        *TALLY_KEY, f"{votes_sum_sql()} AS counted"
    )
    contributions = join_crosswalk(source_totals, inputs.weights)
    contributions = contributions.selectExpr(
        *ZONE_KEY, "source_id", "weight", "weight * counted AS votes"
    )
    return with_group_fractions(
        materialize(contributions), ZONE_KEY, vote_fraction="votes"
    )


def reallocate_conserving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate every election by splitting each source zone's votes across target zones, conserving overall totals."""
    calendar = read_calendar(spark, data_dir)
    overlaps = read_table(spark, data_dir, "zone_overlaps")
    tallies = read_tallies(spark, data_dir, calendar)
    weights = compute_splitting_weights(overlaps, calendar)
    return apportion_votes(
        WeightedContributions.of(
            tallies, weights, may_be_crowded=has_crowded_zone(overlaps)
        ),
        ZONE_KEY,
    )


def _allocate_votes_by_population(
    spark: SparkSession, data_dir: str, points: DataFrame, area_key: list[str]
) -> DataFrame:
    """Allocate each source zone's second-ballot votes to the areas of ``points`` in proportion to population.

    Votes allocated to points with a null ``area_key`` are dropped, not redistributed.
    """
    calendar = read_calendar(spark, data_dir)
    sources = read_table(spark, data_dir, "source_zones")
    population = materialize(
        locate_in_vintages(points, sources, area_key, sums=["population"])
        .groupBy(*SOURCE_KEY, *area_key)
        .agg(F.sum("population").alias("population"))
    )
    weights = with_group_fractions(population, SOURCE_KEY, weight="population").dropna(
        subset=area_key
    )
    contributions = WeightedContributions.of(
        read_tallies(spark, data_dir, calendar, SECOND_BALLOT),
        expand_vintage_periods(weights, calendar),
        zone_id=area_key,
        per=["period"],
        may_be_crowded=has_crowded_zone(population.dropna(subset=area_key), area_key),
    )
    return apportion_votes(contributions, ["period", *area_key])


def restate_on_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate second-ballot votes per municipality by allocating source zone votes by population."""
    return _allocate_votes_by_population(
        spark, data_dir, read_usable_points(spark, data_dir), ["municipality_id"]
    )


def restate_on_grid(
    spark: SparkSession, data_dir: str, cell_size: int = 5_000
) -> DataFrame:
    """Estimate second-ballot votes in square grid cells of ``cell_size`` metres, independent of redistricting."""
    points = with_grid_cell(read_usable_points(spark, data_dir), cell_size)
    return _allocate_votes_by_population(spark, data_dir, points, ["cell_x", "cell_y"])


def restate_on_old_boundaries(
    spark: SparkSession, data_dir: str, vintage: int | None = None
) -> DataFrame:
    """Restate every election's second-ballot votes on historical boundaries via the target zones.

    ``vintage`` defaults to the earliest in the calendar. Votes from areas outside its boundaries are dropped.
    """
    calendar = read_calendar(spark, data_dir)
    overlaps = read_table(spark, data_dir, "zone_overlaps")
    tallies = read_tallies(spark, data_dir, calendar, SECOND_BALLOT)
    forward_weights = compute_splitting_weights(overlaps, calendar)
    contributions = WeightedContributions.of(
        tallies,
        forward_weights,
        per=["period"],
        may_be_crowded=has_crowded_zone(overlaps),
    )

    base_overlaps = overlaps.where(
        col("vintage") == (vintage or min(calendar.vintages.values(), default=None))
    )
    reverse_weights = normalize_weights(
        sum_overlap_fractions(base_overlaps).where("fraction > 0"), by="target_id"
    )
    return (
        contributions.weighted_votes()
        .join(reverse_weights, "target_id")
        .groupBy("period", expr("source_id AS base_source_id"), "party")
        .agg(expr("sum(weight * votes) AS votes"))
        .withColumn(
            "share",
            percent("votes", "sum(votes) OVER (PARTITION BY period, base_source_id)"),
        )
    )


def rake_estimates(spark: SparkSession, data_dir: str, sweeps: int = 20) -> DataFrame:
    """Rake the restated second-ballot votes towards each party's reported overall share.

    Each zone's vote total is preserved.
    """
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    votes = materialize(inputs.votes())
    party_totals = (
        votes.groupBy(*PARTY_KEY)
        .agg(F.sum("votes").alias("restated"))
        .join(
            unpivot_votes(inputs.tallies)
            .groupBy(*PARTY_KEY)
            .agg(F.sum("votes").alias("counted")),
            PARTY_KEY,
        )
    )
    marginals = with_group_sums(
        materialize(party_totals),
        ["period"],
        all_restated="restated",
        all_counted="counted",
    )
    return rake_votes(
        votes,
        marginals.selectExpr(
            *PARTY_KEY, "counted / all_counted * all_restated AS goal"
        ),
        sweeps,
    )
