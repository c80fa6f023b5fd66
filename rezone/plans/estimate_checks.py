"""Data quality checks for the accuracy and completeness of restated results."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rezone.functions.calendar import state_voted
from rezone.functions.numeric import percent, round_two_decimals
from rezone.operators.groups import with_group_sums
from rezone.operators.restate import (
    MAX_SHARE_SUM,
    ZONE_KEY,
    WeightedContributions,
    find_excessive_share_sums,
    has_crowded_zone,
    round_estimates,
)
from rezone.operators.tallies import sum_repeated_parties, unpivot_votes, votes_sum_sql
from rezone.operators.weights import (
    expand_vintage_periods,
    join_zone_attributes,
    normalize_weights,
    compute_splitting_weights,
    sum_overlap_fractions,
)
from rezone.plans.inputs import RestatementInputs, read_official_results, read_tallies
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize
from rezone.sources.tables import read_calendar, read_rules, read_table

log = logging.getLogger(__name__)

# A target zone whose raw fractions sum to less than this threshold has only sliver overlaps.
SLIVER_TOTAL = 0.25


def log_excessive_share_sums(flagged: DataFrame) -> None:
    """Log the number of zone ballots ``flagged`` for exceeding the share sum limit. Violations never fail a run."""
    count = flagged.count()
    level = logging.WARNING if count else logging.INFO
    log.log(
        level,
        "In %d zone ballots the shares add up to more than %s percent.",
        count,
        MAX_SHARE_SUM,
    )


def audit_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the restated zones whose party shares sum to more than 100.1 percent."""
    inputs = RestatementInputs.load(spark, data_dir)
    flagged = materialize(
        join_zone_attributes(
            find_excessive_share_sums(inputs.results()), inputs.targets, "zone_name"
        )
    )
    log_excessive_share_sums(flagged)
    return flagged.select(*ZONE_KEY, "zone_name", "parties", "share_sum")


def compare_estimates_with_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the estimation error for the only election with an official restatement."""
    estimates = (
        RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
        .results()
        .where(f"period = {read_rules(spark, data_dir).official_period}")
        .selectExpr(
            "target_id", "party", "votes AS estimated_votes", "share AS estimated_share"
        )
    )
    return (
        estimates.join(
            read_official_results(spark, data_dir), ["target_id", "party"], "full"
        )
        .selectExpr(
            "target_id",
            "party",
            """CASE WHEN official_votes IS NULL THEN 'estimate_only'
                    WHEN estimated_votes IS NULL THEN 'official_only'
                    ELSE 'both' END AS presence""",
            "estimated_votes",
            "official_votes",
            "estimated_share",
            "official_share",
        )
        .withColumn(
            "share_error", round_two_decimals("estimated_share - official_share")
        )
    )


def round_trip_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the round-trip error per source zone, including for elections without an official restatement.

    Second-ballot votes are allocated to target zones and then back to source zones. ``error`` is the
    percentage of a zone's votes that would have to change party to recover its reported result.
    """
    calendar = read_calendar(spark, data_dir)
    overlaps = read_table(spark, data_dir, "zone_overlaps")
    tallies = read_tallies(spark, data_dir, calendar, SECOND_BALLOT)
    forward_weights = compute_splitting_weights(overlaps, calendar)
    reverse_weights = normalize_weights(
        sum_overlap_fractions(overlaps).where("fraction > 0"), by="target_id"
    )
    round_trip_votes = (
        WeightedContributions.of(
            tallies,
            forward_weights,
            per=["period"],
            may_be_crowded=has_crowded_zone(overlaps),
        )
        .weighted_votes()
        .join(
            expand_vintage_periods(reverse_weights, calendar), ["period", "target_id"]
        )
    )

    def vote_fraction_sql(votes_col: str) -> str:
        return f"try_divide({votes_col}, sum({votes_col}) OVER (PARTITION BY period, source_id))"

    key = ("period", "source_id", "party")
    return (
        round_trip_votes.selectExpr(*key, "weight * votes AS returned", "0L AS counted")
        .union(unpivot_votes(tallies).selectExpr(*key, "0D", "votes"))
        .groupBy(*key)
        .agg(F.sum("returned").alias("returned"), F.sum("counted").alias("counted"))
        .selectExpr(
            "*",
            f"abs({vote_fraction_sql('returned')} - {vote_fraction_sql('counted')}) AS gap",
        )
        .groupBy("period", "source_id")
        .agg(F.sum("counted").alias("votes"), expr("50 * sum(gap) AS error"))
        .where("error IS NOT NULL")
    )


def overall_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's restated and reported vote totals, since weighted averaging does not conserve them."""
    inputs = RestatementInputs.load(spark, data_dir)
    key = ["period", "ballot", "party"]
    source_totals = (
        unpivot_votes(inputs.tallies)
        .groupBy(*key)
        .agg(F.sum("votes").alias("source_votes"))
    )
    restated_totals = (
        inputs.votes().groupBy(*key).agg(F.sum("votes").alias("restated_votes"))
    )
    party_totals = materialize(
        source_totals.join(restated_totals, key, "left").fillna(0, ["restated_votes"])
    )
    return (
        with_group_sums(
            party_totals,
            ["period", "ballot"],
            all_source="source_votes",
            all_restated="restated_votes",
        )
        .withColumns(
            {
                "ratio": expr("restated_votes / source_votes"),
                "source_share": percent("source_votes", "all_source"),
                "restated_share": percent("restated_votes", "all_restated"),
            }
        )
        .drop("all_source", "all_restated")
    )


def _explode_problems(
    zones: DataFrame, zone_id_col: str, **checks: tuple[str, str]
) -> DataFrame:
    """Return one row per zone and detected problem. Each check is given as ``name=(condition, amount)``."""
    check_structs = (
        f"('{name}' AS problem, {condition} AS applies, double({amount}) AS amount)"
        for name, (condition, amount) in checks.items()
    )
    exploded = zones.selectExpr(
        "period",
        f"{zone_id_col} AS zone_id",
        f"inline(array({', '.join(check_structs)}))",
    )
    return exploded.where("applies").selectExpr(
        "period", "problem", "zone_id", "amount"
    )


def crosswalk_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silent data loss in restatement: counts without weights, weights without counts, and empty zones."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    source_totals = inputs.tallies.selectExpr(
        "period", "source_id", f"{votes_sum_sql()} AS votes"
    )
    weights = inputs.weights.where("weight > 0")
    join_key = ["period", "source_id"]

    sources = (
        weights.groupBy(*join_key)
        .agg(F.sum("weight").alias("weight"))
        .join(source_totals, join_key, "full")
    )
    known_targets = inputs.targets.select(
        "target_id", "state_code", inputs.calendar.each_period()
    )
    known_targets = known_targets.withColumn(
        "covered", state_voted(coverage=inputs.rules.coverage)
    )
    targets = (
        weights.join(source_totals, join_key, "left")
        .groupBy("period", "target_id")
        .agg(
            F.count("*").alias("weights"),
            expr("sum(weight) FILTER (WHERE votes IS NULL) AS uncounted"),
        )
        .join(known_targets, ["period", "target_id"], "full")
    )
    return _explode_problems(
        sources,
        "source_id",
        source_without_weight=("weight IS NULL", "votes"),
        source_without_count=("votes IS NULL", "weight"),
    ).union(
        _explode_problems(
            targets,
            "target_id",
            target_incomplete=("uncounted IS NOT NULL", "uncounted"),
            target_unknown=("covered IS NULL", "NULL"),
            target_without_weight=("covered AND weights IS NULL", "NULL"),
        )
    )


def amplified_sliver_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target zones with only sliver overlaps, which normalization would scale up to entire source zones."""
    calendar = read_calendar(spark, data_dir)
    sliver_targets = (
        sum_overlap_fractions(read_table(spark, data_dir, "zone_overlaps"))
        .groupBy("vintage", "target_id")
        .agg(
            expr("count_if(fraction > 0) AS sources"),
            expr("round(sum(fraction), 6) AS raw_total"),
        )
        .where(f"raw_total > 0 AND raw_total < {SLIVER_TOTAL}")
    )
    per_period = expand_vintage_periods(sliver_targets, calendar).where(
        calendar.lists()
    )
    return (
        join_zone_attributes(
            per_period, read_table(spark, data_dir, "target_zones"), "state_code"
        )
        .selectExpr(
            "period",
            "target_id",
            "state_code",
            "sources",
            "raw_total",
            "1 / raw_total AS amplification",
        )
        .withColumn(
            "covered", state_voted(coverage=read_rules(spark, data_dir).coverage)
        )
    )


def estimate_share_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each restated share's sensitivity to the weights as the range of its source zones' shares."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    inputs = replace(inputs, tallies=sum_repeated_parties(inputs.tallies))
    is_contributing = "weight > 0 AND valid > 0"
    source_share = f"if({is_contributing}, 100D * votes / valid, NULL)"
    sums = inputs.contributions.weighted_sums(
        per_party=[
            expr(f"count({source_share}) AS stood_in"),
            expr(f"min({source_share}) AS lowest"),
            expr(f"max({source_share}) AS highest"),
        ],
        per_zone={
            "sources": expr(f"sum(int(coalesce({is_contributing}, false)))"),
            "main": expr(
                f"min(if({is_contributing}, (-rint(weight * 1e9) AS lightness, source_id, weight), NULL))"
            ),
        },
    )
    return round_estimates(sums).selectExpr(
        "period",
        "target_id",
        "party",
        "share",
        "sources",
        "CASE WHEN stood_in = sources THEN lowest ELSE 0 END AS min_share",
        "CASE WHEN sources > 0 THEN coalesce(highest, 0) END AS max_share",
        "main.source_id AS main_source_id",
        "main.weight AS main_weight",
    )
