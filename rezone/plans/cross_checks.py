"""Reconcile independent inputs: sheets, reports, boundary layers and crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from rezone.operators.crosswalk import overlap_fractions, overlay_pairs
from rezone.operators.groups import with_group_fractions
from rezone.operators.harmonize import merge_repeated_lines, zone_lines
from rezone.operators.restate import WeightedContributions, apportion_votes
from rezone.operators.tallies import (
    TALLY_KEY,
    apply_aliases,
    get_current_tallies,
    filter_periods_and_ballot,
    unpivot_votes,
)
from rezone.operators.weights import (
    PAIR_KEY,
    expand_vintage_periods,
    normalize_weights,
    sum_overlap_fractions,
)
from rezone.plans.inputs import (
    read_line_tallies,
    read_official_results,
    read_usable_points,
    read_yearly_sheets,
)
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize, repartition_if_small
from rezone.sources.tables import read_aliases, read_calendar, read_rules, read_table


def compare_crosswalks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weights of the provided crosswalk with a recomputed overlay, per vintage and target zone.

    ``moved_weight`` is the fraction of a zone's weight assigned to different source zones, from 0 to 1.
    It is null if the zone appears in only one of the two crosswalks.
    """
    sources, targets = (
        read_table(spark, data_dir, name) for name in ("source_zones", "target_zones")
    )
    points = read_usable_points(spark, data_dir)
    coverage = read_rules(spark, data_dir).coverage
    recomputed = overlap_fractions(
        overlay_pairs(points, sources, targets, coverage=coverage)
    )
    provided = sum_overlap_fractions(
        read_table(spark, data_dir, "zone_overlaps")
    ).where("fraction > 0")
    return (
        normalize_weights(provided, by="target_id")
        .selectExpr(*PAIR_KEY, "weight AS given")
        .join(normalize_weights(recomputed, by="target_id"), list(PAIR_KEY), "full")
        .groupBy("vintage", "target_id")
        .agg(
            count("given").alias("given_sources"),
            count("weight").alias("overlaid_sources"),
            expr("sum(abs(coalesce(given, 0) - coalesce(weight, 0))) / 2 AS moved"),
        )
        .selectExpr(
            "* EXCEPT (moved)",
            "if(given_sources > 0 AND overlaid_sources > 0, moved, NULL) AS moved_weight",
        )
    )


def _compute_weights_by_method(
    spark: SparkSession, data_dir: str, vintage: int
) -> DataFrame:
    """Compute the weights of one vintage for each weighting ``method``."""
    sources = read_table(spark, data_dir, "source_zones").where(
        col("vintage") == vintage
    )
    points = read_usable_points(spark, data_dir).withColumn(
        "electorate", expr("greatest(adult_citizens, 0)")
    )
    targets = read_table(spark, data_dir, "target_zones")
    coverage = read_rules(spark, data_dir).coverage
    pairs = overlay_pairs(
        points, sources, targets, ["population", "electorate"], coverage
    )
    recomputed = overlap_fractions(pairs, of_electorate="electorate").selectExpr(
        *PAIR_KEY,
        "stack(2, 'population', fraction, 'electorate', of_electorate) AS (method, fraction)",
    )
    provided = sum_overlap_fractions(
        read_table(spark, data_dir, "zone_overlaps").where(col("vintage") == vintage)
    )
    fractions = recomputed.unionByName(provided.withColumn("method", lit("given")))
    return with_group_fractions(
        materialize(fractions), ["method", "target_id"], weight="fraction"
    )


def compare_weighting_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each weighting method restates the sheets, using the one officially restated election.

    The methods are the ``given`` crosswalk and overlays recomputed by ``population`` and by ``electorate``.
    Errors are in points of vote share, over the ``zones`` where a party has both a restated and an official share.
    """
    period = read_rules(spark, data_dir).official_period
    vintage = read_calendar(spark, data_dir).vintages.get(period, period)
    tallies = merge_repeated_lines(
        filter_periods_and_ballot(
            read_line_tallies(spark, data_dir), [period], SECOND_BALLOT
        )
    )
    contributions = WeightedContributions.of(
        tallies, _compute_weights_by_method(spark, data_dir, vintage), per=["method"]
    )
    return (
        apportion_votes(contributions, ["method", "target_id"])
        .join(read_official_results(spark, data_dir), ["target_id", "party"])
        .selectExpr("method", "party", "share - official_share AS error")
        .where("error IS NOT NULL")
        .groupBy("method", "party")
        .agg(
            count("*").alias("zones"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mean_absolute_error"),
            F.max(F.abs("error")).alias("max_absolute_error"),
        )
    )


def compare_sheets_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the independently entered report feed against the result sheets, per zone and ballot.

    Alias rules are applied to both sides. ``differing_votes`` is the sum of the absolute differences per party.
    """
    aliases = read_aliases(spark, data_dir)
    sheets = unpivot_votes(read_line_tallies(spark, data_dir))
    reports = unpivot_votes(
        apply_aliases(
            get_current_tallies(read_table(spark, data_dir, "zone_reports")), aliases
        )
    )
    return (
        sheets.selectExpr(*TALLY_KEY, "party", "votes AS in_sheets", "0L AS in_reports")
        .union(reports.selectExpr(*TALLY_KEY, "party", "0L", "votes"))
        .groupBy(*TALLY_KEY, "party")
        .agg(
            F.sum("in_sheets").alias("in_sheets"),
            F.sum("in_reports").alias("in_reports"),
        )
        .groupBy(*TALLY_KEY)
        .agg(
            F.sum("in_sheets").alias("sheet_votes"),
            F.sum("in_reports").alias("report_votes"),
            expr("count_if(in_sheets != in_reports) AS differing_parties"),
            expr("sum(abs(in_sheets - in_reports)) AS differing_votes"),
        )
    )


def match_sheets_to_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones a rebuild would drop for lack of a geometry (``not_drawn``) or a sheet row (``not_in_sheets``)."""
    calendar = read_calendar(spark, data_dir)
    sheet_zones = zone_lines(repartition_if_small(read_yearly_sheets(spark, data_dir)))
    layer_zones = read_table(spark, data_dir, "source_zones").where(
        "source_id IS NOT NULL AND size(geometry) > 0"
    )
    return (
        sheet_zones.selectExpr(
            "period", "source_id", "zone_name", "true AS listed", "false AS drawn"
        )
        .union(
            expand_vintage_periods(layer_zones, calendar).selectExpr(
                "period", "source_id", "NULL", "false", "true"
            )
        )
        .where(calendar.lists())
        .groupBy("period", "source_id")
        .agg(
            F.min("zone_name").alias("zone_name"),
            F.max("drawn").alias("drawn"),
            F.max("listed").alias("listed"),
        )
        .where("drawn != listed")
        .selectExpr(
            "period",
            "source_id",
            "zone_name",
            "if(drawn, 'not_in_sheets', 'not_drawn') AS problem",
        )
    )
