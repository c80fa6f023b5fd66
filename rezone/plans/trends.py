"""Trend analysis of restated second-ballot results: winners, swings, turnout and regional patterns.

Window functions are partitioned by zone and run over its parties or elections. Metrics across all
zones of an election use aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr

from rezone.functions.calendar import Calendar
from rezone.functions.literals import sql_literal
from rezone.functions.numeric import percent, round_two_decimals
from rezone.operators.groups import with_group_sums, with_rank
from rezone.operators.models.profiles import ZONE_HISTORY_WINDOW, with_previous
from rezone.operators.restate import round_estimates
from rezone.operators.spatial.outlines import find_shared_borders
from rezone.operators.weights import join_zone_attributes
from rezone.plans.inputs import RestatementInputs
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize

QUINTILES = (20, 40, 60, 80)

# Accuracy of percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _pair_with_previous_period(
    results: DataFrame, calendar: Calendar, value_col: str
) -> DataFrame:
    """Return the current (``now``) and previous (``before``) value per zone, period and party; null if missing."""
    stack_sql = f"stack(2, period, {value_col}, NULL, next_period, NULL, {value_col}) AS (period, now, before)"
    return (
        results.withColumn("next_period", calendar.successor())
        .selectExpr("target_id", "party", stack_sql)
        .where("period IS NOT NULL")
        .groupBy("target_id", "period", "party")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )


def zone_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning party, its margin and its winning streak for each zone and period."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    votes_window = "OVER (PARTITION BY target_id, period ORDER BY votes DESC, party)"
    winners = (
        inputs.results()
        .selectExpr("*", f"row_number() {votes_window} AS place")
        .where("place <= 2")
        .selectExpr(
            "*",
            f"lead(party) {votes_window} AS runner_up",
            f"votes - lead(votes, 1, 0) {votes_window} AS lead_votes",
        )
        .where("place = 1")
        .selectExpr(
            "period",
            "target_id",
            "party AS winner",
            "share AS winner_share",
            "runner_up",
            "lead_votes",
        )
    )
    return (
        with_previous(winners, inputs.calendar, "winner")
        .selectExpr(
            "*",
            "winner != previous_winner AS flipped",
            f"row_number() {ZONE_HISTORY_WINDOW} AS election_no",
        )
        .selectExpr(
            *winners.columns,
            "flipped",
            f"election_no - max(if(NOT flipped, NULL, election_no)) {ZONE_HISTORY_WINDOW} + 1 AS streak",
        )
    )


def party_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's change in vote share between consecutive elections, on constant boundaries."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    zone_window = "OVER (PARTITION BY target_id, period)"
    return (
        _pair_with_previous_period(
            inputs.results().where("share IS NOT NULL"), inputs.calendar, "share"
        )
        .selectExpr(
            "*",
            f"count(now) {zone_window} > 0 AND count(before) {zone_window} > 0 AS voted_in_both",
        )
        .where("voted_in_both")
        .withColumn("previous_period", inputs.calendar.predecessor())
        .selectExpr(
            "period",
            "target_id",
            "party",
            "previous_period",
            "now AS share",
            "before AS previous_share",
        )
        .fillna(0, ["share", "previous_share"])
        .withColumn("swing", round_two_decimals("share - previous_share"))
    )


def zone_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's effective number of parties (Laakso-Taagepera) and volatility (Pedersen index)."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    proportions = inputs.votes().selectExpr(
        "*", "votes / sum(votes) OVER (PARTITION BY target_id, period) AS part"
    )
    abs_change_sql = "abs(coalesce(now, 0) - coalesce(before, 0))"
    return (
        _pair_with_previous_period(proportions, inputs.calendar, "part")
        .groupBy("period", "target_id")
        .agg(
            count("now").alias("parties"),
            expr("1 / sum(now * now) AS effective_parties"),
            expr(
                f"if(count(before) > 0, least(50 * sum({abs_change_sql}), 100), NULL) AS volatility"
            ),
        )
        .where("parties > 0")
    )


def turnout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout and invalid vote rate per zone and period, with overall turnout and turnout rank."""
    results = RestatementInputs.load(spark, data_dir, SECOND_BALLOT).results()
    zones = materialize(
        results.select("period", "target_id", "eligible", "voters", "invalid")
        .distinct()
        .withColumns(
            {
                "turnout": percent("voters", "eligible"),
                "invalid_rate": percent("invalid", "voters"),
            }
        )
        .drop("invalid")
    )
    # Safe to broadcast: one row per period, and the number of periods is capped when the calendar is read.
    overall_turnout = zones.groupBy("period").agg(
        percent("sum(voters)", "sum(eligible)").alias("overall_turnout")
    )
    return (
        with_rank(zones, ["period"], "turnout", "turnout_rank")
        .join(broadcast(overall_turnout), "period")
        .select(*zones.columns, "overall_turnout", "turnout_rank")
    )


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up restated results to the current states and the national total."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    # A zone's valid vote total repeats on every party row, so count it on the first row only.
    is_first_row = (
        "row_number() OVER (PARTITION BY period, target_id ORDER BY party) = 1"
    )
    sums = inputs.contributions.weighted_sums(
        describe_zones=lambda zones: join_zone_attributes(
            zones, inputs.targets, "state_code"
        )
    )
    party_totals = materialize(
        round_estimates(sums)
        .selectExpr("*", f"if({is_first_row}, valid, 0) AS once")
        .selectExpr(
            "*", "explode(array('all', coalesce(state_code, 'unknown'))) AS area"
        )
        .groupBy("period", "area", "party")
        .agg(
            F.sum("votes").alias("votes"),
            count("*").alias("targets"),
            F.sum("once").alias("once"),
        )
    )
    area_results = with_group_sums(party_totals, ["period", "area"], valid="once")
    return area_results.drop("once").withColumn("share", percent("votes", "valid"))


def party_strongholds(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top zones by vote share per party and period. Each task applies the limit before the shuffle."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    rank_sql = "row_number() OVER (PARTITION BY period, party ORDER BY share DESC, votes DESC, target_id) AS place"
    top_zones = (
        inputs.results()
        .where("share IS NOT NULL")
        .selectExpr("*", rank_sql)
        .where(col("place") <= places)
    )
    return join_zone_attributes(top_zones, inputs.targets, "zone_name").selectExpr(
        "period", "party", "place", "target_id", "zone_name", "votes", "share"
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintiles of each party's vote share across zones, for use as map class breaks."""
    percentiles_sql = sql_literal([percentile / 100 for percentile in QUINTILES])
    return (
        RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
        .results()
        .where("share IS NOT NULL")
        .groupBy("period", "party")
        .agg(
            count("*").alias("zones"),
            F.min("share").alias("min_share"),
            F.max("share").alias("max_share"),
            expr(
                f"percentile_approx(share, {percentiles_sql}, {QUANTILE_ACCURACY}) AS breaks"
            ),
        )
        .selectExpr(
            "* EXCEPT (breaks)",
            *(
                f"breaks[{i}] AS q{percentile}"
                for i, percentile in enumerate(QUINTILES)
            ),
        )
    )


def spatial_autocorrelation(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None = None
) -> DataFrame:
    """Compute Moran's I of each main party's vote share across neighbouring zones."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    parties = parties or inputs.rules.main_parties
    shares_sql = ", ".join(
        f"max(share) FILTER (WHERE party = {sql_literal(party)})" for party in parties
    )
    results_with_shares = inputs.results().where("share IS NOT NULL")
    zones = materialize(
        results_with_shares.groupBy("period", "target_id")
        .agg(expr(f"array({shares_sql}) AS shares"))
        .join(inputs.targets, "target_id", "left_semi")
    )
    share_stats = (
        zones.selectExpr("period", "posexplode(shares) AS (party_no, share)")
        .groupBy("period", "party_no")
        .agg(
            count("*").alias("zones"),
            count("share").alias("stood_in"),
            expr("avg(nvl(share, 0)) AS mean"),
            expr(
                "if(min(nvl(share, 0)) < max(nvl(share, 0)), var_pop(nvl(share, 0)), NULL) AS variance"
            ),
        )
        .where("stood_in > 0")
    )
    neighbour_stats = (
        find_shared_borders(inputs.targets)
        .join(zones, "target_id")
        .join(
            zones.selectExpr("period", "target_id AS neighbour_id", "shares AS others"),
            ["period", "neighbour_id"],
        )
        .selectExpr("period", "others", "posexplode(shares) AS (party_no, share)")
        .selectExpr(
            "period", "party_no", "nvl(share, 0) AS a", "nvl(others[party_no], 0) AS b"
        )
        .groupBy("period", "party_no")
        .agg(
            count("*").alias("pairs"),
            expr("covar_pop(a, b) AS covariance"),
            avg("a").alias("mean_a"),
            avg("b").alias("mean_b"),
        )
    )
    return share_stats.join(neighbour_stats, ["period", "party_no"], "left").selectExpr(
        "period",
        f"{sql_literal(parties)}[party_no] AS party",
        "zones",
        "coalesce(pairs, 0) AS pairs",
        "(covariance + (mean_a - mean) * (mean_b - mean)) / variance AS morans_i",
    )
