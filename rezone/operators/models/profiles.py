"""Voting profiles: a zone's results as a vector of percentages, within one election or across several."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rezone.functions.calendar import Calendar
from rezone.functions.literals import sql_literal
from rezone.operators.tallies import filter_periods_and_ballot

# Window over each zone's elections in chronological order.
ZONE_HISTORY_WINDOW = "OVER (PARTITION BY target_id ORDER BY period)"


def with_previous(zones: DataFrame, calendar: Calendar, column: str) -> DataFrame:
    """Add ``previous_period`` and ``previous_<column>`` to a DataFrame with one row per period and target.

    The value is null if the zone has no row for the immediately preceding election; gaps are not filled.
    """
    lag_sql = f"if(lag(period) {ZONE_HISTORY_WINDOW} = previous_period, lag({column}) {ZONE_HISTORY_WINDOW}, NULL)"
    return zones.withColumn("previous_period", calendar.predecessor()).selectExpr(
        "*", f"{lag_sql} AS previous_{column}"
    )


def election_profiles(votes: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Compute vote percentages per period and target: ``profile`` for ``parties`` and ``rest`` for all others."""

    def percentage_sql(condition: str) -> str:
        return f"100D * sum(if({condition}, votes, 0)) / sum(votes)"

    shares_sql = ", ".join(
        percentage_sql(f"party = {sql_literal(party)}") for party in parties
    )
    rest_sql = percentage_sql(f"NOT array_contains({sql_literal(parties)}, party)")
    return votes.groupBy("period", "target_id").agg(
        expr(f"array({shares_sql}) AS profile"), expr(f"{rest_sql} AS rest")
    )


def _collect_history(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("target_id").agg(
        expr("sort_array(collect_list((period, profile))).profile AS history")
    )


def history_profiles(profiles: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Concatenate election profiles, oldest first, for each target that has data for all ``periods``."""
    complete_histories = _collect_history(
        filter_periods_and_ballot(profiles, periods)
    ).where(f"size(history) = {len(periods)}")
    return complete_histories.selectExpr("target_id", "flatten(history) AS profile")


def mean_profiles(profiles: DataFrame) -> DataFrame:
    """Return the number of ``periods`` and the mean ``profile`` for each target.

    Profiles are summed in chronological order so that identical histories give exactly equal means.
    """
    mean_sql = """aggregate(
        history, array_repeat(0D, size(history[0])),
        (sums, profile) -> zip_with(sums, profile, (total, part) -> total + part),
        sums -> transform(sums, total -> total / size(history)))"""
    return _collect_history(profiles).selectExpr(
        "target_id", "bigint(size(history)) AS periods", f"{mean_sql} AS profile"
    )
