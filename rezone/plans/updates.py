"""Incrementally update stored tables with late-arriving and corrected reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rezone.operators import incremental
from rezone.operators.groups import distinct_keys
from rezone.operators.restate import ESTIMATE_SCHEMA, ZONE_KEY
from rezone.operators.tallies import (
    TALLY_KEY,
    get_current_tallies,
    filter_periods_and_ballot,
    votes_sum_sql,
)
from rezone.plans.inputs import RestatementInputs
from rezone.rules import TOTALS
from rezone.runtime import (
    collect_bounded,
    collect_distinct_years,
    materialize,
    resolve_output_folder,
)
from rezone.sources.tables import read_table

FIRST_ESTIMATES_AT = datetime(2025, 2, 10, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400
_EPOCH_DAY_SQL = f"floor(unix_seconds(received_at) / {_SECONDS_PER_DAY})"

# A table's progress metadata holds one report count per day, for up to 100 years.
MAX_DAYS = 36_525


def _count_by_day(reports: DataFrame) -> dict[int, int]:
    """Count the reports received on each UTC day, keyed by epoch day."""
    return dict(
        collect_bounded(reports.groupBy(expr(_EPOCH_DAY_SQL)).count(), MAX_DAYS, "days")
    )


def _received_on(days: list[int]) -> Column:
    """Build a filter for reports received on ``days`` (sorted ascending). The time range allows predicate pushdown."""
    start = days[0] * _SECONDS_PER_DAY
    end = (days[-1] + 1) * _SECONDS_PER_DAY
    in_range = expr(
        f"received_at >= timestamp_seconds({start}) AND received_at < timestamp_seconds({end})"
    )
    return in_range & expr(_EPOCH_DAY_SQL).isin(days)


def _diff_estimates(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = [*ZONE_KEY, "party"]
    change_type_sql = "CASE WHEN old_votes IS NULL THEN 'insert' WHEN new_votes IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before.selectExpr(*join_keys, "votes AS old_votes", "share AS old_share")
        .join(
            after.selectExpr(*join_keys, "votes AS new_votes", "share AS new_share"),
            join_keys,
            "full",
        )
        .where("NOT (old_votes <=> new_votes AND old_share <=> new_share)")
        .selectExpr(
            *join_keys,
            f"{change_type_sql} AS change",
            "old_votes",
            "new_votes",
            "old_share",
            "new_share",
        )
    )


def upsert_current_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert reports into a table of each zone's current tally, in batches of whole UTC days.

    The table tracks the number of merged reports per day. Later runs process only days that are
    new or have additional reports, and each batch writes only its own reports.
    """
    reports = read_table(spark, data_dir, "zone_reports")
    table = incremental.tally_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_reports", reports
    )
    merged_counts, received_counts = dict(
        table.progress.get("reports_by_day", [])
    ), _count_by_day(reports)
    pending_days = sorted(
        day for day, _ in received_counts.items() - merged_counts.items()
    )
    for i in range(batches):
        if days := pending_days[
            i * len(pending_days) // batches : (i + 1) * len(pending_days) // batches
        ]:
            merged_counts |= {day: received_counts[day] for day in days}
            incremental.merge_reports(
                table,
                reports.where(_received_on(days)),
                reports_by_day=sorted(merged_counts.items()),
            )
    return table.read().selectExpr(
        *TALLY_KEY,
        "report_id",
        "reported_at",
        *TOTALS,
        "size(array_distinct(party_votes.party)) AS parties",
        f"{votes_sum_sql()} AS votes",
    )


def refresh_corrected_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = FIRST_ESTIMATES_AT,
) -> DataFrame:
    """Refresh stored estimates with reports received at or after ``since`` and return the changed rows.

    The first run initializes the table from the earlier reports. The table tracks the number of applied
    reports per day. Only zones affected by days that are new or have additional reports are recomputed;
    if there are no such days, no update is written.
    """
    inputs = RestatementInputs.load(spark, data_dir)
    reports = read_table(spark, data_dir, "zone_reports")
    path = f"{resolve_output_folder(spark, output_dir)}/current_estimates"
    table = incremental.zone_table(spark, path, ESTIMATE_SCHEMA, reports)
    is_late = col("received_at") >= since
    applied_counts = dict(table.progress.get("reports_by_day", []))
    received_counts = _count_by_day(reports.where(is_late))
    pending_days = sorted(
        day for day, _ in received_counts.items() - applied_counts.items()
    )
    if pending_days:
        inputs = replace(inputs, weights=materialize(inputs.weights))
    if not table.exists:
        table.commit(
            replace(
                inputs, tallies=get_current_tallies(reports.where(~is_late))
            ).estimates()
        )
    if not pending_days:
        return _diff_estimates(table.read([]), table.read([]))

    pending_reports = reports.where(is_late & _received_on(pending_days))
    periods = collect_distinct_years(pending_reports, "period")
    weights = incremental.affected_zone_weights(
        pending_reports, filter_periods_and_ballot(inputs.weights, periods)
    )
    source_reports = filter_periods_and_ballot(reports, periods).join(
        distinct_keys(weights, TALLY_KEY), list(TALLY_KEY), "left_semi"
    )
    new_estimates = replace(
        inputs, tallies=get_current_tallies(source_reports), weights=weights
    ).estimates()
    return _diff_estimates(
        *incremental.replace_zones(
            table,
            new_estimates,
            weights,
            reports_by_day=sorted(received_counts.items()),
        )
    )
