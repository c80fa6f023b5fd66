"""Stream zone reports to compute live results on target zones and track reporting progress."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    floor,
)

from rezone.operators import incremental
from rezone.operators.groups import distinct_keys
from rezone.operators.restate import ZONE_KEY, round_estimates
from rezone.operators.tallies import TALLY_KEY, filter_periods_and_ballot
from rezone.plans.inputs import RestatementInputs
from rezone.rules import SECOND_BALLOT
from rezone.runtime import collect_distinct_years, materialize, resolve_output_folder
from rezone.sources.tables import read_table
from rezone.sources.versioned import VersionedTable
from rezone.streaming.feed import (
    DEFAULT_BATCHES,
    append_batches,
    read_table_stream,
    process_available_batches,
)

LIVE_RESULT_SCHEMA = (
    "period int, target_id bigint, ballot string, party string, votes bigint, valid bigint, share double, "
    "reported_weight double"
)
ZONE_HOUR_SCHEMA = "period int, hour_start timestamp, source_id bigint, reports bigint, late_reports bigint, max_delay_seconds bigint"

# A report that takes longer than this many seconds to arrive is late.
LATE_THRESHOLD_SECONDS = 3_600


def _read_report_stream(
    spark: SparkSession, data_dir: str, folder: str, batches: int
) -> DataFrame:
    return read_table_stream(
        spark, data_dir, "zone_reports", folder, ["received_at", "report_id"], batches
    )


def update_results_from_stream(
    reports: DataFrame,
    inputs: RestatementInputs,
    tallies: VersionedTable,
    results: VersionedTable,
    folder: str,
) -> None:
    """Update the ``results`` table from a stream of reports, checkpointing to ``folder``.

    Each micro-batch is upserted into ``tallies``, and the affected zones are recomputed from that
    table. A correction therefore fully replaces the earlier report's contribution, and reprocessing
    a batch is idempotent.
    """
    weights = materialize(inputs.weights)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_reports(tallies, batch, batch_no=batch_id)
        affected_weights = incremental.affected_zone_weights(
            batch,
            filter_periods_and_ballot(weights, collect_distinct_years(batch, "period")),
        )
        affected_tallies = tallies.read(
            tallies.partitions_of(affected_weights),
            distinct_keys(affected_weights, TALLY_KEY),
        )
        batch_inputs = replace(
            inputs, tallies=affected_tallies, weights=affected_weights
        )
        sums = batch_inputs.contributions.weighted_sums(
            per_zone={"reported_weight": F.sum("weight")}
        )
        results.add_layer(
            round_estimates(sums),
            distinct_keys(affected_weights, ZONE_KEY),
            batch_no=batch_id,
        )

    process_available_batches(reports, folder, upsert_batch)


def stream_restated_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update second-ballot results on target zones from a stream of reports and corrections."""
    folder = f"{resolve_output_folder(spark, output_dir)}/restated_results"
    inputs = RestatementInputs.load(spark, data_dir)
    static_reports = read_table(spark, data_dir, "zone_reports")
    tallies = incremental.tally_table(
        spark, f"{folder}/current_reports", static_reports
    )
    results = incremental.zone_table(
        spark, f"{folder}/table", LIVE_RESULT_SCHEMA, static_reports
    )

    reports = filter_periods_and_ballot(
        _read_report_stream(spark, data_dir, folder, batches),
        inputs.calendar.periods,
        SECOND_BALLOT,
    )
    update_results_from_stream(reports, inputs, tallies, results, folder)
    return results.read().drop("ballot")


def count_reports(reports: DataFrame, folder: str) -> DataFrame:
    """Count deduplicated reports per zone and hour, and return the counts of all micro-batches in ``folder``.

    Duplicates can arrive arbitrarily late, so there is no watermark. ``dropDuplicates`` would send all
    duplicates of a report to one task, whereas an aggregation combines them before the shuffle. A report
    is new when its first-seen and last-seen batch timestamps are equal.
    """
    report_delays = reports.selectExpr(
        "report_id",
        "period",
        "source_id",
        "timestamp_seconds(floor(unix_seconds(reported_at) / 3600) * 3600) AS hour_start",
        "(unix_micros(received_at) - unix_micros(reported_at)) / 1e6 AS delay",
    )
    flagged_reports = (
        report_delays.withColumn("batch_time", current_timestamp())
        .groupBy(*report_delays.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def count_per_zone_hour(batch: DataFrame) -> DataFrame:
        zone_hours = batch.where("is_new").groupBy("period", "hour_start", "source_id")
        return zone_hours.agg(
            count("*").alias("reports"),
            count_if(col("delay") > LATE_THRESHOLD_SECONDS).alias("late_reports"),
            floor(F.max("delay")).alias("max_delay_seconds"),
        )

    return append_batches(
        flagged_reports, folder, count_per_zone_hour, ZONE_HOUR_SCHEMA
    )


def stream_reporting_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute hourly metrics from the report stream: reports, distinct zones, late reports and maximum delay."""
    folder = f"{resolve_output_folder(spark, output_dir)}/reporting_progress"
    return (
        count_reports(_read_report_stream(spark, data_dir, folder, batches), folder)
        .groupBy("period", "hour_start")
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("source_id").alias("zones"),
            F.sum("late_reports").alias("late_reports"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )
