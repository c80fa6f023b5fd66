"""End-to-end jobs that build the published series and its exports from raw files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from rezone.functions.calendar import Calendar
from rezone.operators.harmonize import (
    harmonize_official,
    merge_repeated_lines,
    yearly_line_tallies,
)
from rezone.operators.restate import (
    ZONE_KEY,
    find_excessive_share_sums,
    override_periods,
    reallocate_votes,
    round_estimates,
)
from rezone.operators.weights import join_zone_attributes
from rezone.plans.crosswalks import VINTAGES_PER_PASS, CrosswalkBuilder
from rezone.plans.estimate_checks import log_excessive_share_sums
from rezone.plans.inputs import RestatementInputs, read_official_facts
from rezone.presets import GERMAN_COLUMNS
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize, resolve_output_folder
from rezone.settings import Settings
from rezone.sources.sinks import (
    overwrite_period,
    sink_by_period,
    sink_csv,
    sink_json_lines,
    sink_parquet,
)
from rezone.sources.tables import read_rules, read_settings, read_table

Language = Literal["english", "german"]
CSV_HEADERS: dict[Language, dict[str, str]] = {"english": {}, "german": GERMAN_COLUMNS}

# Callback that persists a DataFrame and returns the stored table.
Store = Callable[[DataFrame], DataFrame]


def sort_results(series_df: DataFrame) -> DataFrame:
    """Sort by period, zone and descending votes, using the other columns as deterministic tiebreakers."""
    sort_keys = ("period", "target_id", "votes")
    return series_df.orderBy(
        "period",
        "target_id",
        desc("votes"),
        *(c for c in series_df.columns if c not in sort_keys),
    )


def _override_with_official(
    second_ballots_df: DataFrame, official_df: DataFrame, official_period: int
) -> DataFrame:
    overrides_df = official_df.where(col("ballot") == SECOND_BALLOT).drop("ballot")
    return override_periods(second_ballots_df, overrides_df, [official_period])


@dataclass(frozen=True)
class HarmonizedSheets:
    """Yearly and official sheets from a data directory, loaded once for restatement with any crosswalk."""

    settings: Settings
    tallies: DataFrame
    official: DataFrame
    targets: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, settings: Settings | None = None
    ) -> HarmonizedSheets:
        """Load and harmonize the sheets using ``settings``, defaulting to the data directory's settings."""
        settings = settings or read_settings(spark, data_dir)
        lines_df = yearly_line_tallies(
            read_table(spark, data_dir, "result_sheets"),
            settings.aliases,
            settings.rules,
        )
        official_df = harmonize_official(
            read_table(spark, data_dir, "official_sheets"),
            settings.aliases,
            settings.rules,
        )
        tallies_df = merge_repeated_lines(lines_df.where(settings.calendar.lists()))
        return cls(
            settings,
            tallies_df,
            official_df,
            read_table(spark, data_dir, "target_zones"),
        )

    def held_on(self, vintages: Sequence[int]) -> HarmonizedSheets:
        """Return a copy with the calendar and tallies filtered to elections held on the given boundary vintages."""
        period_vintages = self.settings.calendar.vintages.items()
        calendar = Calendar(
            {
                period: vintage
                for period, vintage in period_vintages
                if vintage in vintages
            }
        )
        settings = replace(self.settings, calendar=calendar)
        return replace(
            self, settings=settings, tallies=self.tallies.where(calendar.lists())
        )

    def estimates(
        self, overlaps_df: DataFrame, store: Store = materialize
    ) -> DataFrame:
        """Store and return the estimates to publish, and log the count of excessive share sums across all estimates.

        Published estimates are audited from the stored table to avoid shuffling and aggregating the tallies twice.
        ``store`` may add rows for the official period and for periods outside the calendar.
        """
        rules = self.settings.rules
        calendar = self.settings.calendar
        inputs = RestatementInputs.of(
            rules, calendar, self.tallies, overlaps_df, self.targets
        )
        contributions = inputs.contributions.materialized()
        is_published = (col("ballot") == SECOND_BALLOT) & (
            col("period") != rules.official_period
        )
        stored_df = store(
            reallocate_votes(contributions.where(is_published), self.targets).drop(
                "ballot"
            )
        )
        published_df = stored_df.withColumn("ballot", lit(SECOND_BALLOT)).where(
            is_published & calendar.lists()
        )
        unpublished_df = round_estimates(
            contributions.where(~is_published).weighted_sums()
        )
        log_excessive_share_sums(
            find_excessive_share_sums(published_df).union(
                find_excessive_share_sums(unpublished_df)
            )
        )
        return stored_df

    def series(self, overlaps_df: DataFrame, store: Store = materialize) -> DataFrame:
        """Store and return second-ballot results for all elections, preferring official results over estimates."""
        official_period = self.settings.rules.official_period
        return self.estimates(
            overlaps_df,
            lambda df: store(
                _override_with_official(df, self.official, official_period)
            ),
        )


def sink_series(
    series_df: DataFrame, output_path: str, csv_header: Language
) -> DataFrame:
    """Write the series as Parquet to ``series`` and as sorted CSV to ``series_csv``, and return the stored table."""
    column_mapping = CSV_HEADERS[csv_header]
    stored_df = sink_parquet(series_df, output_path, "series")
    sink_csv(
        sort_results(stored_df).withColumnsRenamed(column_mapping),
        output_path,
        "series_csv",
    )
    return stored_df


def publish_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_header: Language = "english",
) -> DataFrame:
    """Publish all election results on the target zones, using the raw sheets and an existing crosswalk.

    Official results override the estimates for the official period. Only second ballots are
    published, as Parquet in ``series`` and as sorted CSV in ``series_csv``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sheets = HarmonizedSheets.load(spark, data_dir)
    overlaps_df = read_table(spark, data_dir, "zone_overlaps")
    return sheets.series(
        overlaps_df, lambda df: sink_series(df, output_path, csv_header)
    )


def rebuild_series_from_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: str | None = None,
    vintages_per_pass: int = VINTAGES_PER_PASS,
    csv_header: Language = "english",
) -> DataFrame:
    """Rebuild and publish the series by overlaying the boundaries on the census and restating the sheets.

    An interrupted run resumes from its completed crosswalks, unless their inputs have changed.
    Each pass scans the census once; a lower ``vintages_per_pass`` loses less work on interruption.
    ``boundaries`` optionally specifies revised or repaired layers to use instead of ``source_zones``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    builder = CrosswalkBuilder(spark, data_dir, output_path, boundaries)
    overlaps_df = builder.completed(builder.vintages, vintages_per_pass)
    sheets = HarmonizedSheets.load(spark, data_dir)
    return sheets.series(
        overlaps_df, lambda df: sink_series(df, output_path, csv_header)
    )


def override_official_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write estimates partitioned by period, overwrite the official period's partition, and summarize the table."""
    output_path = resolve_output_folder(spark, output_dir)
    official_period = read_rules(spark, data_dir).official_period
    estimates_df = RestatementInputs.load(spark, data_dir).estimates()
    sink_by_period(estimates_df, output_path, "results_by_period")
    null_lineage_cols = dict.fromkeys(
        ("source_ids", "weights"), lit(None).cast("string")
    )
    official_df = (
        read_official_facts(spark, data_dir)
        .withColumns(null_lineage_cols)
        .select(estimates_df.columns)
    )
    overwrite_period(official_df, output_path, "results_by_period", official_period)
    return (
        spark.read.schema(estimates_df.schema)
        .parquet(f"{output_path}/results_by_period")
        .groupBy(*ZONE_KEY, "source_ids")
        .agg(count("*").alias("party_rows"), F.sum("votes").alias("votes"))
        .withColumn(
            "origin",
            when(col("period") == official_period, "official").otherwise("estimate"),
        )
        .select(*ZONE_KEY, "origin", "party_rows", "votes", "source_ids")
    )


def sink_charts(
    series_df: DataFrame,
    targets_df: DataFrame,
    parties: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Write one JSON record per zone with the shares of ``parties`` over time, and return one row per zone and party."""
    chart_df = (
        series_df.where(col("party").isin(list(parties)) & col("share").isNotNull())
        .groupBy("target_id", "party", "period")
        .agg(F.max("share").alias("share"))
        .groupBy("target_id", "party")
        .agg(expr("sort_array(collect_list((period, share))) AS points"))
    )
    chart_df = materialize(
        join_zone_attributes(chart_df, targets_df, "zone_name").selectExpr(
            *(
                "target_id",
                "party",
                "zone_name",
                "points.period AS periods",
                "points.share AS shares",
            ),
            "element_at(points.period, int(array_position(points.share, array_max(points.share)))) AS peak_period",
        )
    )
    zone_records_df = chart_df.groupBy("target_id", "zone_name").agg(
        expr(
            "sort_array(collect_list((party, periods, shares, peak_period))) AS series"
        )
    )
    sink_json_lines(zone_records_df, output_path, "zone_charts")
    return chart_df


def export_zone_chart_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parties: Sequence[str] | None = None,
) -> DataFrame:
    """Export each main party's vote share over time as JSON for the per-zone line charts."""
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    series_df = _override_with_official(
        inputs.results(),
        read_official_facts(spark, data_dir),
        inputs.rules.official_period,
    )
    return sink_charts(
        series_df,
        inputs.targets,
        parties or inputs.rules.main_parties,
        resolve_output_folder(spark, output_dir),
    )
