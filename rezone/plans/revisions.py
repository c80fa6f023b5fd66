"""Republish the series after adding an election or revising boundaries."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode_outer, struct

from rezone.operators.crosswalk import overlap_fractions, overlay_pairs
from rezone.plans.boundaries import WEST_SUFFIX, export_layers, merge_revisions
from rezone.plans.crosswalks import CrosswalkBuilder, get_input_fingerprint
from rezone.plans.importing import import_current_layer, import_old_layers
from rezone.plans.inputs import read_usable_points
from rezone.plans.publishing import HarmonizedSheets, Language, sink_charts, sink_series
from rezone.rules import ElectionRules
from rezone.runtime import MAX_YEARS, collect_distinct_years, resolve_output_folder
from rezone.sources.crosswalk_files import CrosswalkFiles
from rezone.sources.sinks import sink_parquet
from rezone.sources.tables import read_settings, read_table, table_path

log = logging.getLogger(__name__)

BY_ELECTION_SETTINGS = str(Path(__file__).with_name("by_election_1985.json"))

SERIES_KEY = ("period", "target_id", "party")
COMPARED_COLUMNS = ("votes", "share", "source_ids")


def _warn_of_missing_rows(
    series_df: DataFrame, added_periods: set[int], main_parties: set[str]
) -> None:
    periods, parties = series_df.selectExpr(
        "collect_set(period)", "collect_set(party) FILTER (WHERE main_party)"
    ).first()
    for period in sorted(added_periods.difference(periods)):
        log.warning(
            "The added election of %d has no rows. Check its sheets, layout, crosswalk and coverage.",
            period,
        )
    for party in sorted(main_parties.difference(parties)):
        log.warning(
            "The main party %r has no rows. Check the alias rules that lead to it.",
            party,
        )


def add_election(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: str = BY_ELECTION_SETTINGS,
    csv_header: Language = "english",
) -> DataFrame:
    """Publish the series and its charts with additional elections and party names from a settings file.

    ``settings`` is a local JSON file that extends the data directory's calendar, sheet layouts, coverage, aliases
    and official period; the default file adds the 1985 by-election and renames a party. Parties that the
    alias rules map to are flagged as ``main_party`` and exported to ``zone_charts``.
    """
    base_settings = read_settings(spark, data_dir)
    extended_settings = base_settings.extended(Path(settings).read_bytes())
    output_path = resolve_output_folder(spark, output_dir)
    parties = extended_settings.aliased_parties
    sheets = HarmonizedSheets.load(spark, data_dir, extended_settings)
    series_df = sheets.series(
        read_table(spark, data_dir, "zone_overlaps"),
        lambda df: sink_series(
            df.withColumn("main_party", col("party").isin(parties)),
            output_path,
            csv_header,
        ),
    )
    sink_charts(series_df, sheets.targets, parties, output_path)
    _warn_of_missing_rows(
        series_df,
        {*extended_settings.calendar.periods} - {*base_settings.calendar.periods},
        {*parties},
    )
    return series_df


def diff_series(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows inserted, deleted or updated between two series, with their old and new values.

    Repartitioning by period and zone co-locates a zone's parties, so their repeated ``source_ids`` compress well.
    """
    values_struct = struct(*COMPARED_COLUMNS)
    sides = ("old", "new")
    return (
        old_df.select(*SERIES_KEY, values_struct.alias("old"))
        .unionByName(
            new_df.select(*SERIES_KEY, values_struct.alias("new")),
            allowMissingColumns=True,
        )
        .repartition("period", "target_id")
        .groupBy(*SERIES_KEY)
        .agg(*(collect_list(side).alias(side) for side in sides))
        .withColumn("old", explode_outer("old"))
        .withColumn("new", explode_outer("new"))
        .where("NOT old <=> new")
        .selectExpr(
            *SERIES_KEY,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in COMPARED_COLUMNS
                for side in sides
            ),
        )
    )


def overlay_exported_layers(
    points_df: DataFrame,
    layers_dir: str,
    vintages: Sequence[int],
    rules: ElectionRules,
    previous_zones: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Build crosswalks for the given vintages from exported GeoJSON layers, failing if a layer is missing.

    ``previous_zones`` optionally supplies pre-revision source and target zones to overlay in the same scan of the
    points. Their crosswalks are also returned, with ``MAX_YEARS`` added to the vintage.
    """
    spark = points_df.sparkSession
    target_layer = f"wkr{rules.target_vintage}"
    paths = [f"{layers_dir}/layer=wkr{vintage}" for vintage in vintages]
    sources_df = import_old_layers(spark, paths, rules.target_vintage).zones
    targets_df, western_df = (
        import_current_layer(spark, f"{layers_dir}/layer={name}", name).zones
        for name in (target_layer, target_layer + WEST_SUFFIX)
    )
    previous_sources_df, previous_targets_df = previous_zones or (None, None)
    if previous_zones:
        sources_df = sources_df.unionByName(
            _shift_vintages(previous_sources_df, MAX_YEARS), allowMissingColumns=True
        )
    pairs_df = overlay_pairs(
        points_df,
        sources_df,
        targets_df,
        coverage=rules.coverage,
        western=western_df,
        variant_targets=previous_targets_df,
    )
    return overlap_fractions(pairs_df)


def _shift_vintages(df: DataFrame, offset_years: int) -> DataFrame:
    return df.withColumn("vintage", col("vintage") + offset_years)


def _sink_crosswalks(
    overlaps_df: DataFrame, pending_vintages: Mapping[CrosswalkFiles, Sequence[int]]
) -> None:
    for files, vintages in pending_vintages.items():
        if vintages:
            files.sink_crosswalk(
                overlaps_df.where(col("vintage").isin(vintages)), vintages
            )


def republish_revised_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_header: Language = "english",
) -> DataFrame:
    """Apply boundary revisions to the published series and return the changed rows.

    The merged layers are exported as GeoJSON and overlaid from those files, so the published maps match
    the results. Only vintages with a revised zone are recomputed; the others keep their files in
    ``crosswalks``. The replaced crosswalks and the old series are archived in ``before_revisions``.
    All missing crosswalks, old and new, are built in a single census scan. The job is idempotent: a rerun
    reuses the crosswalks and produces the same series and diff.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sheets = HarmonizedSheets.load(spark, data_dir)
    rules = sheets.settings.rules
    calendar = sheets.settings.calendar
    archive_path = f"{output_path}/before_revisions"
    merged_df = merge_revisions(spark, data_dir, output_path)
    layers_dir = export_layers(merged_df, sheets.targets, rules, output_path)
    revised_vintages = collect_distinct_years(
        merged_df.where("action != 'kept' AND vintage IS NOT NULL"), "vintage"
    )

    builder = CrosswalkBuilder(spark, data_dir, output_path)
    input_fingerprints = [
        *builder.inputs,
        get_input_fingerprint(spark, table_path(data_dir, "boundary_files")),
    ]
    revised_files = CrosswalkFiles(
        spark, output_path, input_fingerprints, journal="_revisions"
    )
    old_files = {
        builder.files: [
            vintage for vintage in builder.vintages if vintage not in revised_vintages
        ],
        CrosswalkFiles(spark, archive_path, builder.inputs): [
            vintage for vintage in builder.vintages if vintage in revised_vintages
        ],
    }
    pending_vintages = {
        files: files.unfinished(vintages) for files, vintages in old_files.items()
    }
    missing_old_vintages = [
        vintage for vintages in pending_vintages.values() for vintage in vintages
    ]
    if missing_new_vintages := revised_files.unfinished(revised_vintages):
        previous_zones = (
            builder.zones(missing_old_vintages) if missing_old_vintages else None
        )
        overlaps_df = overlay_exported_layers(
            read_usable_points(spark, data_dir),
            layers_dir,
            missing_new_vintages,
            rules,
            previous_zones,
        )
        _sink_crosswalks(_shift_vintages(overlaps_df, -MAX_YEARS), pending_vintages)
        _sink_crosswalks(overlaps_df, {revised_files: missing_new_vintages})
    elif missing_old_vintages:
        _sink_crosswalks(builder.overlay(missing_old_vintages), pending_vintages)

    old_overlaps_df = DataFrame.union(
        *(files.scan_crosswalk(vintages) for files, vintages in old_files.items())
    )
    old_df = sheets.series(
        old_overlaps_df, lambda df: sink_parquet(df, archive_path, "series")
    )

    log.info("Restating the elections of the revised vintages %s.", revised_vintages)
    is_affected = calendar.vintage_of().isin(revised_vintages) & (
        col("period") != rules.official_period
    )
    new_df = sheets.held_on(revised_vintages).estimates(
        revised_files.scan_crosswalk(revised_vintages),
        lambda restated_df: sink_series(
            old_df.where(~is_affected).unionByName(restated_df), output_path, csv_header
        ),
    )
    return diff_series(old_df.where(is_affected), new_df.where(is_affected))
