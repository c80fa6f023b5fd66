"""Registry of all jobs that run on a directory of input tables, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rezone.plans import (
    boundaries,
    census,
    cross_checks,
    crosswalks,
    estimate_checks,
    estimates,
    layer_checks,
    models,
    publishing,
    reports,
    revisions,
    sheet_checks,
    sheets,
    trends,
    updates,
)
from rezone.streaming.census import stream_municipality_overlaps
from rezone.streaming.reports import stream_reporting_progress, stream_restated_results
from rezone.streaming.sheets import stream_sheet_ingest

Job = Callable[..., DataFrame]

GROUPS: dict[str, tuple[Job, ...]] = {
    "Publishing": (
        publishing.publish_series,
        publishing.rebuild_series_from_boundaries,
        revisions.republish_revised_boundaries,
        revisions.add_election,
        publishing.override_official_periods,
        publishing.export_zone_chart_series,
    ),
    "Result sheets": (
        sheets.transcode_result_sheets,
        sheets.sheet_column_names,
        sheets.sheet_zone_lines,
        sheets.harmonize_result_sheets,
        sheets.harmonize_official_sheets,
        sheet_checks.check_sheet_deliveries,
        sheet_checks.quarantine_bad_cells,
        sheet_checks.reconcile_sheet_totals,
        sheet_checks.extend_party_glossary,
    ),
    "Report feed": (
        reports.normalize_zone_names,
        reports.merge_party_aliases,
        reports.audit_alias_rules,
        reports.validate_zone_reports,
        reports.pivot_party_votes,
        reports.densify_party_votes,
        reports.vintage_for_period,
        reports.labelled_party_totals,
        reports.split_ticket_gap,
    ),
    "Boundaries": (
        boundaries.import_boundary_files,
        boundaries.apply_boundary_revisions,
        boundaries.find_self_crossing_rings,
        boundaries.export_boundary_layers,
        boundaries.reproject_boundaries,
        boundaries.flag_slivers,
        boundaries.repair_boundary_layers,
        boundaries.polygonize_traced_borders,
        boundaries.dissolve_state_boundaries,
        boundaries.target_adjacency,
        boundaries.simplify_target_boundaries,
        layer_checks.layer_gaps_and_overlaps,
        layer_checks.border_population_at_risk,
        layer_checks.border_shift_sensitivity,
        layer_checks.suspect_zone_numbers,
        layer_checks.suggest_zone_numbers,
    ),
    "Census": (
        census.load_population_points,
        census.assign_points_to_targets,
        census.assign_points_to_sources,
        census.snap_stray_points,
        census.target_zone_profile,
        census.population_grid_levels,
        census.settlement_clusters,
    ),
    "Crosswalks": (
        crosswalks.build_crosswalks,
        crosswalks.prepare_crosswalk,
        crosswalks.electorate_weighted_crosswalk,
        crosswalks.sampled_crosswalk,
        crosswalks.area_crosswalk,
        crosswalks.successive_vintage_crosswalk,
        crosswalks.trace_unchanged_zones,
        crosswalks.stable_regions,
    ),
    "Restating": (
        estimates.reallocate_results,
        estimates.zone_lineage,
        estimates.reallocate_conserving_totals,
        estimates.restate_on_municipalities,
        estimates.restate_on_grid,
        estimates.restate_on_old_boundaries,
        estimates.rake_estimates,
    ),
    "Checks": (
        estimate_checks.audit_share_totals,
        estimate_checks.compare_estimates_with_official,
        estimate_checks.round_trip_error,
        estimate_checks.overall_total_drift,
        estimate_checks.crosswalk_coverage_gaps,
        estimate_checks.amplified_sliver_targets,
        estimate_checks.estimate_share_ranges,
        cross_checks.compare_crosswalks,
        cross_checks.compare_weighting_methods,
        cross_checks.compare_sheets_with_reports,
        cross_checks.match_sheets_to_layers,
    ),
    "Trends and models": (
        trends.zone_winners,
        trends.party_swing,
        trends.zone_volatility,
        trends.turnout_series,
        trends.state_rollup,
        trends.party_strongholds,
        trends.approx_share_quantiles,
        trends.spatial_autocorrelation,
        models.similar_zones,
        models.cluster_zone_profiles,
        models.political_axes,
        models.voter_transitions,
        models.predict_party_shares,
    ),
    "Updates and streams": (
        updates.upsert_current_reports,
        updates.refresh_corrected_estimates,
        stream_sheet_ingest,
        stream_restated_results,
        stream_reporting_progress,
        stream_municipality_overlaps,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
