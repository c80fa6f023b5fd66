"""Tests for republishing after a change, compared with reference queries on tables with the change applied."""

import json
import logging
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rezone.cli import main
from rezone.definitions import build_sql_definition
from rezone.operators.crosswalk import overlay_pairs
from rezone.operators.restate import find_excessive_share_sums
from rezone.operators.spatial import overlay
from rezone.plans.importing import import_current_layer, import_old_layers
from rezone.plans.inputs import RestatementInputs, read_usable_points
from rezone.plans.publishing import HarmonizedSheets, rebuild_series_from_boundaries
from rezone.plans.revisions import (
    add_election,
    overlay_exported_layers,
    republish_revised_boundaries,
    diff_series,
)
from rezone.rules import ElectionRules
from rezone.runtime import MAX_YEARS
from rezone.settings import SettingsError
from rezone.sources.tables import SCHEMAS, read_table, read_table_at
from tests.support import (
    query_duckdb,
    assert_same_table,
    make_box_ring,
    run_reference_query,
    read_records,
    rows,
    copy_with_tables,
)

WINNING_REVISIONS_SQL = f"""
SELECT -row_number() OVER () AS feature_id, vintage, source_id, srid, geometry
FROM ({build_sql_definition("redrawn_features")})
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY vintage, source_id ORDER BY received_at DESC, file_id DESC, feature_no DESC) = 1
"""
SERIES_WITH_BY_ELECTION_SQL = f"""
SELECT *, party IN ('anker', 'brise', 'eiche', 'funke', 'lerche', 'nadel') AS main_party
FROM ({build_sql_definition("publish_series")})
WHERE period != 1985 OR target_id IN (SELECT target_id FROM target_zones WHERE state_code BETWEEN '01' AND '09')
"""


def test_by_election_and_new_party_alias_propagate_to_series_and_charts(
    spark, medium_dir, tmp_path
):
    alias_rule = {"rule_no": 999, "pattern": "kompass", "replacement": "nadel"}
    edited_dir = copy_with_tables(
        medium_dir,
        tmp_path / "edited",
        election_calendar=[
            *read_records(medium_dir, "election_calendar"),
            {"vintage": 1985, "period": 1985},
        ],
        party_aliases=[*read_records(medium_dir, "party_aliases"), alias_rule],
    )
    series_df = add_election(spark, medium_dir, str(tmp_path))
    assert_same_table(
        series_df.toArrow(), query_duckdb(edited_dir, SERIES_WITH_BY_ELECTION_SQL)
    )
    assert not series_df.where("period = 1985 AND party = 'nadel'").isEmpty()
    assert (
        spark.read.csv(f"{tmp_path}/series_csv", header=True).count()
        == series_df.count()
    )

    chart_lines_df = spark.read.json(f"{tmp_path}/zone_charts").selectExpr(
        "target_id", "inline(series)"
    )
    expected_df = (
        series_df.where("main_party AND share IS NOT NULL")
        .select("target_id", "party", "period")
        .distinct()
    )
    assert rows(
        chart_lines_df.selectExpr("target_id", "party", "explode(periods)")
    ) == rows(expected_df)


def test_applies_per_election_coverage_and_warns_on_missing_rows(
    spark, awkward_dir, tmp_path, caplog
):
    overrides = {
        "elections": {"1995": [1995], "2025": [2025]},
        "coverage": {"states_in": {"1995": ["01"]}},
        "aliases": [["niemand", "keiner"]],
    }
    (tmp_path / "settings.json").write_text(json.dumps(overrides))
    main(
        [
            "add-election",
            awkward_dir,
            str(tmp_path),
            "--settings",
            f"{tmp_path}/settings.json",
        ]
    )
    added_df = spark.read.parquet(f"{tmp_path}/series").where("period = 1995")
    states_df = added_df.join(
        read_table(spark, awkward_dir, "target_zones"), "target_id", "left"
    ).select("state_code")
    assert rows(states_df.distinct()) == [("01",)]
    assert (
        "of 2025 has no rows" in caplog.text and "'keiner' has no rows" in caplog.text
    )
    assert "of 1995 has no rows" not in caplog.text


def test_malformed_settings_are_rejected_before_anything_is_written(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "settings.json").write_text('{"elections": [1985]}')
    with pytest.raises(SettingsError, match="settings.elections"):
        add_election(spark, awkward_dir, f"{tmp_path}/out", f"{tmp_path}/settings.json")
    assert not (tmp_path / "out").exists()


def copy_with_merged_revisions(data_dir, output_dir):
    latest_revisions = query_duckdb(data_dir, WINNING_REVISIONS_SQL).to_pylist()
    revised_keys = {(zone["vintage"], zone["source_id"]) for zone in latest_revisions}
    unchanged = [
        zone
        for zone in read_records(data_dir, "source_zones")
        if (zone["vintage"], zone["source_id"]) not in revised_keys
    ]
    return copy_with_tables(
        data_dir, output_dir, source_zones=unchanged + latest_revisions
    )


def changes_between(*series_pair):
    old, new = (
        {
            (row["period"], row["target_id"], row["party"]): (
                row["votes"],
                row["share"],
                row["source_ids"],
            )
            for row in series.to_pylist()
            if row["period"] != 2021
        }
        for series in series_pair
    )
    for key in sorted(old | new):
        if old.get(key) != new.get(key):
            change_type = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            value_pairs = zip(old.get(key, [None] * 3), new.get(key, [None] * 3))
            yield *key, change_type, *(value for pair in value_pairs for value in pair)


def test_republish_rewrites_only_revised_crosswalks_and_is_idempotent(
    spark, medium_dir, tmp_path
):
    def get_crosswalk_files():
        return {
            file.parent.name: file.name
            for file in tmp_path.glob("crosswalks/vintage=*/part-*")
        }

    old = run_reference_query(medium_dir, "rebuild_series_from_boundaries")
    new = run_reference_query(
        copy_with_merged_revisions(medium_dir, tmp_path / "merged"),
        "rebuild_series_from_boundaries",
    )
    expected = list(changes_between(old, new))
    rebuild_series_from_boundaries(spark, medium_dir, str(tmp_path))
    listings = [get_crosswalk_files()]
    for _ in range(2):
        assert (
            rows(republish_revised_boundaries(spark, medium_dir, str(tmp_path)))
            == expected
            != []
        )
        assert_same_table(pq.read_table(tmp_path / "series"), new)
        assert_same_table(pq.read_table(tmp_path / "before_revisions/series"), old)
        listings.append(get_crosswalk_files())
    revised_partitions = {
        f"vintage={vintage}"
        for vintage in query_duckdb(medium_dir, WINNING_REVISIONS_SQL)[
            "vintage"
        ].to_pylist()
    }
    assert {
        name for name in listings[0] if listings[0][name] != listings[1][name]
    } == revised_partitions and listings[1] == listings[2]

    layers_dir = f"{tmp_path}/boundary_layers"
    targets_df = read_table(spark, medium_dir, "target_zones")
    merged_df = read_table_at(spark, f"{tmp_path}/revised_zones", "source_zones")
    exportable_df = merged_df.where("source_id IS NOT NULL AND size(geometry) > 0")
    assert rows(
        import_old_layers(spark, [layers_dir], 2025).zones, *exportable_df.columns
    ) == rows(exportable_df)
    assert rows(
        import_current_layer(spark, layers_dir, "wkr2025").zones, *targets_df.columns
    ) == rows(targets_df)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        overlay_exported_layers(
            read_usable_points(spark, medium_dir),
            layers_dir,
            [1949, 1950],
            ElectionRules(),
        )


def test_original_and_revised_layers_share_one_spatial_join(
    spark, small_dir, tmp_path, monkeypatch
):
    join_spy = Mock(wraps=overlay.join_points_in_zones)
    monkeypatch.setattr(overlay, "join_points_in_zones", join_spy)
    old = run_reference_query(small_dir, "rebuild_series_from_boundaries")
    new = run_reference_query(
        copy_with_merged_revisions(small_dir, tmp_path / "merged"),
        "rebuild_series_from_boundaries",
    )
    assert (
        rows(republish_revised_boundaries(spark, small_dir, str(tmp_path)))
        == list(changes_between(old, new))
        != []
    )
    assert_same_table(pq.read_table(tmp_path / "series"), new)
    assert_same_table(pq.read_table(tmp_path / "before_revisions/series"), old)
    assert join_spy.call_count == 1


def test_vintage_variant_is_joined_to_variant_targets(spark):
    def make_zone(*attributes, west=8, east=10):
        return (
            *attributes,
            4326,
            [[[[float(x), float(y)] for x, y in make_box_ring(west, 50, east, 51)]]],
        )

    def make_targets(first_id):
        zones = [
            make_zone(first_id, "West", "01", east=9),
            make_zone(first_id + 1, "Ost", "14", west=9),
        ]
        return spark.createDataFrame(zones, SCHEMAS["target_zones"])

    vintages = [1949, 1990, 1949 + MAX_YEARS, 1990 + MAX_YEARS]
    sources_df = spark.createDataFrame(
        [make_zone(vintage, vintage, 1) for vintage in vintages],
        SCHEMAS["source_zones"],
    )
    points_df = spark.createDataFrame(
        [(1, 8.5, 50.5, 3, 0, 0), (2, 9.5, 50.5, 4, 0, 0)], SCHEMAS["population_points"]
    )
    pairs_df = overlay_pairs(
        points_df, sources_df, make_targets(10), variant_targets=make_targets(20)
    )
    assert rows(pairs_df, "vintage", "target_id", "population") == [
        (1949, 10, 3),
        (1990, 10, 3),
        (1990, 11, 4),
        (1949 + MAX_YEARS, 20, 3),
        (1990 + MAX_YEARS, 20, 3),
        (1990 + MAX_YEARS, 21, 4),
    ]


def test_audit_counts_published_and_unpublished_estimates_once(
    spark, medium_dir, caplog
):
    sheets = HarmonizedSheets.load(spark, medium_dir)
    overlaps_df = read_table(spark, medium_dir, "zone_overlaps")
    full_inputs = RestatementInputs.of(
        sheets.settings.rules,
        sheets.settings.calendar,
        sheets.tallies,
        overlaps_df,
        sheets.targets,
    )
    flagged_count = find_excessive_share_sums(full_inputs.results()).count()
    with caplog.at_level(logging.WARNING, "rezone"):
        sheets.series(overlaps_df)
    assert flagged_count and f"In {flagged_count} zone ballots" in caplog.text


def test_diff_classifies_changes_and_treats_null_shares_as_equal(spark):
    def make_series(**party_votes):
        schema = "period int, target_id bigint, party string, votes bigint, share double, source_ids string"
        return spark.createDataFrame(
            [
                (1990, 1, party, votes, None, "7")
                for party, votes in party_votes.items()
            ],
            schema,
        )

    changes_df = diff_series(make_series(a=1, b=2, c=3), make_series(b=2, c=4, d=5))
    assert rows(changes_df, "party", "change", "old_votes", "new_votes") == [
        ("a", "delete", 1, None),
        ("c", "update", 3, 4),
        ("d", "insert", None, 5),
    ]


def test_republish_without_revisions_leaves_series_unchanged(
    spark, awkward_dir, tmp_path
):
    data_dir = copy_with_tables(awkward_dir, tmp_path / "tables", boundary_files=[])
    assert republish_revised_boundaries(spark, data_dir, str(tmp_path)).isEmpty()
    assert_same_table(
        pq.read_table(tmp_path / "series"),
        run_reference_query(data_dir, "rebuild_series_from_boundaries"),
    )
