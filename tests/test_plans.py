"""Check physical plan properties that cannot be verified from query results."""

import re

import pytest

from rezone import runtime
from rezone.catalog import JOBS
from rezone.operators import headers, restate
from rezone.operators.groups import with_group_sums
from rezone.operators.harmonize import merge_repeated_lines, yearly_line_tallies
from rezone.operators.restate import join_crosswalk, weighted_votes
from rezone.sources.tables import read_table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a Spark session configured to plan queries on small tables as if they were large."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": -1,
        "maxMetadataStringLength": 1_000,
        "shuffle.partitions": 32,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.mark.parametrize(
    "name",
    [
        "reallocate_results",
        "densify_party_votes",
        "harmonize_official_sheets",
        "party_swing",
        "zone_winners",
    ],
)
def test_tabular_jobs_avoid_python_udfs_and_forced_broadcasts(large, small_dir, name):
    plan = get_physical_plan(JOBS[name](large, small_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "snap_stray_points",
        "target_adjacency",
        "find_self_crossing_rings",
        "area_crosswalk",
    ],
)
def test_spatial_joins_are_equi_joins(large, small_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast|SinglePartition",
        get_physical_plan(JOBS[name](large, small_dir)),
    )


def test_filters_are_pushed_down_and_geometry_column_is_pruned(large, small_dir):
    plan = get_physical_plan(JOBS["party_strongholds"](large, small_dir))
    assert "EqualTo(ballot,zweitstimmen)" in plan and "In(period" in plan
    assert "geometry" not in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_points_use_predicate_pushdown_and_are_shuffled_once(large, small_dir):
    plan = get_physical_plan(JOBS["assign_points_to_targets"](large, small_dir))
    assert "GreaterThan(population,0)" in plan and "municipality_id" not in plan
    assert plan.count("Exchange") == 2


def test_large_result_sheets_table_is_not_shuffled(large, small_dir, monkeypatch):
    for module in (headers, runtime):
        monkeypatch.setattr(module, "parts_of", lambda _: 1_000)
    plan = get_physical_plan(
        yearly_line_tallies(read_table(large, small_dir, "result_sheets"), [])
    )
    assert " Exchange" not in plan and "BroadcastExchange" in plan


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_HEADERS", "MAX_BROADCAST_BYTES"])
def test_headers_over_broadcast_limit_are_resolved_per_row(
    large, small_dir, monkeypatch, limit
):
    monkeypatch.setattr(headers, limit, 1)
    for module in (headers, runtime):
        monkeypatch.setattr(module, "parts_of", lambda _: 1_000)
    assert "Exchange" not in get_physical_plan(
        yearly_line_tallies(read_table(large, small_dir, "result_sheets"), [])
    )


def test_broadcast_if_small_accounts_for_row_width(large):
    wide_df = large.range(3).selectExpr("id", "repeat('x', 1000) AS text")
    plans = [
        get_physical_plan(
            large.range(9).join(runtime.broadcast_if_small(wide_df, limit), "id")
        )
        for limit in (2_000, 4_000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


def test_tallies_are_scanned_once_and_not_shuffled_after_explode(large, small_dir):
    plan = get_physical_plan(JOBS["zone_winners"](large, small_dir))
    assert plan.count("zone_reports.parquet") == 1
    assert "Exchange" not in plan.partition("Generate inline(party_votes")[0]


def test_estimates_are_not_reshuffled_to_attach_lineage(large, small_dir):
    plan = get_physical_plan(JOBS["reallocate_results"](large, small_dir))
    assert "Exchange" not in plan.partition("Generate inline(party_votes")[0]


def test_non_duplicate_lines_are_not_shuffled(large, small_dir):
    lines_df = yearly_line_tallies(read_table(large, small_dir, "result_sheets"), [])
    assert re.search(
        "BroadcastHashJoin .*LeftAnti",
        get_physical_plan(merge_repeated_lines(lines_df)),
    )


def test_lineage_is_not_a_window_aggregate_or_grouping_key(large, small_dir):
    plan = get_physical_plan(JOBS["reallocate_results"](large, small_dir))
    assert "collect_list" in plan and not re.search(
        r"Window .*collect_list|keys=\[[^\]]*source_ids", plan
    )


def test_skewed_zone_uses_map_side_aggregation(large, small_dir, monkeypatch):
    monkeypatch.setattr(restate, "MAX_GATHERED_OVERLAPS", 1)
    plan = get_physical_plan(JOBS["reallocate_results"](large, small_dir))
    assert not re.search("Window|REPARTITION", plan)


def test_with_group_sums_uses_skew_join_for_hot_key(large):
    ids_df = large.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) / 7 AS value"
    )
    summed_df = with_group_sums(skewed_df, ["key"], total="value")
    assert summed_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(summed_df)


def test_join_crosswalk_uses_skew_join_for_hot_source_zone(large):
    tallies_df = large.range(90_000).selectExpr(
        "1990 AS period",
        "id AS source_id",
        "array(('a' AS party, 5L AS votes)) AS party_votes",
    )
    weights_df = large.range(90_000, numPartitions=8).selectExpr(
        "1990 AS period",
        "if(id % 3 = 0, 0, id) AS source_id",
        "xxhash64(id) AS target_id",
        "1D AS weight",
    )
    votes_df = weighted_votes(
        join_crosswalk(tallies_df, weights_df), ["period", "target_id"]
    )
    assert votes_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(votes_df)
