"""Restatement invariants that must hold whether rows are collected per zone or aggregated map-side."""

from collections import Counter
from datetime import UTC, datetime
from itertools import product
from random import Random

import pytest

from rezone.catalog import JOBS
from rezone.operators import restate
from rezone.operators.restate import (
    WeightedContributions,
    apportion_votes,
    has_crowded_zone,
    reallocate_votes,
)
from tests.support import assert_same_table, run_reference_query, rows, write_tables

TALLIES_SCHEMA = (
    "period int, source_id bigint, ballot string, eligible bigint, voters bigint, valid bigint, invalid bigint, "
    "party_votes array<struct<party: string, votes: bigint>>"
)
WEIGHTS_SCHEMA = "period int, source_id bigint, target_id bigint, weight double"


@pytest.fixture(params=[False, True], ids=["gathered", "crowded"])
def contribute(request, spark):
    def build_contributions(tallies, weights):
        input_dfs = spark.createDataFrame(
            tallies, TALLIES_SCHEMA
        ), spark.createDataFrame(weights, WEIGHTS_SCHEMA)
        return WeightedContributions.of(*input_dfs, may_be_crowded=request.param)

    return build_contributions


def test_share_denominator_includes_zones_where_party_did_not_run(spark, contribute):
    tallies = [
        (1990, 10, "b", 200, None, 100, 1, [("x", 60), ("y", 39), ("z", 1)]),
        (1990, 9, "b", 400, None, 300, 2, [("x", 300)]),
        (1990, 8, "b", 999, 999, 999, 9, []),
        (1990, 7, "b", 999, 999, 999, 9, [("x", 999)]),
        (1990, 6, "b", 999, 999, 999, 9, [("x", 999)]),
    ]
    weights = [
        (1990, source_id, 1, weight)
        for source_id, weight in {10: 0.5, 9: 0.25, 8: 0.25, 7: 0.0, 6: None}.items()
    ]
    targets_df = spark.createDataFrame(
        [(1, "Nord")], "target_id bigint, zone_name string"
    )
    assert rows(reallocate_votes(contribute(tallies, weights), targets_df)) == [
        (
            1990,
            1,
            "Nord",
            "b",
            "x",
            105,
            84.0,
            200,
            0,
            125,
            1,
            "7, 9, 10",
            "0, 0.25, 0.5",
        ),
        (
            1990,
            1,
            "Nord",
            "b",
            "y",
            19,
            15.6,
            200,
            0,
            125,
            1,
            "7, 9, 10",
            "0, 0.25, 0.5",
        ),
    ]


def test_zone_lineage_is_tracked_per_election_and_ballot(spark, contribute):
    keys = [(1990, 1, "a"), (1990, 2, "b"), (1994, 3, "a"), (1994, 4, None)]
    tallies = [(*key, 9, 9, 9, 0, [("x", 9)]) for key in keys]
    weights = [(period, source_id, 7, 1.0) for period, source_id, _ in keys]
    estimates_df = reallocate_votes(
        contribute(tallies, weights),
        spark.createDataFrame([], "target_id long, zone_name string"),
    )
    assert rows(estimates_df, "period", "ballot", "source_ids") == [
        (1990, "a", "1"),
        (1990, "b", "2"),
        (1994, "a", "3"),
    ]


def test_splitting_source_zones_preserves_party_totals_with_skewed_target(contribute):
    rng = Random(8)
    votes = [
        [(party, rng.randrange(1, 900)) for party in rng.choices("abcdef", k=4)]
        for _ in range(300)
    ]
    tallies = [
        (1990, source_id, "b", None, None, None, None, entries)
        for source_id, entries in enumerate(votes)
    ]
    weights = [
        (1990, source_id, part * (source_id + 1), 1 / 3)
        for source_id, part in product(range(300), range(3))
    ]

    totals_df = (
        apportion_votes(contribute(tallies, weights), ["target_id"])
        .groupBy("party")
        .sum("votes")
    )
    expected_totals = sum(
        (Counter({party: count}) for entries in votes for party, count in entries),
        Counter(),
    )
    assert dict(totals_df.collect()) == pytest.approx(dict(expected_totals))


def test_skew_is_detected_only_above_overlap_limit(spark):
    overlaps_df = spark.range(restate.MAX_GATHERED_OVERLAPS + 1).selectExpr(
        "id", "7 AS target_id"
    )
    assert has_crowded_zone(overlaps_df) and not has_crowded_zone(
        overlaps_df.where("id > 0")
    )


@pytest.mark.parametrize(
    "name",
    [
        "prepare_crosswalk",
        "reallocate_results",
        "reallocate_conserving_totals",
        "restate_on_municipalities",
        "restate_on_old_boundaries",
        "estimate_share_ranges",
        "state_rollup",
    ],
)
def test_treating_every_zone_as_skewed_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(restate, "MAX_GATHERED_OVERLAPS", 0)
    assert_same_table(
        JOBS[name](spark, awkward_dir).toArrow(), run_reference_query(awkward_dir, name)
    )


def test_votes_can_be_restated_on_boundaries_of_any_vintage(spark, tmp_path):
    timestamp = datetime(2025, 2, 1, tzinfo=UTC)
    report = (
        1,
        1949,
        1,
        None,
        "zweitstimmen",
        9,
        9,
        9,
        0,
        [{"party": "a", "votes": 8}],
        timestamp,
        timestamp,
    )
    data_dir = write_tables(
        tmp_path,
        election_calendar=[(1949, 1949), (1990, 1990)],
        zone_overlaps=[(1, 10, 1949, 1.0), (5, 10, 1990, 0.75), (6, 10, 1990, 0.25)],
        zone_reports=[report],
    )
    restated_df = JOBS["restate_on_old_boundaries"](spark, data_dir, vintage=1990)
    assert rows(restated_df, "base_source_id", "votes") == [(5, 6), (6, 2)]
