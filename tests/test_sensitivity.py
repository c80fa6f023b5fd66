"""Tests for vote shares on shifted boundaries, compared with five separate runs of the reference query."""

import re
from collections import defaultdict

import pytest

from rezone.functions.calendar import Calendar
from rezone.operators import sensitivity
from rezone.plans.layer_checks import border_shift_sensitivity
from rezone.rules import COVERAGE
from rezone.runtime import MAX_YEARS
from tests.support import (
    run_reference_query,
    in_metres,
    read_records,
    rows,
    copy_with_tables,
)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_share_ranges_span_all_five_scenarios(request, spark, tmp_path, tables):
    scenario_dirs = [data_dir := request.getfixturevalue(tables)]
    traced_zones = [
        zone
        for zone in read_records(data_dir, "source_zones")
        if zone["vintage"] < 1990
    ]
    for index, shift in enumerate([(300, 0), (-300, 0), (0, 300), (0, -300)]):
        shifted_zones = [in_metres(zone, shift) for zone in traced_zones]
        scenario_dirs.append(
            copy_with_tables(
                data_dir, tmp_path / str(index), source_zones=shifted_zones
            )
        )
    shares_by_zone = defaultdict(lambda: defaultdict(dict))
    for scenario_dir in scenario_dirs:
        for row in run_reference_query(scenario_dir, "overlaid_results").to_pylist():
            if (
                row["period"] < 1990
                and row["ballot"] == "zweitstimmen"
                and row["share"] is not None
            ):
                shares_by_zone[row["period"], row["target_id"]][scenario_dir][
                    row["party"]
                ] = row["share"]

    expected = []
    for zone, scenarios in shares_by_zone.items():
        for party, baseline_share in scenarios.get(data_dir, {}).items():
            shares = [scenario.get(party, 0) for scenario in scenarios.values()]
            expected.append(
                (*zone, party, baseline_share, len(scenarios), min(shares), max(shares))
            )
    assert rows(border_shift_sensitivity(spark, data_dir)) == sorted(expected)
    assert any(min_share < max_share for *_, min_share, max_share in expected)


def test_party_is_not_a_shuffle_key(spark, awkward_dir):
    plan = (
        border_shift_sensitivity(spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    assert shuffle_keys and not any("party" in key for key in shuffle_keys)


@pytest.mark.parametrize("most_overlaps", [1_000, 2])
def test_regular_and_skewed_zones_get_same_ranges_from_edge_case_tallies(
    spark, monkeypatch, most_overlaps
):
    monkeypatch.setattr(sensitivity, "MAX_GATHERED_OVERLAPS", most_overlaps)
    shifted_vintage = 1949 + MAX_YEARS
    overlaps_df = spark.createDataFrame(
        [
            (1949, 1, 10, 1.0),
            (1949, 2, 10, 1.0),
            (shifted_vintage, 2, 10, 1.0),
            (1949, 1, 20, 0.5),
            (shifted_vintage, 3, 20, 0.5),
        ],
        "vintage int, source_id bigint, target_id bigint, fraction double",
    )
    tally_rows = [
        (1, 100, [("a", 30), ("a", 10), ("b", 60)]),
        (2, 100, [("a", 100)]),
        (3, None, [("a", 5)]),
        (4, 9, []),
    ]
    tallies_df = spark.createDataFrame(
        [*tally_rows, (None, 7, [("c", 7)])],
        "source_id bigint, valid bigint, party_votes array<struct<party: string, votes: bigint>>",
    ).selectExpr(
        "*", "1949 AS period", "valid AS eligible", "valid AS voters", "0L AS invalid"
    )
    targets_df = spark.createDataFrame(
        [(10, "01"), (20, "01")], "target_id bigint, state_code string"
    )
    assert rows(
        sensitivity.compute_restated_share_ranges(
            tallies_df, overlaps_df, targets_df, Calendar({1949: 1949}), COVERAGE
        )
    ) == [
        (1949, 10, "a", 70.0, 2, 70.0, 100.0),
        (1949, 10, "b", 30.0, 2, 0.0, 30.0),
        (1949, 20, "a", 40.0, 1, 40.0, 40.0),
        (1949, 20, "b", 60.0, 1, 60.0, 60.0),
    ]
