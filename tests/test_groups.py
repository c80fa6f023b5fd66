"""Tests for operators that handle arbitrarily large groups: connected components, ranking and raking."""

from itertools import product
from random import Random

import pytest

from rezone.operators.components import connected_components
from rezone.operators.crosswalk import resolve_origin_zones
from rezone.operators.groups import with_rank
from rezone.operators.models.raking import rake_votes
from rezone.operators.spatial.settlements import find_settlements
from tests.support import assert_same_table, rows


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = Random(1)
    path_nodes = rng.sample(range(-5_000, 5_000), 200)
    graphs = [
        list(zip(path_nodes, path_nodes[1:])),
        [(2**40, leaf) for leaf in range(200)] + [(7, 7), (-1, -1)],
        [(rng.randrange(250), rng.randrange(250)) for _ in range(200)],
    ]
    edge_rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    result_df = connected_components(
        spark.createDataFrame(edge_rows, "graph int, node bigint, other bigint"),
        ["graph"],
        links_per_task,
    )
    components = (
        result_df.groupBy("graph", "component").agg({"node": "collect_list"}).collect()
    )
    for graph_id, edges in enumerate(graphs):
        actual = [
            sorted(nodes)
            for row_graph_id, _, nodes in components
            if row_graph_id == graph_id
        ]
        assert sorted(actual) == sorted(map(sorted, find_connected_components(edges)))


@pytest.mark.parametrize("side", [3, 256])
def test_settlements_are_independent_of_tile_size(spark, side):
    rng = Random(3)
    points = [
        (
            n,
            rng.randrange(1, 12),
            rng.choice((None, 1, 2)),
            rng.randrange(-12, 12),
            rng.randrange(-12, 12),
        )
        for n in range(500)
    ]
    cells = {
        point[3:]
        for point in points
        if sum(other[1] for other in points if other[3:] == point[3:]) >= 10
    }
    adjacent_pairs = [
        (a, b)
        for a, b in product(cells, repeat=2)
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    ]
    expected = []
    for settlement in find_connected_components(adjacent_pairs):
        ids, populations, target_ids, *_ = zip(
            *(point for point in points if point[3:] in settlement)
        )
        expected.append(
            (min(ids), len(settlement), sum(populations), len(set(target_ids) - {None}))
        )

    schema = "point_id bigint, population bigint, target_id bigint, cell_x bigint, cell_y bigint"
    assert rows(
        find_settlements(spark.createDataFrame(points, schema), 10, side)
    ) == sorted(expected)


def test_renumbered_zones_resolve_transitively_to_origin(spark):
    edges = [
        (vintage, 100 + vintage, vintage - 1, 99 + vintage)
        for vintage in range(1, 12)
        if vintage != 2
    ]
    schema = "vintage int, source_id bigint, first_vintage int, first_source_id bigint"
    origins = rows(
        resolve_origin_zones(spark.createDataFrame(edges, schema), longest_chain=9)
    )
    assert origins == [
        (1, 101, 0, 100),
        *((vintage, 100 + vintage, 2, 102) for vintage in range(3, 12)),
    ]


def test_range_partitioned_rank_matches_window_rank(spark):
    input_df = spark.range(120_000).selectExpr(
        "id", "id < 90000 AS big", "nullif(hash(id) DIV 20000, 5) AS value"
    )
    expected_expr = "bigint(if(value IS NULL, NULL, rank() OVER (PARTITION BY big ORDER BY value DESC))) AS expected"
    ranked_df = with_rank(input_df, ["big"], "value", "place").selectExpr(
        "*", expected_expr
    )
    assert ranked_df.where("place <=> expected").count() == 120_000


def test_raking_with_joins_matches_raking_with_collected_factors(spark):
    rng = Random(4)
    cells = [
        (*key, rng.randrange(1, 500))
        for key in product((1, 2), range(6), "abc")
        if key[1:] != (0, "a")
    ]
    votes_df = spark.createDataFrame(
        cells, "period int, target_id bigint, party string, votes bigint"
    )
    target_totals = [(*key, rng.uniform(500, 2_000)) for key in product((1, 2), "abc")]
    target_totals = spark.createDataFrame(
        target_totals, "period int, party string, goal double"
    )

    raked_df = rake_votes(votes_df, target_totals, sweeps=3)
    assert_same_table(
        rake_votes(votes_df, target_totals, sweeps=3, max_listed=2).toArrow(),
        raked_df.toArrow(),
    )
    for *_, original_total, raked_total in (
        raked_df.groupBy("period", "target_id").sum("votes", "raked_votes").collect()
    ):
        assert raked_total == pytest.approx(original_total)
