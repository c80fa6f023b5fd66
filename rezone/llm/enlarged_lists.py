"""Expand saturated neighbour lists to cover all of a node's links without materialising every pair in a cluster.

Each linked node belongs to one *pool*, keyed by the minimum id among the node and its known neighbours. Pool members
are similar and share one expanded neighbour list: the pools that any member links to. The pools in each list are
compared pairwise in tiles of bounded size. This can extend the lists, so it repeats until they converge.
Each tile emits only per-member link counts. Pools are disjoint, so these counts can be summed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least, lit

from rezone.llm.cosine_blocks import count_tile_links
from rezone.llm.splitting import map_groups, with_stripes
from rezone.operators.groups import distinct_keys, aggregate_for_join
from rezone.runtime import materialize

_POOL_PAIR_KEY = ["pool", "partner"]
_TILE_KEY = [*_POOL_PAIR_KEY, "stripe", "partner_stripe"]


def _candidate_pool_pairs(pool_links: DataFrame) -> DataFrame:
    """Return the distinct pool pairs within each neighbour list, with ``pool <= partner``.

    Lists in the same cluster overlap heavily, so they are merged before generating pairs.
    """
    anchors = aggregate_for_join(
        pool_links, ["pool"], least(F.min("partner"), "pool").alias("anchor")
    )
    merged = (
        pool_links.join(anchors, "pool")
        .select("anchor", explode(array(*_POOL_PAIR_KEY)).alias("pool"))
        .distinct()
    )
    return (
        merged.join(merged.toDF("anchor", "partner"), "anchor")
        .where("pool <= partner")
        .select(*_POOL_PAIR_KEY)
        .distinct()
    )


def _compare_pools(pairs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Count links within the pool pairs, returning a row per ``node`` and a null-``node`` row per linked pair."""
    stripes = members.select("home", "home_stripe").distinct()
    tiles = pairs.join(stripes.toDF("pool", "stripe"), "pool")
    tiles = tiles.join(stripes.toDF("partner", "partner_stripe"), "partner")
    tile_sides = tiles.where("pool < partner OR stripe <= partner_stripe").selectExpr(
        "*",
        "explode(if(pool = partner AND stripe = partner_stripe, array(0), array(-1, 1))) AS side",
    )
    keyed_sides = tile_sides.selectExpr(
        "*",
        "if(side > 0, partner, pool) AS home",
        "if(side > 0, partner_stripe, stripe) AS home_stripe",
    )
    tile_members = keyed_sides.join(members, ["home", "home_stripe"]).select(
        *_TILE_KEY, "node", "side", "copies", "embedding"
    )
    count_fn = partial(
        count_tile_links,
        tile_keys=_TILE_KEY,
        threshold=threshold,
        keep=["node", *_POOL_PAIR_KEY],
    )
    counts = map_groups(
        tile_members,
        _TILE_KEY,
        count_fn,
        "node bigint, pool bigint, partner bigint, nodes bigint, links bigint",
    )
    totals = (F.sum(name).alias(name) for name in ("nodes", "links"))
    return counts.groupingSets([["node"], _POOL_PAIR_KEY], "node", *_POOL_PAIR_KEY).agg(
        *totals
    )


def expand_neighbour_lists(
    vectors: DataFrame,
    links: DataFrame,
    threshold: float,
    list_size: int,
    tile_size: int,
) -> DataFrame:
    """Find missing links around nodes with at least ``list_size`` neighbours. ``links`` must contain both directions.

    The returned ``node``-``other`` edges preserve the links' connectivity. For each node, ``nodes`` sums to
    its neighbour count and ``links`` sums to the total ``copies`` of those neighbours.
    """
    pool_id = least(F.min("other"), "node").alias("home")
    is_saturated = (count("*") >= list_size).alias("saturated")
    node_pools = materialize(links.groupBy("node").agg(pool_id, is_saturated))
    striped = with_stripes(
        node_pools, "home", "node", lit(1), tile_size
    ).withColumnRenamed("stripe", "home_stripe")
    members = materialize(
        striped.join(vectors.select("node", "copies", "embedding"), "node")
    )
    known_links = links.join(node_pools.selectExpr("node", "home AS pool"), "node")
    known_links = materialize(
        known_links.join(
            members.selectExpr("node AS other", "home AS partner", "copies"), "other"
        )
    )
    saturated_pools = distinct_keys(
        node_pools.where("saturated").selectExpr("home AS pool"), ["pool"]
    )

    link_counts = known_links.selectExpr(
        "bigint(NULL) AS node", *_POOL_PAIR_KEY, "0L AS nodes", "0L AS links"
    ).distinct()
    compared_pairs = known_links.select(*_POOL_PAIR_KEY).limit(0)
    while True:
        pool_links = (
            link_counts.where("node IS NULL")
            .select(*_POOL_PAIR_KEY)
            .join(saturated_pools, "pool", "left_semi")
        )
        new_pairs = materialize(
            _candidate_pool_pairs(pool_links).join(
                compared_pairs, _POOL_PAIR_KEY, "left_anti"
            )
        )
        if new_pairs.isEmpty():
            break
        link_counts = link_counts.union(
            materialize(_compare_pools(new_pairs, members, threshold))
        )
        compared_pairs = compared_pairs.union(new_pairs)

    canonical_links = known_links.withColumns(
        {"pool": least(*_POOL_PAIR_KEY), "partner": greatest(*_POOL_PAIR_KEY)}
    )
    uncounted_links = canonical_links.join(compared_pairs, _POOL_PAIR_KEY, "left_anti")
    return (
        uncounted_links.selectExpr(
            "node", "node AS other", "1L AS nodes", "copies AS links"
        )
        .union(
            link_counts.where("node IS NOT NULL").selectExpr(
                "node", "node", "nodes", "links"
            )
        )
        .union(
            link_counts.where("pool < partner").selectExpr(*_POOL_PAIR_KEY, "0L", "0L")
        )
        .union(node_pools.selectExpr("node", "home", "0L", "0L"))
    )
