"""Iterative proportional fitting (raking) of votes to party and zone marginals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from rezone.operators.groups import with_group_sums
from rezone.runtime import materialize

PARTY_KEY = ["period", "party"]
ZONE_KEY = ["period", "target_id"]

# Up to this many marginals, scaling factors are inlined in the query plan. Above it, joins are used.
MAX_COLLECTED_MARGINALS = 100_000


def _rake_with_collected_factors(
    votes: DataFrame, marginals: pa.Table, sweeps: int
) -> DataFrame:
    """Rake with the party factors as the only state between iterations, since they determine the zone factors.

    Votes are shuffled once, by zone. Each iteration scans them and aggregates one sum per marginal.
    """
    indexed_marginals = votes.sparkSession.createDataFrame(
        marginals.append_column("goal_no", [np.arange(len(marginals), dtype="int32")])
    )
    zones = materialize(
        votes.join(broadcast(indexed_marginals), PARTY_KEY)
        .groupBy(*ZONE_KEY)
        .agg(
            F.sum("votes").alias("zone_goal"),
            expr("collect_list((goal_no, party, votes)) AS cells"),
        )
    )

    def apply_factors(factors: np.ndarray) -> DataFrame:
        factors_sql = (
            f"CAST(split('{' '.join(map(str, factors))}', ' ') AS array<double>)"
        )
        zone_sum_sql = f"aggregate(cells, 0D, (total, cell) -> total + cell.votes * {factors_sql}[cell.goal_no])"
        return (
            zones.selectExpr("*", f"zone_goal / {zone_sum_sql} AS zone_factor")
            .selectExpr("*", "inline(cells)")
            .selectExpr(
                "*", f"votes * {factors_sql}[goal_no] * zone_factor AS raked_votes"
            )
        )

    def compute_corrections(cells: DataFrame) -> np.ndarray:
        party_totals = (
            cells.groupBy("goal_no")
            .agg(F.sum("raked_votes").alias("reached"))
            .toArrow()
        )
        return (
            marginals["goal"].to_numpy()
            / party_totals.sort_by("goal_no")["reached"].to_numpy()
        )

    factors = compute_corrections(
        zones.selectExpr("inline(cells)").withColumnRenamed("votes", "raked_votes")
    )
    for _ in range(sweeps - 1):
        factors = factors * compute_corrections(apply_factors(factors))
    return apply_factors(factors)


def _rake_with_joins(votes: DataFrame, marginals: DataFrame, sweeps: int) -> DataFrame:
    zone_window = f"OVER (PARTITION BY {', '.join(ZONE_KEY)})"
    cells = votes.join(marginals, PARTY_KEY).selectExpr(
        "*", "double(votes) AS raked_votes"
    )
    for _ in range(sweeps):
        cells = materialize(
            with_group_sums(cells, PARTY_KEY, reached="raked_votes")
            .selectExpr(
                "* EXCEPT (raked_votes, reached)",
                "raked_votes * goal / reached AS scaled",
            )
            .selectExpr(
                "* EXCEPT (scaled)",
                f"scaled * sum(votes) {zone_window} / sum(scaled) {zone_window} AS raked_votes",
            )
        )
    return cells


def rake_votes(
    votes: DataFrame,
    marginals: DataFrame,
    sweeps: int,
    max_listed: int = MAX_COLLECTED_MARGINALS,
) -> DataFrame:
    """Add ``raked_votes`` to the positive ``votes`` per period, target and party.

    Each of the ``sweeps`` iterations scales every party to its ``goal``, then every zone back to its
    original total. ``marginals`` must have a row for each period and party that has votes.
    """
    if sweeps < 1:
        raise ValueError("Raking takes at least one sweep.")
    collected_marginals = marginals.limit(max_listed + 1).toArrow()
    if 0 < len(collected_marginals) <= max_listed:
        raked = _rake_with_collected_factors(votes, collected_marginals, sweeps)
    else:
        raked = _rake_with_joins(
            votes, marginals, sweeps if len(collected_marginals) else 0
        )
    return raked.selectExpr(*ZONE_KEY, "party", "votes", "raked_votes")
