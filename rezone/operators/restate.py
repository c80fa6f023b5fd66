"""Reallocate tallies from source zones to target zones using crosswalk weights.

Votes are aggregated per party, while totals and lineage are aggregated per zone. A party's share is
therefore relative to all contributing zones, including those where it did not stand, without needing
a zero row for every absent party.

A target zone usually overlaps only a few source zones. In that case tallies are shuffled once, by zone,
before the party votes are exploded. If any zone is skewed, votes and totals are instead pre-aggregated
on the map side and joined, so that no task receives a whole zone. In both cases, lineage is built once
per zone and joined to the final aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    sort_array,
    struct,
)

from rezone.functions.numeric import (
    estimated_share,
    percent,
    round_six_decimals,
    format_weight,
)
from rezone.operators.tallies import TALLY_KEY, filter_observed
from rezone.operators.weights import join_zone_attributes
from rezone.rules import TOTALS
from rezone.runtime import materialize

ZONE_KEY = ("period", "target_id", "ballot")
ESTIMATE_SCHEMA = (
    "period int, target_id bigint, zone_name string, ballot string, party string, votes bigint, share double, "
    "eligible bigint, voters bigint, valid bigint, invalid bigint, source_ids string, weights string"
)
ESTIMATE_COLUMNS = tuple(field.split()[0] for field in ESTIMATE_SCHEMA.split(","))

# Estimates below one vote are dropped.
MIN_VOTES = 1

# Rounded shares may sum to slightly over 100; anything above this indicates bad input.
MAX_SHARE_SUM = 100.1

# A zone with more overlaps than this, across all vintages, is treated as skewed.
MAX_GATHERED_OVERLAPS = 2_000


def has_crowded_zone(
    overlaps: DataFrame, zone_id: Sequence[str] = ("target_id",)
) -> bool:
    """Return whether any zone is skewed, overlapping too many source zones to aggregate in one task."""
    return (
        not overlaps.groupBy(*zone_id)
        .count()
        .where(col("count") > MAX_GATHERED_OVERLAPS)
        .isEmpty()
    )


def join_crosswalk(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Join ``counts`` to the non-null ``weights``, producing one row per input row and target zone.

    Weights apply to both ballots, unless they have a ``ballot`` column.
    """
    return counts.join(
        weights.where("weight IS NOT NULL"),
        [name for name in TALLY_KEY if name in weights.columns],
    )


def weighted_votes(
    contributions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the unrounded weighted sum of votes, and any ``extra_aggs``, per ``keys`` and party."""
    party_rows = contributions.selectExpr("*", "inline(party_votes)")
    return party_rows.groupBy(*keys, "party").agg(
        expr("sum(weight * votes) AS votes"), *extra_aggs
    )


@dataclass(frozen=True)
class WeightedContributions:
    """Source zone tallies paired with their ``weight`` in each target zone.

    Results have one row per ``zone_id``, ``per`` and party. If ``is_gathered`` is true, rows are
    repartitioned so that each zone is aggregated in a single task.
    """

    weighed: DataFrame
    zone_id: Sequence[str]
    per: Sequence[str]
    is_gathered: bool

    @classmethod
    def of(
        cls,
        tallies: DataFrame,
        weights: DataFrame,
        zone_id: Sequence[str] = ("target_id",),
        per: Sequence[str] = ("period", "ballot"),
        may_be_crowded: bool = True,
    ) -> WeightedContributions:
        """Join weights to the tallies that have votes. Use :func:`has_crowded_zone` to set ``may_be_crowded``."""
        rows = join_crosswalk(filter_observed(tallies), weights)
        rows = rows.select(
            *zone_id, *per, "source_id", "weight", *TOTALS, "party_votes"
        )
        return cls(rows, zone_id, per, not may_be_crowded)

    @property
    def zone_key(self) -> list[str]:
        """The grouping columns for zone totals and lineage."""
        return [*self.zone_id, *self.per]

    @property
    def rows(self) -> DataFrame:
        """The weighted tallies, partitioned for aggregation."""
        return (
            self.weighed.repartition(*self.zone_id)
            if self.is_gathered
            else self.weighed
        )

    def materialized(self) -> WeightedContributions:
        """Return a copy with the contributions materialized for reuse."""
        return replace(self, weighed=materialize(self.weighed))

    def where(self, condition: Column) -> WeightedContributions:
        """Filter the contributions by a condition on zone, period or ballot."""
        return replace(self, weighed=self.weighed.where(condition))

    def weighted_votes(self) -> DataFrame:
        """Return unrounded ``votes`` per zone and party."""
        return weighted_votes(self.rows, self.zone_key)

    def weighted_sums(
        self,
        per_party: Sequence[Column] = (),
        per_zone: Mapping[str, Column] | None = None,
        describe_zones: Callable[[DataFrame], DataFrame] = lambda zones: zones,
    ) -> DataFrame:
        """Return unrounded ``votes`` per zone and party, with the zone's totals. Null totals count as 0.

        ``per_party`` and ``per_zone`` are additional aggregates, and ``describe_zones`` can join zone-level
        attributes. These values are repeated on every contribution, so their size must not grow with the zone.
        """
        total_aggs = {
            f"zone_{name}": expr(f"sum(weight * coalesce({name}, 0))")
            for name in TOTALS
        }
        zone_aggs = {**total_aggs, **(per_zone or {})}
        if self.is_gathered:
            window = Window.partitionBy(*self.zone_key)
            rows = describe_zones(
                self.rows.withColumns(
                    {name: agg.over(window) for name, agg in zone_aggs.items()}
                )
            )
            attribute_cols = [
                name
                for name in rows.columns
                if name not in (*self.weighed.columns, *zone_aggs)
            ]
            passthrough_aggs = (F.max(name).alias(name) for name in zone_aggs)
            sums = weighted_votes(
                rows, [*self.zone_key, *attribute_cols], *passthrough_aggs, *per_party
            )
        else:
            zones = self.rows.groupBy(*self.zone_key).agg(
                *(agg.alias(name) for name, agg in zone_aggs.items())
            )
            sums = weighted_votes(self.rows, self.zone_key, *per_party).join(
                describe_zones(zones), self.zone_key
            )
        return sums.withColumnsRenamed(dict(zip(total_aggs, TOTALS)))

    def lineage(self) -> DataFrame:
        """Return each zone's sorted ``source_ids`` and matching ``weights`` as comma-separated strings."""
        entries = sort_array(
            collect_list(struct("source_id", format_weight("weight").alias("weight")))
        )
        zones = self.rows.groupBy(*self.zone_key).agg(entries.alias("entries"))
        return zones.selectExpr(
            *self.zone_key,
            "array_join(CAST(entries.source_id AS array<string>), ', ') AS source_ids",
            "array_join(entries.weight, ', ') AS weights",
        )


def filter_min_estimate(votes: DataFrame, min_votes: float = MIN_VOTES) -> DataFrame:
    """Round weighted ``votes`` to remove floating-point noise, then drop rows below ``min_votes``."""
    return votes.withColumn("votes", round_six_decimals("votes")).where(
        f"votes >= {min_votes}"
    )


def truncate_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Truncate the estimates in ``columns`` to integers."""
    return df.withColumns({name: expr(f"bigint({name})") for name in columns})


def round_estimates(sums: DataFrame) -> DataFrame:
    """Convert weighted sums to integer counts. ``share`` is computed before truncation."""
    estimates = filter_min_estimate(sums).withColumns(
        {name: round_six_decimals(name) for name in TOTALS}
    )
    return truncate_counts(
        estimates.withColumn("share", estimated_share("votes", "valid")),
        ["votes", *TOTALS],
    )


def reallocate_votes(
    contributions: WeightedContributions, targets: DataFrame
) -> DataFrame:
    """Reallocate both ballots to the current zones, adding zone names and lineage. Returns ``ESTIMATE_COLUMNS``."""
    estimates = round_estimates(contributions.weighted_sums())
    if not contributions.is_gathered:
        zones = join_zone_attributes(contributions.lineage(), targets, "zone_name")
        return estimates.join(zones, contributions.zone_key).selectExpr(
            *ESTIMATE_COLUMNS
        )

    # Both sides are already partitioned by zone, so any additional join key would trigger another shuffle.
    join_keys = list(contributions.zone_id)
    lineage_key = struct(*contributions.per)
    lineage_map = map_from_entries(
        collect_list(struct(lineage_key, struct("source_ids", "weights")))
    )
    zones = (
        contributions.lineage().groupBy(join_keys).agg(lineage_map.alias("lineages"))
    )
    return (
        estimates.dropna(subset=list(contributions.per))
        .join(join_zone_attributes(zones, targets, "zone_name"), join_keys)
        .withColumn("lineage", col("lineages")[lineage_key])
        .select("*", "lineage.*")
        .selectExpr(*ESTIMATE_COLUMNS)
    )


def apportion_votes(
    contributions: WeightedContributions, keys: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and party with unrounded ``votes``, ``valid`` and ``share``, without a vote threshold."""
    share = percent("votes", "valid").alias("share")
    return contributions.weighted_sums().select(*keys, "party", "votes", "valid", share)


def find_excessive_share_sums(
    estimates: DataFrame, max_share_sum: float = MAX_SHARE_SUM
) -> DataFrame:
    """Return the zones and ballots where the exact sum of rounded shares exceeds ``max_share_sum``."""
    return (
        estimates.groupBy(*ZONE_KEY)
        .agg(
            count("*").alias("parties"),
            expr("sum(rint(share * 100)) / 100 AS share_sum"),
        )
        .where(col("share_sum") > max_share_sum)
    )


def override_periods(
    estimates: DataFrame, official: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Replace all estimates for ``periods`` with official rows, which have no lineage."""
    remaining_estimates = estimates.where(~col("period").isin(*periods))
    return remaining_estimates.unionByName(official, allowMissingColumns=True)
