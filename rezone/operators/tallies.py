"""Operators on tallies: one row per period, zone and ballot with the four totals and a ``party_votes`` array.

Both the report feed and the result sheets are normalized to this schema. Nesting a zone's parties in
one row means that joins shuffle one row per zone rather than one per party.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rezone.functions.literals import sql_literal
from rezone.functions.text import AliasRules, canonical_party_sql
from rezone.operators.groups import latest_per_key
from rezone.rules import TOTALS

TALLY_KEY = ("period", "source_id", "ballot")
REPORT_ORDER = ("reported_at", "report_id")


def votes_sum_sql(entries_sql: str = "party_votes") -> str:
    """Return SQL that sums ``votes`` over an array of entries; 0 for an empty array."""
    return f"aggregate({entries_sql}, 0L, (total, counted) -> total + counted.votes)"


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each period, zone and ballot, breaking ties by highest report id."""
    projected = reports.selectExpr(*TALLY_KEY, *REPORT_ORDER, *TOTALS, "party_votes")
    return latest_per_key(projected, TALLY_KEY, REPORT_ORDER)


def counted_votes() -> Column:
    """Return the ``party_votes`` entries with a non-null party and positive votes; never null."""
    return expr(
        "filter(coalesce(party_votes, array()), entry -> entry.party IS NOT NULL AND entry.votes > 0)"
    )


def get_current_tallies(reports: DataFrame) -> DataFrame:
    """Return the latest reports with ``party_votes`` filtered to counted votes, which may leave it empty."""
    return get_latest_reports(reports.withColumn("party_votes", counted_votes()))


def filter_observed(tallies: DataFrame) -> DataFrame:
    """Keep the tallies whose ``party_votes`` array is not empty."""
    return tallies.where("size(party_votes) > 0")


def filter_periods_and_ballot(
    df: DataFrame, periods: Sequence[int], ballot: str | None = None
) -> DataFrame:
    """Filter to the given periods and, optionally, one ballot. The predicate is pushed down to the scan."""
    filtered = df.where(
        f"period IN ({', '.join(map(str, periods))})" if periods else "false"
    )
    return filtered.where(f"ballot = {sql_literal(ballot)}") if ballot else filtered


def unpivot_votes(tallies: DataFrame) -> DataFrame:
    """Explode ``party_votes`` into one row per entry, with the struct fields as columns."""
    return tallies.selectExpr(
        "* EXCEPT (party_votes)", "inline_outer(party_votes)"
    ).where("party IS NOT NULL")


def sum_repeated_parties(tallies: DataFrame, count_as: str | None = None) -> DataFrame:
    """Sum duplicate party entries in each array. ``count_as`` names an optional field for the entry count.

    A tally's parties share a row, so this needs no shuffle.
    """
    matches_sql = "filter(party_votes, entry -> entry.party = code)"
    single_count, merged_count = (
        f", {n} AS {count_as}" if count_as else "" for n in (1, f"size({matches_sql})")
    )
    entries_sql = f"""if(
        size(array_distinct(party_votes.party)) = size(party_votes),
        transform(party_votes, entry -> (entry.party, entry.votes {single_count})),
        transform(array_distinct(party_votes.party), code -> (code AS party, {votes_sum_sql(matches_sql)} AS votes {merged_count}))
    )"""
    return tallies.withColumn("party_votes", expr(entries_sql))


def apply_aliases(tallies: DataFrame, aliases: AliasRules) -> DataFrame:
    """Map the party of every entry to its canonical name using the alias rules."""
    entry_sql = f"({canonical_party_sql('entry.party', aliases)} AS party, entry.votes)"
    return tallies.withColumn(
        "party_votes", expr(f"transform(party_votes, entry -> {entry_sql})")
    )


def pivot_zero_fill(tallies: DataFrame, parties: Sequence[str], rest: str) -> DataFrame:
    """Pivot ``party_votes`` into a column per listed party plus a ``rest`` column for all others; 0 if absent."""
    conditions = {party: f"entry.party = {sql_literal(party)}" for party in parties}
    conditions[rest] = f"NOT array_contains({sql_literal(parties)}, entry.party)"
    columns = {
        name: expr(votes_sum_sql(f"filter(party_votes, entry -> {condition})"))
        for name, condition in conditions.items()
    }
    return tallies.withColumns(columns).drop("party_votes")


def densify_parties(tallies: DataFrame, num_buckets: int) -> DataFrame:
    """Expand every tally to one row per party in its period; ``filled`` flags the zero-filled rows.

    There are only a few periods, so the join is salted: each period is spread over ``num_buckets`` keys.
    """
    salted_parties = (
        tallies.selectExpr("period", "explode(party_votes.party) AS party")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) AS bucket")
    )
    return (
        sum_repeated_parties(tallies)
        .selectExpr(
            "* EXCEPT (party_votes)",
            "map_from_entries(party_votes) AS own",
            f"pmod(hash(source_id), {num_buckets}) AS bucket",
        )
        .join(salted_parties, ["period", "bucket"])
        .selectExpr(
            "* EXCEPT (own, bucket)",
            "coalesce(try_element_at(own, party), 0) AS votes",
            "votes = 0 AS filled",
        )
    )
