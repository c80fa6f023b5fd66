"""Convert the lines of wide-format result sheets into tallies and long-format rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, flatten, struct, when

from rezone.functions.delimited import cell_sql, count_sql
from rezone.functions.literals import sql_literal
from rezone.functions.numeric import share_percent
from rezone.functions.text import AliasRules, canonical_party_sql, clean_zone_name
from rezone.operators.groups import aggregate_for_join
from rezone.operators.headers import (
    keep_count_columns,
    name_official_columns,
    name_yearly_columns,
    resolve_headers,
)
from rezone.operators.tallies import (
    TALLY_KEY,
    filter_observed,
    sum_repeated_parties,
    unpivot_votes,
)
from rezone.rules import (
    BALLOTS,
    NUMBERING,
    OFFICIAL_ROLES,
    TOTALS,
    YEARLY_ROLES,
    ColumnRoles,
    ElectionRules,
    Numbering,
)
from rezone.runtime import (
    MAX_KEY_LIST_BYTES,
    broadcast_if_small,
    materialize,
    with_column_evaluated_once,
)
from rezone.sources.sheets import (
    scan_official_sheets,
    scan_typed_body,
    scan_yearly_sheets,
)


def recode_subtotal_ids(
    lines: DataFrame, numbering: Numbering = NUMBERING
) -> DataFrame:
    """Add ``zone_no``, mapping subtotals in the newer numbering scheme to their high ids in the older scheme.

    It is null for newer-scheme lines that cannot be classified because ``parent`` or ``zone_name`` is missing.
    """
    is_subtotal = (col("parent") == numbering.parent_of_states) | (
        col("zone_name") == numbering.overall_name
    )
    offset = (
        when(col("period") < numbering.restarted_in, 0)
        .when(is_subtotal, numbering.first_subtotal)
        .when(~is_subtotal, 0)
    )
    return lines.withColumn("zone_no", col("number") + offset)


def classify_lines(body: DataFrame, numbering: Numbering = NUMBERING) -> DataFrame:
    """Add ``zone_name``, ``zone_no``, ``kind`` and, for zones, ``source_id`` to the lines of yearly sheets."""
    is_zone = f"zone_no < {numbering.first_subtotal}"
    return (
        with_column_evaluated_once(
            body, "zone_name", clean_zone_name(expr(cell_sql(2)))
        )
        .withColumn("parent", expr(cell_sql(3)))
        .transform(recode_subtotal_ids, numbering)
        .selectExpr(
            "*",
            f"CASE WHEN {is_zone} THEN 'zone' WHEN zone_no IS NULL THEN 'orphan' ELSE 'subtotal' END AS kind",
            f"if({is_zone}, first_source_id + zone_no - 1, NULL) AS source_id",
        )
    )


def filter_leaf_zones(
    lines: DataFrame, below: int = NUMBERING.first_subtotal
) -> DataFrame:
    """Keep the lines whose ``zone_no`` identifies a zone, dropping subtotals and orphans."""
    return lines.where(col("zone_no") < below)


def zone_lines(sheets: DataFrame, numbering: Numbering = NUMBERING) -> DataFrame:
    """Return the zone-level lines of yearly sheets."""
    return filter_leaf_zones(
        classify_lines(scan_typed_body(sheets), numbering), numbering.first_subtotal
    )


def with_vote_columns(
    sheets: DataFrame, roles: ColumnRoles, aliases: AliasRules
) -> DataFrame:
    """Add ``vote_columns``: the position, original label, ballot and canonical party of each vote column."""
    pattern = sql_literal(
        rf"(?s)\A(.*){re.escape(roles.separator)}({'|'.join(BALLOTS)})\z"
    )
    parsed_columns = f"""transform(header, c -> (
        c.col_pos, c.label, regexp_extract(c.column_name, {pattern}, 1) AS code,
        regexp_extract(c.column_name, {pattern}, 2) AS ballot))"""
    vote_columns = f"""transform(
        filter({parsed_columns}, c -> c.ballot != '' AND c.code NOT RLIKE {sql_literal(roles.not_a_party)}),
        c -> (c.col_pos, c.label, c.ballot, {canonical_party_sql("c.code", aliases)} AS party))"""
    return keep_count_columns(sheets).withColumn("vote_columns", expr(vote_columns))


def with_ballot_columns(
    sheets: DataFrame, roles: ColumnRoles, aliases: AliasRules
) -> DataFrame:
    """Replace ``header`` with ``ballots``: the column positions of each ballot's totals and votes.

    Column names are resolved once per sheet here, so parsing a line needs only positional lookups.
    """

    def positions_sql(total: str, ballot: str) -> str:
        names = sql_literal(roles.columns_for(total, ballot))
        header_indices = (
            f"transform({names}, name -> int(array_position(column_names, name)))"
        )
        return f"transform(array_remove({header_indices}, 0), place -> header[place - 1].col_pos)"

    def ballot_struct_sql(ballot: str) -> str:
        totals = ", ".join(
            f"{positions_sql(total, ballot)} AS {total}" for total in TOTALS
        )
        votes = f"transform(filter(vote_columns, c -> c.ballot = '{ballot}'), c -> (c.col_pos, c.party))"
        return f"('{ballot}' AS ballot, {totals}, {votes} AS party_votes)"

    return (
        with_vote_columns(sheets, roles, aliases)
        .selectExpr("*", "header.column_name AS column_names")
        .selectExpr(
            "*", f"array({', '.join(map(ballot_struct_sql, BALLOTS))}) AS ballots"
        )
        .drop("header", "column_names", "vote_columns")
    )


def unpivot_ballots(lines: DataFrame) -> DataFrame:
    """Unpivot to one tally per line and ballot. Each total comes from its first candidate column with an integer."""
    aggregate_args = (
        f"bigint(NULL), (found, col_pos) -> coalesce(found, {count_sql('col_pos')})"
    )
    entries = (
        f"transform(party_votes, c -> (c.party, {count_sql('c.col_pos')} AS votes))"
    )
    tally_columns = {
        **{total: expr(f"aggregate({total}, {aggregate_args})") for total in TOTALS},
        "party_votes": expr(f"filter({entries}, entry -> entry.votes > 0)"),
    }
    return (
        lines.selectExpr("* EXCEPT (ballots)", "inline_outer(ballots)")
        .withColumns(tally_columns)
        .drop("cells")
    )


def yearly_line_tallies(
    files: DataFrame, aliases: AliasRules, rules: ElectionRules = ElectionRules()
) -> DataFrame:
    """Parse the yearly sheets in ``files`` into one tally per zone line and ballot."""

    def locate_columns(sheets: DataFrame) -> DataFrame:
        return with_ballot_columns(name_yearly_columns(sheets), YEARLY_ROLES, aliases)

    return (
        resolve_headers(scan_yearly_sheets(files, rules.yearly_layouts), locate_columns)
        .transform(zone_lines)
        .transform(unpivot_ballots)
        .selectExpr(
            "file_id", "line_no", *TALLY_KEY, "zone_name", *TOTALS, "party_votes"
        )
    )


def first_line_totals(
    lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and return the zone name and totals of each group's first line, plus any ``extra_aggs``."""
    first_line = f"min_by(struct(zone_name, {', '.join(TOTALS)}), (file_id, line_no)) AS first_line"
    return (
        lines.groupBy(*keys)
        .agg(expr(first_line), *extra_aggs)
        .selectExpr("* EXCEPT (first_line)", "first_line.*")
    )


def merge_parties(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum long-format votes by zone, ballot and party, for example to combine parties that share an alias."""
    return votes.groupBy(*keys, "party").agg(F.sum("votes").alias("votes"))


def merge_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return one tally per zone and ballot with votes, summing the votes of duplicate lines into the first line.

    Duplicate zones are rare, so only their lines are unpivoted and shuffled. However many duplicates a zone has,
    its votes are aggregated map-side and reduced to a single row.
    """
    lines, keys = materialize(lines), list(TALLY_KEY)
    line_counts = aggregate_for_join(lines, keys, count("*").alias("lines"))
    duplicate_keys = broadcast_if_small(
        line_counts.where("lines > 1").select(keys), MAX_KEY_LIST_BYTES
    )
    duplicate_lines = materialize(lines.join(duplicate_keys, keys, "left_semi"))
    party_votes = collect_list(struct("party", "votes")).alias("party_votes")
    votes = (
        merge_parties(unpivot_votes(duplicate_lines), keys)
        .groupBy(*keys)
        .agg(party_votes)
    )
    merged = first_line_totals(duplicate_lines, keys).join(votes, keys)
    return (
        filter_observed(lines)
        .join(duplicate_keys, keys, "left_anti")
        .select(merged.columns)
        .union(merged)
    )


def merge_lines_per_file(lines: DataFrame) -> DataFrame:
    """Aggregate to one tally per file, zone and ballot in a single pass. Group size is bounded by the sheet size."""
    party_votes = flatten(collect_list("party_votes")).alias("party_votes")
    return first_line_totals(lines, ["file_id", *TALLY_KEY], party_votes)


def as_facts(rows: DataFrame, *zone_key: str) -> DataFrame:
    """Add each party's vote share to long-format rows and select the fact columns in their standard order."""
    with_share = rows.withColumn("share", share_percent("votes", "valid"))
    return with_share.selectExpr(
        *zone_key, "zone_name", "ballot", "party", "votes", *TOTALS, "share"
    )


def party_facts(tallies: DataFrame, *zone_key: str) -> DataFrame:
    """Return one fact row per tally and party, summing duplicate entries for the same party."""
    return as_facts(unpivot_votes(sum_repeated_parties(tallies)), *zone_key)


def harmonize_results(
    files: DataFrame, aliases: AliasRules, rules: ElectionRules = ElectionRules()
) -> DataFrame:
    """Convert yearly sheets to one row per period, source zone, ballot and party."""
    return party_facts(
        merge_repeated_lines(yearly_line_tallies(files, aliases, rules)),
        "period",
        "source_id",
    )


def harmonize_official(
    files: DataFrame, aliases: AliasRules, rules: ElectionRules = ElectionRules()
) -> DataFrame:
    """Convert official sheets to one row per party cell with votes, without merging rows or cleaning zone names."""

    def locate_columns(sheets: DataFrame) -> DataFrame:
        return with_ballot_columns(
            name_official_columns(sheets), OFFICIAL_ROLES, aliases
        )

    return (
        resolve_headers(
            scan_official_sheets(files, rules.official_layout, rules.official_period),
            locate_columns,
        )
        .transform(scan_typed_body)
        .selectExpr(
            "*", "number AS zone_no", "first_target_id + number - 1 AS target_id"
        )
        .transform(filter_leaf_zones)
        .withColumn("zone_name", expr(cell_sql(3)))
        .transform(unpivot_ballots)
        .transform(unpivot_votes)
        .transform(as_facts, "period", "target_id")
    )
