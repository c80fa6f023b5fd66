"""Clean, validate and reshape the feed of vote counts per source zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, map_from_entries

from rezone.functions.calendar import latest_year_as_of
from rezone.functions.numeric import percent, share_percent
from rezone.functions.text import (
    canonical_party,
    clean_zone_name,
    count_matching_rules,
    slugify,
)
from rezone.operators import tallies
from rezone.operators.tallies import TALLY_KEY, votes_sum_sql
from rezone.rules import FIRST_BALLOT, SECOND_BALLOT, TOTALS
from rezone.runtime import resolve_output_folder, estimate_num_tasks
from rezone.sources.sinks import sink_parquet
from rezone.sources.tables import (
    main_parties,
    read_aliases,
    read_calendar,
    read_table,
    read_vintages,
)

# Maps each validation rule to a SQL expression for its violation amount. Null or 0 means the report passes.
REPORT_RULES = {
    "missing_total": " + ".join(f"int({total} IS NULL)" for total in TOTALS),
    "voters_exceed_eligible": "greatest(voters - eligible, 0)",
    "ballots_mismatch": "valid + invalid - voters",
    "votes_mismatch": f"{votes_sum_sql('counted_entries')} - valid",
    "bad_entry": "array_size(filter(party_votes, e -> e.party IS NULL OR e.votes IS NULL OR e.votes < 0))",
    "repeated_party": """array_size(array_distinct(
        filter(party_votes.party, (code, i) -> array_position(party_votes.party, code) <= i)))""",
}


def _read_current_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallies.get_current_tallies(read_table(spark, data_dir, "zone_reports"))


def normalize_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a display name, slug and search slug for each distinct raw zone name."""
    names_df = (
        read_table(spark, data_dir, "zone_reports")
        .select("zone_name")
        .where("zone_name IS NOT NULL")
    )
    return names_df.distinct().withColumns(
        {
            "clean_name": clean_zone_name("zone_name"),
            "slug": slugify("zone_name"),
            "search_slug": slugify("zone_name", mark_digraphs=True),
        }
    )


def merge_party_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize party codes with the alias rules and sum votes by canonical code."""
    return (
        _read_current_tallies(spark, data_dir)
        .transform(tallies.sum_repeated_parties)
        .transform(tallies.apply_aliases, read_aliases(spark, data_dir))
        .transform(tallies.sum_repeated_parties, count_as="spellings")
        .transform(tallies.unpivot_votes)
        .selectExpr(*TALLY_KEY, "party", "votes", "spellings", "valid")
        .withColumn("share", share_percent("votes", "valid"))
    )


def audit_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the alias rules map each party code, flagging where substring and exact matching differ."""
    aliases = read_aliases(spark, data_dir)
    return (
        tallies.unpivot_votes(_read_current_tallies(spark, data_dir))
        .groupBy("party")
        .agg(F.sum("votes").alias("votes"))
        .withColumns(
            {
                "sequential_party": canonical_party("party", aliases),
                "exact_party": canonical_party("party", aliases, whole_code=True),
                "rules_fired": count_matching_rules("party", aliases),
            }
        )
        .selectExpr("*", "sequential_party != exact_party AS differs")
    )


def validate_zone_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each zone's latest report for missing or invalid values, then write and return the violations."""
    checks_sql = ", ".join(
        f"('{rule}' AS rule, bigint({expr}) AS amount)"
        for rule, expr in REPORT_RULES.items()
    )
    violations_df = (
        tallies.get_latest_reports(read_table(spark, data_dir, "zone_reports"))
        .withColumn("counted_entries", tallies.counted_votes())
        .selectExpr("report_id", *TALLY_KEY, f"inline(array({checks_sql}))")
        .where("amount != 0")
        .selectExpr("report_id", "rule", *TALLY_KEY, "amount")
    )
    return sink_parquet(
        violations_df, resolve_output_folder(spark, output_dir), "report_findings"
    )


def pivot_party_votes(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None = None
) -> DataFrame:
    """Pivot votes to wide format, with one row per period, zone and ballot and one column per main party."""
    tallies_df = _read_current_tallies(spark, data_dir).selectExpr(
        *TALLY_KEY, "valid", "party_votes"
    )
    return tallies.pivot_zero_fill(
        tallies_df, main_parties(spark, data_dir, parties), rest="other_parties"
    )


def densify_party_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per zone and ballot for every party in that period, zero-filling where the party did not run."""
    num_buckets = estimate_num_tasks(read_table(spark, data_dir, "zone_reports"))
    dense_df = tallies.densify_parties(
        tallies.filter_observed(_read_current_tallies(spark, data_dir)), num_buckets
    )
    return dense_df.selectExpr(*TALLY_KEY, "party", "votes", "filled", *TOTALS)


def vintage_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the boundary vintage in effect for each reporting zone and count its non-empty geometries."""
    feature_counts_df = (
        read_table(spark, data_dir, "source_zones")
        .where("size(geometry) > 0")
        .groupBy("vintage", "source_id")
        .agg(count("*").alias("features"))
    )
    vintage_cols = {
        "vintage": read_calendar(spark, data_dir).vintage_of(),
        "asof_vintage": latest_year_as_of(read_vintages(spark, data_dir), "period"),
    }
    return (
        read_table(spark, data_dir, "zone_reports")
        .select("period", "source_id")
        .distinct()
        .withColumns(vintage_cols)
        .join(feature_counts_df, ["vintage", "source_id"], "left")
        .selectExpr(
            "period",
            "source_id",
            "vintage",
            "asof_vintage",
            "coalesce(features, 0) AS features",
        )
    )


def labelled_party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's total votes and share by period and ballot, with one display label per party."""
    tallies_df = _read_current_tallies(spark, data_dir)
    valid_totals_df = tallies_df.groupBy("period", "ballot").agg(
        F.sum("valid").alias("valid")
    )
    labels_df = (
        read_table(spark, data_dir, "party_glossary")
        .groupBy("party")
        .agg(F.min("label").alias("label"))
    )
    return (
        tallies.unpivot_votes(tallies.sum_repeated_parties(tallies_df))
        .groupBy("period", "ballot", "party")
        .agg(F.sum("votes").alias("votes"), count("*").alias("zones"))
        .join(valid_totals_df, ["period", "ballot"])
        .join(labels_df, "party", "left")
        .withColumn("share", percent("votes", "valid"))
        .selectExpr("period", "ballot", "party", "label", "votes", "zones", "share")
    )


def split_ticket_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's first- and second-ballot shares within the source zones.

    First ballots are cast for a candidate, so they are not meaningful when reallocated to other boundaries.
    """
    observed_df = tallies.filter_observed(_read_current_tallies(spark, data_dir)).where(
        "valid > 0"
    )
    ballot_pairs_df = (
        tallies.sum_repeated_parties(observed_df)
        .withColumn("votes", map_from_entries("party_votes"))
        .groupBy("period", "source_id")
        .agg(
            F.expr(
                f"any_value((valid, votes)) FILTER (WHERE ballot = '{FIRST_BALLOT}') AS first"
            ),
            F.expr(
                f"any_value((valid, votes)) FILTER (WHERE ballot = '{SECOND_BALLOT}') AS second"
            ),
        )
        .where("first IS NOT NULL AND second IS NOT NULL")
    )
    return (
        ballot_pairs_df.selectExpr(
            "*",
            "explode(array_union(map_keys(first.votes), map_keys(second.votes))) AS party",
        )
        .selectExpr(
            "*",
            "coalesce(try_element_at(first.votes, party), 0) AS first_votes",
            "coalesce(try_element_at(second.votes, party), 0) AS second_votes",
        )
        .withColumn(
            "gap",
            percent("first_votes", "first.valid")
            - percent("second_votes", "second.valid"),
        )
        .selectExpr(
            *("period", "source_id", "party", "first_votes", "second_votes", "gap"),
            "first_votes = array_max(map_values(first.votes)) AS won_zone",
        )
    )
