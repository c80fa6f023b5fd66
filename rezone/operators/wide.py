"""Harmonize results that are already in wide DataFrames, with a column per party and ballot.

The columns use the canonical names that raw sheet headers are normalized to, such as
``wahlkreis_nr`` or ``gueltige|zweitstimmen``. Their values may be strings or numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from rezone import rules
from rezone.functions.text import AliasRules, canonical_party, clean_zone_name
from rezone.operators.harmonize import as_facts, filter_leaf_zones, recode_subtotal_ids
from rezone.rules import BALLOTS, TOTALS, YEARLY_ROLES, ColumnRoles

# Maps the identifier columns of a wide table to their names in long format.
KEY_COLUMNS = {
    "wahlkreis_nr": "number",
    "wahlkreis_name": "zone_name",
    "gehoert_zu": "parent",
}


def drop_by_pattern(df: DataFrame, *patterns: str) -> DataFrame:
    """Drop the columns whose name contains a match for any of the regular expressions."""
    return df.drop(
        *(
            name
            for name in df.columns
            if any(re.search(pattern, name) for pattern in patterns)
        )
    )


def rename_by_pattern(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace the first match of a regular expression in every column name."""
    return df.toDF(
        *(re.sub(pattern, replacement, name, count=1) for name in df.columns)
    )


def project_columns(df: DataFrame, first: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``first`` and move them to the front. Missing columns are added as null."""
    return df.select(
        *(
            (df[old] if old in df.columns else lit(None)).alias(new)
            for old, new in first.items()
        ),
        *(name for name in df.columns if name not in first),
    )


def cast_columns(df: DataFrame, types: Mapping[str, str], otherwise: str) -> DataFrame:
    """Cast every column to its type in ``types``, defaulting to ``otherwise``. Failed casts yield null."""
    return df.selectExpr(
        *(
            f"try_cast(`{name}` AS {types.get(name, otherwise)}) AS `{name}`"
            for name in df.columns
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_measures(df: DataFrame, roles: ColumnRoles = YEARLY_ROLES) -> DataFrame:
    """Unpivot the vote columns into rows of ``party``, ``ballot`` and ``votes``. Keys and totals remain columns."""

    def is_vote_column(name: str) -> bool:
        label, _, ballot = name.rpartition(roles.separator)
        return ballot in BALLOTS and not re.search(roles.not_a_party, label)

    measures = [name for name in df.columns if is_vote_column(name)]
    measure_pattern = f"(.*){re.escape(roles.separator)}(.*)"
    return (
        df.unpivot(
            [name for name in df.columns if name not in measures],
            measures,
            "measure",
            "votes",
        )
        .withColumn("party", regexp_extract("measure", measure_pattern, 1))
        .withColumn("ballot", regexp_extract("measure", measure_pattern, 2))
        .drop("measure")
    )


def pick_totals_by_ballot(
    df: DataFrame, roles: ColumnRoles = YEARLY_ROLES
) -> DataFrame:
    """Add the four totals for each row's ``ballot``, taking each from its first non-null candidate column."""

    def coalesce_existing(names: Sequence[str]) -> Column:
        return coalesce(
            *(name for name in names if name in df.columns), lit(None).cast("bigint")
        )

    def resolve_total(name: str) -> Column:
        cases = (
            when(
                df["ballot"] == ballot,
                coalesce_existing(roles.columns_for(name, ballot)),
            )
            for ballot in BALLOTS
        )
        return coalesce(*cases)

    return df.withColumns({name: resolve_total(name) for name in TOTALS})


def harmonize_wide(dfs: Iterable[DataFrame], aliases: AliasRules) -> DataFrame:
    """Convert wide tables of varying schemas, each with a ``period`` column, to long rows per zone, ballot and party.

    Votes are summed across parties that share an alias, and across rows with the same number, name and totals.
    """
    types = {"period": "int", "zone_name": "string", "parent": "string"}
    votes = union_by_name(
        df.transform(drop_by_pattern, rules.PREVIOUS_PERIOD_MARKER, r"\Adrop\Z")
        .transform(rename_by_pattern, rules.FINAL_MARKER, "")
        .transform(project_columns, KEY_COLUMNS)
        .transform(cast_columns, types, otherwise="bigint")
        .transform(unpivot_measures)
        for df in dfs
    )
    first_id = (
        coalesce("first_source_id", lit(1)) if "first_source_id" in votes.columns else 1
    )
    return (
        votes.where("votes > 0")
        .withColumns(
            {
                "zone_name": clean_zone_name("zone_name"),
                "party": canonical_party("party", aliases),
            }
        )
        .transform(recode_subtotal_ids)
        .transform(filter_leaf_zones)
        .transform(pick_totals_by_ballot)
        .withColumn("source_id", col("zone_no") + first_id - 1)
        .groupBy("period", "source_id", "zone_name", "ballot", "party", *TOTALS)
        .agg(F.sum("votes").alias("votes"))
        .transform(as_facts, "period", "source_id")
    )
