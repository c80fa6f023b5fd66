"""Schemas and readers for the input tables.

A data folder contains one Parquet file or folder per table, named ``<table>.parquet``, and an optional ``RULES_FILE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rezone.functions.calendar import Calendar
from rezone.functions.geometry import GEOMETRY_TYPE
from rezone.functions.text import AliasRules
from rezone.rules import ElectionRules
from rezone.runtime import MAX_YEARS, collect_bounded, collect_distinct_years
from rezone.settings import Settings
from rezone.sources.folders import Folder

RULES_FILE = "election_rules.json"

SCHEMAS = {
    "population_points": (
        "point_id bigint, lon double, lat double, population bigint, adult_citizens bigint, "
        "municipality_id bigint"
    ),
    "target_zones": f"target_id bigint, zone_name string, state_code string, srid int, geometry {GEOMETRY_TYPE}",
    "source_zones": f"feature_id bigint, vintage int, source_id bigint, srid int, geometry {GEOMETRY_TYPE}",
    "boundary_files": (
        "file_id bigint, file_name string, first_source_id bigint, received_at timestamp, content string"
    ),
    "zone_overlaps": "source_id bigint, target_id bigint, vintage int, fraction double",
    "result_sheets": (
        "file_id bigint, file_name string, first_source_id bigint, received_at timestamp, content binary"
    ),
    "official_sheets": "file_id bigint, first_target_id bigint, content binary",
    "zone_reports": (
        "report_id bigint, period int, source_id bigint, zone_name string, ballot string, "
        "eligible bigint, voters bigint, valid bigint, invalid bigint, "
        "party_votes array<struct<party: string, votes: bigint>>, "
        "reported_at timestamp, received_at timestamp"
    ),
    "election_calendar": "vintage int, period int",
    "party_aliases": "rule_no bigint, pattern string, replacement string",
    "party_glossary": "party string, label string",
}

# Dictionary filtering decodes a column's whole dictionary for every pushed-down filter. For coordinates
# that costs several times the scan and never skips a row group. Min/max pruning stays enabled.
READ_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}

# Limit on the manually maintained alias rules, which are embedded in the query plan as a literal.
MAX_RULES = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema ``SCHEMAS[name]``. Extra columns are ignored."""
    return spark.read.schema(SCHEMAS[name]).options(**READ_OPTIONS).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a data folder."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_rules(spark: SparkSession, data_dir: str) -> ElectionRules:
    """Read the election rules from a data folder, falling back to the defaults."""
    folder = Folder(spark, data_dir)
    return (
        Settings().extended(folder.read(RULES_FILE)).rules
        if folder.has(RULES_FILE)
        else ElectionRules()
    )


def main_parties(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None
) -> Sequence[str]:
    """Return ``parties``, falling back to the main parties configured for the data folder."""
    return parties or read_rules(spark, data_dir).main_parties


def read_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    """Read the calendar that maps each election year to its boundary vintage."""
    rows = collect_bounded(
        read_table(spark, data_dir, "election_calendar"), MAX_YEARS, "elections"
    )
    return Calendar({row.period: row.vintage for row in rows})


def read_aliases(spark: SparkSession, data_dir: str) -> AliasRules:
    """Read the party alias rules in the order they are applied."""
    rows = collect_bounded(
        read_table(spark, data_dir, "party_aliases"), MAX_RULES, "alias rules"
    )
    return [
        (row.pattern, row.replacement)
        for row in sorted(rows, key=lambda row: row.rule_no)
    ]


def read_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Read the rules, calendar and aliases from a data folder."""
    return Settings(
        read_rules(spark, data_dir),
        read_calendar(spark, data_dir),
        read_aliases(spark, data_dir),
    )


def read_vintages(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the distinct source zone vintages in ascending order."""
    return collect_distinct_years(
        read_table(spark, data_dir, "source_zones"), "vintage"
    )
