"""Harmonize result sheets as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from rezone.functions.text import AliasRules
from rezone.operators.harmonize import (
    merge_lines_per_file,
    party_facts,
    yearly_line_tallies,
)
from rezone.rules import ElectionRules
from rezone.runtime import resolve_output_folder
from rezone.sources.tables import read_aliases, read_rules
from rezone.streaming.feed import DEFAULT_BATCHES, append_batches, read_table_stream

SHEET_VOTES_SCHEMA = (
    "file_id bigint, period int, source_id bigint, zone_name string, ballot string, party string, votes bigint, "
    "eligible bigint, voters bigint, valid bigint, invalid bigint, share double"
)


def _extract_votes_per_file(lines: DataFrame) -> DataFrame:
    return party_facts(merge_lines_per_file(lines), "file_id", "period", "source_id")


def ingest_sheets(
    files: DataFrame, aliases: AliasRules, rules: ElectionRules, folder: str
) -> DataFrame:
    """Append the votes from a stream of result files to the long-format table in ``folder`` and return it.

    The table has one row per file, zone, ballot and party, with repeated lines merged within each file. Each
    row depends on a single file, so the stream is stateless and independent of arrival order.
    """
    return append_batches(
        yearly_line_tallies(files, aliases, rules),
        folder,
        _extract_votes_per_file,
        SHEET_VOTES_SCHEMA,
    )


def stream_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest streaming result sheets into a long-format table and aggregate votes by period, ballot and party."""
    folder = f"{resolve_output_folder(spark, output_dir)}/sheet_ingest"
    files = read_table_stream(
        spark, data_dir, "result_sheets", folder, ["received_at", "file_id"], batches
    )
    return (
        ingest_sheets(
            files, read_aliases(spark, data_dir), read_rules(spark, data_dir), folder
        )
        .groupBy("period", "ballot", "party")
        .agg(F.sum("votes").alias("votes"), count_distinct("source_id").alias("zones"))
    )
