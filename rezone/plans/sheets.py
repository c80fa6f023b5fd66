"""Decode and parse the archive of raw result sheets into long-format vote tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rezone.operators.harmonize import classify_lines, harmonize_results
from rezone.operators.headers import name_yearly_columns, resolve_headers
from rezone.plans.inputs import read_official_facts, read_yearly_sheets
from rezone.runtime import resolve_output_folder, repartition_if_small
from rezone.sources.sheets import scan_lines, scan_typed_body
from rezone.sources.sinks import sink_json_lines, sink_parquet
from rezone.sources.tables import read_aliases, read_rules, read_table


def transcode_result_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transcode the yearly sheets from their three source encodings to numbered UTF-8 lines."""
    lines_df = scan_lines(repartition_if_small(read_yearly_sheets(spark, data_dir)))
    lines_df = lines_df.select("file_id", "line_no", "period", "encoding", "line")
    output_path = resolve_output_folder(spark, output_dir)
    sink_json_lines(lines_df, output_path, "sheet_lines")
    return spark.read.schema(lines_df.schema).json(f"{output_path}/sheet_lines")


def sheet_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name of each column in the yearly sheets and whether it is used."""
    sheets_df = resolve_headers(
        read_yearly_sheets(spark, data_dir), name_yearly_columns
    )
    columns_df = sheets_df.selectExpr(
        "file_id", "period", "inline_outer(header)"
    ).where("col_pos IS NOT NULL")
    return columns_df.select("file_id", "col_pos", "period", "column_name", "kept")


def sheet_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the lines of each yearly sheet as zones or subtotals, handling both numbering schemes."""
    lines_df = classify_lines(
        scan_typed_body(repartition_if_small(read_yearly_sheets(spark, data_dir)))
    )
    return lines_df.selectExpr(
        "file_id", "line_no", "period", "zone_no", "zone_name", "kind", "source_id"
    )


def harmonize_result_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the yearly sheets into one long-format table of votes per source zone, ballot and party."""
    files_df = read_table(spark, data_dir, "result_sheets")
    facts_df = harmonize_results(
        files_df, read_aliases(spark, data_dir), read_rules(spark, data_dir)
    )
    return sink_parquet(
        facts_df, resolve_output_folder(spark, output_dir), "sheet_votes"
    )


def harmonize_official_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the official results, which already use the target zones, to long format."""
    return read_official_facts(spark, data_dir)
