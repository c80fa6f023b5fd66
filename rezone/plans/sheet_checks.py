"""Data quality checks on the raw sheets: completeness, invalid values and reconciliation of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from rezone.functions.delimited import count_sql, integer_sql
from rezone.operators.harmonize import classify_lines, with_vote_columns, zone_lines
from rezone.operators.headers import (
    keep_count_columns,
    name_yearly_columns,
    resolve_headers,
)
from rezone.plans.inputs import read_yearly_sheets
from rezone.rules import NUMBERING, YEARLY_ROLES
from rezone.runtime import materialize, resolve_output_folder, repartition_if_small
from rezone.sources.sheets import scan_typed_body, with_period
from rezone.sources.sinks import sink_tsv, sink_parquet
from rezone.sources.tables import read_aliases, read_calendar, read_table


def _read_sheets_with_count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets_df = read_yearly_sheets(spark, data_dir)
    return resolve_headers(
        sheets_df,
        lambda headers_df: keep_count_columns(name_yearly_columns(headers_df)),
    )


def check_sheet_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sheet delivery status per district and period: missing, unexpected, repeated, empty or ok."""
    calendar = read_calendar(spark, data_dir)
    files_df = with_period(read_table(spark, data_dir, "result_sheets"))
    key_cols = ("first_source_id", "period")

    expected_df = (
        files_df.select("first_source_id")
        .distinct()
        .select("first_source_id", calendar.each_period())
    )
    received_df = files_df.where("period IS NOT NULL").select(*key_cols, "received_at")
    lines_df = zone_lines(
        repartition_if_small(read_yearly_sheets(spark, data_dir))
    ).select(*key_cols, "line_no")
    deliveries_df = (
        expected_df.unionByName(received_df, allowMissingColumns=True)
        .unionByName(lines_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count("received_at").alias("sheets"),
            count("line_no").alias("zone_lines"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    status = (
        when(expr("sheets = 0"), "missing")
        .when(~calendar.lists(), "unexpected")
        .when(expr("sheets > 1"), "repeated")
        .when(expr("zone_lines = 0"), "empty")
        .otherwise("ok")
    )
    return deliveries_df.withColumn("status", status)


def quarantine_bad_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine non-integer and negative counts for correction, since harmonization silently drops them."""
    value_sql = integer_sql("cell")
    invalid_cells_df = (
        zone_lines(_read_sheets_with_count_columns(spark, data_dir))
        .selectExpr("*", "inline_outer(header)")
        .selectExpr("*", "try_element_at(cells, col_pos) AS cell")
        .where(f"trim(cell) != '' AND coalesce({value_sql} < 0, true)")
        .withColumn(
            "reason", expr(f"if({value_sql} IS NULL, 'not_integer', 'negative')")
        )
        .selectExpr(
            "file_id",
            "line_no",
            "col_pos",
            "period",
            "source_id",
            "column_name",
            "cell",
            "reason",
        )
    )
    return sink_parquet(
        invalid_cells_df, resolve_output_folder(spark, output_dir), "quarantined_cells"
    )


def reconcile_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where a sheet's reported total differs from the sum of its zone lines."""
    is_total = f"zone_no = {NUMBERING.overall_total}"
    return (
        classify_lines(
            scan_typed_body(_read_sheets_with_count_columns(spark, data_dir))
        )
        .selectExpr(
            "file_id", "period", "line_no", "zone_no", "cells", "inline_outer(header)"
        )
        .selectExpr("*", f"coalesce({count_sql('col_pos')}, 0) AS value")
        .groupBy("file_id", "col_pos", "period", "column_name")
        .agg(
            expr(f"min_by(value, line_no) FILTER (WHERE {is_total}) AS printed"),
            expr(f"sum(if(zone_no < {NUMBERING.first_subtotal}, value, 0)) AS summed"),
        )
        .where("summed != printed")
        .selectExpr("*", "summed - printed AS difference")
    )


def extend_party_glossary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the glossary with missing minor parties from the sheet headers, and return the new entries."""
    aliases = read_aliases(spark, data_dir)
    glossary_df = read_table(spark, data_dir, "party_glossary")

    def extract_parties(headers_df: DataFrame) -> DataFrame:
        vote_columns_df = with_vote_columns(
            name_yearly_columns(headers_df), YEARLY_ROLES, aliases
        )
        parties_sql = "array_distinct(transform(vote_columns, c -> (c.party, c.label))) AS parties"
        return vote_columns_df.selectExpr(
            "* EXCEPT (header, vote_columns)", parties_sql
        )

    new_entries_df = materialize(
        resolve_headers(read_yearly_sheets(spark, data_dir), extract_parties)
        .selectExpr("period", "inline_outer(parties)")
        .where(
            col("party").isNotNull()
            & ~col("party").isin(sorted({replacement for _, replacement in aliases}))
        )
        .groupBy("party", "label")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").alias("sheets"),
        )
        .join(glossary_df, "party", "left_anti")
    )
    extended_df = glossary_df.unionByName(
        new_entries_df.select("party", "label")
    ).orderBy("party", "label")
    sink_tsv(extended_df, resolve_output_folder(spark, output_dir), "party_glossary")
    return new_entries_df
