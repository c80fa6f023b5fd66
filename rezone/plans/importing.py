"""Ingest an archive of raw files into the input tables for downstream jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get_json_object,
    length,
    lpad,
    when,
)

from rezone import presets
from rezone.functions.calendar import Calendar
from rezone.functions.projection import UTM_32N_SRID
from rezone.rules import YEARLY_SHEET_PATTERN, ElectionRules
from rezone.runtime import materialize
from rezone.settings import Settings
from rezone.sources import archive
from rezone.sources.folders import Folder
from rezone.sources.tables import RULES_FILE, SCHEMAS, table_path

FEDERAL_SETTINGS = Settings(
    ElectionRules(main_parties=presets.FEDERAL_MAIN_PARTIES),
    Calendar(
        {
            period: vintage
            for vintage, periods in presets.FEDERAL_ELECTIONS.items()
            for period in periods
        }
    ),
    presets.FEDERAL_ALIASES,
)


def _field_with_help(help_text: str, default: str | None = None):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Archive:
    """Input paths and field names for an archive. Omitted inputs produce empty tables."""

    sheets: str | None = _field_with_help("the yearly result sheets")
    official: str | None = _field_with_help(
        "the sheets with official figures on today's zones"
    )
    boundaries: str | None = _field_with_help(
        "GeoJSON layers of old zones, each with its vintage in its name"
    )
    targets: str | None = _field_with_help(
        "the GeoJSON layer of today's zones, in degrees"
    )
    crosswalks: str | None = _field_with_help(
        "tab-separated crosswalks, one per vintage"
    )
    points: str | None = _field_with_help(
        "census points as CSV with lon, lat and population"
    )
    glossary: str | None = _field_with_help("tab-separated party codes and labels")
    rules: str | None = _field_with_help(
        "a local JSON file with further elections and aliases, and other election rules"
    )
    source_id_field: str = _field_with_help(
        "the property with an old zone's number", "id"
    )
    target_id_field: str = _field_with_help(
        "the property with a current zone's number", "wkr_id"
    )
    name_field: str = _field_with_help(
        "the property with a current zone's name", "name"
    )
    state_field: str = _field_with_help(
        "the property with a current zone's state", "bl"
    )


class ImportedLayers(NamedTuple):
    """Result of a GeoJSON import: valid ``zones`` and ``rejected`` features with their rejection reasons."""

    zones: DataFrame
    rejected: DataFrame


def _import_layers(
    spark: SparkSession, paths: Sequence[str], id_field: str, status_sql: str
) -> ImportedLayers:
    for path in paths:
        archive.require_files(
            spark,
            path,
            f"{archive.COLLECTION_FILE_PATTERN}|{archive.FEATURE_LINES_FILE_PATTERN}",
        )
    features = materialize(
        archive.scan_layer_files(spark, list(paths), id_field).withColumn(
            "status", expr(status_sql)
        )
    )
    rejected = features.where("status != 'ok'").select(
        "file_name", "feature_no", "status"
    )
    return ImportedLayers(features.where("status = 'ok'"), rejected)


def import_old_layers(
    spark: SparkSession,
    paths: Sequence[str],
    target_vintage: int,
    config: Archive = Archive(),
) -> ImportedLayers:
    """Import source zones from GeoJSON files, rejecting the target layers that exports also contain."""
    status_sql = f"""CASE WHEN vintage IS NULL THEN 'no_vintage'
        WHEN layer IS NOT NULL AND vintage = {target_vintage} THEN 'other_layer' ELSE status END"""
    zones, rejected = _import_layers(spark, paths, config.source_id_field, status_sql)
    return ImportedLayers(zones.withColumnRenamed("zone_id", "source_id"), rejected)


def import_current_layer(
    spark: SparkSession, path: str, layer: str, config: Archive = Archive()
) -> ImportedLayers:
    """Import target zones from GeoJSON files, keeping only ``layer`` from an export. Zone IDs must be unique."""

    def coalesce_properties(*names: str) -> Column:
        return coalesce(*(get_json_object("properties", f"$.{name}") for name in names))

    status_sql = f"CASE WHEN layer != '{layer}' THEN 'other_layer' WHEN srid = {UTM_32N_SRID} THEN 'not_degrees' ELSE status END"
    zones, rejected = _import_layers(spark, [path], config.target_id_field, status_sql)
    if not zones.groupBy("zone_id").count().where("count > 1").isEmpty():
        raise ValueError(
            f"Today's zones must have distinct numbers, but {path} repeats some."
        )
    state = coalesce_properties(config.state_field, "state_code")
    attributes = {
        "target_id": col("zone_id"),
        "zone_name": coalesce_properties(config.name_field, "zone_name"),
        "state_code": when(length(state) == 1, lpad(state, 2, "0")).otherwise(state),
    }
    return ImportedLayers(zones.withColumns(attributes), rejected)


def _build_zone_tables(
    spark: SparkSession, config: Archive, target_vintage: int
) -> dict[str, DataFrame]:
    tables = {}
    if config.boundaries:
        sources = import_old_layers(spark, [config.boundaries], target_vintage, config)
        tables |= {
            "source_zones": sources.zones,
            "rejected_source_zones": sources.rejected,
        }
    if config.targets:
        targets = import_current_layer(
            spark, config.targets, f"wkr{target_vintage}", config
        )
        tables |= {
            "target_zones": targets.zones,
            "rejected_target_zones": targets.rejected,
        }
    return tables


def import_archive(spark: SparkSession, config: Archive, data_dir: str) -> None:
    """Write all input tables, rejected features and election rules to ``data_dir``.

    The rules default to those of German federal elections. The optional ``config.rules`` file extends them;
    see :meth:`Settings.extended`.

    Existing tables are never overwritten; the import fails instead.
    """
    settings = (
        FEDERAL_SETTINGS.extended(Path(config.rules).read_bytes())
        if config.rules
        else FEDERAL_SETTINGS
    )
    for path, pattern in (
        (config.sheets, YEARLY_SHEET_PATTERN),
        (config.official, archive.OFFICIAL_FILE_PATTERN),
    ):
        if path:
            archive.require_files(spark, path, pattern)
    readers = {
        "result_sheets": (archive.scan_period_files, config.sheets),
        "official_sheets": (archive.scan_official_files, config.official),
        "zone_overlaps": (archive.scan_crosswalk, config.crosswalks),
        "population_points": (archive.scan_weighted_points, config.points),
        "party_glossary": (archive.scan_glossary, config.glossary),
    }
    seed_rows = {
        "election_calendar": [
            (vintage, period) for period, vintage in settings.calendar.vintages.items()
        ],
        "party_aliases": [
            (rule_no, *rule) for rule_no, rule in enumerate(settings.aliases, 1)
        ],
    }
    tables = {
        name: reader(spark, path) for name, (reader, path) in readers.items() if path
    }
    tables |= _build_zone_tables(spark, config, settings.rules.target_vintage)
    for name, schema in SCHEMAS.items():
        default_table = spark.createDataFrame(seed_rows.get(name, []), schema).coalesce(
            1
        )
        tables[name] = (
            tables[name].to(default_table.schema) if name in tables else default_table
        )
    for name, table in tables.items():
        table.write.parquet(table_path(data_dir, name))
    Folder(spark, data_dir).create(
        RULES_FILE, json.dumps(asdict(settings.rules), indent=2).encode()
    )
