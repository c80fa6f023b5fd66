"""Verify job outputs by reading them back independently of the code that wrote them."""

import csv
import json
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rezone.plans import (
    boundaries,
    census,
    crosswalks,
    estimate_checks,
    publishing,
    sheet_checks,
)
from rezone.sources.sinks import overwrite_period, sink_by_period, sink_parquet
from rezone.sources.tables import read_table
from tests.support import run_reference_query, rows


def read_json_records(directory):
    return [
        json.loads(line)
        for path in Path(directory).glob("part-*")
        for line in path.read_bytes().splitlines()
    ]


def read_tsv_records(directory):
    files = (
        path.read_text(encoding="utf-8").split("\n")
        for path in Path(directory).glob("part-*.tsv")
    )
    return [
        record for lines in files for record in csv.DictReader(lines, delimiter="\t")
    ]


def copy_with_table(data_dir, dest_dir, table_name, df):
    """Copy a data directory, replace one table with `df`, and return the path of the copy."""
    shutil.copytree(
        data_dir, dest_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    df.write.parquet(f"{dest_dir}/{table_name}.parquet")
    return str(dest_dir)


def test_layer_export_overwrites_previous_run_and_preserves_names_and_coordinates(
    spark, small_dir, awkward_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        boundaries.export_boundary_layers(spark, data_dir, str(tmp_path))
    written = [
        (
            feature["properties"]["zone_id"],
            feature["properties"]["zone_name"],
            feature["geometry"]["coordinates"],
        )
        for feature in read_json_records(tmp_path / "boundary_layers/layer=wkr2025")
    ]
    assert sorted(written) == rows(
        read_table(spark, awkward_dir, "target_zones"),
        "target_id",
        "zone_name",
        "geometry",
    )
    assert not (tmp_path / "boundary_layers/layer=wkr2002").exists()


def test_every_feature_is_either_imported_or_quarantined(spark, awkward_dir, tmp_path):
    status_df = boundaries.import_boundary_files(spark, awkward_dir, str(tmp_path))
    zones_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("imported_zones", "quarantined_features")
    )
    key_cols = ("file_id", "feature_no")
    assert rows(zones_df, *key_cols) == rows(
        status_df.where("status = 'ok'"), *key_cols
    )
    assert rows(rejected_df, *key_cols, "status") == rows(
        status_df.where("status != 'ok'"), *key_cols, "status"
    )
    assert (
        zones_df.schema["geometry"]
        == read_table(spark, awkward_dir, "source_zones").schema["geometry"]
    )


def test_apply_boundary_revisions_is_idempotent(spark, awkward_dir, tmp_path):
    boundaries.apply_boundary_revisions(spark, awkward_dir, f"{tmp_path}/once")
    revised_df = spark.read.parquet(f"{tmp_path}/once/revised_zones")
    revised_dir = copy_with_table(
        awkward_dir, tmp_path / "revised", "source_zones", revised_df
    )
    boundaries.apply_boundary_revisions(spark, revised_dir, f"{tmp_path}/twice")
    assert rows(
        spark.read.parquet(f"{tmp_path}/twice/revised_zones").drop("action")
    ) == rows(revised_df.drop("action"))
    assert revised_df.select("feature_id").distinct().count() == revised_df.count()


def test_every_point_is_either_stored_or_quarantined(spark, awkward_dir, tmp_path):
    status_df = census.load_population_points(spark, awkward_dir, str(tmp_path))
    for name, condition in (
        ("usable_points", "status = 'usable'"),
        ("quarantined_points", "status != 'usable'"),
    ):
        written_ids = pq.read_table(tmp_path / name)["point_id"].to_pylist()
        assert sorted(written_ids) == [
            point_id for (point_id,) in rows(status_df.where(condition), "point_id")
        ]


def test_rerun_overwrites_each_crosswalk_even_when_result_is_empty(
    spark, small_dir, awkward_dir, tmp_path
):
    crosswalks.build_crosswalks(spark, small_dir, str(tmp_path))
    assert read_tsv_records(tmp_path / "crosswalks/vintage=1976")
    crosswalks_df = crosswalks.build_crosswalks(spark, awkward_dir, str(tmp_path))
    for vintage in (1949, 1976):
        records = read_tsv_records(tmp_path / f"crosswalks/vintage={vintage}")
        written = [
            (int(row["source_id"]), int(row["target_id"]), float(row["fraction"]))
            for row in records
        ]
        assert written == rows(
            crosswalks_df.where(f"vintage = {vintage}"),
            "source_id",
            "target_id",
            "fraction",
        )
    assert (
        crosswalks_df.count()
        == run_reference_query(awkward_dir, "build_crosswalks").num_rows
    )


def test_extend_party_glossary_adds_no_entries_on_rerun(spark, awkward_dir, tmp_path):
    added_count = sheet_checks.extend_party_glossary(
        spark, awkward_dir, str(tmp_path)
    ).count()
    records = read_tsv_records(tmp_path / "party_glossary")
    assert (
        added_count
        and len(records)
        == added_count + read_table(spark, awkward_dir, "party_glossary").count()
    )
    assert {"party": "nie", "label": 'Nie\t"da"'} in records
    extended_dir = copy_with_table(
        awkward_dir,
        tmp_path / "extended",
        "party_glossary",
        spark.createDataFrame(records),
    )
    assert sheet_checks.extend_party_glossary(spark, extended_dir).isEmpty()


def test_each_zone_has_one_chart_record_with_all_its_series(
    spark, awkward_dir, tmp_path
):
    series_df = publishing.export_zone_chart_series(spark, awkward_dir, str(tmp_path))
    records = read_json_records(tmp_path / "zone_charts")
    written = [
        (zone["target_id"], series["party"], series["shares"])
        for zone in records
        for series in zone["series"]
    ]
    assert sorted(written) == rows(series_df, "target_id", "party", "shares")
    assert len(records) == len({zone["target_id"] for zone in records})


@pytest.mark.parametrize("new_ids", [[7, 8], []])
def test_overwrite_period_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path, new_ids
):
    sink_by_period(
        spark.range(4).selectExpr("id", "int(2020 + id % 2) AS period"),
        str(tmp_path),
        "table",
    )
    other_files = list(tmp_path.glob("table/period=2020/*"))
    replacement_df = spark.createDataFrame(
        [(row_id, 2021) for row_id in new_ids], "id bigint, period int"
    )
    for _ in range(2):
        overwrite_period(replacement_df, str(tmp_path), "table", 2021)
    assert rows(spark.read.parquet(f"{tmp_path}/table")) == [
        (0, 2020),
        (2, 2020),
        *rows(replacement_df),
    ]
    assert list(tmp_path.glob("table/period=2020/*")) == other_files


@pytest.mark.parametrize(
    "foreign", ["series", "series/notes.txt", "series/.git/config"]
)
def test_sink_refuses_to_overwrite_files_not_written_by_a_job(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / foreign).write_text("keep")
    with pytest.raises(FileExistsError, match="no job wrote"):
        sink_parquet(spark.range(1), str(tmp_path), "series")
    assert (tmp_path / foreign).read_text() == "keep"


def test_audit_logs_flagged_count_without_raising(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING, "rezone"):
        flagged_count = estimate_checks.audit_share_totals(spark, awkward_dir).count()
    assert flagged_count and f"In {flagged_count} zone ballots" in caplog.text
