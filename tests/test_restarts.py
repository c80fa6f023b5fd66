"""Stateful jobs must reach the same result when restarted after a failure or given input incrementally."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from rezone.catalog import JOBS
from rezone.cli import main
from rezone.operators import incremental
from rezone.plans import publishing, updates
from rezone.sources import versioned
from rezone.sources.folders import Journal
from rezone.sources.tables import read_table
from rezone.sources.versioned import VersionedTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    TABLE_COLUMNS,
    create_arrow_table,
    assert_same_table,
    run_reference_query,
    rows,
    write_tables,
)


@contextmanager
def stopped_at_record(number):
    """Fail the job just before its n-th journal append, after the data for that record has been written."""
    original_append, records = Journal.append, []

    def append_or_fail(journal, record):
        records.append(record)
        if len(records) == number:
            raise RuntimeError("stopped by the test")
        original_append(journal, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Journal, "append", append_or_fail)
        yield


@pytest.mark.parametrize(
    "name, record",
    [
        ("upsert_current_reports", 2),
        ("refresh_corrected_estimates", 2),
        ("stream_restated_results", 4),
        ("stream_reporting_progress", 2),
        ("stream_municipality_overlaps", 2),
    ],
)
def test_restarted_job_matches_reference(spark, awkward_dir, tmp_path, name, record):
    with stopped_at_record(record):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_same_table(
        JOBS[name](spark, awkward_dir, str(tmp_path)).toArrow(),
        run_reference_query(awkward_dir, name),
    )


@pytest.mark.parametrize(
    "name, table, batches",
    [
        ("upsert_current_reports", "zone_reports", 1),
        ("stream_sheet_ingest", "result_sheets", 1),
        ("stream_sheet_ingest", "result_sheets", 3),
        ("stream_restated_results", "zone_reports", 1),
        ("stream_reporting_progress", "zone_reports", 1),
        ("stream_municipality_overlaps", "population_points", 1),
    ],
)
def test_incremental_run_processes_only_new_files(
    spark, tmp_path, name, table, batches
):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "tables"
    for table_name in TABLE_COLUMNS:
        (data_dir / f"{table_name}.parquet").mkdir(parents=True)
        initial_rows = (
            tables[table_name][1::2] if table_name == table else tables[table_name]
        )
        pq.write_table(
            create_arrow_table(table_name, initial_rows),
            data_dir / f"{table_name}.parquet/early.parquet",
        )
    JOBS[name](spark, str(data_dir), f"{tmp_path}/output", batches=batches)

    pq.write_table(
        create_arrow_table(table, tables[table][::2]),
        data_dir / f"{table}.parquet/late.parquet",
    )
    for _ in range(2):
        result_df = JOBS[name](
            spark, str(data_dir), f"{tmp_path}/output", batches=batches
        )
        assert_same_table(result_df.toArrow(), run_reference_query(data_dir, name))


def test_restarted_sheet_stream_stores_harmonized_sheets(spark, medium_dir, tmp_path):
    assert (
        run_reference_query(medium_dir, "sheet_zone_lines")
        .to_pandas()
        .dropna()
        .duplicated(["period", "source_id"])
        .any()
    )
    with stopped_at_record(2):
        JOBS["stream_sheet_ingest"](spark, medium_dir, str(tmp_path))
    JOBS["stream_sheet_ingest"](spark, medium_dir, str(tmp_path))
    stored_df = (
        VersionedTable.open(spark, f"{tmp_path}/sheet_ingest/table")
        .read()
        .drop("file_id", "batch_no")
    )
    assert_same_table(
        stored_df.toArrow(), run_reference_query(medium_dir, "harmonize_result_sheets")
    )


def test_stream_rejects_rewritten_single_file_source(spark, tmp_path):
    sheets = generate_edge_case_tables()["result_sheets"]
    data_dir = write_tables(tmp_path / "tables", result_sheets=sheets[:1])
    JOBS["stream_sheet_ingest"](spark, data_dir, f"{tmp_path}/output", batches=1)
    write_tables(data_dir, result_sheets=sheets)
    with pytest.raises(ValueError, match="was rewritten"):
        JOBS["stream_sheet_ingest"](spark, data_dir, f"{tmp_path}/output", batches=1)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_current_reports",
        "refresh_corrected_estimates",
        "stream_restated_results",
    ],
)
def test_bucketing_by_zone_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(
        incremental, "parts_of", lambda _: 3 * incremental.PARTS_PER_BUCKET
    )
    assert_same_table(
        JOBS[name](spark, awkward_dir).toArrow(), run_reference_query(awkward_dir, name)
    )


def count_stored_rows(table_dir):
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def test_merge_writes_only_incoming_reports_regardless_of_feed_growth(
    spark, small_dir, tmp_path, monkeypatch
):
    reports_df = read_table(spark, small_dir, "zone_reports").where("period = 2021")

    def open_table(num_buckets):
        monkeypatch.setattr(
            incremental,
            "parts_of",
            lambda _: num_buckets * incremental.PARTS_PER_BUCKET,
        )
        return incremental.tally_table(spark, str(tmp_path), reports_df)

    incremental.merge_reports(open_table(4), reports_df)
    snapshot_df = open_table(4).read()
    initial_row_count = count_stored_rows(tmp_path)
    incremental.merge_reports(open_table(9), reports_df.orderBy("report_id").limit(1))
    assert rows(open_table(9).read()) == rows(snapshot_df)
    assert (
        len(snapshot_df.inputFiles()) > 1
        and count_stored_rows(tmp_path) == initial_row_count + 1
    )


@pytest.mark.parametrize("name", ["upsert_current_reports", "stream_restated_results"])
def test_layer_compaction_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 1)
    assert_same_table(
        JOBS[name](spark, awkward_dir).toArrow(), run_reference_query(awkward_dir, name)
    )


def test_restarted_rebuild_recomputes_only_unfinished_vintages(
    spark, awkward_dir, tmp_path
):
    def rebuild():
        return publishing.rebuild_series_from_boundaries(
            spark, awkward_dir, str(tmp_path), vintages_per_pass=3
        )

    def list_files(vintage):
        return list((tmp_path / f"crosswalks/vintage={vintage}").glob("part-*"))

    with stopped_at_record(4):
        rebuild()
    finished_files = list_files(1949)
    unfinished_files = list_files(2021)
    assert_same_table(
        rebuild().toArrow(),
        run_reference_query(awkward_dir, "rebuild_series_from_boundaries"),
    )
    assert (
        list_files(1949) == finished_files
        and len(list_files(2021)) == 1
        and list_files(2021) != unfinished_files
    )


def test_refresh_stores_new_estimates_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert not updates.refresh_corrected_estimates(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    files = set(tmp_path.rglob("*"))
    assert updates.refresh_corrected_estimates(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert set(tmp_path.rglob("*")) == files
    estimates_table = VersionedTable.open(spark, f"{tmp_path}/current_estimates")
    assert_same_table(
        estimates_table.read().toArrow(),
        run_reference_query(awkward_dir, "reallocate_results"),
    )


def test_refresh_reports_new_period_as_insert(spark, tmp_path):
    cutoff_time = updates.FIRST_ESTIMATES_AT
    data_dir = write_tables(
        tmp_path,
        election_calendar=[(2021, 2021)],
        zone_overlaps=[(1, 10, 2021, 1.0)],
        zone_reports=[
            (
                1,
                2021,
                1,
                None,
                "zweitstimmen",
                9,
                9,
                8,
                1,
                [{"party": "a", "votes": 8}],
                cutoff_time,
                cutoff_time,
            )
        ],
    )
    changes_df = updates.refresh_corrected_estimates(spark, data_dir)
    assert rows(changes_df) == [
        (2021, 10, "zweitstimmen", "a", "insert", None, 8, None, 100.0)
    ]


class TestVersionedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: VersionedTable(
            spark, str(tmp_path), "id bigint, value string", partition_by="id"
        )

    def test_commit_preserves_other_partitions_and_earlier_snapshots(
        self, spark, open_table
    ):
        open_table().commit(spark.range(3).withColumn("value", lit("old")))
        snapshot_df = open_table().read()
        untouched_files = open_table().read([0]).inputFiles()
        open_table().commit(
            spark.range(1, 2).withColumn("value", lit("new")), replaces=[2]
        )
        assert rows(open_table().read()) == [(0, "old"), (1, "new")]
        assert rows(snapshot_df) == [(0, "old"), (1, "old"), (2, "old")]
        assert open_table().read([0]).inputFiles() == untouched_files

    def test_layer_replaces_rows_by_key_and_compacted_layers_are_superseded(
        self, spark, tmp_path, monkeypatch, capsys
    ):
        monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
        table = VersionedTable(
            spark, str(tmp_path), "id bigint, value bigint", "id DIV 100", key=["id"]
        )
        table.commit(spark.range(6).selectExpr("id DIV 2 AS id", "id AS value"))
        table.add_layer(
            spark.sql("SELECT 1L AS id, 9L AS value"), keys=spark.range(1, 3)
        )
        assert (
            rows(table.read()) == [(0, 0), (0, 1), (1, 9)]
            and not table.superseded_folders()
        )

        table.add_layer(
            spark.sql("SELECT 2L AS id, 8L AS value"), keys=spark.range(2, 3)
        )
        main(["list-superseded", str(tmp_path)])
        superseded = capsys.readouterr().out.split()
        current_df = VersionedTable.open(spark, str(tmp_path)).read()
        assert rows(current_df) == [(0, 0), (0, 1), (1, 9), (2, 8)]
        assert len(superseded) == 3 and not any(
            folder in file for folder in superseded for file in current_df.inputFiles()
        )

    def test_failed_commit_leaves_last_version_readable(self, spark, open_table):
        open_table().commit(spark.range(1).withColumn("value", lit("old")), batch_no=1)
        with pytest.raises(Exception, match="broken"):
            open_table().commit(
                spark.range(1).withColumn(
                    "value", raise_error("broken").cast("string")
                ),
                batch_no=2,
            )
        assert rows(open_table().read()) == [(0, "old")] and open_table().progress == {
            "batch_no": 1
        }

    def test_second_concurrent_writer_fails_on_commit(self, spark, open_table):
        first_writer = open_table()
        second_writer = open_table()
        first_writer.commit(spark.range(1).withColumn("value", lit("first")))
        with pytest.raises(FileExistsError):
            second_writer.commit(spark.range(1).withColumn("value", lit("second")))
        assert rows(open_table().read()) == [(0, "first")]
