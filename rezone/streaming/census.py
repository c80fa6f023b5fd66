"""Assign streaming census points to target zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rezone.operators.groups import with_group_fractions
from rezone.operators.spatial import overlay
from rezone.operators.spatial.points import filter_usable_points
from rezone.plans.inputs import read_tiled_targets
from rezone.runtime import resolve_output_folder
from rezone.streaming.feed import DEFAULT_BATCHES, append_batches, read_table_stream

OVERLAP_SCHEMA = (
    "target_id bigint, municipality_id bigint, points bigint, population bigint"
)


def _sum_per_pair(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("target_id", "municipality_id")
    return grouped.agg(
        F.sum("points").alias("points"), F.sum("population").alias("population")
    )


def count_overlaps(
    points: DataFrame, targets: overlay.TiledZones, folder: str
) -> DataFrame:
    """Aggregate a point stream by zone and municipality, and return the totals across all runs in ``folder``."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        assigned = overlay.with_target_id(
            batch, targets, ["municipality_id"], sums=["points", "population"]
        )
        return _sum_per_pair(assigned.where("target_id IS NOT NULL"))

    usable_points = filter_usable_points(points).selectExpr("*", "1L AS points")
    return _sum_per_pair(
        append_batches(usable_points, folder, aggregate_batch, OVERLAP_SCHEMA)
    )


def stream_municipality_overlaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally compute the overlaps between municipalities and target zones from streaming census points."""
    folder = f"{resolve_output_folder(spark, output_dir)}/municipality_overlaps"
    points = read_table_stream(
        spark, data_dir, "population_points", folder, ["point_id"], batches
    )
    overlaps = count_overlaps(points, read_tiled_targets(spark, data_dir), folder)
    return with_group_fractions(overlaps, ["target_id"], target_fraction="population")
