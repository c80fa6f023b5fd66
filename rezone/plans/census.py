"""Load the census points and assign them to zones, grid cells and settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from rezone.functions.geometry import area_sql, perimeter_sql
from rezone.functions.literals import sql_literal
from rezone.functions.projection import reproject, with_metres
from rezone.operators.crosswalk import locate_in_vintages
from rezone.operators.spatial.overlay import with_target_id
from rezone.operators.spatial.points import (
    POINT_STATUS_SQL,
    filter_usable_points,
    with_nearest_target,
    with_grid_cell,
)
from rezone.operators.spatial.settlements import find_settlements
from rezone.plans.inputs import read_tiled_targets, read_usable_points
from rezone.runtime import resolve_output_folder, repartition_if_small
from rezone.sources.sinks import sink_parquet
from rezone.sources.tables import read_table

# Lengths in metres. The coarser grids are multiples of the census cell.
CENSUS_CELL_SIZE = 100
GRID_LEVELS = (100, 1_000, 10_000)
MAX_SNAP_DISTANCE = 1_000

# Minimum population for a census cell to be part of a settlement.
MIN_DENSE_CELL_POPULATION = 10


def _read_points_with_target_id(
    spark: SparkSession, data_dir: str, *keep: str
) -> DataFrame:
    return with_target_id(
        read_usable_points(spark, data_dir), read_tiled_targets(spark, data_dir), keep
    ).drop("zones")


def load_population_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the usable points projected to metres, quarantine the rest, and return all points with their status."""
    folder = resolve_output_folder(spark, output_dir)
    points = read_table(spark, data_dir, "population_points").selectExpr(
        "*", f"{POINT_STATUS_SQL} AS status"
    )
    usable = sink_parquet(
        with_metres(repartition_if_small(filter_usable_points(points))),
        folder,
        "usable_points",
    )
    rejected = sink_parquet(
        points.where("status != 'usable'"), folder, "quarantined_points"
    )
    return usable.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "point_id", "status", "x", "y", "population", "municipality_id"
    )


def assign_points_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every usable point to its target zone and state; null if unmatched, e.g. in a lake or offshore."""
    targets = read_tiled_targets(spark, data_dir, "state_code")
    assigned = with_target_id(
        read_usable_points(spark, data_dir), targets, ["point_id", "population"]
    )
    return assigned.selectExpr(
        "point_id", "population", "target_id", "get(zones, 0).state_code AS state_code"
    )


def assign_points_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every usable point to the source zone that contains it in each vintage."""
    sources = read_table(spark, data_dir, "source_zones")
    assigned = locate_in_vintages(
        read_usable_points(spark, data_dir), sources, ["point_id"]
    )
    return assigned.select("point_id", "vintage", "source_id", "candidates")


def snap_stray_points(
    spark: SparkSession, data_dir: str, reach: int = MAX_SNAP_DISTANCE
) -> DataFrame:
    """Find the nearest target zone within ``reach`` metres for populated points that fall outside all zones."""
    assigned = _read_points_with_target_id(
        spark, data_dir, "point_id", "population", "lon", "lat"
    )
    unmatched = assigned.where("target_id IS NULL").drop("target_id")
    return with_nearest_target(
        unmatched,
        repartition_if_small(read_table(spark, data_dir, "target_zones")),
        reach,
    )


def target_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target zone's area, perimeter, population and population-weighted centroid."""
    geometry_stats = reproject(read_table(spark, data_dir, "target_zones")).selectExpr(
        "target_id",
        f"{area_sql('geometry')} / 1e6 AS area_km2",
        f"{perimeter_sql('geometry')} / 1e3 AS perimeter_km",
    )
    population_stats = (
        with_metres(
            _read_points_with_target_id(spark, data_dir, "population", "lon", "lat")
        )
        .groupBy("target_id")
        .agg(
            count("*").alias("points"),
            F.sum("population").alias("population"),
            expr("sum(population * x) / sum(population) AS centre_x"),
            expr("sum(population * y) / sum(population) AS centre_y"),
        )
    )
    return (
        geometry_stats.join(population_stats, "target_id", "left")
        .fillna(0, ["points", "population"])
        .withColumn("density", try_divide("population", "area_km2"))
        .select(
            *geometry_stats.columns,
            "points",
            "population",
            "density",
            "centre_x",
            "centre_y",
        )
    )


def population_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the census points to grids of 100 m, 1 km and 10 km, for maps and faster overlays."""
    return (
        with_metres(repartition_if_small(read_usable_points(spark, data_dir)))
        .selectExpr(
            "x",
            "y",
            "population",
            "adult_citizens",
            f"explode({sql_literal(GRID_LEVELS)}) AS cell_size",
        )
        .groupBy(
            "cell_size",
            expr("floor(x / cell_size) AS cell_x"),
            expr("floor(y / cell_size) AS cell_y"),
        )
        .agg(
            count("*").alias("points"),
            F.sum("population").alias("population"),
            expr(
                "sum(adult_citizens) FILTER (WHERE adult_citizens >= 0) AS adult_citizens"
            ),
        )
    )


def settlement_clusters(
    spark: SparkSession, data_dir: str, min_population: int = MIN_DENSE_CELL_POPULATION
) -> DataFrame:
    """Find the contiguous settlements in the census grid, and count the zones that each one spans."""
    points = _read_points_with_target_id(
        spark, data_dir, "point_id", "population", "lon", "lat"
    )
    return find_settlements(with_grid_cell(points, CENSUS_CELL_SIZE), min_population)
