"""Read an archive of raw files into DataFrames that match the input table schemas.

Each reader takes a file, folder or glob, and searches folders recursively. Where districts
number their zones from 1, a folder name such as ``first_id=4001`` sets the ID of zone 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get_json_object,
    lit,
    monotonically_increasing_id,
    regexp_substr,
)

from rezone.rules import YEARLY_SHEET_PATTERN
from rezone.sources.geojson import scan_boundaries, scan_feature_lines
from rezone.sources.sheets import with_period

OFFICIAL_FILE_PATTERN = r"\.csv\z"
COLLECTION_FILE_PATTERN = r"\.geojson\z"
FEATURE_LINES_FILE_PATTERN = r"\.(json|ndjson|geojsonl)\z"


def extract_vintage(file_name: Column | str) -> Column:
    """Extract the first four consecutive digits of a file name as the vintage; null if there is no match."""
    return regexp_substr(file_name, lit("[0-9]{4}")).cast("int")


def _first_id_sql(path: str) -> str:
    return f"coalesce(try_cast(regexp_extract({path}, '/first_id=([0-9]+)/') AS bigint), 1) AS first_id"


def require_files(spark: SparkSession, path: str, name_pattern: str) -> None:
    """Raise if no non-empty file matches ``name_pattern``, so that an input path is never silently skipped."""
    if scan_files(spark, path, name_pattern).select("file_name").isEmpty():
        raise FileNotFoundError(
            f"No file in {path} has a name that matches {name_pattern}."
        )


def scan_files(
    spark: SparkSession, path: str | list[str], name_pattern: str
) -> DataFrame:
    """Read each file whose name matches into one row with its binary ``content``. Other files are not opened."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.where(col("_metadata.file_name").rlike(name_pattern)).selectExpr(
        "shiftrightunsigned(xxhash64(path), 1) AS file_id",
        "_metadata.file_name",
        _first_id_sql("path"),
        "modificationTime AS received_at",
        "content",
    )


def scan_period_files(
    spark: SparkSession, path: str, name_pattern: str = YEARLY_SHEET_PATTERN
) -> DataFrame:
    """Read the yearly result sheets, extracting ``period`` from the file name with the pattern's capture group."""
    files = scan_files(spark, path, name_pattern).withColumnRenamed(
        "first_id", "first_source_id"
    )
    return with_period(files, name_pattern)


def scan_official_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheets with official results for the current zones."""
    return scan_files(spark, path, OFFICIAL_FILE_PATTERN).withColumnRenamed(
        "first_id", "first_target_id"
    )


def _scan_collection_files(
    spark: SparkSession, path: str | list[str], id_field: str
) -> DataFrame:
    files = scan_files(spark, path, COLLECTION_FILE_PATTERN).withColumn(
        "content", expr("make_valid_utf8(string(content))")
    )
    return scan_boundaries(files, id_field).withColumns(
        {
            "feature_id": expr("shiftrightunsigned(xxhash64(file_id, feature_no), 1)"),
            "zone_id": expr("first_id + zone_no - 1"),
        }
    )


def _scan_feature_line_files(
    spark: SparkSession, path: str | list[str], id_field: str
) -> DataFrame:
    def get_id_property(name: str) -> Column:
        return get_json_object("properties", f"$.{name}").try_cast("bigint")

    text = spark.read.text(path, recursiveFileLookup=True)
    lines = text.where(
        col("_metadata.file_name").rlike(FEATURE_LINES_FILE_PATTERN)
    ).selectExpr(
        "_metadata.file_name",
        "nullif(regexp_extract(_metadata.file_path, '/layer=([^/]+)/'), '') AS layer",
        _first_id_sql("_metadata.file_path"),
        "value AS line",
    )
    return scan_feature_lines(lines, id_field).withColumns(
        {
            "feature_id": coalesce(
                get_id_property("feature_id"), monotonically_increasing_id() + 2**62
            ),
            "zone_id": coalesce(
                get_id_property("zone_id"), expr("first_id + zone_no - 1")
            ),
        }
    )


def scan_layer_files(
    spark: SparkSession, path: str | list[str], id_field: str
) -> DataFrame:
    """Read the features of GeoJSON layers, with ``feature_id``, ``vintage``, ``zone_id`` and ``status``.

    A ``.geojson`` file is a FeatureCollection and is read by a single task. A ``.json``, ``.ndjson`` or
    ``.geojsonl`` file has one feature per line and is splittable. Features exported by this library
    keep their IDs and take their vintage from the ``layer`` partition folder, such as ``layer=wkr1949``.
    """
    collections = _scan_collection_files(spark, path, id_field)
    lines = _scan_feature_line_files(spark, path, id_field)
    features = collections.unionByName(lines, allowMissingColumns=True)
    return features.withColumn(
        "vintage", extract_vintage(coalesce("layer", "file_name"))
    )


def scan_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read raw zone overlaps from TSV files, which must all have the same header.

    The first two columns are the source and target zone IDs, and a ``fraction`` column is required. The
    vintage comes from a partition folder such as ``vintage=1949``, falling back to the year in the file name.
    """
    options = {"sep": "\t", "header": True, "enforceSchema": False, "mode": "FAILFAST"}
    df = spark.read.csv(
        path, pathGlobFilter="*.tsv", recursiveFileLookup=True, **options
    )
    partition_vintage = expr(
        "try_cast(regexp_extract(_metadata.file_path, '/vintage=([0-9]+)/') AS int)"
    )
    return df.select(
        df[0].cast("bigint").alias("source_id"),
        df[1].cast("bigint").alias("target_id"),
        coalesce(partition_vintage, extract_vintage("_metadata.file_name")).alias(
            "vintage"
        ),
        df["fraction"].cast("double").alias("fraction"),
    )


def scan_weighted_points(spark: SparkSession, path: str) -> DataFrame:
    """Read census points from CSV files with ``lon``, ``lat`` and ``population``. Malformed values become null.

    ``adult_citizens`` and ``municipality_id`` are optional. IDs are generated if there is no ``point_id`` column.
    """
    df = spark.read.csv(
        path, header=True, enforceSchema=False, recursiveFileLookup=True
    )

    def get_column_or_default(name: str, default: Column) -> Column:
        return (
            (df[name] if name in df.columns else default).try_cast("bigint").alias(name)
        )

    return df.select(
        get_column_or_default("point_id", monotonically_increasing_id()),
        df["lon"].try_cast("double").alias("lon"),
        df["lat"].try_cast("double").alias("lat"),
        df["population"].try_cast("bigint").alias("population"),
        get_column_or_default("adult_citizens", lit(None)),
        get_column_or_default("municipality_id", lit(None)),
    )


def scan_glossary(spark: SparkSession, path: str) -> DataFrame:
    """Read party codes and display labels from a two-column TSV file with a header."""
    return spark.read.csv(
        path, "party string, label string", sep="\t", header=True, escape='"'
    ).dropna(subset="party")
