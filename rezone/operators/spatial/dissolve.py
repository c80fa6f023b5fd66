"""Dissolve adjacent zones into larger polygons without moving any vertices.

Adjacent zones have identical vertices along their shared border. Once every edge is oriented with its interior on
the left, shared edges cancel out in a simple aggregation, leaving only each component's boundary to collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    count_distinct,
    expr,
    monotonically_increasing_id,
)

from rezone.functions.geometry import signed_area_sql
from rezone.operators.components import connected_components
from rezone.operators.spatial.outlines import explode_edges, explode_polygons
from rezone.operators.spatial.rings import RINGS_TYPE, string_rings
from rezone.runtime import materialize


def _aggregate_edges(polygons: DataFrame, by: str) -> DataFrame:
    """Return each group's distinct edges, oriented eastward, with their incident polygons ``node`` and ``other``.

    ``balance`` is positive if the group's interior is only on the edge's left, negative if only on its right, and 0
    if on both sides.
    """
    rings = polygons.selectExpr(
        "node", by, "srid", "posexplode(rings) AS (place, ring)"
    ).selectExpr(
        "* EXCEPT (place)",
        f"(place = 0) = ({signed_area_sql('ring')} > 0) AS has_land_on_left",
    )
    edges = explode_edges(rings).withColumn("runs_east", expr("(x1, y1) < (x2, y2)"))
    endpoint_swaps = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    return (
        edges.withColumns(
            {
                name: expr(f"if(runs_east, {name}, {swapped})")
                for name, swapped in endpoint_swaps.items()
            }
        )
        .groupBy(by, "srid", *endpoint_swaps)
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("other"),
            expr("sum(if(runs_east = has_land_on_left, 1, -1)) AS balance"),
        )
        .drop(by, "srid")
    )


def dissolve(targets: DataFrame, by: str) -> DataFrame:
    """Return one row per connected component of polygons that share edges and the same ``by`` value (null-safe).

    A component is identified by its first ``target_id`` and ``polygon_no``, and ``targets`` is its distinct target
    count. Its ``geometry`` is a single polygon whose rings never self-intersect or self-touch. Polygons that touch
    only at a corner are not connected.
    """
    exploded = explode_polygons(targets.select("target_id", by, "srid", "geometry"))
    polygons = materialize(exploded.withColumn("node", monotonically_increasing_id()))
    edges = materialize(_aggregate_edges(polygons, by))
    components = materialize(
        connected_components(
            edges.where("node != other").select("node", "other").distinct()
        )
    )

    def with_part_id(df: DataFrame) -> DataFrame:
        return df.join(components, "node", "left").withColumn(
            "part", coalesce("component", "node")
        )

    parts = (
        with_part_id(polygons.drop("rings"))
        .groupBy("part", by, "srid")
        .agg(
            expr("min((target_id, polygon_no)) AS first"),
            count_distinct("target_id").alias("targets"),
        )
    )
    geometries = (
        with_part_id(edges.where("balance != 0"))
        .groupBy("part")
        .agg(
            expr(
                "flatten(collect_list(if(balance > 0, array(x1, y1, x2, y2), array(x2, y2, x1, y1)))) AS sides"
            )
        )
        .select(
            "part",
            array(arrow_udf(string_rings, RINGS_TYPE)("sides")).alias("geometry"),
        )
    )
    return parts.join(geometries, "part").select(
        "first.*", by, "targets", "srid", "geometry"
    )
