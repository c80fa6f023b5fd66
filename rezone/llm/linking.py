"""Derive connected components and link counts, including duplicates, from links between distinct items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from rezone.operators.components import connected_components
from rezone.operators.groups import aggregate_for_join
from rezone.runtime import materialize


def summarise_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Set each node's ``first`` to its component's minimum, and add ``n_links``, the degree of each of its ``copies``.

    ``links`` connects ``node`` to ``other``. Its ``links`` column sums, per node, to its neighbours' total copies.
    """
    components = connected_components(links.where("node != other"))
    members = materialize(components.join(nodes.select("node", "first"), "node"))
    component_mins = members.join(
        aggregate_for_join(members, ["component"], F.min("first").alias("least")),
        "component",
    )
    neighbour_counts = links.groupBy("node").agg(F.sum("links").alias("partners"))
    joined = nodes.join(component_mins.select("node", "least"), "node", "left").join(
        neighbour_counts, "node", "left"
    )
    summary = {
        "first": coalesce("least", "first"),
        "n_links": col("copies") - 1 + zeroifnull("partners"),
    }
    return joined.withColumns(summary).drop("least", "partners")
