"""Connected components by repeated local contraction.

Each task contracts a bounded range partition of the edges. Nodes shared between partitions connect the
local components in a smaller graph, which is processed recursively. Representatives are chosen by hash, so
long paths shrink by a constant factor per pass in expectation (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018). When adjacent nodes have similar ids,
as zones do, the first pass does most of the work. No component has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rezone.runtime import materialize

LINKS_PER_TASK = 200_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its component, given in-memory edges from ``src`` to ``dst``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    scope = list(edges.columns.drop(["node", "other"]))
    endpoints = pd.concat(
        [edges[scope].assign(node=edges[column]) for column in ("node", "other")],
        ignore_index=True,
    )
    indices = (
        endpoints.groupby(
            [pd.util.hash_array(endpoints["node"].to_numpy()), *scope, "node"]
        )
        .ngroup()
        .to_numpy()
    )
    nodes = endpoints.iloc[np.unique(indices, return_index=True)[1]]
    yield nodes.assign(
        component=nodes["node"].to_numpy()[
            label_components(len(nodes), *indices.reshape(2, -1))
        ]
    )


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every ``node`` in ``edges`` with its ``component``, identified by the id of a representative node.

    Each edge connects the non-null bigint columns ``node`` and ``other``. Each distinct value of the
    ``scope`` columns is treated as a separate graph.
    """
    edges = materialize(edges.select(*scope, "node", "other"))
    schema = edges.withColumnRenamed("other", "component").schema
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return edges.coalesce(1).mapInPandas(_local_components, schema)

    partitioned = edges.repartitionByRange(num_partitions, *scope, "node", "other")
    local_labels = materialize(partitioned.mapInPandas(_local_components, schema))
    representatives = local_labels.groupBy(*scope, "node").agg(
        F.min("component").alias("chosen")
    )
    contracted_edges = (
        local_labels.join(representatives, [*scope, "node"])
        .where("component != chosen")
        .selectExpr(*scope, "chosen AS node", "component AS other")
        .distinct()
    )
    global_labels = connected_components(
        contracted_edges, scope, edges_per_task
    ).withColumnRenamed("node", "chosen")
    merged = representatives.join(global_labels, [*scope, "chosen"], "left")
    return materialize(
        merged.selectExpr(*scope, "node", "coalesce(component, chosen) AS component")
    )
