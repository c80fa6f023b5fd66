"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a *node* with a list of its nearest known neighbours, seeded from random-hyperplane LSH
buckets. Each step compares a node's neighbours and reverse neighbours with each other (the local join) and
updates the lists with any closer ones. Pairs that meet the threshold are *links* and are always retained.

A list that contains only links is saturated, meaning further links may have been truncated. It is expanded to all
the node's links, which are shared within a near-duplicate cluster and only counted. Recall is then estimated by
brute force on a sample of nodes; if it is too low, the descent continues with new LSH buckets.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from rezone.llm.cosine_blocks import count_links, hyperplane_codes, local_join
from rezone.llm.enlarged_lists import expand_neighbour_lists
from rezone.llm.linking import summarise_links
from rezone.llm.splitting import map_groups, with_stripes
from rezone.operators.groups import aggregate_for_join
from rezone.runtime import materialize

_NO_MIN_COSINE = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Lists of size ``neighbours`` are seeded from ``tables`` LSH tables with about ``cell_size`` vectors per bucket.
    An attempt runs at most ``max_steps`` steps. Its recall is the mean fraction of links found over ``audit_size``
    random nodes, ignoring those without links. A task compares at most about twice ``tile_size`` vectors.
    """

    neighbours: int = 8
    tables: int = 12
    cell_size: int = 256
    tile_size: int = 768
    max_steps: int = 8
    max_attempts: int = 6
    audit_size: int = 2_000
    min_recall: float = 0.98
    seed: int = 0


def _top_edges_per_node(
    edges: DataFrame, count: int, *order: Column | str
) -> DataFrame:
    """Return each node's top ``count`` edges with their ``rank``. Tasks drop the rest before the shuffle."""
    ranked = edges.withColumn(
        "rank", row_number().over(Window.partitionBy("node").orderBy(*order))
    )
    return ranked.where(col("rank") <= count)


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"node": col("other"), "other": col("node")})


class _NeighbourGraph:
    """The k-NN ``lists`` and the ``links`` (lower node id first). Each edge records the ``step`` that found it."""

    def __init__(self, vectors: DataFrame, threshold: float, settings: NNDescentConfig):
        self._vectors = vectors
        self._threshold = threshold
        self._settings = settings
        self.lists = vectors.selectExpr(
            "node", "node AS other", "0D AS cosine", "0 AS step", "0 AS rank"
        ).limit(0)
        self.links = self.lists.select("node", "other", "step")
        self._step = 0

    def _offer_best(self, members: DataFrame) -> DataFrame:
        """Return candidate edges among each ``tile``'s ``members`` that are close enough to enter a neighbour list."""
        keys = ["tile", "scope"]
        k = self._settings.neighbours
        min_cosines = self.lists.where(col("rank") == k).selectExpr(
            "node", "cosine AS floor"
        )
        member_vectors = (
            members.join(min_cosines, "node", "left")
            .fillna(_NO_MIN_COSINE, "floor")
            .join(self._vectors, "node")
        )
        join_tiles = partial(
            local_join, tile_keys=keys, best=k, threshold=self._threshold
        )
        tiles = member_vectors.select(*keys, "node", "side", "floor", "embedding")
        return map_groups(
            tiles, keys, join_tiles, "node bigint, other bigint, cosine double"
        )

    def _accept(self, candidates: DataFrame) -> int:
        """Merge candidate edges into the neighbour lists and links, and return the number of new links."""
        self._step += 1
        candidates = materialize(candidates.withColumn("step", lit(self._step)))
        grouped_edges = (
            self.lists.drop("rank").unionByName(candidates).groupBy("node", "other")
        )
        merged = grouped_edges.agg(
            F.max("cosine").alias("cosine"), F.min("step").alias("step")
        )
        self.lists = materialize(
            _top_edges_per_node(
                merged, self._settings.neighbours, desc("cosine"), "other"
            )
        )
        matches = candidates.where(col("cosine") >= self._threshold)
        found_links = matches.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other", "step"
        )
        self.links = materialize(
            self.links.union(found_links)
            .groupBy("node", "other")
            .agg(F.min("step").alias("step"))
        )
        return self.links.where(col("step") == self._step).count()

    def seed(self, tables: int) -> None:
        """Seed each node's list with the nearest nodes in its bucket of each LSH table. Oversized buckets are split."""
        seed = [self._settings.seed, self._step]
        bucket_size = self._settings.cell_size

        @arrow_udf("array<bigint>")
        def compute_lsh_codes(embeddings: pa.Array) -> pa.Array:
            return hyperplane_codes(embeddings, tables, seed)

        num_planes = greatest(ceil(log2(col("scope_size") / bucket_size)), lit(0))
        bucket_id = xxhash64(
            "scope", "table", pmod("code", F.pow(2, num_planes).cast("bigint"))
        )
        hashed = self._vectors.select(
            "*", posexplode(compute_lsh_codes("embedding")).alias("table", "code")
        )
        buckets = materialize(hashed.select("node", bucket_id.alias("cell")))
        striped = with_stripes(buckets, "cell", "node", lit(1), 2 * bucket_size)
        self._accept(
            self._offer_best(
                striped.selectExpr(
                    "xxhash64(cell, stripe) AS tile", "node", "0 AS side"
                )
            )
        )

    def _neighbourhoods(self) -> DataFrame:
        """Build a tile of each node's neighbours and sampled reverse neighbours, if any of them are new.

        Old members have already been compared with each other.
        """
        sample_hash = xxhash64("node", "other", lit(self._step))
        reverse_neighbours = _top_edges_per_node(
            _reverse_edges(self.lists),
            self._settings.neighbours,
            desc("step"),
            sample_hash,
        )
        edges_by_tile = self.lists.union(reverse_neighbours).groupBy(
            col("node").alias("tile")
        )
        new_neighbour = when(col("step") == self._step, col("other"))
        neighbourhoods = edges_by_tile.agg(
            collect_set("other").alias("nodes"), collect_set(new_neighbour).alias("new")
        )
        members = neighbourhoods.where("size(new) > 0").withColumn(
            "node", explode("nodes")
        )
        return members.selectExpr(
            "tile", "node", "int(NOT array_contains(new, node)) AS side"
        )

    def refine(self) -> int:
        """Run one local join over neighbours of neighbours and return the number of new links."""
        return self._accept(self._offer_best(self._neighbourhoods()))

    def enlarged(self) -> DataFrame:
        """Expand the saturated lists and return all known links, as counted by ``expand_neighbour_lists``."""
        links = self.links.union(_reverse_edges(self.links)).drop("step")
        settings = self._settings
        link_counts = expand_neighbour_lists(
            self._vectors,
            links,
            self._threshold,
            settings.neighbours,
            settings.tile_size,
        )
        return materialize(link_counts)

    def audit(self, known_links: DataFrame) -> float:
        """Estimate recall by comparing a fresh, bounded sample of nodes against all vectors."""
        sample_hash = xxhash64("embedding", lit(self._settings.seed), lit(self._step))
        threshold = self._threshold
        vectors = self._vectors.select("node", "scope", "embedding")
        fraction = min(1.0, self._settings.audit_size / max(vectors.count(), 1))
        sample = (
            vectors.where(pmod(sample_hash, lit(2**53)) < fraction * 2**53)
            .limit(self._settings.audit_size)
            .toArrow()
        )
        if not len(sample):
            return 1.0
        queries_bc = vectors.sparkSession.sparkContext.broadcast(
            pa.concat_batches(sample.to_batches())
        )

        def count_true_links(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = sum(
                (count_links(queries_bc.value, batch, threshold) for batch in batches),
                np.zeros(1, np.int64),
            )
            linked = np.flatnonzero(counts)
            yield pa.record_batch(
                {"node": queries_bc.value["node"].take(linked), "links": counts[linked]}
            )

        true_counts = (
            vectors.mapInArrow(count_true_links, "node bigint, links bigint")
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        found_counts = known_links.groupBy("node").agg(F.sum("nodes").alias("found"))
        recall_expr = "coalesce(avg(least(zeroifnull(found) / links, 1D)), 1D)"
        return (
            true_counts.join(found_counts, "node", "left")
            .selectExpr(recall_expr)
            .first()[0]
        )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct valid vector and label. Only nodes with the same ``scope`` are comparable."""
    valid = df.where(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    deduplicated = valid.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    nodes = materialize(
        deduplicated.withColumns(
            {"node": monotonically_increasing_id(), "length": size("embedding")}
        )
    )
    scope_aggs = (F.min("node").alias("scope"), F.count("*").alias("scope_size"))
    return materialize(
        nodes.join(
            aggregate_for_join(nodes, ["label", "length"], *scope_aggs),
            ["label", "length"],
        )
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link same-``label`` vectors found to have a double-precision cosine similarity of at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the minimum id in its connected component), ``kept`` (whether that id is its own) and the ``audited_recall``
    of the whole search. Warns if recall stays below ``min_recall``. Every link between distinct vectors is
    computed, but few are stored.

    Vectors that are null, empty or zero, contain null or non-finite values, or have no label are never linked.
    Vectors of different lengths are not linked to each other, while duplicate rows are. A row with a null id is
    linked like any other, but is marked ``kept`` only if its component has no non-null id.
    """
    df = embeddings.select("vec_id", "label", "embedding")
    vectors = _distinct_vectors(df)
    graph = _NeighbourGraph(vectors, threshold, settings)
    for attempt in range(max(settings.max_attempts, 1)):
        graph.seed(settings.tables * (attempt + 1))
        for _ in range(settings.max_steps):
            if not graph.refine():
                break
        links = graph.enlarged()
        if (recall := graph.audit(links)) >= settings.min_recall:
            break
    else:
        warnings.warn(
            f"The neighbour search reached a recall of only {recall:.3f}.",
            RuntimeWarning,
            stacklevel=2,
        )

    components = summarise_links(vectors, links)
    component_id = coalesce("first", "vec_id")
    return df.join(components, ["label", "embedding"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )
