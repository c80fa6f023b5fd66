"""Nearest-neighbour search over profiles without an all-pairs comparison.

Profiles are partitioned into Voronoi cells around pivots, as in Lu et al., "Efficient Processing of
k Nearest Neighbor Joins using MapReduce" (2012). Searching a profile's own cell gives an upper bound on
the distance to its neighbours. Other cells are probed only if their separating hyperplane is within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)

from rezone.functions.vectors import as_matrix, squared_distances
from rezone.operators.blocks import CogroupSide, divide_into_blocks
from rezone.runtime import materialize

# Cap the number of pivots because they are broadcast. Cells larger than a block are split.
MAX_PIVOTS = 16_384
PROFILES_PER_BLOCK = 2_048
QUERIES_PER_TASK = 5_000

_ROWS_PER_PRODUCT = 512
_QUERIES_PER_MEMBER = 8
_NEIGHBOUR_SCHEMA = pa.schema(
    {"searcher_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
)

# Identify duplicate profiles by a 128-bit hash, because Spark is slow at sorting and joining on arrays.
_FINGERPRINT_EXPRS = {
    "forward_hash": "xxhash64(profile)",
    "backward_hash": "xxhash64(1, reverse(profile))",
}

# Squared distances from a matrix product have rounding error, so keep candidates this close to a threshold.
_DISTANCE_TOLERANCE = 1e-7


def _pivot_distances(
    profiles: pa.Array, pivots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their squared distances to all pivots, in chunks of up to ``_ROWS_PER_PRODUCT``."""
    matrix = as_matrix(profiles)
    for row_idx in np.array_split(
        np.arange(len(matrix)), math.ceil(len(matrix) / _ROWS_PER_PRODUCT)
    ):
        yield row_idx, squared_distances(matrix[row_idx], pivots)


def _assign_cell(pivots: Broadcast) -> Column:
    @arrow_udf("bigint")
    def find_nearest_pivot(profiles: pa.Array) -> pa.Array:
        chunks = _pivot_distances(profiles, pivots.value)
        return pa.array(
            np.concatenate([sq_distances.argmin(axis=1) for _, sq_distances in chunks])
        )

    return find_nearest_pivot("profile")


def _other_cells_to_probe(pivots: Broadcast, radius: Column) -> Column:
    @arrow_udf("array<bigint>")
    def find_cells_in_radius(
        profiles: pa.Array, assigned_cells: pa.Array, radii: pa.Array
    ) -> pa.Array:
        cells = []
        for row_idx, sq_distances in _pivot_distances(profiles, pivots.value):
            assigned_idx = np.arange(len(row_idx)), assigned_cells.to_numpy()[row_idx]
            pivot_distances = np.sqrt(
                squared_distances(pivots.value[assigned_idx[1]], pivots.value)
            )
            in_radius = (
                sq_distances - sq_distances[assigned_idx][:, None]
                <= 2 * pivot_distances * radii.to_numpy()[row_idx, None]
                + _DISTANCE_TOLERANCE
            )
            in_radius[assigned_idx] = False
            cells += map(np.flatnonzero, in_radius)
        return pa.array(cells, pa.list_(pa.int64()))

    return find_cells_in_radius("profile", "cell", radius)


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """For each query and block of its cell, find the ``k`` nearest candidates within ``radius``, including ties."""

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = [_NEIGHBOUR_SCHEMA.empty_table()]
        if not query_block.num_rows or not candidate_block.num_rows:
            return matches[0]
        candidate_vectors = as_matrix(candidate_block["profile"])
        kth = min(k, candidate_block.num_rows) - 1
        for batch in query_block.to_batches(_ROWS_PER_PRODUCT):
            query_vectors = as_matrix(batch["profile"])
            sq_distances = squared_distances(query_vectors, candidate_vectors)
            thresholds = np.minimum(
                np.partition(sq_distances, kth, axis=1)[:, kth],
                batch["radius"].to_numpy() ** 2,
            )
            query_idx, candidate_idx = np.nonzero(
                sq_distances <= thresholds[:, None] + _DISTANCE_TOLERANCE
            )
            distances = np.linalg.norm(
                query_vectors[query_idx] - candidate_vectors[candidate_idx], axis=1
            )
            ids = batch["searcher_id"].take(query_idx), candidate_block[
                "target_id"
            ].take(candidate_idx)
            matches.append(pa.table([*ids, distances], schema=_NEIGHBOUR_SCHEMA))
        return pa.concat_tables(matches).combine_chunks()

    # Queries are processed in small batches, so a block can hold many more queries than candidates.
    sides = CogroupSide(
        queries, "searcher_id", _QUERIES_PER_MEMBER * block_size
    ), CogroupSide(candidates, "target_id", block_size)
    return divide_into_blocks(*sides, "cell").apply(
        search_block,
        "searcher_id bigint, neighbour_id bigint, distance double",
        left=["searcher_id", "profile", "radius"],
        right=["target_id", "profile"],
    )


def _top_k_nearest(matches: DataFrame, key: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(key).orderBy("distance", "neighbour_id")
    )
    return matches.withColumn("place", rank).where(col("place") <= k)


def nearest_profiles(
    profiles: DataFrame,
    k: int,
    radius_factor: float = 1.0,
    block_size: int = PROFILES_PER_BLOCK,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Find each ``target_id``'s ``k`` nearest neighbours by ``profile``, with rank (``place``) and ``distance``.

    The search is exact when ``radius_factor`` is 1. Lower values shrink the radius used to probe other
    cells. This costs little recall in high dimensions, where a neighbour rarely lies directly across a
    separating hyperplane. The number of pivots is the square root of the profile count, capped at
    ``max_pivots``. Pivots affect the result only when ``radius_factor`` is below 1.
    """
    hash_cols = list(_FINGERPRINT_EXPRS)
    hash_exprs = {name: expr(sql) for name, sql in _FINGERPRINT_EXPRS.items()}
    profiles = materialize(
        profiles.select("target_id", "profile").withColumns(hash_exprs)
    )
    num_profiles = profiles.count()
    num_tasks = max(math.ceil(num_profiles / QUERIES_PER_TASK), 1)

    # Duplicate profiles share one query, and at most k + 1 copies are needed as neighbour candidates.
    duplicate_rank = row_number().over(
        Window.partitionBy(*hash_cols).orderBy("target_id")
    )
    candidates = profiles.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= k + 1
    )
    pivot_rows = (
        candidates.where("copy_no = 1")
        .orderBy(xxhash64("target_id"))
        .take(min(math.isqrt(num_profiles), max_pivots))
    )
    pivots = profiles.sparkSession.sparkContext.broadcast(
        np.array([row.profile for row in pivot_rows])
    )

    candidates = materialize(
        candidates.repartition(num_tasks, "target_id").withColumn(
            "cell", _assign_cell(pivots)
        )
    )
    # Re-alias every column to avoid ambiguous references when queries and candidates are cogrouped.
    shared_cols = ["profile", "cell", *hash_cols]
    queries = (
        candidates.where("copy_no = 1")
        .select("target_id", *shared_cols)
        .toDF("searcher_id", *shared_cols)
    )
    unbounded_radius = lit(1e100)
    same_cell_matches = _search_cells(
        queries.withColumn("radius", unbounded_radius), candidates, k + 1, block_size
    )
    same_cell_matches = materialize(
        _top_k_nearest(same_cell_matches, "searcher_id", k + 1)
    )
    radii = same_cell_matches.where(col("place") == k + 1).select(
        "searcher_id", "distance"
    )
    probes = materialize(
        queries.join(radii, "searcher_id", "left")
        .repartition(num_tasks, *hash_cols)
        .withColumn("radius", coalesce("distance", unbounded_radius))
        .withColumn(
            "cell", _other_cells_to_probe(pivots, radius_factor * col("radius"))
        )
    )
    other_cell_matches = _search_cells(
        probes.withColumn("cell", explode("cell")), candidates, k + 1, block_size
    )
    matches = _top_k_nearest(
        same_cell_matches.drop("place").union(other_cell_matches), "searcher_id", k + 1
    )

    target_matches = profiles.join(
        queries.join(matches, "searcher_id"), hash_cols
    ).where("target_id != neighbour_id")
    return _top_k_nearest(target_matches, "target_id", k).select(
        "target_id", "place", "neighbour_id", "distance"
    )
