"""Deterministic k-means that updates all restarts in a single pass over the data per iteration.

Centres are initialized with k-means++ (Arthur and Vassilvitskii, 2007), using vector hashes instead of
random draws. Unlike MLlib's initialization, this does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rezone.functions.literals import sql_literal
from rezone.functions.vectors import as_matrix, squared_distance_sql, squared_distances

# A run has converged once an iteration reduces its sum of squared distances by less than this fraction.
TOLERANCE = 1e-4

# Round centres so that floating-point summation order does not affect the result.
_DECIMALS = 9


def _init_centres(df: DataFrame, vector_col: str, k: int, restarts: int) -> np.ndarray:
    """Sample up to ``k`` distinct centres per restart, weighted by squared distance to the nearest chosen centre.

    Weighted sampling picks the smallest exponentially distributed key, so each draw is a ``min_by`` aggregation.
    """
    point_counts = df.groupBy(col(vector_col).alias("spot")).count()
    candidates = point_counts.withColumn(
        "restart", expr(f"explode(sequence(0, {restarts - 1}))")
    )
    centres = []
    while len(centres) < k:
        weight_sql = "1"
        if centres:
            centres_sql = f"{sql_literal(np.stack(centres, axis=1))}[restart]"
            weight_sql = f"array_min(transform({centres_sql}, centre -> {squared_distance_sql('spot', 'centre')}))"
        uniform_sql = (
            f"(pmod(xxhash64(spot, restart, {len(centres)}), {2**40}) + 0.5D) / {2**40}"
        )
        sample_expr = expr(
            f"min_by(spot, try_divide(-ln({uniform_sql}), count * {weight_sql}))"
        )
        samples = [
            point
            for _, point in sorted(
                candidates.groupBy("restart").agg(sample_expr).collect()
            )
        ]
        if not samples or None in samples:
            break
        centres.append(np.array(samples))
    return np.stack(centres, axis=1) if centres else np.empty((restarts, 0, 0))


def _cluster_sums(df: DataFrame, vector_col: str, centres: np.ndarray) -> np.ndarray:
    """Compute the coordinate sums, row count and sum of squared distances for each run and cluster."""
    shape = (*centres.shape[:2], centres.shape[2] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for points in (as_matrix(batch[vector_col]) for batch in batches):
            for run, run_centres in enumerate(centres):
                sq_distances = squared_distances(points, run_centres)
                point_stats = np.column_stack(
                    [points, np.ones(len(points)), sq_distances.min(axis=1)]
                )
                sums[run] += (
                    np.eye(len(run_centres))[sq_distances.argmin(axis=1)].T
                    @ point_stats
                )
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    totals = (
        df.select(vector_col)
        .mapInArrow(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.reshape([value for _, value in sorted(totals.collect())], shape)


def _fit_centres(
    df: DataFrame, vector_col: str, centres: np.ndarray, max_steps: int
) -> np.ndarray:
    """Run Lloyd's algorithm and return the best run's centres: fewest empty clusters, then lowest cost."""
    costs = np.full(len(centres), np.inf)
    num_empty = np.zeros(len(centres))
    active_runs = np.arange(len(centres))
    for _ in range(max_steps):
        sums = _cluster_sums(df, vector_col, centres[active_runs])
        sizes = sums[:, :, -2:-1]
        new_costs = sums[:, :, -1].sum(axis=1)
        means = np.where(
            sizes > 0, sums[:, :, :-2] / np.maximum(sizes, 1), centres[active_runs]
        )
        has_improved = new_costs < (1 - TOLERANCE) * costs[active_runs]
        costs[active_runs], num_empty[active_runs] = new_costs, (sizes == 0).sum(
            axis=(1, 2)
        )
        active_runs = active_runs[has_improved]
        centres[active_runs] = means[has_improved].round(_DECIMALS)
        if not len(active_runs):
            break
    else:
        warnings.warn(
            f"{len(active_runs)} k-means runs did not converge in {max_steps} steps.",
            RuntimeWarning,
            3,
        )
    return centres[np.lexsort((costs.astype(np.float32), num_empty))[0]]


def k_means(
    df: DataFrame, vector_col: str, k: int, restarts: int = 10, max_steps: int = 300
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to the cluster mean.

    Warns if a run has not converged after ``max_steps``. ``df`` is scanned once per iteration, so it
    should be materialized.
    """
    initial_centres = _init_centres(df, vector_col, k, restarts)
    if not initial_centres.size:
        return df.selectExpr("*", "int(NULL) AS cluster", "double(NULL) AS distance")

    centres = _fit_centres(df, vector_col, initial_centres, max_steps)
    cost_sql = squared_distance_sql(vector_col, "centre")
    cluster_costs_sql = f"transform({sql_literal(centres)}, (centre, i) -> ({cost_sql} AS cost, i AS cluster))"
    assignments = df.selectExpr(
        "*", f"array_min({cluster_costs_sql}).cluster AS cluster"
    )
    mean_sql = f"array({', '.join(f'avg({vector_col}[{axis}])' for axis in range(centres.shape[1]))})"
    for cluster, centre in assignments.groupBy("cluster").agg(expr(mean_sql)).collect():
        centres[cluster] = centre
    sq_distance_sql = squared_distance_sql(
        vector_col, f"{sql_literal(centres)}[cluster]"
    )
    return assignments.selectExpr("*", f"sqrt({sq_distance_sql}) AS distance")
